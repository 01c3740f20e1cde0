"""Tables in their different forms: single files, folders of part files, CSV, and areas without cells."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from votelens.operators.stats import density_curve
from votelens.plans.preparation import district_margins, ingest_csv_returns
from votelens.sources import census
from votelens.sources.returns import quarantine_returns, read_raw_returns_csv
from votelens.streaming.returns_stream import returns_stream_shares


def test_stream_reads_a_folder_of_part_files(spark, small_dir, tmp_path):
    spark.read.parquet(f"{small_dir}/vote_returns.parquet").repartition(4).write.parquet(f"{tmp_path}/vote_returns.parquet")
    expected = sorted(map(repr, district_margins(spark, small_dir).collect()))
    for _ in range(2):  # the second run starts from the checkpoint of the first
        got = returns_stream_shares(spark, str(tmp_path))
        assert sorted(map(repr, got.select(*district_margins(spark, small_dir).columns).collect())) == expected


def test_stream_reads_a_rewritten_file(spark, small_dir, tmp_path):
    feed = pq.read_table(f"{small_dir}/vote_returns.parquet")
    for rows in (feed.num_rows // 2, feed.num_rows):
        pq.write_table(feed.slice(0, rows), tmp_path / "vote_returns.parquet")
        spark.catalog.clearCache()
        got = returns_stream_shares(spark, str(tmp_path))
        expected = district_margins(spark, str(tmp_path))
        assert sorted(map(repr, got.select(*expected.columns).collect())) == sorted(map(repr, expected.collect()))


HEADER = "state,county,fipscode,fipscode2,office,district,total.votes,dem,rep,other\n"


def test_csv_files(spark, tmp_path):
    """Made-up records with every kind of quoting, in one file and in a folder of two."""
    records = [
        '"QN","Made, Up",010000001,,US House,1, 10,6,.,1\n',
        '"QN","Two ""Names"" \\ Ñuñez",010000002,,US House,1,10,6,3,\n',
        '"QN","Line\nbreak",010000003,,US House,AL,NA,?,3,""\n',
        "QN,Word,010000004,,US House,2,ten,1,1,1\n",
        "QN,Short,010000005,,US House\n",
    ]
    (tmp_path / "one.csv").write_text(HEADER + "".join(records))
    (tmp_path / "folder").mkdir()
    (tmp_path / "folder" / "a.csv").write_text(HEADER + "".join(records[:2]))
    (tmp_path / "folder" / "b.csv").write_text(HEADER + "".join(records[2:]))
    expected = {
        ("QN", "Made, Up", "010000001", None, "US House", "1", 10, 6, None, 1),
        ("QN", 'Two "Names" \\ Ñuñez', "010000002", None, "US House", "1", 10, 6, 3, None),
        ("QN", "Line\nbreak", "010000003", None, "US House", "AL", None, None, 3, None),
    }
    for name in ("one.csv", "folder"):
        assert set(map(tuple, ingest_csv_returns(spark, str(tmp_path / name)).collect())) == expected
        reasons = sorted(r.reason for r in quarantine_returns(read_raw_returns_csv(spark, str(tmp_path / name))).collect())
        assert len(reasons) == 2 and "total_votes" in reasons[0] and "Short" in reasons[1]


def test_areas_without_the_cells_stay(spark):
    rows = [("01", "A", "X_001", 5.0, 1.0, "county", 2018), ("02", "B", "Y_001", 7.0, 1.0, "county", 2018)]
    survey = spark.createDataFrame(rows, "geoid string, name string, variable string, estimate double, moe double, geography string, year int")
    got = {r.geoid: r["X_001_E"] for r in census.survey_table(survey, "county", 2018, ["X_001"]).collect()}
    assert got == {"01": 5.0, "02": None}
    counts = survey.withColumnRenamed("estimate", "value")
    got = {r.geoid: r["X_001"] for r in census.counts_table(counts, 2018, ["X_001"]).collect()}
    assert got == {"01": 5.0, "02": None}


def test_density_sums_every_kernel(spark):
    values = [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 40.0]  # the gap is many bandwidths wide
    df = spark.createDataFrame([(v, 1) for v in values], "x double, y int")
    rows = density_curve(df, ["x"], "y").collect()
    got = [r for r in rows if r.grp == rows[0].grp]
    h = got[0].bandwidth
    for r in got[::37]:
        exact = np.exp(-((r.x - np.array(values)) / h) ** 2 / 2).sum() / (len(values) * h * math.sqrt(2 * math.pi))
        assert r.density == pytest.approx(exact, rel=1e-9, abs=0)
