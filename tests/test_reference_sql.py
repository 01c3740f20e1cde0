"""Jobs against SQL that states what they return, run by another engine over the same tables."""

import math
from pathlib import Path

import duckdb
import pytest

from votelens import plans
from votelens.plans import election_night, evaluation, preparation
from votelens.streaming import returns_stream

FOLDER = Path(plans.__path__[0])
TABLES = ("vote_returns", "survey_cells", "census_counts", "land_areas", "state_codes")
OTHERS = {"clean_returns": preparation.clean_returns_job}


def job(name):
    return OTHERS.get(name) or next(getattr(m, name) for m in (preparation, evaluation, election_night) if hasattr(m, name))


def plain(value):
    """A value that sorts and compares alike in both engines."""
    if value is None or (isinstance(value, float) and math.isnan(value)):
        return (0, "")
    if isinstance(value, bool):
        return (1, float(value))
    if hasattr(value, "isoformat"):
        return (2, value.isoformat()[:19])
    return (2, value) if isinstance(value, str) else (1, float(value))


def rows_of(columns, rows):
    order = sorted(range(len(columns)), key=lambda i: columns[i])
    return sorted((tuple(plain(row[i]) for i in order) for row in rows),
                  key=lambda row: [(kind, round(v, 6) if kind == 1 and math.isfinite(v) else v) for kind, v in row])


def same(a, b):
    return a[0] == b[0] and (a[1] == b[1] or (a[0] == 1 and math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-9)))


@pytest.fixture(scope="module")
def tables(small_dir):
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for name in TABLES:
        connection.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{small_dir}/{name}.parquet')")
    return connection


def compare(df, tables, name):
    found = tables.sql((FOLDER / f"{name}.sql").read_text())
    assert sorted(df.columns) == sorted(found.columns)
    got, expected = rows_of(df.columns, df.collect()), rows_of(found.columns, found.fetchall())
    assert len(got) == len(expected) > 0
    for a, b in zip(got, expected):
        assert all(map(same, a, b)), (a, b)


@pytest.mark.parametrize("name", sorted(p.stem for p in FOLDER.glob("*.sql")))
def test_equals_reference_sql(spark, small_dir, tables, name):
    compare(job(name)(spark, small_dir), tables, name)


def test_stream_equals_the_whole_feed(spark, small_dir, tables):
    compare(returns_stream.returns_stream_shares(spark, small_dir), tables, "district_margins")
