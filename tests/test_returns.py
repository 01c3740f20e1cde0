import datetime as dt

from pyspark.sql import functions as F

from votelens.plans import preparation
from votelens.plans.upsert import merge_latest
from votelens.sources.returns import RAW_RETURNS_SCHEMA, quarantine_returns, type_returns

T0 = dt.datetime(2030, 11, 6, 1, 0, 0)

# A small feed made up for the tests: null tokens, a correction row, an empty
# county, an untypeable count and a third-party win.
FEED = [
    ("AA", "Alder", "01001", None, "US House", "1", "100", "60", "40", ".", T0),
    ("AA", "Birch", "01003", None, "US House", "1", "300", "90", "200", "10", T0),
    ("AA", "Cedar", "01005", None, "US House", "2", "80", "40", "40", "NA", T0),
    ("QE", "Dogwood", "02001", None, "US House", "4", "50", "?", "10", "40", T0),
    ("BB", "Elm", "02003", None, "US House", "5", "70", "", "70", "", T0),
    ("BB", "Fir", "02005", None, "US House", "6", "100", "20", "20", "60", T0),
    ("BB", "Gum", "02007", None, "US House", "7", "0", "0", "0", "0", T0),
    ("BB", "Hazel", "02009", None, "US House", "8", "?", "5", "5", "0", T0),
    ("BB", "Ivy", "02011", None, "US House", "9", "12x", "5", "5", "0", T0),
]


def raw(spark):
    return spark.createDataFrame(FEED, RAW_RETURNS_SCHEMA)


def test_typing_and_quarantine(spark):
    typed = type_returns(raw(spark))
    assert typed.count() == 8
    q = quarantine_returns(raw(spark)).collect()
    assert len(q) == 1 and q[0]["county"] == "Ivy" and "total_votes" in q[0]["reason"]
    row = typed.filter(F.col("county") == "Alder").first()
    assert row["other"] is None and row["dem"] == 60


def test_district_shares_small_case(spark):
    clean = preparation.clean_returns(type_returns(raw(spark)))
    assert clean.count() == 6
    out = preparation.winners(
        clean.withColumn("_d", preparation.district_number()), ["state", "_d"], ["state", "district"]
    )
    got = {(r["state"], r["district"]): r for r in out.collect()}
    assert set(got) == {("AA", 1), ("AA", 2), ("QE", 4), ("BB", 5)}
    aa1 = got[("AA", 1)]
    assert (aa1["dem_prop"], aa1["rep_prop"], aa1["other_prop"], aa1["rep_won"]) == (0.375, 0.6, 0.025, 1)
    assert got[("AA", 2)]["party_winner"] == "Democrat"
    assert (got[("QE", 4)]["dem_prop"], got[("QE", 4)]["rep_prop"]) == (0.8, 0.2)
    assert got[("BB", 5)]["rep_won"] == 1


def test_latest_is_order_free_and_idempotent(spark):
    later = T0 + dt.timedelta(days=1)
    rows = [
        ("AA", "Alder", "01001", None, "US House", "1", 10, 6, 4, 0, T0),
        ("AA", "Alder", "01001", None, "US House", "1", 100, 60, 40, 0, later),
        ("AA", "Alder", "01001", None, "US House", "1", 100, 60, 40, 0, later),
        ("AA", "Birch", "01003", None, "US House", "1", 5, 1, 4, 0, T0),
    ]
    schema = ("state string, county string, fipscode string, fipscode2 string, office string, district string, "
              "total_votes long, dem long, rep long, other long, reported_at timestamp")
    a = spark.createDataFrame(rows[:2], schema)
    b = spark.createDataFrame(rows[1:], schema)
    once = merge_latest(None, spark.createDataFrame(rows, schema))
    twice = merge_latest(merge_latest(b, a), b)
    reversed_ = merge_latest(merge_latest(None, b), a)
    expect = sorted(map(tuple, once.collect()))
    assert sorted(map(tuple, twice.collect())) == expect == sorted(map(tuple, reversed_.collect()))
    assert len(expect) == 2 and [r for r in expect if r[1] == "Alder"][0][6] == 100


def test_district_margins_on_small_data(spark, small_dir):
    df = preparation.district_margins(spark, small_dir)
    rows = df.collect()
    assert rows and all(abs(r["margin"] - abs(r["rep_prop"] - r["dem_prop"])) < 1e-12 for r in rows)
    assert {r["party_winner"] for r in rows} <= {"Democrat", "Republican"}
    keys = [(r["state"], r["district"]) for r in rows]
    assert len(keys) == len(set(keys))
