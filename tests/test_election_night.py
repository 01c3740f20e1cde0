"""Replays of a returns feed made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from votelens.plans import election_night, preparation

NIGHT = dt.datetime(2030, 11, 6)


def report(hour, county, district, total, dem, rep, other=0, state="AA"):
    return (state, county, county, None, "US House", district, total, dem, rep, other, NIGHT + dt.timedelta(hours=hour))


REPORTS = [
    report(1, "01", "1", 0, 0, 0),  # no votes yet, so nobody leads
    report(2, "01", "1", 10, 6, 4),
    report(3, "02", "1", 30, 5, 25),
    report(3, "02", "1", 20, 20, 0),  # smaller than the other report of that time
    report(4, "01", "1", 12, 7, 5),  # the lead stays
    report(5, "02", "1", None, 30, 0),  # takes the county out of the count
    report(6, "01", "1", 0, 0, 0),
    report(7, "02", "1", 50, 10, 10, 30),
    report(2, "03", "4", 10, None, 4, 6, state="QE"),  # the feed's known correction
    report(2, "04", "x", 10, 4, 6),  # no district
]


def test_every_change_of_the_lead(spark):
    schema = ("state string, county string, fipscode string, fipscode2 string, office string, district string, "
              "total_votes long, dem long, rep long, other long, reported_at timestamp")
    feed = spark.createDataFrame(REPORTS + REPORTS[3:5], schema).repartition(3)
    standings = election_night.leads(election_night.vote_changes(feed))
    got = {(r.state, r.district, r.hour): (r.leader, r.votes) for r in
           standings.withColumn("hour", F.hour("reported_at")).collect()}
    assert got == {
        ("AA", 1, 1): (None, None), ("AA", 1, 2): ("Democrat", 10), ("AA", 1, 3): ("Republican", 40),
        ("AA", 1, 4): ("Republican", 42), ("AA", 1, 5): ("Democrat", 12), ("AA", 1, 6): (None, None),
        ("AA", 1, 7): ("Other", 50), ("QE", 4, 2): ("Democrat", 10)}


def test_last_leader_is_the_winner(spark, small_dir):
    rows = sorted(election_night.lead_changes(spark, small_dir).collect(), key=lambda r: (r.state, r.district, r.reported_at))
    last = {}
    for r in rows:
        assert r.previous == last.get((r.state, r.district)) != r.leader
        last[r.state, r.district] = r.leader
    won = {(r.state, r.district): r.party_winner for r in preparation.district_margins(spark, small_dir).collect()}
    assert won and won.items() <= last.items()
    assert {v for k, v in last.items() if k not in won} <= {None, "Other"}
