"""Replays of the returns feed: how the count developed while reports came in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from votelens.operators.aggregates import label_winner
from votelens.plans import recipe as R
from votelens.plans.preparation import LATEST_ORDER, UNIT_KEY, Study, corrected_returns, district_number

VOTES = ("total_votes", "dem", "rep", "other")
PLACE = ("state", "district")


def vote_changes(typed: DataFrame) -> DataFrame:
    """What every report changes in the count of its district: ``units`` with votes and their votes.

    A report replaces the one before it of the same reporting unit.  One without votes
    takes the unit out of the count.  Of reports of one unit and time the largest stands.
    Reports without a time or a district number are left out.
    """
    reports = typed.filter(F.col("reported_at").isNotNull()).select(*UNIT_KEY, *LATEST_ORDER)
    # The sort puts equal times next to each other, so the last of them is seen without another shuffle.
    unit = Window.partitionBy(*UNIT_KEY).orderBy(*LATEST_ORDER)
    standing = reports.withColumn("_next", F.lead("reported_at").over(unit)).filter(
        ~F.col("reported_at").eqNullSafe(F.col("_next")))
    counted = F.coalesce(F.col("total_votes") > 0, F.lit(False))
    now = {"units": counted.cast("long")} | {c: F.when(counted, F.col(c)).otherwise(0) for c in VOTES}
    before = Window.partitionBy(*UNIT_KEY).orderBy("reported_at")
    rows = corrected_returns(standing).select(*UNIT_KEY, "reported_at", *(v.alias(c) for c, v in now.items()))
    changes = rows.select("state", district_number().alias("district"), "reported_at",
                          *((F.col(c) - F.lag(c, 1, 0).over(before)).alias(c) for c in now))
    return changes.filter(F.col("district").isNotNull())


def leads(changes: DataFrame) -> DataFrame:
    """The count of every district after each time at which reports came in, and who leads it."""
    sums = ("units", *VOTES)
    at_once = changes.repartition(*PLACE).groupBy(*PLACE, "reported_at").agg(*(F.sum(c).alias(c) for c in sums))
    so_far = Window.partitionBy(*PLACE).orderBy("reported_at").rowsBetween(Window.unboundedPreceding, 0)
    count = at_once.select(*PLACE, "reported_at", *(F.sum(c).over(so_far).alias(c) for c in sums))
    shares = count.select(*PLACE, "reported_at", F.when(F.col("units") > 0, F.col("total_votes")).alias("votes"), *(
        F.when(F.col("units") > 0, F.try_divide(F.col(c).cast("double"), F.col("total_votes").cast("double"))).alias(name)
        for name, c in zip(R.SHARE_COLUMNS, ("dem", "rep", "other"))))
    named = label_winner(shares, R.SHARE_COLUMNS, R.PARTY_NAMES, R.POSITIVE_PARTY, winner_col="leader")
    return named.withColumn("leader", F.when(F.col("votes").isNotNull(), F.col("leader")))


def lead_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every moment at which the lead in a district changed hands, with the count at that moment.

    ``previous`` and ``leader`` are null while no unit of the district has votes.
    """
    in_time = Window.partitionBy(*PLACE).orderBy("reported_at")
    changed = leads(vote_changes(Study(spark, data_dir).typed_returns)).withColumn("previous", F.lag("leader").over(in_time))
    return changed.filter(~F.col("leader").eqNullSafe(F.col("previous"))).select(
        *PLACE, "reported_at", "previous", "leader", "votes", *R.SHARE_COLUMNS)
