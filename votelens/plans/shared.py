"""Materialised inputs shared by the modelling and reporting jobs of one session.

Model fitting and curve building read the county analysis table many times.
It is built once per version of the input files and Spark application, written as a
reliable checkpoint under ``spark.checkpoint.dir`` (lineage cut, survives lost
executors), and reused by every later job of the session.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Hashable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from votelens.operators import sampling
from votelens.plans import recipe as R
from votelens.plans.preparation import Study, table_path
from votelens.sources.stages import checkpoint_root, file_version

SOURCES = ("vote_returns", "survey_cells", "census_counts", "land_areas", "state_codes")


class Once:
    """Makes each named thing once, however many threads ask for it; those that come later wait."""

    def __init__(self) -> None:
        self._made: dict[Hashable, Any] = {}
        self._locks: dict[Hashable, threading.RLock] = {}

    def __call__(self, name: Hashable, make: Callable[[], Any]) -> Any:
        with self._locks.setdefault(name, threading.RLock()):
            if name not in self._made:
                self._made[name] = make()
            return self._made[name]


_ONCE = Once()


def remember(spark: SparkSession, data_dir: str, name: Hashable, make: Callable[[], Any]) -> Any:
    """``make()``, remembered for the session as long as the input files stay the same."""
    files = tuple(file_version(spark, table_path(data_dir, source)) for source in SOURCES)
    return _ONCE((spark.sparkContext.applicationId, data_dir.rstrip("/"), files, name), make)


TASK_ROWS = 2000  # fewer rows are not worth a task of their own


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the checkpoint folder, spread over the session's shuffle partitions.

    Model fits scan it again and again, so a small table is read by fewer tasks.
    """
    checkpoint_root(df.sparkSession)
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = df.repartition(parts).checkpoint(eager=True)
    return rows.coalesce(max(1, min(parts, rows.count() // TASK_ROWS)))


def county_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return remember(spark, data_dir, "county_table", lambda: stored(Study(spark, data_dir).county_table))


def district_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return remember(spark, data_dir, "district_table", lambda: stored(Study(spark, data_dir).district_table))


def county_split(spark: SparkSession, data_dir: str, seed: int = R.SPLIT_SEED) -> DataFrame:
    """The county table with the study's stratified 70/30 ``split`` column."""
    return remember(spark, data_dir, ("county_split", seed), lambda: stored(sampling.stratified_split(
        county_table(spark, data_dir), ["fipscode"], R.LABEL, R.TRAIN_RATIO, seed)))


def district_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The district table with a stratified 70/30 ``split`` column."""
    return remember(spark, data_dir, "district_split", lambda: stored(sampling.stratified_split(
        district_table(spark, data_dir), ["state", "district"], R.LABEL, R.TRAIN_RATIO, R.SPLIT_SEED)))


def district_three_way_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The district table with 70 % training, 15 % validation and 15 % test rows in column ``split``."""
    return remember(spark, data_dir, "district_three_way_split", lambda: stored(sampling.three_way_split(
        district_table(spark, data_dir), ["state", "district"], (0.7, 0.15), R.THREE_WAY_SEED)))


def stand_in_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored rows for the evaluation reports: the rural share as a score of Republican wins."""
    return county_split(spark, data_dir).select(
        "fipscode", "split", F.col(R.LABEL), F.col("rural_prop").alias("score")
    )
