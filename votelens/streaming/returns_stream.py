"""District shares kept current as returns arrive, with Structured Streaming.

The feed is read as a file stream in any order.  Each micro-batch is typed and
handed to :class:`SharesUpdater`, which

1. merges the batch into the keyed current-units table: per reporting unit the
   largest report by (reported_at, total_votes, dem, rep, other) wins, so
   repeated, late and out-of-order reports all land correctly and no
   watermark ever drops a report;
2. recomputes the shares of only the districts the batch touched, from the
   merged units; and
3. replaces those districts' rows in the shares table.

Both tables are versioned stage tables.  A version is tagged with its batch
id; a batch that Spark replays after a restart finds its version committed
and is skipped, and the stream's checkpoint records which files were read, so
a stopped and restarted stream ends with the same table as an uninterrupted
one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from votelens.functions.expressions import abs_margin
from votelens.plans.preparation import clean_returns, district_number, winners
from votelens.plans.upsert import merge_latest
from votelens.sources.returns import RAW_RETURNS_SCHEMA, TYPED_RETURNS_SCHEMA, type_returns
from votelens.sources.stages import checkpoint_root, committed_versions, dataset_id, file_version, is_folder, read_latest

UNITS = "stream_current_units"
SHARES = "stream_district_shares"
SHARES_SCHEMA = ("state string, district int, dem_prop double, rep_prop double, other_prop double, "
                 "party_winner string, rep_won int, margin double")


def district_shares(units: DataFrame) -> DataFrame:
    """District shares, winner, label and margin from current units."""
    clean = clean_returns(units).withColumn("_district", district_number()).filter(F.col("_district").isNotNull())
    return winners(clean, ["state", "_district"], ["state", "district"]).withColumn(
        "margin", abs_margin("rep_prop", "dem_prop"))


class SharesUpdater:
    """``foreachBatch`` handler that maintains the units and shares tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _write(self, name: str, df: DataFrame, batch_id: int) -> None:
        df.write.mode("errorifexists").parquet(f"{self._path(name)}/v{batch_id:015d}")

    def _done(self, name: str, batch_id: int) -> bool:
        return f"v{batch_id:015d}" in committed_versions(self.spark, self._path(name))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        if self._done(SHARES, batch_id):
            return
        if not self._done(UNITS, batch_id):
            units = read_latest(spark, self._path(UNITS), TYPED_RETURNS_SCHEMA)
            merged = merge_latest(units, batch.select(*[f.name for f in TYPED_RETURNS_SCHEMA.fields]))
            self._write(UNITS, merged, batch_id)
        units = spark.read.schema(TYPED_RETURNS_SCHEMA).parquet(f"{self._path(UNITS)}/v{batch_id:015d}")
        touched = batch.withColumn("_district", district_number()).select(
            "state", F.col("_district").alias("district")).distinct()
        touched_units = units.withColumn("_district", district_number()).join(
            touched.withColumnRenamed("district", "_district"), ["state", "_district"], "left_semi"
        ).drop("_district")
        fresh = district_shares(touched_units)
        shares = read_latest(spark, self._path(SHARES))
        if shares is None:
            shares = spark.createDataFrame([], SHARES_SCHEMA)
        kept = shares.join(touched, ["state", "district"], "left_anti")
        self._write(SHARES, kept.unionByName(fresh.select(*kept.columns)), batch_id)


def run_shares_stream(spark: SparkSession, feed_path: str, root: str, checkpoint: str,
                      files_per_trigger: int | None = None, file_glob: str | None = None) -> DataFrame:
    """Process everything available in the feed folder (``availableNow``) and return the shares table.

    ``file_glob`` limits the stream to matching file names in the folder.
    """
    reader = spark.readStream.schema(RAW_RETURNS_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    typed = type_returns(reader.parquet(feed_path))
    query = (typed.writeStream.foreachBatch(SharesUpdater(spark, root))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    shares = read_latest(spark, f"{root}/{SHARES}")
    return shares if shares is not None else spark.createDataFrame([], SHARES_SCHEMA)


def returns_stream_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """District shares of the returns feed, maintained by the restartable stream.

    A folder's new files are read as they come.  Spark never reads a path twice, so a feed in one file,
    which is only ever replaced, gets a new stream and new tables with every version.
    """
    base = f"{checkpoint_root(spark)}/votelens-streams/{dataset_id(data_dir)}"
    table = f"{data_dir.rstrip('/')}/vote_returns.parquet"
    if is_folder(spark, table):
        return run_shares_stream(spark, table, f"{base}/tables", f"{base}/checkpoint")
    base = f"{base}/{'-'.join(map(str, file_version(spark, table)))}"
    return run_shares_stream(spark, data_dir.rstrip("/"), f"{base}/tables", f"{base}/checkpoint",
                             file_glob="vote_returns.parquet")
