"""The current-returns table: an idempotent, order-free upsert of the cumulative feed.

Each application merges a batch of typed reports into the stored table and
keeps, per reporting unit, the largest report by (reported_at, total_votes,
dem, rep, other).  Because that choice is a maximum over a set, applying
batches in any order, in pieces, or more than once gives the same table; an
older report never replaces a newer one.  A stop during a write leaves an
uncommitted version folder that readers ignore, so a restart simply applies
the batch again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from votelens.operators.rows import latest_by_key
from votelens.sources.returns import TYPED_RETURNS_SCHEMA
from votelens.sources.stages import StageStore

CURRENT_TABLE = "current_returns"
UNIT_KEY = ("state", "fipscode", "district", "office")
LATEST_ORDER = ("reported_at", "total_votes", "dem", "rep", "other")


def merge_latest(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """The merged table of current rows and a batch of typed reports."""
    rows = batch if current is None else current.unionByName(batch)
    return latest_by_key(rows, UNIT_KEY, LATEST_ORDER)


def upsert_feed(spark: SparkSession, data_dir: str, batch: DataFrame, store: StageStore | None = None) -> DataFrame:
    """Merge ``batch`` into the stored current-returns table and return the new version."""
    store = store or StageStore(spark, data_dir)
    current = store.read(CURRENT_TABLE)
    if current is not None:
        current = current.select(*[current[f.name].cast(f.dataType) for f in TYPED_RETURNS_SCHEMA.fields])
    return store.write(CURRENT_TABLE, merge_latest(current, batch))
