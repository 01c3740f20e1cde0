"""Mix documents of several sources to target weights by weighted sampling without replacement.

Each source gets a token budget.  As many complete epochs of the source as fit are
taken first.  The rest of the budget is filled in the order of exponential keys: a
document of weight ``w`` gets the key ``-ln(u) / w`` with ``u`` a random number of its
own, so that heavier documents tend to come first.  Running totals of document sizes
in that order tell where the budget ends.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from votelens.operators.joins import broadcast_if_small
from votelens.sources.stages import checkpoint_root

PART_ROWS = 1000
MOST_SOURCES = 10_000  # up to so many, what is known of the sources is sent to every task

WORDS = r"[^\x20\x09-\x0D]+"


def word_count(text: str | Column) -> Column:
    """Number of words between white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def letter_share(text: str | Column) -> Column:
    """Share of letters and white space in a text, a plain measure of its quality; 0 for none."""
    text = F.col(text) if isinstance(text, str) else text
    kept = F.length(F.regexp_replace(text, r"[^\p{L}\s]+", ""))
    return F.coalesce(F.try_divide(kept, F.length(text)), F.lit(0.0))


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``target`` for every row of ``(source, source_size)``, whose other columns are kept.

    Sources in order of their names, null last, get the weights in turn.  A target
    that would exceed ``most`` times its source is set to that, and the excess goes to
    the others by weight.  The result is ``least(level * weight, most * source_size)``
    with one level for all: sources are filled up in the order in which they hit
    their limits, and the level follows from those that do not.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(named) - 1) % len(weights)
    table = (sizes.withColumn("weight", F.get(F.array(*map(F.lit, map(float, weights))), turn))
             .withColumn("limit", F.lit(float(most)) * F.col("source_size")))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    filled = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    wanted = F.lit(float(share)) * F.sum("source_size").over(everything)
    level = (wanted - filled) / open_weight
    table = table.withColumn("level", F.when(level * F.col("weight") <= F.col("limit"), level))
    level = F.coalesce(F.max_by("level", F.when(F.col("level").isNotNull(), -F.col("limit") / F.col("weight")))
                       .over(everything), F.lit(float("inf")))
    return table.select(*sizes.columns, F.least(level * F.col("weight"), "limit").alias("target"))


def mix_sources(documents: DataFrame, size: Column, weight: Column, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
                most: float = 2.0, seed: int = 1, id_column: str = "doc_id", source_column: str = "source") -> DataFrame:
    """``row`` (all columns of the document), ``size``, ``source_size``, ``target`` and ``copies`` of every document.

    ``copies`` says how often the document is taken: the complete epochs of its source,
    and once more if it comes before the end of the budget.  The last document is taken
    if that brings the source closer to its target.  Null sources form a source of their
    own; a null or non-positive weight counts as the smallest.  Empty documents are taken
    like others and use no budget.  Keys depend on ids alone, so reruns agree.
    """
    checkpoint_root(documents.sparkSession)
    row = F.struct(*(documents[c] for c in documents.columns))
    heavy = F.greatest(F.coalesce(weight, F.lit(0.0)).cast("double"), F.lit(0.01))
    rows = documents.select(row.alias("row"), size.cast("long").alias("size"), heavy.alias("weight"))
    # "name" is never null, so that rows stay where they are when small tables join them by it
    name = F.coalesce(F.concat(F.lit("="), F.col(f"row.{source_column}").cast("string")), F.lit(""))
    rows = rows.withColumn("name", name)
    drawn = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), f"row.{id_column}"), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    rows = (rows.withColumn("key", -F.ln(drawn) / F.col("weight"))
            .withColumn("grade", F.round(F.log2("weight") * 2)))

    # The expected share of a source's keys below a key, by which its documents are dealt into even parts.
    grades = rows.groupBy("name", "grade").agg(F.count("*").alias("n"), F.sum("size").alias("size"))
    sources = (grades.groupBy("name").agg(F.sum("size").alias("source_size"), F.sum("n").alias("n"),
                                          F.sort_array(F.collect_list(F.struct("grade", "n"))).alias("grades"))
               .withColumn("source", F.expr("if(name = '', null, substr(name, 2))")).checkpoint())
    targets = source_targets(sources.select("source", "source_size", "name"), weights, share, most)
    plan = sources.select("name", "n", "grades").join(targets.drop("source"), "name").checkpoint()
    rows = rows.join(broadcast_if_small(plan, MOST_SOURCES), "name").drop("grade", "weight")
    below = F.reduce("grades", F.lit(0.0), lambda total, g: total + g["n"] * (
        1 - F.exp(-F.col("key") * F.pow(F.lit(2.0), g["grade"] / 2)))) / F.col("n")
    rows = rows.withColumn("part", F.floor(below * F.ceil(F.col("n") / PART_ROWS))).drop("grades", "n")

    before = Window.partitionBy("name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("name", "part").agg(F.sum("size").alias("before"))
    parts = parts.withColumn("before", F.coalesce(F.sum("before").over(before), F.lit(0)))
    running = F.sum("size").over(Window.partitionBy("name", "part").orderBy("key", "size", "row")
                                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = rows.withColumn("running", running).join(parts, ["name", "part"])
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(1))
    budget = F.col("target") - epochs * F.col("source_size")
    middle = F.col("before") + F.col("running") - F.col("size") / 2
    more = ((budget > 0) & (middle <= budget)).cast("long")
    return rows.select("row", "size", "source_size", "target", (epochs + more).cast("int").alias("copies"))
