"""Exploration reports on the analysis tables: profiles, shapes, screens, correlations, distributions,
and the fitted transforms (Box-Cox, standardisation, dummy coding) the models use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from votelens.operators import stats
from votelens.operators import transforms as tf
from votelens.plans import recipe as R
from votelens.plans.preparation import Study
from votelens.plans.shared import county_split, county_table, district_table
from votelens.sources.stages import StageStore

INPUTS = list(R.INPUTS)
LABEL = R.LABEL


def describe_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.describe_schema(county_table(spark, data_dir))


def profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.profile_numeric(county_table(spark, data_dir), list(R.KEPT_TOTALS) + INPUTS)


def profile_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = Study(spark, data_dir).clean_returns
    return stats.profile_categorical(clean, ["state", "county", "fipscode", "office", "district"])


def moment_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.moment_stats(county_table(spark, data_dir), INPUTS)


def welch_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.welch_screen(county_table(spark, data_dir), INPUTS, LABEL).select(
        "column", "mean0", "mean1", "t", "df", "p_value", "rank")


def auc_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.auc_screen(county_table(spark, data_dir), INPUTS, LABEL)


def binned_auc_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.binned_auc_screen(county_table(spark, data_dir), INPUTS, LABEL)


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    probs = [i / 10 for i in range(1, 10)] + [0.25, 0.75]
    return stats.approx_quantiles(county_table(spark, data_dir), INPUTS, probs)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.correlation_matrix(district_table(spark, data_dir), [LABEL, "rep_prop", *INPUTS])


def correlation_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.correlation_order(correlation_matrix(spark, data_dir), LABEL)


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.box_stats(county_table(spark, data_dir), INPUTS, LABEL)


def density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.density_curve(county_table(spark, data_dir), INPUTS, LABEL)


def boxcox_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-Cox powers fitted on the training rows."""
    train = county_split(spark, data_dir).filter(F.col("split") == "train")
    return tf.boxcox_fit(train, INPUTS)


def boxcox_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The county table with training-fitted powers applied to all rows."""
    return tf.boxcox_apply(county_table(spark, data_dir), boxcox_fit(spark, data_dir))


def boxcox_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    return boxcox_table(spark, data_dir)


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    split = county_split(spark, data_dir).select("fipscode", "split")
    table = boxcox_table(spark, data_dir).join(split, "fipscode")
    out = tf.standardize(table, INPUTS, fit_on=F.col("split") == "train")
    return out.select("fipscode", "split", *INPUTS)


def dummy_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    return tf.dummy_encode(county_table(spark, data_dir), "state", keep=["fipscode"])


def shape_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skewness and kurtosis per feature before and after Box-Cox (powers fitted on all rows), ranked."""
    table = county_table(spark, data_dir)
    transformed = tf.boxcox_apply(table, tf.boxcox_fit(table, INPUTS))
    parts = []
    for stage, df in (("raw", table), ("boxcox", transformed)):
        mom = stats.central_moments(stats.to_long(df, INPUTS), ["column"])
        parts.append(mom.select(F.lit(stage).alias("stage"), "column", "skewness", "kurtosis"))
    both = parts[0].unionByName(parts[1])
    ranked = stats.rank_by(both, "skewness", out="skew_rank", by=["stage"])
    return stats.rank_by(ranked, "kurtosis", out="kurt_rank", by=["stage"]).select(
        "stage", "column", "skewness", "kurtosis", "skew_rank", "kurt_rank")


def shapes_around_boxcox(table: DataFrame, cols: list[str]) -> DataFrame:
    """Per column its skewness and kurtosis, the transform that Box-Cox suggests, and both measures after it.

    Columns before and after their transform are stacked, so one pass measures both.
    """
    powers = tf.boxcox_fit(table, cols)
    changed = [r["column"] for r in powers.filter(F.col("transform") != "none").collect()]
    after = {c: f"{c} after" for c in changed}
    both = tf.boxcox_apply(table.select(*cols, *(F.col(c).alias(f"{c} before") for c in cols)), powers).select(
        *(F.col(f"{c} before").alias(c) for c in cols), *(F.col(c).alias(name) for c, name in after.items()))
    moments = stats.central_moments(stats.to_long(both, [*cols, *after.values()]), ["column"])
    before = moments.select("column", "skewness", "kurtosis")
    later = before.toDF("_after", "_skewness", "_kurtosis")
    same = F.col("transform") == "none"
    return (powers.join(before, "column", "left")
            .join(later, F.concat("column", F.lit(" after")) == F.col("_after"), "left")
            .select("column", "skewness", "kurtosis", "transform",
                    F.when(same, F.col("skewness")).otherwise(F.col("_skewness")).alias("skewness_after"),
                    F.when(same, F.col("kurtosis")).otherwise(F.col("_kurtosis")).alias("kurtosis_after")))


def screen_features(table: DataFrame, correlations: DataFrame, cols: list[str], label: str) -> DataFrame:
    """One row per column: how it goes with the label, and its shape before and after Box-Cox.

    A measure that the rows do not define, such as a test against an empty class, is null.
    """
    with_label = correlations.filter(F.col("x") == label).select(F.col("y").alias("column"), F.col("r").alias("r_label"))
    return (shapes_around_boxcox(table, cols)
            .join(with_label, "column", "left")
            .join(stats.welch_screen(table, cols, label).select("column", "t", "p_value"), "column", "left")
            .join(stats.auc_screen(table, cols, label).select("column", "auc"), "column", "left")
            .select("column", "r_label", "t", "p_value", "auc", "skewness", "kurtosis", "transform",
                    "skewness_after", "kurtosis_after"))


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole exploration of both analysis tables.

    Profiles, correlations, box plot numbers and density curves of each grain are written as stage
    tables named ``exploration_<grain>_<content>``; the report itself screens every feature.
    """
    store = StageStore(spark, data_dir)
    parts = []
    for grain, table in (("county", county_table(spark, data_dir)), ("district", district_table(spark, data_dir))):
        store.write(f"exploration_{grain}_profile", stats.profile_numeric(table, list(R.KEPT_TOTALS) + INPUTS))
        correlations = store.write(f"exploration_{grain}_correlations",
                                   stats.correlation_matrix(table, [LABEL, "rep_prop", *INPUTS]))
        store.write(f"exploration_{grain}_boxes", stats.box_stats(table, INPUTS, LABEL))
        store.write(f"exploration_{grain}_densities", stats.density_curve(table, INPUTS, LABEL))
        parts.append(screen_features(table, correlations, INPUTS, LABEL).select(F.lit(grain).alias("grain"), "*"))
    return store.write("exploration_report", parts[0].unionByName(parts[1]))
