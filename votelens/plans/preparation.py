"""Preparation: returns feed and census extracts to the county and district analysis tables.

:class:`Study` holds the lazily built DataFrames of one input folder.  Each
property is one declarative plan; Catalyst prunes columns and pushes filters
into the Parquet scans, and nothing is computed until a job writes or returns
a result.  The module-level functions are the jobs, one per report, each
taking ``(spark, data_dir)``.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from votelens.functions.expressions import (
    abs_margin,
    any_missing,
    before_first,
    truncated_int,
    utc_date,
    zero_pad,
)
from votelens.operators.aggregates import group_shares, label_winner, observed_levels
from votelens.operators.features import area_features
from votelens.operators.joins import broadcast_if_small, reconcile
from votelens.operators.rows import (
    complete_rows,
    incomplete_rows,
    latest_by_key,
    numeric_flags,
    patch_where,
)
from votelens.plans import recipe as R
from votelens.plans.upsert import merge_latest, upsert_feed
from votelens.sources import census, returns
from votelens.sources.stages import StageStore

UNIT_KEY = ("state", "fipscode", "district", "office")
LATEST_ORDER = ("reported_at", "total_votes", "dem", "rep", "other")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def corrected_returns(returns: DataFrame) -> DataFrame:
    """Apply the feed's correction and fill missing party votes with 0."""
    patched = patch_where(
        returns,
        (F.col("state") == R.PATCH_STATE) & (F.col("district") == R.PATCH_DISTRICT),
        {"dem": F.col("other"), "other": F.lit(None).cast("long")},
    )
    return patched.fillna(0, ["dem", "rep", "other"])


def clean_returns(latest: DataFrame) -> DataFrame:
    """Apply the feed's correction, fill missing party votes with 0 and keep rows with votes."""
    return corrected_returns(latest).filter(F.col("total_votes") > 0)


def winners(clean: DataFrame, keys: list, key_names: list[str]) -> DataFrame:
    """Shares, winner and label per group; groups won by a third party are dropped."""
    shares = group_shares(
        clean, keys, dict(zip(R.SHARE_COLUMNS, ("dem", "rep", "other"))), "total_votes"
    ).toDF(*key_names, *R.SHARE_COLUMNS)
    labelled = label_winner(shares, R.SHARE_COLUMNS, R.PARTY_NAMES, R.POSITIVE_PARTY)
    return labelled.filter(F.col("party_winner").isin(*R.MAJOR_PARTIES))


def district_number(district: str = "district", state: str = "state"):
    """District as an int: 0 for single-seat states, else the number truncated."""
    return F.when(F.col(state).isin(*R.AT_LARGE_STATES), F.lit(0)).otherwise(truncated_int(district))


def county_number(fipscode: str = "fipscode"):
    """County code as a long, so codes with and without the leading zero meet."""
    c = F.col(fipscode)
    return F.when(c.rlike(r"^[0-9]+$"), c.try_cast("long"))


class Study:
    """The election study's tables for one input folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    # ---- sources -----------------------------------------------------------------
    @cached_property
    def raw_returns(self) -> DataFrame:
        return returns.read_raw_returns(self.spark, table_path(self.data_dir, "vote_returns"))

    @cached_property
    def survey(self) -> DataFrame:
        return census.read_survey(self.spark, table_path(self.data_dir, "survey_cells"))

    @cached_property
    def counts(self) -> DataFrame:
        return census.read_counts(self.spark, table_path(self.data_dir, "census_counts"))

    @cached_property
    def areas(self) -> DataFrame:
        return census.read_areas(self.spark, table_path(self.data_dir, "land_areas"))

    @cached_property
    def state_codes(self) -> DataFrame:
        return census.read_state_codes(self.spark, table_path(self.data_dir, "state_codes"))

    # ---- returns -----------------------------------------------------------------
    @cached_property
    def typed_returns(self) -> DataFrame:
        return returns.type_returns(self.raw_returns)

    @cached_property
    def quarantined_returns(self) -> DataFrame:
        return returns.quarantine_returns(self.raw_returns)

    @cached_property
    def latest_returns(self) -> DataFrame:
        return latest_by_key(self.typed_returns, UNIT_KEY, LATEST_ORDER)

    @cached_property
    def clean_returns(self) -> DataFrame:
        return clean_returns(self.latest_returns)

    @cached_property
    def district_winners(self) -> DataFrame:
        clean = self.clean_returns.withColumn("_district", district_number()).filter(
            F.col("_district").isNotNull()
        )
        return winners(clean, ["state", "_district"], ["state", "district"])

    @cached_property
    def county_winners(self) -> DataFrame:
        clean = self.clean_returns.withColumn("_fips", county_number()).filter(F.col("_fips").isNotNull())
        return winners(clean, ["state", "_fips"], ["state", "fipscode"])

    # ---- census ------------------------------------------------------------------
    def features(self, geography: str, keep_name: bool = False) -> DataFrame:
        return area_features(
            self.survey, self.counts, self.areas, R.feature_spec(geography), geography,
            R.SURVEY_YEAR, R.COUNTS_YEAR, R.TOTAL_POP_CELL, R.RURAL_POP_CELL, keep_name=keep_name,
        )

    @cached_property
    def county_features(self) -> DataFrame:
        return self.features(R.COUNTY)

    @cached_property
    def district_features(self) -> DataFrame:
        return self.features(R.DISTRICT)

    @cached_property
    def state_code_lookup(self) -> DataFrame:
        return census.state_code_lookup(self.state_codes)

    # ---- analysis tables ---------------------------------------------------------
    @cached_property
    def county_joined(self) -> DataFrame:
        """County winners joined to their features, before the completeness filter."""
        statewide = [int(c) for c in R.STATEWIDE_CODES]
        left = self.county_winners.filter(~F.col("fipscode").isin(*statewide))
        right = self.features(R.COUNTY, keep_name=True).withColumn("_fips", F.col("geoid").try_cast("long"))
        joined = left.join(right, left["fipscode"] == right["_fips"], "inner")
        return joined.select(
            "state", before_first("name", ",").alias("county"), left["fipscode"],
            *R.OUTCOME_COLUMNS, *R.FEATURE_COLUMNS,
        )

    @cached_property
    def county_table(self) -> DataFrame:
        return complete_rows(self.county_joined)

    @cached_property
    def district_keyed(self) -> DataFrame:
        """District winners with the survey's area code: state code, then the padded district."""
        lookup = broadcast_if_small(self.state_code_lookup, 100_000)
        return self.district_winners.join(lookup, "state", "inner").withColumn(
            "geoid", F.concat(F.col("state_code"), zero_pad(F.col("district").cast("string"), 2))
        ).drop("state_code")

    @cached_property
    def district_joined(self) -> DataFrame:
        """Full join of keyed winners and district features, with the side each code came from."""
        return reconcile(self.district_keyed, self.district_features, "geoid")

    @cached_property
    def district_table(self) -> DataFrame:
        both = self.district_joined.filter(F.col("_status") == "both")
        cols = ["state", "district", *R.OUTCOME_COLUMNS, *R.FEATURE_COLUMNS]
        return complete_rows(both.select(*cols))


# ---- jobs -----------------------------------------------------------------------

def ingest_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed returns; rows whose counts are not whole numbers go to the quarantine stage."""
    study = Study(spark, data_dir)
    stages = StageStore(spark, data_dir)
    stages.write("returns_quarantine", study.quarantined_returns)
    return stages.write("typed_returns", study.typed_returns)


def ingest_csv_returns(spark: SparkSession, path: str) -> DataFrame:
    """Typed returns from CSV files without report times; records that cannot be typed go to the quarantine stage."""
    raw = returns.read_raw_returns_csv(spark, path)
    stages = StageStore(spark, path)
    stages.write("returns_quarantine", returns.quarantine_returns(raw))
    return stages.write("typed_returns", returns.type_returns(raw).drop(returns.TIME_COLUMN))


def latest_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current row per reporting unit, merged into the stored current-returns table."""
    return upsert_feed(spark, data_dir, Study(spark, data_dir).typed_returns)


def clean_returns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    study = Study(spark, data_dir)
    stages = StageStore(spark, data_dir)
    stages.write("returns_gaps", returns_gaps(study.latest_returns))
    return stages.write("clean_returns", study.clean_returns)


def returns_gaps(df: DataFrame) -> DataFrame:
    """Missing counts per vote column, reported before they are filled with 0."""
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in ("total_votes", "dem", "rep", "other")])


def district_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    study = Study(spark, data_dir)
    return StageStore(spark, data_dir).write("district_winners", study.district_winners)


def county_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    study = Study(spark, data_dir)
    return StageStore(spark, data_dir).write("county_winners", study.county_winners)


def district_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who won each district, with what shares and by what margin."""
    return Study(spark, data_dir).district_winners.withColumn(
        "margin", abs_margin("rep_prop", "dem_prop")
    )


def returns_gap_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows with a missing identifying field, with a missing vote field, and all rows."""
    typed = Study(spark, data_dir).typed_returns
    ids = F.lit(False)
    for c in returns.TEXT_COLUMNS:
        ids = ids | F.col(c).isNull()
    votes = F.col("total_votes").isNull() | F.col("dem").isNull() | F.col("rep").isNull()
    counts = typed.agg(
        F.count_if(ids).alias("ids"), F.count_if(votes).alias("votes"), F.count(F.lit(1)).alias("rows")
    )
    return counts.unpivot([], ["ids", "votes", "rows"], "check", "rows")


def report_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state and UTC day, reporting units whose final report came that day, and the running share."""
    latest = Study(spark, data_dir).latest_returns
    per_day = latest.groupBy("state", utc_date("reported_at").alias("report_date")).agg(
        F.count(F.lit(1)).alias("units")
    )
    running = Window.partitionBy("state").orderBy("report_date").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("state")
    return per_day.select(
        "state", "report_date", "units",
        F.sum("units").over(running).alias("cumulative_units"),
        (F.sum("units").over(running) / F.sum("units").over(whole)).alias("share_final"),
    )


def winner_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    study = Study(spark, data_dir)
    parts = []
    for grain, df in (("district", study.district_winners), ("county", study.county_winners)):
        levels = observed_levels(df, "party_winner", R.PARTY_NAMES)
        parts.append(levels.select(F.lit(grain).alias("grain"), "party_winner", "position", "rows"))
    return parts[0].unionByName(parts[1])


def state_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state: seats and counties won by each party, statewide shares and the state name."""
    study = Study(spark, data_dir)
    statewide = F.col("fipscode").isin(*R.STATEWIDE_CODES)
    shares = study.clean_returns.filter(~statewide).groupBy("state").agg(
        F.sum("dem").alias("_dem"), F.sum("rep").alias("_rep"), F.sum("total_votes").alias("_total")
    )

    def wins(df: DataFrame, prefix: str) -> DataFrame:
        return df.groupBy("state").agg(
            F.count_if(F.col("party_winner") == "Republican").alias(f"{prefix}_rep"),
            F.count_if(F.col("party_winner") == "Democrat").alias(f"{prefix}_dem"),
        )

    names = broadcast_if_small(study.state_codes.groupBy("state").agg(F.max("state_name").alias("state_name")),
                               100_000)
    states = study.clean_returns.select("state").distinct()
    out = (
        states.join(names, "state", "left")
        .join(wins(study.district_winners, "districts"), "state", "left")
        .join(wins(study.county_winners, "counties"), "state", "left")
        .join(shares, "state", "left")
    )
    return out.select(
        "state", "state_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ("districts_rep", "districts_dem", "counties_rep", "counties_dem")],
        F.try_divide(F.col("_dem").cast("double"), F.col("_total").cast("double")).alias("dem_share"),
        F.try_divide(F.col("_rep").cast("double"), F.col("_total").cast("double")).alias("rep_share"),
    )


def survey_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    study = Study(spark, data_dir)
    return census.survey_table(study.survey, R.COUNTY, R.SURVEY_YEAR, ["B01001_001", "B19013_001", "B19083_001"])


def census_counts_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    study = Study(spark, data_dir)
    return census.counts_table(study.counts, R.COUNTS_YEAR, [R.TOTAL_POP_CELL, R.RURAL_POP_CELL])


def land_area_sqmi(spark: SparkSession, data_dir: str) -> DataFrame:
    return census.land_area_sqmi(Study(spark, data_dir).areas)


def state_code_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return Study(spark, data_dir).state_code_lookup


def survey_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    return census.survey_repeats(Study(spark, data_dir).survey)


def county_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return Study(spark, data_dir).county_features


def district_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return Study(spark, data_dir).district_features


def county_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """County analysis table; the incomplete rows are listed to a stage before they are dropped."""
    study = Study(spark, data_dir)
    stages = StageStore(spark, data_dir)
    study.__dict__["county_joined"] = stages.write("county_joined", study.county_joined)
    stages.write("county_incomplete", incomplete_areas_of(study))
    return stages.write("county_table", study.county_table)


def incomplete_areas_of(study: Study) -> DataFrame:
    joined = study.county_joined
    return incomplete_rows(joined, names_col="missing").select("fipscode", "state", "missing")


def incomplete_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return incomplete_areas_of(Study(spark, data_dir))


def district_reconcile_of(study: Study) -> DataFrame:
    joined = study.district_joined
    cols = ["state", "district", *R.OUTCOME_COLUMNS, *R.FEATURE_COLUMNS]
    return joined.select(
        "geoid", F.col("_status").alias("status"), any_missing(numeric_flags(joined, cols)).alias("incomplete")
    )


def district_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    return district_reconcile_of(Study(spark, data_dir))


def district_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """District analysis table; unmatched codes of both sides are listed to a stage first."""
    study = Study(spark, data_dir)
    stages = StageStore(spark, data_dir)
    study.__dict__["district_joined"] = stages.write("district_joined", study.district_joined)
    stages.write("district_unmatched", district_reconcile_of(study).filter(F.col("status") != "both"))
    return stages.write("district_table", study.district_table)



BUILD_ORDER = (
    "ingest_returns", "latest_returns", "clean_returns", "district_winners", "county_winners",
    "county_features", "district_features", "county_table", "district_table",
)


def build_analysis_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole preparation: every stage table written (a new version replaces the old one for
    readers), the quarantine, gap, incomplete and unmatched reports written, and one row per
    table with its row count."""
    study = Study(spark, data_dir)
    stages = StageStore(spark, data_dir)
    stages.write("returns_quarantine", study.quarantined_returns)
    written = {"ingest_returns": stages.write("typed_returns", study.typed_returns)}
    latest = stages.write("current_returns", merge_latest(None, written["ingest_returns"]))
    written["latest_returns"] = latest
    stages.write("returns_gaps", returns_gaps(latest))
    clean = stages.write("clean_returns", clean_returns(latest))
    written["clean_returns"] = clean
    # Later stages read the stored clean returns, so each stage starts from a short lineage.
    staged = Study(spark, data_dir)
    staged.__dict__["clean_returns"] = clean
    written["district_winners"] = stages.write("district_winners", staged.district_winners)
    written["county_winners"] = stages.write("county_winners", staged.county_winners)
    staged.__dict__["district_winners"] = written["district_winners"]
    staged.__dict__["county_winners"] = written["county_winners"]
    written["county_features"] = stages.write("county_features", staged.county_features)
    written["district_features"] = stages.write("district_features", staged.district_features)
    staged.__dict__["district_features"] = written["district_features"]
    staged.__dict__["county_joined"] = stages.write("county_joined", staged.county_joined)
    stages.write("county_incomplete", incomplete_areas_of(staged))
    written["county_table"] = stages.write("county_table", staged.county_table)
    staged.__dict__["district_joined"] = stages.write("district_joined", staged.district_joined)
    stages.write("district_unmatched", district_reconcile_of(staged).filter(F.col("status") != "both"))
    written["district_table"] = stages.write("district_table", staged.district_table)
    rows = [(name, written[name].count()) for name in BUILD_ORDER]
    return spark.createDataFrame(rows, "table string, rows long")
