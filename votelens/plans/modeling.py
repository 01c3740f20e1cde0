"""Model jobs of the study: logistic regression with BIC searches, pruned trees, forests and a
small network, all trained on the county analysis table with its stratified split."""

from __future__ import annotations

import uuid

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from votelens.models import bagged_forest, forest, logit, network
from votelens.models.classifier import Classifier
from votelens.operators import evaluation as ev
from votelens.operators import sampling
from votelens.plans import recipe as R
from votelens.plans.fits import FOREST_TREES, Fits, together
from votelens.plans.shared import county_split, county_table, remember, stored
from votelens.sources.stages import checkpoint_root

INPUTS = list(R.INPUTS)
LABEL = R.LABEL


def county_fits(spark: SparkSession, data_dir: str, seed: int = R.SPLIT_SEED, balanced: bool = False) -> Fits:
    """The classifiers of the county table, for one split; ``balanced`` cuts both classes to equal training rows."""
    def make() -> Fits:
        split = county_split(spark, data_dir, seed)
        if balanced:
            split = stored(sampling.downsample(split, ["fipscode"], LABEL, seed))
        return Fits(split, INPUTS, LABEL, "fipscode")
    return remember(spark, data_dir, ("county_fits", seed, balanced), make)


def logit_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the full logistic model on the 19 transformed inputs."""
    train = county_fits(spark, data_dir).transformed.filter(F.col("split") == "train")
    fit = logit.fit_many(train, INPUTS, LABEL, [INPUTS])[0]
    table = logit.coefficient_table(fit, logit.null_deviance(train, LABEL))
    return spark.createDataFrame(table, "term string, estimate double, std_error double, z double, p_value double, "
                                        "deviance double, null_deviance double, aic double, separated boolean")


def _steps_frame(spark: SparkSession, steps: list[logit.SearchStep]) -> DataFrame:
    rows = [(s.step, s.move, float(s.bic), ",".join(s.terms)) for s in steps]
    return spark.createDataFrame(rows, "step int, move string, bic double, terms string")


def stepwise_bic(spark: SparkSession, data_dir: str) -> DataFrame:
    return _steps_frame(spark, county_fits(spark, data_dir).search("both")[0])


def forward_bic(spark: SparkSession, data_dir: str) -> DataFrame:
    return _steps_frame(spark, county_fits(spark, data_dir).search("forward")[0])


def backward_bic(spark: SparkSession, data_dir: str) -> DataFrame:
    return _steps_frame(spark, county_fits(spark, data_dir).search("backward")[0])


def logit_choose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Odds ratios and importance of the terms of the search with the lowest validation error."""
    fits = county_fits(spark, data_dir)
    chosen = fits.regression()
    name = chosen.settings["search"]
    table = logit.coefficient_table(chosen.model, 0.0)
    table = table[table["term"] != logit.INTERCEPT].copy()
    table["search"] = name
    table["odds_ratio"] = np.exp(table["estimate"].to_numpy(dtype=float))
    table["importance"] = table["z"].abs()
    table = table.sort_values(["importance", "term"], ascending=[False, True])
    table["rank"] = range(1, len(table) + 1)
    table["valid_error"] = float(fits.searches_by_error()[name])
    return spark.createDataFrame(
        table[["search", "term", "estimate", "odds_ratio", "importance", "rank", "valid_error"]],
        "search string, term string, estimate double, odds_ratio double, importance double, rank int, "
        "valid_error double",
    )


def logit_choose_by_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation F1 of the three searches, each at its own tuned threshold, and which is the best."""
    fits = county_fits(spark, data_dir)
    chosen = fits.regression(by_f1=True).settings["search"]
    rows = [(name, ",".join(fits.searched()[name].terms), threshold, f1, name == chosen)
            for name, (threshold, f1) in fits.searches_by_f1().items()]
    return spark.createDataFrame(rows, "search string, terms string, threshold double, f1 double, chosen boolean")


# ---- trees ------------------------------------------------------------------------

def tree_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The node table of the unpruned tree."""
    nodes = county_fits(spark, data_dir).grown()[0].nodes
    rows = [(int(r.node_id), None if pd.isna(r.parent_id) else int(r.parent_id), int(r.depth), bool(r.is_leaf),
             int(r.n), int(r.n1), r.feature, None if pd.isna(r.threshold) else float(r.threshold))
            for r in nodes.itertuples()]
    return spark.createDataFrame(rows, "node_id int, parent_id int, depth int, is_leaf boolean, n long, n1 long, "
                                       "feature string, threshold double")


def tree_complexity_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Penalty, splits and relative training error of the nested subtrees."""
    path = county_fits(spark, data_dir).grown()[1]
    rows = [(k, float(cp), int(leaves) - 1, float(error))
            for k, (cp, leaves, error) in enumerate(zip(path.cp, path.leaves, path.rel_error))]
    return spark.createDataFrame(rows, "k int, cp double, nsplit int, rel_error double")


def tree_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten-fold cross-validated error of each subtree, relative to that of the root, with its standard error."""
    fits = county_fits(spark, data_dir)
    path = fits.grown()[1]
    n, root = path.n[path.levels[0][0]], path.root_error
    rows = [(k, errors, errors / root if root else None, float(np.sqrt(errors * (1 - errors / n)) / root) if root else None)
            for k, errors in enumerate(fits.tree_cross_validation())]
    return spark.createDataFrame(rows, "k int, errors long, xerror double, xstd double")


def tree_prune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, validation error and importance of the inputs of the subtree with the lowest error."""
    fits = county_fits(spark, data_dir)
    choice = fits.pruned()
    rows = [(name, choice.k, choice.leaves, choice.score, float(share)) for name, share in fits.grown()[1].importance(choice.k).items()]
    return spark.createDataFrame(rows, "feature string, k int, leaves int, valid_error double, importance double")


def tree_prune_by_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation F1 of every subtree at its own tuned threshold, and which is the best."""
    found, best = county_fits(spark, data_dir).pruned_by_f1()
    rows = [(c.k, c.leaves, c.threshold, c.score, c.k == best.k) for c in found]
    return spark.createDataFrame(rows, "k int, leaves int, threshold double, f1 double, chosen boolean")


def tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pruned tree as one rule per leaf, with the training and validation rows that meet it."""
    fits = county_fits(spark, data_dir)
    _, pruning, (zeros, ones) = fits.grown()
    nodes = pruning.nodes
    zeros, ones = pruning.totals(zeros), pruning.totals(ones)
    rows = []
    for leaf in pruning.leaves_of(fits.pruned().k):
        conditions, at = [], leaf
        while (above := pruning.parent[at]) >= 0:
            sign = "<=" if pruning.left[above] == at else ">"
            conditions.append(f"{nodes['feature'][above]} {sign} {float(nodes['threshold'][above])!r}")
            at = above
        pred = int(pruning.share[leaf] > 0.5)
        rows.append((int(nodes["node_id"][leaf]), " and ".join(reversed(conditions)) or "true", int(pruning.n[leaf]), int(pruning.n1[leaf]),
                     pred, int(zeros[leaf] + ones[leaf]), int(zeros[leaf] if pred else ones[leaf])))
    return spark.createDataFrame(rows, "node_id int, rule string, n long, n1 long, pred int, valid_rows long, valid_errors long")


def tree_stability(spark: SparkSession, data_dir: str, runs: int = 10) -> DataFrame:
    """Ten fresh splits of the downsampled, pruned tree: validation metrics and leaves per run."""
    def measure(run: int) -> list[tuple[int, str, float]]:
        fits = county_fits(spark, data_dir, R.SPLIT_SEED + run, balanced=True)
        chosen = fits.tree()
        metrics = ev.binary_metrics(chosen.score(fits.valid, [LABEL]), LABEL, "pred").first()
        return [(run, name, metrics[name]) for name in ev.METRICS] + [(run, "leaves", float(chosen.settings["leaves"]))]

    county_table(spark, data_dir)  # every run splits it
    measured = together([lambda run=run: measure(run) for run in range(1, runs + 1)])
    return spark.createDataFrame([row for rows in measured for row in rows], "run int, metric string, value double")


# ---- forests ----------------------------------------------------------------------

def forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 500-tree forest with 4 inputs per split, scored on the validation rows."""
    fits = county_fits(spark, data_dir)
    return forest.score(fits.fit_forest(FOREST_TREES, 4), fits.valid, ["fipscode", LABEL])


def forest_tune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation F1 of a 500-tree forest for each number of inputs per split, and the chosen number."""
    results, best = county_fits(spark, data_dir).tuned()
    rows = [(m, float(f1), m == best) for m, f1 in results]
    return spark.createDataFrame(rows, "mtry int, f1 double, chosen boolean")


def forest_balanced(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class-balanced forest with the tuned number of inputs per split, scored on the validation rows."""
    fits = county_fits(spark, data_dir)
    return fits.forest(balanced=True).score(fits.valid, ["fipscode", LABEL])


def forest_importance(spark: SparkSession, data_dir: str, trees: int = 1000) -> DataFrame:
    """Gini importance of a 1,000-tree forest on downsampled training rows, and the validation
    accuracy lost when each input is shuffled across validation rows."""
    split = county_split(spark, data_dir)
    kept = sampling.downsample(split.select("fipscode", LABEL, "split"), ["fipscode"], LABEL, R.SPLIT_SEED)
    train = split.join(kept.filter(F.col("split") == "train").select("fipscode"), "fipscode", "left_semi")
    valid = split.filter(F.col("split") == "valid")
    model = forest.fit_forest(train, INPUTS, LABEL, trees, 4, seed=1)
    accuracy = F.avg((F.col("pred") == F.col(LABEL)).cast("double"))
    base = forest.score(model, valid, [LABEL]).agg(accuracy).first()[0]
    shuffled = forest.permutation_rows(valid, INPUTS, ["fipscode"])
    per = forest.score(model, shuffled, ["_feature", LABEL]).groupBy("_feature").agg(accuracy.alias("acc"))
    gini = spark.createDataFrame(forest.importances(model), "feature string, gini double")
    return gini.join(per.withColumnRenamed("_feature", "feature"), "feature", "left").select(
        "feature", "gini", (F.lit(base) - F.col("acc")).alias("permutation"))


def forest_oob(spark: SparkSession, data_dir: str, trees: int = FOREST_TREES) -> DataFrame:
    """Out-of-bag confusion counts and error of a 500-tree forest (4 inputs per split, grown
    until pure) as trees are added, each training row voted on only by trees that left it out."""
    train = county_fits(spark, data_dir).train
    grown = bagged_forest.BaggedForest(spark, INPUTS, LABEL, "fipscode", trees=trees, mtry=4, seed=1).fit(train)
    return bagged_forest.oob_curve(spark, grown.votes, "fipscode", trees)


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the county table with the forest in memory and with the same forest saved and reloaded."""
    model = county_fits(spark, data_dir).fit_forest(FOREST_TREES, 4)
    path = f"{checkpoint_root(spark)}/votelens-models/forest-{uuid.uuid4().hex}"
    model.save(spark, path)
    reloaded = forest.Forest.load(spark, path, INPUTS)
    table = county_table(spark, data_dir)
    before = forest.score(model, table, ["fipscode"]).select("fipscode", F.col("prob").alias("prob_before"))
    after = forest.score(reloaded, table, ["fipscode"]).select("fipscode", F.col("prob").alias("prob_after"))
    return before.join(after, "fipscode")


def forest_stability(spark: SparkSession, data_dir: str, runs: int = 10) -> DataFrame:
    """Ten fresh splits: tune mtry over 2..7 with 1,000-tree forests, fit the balanced 500-tree
    forest with the chosen mtry, and report its validation metrics and mtry."""
    def measure(run: int) -> list[tuple[int, str, float]]:
        fits = county_fits(spark, data_dir, R.SPLIT_SEED + run)
        mtry = fits.tuned(range(2, 8), trees=1000)[1]
        scored = forest.score(fits.fit_forest(FOREST_TREES, mtry, balanced=True), fits.valid, [LABEL])
        metrics = ev.binary_metrics(scored, LABEL, "pred").first()
        return [(run, name, metrics[name]) for name in ev.METRICS] + [(run, "mtry", float(mtry))]

    county_table(spark, data_dir)  # every run splits it
    measured = together([lambda run=run: measure(run) for run in range(1, runs + 1)])
    return spark.createDataFrame([row for rows in measured for row in rows], "run int, metric string, value double")


# ---- network ----------------------------------------------------------------------

def network_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation rows scored by the network after the last training round."""
    fits = county_fits(spark, data_dir)
    return fits.network(best=False).score(fits.valid, ["fipscode", LABEL])


def network_best_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training history; the network of the best round is saved, reloaded and measured again."""
    fits = county_fits(spark, data_dir)
    history = fits.network_rounds()[1]
    kept = network.best_round(history)
    path = f"{checkpoint_root(spark)}/votelens-models/network-{uuid.uuid4().hex}"
    fits.network().save(spark, path)
    wrong = F.avg((F.coalesce("pred", F.lit(0)) != F.col(LABEL)).cast("int"))
    error = Classifier.load(spark, path).score(fits.valid, [LABEL]).agg(wrong).first()[0]
    rows = [(r.number, r.loss, r.accuracy, r.val_loss, 1 - error if r is kept else r.val_accuracy, r is kept) for r in history]
    return spark.createDataFrame(rows, "round int, loss double, accuracy double, val_loss double, "
                                       "val_accuracy double, kept boolean")
