"""The classifiers of one table: fitted on its training rows, chosen on its validation rows."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from votelens.models import forest, logit, network, tree
from votelens.models.classifier import Classifier, Inputs
from votelens.models.pruning import Choice, Pruning
from votelens.operators import evaluation as ev
from votelens.operators import sampling
from votelens.operators import transforms as tf
from votelens.plans.shared import Once, stored

AT_ONCE = 4  # fits that run at the same time; Spark shares its tasks among them
FOREST_TREES = 500
TUNE_GRID = tuple(range(2, 11))
ROUNDS = 40
# The searches for terms, in the order that decides ties.
SEARCHES = {"stepwise": "both", "forward": "forward", "backward": "backward"}


def together(tasks: Sequence[Callable]) -> list:
    """Results of independent fits, a few of which run at a time."""
    with ThreadPoolExecutor(AT_ONCE) as pool:
        return [done.result() for done in [pool.submit(task) for task in tasks]]


class Fits:
    """Fits each model, and each step that several models share, once, also when threads ask for it together.

    ``rows`` is a stored table with a column ``split`` (``train`` or ``valid``), the ``label``, ``inputs``
    and a ``key`` of one column; rows of other splits are never read.
    """

    def __init__(self, rows: DataFrame, inputs: Sequence[str], label: str, key: str, seed: int = 1):
        self.inputs, self.label, self.key, self.seed = list(inputs), label, key, seed
        self.rows = rows.filter(F.col("split").isin("train", "valid"))
        self.train, self.valid = (rows.filter(F.col("split") == part) for part in ("train", "valid"))
        self.once = Once()

    # ---- regression --------------------------------------------------------------
    @property
    def powers(self) -> Inputs:
        """Box-Cox powers of the training rows."""
        return self.once("powers", lambda: Inputs(
            {r["column"]: (r["lambda"], r["transform"]) for r in tf.boxcox_fit(self.train, self.inputs).collect()}))

    @property
    def transformed(self) -> DataFrame:
        """Training and validation rows with the powers applied."""
        return self.once("transformed", lambda: stored(self.rows.select(
            self.key, self.label, "split", *(self.powers.column(c).alias(c) for c in self.inputs))))

    def search(self, direction: str) -> tuple[list[logit.SearchStep], logit.LogitFit]:
        """The steps of a search for terms by BIC, and the last model."""
        return self.once(("search", direction), lambda: logit.bic_search(
            self.transformed.filter(F.col("split") == "train"), self.inputs, self.label, direction))

    def searched(self) -> dict[str, logit.LogitFit]:
        fits = together([lambda d=direction: self.search(d)[1] for direction in SEARCHES.values()])
        return dict(zip(SEARCHES, fits))

    def _searches_scored(self) -> DataFrame:
        """Validation rows once per search, with its probability."""
        valid = self.transformed.filter(F.col("split") == "valid")
        parts = [valid.select(F.lit(name).alias("search"), self.label, fit.probability().alias("prob"))
                 for name, fit in self.searched().items()]
        return reduce(DataFrame.unionAll, parts)

    def searches_by_error(self) -> dict[str, float]:
        """The share of validation rows that each search's model gets wrong; rows without a score count as class 0."""
        def measure():
            scored = self._searches_scored().withColumn("pred", F.coalesce(ev.classify("prob", 0.5), F.lit(0)))
            errors = {r["search"]: r["error"] for r in ev.error_rate(scored, self.label, "pred", ["search"]).collect()}
            return {name: errors.get(name, math.nan) for name in SEARCHES}
        return self.once("searches_by_error", measure)

    def searches_by_f1(self) -> dict[str, tuple[float | None, float]]:
        """Each search's tuned threshold and validation F1 at it; rows without a score count as class 0."""
        def measure():
            scored = self._searches_scored().withColumn("prob", F.nanvl("prob", F.lit(None)))
            best = ev.best_threshold(ev.roc_curve(scored, "prob", self.label, ["search"]), ["search"])
            thresholds = {r["search"]: r["threshold"] for r in best.collect()}
            limit = F.lit(None).cast("double")
            for name, threshold in thresholds.items():
                limit = F.when(F.col("search") == name, F.lit(threshold)).otherwise(limit)
            scored = scored.withColumn("pred", F.coalesce(ev.classify("prob", limit, inclusive=True), F.lit(0)))
            f1 = {r["search"]: r["f1"] for r in ev.binary_metrics(scored, self.label, "pred", ["search"]).collect()}
            return {name: (thresholds.get(name), f1.get(name) or 0.0) for name in SEARCHES}
        return self.once("searches_by_f1", measure)

    def regression(self, by_f1: bool = False) -> Classifier:
        """The best of the three searches by validation error, or by F1 at a tuned threshold."""
        if by_f1:
            measured = self.searches_by_f1()
            name = max(SEARCHES, key=lambda s: measured[s][1])
            threshold = measured[name][0]
        else:
            errors, threshold = self.searches_by_error(), None
            name = min(SEARCHES, key=lambda s: errors[s])
        fit = self.search(SEARCHES[name])[1]
        return Classifier(fit, self.powers, threshold, {"search": name, "terms": len(fit.terms)})

    # ---- trees -------------------------------------------------------------------
    def grown(self) -> tuple[tree.GrownTree, Pruning, tuple]:
        """The unpruned tree, its subtrees, and the validation rows of each class at its leaves."""
        def grow():
            grown = tree.fit_tree(self.train, self.inputs, self.label, self.seed)
            return grown, Pruning(grown.nodes), tree.leaf_counts(grown, self.valid, self.label)
        return self.once("grown", grow)

    def pruned(self) -> Choice:
        _, pruning, counts = self.grown()
        return pruning.by_error(*counts)

    def pruned_by_f1(self) -> tuple[list[Choice], Choice]:
        _, pruning, counts = self.grown()
        return pruning.by_f1(*counts)

    def tree(self, by_f1: bool = False) -> Classifier:
        """The subtree with the lowest validation error, or with the best F1 at a tuned threshold."""
        grown, pruning, _ = self.grown()
        choice = self.pruned_by_f1()[1] if by_f1 else self.pruned()
        return Classifier(tree.PrunedTree(grown, pruning, choice.k), threshold=choice.threshold, settings={"leaves": choice.leaves})

    def tree_cross_validation(self, folds: int = 10) -> list[int]:
        """For each subtree of the grown tree, the training rows that subtrees of the same penalty get wrong
        when they are grown without them."""
        cut = lambda n, m: [F.floor(n * i / folds) for i in range(1, folds)]
        dealt = stored(sampling.rank_assign(self.train.drop("split"), [self.key], [], self.seed, cut,
                                            [str(i) for i in range(folds)], out="fold", salt="fold:"))
        cp = self.grown()[1].cp
        penalties = [math.sqrt(a * b) for a, b in zip(cp, cp[1:])]

        def held_out(fold: int) -> list[float]:
            grown = tree.fit_tree(dealt.filter(F.col("fold") != str(fold)), self.inputs, self.label, self.seed)
            pruning = Pruning(grown.nodes)
            errors = pruning.errors(*tree.leaf_counts(grown, dealt.filter(F.col("fold") == str(fold)), self.label))
            return [errors[pruning.subtree_for(p)] for p in penalties] + [errors[-1]]
        return [int(sum(errors)) for errors in zip(*together([lambda i=i: held_out(i) for i in range(folds)]))]

    # ---- forests -----------------------------------------------------------------
    def fit_forest(self, trees: int, mtry: int, balanced: bool = False) -> forest.Forest:
        return self.once(("forest", trees, mtry, balanced), lambda: forest.fit_forest(
            self.train, self.inputs, self.label, trees, mtry, self.seed, self.key, balanced))

    def tuned(self, grid: Sequence[int] = TUNE_GRID, trees: int = FOREST_TREES) -> tuple[list[tuple[int, float]], int]:
        """Validation F1 of a forest for each number of inputs per split, and the best number."""
        return self.once(("tuned", tuple(grid), trees), lambda: forest.tune_mtry(
            self.train, self.valid, self.inputs, self.label, grid, trees, self.seed, key=self.key))

    def forest(self, grid: Sequence[int] = TUNE_GRID, trees: int = FOREST_TREES, balanced: bool = False) -> Classifier:
        """A forest of ``trees`` with the tuned number of inputs per split; ``balanced`` trees draw both classes equally."""
        mtry = self.tuned(grid)[1]
        return Classifier(self.fit_forest(trees, mtry, balanced), settings={"mtry": mtry, "trees": trees})

    # ---- network -----------------------------------------------------------------
    def network_rounds(self) -> tuple[Inputs, list[network.Round], list[str]]:
        """The training run of a network on the terms that the backward search leaves, standardised."""
        def train():
            terms = self.search("backward")[1].terms or self.inputs
            rows = self.transformed.filter(F.col("split") == "train")
            found = rows.agg(*(f(c).alias(f"{name}_{c}") for c in terms for name, f in (("mean", F.avg), ("sd", F.stddev_samp)))).first()
            scales = {c: (found[f"mean_{c}"], found[f"sd_{c}"]) for c in terms if found[f"sd_{c}"]}
            inputs = Inputs(self.powers.powers, scales)
            scaled = stored(self.rows.select(self.label, "split", *(inputs.column(c).alias(c) for c in scales)))
            return inputs, network.train_network(scaled, list(scales), self.label, ROUNDS, self.seed), list(scales)
        return self.once("network", train)

    def network(self, best: bool = True) -> Classifier:
        """The network after the round with the best validation accuracy, or after the last round."""
        inputs, history, terms = self.network_rounds()
        kept = network.best_round(history) if best else history[-1]
        return Classifier(network.Network(terms, kept.weights), inputs, settings={"round": kept.number, "terms": len(terms)})
