"""A fitted classifier of any family, with the transforms that its inputs need and its cut-off."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from votelens.functions.expressions import nan_to_null
from votelens.models import forest
from votelens.models.logit import LogitFit
from votelens.models.network import Network
from votelens.models.tree import PrunedTree
from votelens.operators import evaluation as ev
from votelens.operators.transforms import boxcox_expression


@dataclass
class Inputs:
    """Turns raw columns into a model's inputs: Box-Cox powers, then centring and scaling."""

    powers: dict[str, tuple[float | None, str]] = field(default_factory=dict)
    scales: dict[str, tuple[float, float]] = field(default_factory=dict)

    def column(self, name: str) -> Column:
        """The input, null where the raw value is missing or, under a power, not positive."""
        power, transform = self.powers.get(name, (None, "none"))
        x = nan_to_null(name) if transform == "none" else boxcox_expression(name, power, transform)
        if name in self.scales:
            mean, sd = self.scales[name]
            x = (x - F.lit(mean)) / F.lit(sd)
        return x


@dataclass
class Classifier:
    """``settings`` tells how the model was chosen, for reports."""

    model: LogitFit | Network | PrunedTree | forest.Forest
    inputs: Inputs = field(default_factory=Inputs)
    threshold: float | None = None  # tuned; at it a row is class 1.  Without it, class 1 is above one half
    settings: dict[str, Any] = field(default_factory=dict)

    def score(self, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
        """``keep`` columns of raw rows with ``prob`` and ``pred``, both null where an input is missing."""
        if isinstance(self.model, PrunedTree):
            scored = self.model.score(rows, keep)
        elif isinstance(self.model, forest.Forest):
            scored = forest.score(self.model, rows, keep).drop("pred")
        else:
            scored = rows.select(*keep, self.model.probability(self.inputs.column).alias("prob"))
        return scored.withColumn("pred", ev.classify("prob", 0.5 if self.threshold is None else self.threshold,
                                                     inclusive=self.threshold is not None))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write a regression or network, a few numbers, with its transforms."""
        network = isinstance(self.model, Network)
        told = {"network": network, "terms": self.model.terms, "powers": self.inputs.powers, "scales": self.inputs.scales,
                "weights": (self.model.weights if network else self.model.coef).tolist(), "threshold": self.threshold,
                "settings": self.settings}
        spark.createDataFrame([(json.dumps(told),)], "classifier string").coalesce(1).write.text(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Classifier:
        told = json.loads(spark.read.text(path).first()[0])
        weights = np.array(told["weights"])
        model = (Network(told["terms"], weights) if told["network"]
                 else LogitFit(told["terms"], weights, None, np.nan, 0, True, False))
        pairs = ({name: tuple(pair) for name, pair in told[part].items()} for part in ("powers", "scales"))
        return cls(model, Inputs(*pairs), told["threshold"], told["settings"])
