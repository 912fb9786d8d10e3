"""A logistic model kept together with the levels and scaling of its training rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclass.functions import sigmoid
from tabclass.operators.encoding import Dummies
from tabclass.operators.linear import fit_logistic

SCHEMA = "column_name STRING, level STRING, mean DOUBLE, scale DOUBLE, coefficient DOUBLE"


@dataclass
class Term:
    """A standardised feature: a numeric column, or the indicator of one level of a text column."""

    column: str | None  # None: the intercept
    level: str | None
    mean: float
    scale: float
    coefficient: float


@dataclass
class ScaledLogistic:
    """Scores raw rows: levels, scaling and weights are all part of the model."""

    terms: list[Term]

    @classmethod
    def fit(
        cls, train: DataFrame, numeric: Sequence[str], text: Sequence[str], label: str, C: float = 1.0
    ) -> "ScaledLogistic":
        """L2 logistic model on standardised numeric columns and level indicators.

        ``train`` is read about a dozen times, so it should be a stored table.
        """
        dummies = Dummies.fit(train, text)
        levels = [(column, level) for column, own in dummies.levels.items() for level in own]
        names = [f"level_{number}" for number in range(len(levels))]
        wide = train.select(
            label, *[F.col(c).cast("double").alias(c) for c in numeric], *dummies.indicators(names)
        )
        scaler = dummies.scaler(train, numeric, names)
        model = fit_logistic(scaler.transform(wide, keep=[label]), [*numeric, *names], label, C=C, penalty="l2")
        features = [*[(column, None) for column in numeric], *levels]
        return cls([Term(None, None, 0.0, 1.0, model.intercept)] + [
            Term(column, level, scaler.means[name], scaler.scales[name], weight)
            for (column, level), name, weight in zip(features, model.terms, model.weights)
        ])

    def save(self, spark: SparkSession, path: str) -> None:
        rows = [(t.column, t.level, float(t.mean), float(t.scale), float(t.coefficient)) for t in self.terms]
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ScaledLogistic":
        return cls([Term(*row) for row in spark.read.schema(SCHEMA).parquet(path).collect()])

    def without(self, column: str) -> "ScaledLogistic":
        """The model that sees ``column`` at its training mean in every row."""
        return replace(self, terms=[term for term in self.terms if term.column != column])

    def score(self) -> Column:
        """Probability of the positive class; unseen and missing levels have no indicator set.

        Each text column is one lookup in a map of its levels' weights, however many it has.
        """
        logit = F.lit(float(sum(
            t.coefficient if t.column is None else -t.coefficient * t.mean / t.scale for t in self.terms
        )))
        levels: dict[str, list[Term]] = {}
        for term in self.terms:
            if term.level is not None:
                levels.setdefault(term.column, []).append(term)
            elif term.column is not None:
                logit = logit + F.lit(term.coefficient / term.scale) * F.col(f"`{term.column}`").cast("double")
        for column, own in levels.items():
            weights = F.map_from_arrays(
                F.lit([term.level for term in own]), F.lit([float(term.coefficient / term.scale) for term in own])
            )
            logit = logit + F.coalesce(F.try_element_at(weights, F.col(f"`{column}`")), F.lit(0.0))
        return sigmoid(logit)
