"""Exact ridge regression on a few numeric features and one high-cardinality group column.

The group indicators are mutually exclusive, so each group's coefficient can be expressed in terms
of the others and eliminated. One aggregation then reduces any number of rows and groups to one
equation per numeric term, and the group coefficients stay in a distributed table.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homeledger.operators.joins import lookup_join
from homeledger.sources.scratch import stage


@dataclass(frozen=True)
class RidgeFit:
    """A fitted model: intercept and feature ``coefficients``, plus a table of group ``effects``."""

    coefficients: dict[str, float]
    group: str
    effects: DataFrame
    effects_small: bool
    n_rows: int

    def predict(
        self, df: DataFrame, output_col: str, row_id: Sequence[str]
    ) -> DataFrame:
        """Add predictions to ``df`` as ``output_col``. Unseen groups get an effect of zero."""
        with_effects = lookup_join(
            df, self.effects, [self.group], "left", self.effects_small, row_id=row_id
        )
        prediction = build_linear_predictor(self.coefficients) + F.coalesce(
            "effect", F.lit(0.0)
        )
        return with_effects.withColumn(output_col, prediction).drop("effect")


def build_linear_predictor(coefficients: dict[str, float]) -> Column:
    """Build an expression for the ``intercept`` plus each named column times its coefficient."""
    terms = [
        f"double('{value}') * {1 if name == 'intercept' else name}"
        for name, value in coefficients.items()
    ]
    return F.expr(" + ".join(terms))


def fit_ridge(
    df: DataFrame,
    feature_cols: Sequence[str],
    target_col: str,
    group_col: str,
    penalty: float = 1.0,
) -> RidgeFit | None:
    """Minimize the sum of squared errors plus ``penalty`` times the sum of squared coefficients.

    The intercept is not penalized. Return ``None`` if ``df`` is empty.
    """
    columns = [*feature_cols, target_col]
    pairs = list(combinations_with_replacement(columns, 2))
    group_stats, is_small = stage(
        df.groupBy(group_col).agg(
            F.count("*").alias("n"),
            *[F.expr(f"avg(double({name})) AS {name}") for name in columns],
            *[F.expr(f"avg(double({a}) * {b}) AS {a}_{b}") for a, b in pairs],
        )
    )
    # After a group's effect is eliminated, its mean has this effective weight instead of n.
    weight = f"(n * {penalty}D / (n + {penalty}D))"
    moments = [
        f"sum({weight})",
        *[f"sum({weight} * {name})" for name in columns],
        *[f"sum(n * ({a}_{b} - {a} * {b}) + {weight} * {a} * {b})" for a, b in pairs],
    ]
    n_rows, *upper_triangle = group_stats.selectExpr("sum(n)", *moments).first()
    if not n_rows:
        return None

    gram = np.zeros((len(columns) + 1,) * 2)
    gram[np.triu_indices_from(gram)] = upper_triangle
    gram += np.triu(gram, 1).T
    penalties = np.diag([0.0, *[penalty] * len(feature_cols)])
    solution = np.linalg.solve(gram[:-1, :-1] + penalties, gram[:-1, -1])
    coefficients = dict(zip(["intercept", *feature_cols], solution.tolist()))
    effect = (F.col(target_col) - build_linear_predictor(coefficients)) * F.expr(
        f"n / (n + {penalty}D)"
    )
    effects = group_stats.select(group_col, effect.alias("effect"))
    return RidgeFit(coefficients, group_col, effects, is_small, n_rows)
