"""Least-squares regression and correlation computed from single-pass covariance aggregates."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    covar_pop,
    expr,
    greatest,
    least,
    lit,
    stddev_pop,
    try_divide,
    when,
)

# A feature is collinear when the preceding features leave less than this fraction of its variance unexplained.
_COLLINEARITY_TOLERANCE = 1e-10


def safe_corr(col1: Column, col2: Column) -> Column:
    """Return an aggregate for the Pearson correlation over rows where both columns are non-null.

    The result is null if either column is constant, whereas the built-in ``corr`` raises a division error.
    """
    both_non_null = col1.isNotNull() & col2.isNotNull()
    x = when(both_non_null, col1)
    y = when(both_non_null, col2)
    coefficient = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return when(has_variance, greatest(lit(-1.0), least(lit(1.0), coefficient)))


def fit_least_squares(
    observations: DataFrame, target: str, features: Sequence[str]
) -> DataFrame:
    """Fit a linear regression of the target on a small number of non-null features.

    Returns one row with ``intercept``, a weight per feature and ``r2``, which is null for a constant target.

    The covariance matrix is aggregated in one pass and reduced by Gauss-Jordan elimination, one
    projection per feature. A feature collinear with the preceding ones gets weight 0, which is
    still a least-squares solution.
    """
    names = [*features, target]
    target_index = len(features)
    cells = list(product(range(len(names)), repeat=2))
    matrix = observations.selectExpr(
        *(
            f"covar_pop(`{names[row]}`, `{names[column]}`) as cell_{row}_{column}"
            for row, column in cells
        ),
        *(f"avg(double(`{name}`)) as mean_{index}" for index, name in enumerate(names)),
        *(f"var_pop(`{name}`) as variance_{index}" for index, name in enumerate(names)),
        f"min(`{target}`) < max(`{target}`) as target_varies",
    )
    for pivot in range(target_index):
        diagonal = col(f"cell_{pivot}_{pivot}")
        inverse = when(
            diagonal > col(f"variance_{pivot}") * _COLLINEARITY_TOLERANCE, 1 / diagonal
        ).otherwise(0.0)
        eliminated = {
            f"cell_{row}_{column}": _eliminate_cell(row, column, pivot)
            for row, column in cells
            if column > pivot
        }
        matrix = matrix.withColumn("inverse", inverse).withColumns(eliminated)

    weights = [col(f"cell_{index}_{target_index}") for index in range(target_index)]
    explained_mean = sum(
        weight * col(f"mean_{index}") for index, weight in enumerate(weights)
    )
    unexplained_ratio = try_divide(
        col(f"cell_{target_index}_{target_index}"), col(f"variance_{target_index}")
    )
    return matrix.select(
        (col(f"mean_{target_index}") - explained_mean).alias("intercept"),
        *(weight.alias(name) for name, weight in zip(features, weights, strict=True)),
        when(col("target_varies"), 1 - unexplained_ratio).alias("r2"),
    )


def _eliminate_cell(row: int, column: int, pivot: int) -> Column:
    scaled = f"cell_{pivot}_{column} * inverse"
    return expr(
        scaled
        if row == pivot
        else f"cell_{row}_{column} - cell_{row}_{pivot} * {scaled}"
    )
