"""Grouped ordinary least squares regression using a single aggregation."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, covar_pop, lit, try_divide, when

# A feature is collinear if earlier features leave less than this share of its variance unexplained.
_MIN_UNEXPLAINED = 1e-12


def fit_least_squares(
    df: DataFrame,
    keys: Sequence[str],
    target: str,
    features: Sequence[str],
    having: Column | None = None,
) -> DataFrame:
    """Fit OLS per group, returning ``observations``, ``intercept``, ``<feature>_coef`` and ``r2``.

    Inputs must be non-null. If the solution is not unique, all but ``observations`` are null;
    ``r2`` is also null for a constant target. ``having`` is an aggregate filter on the groups.

    Each group is reduced to means and covariances before the shuffle, so its size does not
    matter. The normal equations are then solved in column expressions by Gauss-Jordan
    elimination, which suits a small number of features.
    """
    columns = [*features, target]
    target_idx = len(features)
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    fits = df.groupBy(*keys).agg(
        count("*").alias("observations"),
        *(avg(name).alias(f"mean_{i}") for i, name in enumerate(columns)),
        *(
            (F.min(name) < F.max(name)).alias(f"varies_{i}")
            for i, name in enumerate(columns)
        ),
        *(covar_pop(columns[i], columns[j]).alias(f"cov_{i}_{j}") for i, j in pairs),
        (lit(True) if having is None else having).alias("wanted"),
    )

    def cell(i: int, j: int) -> Column:
        return col(f"cell_{i}_{j}")

    matrix = {
        f"cell_{a}_{b}": col(f"cov_{i}_{j}")
        for i, j in pairs
        for a, b in ((i, j), (j, i))
    }
    fits = fits.filter("wanted").withColumns({**matrix, "unique": lit(True)})
    for p in range(target_idx):
        is_independent = cell(p, p) > _MIN_UNEXPLAINED * col(f"cov_{p}_{p}")
        updates = {"unique": col("unique") & col(f"varies_{p}") & is_independent}
        for j in range(p + 1, target_idx + 1):
            ratio = try_divide(cell(p, j), cell(p, p))
            for i in range(target_idx + 1):
                updates[f"cell_{i}_{j}"] = (
                    ratio if i == p else cell(i, j) - cell(i, p) * ratio
                )
        fits = fits.withColumns(updates)

    explained_mean = sum(
        cell(i, target_idx) * col(f"mean_{i}") for i in range(target_idx)
    )
    unexplained_ratio = try_divide(
        cell(target_idx, target_idx), col(f"cov_{target_idx}_{target_idx}")
    )
    solution = {
        "intercept": col(f"mean_{target_idx}") - explained_mean,
        **{f"{name}_coef": cell(i, target_idx) for i, name in enumerate(features)},
        "r2": when(col(f"varies_{target_idx}"), 1 - unexplained_ratio),
    }
    estimates = (
        when(col("unique"), value).alias(name) for name, value in solution.items()
    )
    return fits.select(*keys, "observations", *estimates)
