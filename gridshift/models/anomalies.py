"""Multivariate anomaly detection for days whose values are plausible individually but not jointly.

Generation tracks consumption, and prices fall when renewables rise. A day that violates these
correlations has a large Mahalanobis distance from the region's other days, even if every series
stays within its normal range.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, struct

from gridshift.functions.numeric import MADS_PER_SIGMA
from gridshift.operators.grouped import apply_per_daily_series
from gridshift.plans.staging import nullify_partial_totals

MEASURES = ("generation", "renewable", "consumption", "price")
ANOMALY_THRESHOLD = 5.0
SUSPECT_THRESHOLD = 4.0

_LEVEL_WINDOW = "29D"
_MIN_DAYS = 30
_TRIMMING_PASSES = 3
# Keeps the covariance invertible when two measures are perfectly correlated.
_VARIANCE_FLOOR = 0.01


def score_days(market_days: DataFrame) -> DataFrame:
    """Score each row of ``staging.market_days`` on its non-null measures.

    ``score`` is the Mahalanobis distance in standard deviations and ``single_score`` the largest
    univariate score. ``suspect`` is the measure with the largest residual given the others.
    ``joint_only`` flags anomalies that univariate checks would miss.

    Generation totals are excluded whenever an active source is missing, for any duration, since
    that is a data gap rather than an anomaly. Days with no measures have no score.
    """
    measures_df = nullify_partial_totals(market_days).select(
        "region", "date", *MEASURES
    )
    schema = (
        "date date, measures int, score double, single_score double, suspect string"
    )
    is_anomaly = col("score") > ANOMALY_THRESHOLD
    joint_only = is_anomaly & (col("single_score") <= ANOMALY_THRESHOLD)
    scores = apply_per_daily_series(measures_df, ["region"], _score_region_days, schema)
    return scores.withColumns({"is_anomaly": is_anomaly, "joint_only": joint_only})


def score_daily_values(daily: DataFrame, catalog: DataFrame) -> DataFrame:
    """Score each catalogued series' daily value against the region's other series on that date.

    ``score`` is the distance in standard deviations from the value the other series predict, and
    ``single_score`` the distance from the series' own rolling median. A misdated value has a high
    ``score`` but a normal ``single_score``. It also inflates the other series' scores, so only the
    highest-scoring value per region and date can be flagged as ``suspect``.
    """
    observations = collect_list(struct("filter_id", "value"))
    region_days = (
        daily.join(catalog, "filter_id", "left_semi")
        .groupBy("region", "date")
        .agg(
            observations["filter_id"].alias("ids"),
            observations["value"].alias("values"),
        )
    )
    schema = (
        "date date, filter_id bigint, value double, score double, single_score double, "
        "suspect boolean"
    )
    return apply_per_daily_series(region_days, ["region"], _score_region_values, schema)


def _score_region_values(date: np.ndarray, ids: np.ndarray, values: np.ndarray) -> dict:
    day_idx = np.repeat(
        np.arange(len(date)), [len(reported_ids) for reported_ids in ids]
    )
    series_ids, series_idx = np.unique(np.concatenate(ids), return_inverse=True)
    matrix = np.full((len(date), len(series_ids)), np.nan)
    matrix[day_idx, series_idx] = np.concatenate(values)

    deviations = _standardized_level_deviations(pd.DataFrame(matrix, index=date))
    scores = np.zeros_like(matrix)
    for day_mask, pattern, precision in _group_by_missing_pattern(
        deviations, _trimmed_covariance(deviations)
    ):
        scores[np.ix_(day_mask, pattern)] = _standardized_residuals(
            deviations[np.ix_(day_mask, pattern)], precision
        )
    return {
        "date": date[day_idx],
        "filter_id": series_ids[series_idx],
        "value": matrix[day_idx, series_idx],
        "score": scores[day_idx, series_idx],
        "single_score": np.abs(deviations[day_idx, series_idx]),
        "suspect": (scores.argmax(axis=1)[day_idx] == series_idx)
        & (scores[day_idx, series_idx] > SUSPECT_THRESHOLD),
    }


def _score_region_days(date: np.ndarray, **measures: np.ndarray) -> dict:
    deviations = _standardized_level_deviations(pd.DataFrame(measures, index=date))
    covariance = _trimmed_covariance(deviations)
    measure_names = np.array(list(measures))
    score = np.full(len(date), np.nan)
    suspect = np.full(len(date), None)
    for day_mask, pattern, precision in _group_by_missing_pattern(
        deviations, covariance
    ):
        observed = deviations[np.ix_(day_mask, pattern)]
        score[day_mask] = _mahalanobis_distances(observed, precision)
        suspect[day_mask] = measure_names[pattern][
            _standardized_residuals(observed, precision).argmax(axis=1)
        ]
    return {
        "date": date,
        "measures": (~np.isnan(deviations)).sum(axis=1),
        "score": score,
        "single_score": np.fmax.reduce(
            np.abs(deviations) / np.sqrt(np.diag(covariance)), axis=1
        ),
        "suspect": suspect,
    }


def _group_by_missing_pattern(
    deviations: np.ndarray, covariance: np.ndarray
) -> Iterator[tuple]:
    """Yield the day mask, observed-measure mask and precision matrix per missingness pattern."""
    is_observed = ~np.isnan(deviations)
    for pattern in np.unique(is_observed[is_observed.any(axis=1)], axis=0):
        precision = np.linalg.inv(covariance[np.ix_(pattern, pattern)])
        yield (is_observed == pattern).all(axis=1), pattern, precision


def _standardized_residuals(
    deviations: np.ndarray, precision: np.ndarray
) -> np.ndarray:
    """Return each measure's absolute standardized residual when regressed on all the others."""
    return np.abs(deviations @ precision) / np.sqrt(np.diag(precision))


def _standardized_level_deviations(daily: pd.DataFrame) -> np.ndarray:
    """Return robust z-scores against a centered rolling median, which removes seasonality."""
    deviations = daily - daily.rolling(_LEVEL_WINDOW, center=True).median()
    abs_deviations = deviations.abs()
    sigma = MADS_PER_SIGMA * abs_deviations[abs_deviations > 0].quantile(0.5)
    return (deviations / sigma.fillna(1.0)).to_numpy()


def _trimmed_covariance(deviations: np.ndarray) -> np.ndarray:
    """Estimate covariance without outlier days, treating mostly missing measures as independent."""
    covariance = np.eye(deviations.shape[1])
    has_coverage = np.isnan(deviations).mean(axis=0) < 0.5
    block = np.ix_(has_coverage, has_coverage)
    complete_rows = deviations[:, has_coverage][
        ~np.isnan(deviations[:, has_coverage]).any(axis=1)
    ]
    for _ in range(_TRIMMING_PASSES):
        inliers = complete_rows[
            _mahalanobis_distances(complete_rows, np.linalg.inv(covariance[block]))
            <= ANOMALY_THRESHOLD
        ]
        if len(inliers) < _MIN_DAYS:
            break
        ridge = _VARIANCE_FLOOR * np.eye(has_coverage.sum())
        covariance[block] = inliers.T @ inliers / len(inliers) + ridge
    return covariance


def _mahalanobis_distances(deviations: np.ndarray, precision: np.ndarray) -> np.ndarray:
    return np.sqrt((deviations @ precision * deviations).sum(axis=1))
