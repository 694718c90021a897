"""Models fitted per daily series: confidence intervals, robust means, level shifts and seasonality.

Spark cleans and groups the data; each fit then receives the few hundred values of one series.
"""

import zlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gridshift.domain import DAILY_SERIES_KEY
from gridshift.functions.labels import YEAR_AFTER
from gridshift.operators.grouped import apply_per_daily_series

MIN_DAYS = 30
BOOTSTRAP_RESAMPLES = 1000
CLIP_SIGMAS = 3
MIN_SHIFT_GAIN = 0.05

# Absolute tolerance for floating-point error, in the unit of the series.
_NOISE_TOLERANCE = 1e-6


def estimate_change_uncertainty(windowed: DataFrame) -> DataFrame:
    """Estimate each series' change in mean, with a bootstrap standard error and 95% interval."""
    is_after = (col("comparison_window") == YEAR_AFTER).alias("is_after")
    df = windowed.select(*DAILY_SERIES_KEY, "date", "value", is_after)
    output_ddl = "change double, std_error double, ci_low double, ci_high double"
    return apply_per_daily_series(df, DAILY_SERIES_KEY, _bootstrap, output_ddl)


def _bootstrap(value: np.ndarray, is_after: np.ndarray, **_: np.ndarray) -> dict:
    before, after = value[~is_after], value[is_after]
    if min(len(before), len(after)) < MIN_DAYS:
        return {}
    # Seed from the series values so that reruns and task retries draw the same samples.
    rng = np.random.default_rng(zlib.crc32(value.tobytes()))

    def bootstrap_means(sample: np.ndarray) -> np.ndarray:
        idx = rng.integers(
            len(sample), size=(BOOTSTRAP_RESAMPLES, len(sample)), dtype=np.uint16
        )
        # Process the resamples in small batches that fit in the CPU cache.
        return np.concatenate(
            [sample.take(batch).mean(axis=1) for batch in np.array_split(idx, 25)]
        )

    changes = bootstrap_means(after) - bootstrap_means(before)
    ci_low, ci_high = np.quantile(changes, [0.025, 0.975])
    return {
        "change": [after.mean() - before.mean()],
        "std_error": [changes.std(ddof=1)],
        "ci_low": [ci_low],
        "ci_high": [ci_high],
    }


def compute_clipped_means(windowed: DataFrame) -> DataFrame:
    """Compute the mean per series and window after iterative three-sigma clipping."""
    output_ddl = "days bigint, kept_days bigint, rounds int, plain_mean double, clipped_mean double"
    return apply_per_daily_series(
        windowed, [*DAILY_SERIES_KEY, "comparison_window"], _sigma_clip, output_ddl
    )


def _sigma_clip(value: np.ndarray, **_: np.ndarray) -> dict:
    inliers, iterations = value, 0
    while (
        is_outlier := np.abs(inliers - inliers.mean())
        > CLIP_SIGMAS * inliers.std() + _NOISE_TOLERANCE
    ).any():
        inliers = inliers[~is_outlier]
        iterations = iterations + 1
    return {
        "days": [len(value)],
        "kept_days": [len(inliers)],
        "rounds": [iterations],
        "plain_mean": [value.mean()],
        "clipped_mean": [inliers.mean()],
    }


def detect_level_segments(daily: DataFrame) -> DataFrame:
    """Split each series into constant-level segments using binary segmentation.

    A split needs at least 30 values on each side and must explain over 5% of the whole series'
    total sum of squares.
    """
    output_ddl = "start_date date, end_date date, days bigint, mean_value double"
    return apply_per_daily_series(daily, DAILY_SERIES_KEY, _segment_series, output_ddl)


def _segment_series(date: np.ndarray, value: np.ndarray) -> dict:
    min_gain = _NOISE_TOLERANCE + MIN_SHIFT_GAIN * len(value) * value.var()
    pending, segments = [(0, len(value))], []
    while pending:
        start, stop = pending.pop()
        split_index = _find_best_split(value[start:stop], min_gain)
        if split_index is None:
            segments.append((start, stop))
        else:
            pending += [(start + split_index, stop), (start, start + split_index)]
    starts, stops = np.array(segments).T
    return {
        "start_date": date[starts],
        "end_date": date[stops - 1],
        "days": stops - starts,
        "mean_value": [value[start:stop].mean() for start, stop in segments],
    }


def _find_best_split(segment: np.ndarray, min_gain: float) -> int | None:
    """Return the split index minimizing squared error, or None if no gain exceeds ``min_gain``."""
    left_sizes = np.arange(MIN_DAYS, len(segment) - MIN_DAYS + 1)
    cusum = np.cumsum(segment - segment.mean())[left_sizes - 1]
    gains = cusum**2 * len(segment) / (left_sizes * (len(segment) - left_sizes))
    if not (gains > min_gain).any():
        return None
    # Treat gains within floating-point error as tied and choose the earliest split.
    return int(left_sizes[np.argmax(gains >= gains.max() * (1 - 1e-12))])


def remove_seasonality(daily: DataFrame) -> DataFrame:
    """Subtract least-squares weekday and month effects, preserving each series' mean."""
    df = daily.withColumns({"weekday": F.weekday("date"), "month": F.month("date") - 1})
    return apply_per_daily_series(
        df,
        DAILY_SERIES_KEY,
        _deseasonalize_series,
        "date date, value double, adjusted double",
    )


def _deseasonalize_series(
    date: np.ndarray, value: np.ndarray, weekday: np.ndarray, month: np.ndarray
) -> dict:
    design = np.hstack([np.eye(7)[weekday], np.eye(12)[month]])
    # The design matrix is rank-deficient, so the solver must discard near-zero singular values.
    effects, *_ = np.linalg.lstsq(
        design.T @ design, design.T @ (value - value.mean()), rcond=1e-10
    )
    return {"date": date, "value": value, "adjusted": value - design @ effects}
