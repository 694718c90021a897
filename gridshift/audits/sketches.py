"""Approximate distinct counts of raw points using mergeable HyperLogLog sketches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    trunc,
    xxhash64,
)

# 2**14 registers: at most 16 kB per sketch, for a standard error of 0.8%.
_LOG2_REGISTERS = 14


def build_monthly_sketches(raw: DataFrame) -> DataFrame:
    """Compute a row count and a HyperLogLog sketch of points per series id and ingestion month."""
    point_hash = xxhash64("region", "resolution", "timestamp_ms")
    return raw.groupBy(
        "filter_id", trunc("ingestion_date", "month").alias("month")
    ).agg(
        count("*").alias("raw_rows"),
        hll_sketch_agg(point_hash, _LOG2_REGISTERS).alias("sketch"),
    )


def estimate_distinct_points(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct point counts per series id."""
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("filter_id").orderBy("month")
    )
    return sketches.select(
        "filter_id",
        "month",
        "raw_rows",
        hll_sketch_estimate("sketch").alias("points_in_month"),
        hll_sketch_estimate(cumulative_sketch).alias("points_to_date"),
    )
