"""Typical generation mixes, found by clustering the days of all regions."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, array_position, col, lit

from gridshift.functions.labels import category_sum, is_generation
from gridshift.functions.numeric import null_to_zero
from gridshift.operators.small_groups import small_groups
from gridshift.plans.staging import with_catalog
from gridshift.sources.storage import materialize

_SHARES = {
    "renewable_share": "generation_renewable",
    "fossil_share": "generation_fossil",
    "nuclear_share": "generation_nuclear",
}

_DAYS_PER_TASK = 25_000
_MAX_TASKS = 20_000


def compute_daily_mixes(daily: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per region and date, the renewable, fossil and nuclear fractions of all positive output."""
    shares = (
        (null_to_zero(category_sum(category)) / F.sum("value")).alias(name)
        for name, category in _SHARES.items()
    )
    output = with_catalog(daily, catalog, only=is_generation()).filter(col("value") > 0)
    return small_groups(output, "region", "date").agg(*shares)


def assign_regimes(mixes: DataFrame, regimes: int = 4) -> DataFrame:
    """Add each mix's k-means cluster as ``regime``, numbered by rising renewable share."""
    mixes = materialize(mixes, "daily-mixes")
    days = mixes.count()
    if not days:
        return mixes.withColumn("regime", lit(0))

    # The start of k-means is drawn per partition. Partitions that follow from the data alone
    # make it the same on every run and cluster.
    tasks = min(days // _DAYS_PER_TASK + 1, _MAX_TASKS)
    vectors = (
        mixes.repartition(tasks, "region", "date")
        .sortWithinPartitions("region", "date")
        .select(array_to_vector(array(*_SHARES)).alias("features"))
    )
    model = KMeans(k=regimes, seed=1, maxIter=100).fit(vectors)
    centers = sorted(center.round(9).tolist() for center in model.clusterCenters())

    def squared_distance(center: list[float]) -> Column:
        return sum(
            (col(name) - share) ** 2
            for name, share in zip(_SHARES, center, strict=True)
        )

    distances = array(*map(squared_distance, centers))
    nearest = array_position(distances, array_min(distances)) - 1
    return mixes.withColumn("regime", nearest.cast("int"))
