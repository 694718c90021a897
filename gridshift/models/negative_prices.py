"""Classify negative-price days from generation and demand features."""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, avg, col, count_if, exp, lit, try_divide

from gridshift.domain import Study
from gridshift.functions.clock import is_weekend
from gridshift.functions.numeric import clamp, null_to_zero
from gridshift.plans.staging import filter_priced_days
from gridshift.sources.storage import materialize

# Round the weights to remove floating-point noise from the executors' aggregation order.
_WEIGHT_DECIMALS = 4


def score_days(market_days: DataFrame, study: Study) -> DataFrame:
    """Predict the probability of a negative price for each market day from the cut-off onward.

    A single logistic regression is trained on pre-cut-off days from all regions. Ratio features
    make regions of different sizes comparable, and are clipped to limit the effect of spikes.
    """

    def clip_ratio(
        numerator: Column, denominator: Column, upper_bound: float
    ) -> Column:
        return clamp(
            null_to_zero(try_divide(numerator, denominator)), lit(0.0), lit(upper_bound)
        )

    renewable = col("renewable")
    coverage = col("cover")
    running_avg_coverage = avg(coverage).over(
        Window.partitionBy("region").orderBy("date")
    )
    features = array(
        coverage,
        clip_ratio(coverage, running_avg_coverage, upper_bound=3.0),
        clip_ratio(renewable, col("generation"), upper_bound=1.0),
        is_weekend("date").cast("double"),
    )
    examples = materialize(
        filter_priced_days(market_days)
        .withColumn("cover", clip_ratio(renewable, col("consumption"), upper_bound=1.5))
        .withColumns({"is_negative": col("price") < 0, "inputs": features})
        .select("region", "date", "is_negative", "inputs"),
        "price-examples",
    )
    is_after = col("date") >= study.cutoff
    probability = 1 / (1 + exp(-_fit_log_odds(examples.filter(~is_after))))
    return (
        examples.filter(is_after).withColumn("probability", probability).drop("inputs")
    )


def _fit_log_odds(train_df: DataFrame) -> Column:
    is_negative = col("is_negative")
    n_negative, n_non_negative = train_df.agg(
        count_if(is_negative), count_if(~is_negative)
    ).head()
    if not n_negative or not n_non_negative:
        return lit(math.log((n_negative + 1) / (n_non_negative + 1)))
    labelled = train_df.select(
        array_to_vector(col("inputs")).alias("features"),
        is_negative.cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=0.001).fit(labelled)
    weights = model.coefficients.toArray().round(_WEIGHT_DECIMALS).tolist()
    terms = (col("inputs")[index] * weight for index, weight in enumerate(weights))
    return sum(terms, lit(round(model.intercept, _WEIGHT_DECIMALS)))
