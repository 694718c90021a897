"""Regressions that estimate how much of the price change is attributable to the cut-off."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, least

from gridshift.domain import Study
from gridshift.functions.numeric import MWH_PER_GWH
from gridshift.operators.regression import fit_least_squares
from gridshift.plans.staging import filter_priced_days


def fit_price_regression(
    market_days: DataFrame, study: Study, min_days: int = 15
) -> DataFrame:
    """Regress price on consumption, renewable output and a post-cut-off indicator, per region.

    Energy is in GWh. A region needs ``min_days`` rows of ``staging.market_days`` on each side of
    the cut-off.
    """
    is_after = col("date") >= study.cutoff
    examples = filter_priced_days(market_days).withColumns(
        {
            "consumption": col("consumption") / MWH_PER_GWH,
            "renewable": col("renewable") / MWH_PER_GWH,
            "after": is_after.cast("double"),
        }
    )
    has_enough_days = least(count_if(is_after), count_if(~is_after)) >= min_days
    features = ["consumption", "renewable", "after"]
    fits = fit_least_squares(
        examples, ["region"], "price", features, having=has_enough_days
    )
    return fits.withColumnsRenamed(
        {"observations": "days", "after_coef": "after_effect"}
    )


def predict_counterfactual_price(
    price_pairs: DataFrame, study: Study, min_days: int = 30
) -> DataFrame:
    """Predict each region's post-cut-off home price by regressing it on the baseline price.

    ``price_pairs`` comes from ``staging.daily_price_pairs``. Only pre-cut-off rows are used to fit.
    """
    is_after = col("date") >= study.cutoff
    fits = fit_least_squares(
        price_pairs.filter(~is_after),
        ["region"],
        "de_price",
        ["fr_price"],
        count("*") >= min_days,
    )
    expected = col("intercept") + col("fr_price_coef") * col("fr_price")
    return (
        price_pairs.filter(is_after)
        .join(fits.filter(col("intercept").isNotNull()), "region")
        .select(
            "region",
            "date",
            "de_price",
            "fr_price",
            expected.alias("expected_price"),
            (col("de_price") - expected).alias("excess"),
            col("observations").alias("training_days"),
        )
    )
