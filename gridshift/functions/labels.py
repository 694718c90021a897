"""Column expressions that label rows by study period and classify their series."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from gridshift.domain import BASELINE_PRICE_ID, HOME_PRICE_ID, Study

YEAR_BEFORE = "year_before"
YEAR_AFTER = "year_after"
OUTSIDE_WINDOWS = "outside_comparison_window"


def phaseout_period(date_col: Column, study: Study) -> Column:
    """Label a date as 'before' or 'after' the cutoff; the cutoff date itself is 'after'."""
    return (
        when(date_col < study.cutoff, "before")
        .otherwise("after")
        .alias("phaseout_period")
    )


def comparison_window(date_col: Column, study: Study) -> Column:
    """Label a date with its 365-day window before or after the cutoff, or as outside both."""
    return (
        when(~date_col.between(study.windows_start, study.windows_end), OUTSIDE_WINDOWS)
        .when(date_col < study.cutoff, YEAR_BEFORE)
        .otherwise(YEAR_AFTER)
        .alias("comparison_window")
    )


def period_label(window_col: Column, study: Study) -> Column:
    """Build the chart label for a comparison window from the study's dates."""

    def format_label(start_date: date, end_date: date, period: str) -> str:
        return f"{start_date:%b %Y} – {end_date:%b %Y} ({period} phase-out)"

    day_before_cutoff = study.cutoff - timedelta(days=1)
    return (
        when(
            window_col == YEAR_BEFORE,
            format_label(study.windows_start, day_before_cutoff, "Before"),
        )
        .when(
            window_col == YEAR_AFTER,
            format_label(study.cutoff, study.windows_end, "After"),
        )
        .alias("period_label")
    )


def price_country() -> Column:
    """Map a price series id to its country, regardless of the region it was fetched for."""
    filter_id = col("filter_id")
    return (
        when(filter_id == HOME_PRICE_ID, "Germany")
        .when(filter_id == BASELINE_PRICE_ID, "France")
        .alias("country")
    )


def is_generation() -> Column:
    """Return true for any generation category in the catalog."""
    return col("category").startswith("generation")


def is_energy() -> Column:
    """Return true for categories measured in MWh (all except prices)."""
    return col("category") != "price"


def category_sum(category: str) -> Column:
    """Sum ``value`` for one catalog category, returning null if the category has no values."""
    return F.sum(when(col("category") == category, col("value")))
