"""Forecast daily demand per category."""

from collections.abc import Sequence
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    datediff,
    expr,
    floor,
    lit,
    pmod,
    when,
)

from feedweir import views
from feedweir.cluster import materialize, materialize_with_metrics

HORIZON_DAYS = 28

Amount = TypeVar("Amount", float, Column)

_WEEKDAYS = [f"weekday_{n}" for n in range(7)]
_WEEKS_LAST_YEAR = [f"week_{n}" for n in range(HORIZON_DAYS // 7)]
# Exactly 52 weeks, so year-over-year comparisons fall on the same weekday.
_YEAR_DAYS = 364
# Prior weight: the units at which a category's own pattern and the global one are weighted equally.
_CATEGORY_PRIOR = 20_000.0
# Prior weight: the units at which the global pattern and a flat one are weighted equally.
_OVERALL_PRIOR = 200.0


def forecast_category_demand(
    spark: SparkSession, data_dir: str, cutoff: str = "2023-12-04"
) -> DataFrame:
    """Forecast daily units per category for the 28 days from ``cutoff``, using earlier sales.

    ``baseline`` is the trailing 28-day daily mean. The forecast multiplies it by a weekday factor
    and a seasonal factor, which compares the same week last year with the 28 days before last
    year's cutoff. Both factors are estimated per category and shrunk towards the global factors
    when sales are sparse. ``units`` holds the actual units sold.
    """
    products = views.products(spark, data_dir, "category")
    key_sample = views.sample_sales_keys(spark, data_dir, "product_id")
    daily_units = materialize(
        products.join(
            views.sales(spark, data_dir, "product_id"), "inner", probe=key_sample
        )
        .filter("category IS NOT NULL")
        .groupBy("category", datediff("sale_date", lit(cutoff)).alias("day"))
        .agg(F.sum("quantity").alias("units"))
    )
    history = _units_by_period(daily_units.filter("day < 0"))
    total_exprs = {
        name: coalesce(F.sum(name), lit(0.0)) for name in history.columns[1:]
    }
    categories, totals = materialize_with_metrics(history, **total_exprs)

    def build_factors(period_cols: Sequence[str], total_col: str) -> Column:
        """Return each equal-length period's smoothed ratio to an even share of ``total_col``."""

        def build_factor(part: str) -> Column:
            global_factor = _shrink_to_prior(
                1.0, _OVERALL_PRIOR, len(period_cols) * totals[part], totals[total_col]
            )
            return _shrink_to_prior(
                global_factor,
                _CATEGORY_PRIOR,
                len(period_cols) * col(part),
                col(total_col),
            )

        return array(*map(build_factor, period_cols))

    day = col("day")
    weekday_factor = build_factors(_WEEKDAYS, "ever")[day % 7]
    seasonal_factor = build_factors(_WEEKS_LAST_YEAR, "recent_last_year")[
        (day / 7).cast("int")
    ]
    baseline = col("recent") / HORIZON_DAYS
    return (
        categories.withColumn("day", expr(f"explode(sequence(0, {HORIZON_DAYS - 1}))"))
        .join(
            daily_units.filter(day.between(0, HORIZON_DAYS - 1)),
            ["category", "day"],
            "left",
        )
        .select(
            "category",
            date_add(lit(cutoff), day).alias("sale_date"),
            coalesce("units", lit(0)).alias("units"),
            baseline.alias("baseline"),
            (baseline * weekday_factor * seasonal_factor).alias("predicted"),
        )
    )


def _units_by_period(history: DataFrame) -> DataFrame:
    """Sum units per category for each period used by the forecast. The cutoff is day 0."""
    day = col("day")
    last_year_day = day + _YEAR_DAYS

    def sum_units(condition: Column) -> Column:
        return F.sum(when(condition, col("units")).otherwise(0.0))

    def sum_last_year(condition: Column) -> Column:
        """Sum matching units, or return 0 if the category is too new to estimate seasonality."""
        return when(
            F.min(last_year_day) <= -HORIZON_DAYS, sum_units(condition)
        ).otherwise(0.0)

    return history.groupBy("category").agg(
        sum_units(lit(True)).alias("ever"),
        sum_units(day >= -HORIZON_DAYS).alias("recent"),
        sum_last_year(last_year_day.between(-HORIZON_DAYS, -1)).alias(
            "recent_last_year"
        ),
        *[sum_units(pmod(day, 7) == n).alias(name) for n, name in enumerate(_WEEKDAYS)],
        *[
            sum_last_year(floor(last_year_day / 7) == n).alias(c)
            for n, c in enumerate(_WEEKS_LAST_YEAR)
        ],
    )


def _shrink_to_prior(
    prior: float, weight: float, part: Amount, total: Amount
) -> Amount:
    """Shrink ``part / total`` towards ``prior``, using ``weight`` as a pseudo-count of units."""
    return (part + prior * weight) / (total + weight)
