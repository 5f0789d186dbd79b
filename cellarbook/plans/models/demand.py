"""Monthly unit sales forecasts for each web product.

Sales are modelled as a product's *level* times a *seasonal factor*, the mean sales of all products
in that month. Seasonal adjustment lets every earlier month contribute to the level, whereas a
naive forecast would carry over the previous month's noise and seasonality.
"""

from dataclasses import dataclass
from datetime import date
from statistics import mean, median

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarbook.functions.money import sum_or_zero
from cellarbook.plans.models.evaluation import report_mean_absolute_error
from cellarbook.plans.reconcile.cleaning import clean_export
from cellarbook.schemas import SNAPSHOT_SKU_KEYS
from cellarbook.sources.tables import read_input
from cellarbook.workspace import materialize, resolve_output_folder

# Exponential decay: the weight of each month relative to the following month.
MONTHLY_DECAY_FACTOR = 0.9

# The weight, in months, of the prior that a product sells at the median level. It determines the
# forecast for new products, and has little effect once there is a month of history.
PRIOR_WEIGHT_MONTHS = 0.05


@dataclass(frozen=True)
class MarketModel:
    """Parameters shared by all products: monthly seasonal factors and the median product level."""

    seasons: dict[date, float]
    median_level: float

    def season_of(self, period_col: str) -> Column:
        """Return each row's seasonal factor, or null for a month that the model was not fitted on."""
        factor_map = F.create_map(
            *(F.lit(part) for pair in self.seasons.items() for part in pair)
        )
        return F.try_element_at(factor_map.cast("map<date, double>"), period_col)

    def expected_season(self, target: date) -> float:
        """Forecast the seasonal factor for ``target`` as the mean of the latest and median factors.

        The median covers the same calendar month in earlier years, falling back to all months.
        """
        if not self.seasons:
            return 0.0
        same_month_factors = [
            factor
            for month, factor in self.seasons.items()
            if month.month == target.month
        ]
        return mean(
            [
                self.seasons[max(self.seasons)],
                median(same_month_factors or self.seasons.values()),
            ]
        )


def _units_sold() -> Column:
    """Null out negative sales, which are returns or data errors and do not reflect demand."""
    return F.when(F.col("total_sales") >= 0, F.col("total_sales"))


def fit_market_model(history: DataFrame) -> MarketModel:
    """Fit the market model on clean web rows. Only one row per month is collected to the driver."""
    monthly_stats = history.groupBy("period").agg(
        F.avg(_units_sold()).alias("season"),
        F.percentile_approx(_units_sold(), 0.5).alias("median_units"),
    )
    months_with_sales = monthly_stats.where(F.col("season") > 0).collect()
    levels = [row.median_units / row.season for row in months_with_sales]
    return MarketModel(
        {row.period: row.season for row in months_with_sales}, median(levels or [0.0])
    )


def forecast_month(sales: DataFrame, target: date) -> DataFrame:
    """Forecast the clean web rows of ``target`` using only earlier months. Reads ``sales`` twice.

    ``baseline_units`` is the naive forecast: the product's last observed sales, or 0.
    """
    period = F.col("period")
    units = F.col("total_sales")
    market = fit_market_model(sales.where(period < target))
    prior_weight = PRIOR_WEIGHT_MONTHS * median(market.seasons.values() or [1.0])

    past_units = F.when(period < target, _units_sold())
    weight = F.when(
        past_units.isNotNull(),
        F.pow(MONTHLY_DECAY_FACTOR, F.months_between(F.lit(target), period)),
    )
    weighted_units = (
        sum_or_zero(weight * past_units) + prior_weight * market.median_level
    )
    weighted_factors = sum_or_zero(weight * market.season_of("period")) + prior_weight
    forecast = F.round(
        weighted_units / weighted_factors * market.expected_season(target), 3
    )
    last_observed = F.max_by(
        units, F.when((period < target) & units.isNotNull(), period)
    )
    return (
        sales.where(period <= target)
        .groupBy("shop_id", "sku")
        .agg(
            F.max(period).alias("period"),
            F.max(F.when(period == target, units)).alias("actual_units"),
            forecast.alias("forecast_units"),
            F.coalesce(last_observed, F.lit(0)).alias("baseline_units"),
        )
        .where(period == target)
        .select(*SNAPSHOT_SKU_KEYS, "actual_units", "forecast_units", "baseline_units")
    )


def forecast_units(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backtest on the latest month and return forecast and actual units.

    The errors of the model and the naive baseline are written to ``forecast_errors``.
    """
    web = clean_export("web", read_input(spark, data_dir, "web_export"))
    sales = materialize(web.select(*SNAPSHOT_SKU_KEYS, "total_sales"))
    latest_period = sales.agg(F.max("period")).first()[0] or date.today()
    forecasts = materialize(forecast_month(sales, latest_period))
    evaluation_cols = map(F.col, ["actual_units", "forecast_units", "baseline_units"])
    report_mean_absolute_error(
        forecasts,
        *evaluation_cols,
        f"{resolve_output_folder(spark, output_dir)}/forecast_errors",
    )
    return forecasts.drop("baseline_units")
