"""Anomaly detection against each shop's baseline, for the many months without control totals.

Each snapshot is summarized by a few metrics, compared on a log scale. The seasonal effect shared by
all shops is removed first. The residual from the shop's median is then scaled by its median
absolute deviation (MAD). Medians are used throughout so that outliers don't skew the baseline.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellarbook.functions.money import to_money_decimal
from cellarbook.operators.tally import measure, sum_metrics
from cellarbook.plans.reconcile.revenue import reconcile
from cellarbook.schemas import SNAPSHOT_KEYS
from cellarbook.sources.exports import read_exports
from cellarbook.workspace import materialize

# The monitored metrics, each with a floor on its log-scale deviation. Without a floor, a very
# stable shop would be flagged for negligible changes.
MIN_DEVIATION_BY_METRIC = {
    "n_products": 0.08,
    "typical_price": 0.05,
    "n_units": 0.15,
    "total_revenue": 0.18,
}

SCORE_THRESHOLD = 3.5

# A shop needs at least this many months of history to have a baseline.
MIN_HISTORY_MONTHS = 4

# Scale factor from the MAD to the standard deviation, for normally distributed data.
_MAD_TO_STDDEV = 1.4826


def compute_snapshot_metrics(lines: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Compute the monitored metrics per snapshot. ``typical_price`` is the geometric mean price."""
    log_price = F.log("price")
    metrics = measure(
        lines,
        SNAPSHOT_KEYS,
        n_products=1,
        n_units=F.col("total_sales"),
        total_revenue=to_money_decimal("revenue"),
        log_prices=log_price,
        n_prices=log_price.isNotNull(),
    )
    return sum_metrics(SNAPSHOT_KEYS, metrics, snapshots).select(
        *SNAPSHOT_KEYS,
        "n_products",
        F.exp(F.try_divide("log_prices", "n_prices")).alias("typical_price"),
        "n_units",
        F.col("total_revenue").cast("double"),
    )


def score_metrics(snapshot_metrics: DataFrame) -> DataFrame:
    """Return the ``value``, baseline (``usual``) and ``score`` per snapshot and metric (``figure``)."""
    # A shop has one row per month and metric, so window size is bounded by the number of months.
    shop_window = Window.partitionBy("shop_id", "figure")

    def subtract_shop_median(value: Column) -> Column:
        return value - F.median(value).over(shop_window)

    log_metrics = (
        snapshot_metrics.unpivot(
            SNAPSHOT_KEYS, list(MIN_DEVIATION_BY_METRIC), "figure", "value"
        )
        .dropna(subset="value")
        .withColumn("size", F.signum("value") * F.log1p(F.abs("value")))
    )
    seasonality = (
        log_metrics.withColumn("swing", subtract_shop_median(F.col("size")))
        .groupBy("period", "figure")
        .agg(
            F.percentile_approx("swing", 0.5).alias("swing"),
            F.count("*").alias("n_shops"),
        )
    )
    # With fewer than three shops, one shop's anomaly would be mistaken for seasonality.
    seasonal_effect = F.when(F.col("n_shops") >= 3, F.col("swing")).otherwise(0.0)
    min_deviation = F.coalesce(
        *(F.when(F.col("figure") == k, v) for k, v in MIN_DEVIATION_BY_METRIC.items())
    )
    robust_stddev = F.greatest(
        _MAD_TO_STDDEV * F.median(F.abs("gap")).over(shop_window), min_deviation
    )
    return (
        # The seasonality table is small enough to broadcast: one row per month and metric.
        log_metrics.join(F.broadcast(seasonality), ["period", "figure"])
        .withColumn("gap", subtract_shop_median(F.col("size") - seasonal_effect))
        .select(
            *SNAPSHOT_KEYS,
            "figure",
            "value",
            F.expm1(F.col("size") - F.col("gap")).alias("usual"),
            F.when(
                F.count("*").over(shop_window) >= MIN_HISTORY_MONTHS,
                F.col("gap") / robust_stddev,
            ).alias("score"),
        )
    )


def flag_anomalies(snapshot_metrics: DataFrame) -> DataFrame:
    """Return each snapshot's product and revenue baselines, highest score, anomaly flag and reason."""

    def pivot_metric(metric: str, column: str) -> Column:
        return F.max(F.when(F.col("figure") == metric, F.col(column)))

    max_score = F.max(F.abs("score"))
    is_anomalous = max_score > SCORE_THRESHOLD
    reason = F.concat("figure", F.when(F.col("score") > 0, "_high").otherwise("_low"))
    top_reason = F.max_by(reason, F.struct(F.abs("score"), "figure"))
    return (
        score_metrics(snapshot_metrics)
        .groupBy(*SNAPSHOT_KEYS)
        .agg(
            pivot_metric("n_products", "value").cast("long").alias("n_products"),
            F.round(pivot_metric("n_products", "usual"), 1).alias("usual_products"),
            pivot_metric("total_revenue", "value").alias("total_revenue"),
            F.round(pivot_metric("total_revenue", "usual"), 2).alias("usual_revenue"),
            F.round(max_score, 3).alias("score"),
            is_anomalous.alias("is_unusual"),
            F.when(is_anomalous, top_reason).alias("reason"),
        )
    )


def detect_anomalous_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every snapshot against its shop's baseline and flag anomalies.

    ``usual_products`` and ``usual_revenue`` can substitute for control totals. A flagged snapshot
    has a ``reason`` such as ``n_products_low``. A shop with too little history cannot be scored, so
    both its ``score`` and ``is_unusual`` are null.
    """
    exports = read_exports(spark, data_dir)
    return flag_anomalies(
        materialize(compute_snapshot_metrics(reconcile(exports), exports.snapshots()))
    )
