"""Price band clustering and price elasticity of demand."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarbook.operators.banding import with_three_bands
from cellarbook.plans.reconcile.merging import load_merged
from cellarbook.plans.segments.labels import load_materialized_prices

# Resolution of the band boundaries in log price, equivalent to 0.2% of the price.
_BAND_RESOLUTION = 0.002


def fit_price_bands(products: DataFrame) -> DataFrame:
    """Assign each product with a positive price a monthly ``band`` and that band's log ``centre``.

    Prices are clustered on a log scale, so that 10 is as far from 20 as 100 is from 200.
    """
    priced = products.where(F.col("price") > 0).withColumn("log_price", F.log("price"))
    return with_three_bands(priced, "log_price", ["period"], _BAND_RESOLUTION).drop(
        "log_price"
    )


def fit_elasticity(products: DataFrame) -> DataFrame:
    """Fit a least-squares regression of log(1 + units) on log(price) per shop, across all months.

    Coefficients are null without two distinct prices. Constant sales give a slope of exactly 0.
    """
    x, y = F.log("price"), F.log1p("total_sales")
    ols_slope = F.when(
        F.min(y) < F.max(y), F.try_divide(F.covar_pop(x, y), F.var_pop(x))
    )
    slope = F.when(F.min("price") < F.max("price"), ols_slope.otherwise(0.0))
    valid_products = products.where((F.col("price") > 0) & (F.col("total_sales") >= 0))
    return valid_products.groupBy("shop_id").agg(
        F.count("*").alias("n_rows"),
        slope.alias("slope"),
        (F.avg(y) - slope * F.avg(x)).alias("intercept"),
    )


def compute_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each month's prices into low, medium and high bands, without fixed thresholds.

    Returns one row per product with a positive price. Band 1 is the cheapest.
    """
    return fit_price_bands(load_materialized_prices(spark, data_dir))


def compute_price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each shop's price elasticity of demand, as a guide for discounts.

    A ``slope`` of -0.5 means that a wine which costs 10% more sells about 5% less.
    """
    return fit_elasticity(load_merged(spark, data_dir))
