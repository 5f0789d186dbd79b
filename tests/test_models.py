"""Accuracy tests for approximate aggregations and for models evaluated on held-out data."""

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellarbook.definitions import get_sql_definition
from cellarbook.plans.audit.links import trace_web_products
from cellarbook.plans.models import (
    demand,
    link_suggestions,
    pricing,
    title_prices,
    unusual_months,
)
from cellarbook.plans.quality import estimates
from cellarbook.plans.reconcile.cleaning import load_clean
from cellarbook.schemas import SNAPSHOT_PRODUCT_KEYS, SNAPSHOT_SKU_KEYS
from cellarbook.sources.exports import Exports
from cellarbook.workspace import materialize
from tests.compare import assert_rows, run_sql
from tests.odd_data import MONTHS, Tables, write_tables


def table(name: str, data_dir: str):
    return run_sql(get_sql_definition(name), data_dir).to_pandas()


def test_price_quantiles_have_a_small_rank_error(spark, data_dir):
    prices = dict(list(table("merge_sources", data_dir).groupby("period").price))
    rows = estimates.approx_price_quantiles(spark, data_dir).collect()
    assert len(rows) == len(prices) * len(estimates.PRICE_QUANTILES)
    for period, quantile, n_prices, price in rows:
        assert n_prices == len(prices[period]) and (prices[period] == price).any()
        assert (prices[period] < price).mean() <= quantile + 0.005
        assert (prices[period] <= price).mean() >= quantile - 0.005


def test_approx_distinct_counts_are_accurate_and_ignore_duplicates(spark):
    df = spark.range(240_000).selectExpr(
        "id % 2 AS shop_id",
        "make_date(2024, 1 + id DIV 80000, 1) AS period",
        "if(id DIV 80000 = 1, NULL, id DIV 2 % 60000) AS product_id",
        "string(product_id) AS id_web",
        "left(id_web, 1) AS sku",
    )
    counts_df = estimates.estimate_distinct_keys(Exports(df, df, df))
    erp = sorted(counts_df.where("export_kind = 'erp'").collect())
    assert [row.n_keyed_rows for row in erp] == [80_000, 0, 80_000]
    assert [row.approx_keys for row in erp] == pytest.approx(
        [80_000, 0, 80_000], rel=0.05
    )
    cumulative_counts = [row.approx_keys_to_date for row in erp]
    assert cumulative_counts == pytest.approx([80_000, 80_000, 120_000], rel=0.05)

    doubled_df = df.union(df).repartition(3)
    recounted_df = estimates.estimate_distinct_keys(
        Exports(doubled_df, doubled_df, doubled_df)
    )
    assert_rows(
        recounted_df.drop("n_keyed_rows"), counts_df.drop("n_keyed_rows").collect()
    )


def test_price_bands_fit_at_least_as_well_as_terciles(spark, data_dir):
    bands = pricing.compute_price_bands(spark, data_dir).toPandas()
    assert len(bands) == (table("merge_sources", data_dir).price > 0).sum()
    for _, month in bands.groupby("period"):
        log_prices = np.log(month.price)
        tercile_sse = sum(
            part.var() * len(part) for part in np.array_split(np.sort(log_prices), 3)
        )
        assert ((log_prices - month.centre) ** 2).sum() <= tercile_sse
        assert np.allclose(
            month.centre, log_prices.groupby(month.band).transform("mean")
        )
        assert list(month.sort_values("price").band.unique()) == [1, 2, 3]


def test_titles_predict_prices_better_than_the_median(spark, data_dir, tmp_path):
    scored = title_prices.estimate_price_from_title(
        spark, data_dir, str(tmp_path)
    ).toPandas()
    assert len(scored) == len(table("clean_web", data_dir))
    assert (np.isfinite(scored.estimated_price) & (scored.estimated_price > 0)).all()
    labelled = scored[scored.actual_price > 0]
    log_prices = np.log(labelled.actual_price)
    mae = (np.log(labelled.estimated_price) - log_prices).abs().mean()
    assert mae < 0.7 * (log_prices - log_prices.median()).abs().mean()
    metrics = spark.read.parquet(f"{tmp_path}/title_errors").first()
    assert metrics.model_error == pytest.approx(mae)


def test_shop_prices_do_not_leak_into_own_estimates(spark, sample_dir):
    products_df = materialize(trace_web_products(load_clean(spark, sample_dir)))

    def get_shop_estimates(df) -> dict:
        scored_df = title_prices.with_estimated_price(df).where("shop_id = 1")
        return dict(scored_df.select("product_name", "estimated_price").collect())

    scaled_df = products_df.withColumn(
        "price", F.expr("if(shop_id = 1, price * 100, price)")
    )
    assert get_shop_estimates(scaled_df) == pytest.approx(
        get_shop_estimates(products_df), rel=1e-9
    )
    single_shop_estimates = get_shop_estimates(products_df.where("shop_id = 1"))
    assert set(single_shop_estimates.values()) == {title_prices.FALLBACK_PRICE}


def test_rare_token_affects_estimated_price(spark):
    rows = [(shop, f"red common{n}", 10.0) for shop in range(6) for n in range(300)]
    rows += [
        (0, "red rarity", 900.0),
        (1, "red rarity", None),
        (1, "red unheard", None),
    ]
    products_df = spark.createDataFrame(
        rows, "shop_id long, product_name string, price double"
    )
    scored_df = title_prices.with_estimated_price(products_df).where("shop_id = 1")
    predictions = dict(scored_df.select("product_name", "estimated_price").collect())
    assert predictions["red rarity"] > 1.3 * predictions["red unheard"]


def test_two_shops_with_valid_prices_provide_training_data_for_each_other(spark):
    rows = [(0, "red", 8.0), (1, "red", None), (2, "red", -1.0), (3, "red", 40.0)]
    products_df = spark.createDataFrame(
        rows, "shop_id long, product_name string, price double"
    )
    scored_df = title_prices.with_estimated_price(products_df).where("price > 0")
    predictions = dict(scored_df.select("shop_id", "estimated_price").collect())
    assert predictions == pytest.approx({0: 40, 3: 8})


def test_forecast_outperforms_last_value_baseline(spark, data_dir, tmp_path):
    rows = demand.forecast_units(spark, data_dir, str(tmp_path)).collect()
    web = table("clean_web", data_dir).sort_values("period")
    is_target = web.period == web.period.max()
    history = web[~is_target].dropna(subset="total_sales")
    latest = history.groupby(["shop_id", "sku"]).total_sales.last()
    assert len(rows) == is_target.sum()
    assert all(0 <= row.forecast_units < math.inf for row in rows)

    labelled = [row for row in rows if row.actual_units is not None]
    model_mae = np.mean(
        [abs(row.forecast_units - row.actual_units) for row in labelled]
    )
    naive_mae = np.mean(
        [abs(latest.get((r.shop_id, r.sku), 0) - r.actual_units) for r in labelled]
    )
    assert model_mae < 0.9 * naive_mae
    metrics = spark.read.parquet(f"{tmp_path}/forecast_errors").first()
    assert tuple(metrics) == pytest.approx((len(labelled), model_mae, naive_mae))


def test_target_month_does_not_leak_into_forecast(spark):
    target = MONTHS[2]

    def forecast(history: list[tuple], units: int) -> dict:
        rows = [*history, *((1, target, sku, units) for sku in ("a", "b", "new"))]
        df = spark.createDataFrame(rows, [*SNAPSHOT_SKU_KEYS, "total_sales"])
        return {
            row.sku: row.forecast_units
            for row in demand.forecast_month(df, target).collect()
        }

    history = [
        (1, MONTHS[0], "a", 8),
        (1, MONTHS[0], "b", -3),
        (1, MONTHS[1], "a", None),
    ]
    assert (
        forecast(history, 0)
        == forecast(history, 999)
        == {"a": 8.0, "b": 8.0, "new": 8.0}
    )
    assert set(forecast([], 5).values()) == {0.0}


def test_suggestions_recover_held_out_links(spark, sample_dir, tmp_path):
    clean = load_clean(spark, sample_dir)
    is_held_out = F.pmod(F.xxhash64(*SNAPSHOT_PRODUCT_KEYS), F.lit(10)) == 0
    held_out_keys = (
        clean.bridge.where(is_held_out).select(*SNAPSHOT_PRODUCT_KEYS).toPandas()
    )
    ground_truth = table("merge_sources", sample_dir).merge(held_out_keys)

    masked_exports = clean._replace(bridge=clean.bridge.where(~is_held_out))
    suggestions = link_suggestions.suggest_links(
        masked_exports, str(tmp_path)
    ).toPandas()
    assert not suggestions.duplicated(SNAPSHOT_PRODUCT_KEYS).any()
    assert not suggestions.duplicated(SNAPSHOT_SKU_KEYS).any()
    matched = ground_truth.merge(suggestions, on=SNAPSHOT_PRODUCT_KEYS)
    n_correct = (matched.sku_x == matched.sku_y).sum()
    assert n_correct > 0.98 * len(matched) and n_correct > 0.95 * len(ground_truth)


def test_links_missing_in_every_month_are_recovered_regardless_of_id_gaps(
    spark, tmp_path
):
    tables = Tables()
    id_gaps = {1: 1, 2: 5000, 3: 10**12}
    for (shop, id_gap), month, n in itertools.product(
        id_gaps.items(), MONTHS[:2], range(12)
    ):
        tables.add_product(shop, month, n * id_gap, 5.0, sku=f"w{n}")
        tables["web_export"][-1]["guid"] = f"?p={700 + 3 * n}"
        if n in (4, 5, 9):
            tables["bridge_export"].pop()
    suggestions_df = link_suggestions.suggest_missing_links(
        spark, write_tables(tmp_path, tables)
    )
    expected = [
        (n * gap, f"w{n}", "sequence") for gap in id_gaps.values() for n in (4, 5, 9)
    ]
    assert_rows(suggestions_df.select("product_id", "sku", "clues"), expected * 2)


def test_flags_injected_anomalies_but_not_seasonality(spark, sample_dir):
    scored = unusual_months.detect_anomalous_snapshots(spark, sample_dir).toPandas()
    assert len(scored) == len(table("all_snapshots", sample_dir))
    assert 0 < scored.is_unusual.mean() < 0.2
    assert (
        scored[(scored.n_products == 0) & (scored.usual_products > 5)]
        .dropna()
        .is_unusual.all()
    )

    df = spark.range(60).selectExpr(
        "id DIV 12 AS shop_id",
        "make_date(2024, 1 + id % 12, 1) AS period",
        "if(id = 3, 10, 40 + id % 3) AS n_products",
        "if(id = 17, 2000D, 20D) AS typical_price",
        "(200 + id % 7) * if(id % 12 = 11, 3, 1) AS n_units",
        "n_units * 20D AS total_revenue",
    )
    flagged_df = (
        unusual_months.flag_anomalies(df)
        .where("is_unusual")
        .select("shop_id", "reason")
    )
    assert_rows(flagged_df, [(0, "n_products_low"), (1, "typical_price_high")])
    unscored_df = unusual_months.flag_anomalies(df.where("id < 2")).select(
        "score", "is_unusual"
    )
    assert_rows(unscored_df, [(None, None)] * 2)
