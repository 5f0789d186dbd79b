"""Test the generic operators against hand-computed and brute-force results."""

import itertools
import random
import re
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellarbook import workspace
from cellarbook.operators import checks
from cellarbook.operators.banding import with_three_bands
from cellarbook.operators.components import connected_components
from cellarbook.operators.dedup import keep_first, enforce_one_to_one
from cellarbook.operators.joins import lookup_join, with_group_aggregates
from cellarbook.operators.peeling import with_outlier_tiers
from cellarbook.operators.running import running_sums, with_nearest_non_null
from cellarbook.operators.tally import measure, sum_metrics
from cellarbook.operators.zscore import is_above, with_zscore
from tests.compare import assert_rows
from tests.odd_data import NAN, PRICES_AT_THRESHOLD, PRICES_WITH_ONE_PREMIUM


def test_keep_first_preserves_whole_row_and_is_idempotent(spark):
    rows = [(1, 9, "late"), (1, 2, None), (None, 4, "b"), (None, 3, "a")]
    deduped_df = keep_first(
        spark.createDataFrame(rows, "k long, n long, v string"), ["k"], ["n"]
    )
    assert_rows(keep_first(deduped_df, ["k"], ["n"]), [(1, 2, None), (None, 3, "a")])


def test_one_to_one_does_not_fall_back_to_lower_ranked_links(spark):
    links = [
        (1, "a", 1),
        (1, "b", 2),
        (2, "b", 3),
        (3, None, 4),
        (3, "c", 5),
        (4, "c", 0),
    ]
    df = spark.createDataFrame(links, "product long, sku string, n long")
    assert_rows(
        enforce_one_to_one(df, "product", "sku", "n"), [(1, "a", 1), (3, "c", 5)]
    )


@pytest.mark.parametrize("narrow", ["int", "smallint", "decimal(9, 0)"])
def test_join_keys_of_different_numeric_types_match(spark, narrow):
    left = spark.range(3)
    right = spark.range(2).select(F.col("id").cast(narrow))
    assert (
        lookup_join(left, right, ["id"]).count()
        == lookup_join(right, left, ["id"]).count()
        == 2
    )


def test_iterate_until_keeps_only_last_materialized_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(workspace, "shared_folder", lambda _: str(tmp_path))
    result_df = workspace.iterate_until(
        spark.range(8),
        step=lambda df: df.selectExpr("id DIV 2 AS id").distinct(),
        done=lambda df: df.count() == 1,
    )
    assert_rows(result_df, [(0,)])
    assert len(list(tmp_path.iterdir())) == 1


def test_nearest_non_null_is_found_across_all_null_chunks(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    non_null = [3, 4, 350]
    df = spark.range(420).selectExpr("id", "id < 400 AS g", "id * 1000000 AS position")
    result_df = with_nearest_non_null(
        df, ["g"], "position", F.when(F.col("id").isin(non_null), F.col("id"))
    )
    expected = [(id_, None, None) for id_ in range(400, 420)]
    for id_ in range(400):
        below = [k for k in non_null if k < id_]
        above = [k for k in non_null if k > id_]
        expected.append((id_, max(below, default=None), min(above, default=None)))
    assert_rows(result_df.select("id", "below", "above"), expected)


def test_group_aggregates_join_to_each_row_exactly_once(spark):
    df = spark.range(-3000, 3000).selectExpr(
        "nullif(id * 977, 0) AS id", "nullif(id % 2, 0) g"
    )
    result_df = with_group_aggregates(
        df, ["g"], [F.count("*").alias("n")], spread_by="id"
    )
    expected = [(None, 3000, 3000), (1, 1500, 1500), (-1, 1500, 1500)]
    assert_rows(result_df.groupBy("g", "n").count(), expected)


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_zscore_at_threshold_is_not_flagged(spark, partitions):
    df = spark.createDataFrame(enumerate(PRICES_AT_THRESHOLD), "id long, x double")
    scored_df = with_zscore(df.repartition(partitions), "x", [], "id")
    assert scored_df.where(is_above(F.col("z_score"), 2.0)).count() == 0


def test_zscore_requires_a_value_and_nonzero_variance(spark):
    groups = {
        "skewed": [*PRICES_WITH_ONE_PREMIUM, NAN, None],
        "constant": [0.1] * 7,
        "single": [1.0],
    }
    rows = [(group, 0, x) for group, values in groups.items() for x in values]
    df = spark.createDataFrame(rows, "g string, id long, x double")
    scored_df = with_zscore(df, "x", ["g"], "id")
    non_null_df = scored_df.where("z_score IS NOT NULL").select(
        "x", F.round("z_score", 6)
    )
    assert_rows(non_null_df, [(10.0, -0.408248)] * 5 + [(100.0, 2.041241)])


def test_running_sums_continue_across_chunks(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(900).selectExpr("id", "int(id > 50) AS g", "id % 7 AS v")
    result_df = running_sums(
        df, ["g"], [F.desc("v"), "id"], rank=F.lit(1), total=F.col("v")
    )
    expected = []
    for ids in (range(51), range(51, 900)):
        ranked = sorted(ids, key=lambda id_: (-(id_ % 7), id_))
        totals = list(itertools.accumulate(id_ % 7 for id_ in ranked))
        expected += [
            (id_, i + 1, totals[i], totals[-1]) for i, id_ in enumerate(ranked)
        ]
    assert_rows(result_df.select("id", "rank", "total", "total_final"), expected)


def test_count_check_fails_for_group_missing_from_one_table(spark):
    left = measure(spark.range(2), ["id"], n_left=1)
    right = measure(spark.range(1), ["id"], n_right=1)
    results = F.inline(
        checks.check_results([checks.within_tolerance("same", "n_right", "n_left")])
    )
    expected = [(0, "same", 1.0, 1.0, True), (1, "same", 0.0, 1.0, False)]
    assert_rows(sum_metrics(["id"], left, right).select("id", results), expected)


def test_key_metrics_count_duplicates_and_missing_values(spark):
    df = spark.createDataFrame(
        [(1, NAN), (None, None), (None, 2.0)], "k long, x double"
    )
    assert_rows(
        sum_metrics([], checks.measure_keys(df, [], ["k"], ["k", "x"], "t")),
        [(3, 1, 2, 2)],
    )


@pytest.mark.parametrize("hot_keys", [False, True])
def test_key_metrics_are_the_same_with_and_without_hot_keys(spark, hot_keys):
    rows = [(1, "a", 1.0)] * 3 + [
        (1, "A", NAN),
        (2, "a", None),
        *[(None, None, 2.0)] * 2,
    ]
    df = spark.createDataFrame(rows, "g long, k string, x double")
    metrics_df = checks.measure_keys(df, ["g"], ["k"], ["k", "x"], "t", hot_keys)
    assert_rows(
        sum_metrics(["g"], metrics_df),
        [(1, 4, 2, 0, 1), (2, 1, 0, 0, 1), (None, 2, 1, 2, 0)],
    )


def test_key_metrics_on_deduplicated_rows_add_no_aggregate_shuffle_or_sort(spark):
    input_df = spark.range(60).selectExpr("id % 2 AS g", "id % 20 AS k", "id")
    deduped_df = keep_first(input_df, ["g", "k"], ["id"])
    metrics_df = checks.measure_keys(deduped_df, ["g"], ["k"], ["id"], "t")

    def get_blocking_operators(df) -> list[str]:
        plan = df._jdf.queryExecution().executedPlan().toString()
        return re.findall("Aggregate|Exchange|Sort", plan)

    assert get_blocking_operators(metrics_df) == get_blocking_operators(deduped_df)
    assert_rows(sum_metrics(["g"], metrics_df), [(0, 10, 0, 0), (1, 10, 0, 0)])


def test_control_totals_are_optional_with_one_cent_tolerance(spark):
    cases = [
        (100.0, None, True),
        (100.0, 0.0, False),
        (100.0, 100.01, True),
        (100.0, 100.011, False),
        (123456789012.34, 123456789012.35, True),
        (None, 1.0, False),
    ]
    df = spark.createDataFrame(cases, "total double, control double, wanted boolean")
    passed = checks.all_passed([checks.matches_control_total("total", "control", 0.01)])
    assert_rows(df.select("total", "control", passed), cases)


def test_connected_components_match_label_propagation(spark):
    shuffled = random.Random(1).sample(range(-10, 14), 24)
    edges = [("chain", *pair) for pair in itertools.pairwise(shuffled)]
    edges += [("hub", 99, leaf) for leaf in range(20)] + [
        ("hub", 200, 201),
        ("hub", 300, 300),
    ]
    edges += [("small", 2, 1), ("small", 1, 2), ("small", 2**63 - 1, 2)]
    labels = {(graph, node): node for graph, *endpoints in edges for node in endpoints}
    for _, (graph, a, b) in itertools.product(edges, edges):
        labels[graph, a] = labels[graph, b] = min(labels[graph, a], labels[graph, b])

    edges_df = spark.createDataFrame(edges, "graph string, a long, b long")
    result_df = connected_components(edges_df, ["graph"], "a", "b")
    assert_rows(
        result_df,
        [(*key, min_id) for key, min_id in labels.items() if min_id != key[1]],
    )


@pytest.mark.parametrize("block_size", [1000, 2])
def test_tiers_match_iterative_outlier_removal(spark, block_size):
    groups = {
        "deep": [1.0] * 9 + [30.0, 900.0, 9e5],
        "edge": PRICES_AT_THRESHOLD,
        "one": PRICES_WITH_ONE_PREMIUM,
    }
    groups |= {"far": [1e9 + x for x in PRICES_AT_THRESHOLD], "flat": [0.1] * 3}
    groups |= {"wide": [*map(float, range(40)), 99.0, 100.0, 101.0, 500.0]}
    expected = []
    for group, remaining in groups.items():
        for tier in itertools.count(1):
            mean, stddev = statistics.mean(remaining), statistics.stdev(remaining)
            outliers = [
                x for x in remaining if stddev and round((x - mean) / stddev, 9) > 2
            ]
            expected += [
                (group, x, tier if outliers else 0) for x in outliers or remaining
            ]
            if not outliers:
                break
            remaining = [x for x in remaining if x not in outliers]

    df = spark.createDataFrame(
        [(g, 0, x) for g, x, _ in expected], "g string, id long, x double"
    )
    assert_rows(
        with_outlier_tiers(df, "x", ["g"], 2.0, block_size).drop("id"), expected
    )


def compute_bands_by_group(spark, groups: dict[str, list[float]]):
    df = spark.createDataFrame(
        [(g, x) for g in groups for x in groups[g]], "g string, x double"
    )
    return dict(list(with_three_bands(df, "x", ["g"], 0.002).toPandas().groupby("g")))


def test_bands_minimize_squared_error_over_all_splits(spark):
    rng = random.Random(2)
    groups = {
        f"size {n}": [round(rng.expovariate(1), 1) for _ in range(n)]
        for n in range(8, 30)
    }
    groups |= {"one": [2.0] * 3, "two": [1.0, 5.0, 5.0], "close": [1.0, 1.0000001, 9.0]}
    for group, bands in compute_bands_by_group(spark, groups).items():
        values = np.sort(groups[group])
        min_sse = min(
            sum(part.var() * len(part) for part in np.split(values, split_points))
            for split_points in itertools.combinations(range(1, len(values)), 2)
        )
        assert ((bands.x - bands.centre) ** 2).sum() == pytest.approx(
            min_sse, rel=1e-9, abs=1e-18
        )
        assert (
            list(bands.sort_values("x").band.unique()) == [1, 2, 3][: len(set(values))]
        )


def test_binned_bands_assign_values_to_nearest_centroid_within_tolerance(spark):
    rng = random.Random(3)
    groups = {
        "wide": [rng.gauss(3, 0.7) for _ in range(3000)],
        "clump": [1 + rng.random() * 1e-9 for _ in range(50)] + [9.0],
    }
    for bands in compute_bands_by_group(spark, groups).values():
        centroids = bands.groupby("band").x.mean()
        assert list(centroids.index) == [1, 2, 3]
        assert np.allclose(bands.centre, centroids[bands.band])
        min_distance = np.abs(bands.x.to_numpy()[:, None] - centroids.to_numpy()).min(
            axis=1
        )
        assert ((bands.x - bands.centre).abs() <= min_distance + 0.004).all()
