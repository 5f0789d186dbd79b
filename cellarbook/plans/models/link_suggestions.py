"""Record linkage between unmatched ERP products and unmatched web products.

The ERP has no product names, so pairwise comparison is not possible. Instead, each match rule
(``clue`` in the output) predicts one attribute of a product's web listing:

- ``spelling``: the mapped SKU, ignoring case, spaces, leading zeros and a trailing ``.0``;
- ``history``: the product's SKU in its previous linked month, or else its next one;
- ``title``: the product's title in that month, which still matches after a SKU change;
- ``sequence``: the listing's post number, linearly interpolated from the neighbouring product ids,
  since products tend to be entered in both systems in the same order.

A rule yields a candidate only if exactly one listing in the snapshot has that attribute, so the
cost is linear. Each rule's precision is estimated by evaluating it on known links.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellarbook.operators.dedup import keep_first
from cellarbook.operators.joins import lookup_join, never_broadcast
from cellarbook.operators.running import previous_non_null, with_nearest_non_null
from cellarbook.plans.reconcile.cleaning import load_clean
from cellarbook.plans.reconcile.merging import select_sku_mappings
from cellarbook.schemas import (
    SHOP_PRODUCT_KEYS,
    SNAPSHOT_KEYS,
    SNAPSHOT_PRODUCT_KEYS,
    SNAPSHOT_SKU_KEYS,
)
from cellarbook.sources.exports import Exports
from cellarbook.sources.tables import write_table
from cellarbook.workspace import materialize, resolve_output_folder

MATCH_RULES = ["spelling", "history", "title", "sequence"]

_ATTRIBUTE_KEYS = [*SNAPSHOT_KEYS, "clue_no", "attribute"]


def _normalize_sku(sku_col: str) -> Column:
    return F.regexp_replace(F.lower(sku_col), r"\A[\s0]+|\s|\.0+\s*\z", "")


def _explode_rule_hashes(**attributes: Column) -> Column:
    """Explode into one row per rule, with its index and attribute hash. Null attributes stay null."""
    values = (attributes[rule] for rule in MATCH_RULES)
    hashes = (F.when(value.isNotNull(), F.xxhash64(value)) for value in values)
    return F.posexplode(F.array(*hashes)).alias("clue_no", "attribute")


def _with_adjacent_link(products: DataFrame) -> DataFrame:
    """Add the SKU and title of the product's previous link, falling back to its next one."""
    link = F.when(F.col("is_merged"), F.struct("sku", "title"))
    product_window = Window.partitionBy(*SHOP_PRODUCT_KEYS)
    prev_link = previous_non_null(link, product_window.orderBy("period"))
    next_link = previous_non_null(link, product_window.orderBy(F.desc("period")))
    return products.withColumn("other_month", F.coalesce(prev_link, next_link))


def _predicted_attributes(products: DataFrame) -> DataFrame:
    """Predict a listing attribute per product and rule, without using the product's current listing."""
    position = F.col("product_id").cast("double")
    point = F.when(
        F.col("post_no").isNotNull(), F.struct(position.alias("position"), "post_no")
    )
    below, above = F.col("below"), F.col("above")
    # Divide last so that integer post numbers stay exact, regardless of the spacing of the ids.
    numerator = (above.post_no - below.post_no) * (position - below.position)
    interpolated_post_no = below.post_no + F.try_divide(
        numerator, above.position - below.position
    )
    with_bounds = with_nearest_non_null(products, SNAPSHOT_KEYS, "product_id", point)
    interpolated = with_bounds.withColumn("on_line", interpolated_post_no)
    rule_hashes = _explode_rule_hashes(
        spelling=_normalize_sku("sku"),
        history=F.col("other_month.sku"),
        title=F.col("other_month.title"),
        sequence=F.col("on_line"),
    )
    known_sku = F.when(F.col("is_merged"), F.col("sku")).alias("known_sku")
    return interpolated.select(*SNAPSHOT_PRODUCT_KEYS, known_sku, rule_hashes).dropna(
        subset="attribute"
    )


def _unique_attributes(listings: DataFrame) -> DataFrame:
    """Return the attributes unique to one listing in a snapshot, with that listing's ``sku``."""
    rule_hashes = _explode_rule_hashes(
        spelling=_normalize_sku("sku"),
        history=F.col("sku"),
        title=F.col("title"),
        sequence=F.col("post_no"),
    )
    return (
        listings.select(*SNAPSHOT_SKU_KEYS, rule_hashes)
        .dropna(subset="attribute")
        .groupBy(*_ATTRIBUTE_KEYS)
        .agg(F.min("sku").alias("sku"), F.count("*").alias("n_listings"))
        .where(F.col("n_listings") == 1)
    )


def _products_and_listings(exports: Exports) -> tuple[DataFrame, DataFrame]:
    """Return the ERP products left-joined to their listings, and all web listings."""
    listings = materialize(
        exports.web.select(
            *SNAPSHOT_SKU_KEYS,
            F.when(F.col("post_title").isNotNull(), F.xxhash64("post_title")).alias(
                "title"
            ),
            F.regexp_substr("guid", F.lit(r"[0-9]+\z"))
            .try_cast("double")
            .alias("post_no"),
            F.lit(True).alias("is_merged"),
        )
    )
    bridge = never_broadcast(select_sku_mappings(exports.bridge))
    mapped = exports.erp.select(*SNAPSHOT_PRODUCT_KEYS).join(
        bridge, SNAPSHOT_PRODUCT_KEYS, "left"
    )
    return (
        materialize(
            lookup_join(mapped, never_broadcast(listings), SNAPSHOT_SKU_KEYS, "left")
        ),
        listings,
    )


def generate_link_candidates(
    products: DataFrame, listings: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Return the candidate listing (``sku``) that each rule matches, per product in ``snapshots``."""
    products = lookup_join(
        _with_adjacent_link(products), snapshots, SNAPSHOT_KEYS, "left_semi"
    )
    unique_attributes = _unique_attributes(
        lookup_join(listings, snapshots, SNAPSHOT_KEYS, "left_semi")
    )
    candidates = lookup_join(
        _predicted_attributes(products),
        never_broadcast(unique_attributes),
        _ATTRIBUTE_KEYS,
    )
    return candidates.select(*SNAPSHOT_PRODUCT_KEYS, "clue_no", "sku", "known_sku")


def estimate_rule_precision(candidates: DataFrame) -> DataFrame:
    """Estimate each rule's precision on products with known links, using Laplace smoothing."""
    n_evaluated = F.count("known_sku")
    n_correct = F.count_if(F.col("sku") == F.col("known_sku"))
    return candidates.groupBy("clue_no").agg(
        F.get(F.lit(MATCH_RULES), "clue_no").alias("clue"),
        n_evaluated.alias("n_tried"),
        n_correct.alias("n_right"),
        ((n_correct + 1) / (n_evaluated + 2)).alias("reliability"),
    )


def select_best_links(
    candidates: DataFrame, rule_precision: DataFrame, unmatched_skus: DataFrame
) -> DataFrame:
    """Select the highest-confidence pairs of unmatched products and SKUs, using each at most once.

    ``confidence`` is the probability that at least one of the rules in ``clues`` is correct.
    """
    unmatched_candidates = candidates.where(F.col("known_sku").isNull())
    scored_pairs = (
        lookup_join(
            unmatched_candidates, unmatched_skus, SNAPSHOT_SKU_KEYS, "left_semi"
        )
        # Safe to broadcast: the precision table has one row per rule.
        .join(F.broadcast(rule_precision), "clue_no")
        .groupBy(*SNAPSHOT_PRODUCT_KEYS, "sku")
        .agg(
            F.round(1 - F.product(1 - F.col("reliability")), 9).alias("confidence"),
            F.array_join(F.sort_array(F.collect_list("clue")), "+").alias("clues"),
        )
    )
    best_per_product = keep_first(
        scored_pairs, SNAPSHOT_PRODUCT_KEYS, [F.desc("confidence"), "sku"]
    )
    return keep_first(
        best_per_product, SNAPSHOT_SKU_KEYS, [F.desc("confidence"), "product_id"]
    )


def suggest_links(exports: Exports, folder: str) -> DataFrame:
    """Suggest links for clean exports and write each rule's precision to ``clue_reliability``.

    Rules are applied and evaluated only in snapshots with at least one unmatched listing.
    """
    products, listings = _products_and_listings(exports)
    matched_skus = never_broadcast(
        products.where("is_merged").select(*SNAPSHOT_SKU_KEYS).distinct()
    )
    unmatched_skus = materialize(
        listings.select(*SNAPSHOT_SKU_KEYS).join(
            matched_skus, SNAPSHOT_SKU_KEYS, "left_anti"
        )
    )
    candidates = materialize(
        generate_link_candidates(
            products, listings, unmatched_skus.drop("sku").distinct()
        )
    )
    rule_precision = write_table(
        estimate_rule_precision(candidates), f"{folder}/clue_reliability"
    )
    return select_best_links(candidates, rule_precision, unmatched_skus)


def suggest_missing_links(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Suggest the mappings needed to include unmatched web sales in revenue.

    Returns one row per suggested pair of ``product_id`` and ``sku`` in a snapshot, with the
    matching rules in ``clues`` and a ``confidence`` between 0 and 1.
    """
    return suggest_links(
        load_clean(spark, data_dir), resolve_output_folder(spark, output_dir)
    )
