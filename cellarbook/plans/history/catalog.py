"""A persistent catalog with the latest known state of every product that was ever merged."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarbook.plans.history.changes import with_is_current
from cellarbook.plans.reconcile.merging import load_merged
from cellarbook.schemas import DATE, DOUBLE, LONG, SHOP_PRODUCT_KEYS, TEXT, build_schema
from cellarbook.sources.partitioned import PartitionedTable, get_or_init_bucket_count
from cellarbook.sources.tables import in_months, collect_months
from cellarbook.workspace import (
    materialize,
    resolve_output_folder,
    get_input_size_bytes,
)

_STATE_SCHEMA = build_schema(
    sku=TEXT, product_name=TEXT, price=DOUBLE, stock_quantity=LONG, total_sales=LONG
)
_CATALOG_SCHEMA = build_schema(
    build_schema(shop_id=LONG, product_id=LONG),
    _STATE_SCHEMA,
    first_period=DATE,
    last_period=DATE,
)

_BYTES_PER_BUCKET = 256 << 20

# Product ids are bucketed in contiguous ranges of 2**16, so a small shop spans one or two buckets
# and a very large shop is spread across all of them.
_RUN_BITS = 16


class Catalog:
    """The catalog table at ``path``. Upserts are idempotent and batches may arrive in any order.

    ``buckets`` applies only to a new table; an existing table keeps its bucket count.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 1):
        buckets = get_or_init_bucket_count(spark, path, buckets)
        bucket_expr = (
            f"pmod(xxhash64(shop_id, shiftright(product_id, {_RUN_BITS})), {buckets})"
        )
        self._table = PartitionedTable(
            spark, path, _CATALOG_SCHEMA, {"bucket": bucket_expr}
        )

    def upsert(self, merged: DataFrame) -> None:
        """Insert new products and update existing ones from merged rows covering whole months.

        The latest month takes precedence. Within a month, incoming rows replace stored ones so that
        corrections take effect. Only buckets containing the batch's products are read and written.
        """
        incoming = merged.select(
            *SHOP_PRODUCT_KEYS,
            *_STATE_SCHEMA.names,
            F.col("period").alias("first_period"),
            F.col("period").alias("last_period"),
            F.lit(True).alias("is_incoming"),
        )
        latest_state = F.max_by(
            F.struct(*_STATE_SCHEMA.names), F.struct("last_period", "is_incoming")
        )

        def merge(existing: DataFrame) -> DataFrame:
            versions = existing.withColumn("is_incoming", F.lit(False)).unionByName(
                incoming
            )
            products = versions.groupBy(*SHOP_PRODUCT_KEYS).agg(
                latest_state.alias("state"),
                F.min("first_period").alias("first_period"),
                F.max("last_period").alias("last_period"),
            )
            return products.select("*", "state.*")

        self._table.update(merge, self._table.partitions_of(merged))

    def read(self) -> DataFrame:
        """Return the stored products, flagging those present in their shop's latest merged month."""
        return with_is_current(self._table.read(), "last_period")


def upsert_current_catalog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = 3,
) -> DataFrame:
    """Upsert all months into the catalog in ``n_batches`` batches, and return the catalog.

    The oldest batch is then replayed to simulate a scheduler retry, which leaves the data unchanged.
    """
    merged = materialize(load_merged(spark, data_dir).drop("stock_status"))
    months = collect_months(merged)
    buckets = (
        get_input_size_bytes(merged) // max(len(months), 1) // _BYTES_PER_BUCKET + 1
    )
    catalog = Catalog(
        spark, f"{resolve_output_folder(spark, output_dir)}/catalog", buckets
    )
    batches = [list(batch) for batch in np.array_split(months, n_batches)]
    for batch in [*batches, batches[0]]:
        catalog.upsert(merged.where(in_months(batch)))
    return catalog.read()
