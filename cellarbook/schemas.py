"""Keys and declared schemas of the input and output tables.

A *snapshot* is one shop's data for one month. Product IDs and SKUs are scoped to a shop, so
their composite keys start with ``shop_id``.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

SNAPSHOT_KEYS = ["shop_id", "period"]
SNAPSHOT_PRODUCT_KEYS = [*SNAPSHOT_KEYS, "product_id"]
SNAPSHOT_SKU_KEYS = [*SNAPSHOT_KEYS, "sku"]
SNAPSHOT_EXPORT_KEYS = [*SNAPSHOT_KEYS, "export_kind"]
SHOP_PRODUCT_KEYS = ["shop_id", "product_id"]
DELIVERY_KEYS = ["file_id", *SNAPSHOT_EXPORT_KEYS]

LONG = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema with only the named fields, in the order given."""
    return StructType([schema[name] for name in names])


SNAPSHOT_COLUMNS = build_schema(shop_id=LONG, period=DATE)

# Ingestion metadata added to every export row. src_row gives the row order within the export.
LANDING_COLUMNS = build_schema(
    src_row=LONG, shop_id=LONG, period=DATE, landed_at=TIMESTAMP
)

ERP_COLUMNS = build_schema(
    product_id=LONG,
    onsale_web=LONG,
    price=DOUBLE,
    stock_quantity=LONG,
    stock_status=TEXT,
)

BRIDGE_COLUMNS = build_schema(product_id=LONG, id_web=TEXT)

WEB_COLUMNS = build_schema(
    sku=TEXT,
    is_virtual=LONG,
    is_downloadable=LONG,
    rating_count=LONG,
    average_rating=DOUBLE,
    total_sales=LONG,
    tax_status=TEXT,
    tax_class=TEXT,
    post_author=LONG,
    post_date=TIMESTAMP,
    post_date_gmt=TIMESTAMP,
    post_content=TEXT,
    post_title=TEXT,
    post_excerpt=TEXT,
    post_status=TEXT,
    comment_status=TEXT,
    ping_status=TEXT,
    post_password=TEXT,
    post_name=TEXT,
    post_modified=TIMESTAMP,
    post_modified_gmt=TIMESTAMP,
    post_content_filtered=TEXT,
    post_parent=LONG,
    guid=TEXT,
    menu_order=LONG,
    post_type=TEXT,
    post_mime_type=TEXT,
    comment_count=LONG,
)

BUSINESS_COLUMNS = {"erp": ERP_COLUMNS, "bridge": BRIDGE_COLUMNS, "web": WEB_COLUMNS}

# The columns of each export that are required for reconciliation.
PROJECTED_COLUMNS = {
    **BUSINESS_COLUMNS,
    "web": select_fields(WEB_COLUMNS, "sku", "post_type", "post_title", "total_sales"),
}

# The unique key of each cleaned export within a snapshot.
EXPORT_KEY = {"erp": "product_id", "bridge": "product_id", "web": "sku"}

EXPORT_KINDS = list(EXPORT_KEY)

EXPECTED_VALUES_SCHEMA = build_schema(
    SNAPSHOT_COLUMNS, expected_rows=LONG, expected_revenue=DOUBLE, expected_premium=LONG
)

CONTROL_TOTAL_COLUMNS = [
    name for name in EXPECTED_VALUES_SCHEMA.names if name not in SNAPSHOT_KEYS
]

DELIVERY_COLUMNS = build_schema(
    file_id=LONG,
    shop_id=LONG,
    period=DATE,
    export_kind=TEXT,
    file_name=TEXT,
    landed_at=TIMESTAMP,
)

# A raw file row as (column, text) pairs, preserving any added, renamed or duplicate columns.
DELIVERED_CELLS_TYPE = ArrayType(build_schema(column=TEXT, text=TEXT))

INPUT_SCHEMAS = {
    "erp_export": build_schema(LANDING_COLUMNS, ERP_COLUMNS),
    "bridge_export": build_schema(LANDING_COLUMNS, BRIDGE_COLUMNS),
    "web_export": build_schema(LANDING_COLUMNS, WEB_COLUMNS),
    "expected_values": EXPECTED_VALUES_SCHEMA,
    "workbook_files": build_schema(DELIVERY_COLUMNS, file_bytes=BinaryType()),
    "csv_files": build_schema(DELIVERY_COLUMNS, file_text=TEXT),
    "events": build_schema(event_id=LONG, event_type=TEXT, value=DOUBLE),
}

PRODUCT_REVENUE_SCHEMA = build_schema(
    SNAPSHOT_COLUMNS,
    product_id=LONG,
    sku=TEXT,
    product_name=TEXT,
    price=DOUBLE,
    total_sales=LONG,
    revenue=DOUBLE,
)

SEGMENT_LIST_SCHEMA = build_schema(PRODUCT_REVENUE_SCHEMA, z_score=DOUBLE)

REVENUE_TOTALS_SCHEMA = build_schema(
    SNAPSHOT_COLUMNS, n_products=LONG, n_units=LONG, total_revenue=DOUBLE
)
