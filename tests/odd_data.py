"""Small tables full of odd rows. All of it, damaged files included, is made up for the tests."""

import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from cellarbook.schemas import INPUT_SCHEMAS, PROJECTED_COLUMNS
from cellarbook.sources.csv_deliveries import ROWS_PER_CHUNK
from tests.files import NumericCell, build_csv, build_workbook

MONTHS = [date(2023, 11, 1), date(2023, 12, 1), date(2024, 1, 1), date(2024, 3, 1)]

NAN = float("nan")

EDGE_CASE_TEXTS = [
    "",
    " outer spaces ",
    'comma, "quotes" and a backslash\\',
    '"',
    '""',
    "line\nbreak",
    "windows\r\nbreak",
    "lone\rreturn",
    "#no comment",
    "\ufeffmark, tab\tand bell\x07",
    "<&> _x0041_ 🍷",
    "null",
    "long " * 9000,
]

LOOKALIKE_SKUS = ["7", "007", " 7", "7.0", "ab", "AB", "cuv\u00e9e", "cuve\u0301e", ""]

# The last price of the first list is premium. That of the second has a z-score of exactly 2.
PRICES_WITH_ONE_PREMIUM = [10.0, 10.0, 10.0, 10.0, 10.0, 100.0]
PRICES_AT_THRESHOLD = [9.0, 9.0, 10.0, 10.0, 10.0, 10.0, 12.0]


def get_deadline(month: date) -> datetime:
    following = month + timedelta(days=31)
    return datetime(following.year, following.month, 15, 9)


class Tables(defaultdict):
    """Rows by table name. Row ids rise in the order in which rows are added."""

    def __init__(self):
        super().__init__(list)
        self._ids = count(10**9)

    def add(
        self, kind: str, shop_id: int, period: date, late_by: int = 0, **values
    ) -> None:
        """Add an export row that lands ``late_by`` seconds after the deadline."""
        landed_at = get_deadline(period) + timedelta(seconds=late_by)
        keys = {"src_row": next(self._ids), "shop_id": shop_id, "period": period}
        self[f"{kind}_export"].append({**keys, "landed_at": landed_at, **values})

    def add_product(
        self, shop_id, period, product_id, price, units=1, sku=None, title="Wine"
    ):
        """Add a product that is complete in all three exports."""
        sku = f"s{product_id}" if sku is None else sku
        stock = {"onsale_web": 1, "stock_quantity": 3, "stock_status": "instock"}
        listing = {"post_type": "product", "post_title": title, "total_sales": units}
        self.add("erp", shop_id, period, product_id=product_id, price=price, **stock)
        self.add("bridge", shop_id, period, product_id=product_id, id_web=sku)
        self.add("web", shop_id, period, sku=sku, **listing)

    def add_snapshot(
        self, shop_id: int, period: date, prices: list[float], **expected
    ) -> None:
        """Add a sound snapshot with one unit sold per product, and its control figures."""
        for product_id, price in enumerate(prices, start=1):
            self.add_product(shop_id, period, product_id, price)
        self["expected_values"] += [
            {"shop_id": shop_id, "period": period, **expected}
        ] * 2

    def add_file(
        self, shop_id: int, period: date, kind: str, content, day: int = 0
    ) -> None:
        """Deliver a workbook (bytes) or a CSV file (text), as two identical rows."""
        is_text = isinstance(content, str)
        delivery = {
            "file_id": next(self._ids),
            "shop_id": shop_id,
            "period": period,
            "export_kind": kind,
            "file_name": f"{kind}.{'csv' if is_text else 'xlsx'}",
            "landed_at": get_deadline(period) + timedelta(days=day),
            "file_text" if is_text else "file_bytes": content,
        }
        self["csv_files" if is_text else "workbook_files"] += [delivery] * 2


def export_grids(prices: list[float]) -> dict[str, list[list]]:
    """The three files of a sound snapshot, header first."""
    ids = range(1, len(prices) + 1)
    rows = {
        "erp": [[number, 1, price, 3, "instock"] for number, price in zip(ids, prices)],
        "bridge": [[number, 500 + number] for number in ids],
        "web": [[str(500 + number), "product", f"Wine {number}", 2] for number in ids],
    }
    return {kind: [PROJECTED_COLUMNS[kind].names, *rows[kind]] for kind in rows}


def _add_edge_case_snapshots(tables: Tables) -> None:
    first, second, third, fourth = MONTHS
    tables.add_snapshot(
        -1, first, PRICES_WITH_ONE_PREMIUM, expected_rows=6, expected_revenue=150.01
    )
    tables.add_snapshot(-1, second, PRICES_WITH_ONE_PREMIUM, expected_revenue=149.98)
    tables.add_snapshot(-1, third, PRICES_WITH_ONE_PREMIUM, expected_premium=0)
    tables.add_snapshot(-1, fourth, PRICES_WITH_ONE_PREMIUM, expected_rows=0)
    tables.add_snapshot(-2, first, PRICES_AT_THRESHOLD, expected_premium=0)
    tables.add_snapshot(-2, second, [0.1] * 7)
    tables.add_snapshot(-2, third, [5.0])
    tables.add_snapshot(
        -2, fourth, [], expected_rows=0, expected_revenue=0.0, expected_premium=2
    )
    tables.add_snapshot(-3, first, [0.0, -0.0])
    tables.add_snapshot(-3, second, [0.125, 1.005, 0.285, 2.5e9])
    tables.add_snapshot(-3, third, [-0.125, 3.0])
    tables.add_snapshot(-3, fourth, [1.0] * 20 + [10.0**power for power in range(1, 9)])
    for number, title in enumerate([None, *EDGE_CASE_TEXTS]):
        sku = LOOKALIKE_SKUS[number] if number < len(LOOKALIKE_SKUS) else None
        tables.add_product(-4, first, number, 1.0 + number**4, sku=sku, title=title)
    # A lost product and a doubled one, which cancel out in the row count.
    tables.add_product(-4, second, 1, 5.0, sku="a")
    tables.add_product(-4, second, 2, 6.0, sku="a")
    tables.add("web", -4, second, sku="b", post_type="product", total_sales=1)
    tables.add_product(-4, third, 1, 5.0, units=None)
    tables.add("bridge", -4, fourth)
    for kind in PROJECTED_COLUMNS:
        tables.add(kind, -5, date(2022, 2, 1))
    tables.add("web", -5, first, average_rating=NAN)
    # A premium price that equals an ordinary one at four decimals.
    tables.add_snapshot(-6, first, [10.0] * 6 + [10.00001])


def _add_random_dirty_rows(tables: Tables) -> None:
    """Rows drawn from a handful of values, so that every kind of collision occurs."""
    pick = random.Random(5).choice
    product_ids = [None, -(2**63), -3, 0, 1, 2, 3, 7, 2**63 - 1]
    for _ in range(260):
        where = pick([-7, -8, 2**62]), pick(MONTHS)
        tables.add(
            "erp",
            *where,
            pick([-9000, 0, 0, 1, 4_000_000]),
            product_id=pick(product_ids),
            onsale_web=pick([0, 1, 1, 1, None]),
            price=pick(
                [None, NAN, 0.0, -2.5, 0.125, 1.005, 9.99, 9.99, 9.99, 10.0, 999.0]
            ),
            stock_quantity=pick([None, -1, 0, 4, 4, 4]),
            stock_status=pick(
                [None, "", "instock", "instock", "outofstock", "onbackorder"]
            ),
        )
        link = {
            "product_id": pick(product_ids),
            "id_web": pick([None, *LOOKALIKE_SKUS]),
        }
        tables.add("bridge", *where, pick([0, 0, 0, 1]), **link)
        tables.add(
            "web",
            *where,
            pick([-90_000, 0, 0, 4_000_000]),
            sku=pick([None, *LOOKALIKE_SKUS]),
            post_type=pick(
                ["product"] * 5 + ["attachment"] * 2 + ["Product", "product ", None]
            ),
            post_title=pick([None, *EDGE_CASE_TEXTS[:4]]),
            total_sales=pick([None, -2, 0, 1, 3, 3]),
            average_rating=pick([None, NAN, 0.0, -0.0]),
        )


def _add_events(tables: Tables) -> None:
    groups = {
        None: [*PRICES_WITH_ONE_PREMIUM * 2, None, NAN, float("inf")],
        "": PRICES_AT_THRESHOLD,
        "one": [1.0],
    }
    for event_type, values in groups.items():
        tables["events"] += [
            {"event_id": -1, "event_type": event_type, "value": v} for v in values
        ]


def _add_files(tables: Tables) -> None:
    sound, shorter, header_only = (
        export_grids(p) for p in (PRICES_WITH_ONE_PREMIUM, [4.0, 5.0], [])
    )
    erp_header = sound["erp"][0]
    wide_header = (
        "post_date sku sku post_type post_title post_excerpt total_sales".split()
    )
    texts = [text for text in EDGE_CASE_TEXTS if "\x07" not in text]
    odd_grids = [
        (
            "erp",
            [
                [*erp_header[::-1], "x"],
                [7, 1, 2.5, 1, 9, None],
                [None] * 6,
                [None] * 5 + [0],
            ],
        ),
        (
            "erp",
            [
                erp_header,
                [
                    NumericCell("1.2e1"),
                    NumericCell("1.0"),
                    NumericCell(".5"),
                    2**63 - 1,
                    " a ",
                ],
            ],
        ),
        ("erp", [erp_header, [1, 1, 2.0, 2**63, "instock"]]),
        ("erp", [erp_header, [1, 1, 2.0, 1, "instock"], [2, 1, 2.0, 1.5, "instock"]]),
        ("erp", [erp_header, [1, 1, "12,50", 1, "instock"], [2, 1]]),
        ("erp", [erp_header, [1, True, "12", 1, "instock"]]),
        ("erp", [erp_header, [], [1, False, 3, 1, NumericCell("5.0")], [""] * 5]),
        ("erp", [["id", *erp_header[1:]], [1, 1, 2.0, 1, "instock"]]),
        ("bridge", [["product_id"], [1], [""], [3]]),
        (
            "web",
            [wide_header, *([45000.4999999, 50123.0, "x", "", t, t, 1] for t in texts)],
        ),
        (
            "web",
            [
                wide_header,
                ["2024-01-31 10:00:00", "007", "x", "product", "t", "e", None],
            ],
        ),
    ]
    for build in (build_workbook, build_csv):
        for shop_id, (kind, grid) in enumerate(odd_grids, start=-100):
            tables.add_file(shop_id, MONTHS[0], kind, build(grid))
        for kind in sound:
            for shop_id in (-1, -2, -3):
                tables.add_file(shop_id, MONTHS[0], kind, build(sound[kind]))
            tables.add_file(-4, date(2020, 1, 1), kind, build(sound[kind]))
            tables.add_file(-5, MONTHS[0], kind, build(header_only[kind]))
        tables.add_file(-1, MONTHS[0], "web", build(shorter["web"]))
        tables.add_file(-2, MONTHS[0], "web", build(shorter["web"]), day=-200)
        tables.add_file(-3, MONTHS[0], "erp", build([["broken"]]), day=200)
        tables.add_file(-4, date(2020, 1, 1), "erp", build(header_only["erp"]), day=1)
    long_grid = export_grids([float(price) for price in range(ROWS_PER_CHUNK)])["erp"]
    tables.add_file(-9, MONTHS[0], "erp", build_csv(long_grid))
    tables.add_file(
        -9, MONTHS[1], "erp", build_csv([*long_grid, [1, 1, "n/c", 1, "instock"]])
    )
    for damaged in (
        b"",
        build_workbook(sound["erp"])[:-40],
        build_workbook(sound["erp"], True),
    ):
        tables.add_file(-6, MONTHS[0], "erp", damaged)
    tables.add_file(-7, MONTHS[0], "erp", build_workbook([]))
    tables.add_file(
        -8, MONTHS[0], "erp", build_workbook([[], [], [None, "no header above"]])
    )


def make_edge_case_tables() -> Tables:
    """Odd rows for every input table, in shops that the sample tables don't have."""
    tables = Tables()
    for add in (
        _add_edge_case_snapshots,
        _add_random_dirty_rows,
        _add_events,
        _add_files,
    ):
        add(tables)
    return tables


def write_tables(folder: Path, tables: Tables, base: str | None = None) -> str:
    """Store all input tables in ``folder``: ``tables``, followed by the rows in ``base``."""
    folder.mkdir(exist_ok=True)
    for name, declared in INPUT_SCHEMAS.items():
        schema = to_arrow_schema(declared)
        parts = [pa.Table.from_pylist(tables[name][::-1], schema)]
        if base:
            parts.append(
                pq.read_table(f"{base}/{name}.parquet", columns=schema.names).cast(
                    schema
                )
            )
        pq.write_table(pa.concat_tables(parts), folder / f"{name}.parquet")
    return str(folder)
