"""Test column expressions on edge cases, and against Python references on generated input."""

from contextlib import suppress
from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cellarbook.functions import csv_text, money, text_values
from tests import files

few_examples_settings = settings(
    max_examples=4, deadline=None, database=None, derandomize=True
)


def evaluate(spark, values: list, type_name: str, *expressions) -> list[tuple]:
    df = spark.createDataFrame(
        [(value,) for value in values], f"value {type_name}"
    ).coalesce(1)
    result_df = df.select(*(expression(F.col("value")) for expression in expressions))
    return [tuple(row) for row in result_df.collect()]


def test_rounding_applies_to_scaled_double(spark):
    cases = {
        1.005: (1.0, 1.0),
        0.125: (0.13, 0.12),
        -0.125: (-0.13, -0.12),
        0.285: (0.28, 0.28),
    }
    rounding_fns = lambda x: money.round_half_away(
        x, 2
    ), lambda x: money.round_half_even(x, 2)
    assert evaluate(spark, list(cases), "double", *rounding_fns) == list(cases.values())


def test_sum_money_is_exact(spark):
    amounts_df = spark.range(1000, numPartitions=7).select(F.lit(0.1).alias("amount"))
    assert amounts_df.agg(money.sum_money("amount")).first()[0] == 100.0
    assert amounts_df.limit(0).agg(money.sum_money("amount")).first()[0] == 0.0


def test_excel_serial_dates_convert_to_timestamp_or_null(spark):
    actual = evaluate(
        spark, [0.0, 45000.999999, -1.5, 1e30], "double", text_values.from_day_number
    )
    expected = [
        datetime(1899, 12, 30),
        datetime(2023, 3, 16),
        datetime(1899, 12, 28, 12),
        None,
    ]
    assert [row[0] for row in actual] == expected


EDGE_NUMBERS = [
    *(
        "12",
        "12.0",
        "+12.",
        "-0.0",
        ".0",
        ".5",
        "1e3",
        "1.25e1",
        "1250e-2",
        "007",
        "0e99",
    ),
    *("9223372036854775807", "9223372036854775808", "-9223372036854775808.000"),
    *(
        "9.223372036854775807e18",
        "1.00000000000000000000001",
        "1.00000000000000000000001e0",
    ),
    *("1e-30", "1e999", " 12", "12 ", "12\n", "1d", "NaN", "Infinity"),
    *("12,50", "٣", ".", "-", "e1"),
]


@few_examples_settings
@given(st.lists(st.text("0019.e-", min_size=1, max_size=5), min_size=60, max_size=100))
def test_numbers_parse_exactly_or_return_null(spark, generated):
    def reference_parse(text: str, type_name: str):
        with suppress(files.ParseError):
            return files.parse_number(text, type_name)

    texts = EDGE_NUMBERS + generated
    actual = evaluate(
        spark, texts, "string", text_values.parse_long, text_values.parse_double
    )
    expected = [
        (reference_parse(text, "bigint"), reference_parse(text, "double"))
        for text in texts
    ]
    assert dict(zip(texts, actual)) == dict(zip(texts, expected))


def split_into_grid(text):
    fields = F.transform(
        csv_text.records(text), lambda record: csv_text.split_raw_fields(record)
    )
    return F.transform(
        fields, lambda row: F.transform(row, lambda f: csv_text.field_text(f))
    )


@few_examples_settings
@given(
    st.lists(st.lists(st.text('a," \r\n\\🍷\x85', max_size=4), max_size=4), min_size=50)
)
def test_csv_parsing_matches_python_csv_module(spark, records):
    crlf = files.build_csv(records)
    texts = [crlf, crlf.replace("\r\n", "\n"), crlf.removesuffix("\r\n")]
    actual = evaluate(spark, texts, "string", split_into_grid)
    assert actual == [(files.read_csv_grid(text),) for text in texts]


def test_parses_long_fields_and_records_without_truncation(spark):
    records = [['say "hi",\n' * 50_000, "x"], ["a,"] * 20_000]
    assert evaluate(spark, [files.build_csv(records)], "string", split_into_grid) == [
        (records,)
    ]
