"""Small test documents. All text is synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
SYLLABLES = "ba ke li mo nu pa re sa ve zo an el".split()

# Names that collide with the operators' own columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "Score carried result id order size draw row salt nth length count".split()
)
CONFLICTING_COLUMNS += ["_rank", "_chunk", "_key_hash", "a.b"]


def generate_text(seed: int, num_words: int, syllables: list[str] = SYLLABLES) -> str:
    """Generate ``num_words`` synthetic words, with 8 per sentence and 40 per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(syllables, k=rng.choice([1, 1, 2, 3, 4])))
        for _ in range(num_words)
    ]
    separators = (
        ".\n" if i % 40 == 39 else ". " if i % 8 == 7 else " " for i in range(num_words)
    )
    return "".join(
        word + separator for word, separator in zip(words, separators)
    ).strip()


EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "en", "a"),
    (3, " \t\n\v\f\r", "en", "a"),
    (4, "1234 ... $$$", None, "b"),
    (5, "żółć 漢字 🙂 x\x00y z", "xx", None),
    (6, generate_text(6, 40_000), "en", "b"),
    (7, "x" * 30_000, "en", "b"),
    (8, generate_text(8, 30), "en", "a"),
    (8, generate_text(8, 30), "en", "a"),
    (9, generate_text(8, 30), "en", "a"),
    (10, generate_text(10, 12), "en", "a"),
    (10, generate_text(11, 12), "en", "a"),
    (None, generate_text(12, 20), "en", "a"),
    (-(2**63), "word", "en", "a"),
]


def make_document_table(rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from tuples of ID, text and, optionally, language and source."""
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Return ``make_document_table(rows)`` as a Spark DataFrame."""
    return spark.createDataFrame(make_document_table(rows)).coalesce(2)


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build a DataFrame of ``EDGE_CASE_ROWS`` with all ``CONFLICTING_COLUMNS`` set to "mine"."""
    return documents(spark, EDGE_CASE_ROWS).select(
        "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS)
    )


def assert_columns_preserved(rows: list, *overwritten: str) -> None:
    """Assert that all edge-case rows and their columns are preserved, except ``overwritten`` columns."""
    assert sorted((row[:4] for row in rows), key=repr) == sorted(
        EDGE_CASE_ROWS, key=repr
    )
    column_names = [name.lower() for name in rows[0].__fields__]
    assert len(column_names) == len(set(column_names))
    assert all(
        row[name] == "mine"
        for row in rows
        for name in CONFLICTING_COLUMNS
        if name not in overwritten
    )
