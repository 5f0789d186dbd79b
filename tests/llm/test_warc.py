"""Test WARC round trips, compatibility with other writers and handling of corrupt archives."""

import base64
import hashlib
import io

import duckdb
import pyarrow as pa
import pytest
import zstandard
from pyspark.sql import functions as F

from cellarbook.definitions import get_sql_definition
from cellarbook.llm import jobs
from cellarbook.llm.warc import read_archives, resolve_revisits, write_archives
from cellarbook.llm.warc_format import read_records
from tests.compare import assert_rows, assert_tables_equal
from tests.llm.corpus import generate_text

# The pages, URLs and corrupt records in this file are synthetic test data.
PAGES = [
    (1, "https://example.com/a", "é" * 500),
    (3, "https://example.com/b c\r\nWARC-Type: forged", "é" * 500),
    (2, None, "é" * 500),
    (4, "", "x" * 999),
    (5, "https://example.com/ü", "x" * 999),
    (6, "https://example.com/null", None),
    (7, "https://example.com/nested", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
    (8, "https://example.com/long", generate_text(1, 200_000)),
]
PAGE_SCHEMA = "page_id long, url string, html string"


def record(block: bytes = b"hello", version: str = "WARC/1.0", **overrides) -> bytes:
    fields = {
        "WARC_Type": "resource",
        "WARC_Record_ID": "<urn:test:1>",
        "WARC_Date": "2024-01-01T00:00:00Z",
        "WARC_Block_Digest": f"sha1:{base64.b32encode(hashlib.sha1(block).digest()).decode()}",
        "Content_Length": len(block),
    }
    lines = [
        f"{k.replace('_', '-')}: {v}"
        for k, v in (fields | overrides).items()
        if v is not None
    ]
    return "\r\n".join([version, *lines, "", ""]).encode() + block + b"\r\n\r\n"


def make_skippable_frame(magic_variant: int, content: bytes) -> bytes:
    return (
        (0x184D2A50 + magic_variant).to_bytes(4, "little")
        + len(content).to_bytes(4, "little")
        + content
    )


def decode_archive(archive: bytes, limit: int = 1 << 22) -> list:
    return [
        parsed.error or parsed.payload
        for parsed in read_records(io.BytesIO(archive), limit)
    ]


@pytest.mark.parametrize("pack", [bytes, zstandard.compress])
def test_decompression_requires_leading_dictionary(pack):
    blocks = [generate_text(n, 80).encode() for n in range(60)] + [bytes(400_000), b""]
    dictionary = zstandard.train_dictionary(
        4096, [record(block) for block in blocks[:60]]
    )
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, write_content_size=False
    )
    frames = make_skippable_frame(3, b"other").join(
        compressor.compress(record(block)) for block in blocks
    )
    assert (
        decode_archive(make_skippable_frame(13, pack(dictionary.as_bytes())) + frames)
        == blocks
    )
    assert all(isinstance(result, str) for result in decode_archive(frames))


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        (record(version="HTTP/1.1"), "version"),
        (record(WARC_Date=None), "lacks warc-date"),
        (record(WARC_Date="2024\r\nno colon"), "malformed"),
        (record(Content_Length=4), "Content-Length"),
        (record(Content_Length="five"), "Content-Length"),
        (record() * 2, "Content-Length"),
        (record()[:-2], "blank line"),
        (record(WARC_Block_Digest="sha1:AAAA"), "block digest"),
        (record(WARC_Payload_Digest="sha256:00"), "payload digest"),
        (record(bytes(5000)), "too large"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_invalid_record_does_not_affect_adjacent_records(content, complaint):
    archive = b"".join(map(zstandard.compress, [record(b"1"), content, record(b"2")]))
    before, error, after = decode_archive(archive, limit=1000)
    assert (before, after) == (b"1", b"2") and complaint in error


def test_reports_truncated_and_corrupt_frames():
    frame = zstandard.ZstdCompressor(write_checksum=True).compress(record())
    for size in range(1, len(frame)):
        payload, error = decode_archive(frame + frame[:size])
        assert payload == b"hello" and "frame" in error
    corrupt = frame[:-1] + bytes([frame[-1] ^ 1])
    assert (
        "checksum" in decode_archive(corrupt + frame)[0]
        and decode_archive(corrupt + frame)[1] == b"hello"
    )
    assert decode_archive(b"") == []


def test_edge_case_pages_round_trip(spark, tmp_path):
    rows = [*PAGES, PAGES[0], PAGES[1], (None, None, "é" * 500)]
    pages_df = spark.createDataFrame(rows, PAGE_SCHEMA).withColumns(
        {"digest": F.lit(1), "payload": F.lit(2)}
    )
    output_dir = str(tmp_path / "with space")
    assert write_archives(pages_df, output_dir).agg(F.sum("n_records")).first()[
        0
    ] == len(rows)
    refers_to = F.col("headers.warc-refers-to")
    records_df = resolve_revisits(
        read_archives(spark, output_dir), refers_to, "payload"
    )
    actual_df = records_df.select(
        F.col("headers.warc-page-id").cast("long"),
        F.coalesce("original.payload", "payload").cast("string"),
        F.col("record_type") == "revisit",
    )
    assert_rows(
        actual_df, [(id_, html or "", id_ in (1, 2, None)) for id_, _, html in rows]
    )
    assert {file.read_bytes()[:4] for file in tmp_path.rglob("*.zst")} == {
        make_skippable_frame(13, b"")[:4]
    }
    with pytest.raises(FileExistsError):
        write_archives(pages_df, output_dir)


@pytest.mark.parametrize("rows", [[], PAGES, None], ids=["empty", "odd", "sample"])
def test_archived_pages_matches_sql_definition(spark, sample_dir, tmp_path, rows):
    input_dir = sample_dir if rows is None else str(tmp_path)
    if rows is not None:
        spark.createDataFrame(rows, PAGE_SCHEMA).write.parquet(
            f"{input_dir}/pages.parquet"
        )
    with duckdb.connect() as connection:
        connection.register(
            "pages", jobs.read_corpus(spark, input_dir, "pages").toArrow()
        )
        expected = pa.table(connection.sql(get_sql_definition("archived_pages")))
    assert_tables_equal(jobs.archived_pages(spark, input_dir).toArrow(), expected)
