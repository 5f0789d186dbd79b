"""Source and sink for Zstandard-compressed web archives (``.warc.zst``).

Spark lists and distributes the files, detects duplicate pages, serializes the records and
resolves revisits to their originals. Tasks only stream frames, so files can be of any size.
"""

from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cellarbook.llm.frames import pack_input_row, unpack_input_row
from cellarbook.llm.warc_format import read_records, write_records
from cellarbook.operators.joins import lookup_join
from cellarbook.sources import filesystem
from cellarbook.sources.task_files import open_file, task_folder
from cellarbook.workspace import materialize

PAGE_ID_FIELD = "WARC-Page-ID"

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
_BATCH_BYTES = 8 << 20
_BATCH_ROWS = 4096
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


def read_archives(
    spark: SparkSession, path: str, max_record_bytes: int = 256 << 20
) -> DataFrame:
    """Read the ``.warc.zst`` files under ``path`` into a DataFrame with one row per record.

    Columns: ``file``, ``offset`` of the frame, ``headers`` keyed by lowercase name, ``payload``
    without its HTTP header, ``error``, ``record_type``, ``record_id`` and ``url``. The version
    line, required fields, content length and any digests are validated. A record that is invalid
    or exceeds ``max_record_bytes`` produces a row with only ``file``, ``offset`` and ``error``
    set. A truncated file produces the same kind of row for the incomplete frame.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for file in chain.from_iterable(batch["file"].to_pylist() for batch in batches):
            with open_file(file) as stream:
                for record in read_records(stream, max_record_bytes):
                    rows.append((file, *record))
                    buffered_bytes += len(record.payload or b"")
                    if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                        yield pa.record_batch(list(zip(*rows)), _RECORD_SCHEMA)
                        rows, buffered_bytes = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows)), _RECORD_SCHEMA)

    listing = spark.read.format("binaryFile").load(
        path, pathGlobFilter="*.warc.zst", recursiveFileLookup=True
    )
    files = listing.select(F.col("_metadata.file_path").alias("file"))
    headers = F.col("headers")
    return files.mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA)).select(
        "*",
        headers["warc-type"].alias("record_type"),
        headers["warc-record-id"].alias("record_id"),
        headers["warc-target-uri"].alias("url"),
    )


def resolve_revisits(
    records: DataFrame, refers_to: Column, *inherited_cols: str
) -> DataFrame:
    """Add ``original``, a struct of ``inherited_cols`` from the record a revisit ``refers_to``.

    It is null for non-revisit records and when the original is missing. ``records`` is scanned
    more than once, so materialize it first, dropping the payloads unless they are inherited.
    """
    originals = records.where(refers_to.isNull()).groupBy(
        F.col("record_id").alias("target")
    )
    originals = originals.agg(F.min(F.struct(*inherited_cols)).alias("original"))
    packed = pack_input_row(records, refers_to.alias("target"))
    revisits = lookup_join(
        packed.where(F.col("target").isNotNull()), originals, ["target"], "left"
    )
    non_revisits = packed.where(F.col("target").isNull())
    return unpack_input_row(
        revisits.unionByName(non_revisits, allowMissingColumns=True), "original"
    )


def _target_uri() -> Column:
    """Make the URL safe for a header line by encoding spaces and removing control characters."""
    escaped = F.regexp_replace(
        F.replace("url", F.lit(" "), F.lit("%20")), r"\p{Cntrl}", ""
    )
    return F.coalesce(F.nullif(escaped, F.lit("")), F.lit("about:blank"))


def _record_id(capture: Column) -> Column:
    """Build a name-based UUID, so a revisit can derive its original's ID without a lookup."""
    md5_hex = F.md5(
        F.concat_ws(" ", capture.page_id.cast("string"), capture.uri, "digest")
    )
    uuid = F.regexp_replace(
        md5_hex, r"(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )
    return F.concat(F.lit("<urn:uuid:"), uuid, F.lit(">"))


def _serialize_record(captured_at: datetime) -> Column:
    capture = F.col("capture")
    original = F.col("original")
    is_revisit = F.coalesce(capture != original, F.lit(False))
    http_header = F.concat(
        F.lit(_HTTP_HEAD), F.octet_length("payload"), F.lit("\r\n\r\n")
    )
    body = F.when(is_revisit, "").otherwise(F.col("payload"))
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(capture),
        "WARC-Date": F.lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": capture.uri,
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Profile": F.when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id(original)),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, original.uri),
        PAGE_ID_FIELD: capture.page_id,
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http_header) + F.octet_length(body),
    }
    header_lines = (
        F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()
    )
    header = F.concat_ws("\r\n", F.lit("WARC/1.1"), *header_lines)
    return F.concat(
        header, F.lit("\r\n\r\n"), http_header, body, F.lit("\r\n\r\n")
    ).cast("binary")


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
    level: int = 3,
) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` as archives under ``path`` and list the new files.

    ``path`` must not already contain archives. Each row becomes a record, and each partition a
    file with its own compression dictionary. Identical payloads of at least ``min_revisit_bytes``
    are deduplicated: the row with the highest ``page_id`` (then URL) is written as the response
    and the rest as revisits. A null ``html`` becomes an empty payload, a null ``url`` becomes
    ``about:blank`` and a null ``page_id`` sorts lowest. Duplicate rows produce duplicate records.
    Task retries are idempotent because each task overwrites its own file.
    """
    spark = pages.sparkSession
    if filesystem.list_names(spark, path, "archive-"):
        raise FileExistsError(f"{path} already holds archives.")
    filesystem.make_folder(spark, path)
    output_dir = task_folder(spark, path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (record.as_py() for batch in batches for record in batch["record"])
        if first_record := next(records, None):
            file_name = f"archive-{TaskContext.get().partitionId():06d}.warc.zst"
            with output_dir.create(file_name) as stream:
                count = write_records(stream, chain([first_record], records), level)
            yield pa.record_batch({"file": [file_name], "n_records": [count]})

    payload = F.coalesce("html", F.lit(""))
    captures = pages.select(
        F.struct("page_id", _target_uri().alias("uri")).alias("capture"),
        payload.alias("payload"),
        F.sha1(payload).alias("digest"),
    )
    dedup_candidates = captures.where(F.octet_length("payload") >= min_revisit_bytes)
    digest_groups = dedup_candidates.groupBy("digest").agg(
        F.max("capture").alias("original"), F.count("*").alias("n")
    )
    duplicate_digests = materialize(digest_groups.where(F.col("n") > 1).drop("n"))
    record = _serialize_record(captured_at or datetime.now(UTC)).alias("record")
    records = lookup_join(captures, duplicate_digests, ["digest"], "left").select(
        record
    )
    return materialize(
        records.mapInArrow(write_partition, "file string, n_records long")
    )
