"""Pack documents into training sequences using minimum bin slack (Gupta and Ho, 1999).

Sequences are filled one at a time with the combination of remaining chunks that leaves the least
slack, found by subset-sum dynamic programming on a bitset. Following Fleszar and Hindi (2002), each
combination must include the longest remaining chunk, since long chunks are the hardest to place.

Chunks of equal length are interchangeable, so the search needs only a histogram of lengths, and
each pattern is reused as often as the counts allow. The plan therefore covers the whole corpus, but
its size depends only on the capacity. Spark ranks the chunks of each length and joins them to it.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarbook.llm.frames import pack_input_row, unpack_input_row
from cellarbook.llm.tokens import ID_BYTES, tokenize
from cellarbook.operators.running import running_sums_by_chunk
from cellarbook.workspace import materialize, get_shuffle_partitions

MAX_SEQUENCE_LENGTH = 2048

# A run assigns ``pieces`` chunks of one length, starting at ``first_rank``, to consecutive sequences
# from ``first_sequence``. Each sequence gets ``per_sequence`` chunks, starting at ``first_offset``.
_RUN_COLUMNS = [
    "length",
    "first_rank",
    "pieces",
    "per_sequence",
    "first_sequence",
    "first_offset",
]


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = MAX_SEQUENCE_LENGTH,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize ``text``, append ``eos_token_id``, and split documents longer than ``capacity``.

    Returns ``doc_id``, the zero-based chunk index ``piece``, ``start``, ``length`` and ``ids`` as
    little-endian 32-bit integers. Only a document's first chunk can be shorter than ``capacity``.
    Null or empty text yields just ``eos_token_id``. The input is not deduplicated, so duplicate
    rows or ids each produce their own chunks.
    """
    token_ids = F.concat("ids", F.lit(eos_token_id.to_bytes(ID_BYTES, "little")))
    num_tokens = (F.octet_length("ids") / ID_BYTES).cast("long")
    chunk_ends = F.sequence(
        (num_tokens - 1) % capacity + 1, num_tokens, F.lit(capacity)
    )

    def build_chunk(end: Column) -> Column:
        start = F.greatest(end - capacity, F.lit(0))
        chunk_tokens = F.substr("ids", start * ID_BYTES + 1, (end - start) * ID_BYTES)
        return F.struct(
            start.alias("start"),
            (end - start).alias("length"),
            chunk_tokens.alias("ids"),
        )

    tokenized = tokenize(docs, tokenizer_file).withColumn("ids", token_ids)
    # Arrays are never empty. The outer explode only stops Spark building each twice to check that.
    chunks = F.posexplode_outer(F.transform(chunk_ends, build_chunk)).alias(
        "piece", "cut"
    )
    return tokenized.select("doc_id", chunks).select("doc_id", "piece", "cut.*")


def best_subset_sum(length_counts: Mapping[int, int], capacity: int) -> Counter[int]:
    """Select the chunk lengths with the largest sum that does not exceed ``capacity``.

    ``length_counts`` must be ordered longest first. Bit s of ``reachable`` is set if some subset
    sums to s. Chunks of each length are added in batches of 1, 2, 4, ..., and the search stops at
    the first exact fit, which saves the short chunks for later sequences.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for length, count in length_counts.items():
        count = min(count, capacity // length)
        batch_size = 1
        while count:
            batch_size = min(batch_size, count)
            steps.append((reachable, length, batch_size))
            reachable |= (reachable << length * batch_size) & capacity_mask
            count = count - batch_size
            batch_size = 2 * batch_size
        if reachable >> capacity:
            break
    selected = Counter()
    remaining_sum = reachable.bit_length() - 1
    for prev_reachable, length, batch_size in reversed(steps):
        if not prev_reachable >> remaining_sum & 1:
            selected[length] += batch_size
            remaining_sum -= length * batch_size
    return selected


def minimum_slack_patterns(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter[int], int]]:
    """Yield each packing pattern and its repeat count for a histogram of chunk lengths."""
    remaining = dict(sorted(length_counts.items(), reverse=True))
    while remaining:
        longest = next(iter(remaining))
        candidates = remaining | {longest: remaining[longest] - 1}
        pattern = best_subset_sum(candidates, capacity - longest) + Counter([longest])
        repeats = min(
            remaining[length] // per_sequence
            for length, per_sequence in pattern.items()
        )
        for length, per_sequence in pattern.items():
            remaining[length] -= per_sequence * repeats
            if not remaining[length]:
                del remaining[length]
        yield pattern, repeats


def _build_packing_runs(length_counts: Mapping[int, int], capacity: int) -> pa.Table:
    runs = []
    assigned_counts = Counter()
    sequence_id = 0
    for pattern, repeats in minimum_slack_patterns(length_counts, capacity):
        offset = 0
        for length, per_sequence in sorted(pattern.items(), reverse=True):
            run = (
                length,
                assigned_counts[length],
                per_sequence * repeats,
                per_sequence,
                sequence_id,
                offset,
            )
            runs.append(dict(zip(_RUN_COLUMNS, run)))
            assigned_counts[length] += per_sequence * repeats
            offset += length * per_sequence
        sequence_id += repeats
    return pa.Table.from_pylist(
        runs, pa.schema(dict.fromkeys(_RUN_COLUMNS, pa.int64()))
    )


def pack_chunks(chunks: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Add contiguous, zero-based ``sequence_id`` and ``offset`` to ``tokenize_and_chunk`` output.

    Only ``doc_id``, ``piece`` and ``length`` are required, so ``ids`` can be dropped first if only
    the layout is needed. Raises ``ValueError`` if a length is null or not between 1 and
    ``capacity``. Chunks of equal length are ordered pseudorandomly by a hash of ``doc_id`` and
    ``piece``.
    """
    spark = chunks.sparkSession
    shuffle_key = F.xxhash64("doc_id", "piece").alias("draw")
    rows = pack_input_row(chunks, F.col("length").cast("long"), shuffle_key)
    # Materialize the row id so duplicate rows keep the same order when a task is retried.
    rows = materialize(rows.withColumn("row", F.monotonically_increasing_id()))
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    length_counts = dict(rows.groupBy(valid_length).count().collect())
    if None in length_counts:
        raise ValueError(
            f"{length_counts[None]} pieces have no length between 1 and {capacity}."
        )
    runs = spark.createDataFrame(_build_packing_runs(length_counts, capacity))

    salted = rows.withColumn(
        "salt", F.pmod("draw", F.lit(get_shuffle_partitions(spark)))
    )
    ranked = running_sums_by_chunk(
        salted, ["length"], ["salt"], ["draw", "row"], nth=F.lit(1)
    )
    rank_in_run = F.col("nth") - 1 - F.col("first_rank")
    assigned = ranked.join(F.broadcast(runs), "length").where(
        rank_in_run.between(0, F.col("pieces") - 1)
    )
    slot = rank_in_run % F.col("per_sequence")
    sequence_id = F.col("first_sequence") + (
        (rank_in_run - slot) / F.col("per_sequence")
    ).cast("long")
    offset = F.col("first_offset") + slot * F.col("length")
    assigned = assigned.withColumns({"sequence_id": sequence_id, "offset": offset})
    return unpack_input_row(assigned, "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, ``length``, ``doc_ids`` and ``offsets``."""
    sorted_chunks = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_chunks
    )
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        "length",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )
