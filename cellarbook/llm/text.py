"""Word and n-gram utilities for Spark columns and for arrays within tasks.

A *word* is a run of characters other than ASCII whitespace. A null text has no words.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# An odd multiplier with well-distributed bits: 2**64 divided by the golden ratio.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

# Per-row overhead added when sizing blocks, which bounds the row count when texts are very short.
_ROW_OVERHEAD_BYTES = 256


def word_count(text: Column | str) -> Column:
    """Count the words in ``text``."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def iter_block_slices(texts: pa.Array, block_bytes: int) -> Iterator[slice]:
    """Iterate over consecutive row slices of about ``block_bytes``. Texts must be non-null."""
    cumulative_bytes = np.cumsum(
        pc.binary_length(texts).to_numpy() + _ROW_OVERHEAD_BYTES
    )
    boundaries = np.flatnonzero(np.diff(cumulative_bytes // block_bytes)) + 1
    return (slice(start, end) for start, end in pairwise([0, *boundaries, len(texts)]))


def make_blockwise_udf(
    func: Callable[..., pa.Array], return_type: pa.DataType, block_bytes: int = 1 << 20
) -> Callable[..., Column]:
    """Create an Arrow UDF from ``func(texts, *extra_columns)``, which maps arrays to an array.

    ``func`` is called on blocks of whole texts totalling about ``block_bytes``, so its memory usage
    does not depend on the session's batch size. Null texts are passed as empty strings.
    """

    @F.arrow_udf(from_arrow_type(return_type))
    def apply_in_blocks(*columns: pa.Array) -> pa.Array:
        texts = columns[0].fill_null("")
        extra_columns = columns[1:]
        results = [
            func(texts[block], *(column[block] for column in extra_columns)).cast(
                return_type
            )
            for block in iter_block_slices(texts, block_bytes)
        ]
        return pa.concat_arrays(results)

    return apply_in_blocks


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """Encode texts as UTF-8, so that ``bytes.split`` matches this module's definition of a word."""
    return texts.cast(pa.large_binary()).to_pylist()


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of ``text``."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def group_indices(groups: Sequence[Sequence]) -> np.ndarray:
    """Return the group index of each item in the flattened ``groups``."""
    return np.repeat(np.arange(len(groups)), np.fromiter(map(len, groups), np.intp))


def word_hashes(words: Sequence[Sequence[bytes]]) -> np.ndarray:
    """Return a flat array of 64-bit hashes for the words of all texts."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, chain.from_iterable(words)), np.uint64
    )


def combined_hash(*arrays: np.ndarray) -> np.ndarray:
    """Compute an element-wise 64-bit hash of same-shaped arrays. Argument order matters."""
    hashes = np.zeros(arrays[0].shape, np.uint64)
    for array in arrays:
        hashes ^= hashes >> np.uint64(29)
        hashes += array.astype(np.uint64, copy=False)
        hashes *= _GOLDEN_RATIO_64
    return hashes


def window_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` consecutive values."""
    num_windows = max(len(values) - window_size + 1, 0)
    return combined_hash(
        *(values[offset : offset + num_windows] for offset in range(window_size))
    )


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values in a sorted array."""
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_run_start)
