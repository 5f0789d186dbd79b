"""Encode full texts as token ids using a Hugging Face ``tokenizers`` file."""

import json
from collections.abc import Iterator
from contextlib import suppress
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from cellarbook.llm.text import iter_block_slices

ID_BYTES = 4

# Pre-tokenization regex that byte-level BPE applies before merging (Radford et al., 2019).
_PRETOKENIZE_PATTERN = (
    r"(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)

# Byte-level vocabularies map these bytes to themselves and the rest to code points from 256 up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def _merge_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids for a plain byte-level BPE in merge order; otherwise return None."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    is_plain_bpe = (
        model["type"] == "BPE"
        and config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            map(
                model.get,
                ["dropout", "continuing_subword_prefix", "end_of_word_suffix"],
            )
        )
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
    )
    if (
        not is_plain_bpe
        or (np.diff([model["vocab"][a + b] for a, b in model["merges"]]) <= 0).any()
    ):
        return None
    code_point_to_byte = dict(
        enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), start=256)
    )
    added_ids = {token["id"] for token in added_tokens}
    return {
        token.translate(code_point_to_byte).encode("latin-1"): token_id
        for token, token_id in model["vocab"].items()
        if token_id not in added_ids
    }


class _Encoder:
    """Encodes texts to the same ids as ``Tokenizer.encode``, without truncation or padding.

    Plain byte-level vocabularies use ``tiktoken``, which applies the same merges six times as fast.
    Falls back to ``tokenizers`` for other vocabularies and for texts that ``tiktoken`` rejects,
    such as one with a million consecutive spaces.
    """

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._definition = tokenizer.to_str()
        config = json.loads(self._definition)
        self._ranks = _merge_ranks(config)
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }

    @cached_property
    def _general(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)

    @cached_property
    def _quick(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "file",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens=self._added,
        )

    def _ids(self, text: str) -> np.ndarray:
        if self._ranks is not None:
            with suppress(ValueError):
                return self._quick.encode_to_numpy(text, allowed_special="all")
        return np.array(self._general.encode(text, add_special_tokens=False).ids)

    def __call__(self, texts: pa.Array) -> pa.Array:
        encoded = [
            self._ids(text).astype("<u4").tobytes() for text in texts.to_pylist()
        ]
        return pa.array(encoded, pa.binary())


def tokenize(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of the full ``text``, packed as little-endian uint32.

    A null text produces no ids, and no special tokens are added. The tokenizer file is read on the
    driver and serialized with the tasks, so executors do not need a local copy.
    """
    encoder = _Encoder(tokenizer_file)

    # Token ids use more memory than the source text, so yield each block as soon as it is encoded.
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].fill_null("")
            for block in iter_block_slices(texts, 1 << 18):
                token_ids = encoder(texts[block])
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][block], "ids": token_ids}
                )

    schema = StructType([docs.schema["doc_id"]]).add("ids", "binary")
    return docs.select("doc_id", "text").mapInArrow(encode_batches, schema)
