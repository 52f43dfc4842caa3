"""Shared text utilities. Null text is treated as empty, and words are split on ASCII whitespace."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressbox.llm.arrays import lengths_to_offsets, runs

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Keep batches small: intermediate arrays are tens of times larger than the input text.
BATCH_BYTES = 2 << 20


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text` to avoid name collisions with intermediate columns."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if `func` uses it for every element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def slice_by_bytes(texts: pa.Array, max_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Yield row slices holding at most `max_bytes` of text, not counting each slice's first row."""
    return runs(
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // max_bytes
    )


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches by the byte size of their `text` column."""
    for batch in batches:
        yield from (batch[rows] for rows in slice_by_bytes(batch["text"], max_bytes))


def get_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of `texts` and their byte offsets."""
    data = b"".join(texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False))
    return data, lengths_to_offsets(pc.binary_length(texts).to_numpy())


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return a flattened array of ASCII-lowercased words and the word count of each text."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    counts = pc.list_value_length(word_lists).fill_null(0).to_numpy()
    return word_lists.flatten().dictionary_encode(), counts.astype(np.int64)


def hashes(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))
