"""Build word shingle sets and a global shingle ordering that ranks rare shingles first."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from pressbox.llm.arrays import lengths_to_offsets
from pressbox.llm.texts import hashes, rebatch_by_bytes, split_words

SHINGLE_TYPE = np.dtype("<u8")

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LENGTH_BITS = 6
_SKETCH_SLICES = 64


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of `width` words as sorted 64-bit fingerprints.

    A text with fewer words becomes a single shingle, and a text with no words has none. A
    fingerprint's high bits decrease with shingle length, so long shingles, which tend to be rare,
    sort first.
    """
    words, counts = split_words(texts)
    word_ids = words.indices.to_numpy()
    word_hashes = hashes(words.dictionary)[word_ids]
    word_lengths = (
        pc.binary_length(words.dictionary).to_numpy().astype(np.uint64)[word_ids]
    )
    fingerprints = _compute_fingerprints(word_hashes, word_lengths, width)

    shingle_sets = []
    for start, count in zip(
        lengths_to_offsets(counts)[:-1].tolist(), counts.tolist(), strict=True
    ):
        if count >= width:
            shingles = np.sort(fingerprints[start : start + count - width + 1])
            shingle_sets.append(
                shingles[np.append(True, shingles[1:] != shingles[:-1])]
            )
        else:
            span = slice(start, start + count)
            shingle_sets.append(
                _compute_fingerprints(
                    word_hashes[span], word_lengths[span], max(count, 1)
                )
            )
    return shingle_sets


def _compute_fingerprints(
    word_hashes: np.ndarray, word_lengths: np.ndarray, width: int
) -> np.ndarray:
    n_shingles = max(len(word_hashes) - width + 1, 0)
    digests, lengths = np.zeros((2, n_shingles), SHINGLE_TYPE)
    for offset in range(width):
        digests ^= digests >> 29
        digests += word_hashes[offset : offset + n_shingles]
        digests *= _MULTIPLIER
        lengths += word_lengths[offset : offset + n_shingles]
    max_len = (1 << _LENGTH_BITS) - 1
    return (max_len - np.minimum(lengths, max_len)) << (
        64 - _LENGTH_BITS
    ) | digests >> _LENGTH_BITS


def estimate_frequency_levels(
    docs: DataFrame, width: int, bucket_bits: int
) -> np.ndarray:
    """Return a table of `2 ** bucket_bits` frequency levels, indexed by a shingle's low bits.

    Document frequencies are counted in a sketch of that fixed size. A level is the log of a
    bucket's excess count relative to the noise, so it is 0 unless the shingle occurs in many texts.
    """
    n_buckets = _SKETCH_SLICES << max(bucket_bits - _SKETCH_SLICES.bit_length() + 1, 0)

    def build_partial_sketch(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sketch = np.zeros(n_buckets, np.float32)
        for batch in rebatch_by_bytes(batches):
            shingles = np.concatenate(build_shingle_sets(batch["text"], width))
            np.add.at(sketch, (shingles % n_buckets).astype(np.intp), np.float32(1))
        packed_slices = [
            _packed(sketch_slice) for sketch_slice in np.split(sketch, _SKETCH_SLICES)
        ]
        yield pa.record_batch(
            {"slice": np.arange(_SKETCH_SLICES), "counts": packed_slices}
        )

    def merge_sketch_slices(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_buckets // _SKETCH_SLICES)
        for batch in batches:
            for packed_slice in batch["counts"]:
                total += _unpack_sketch(packed_slice.as_py())
        yield pa.record_batch({"slice": batch["slice"][:1], "counts": [_packed(total)]})

    schema = "slice long, counts binary"
    partials = docs.select("text").mapInArrow(build_partial_sketch, schema)
    sketch = np.zeros((_SKETCH_SLICES, n_buckets // _SKETCH_SLICES))
    for i, counts in (
        partials.groupBy("slice").applyInArrow(merge_sketch_slices, schema).collect()
    ):
        sketch[i] = _unpack_sketch(counts)
    median_count = np.median(sketch)
    excess = np.maximum(sketch.ravel() - median_count, 0) / (
        3 * np.sqrt(median_count) + 2
    )
    return np.log2(1 + excess).astype(np.uint8)


def select_rarest_shingles(
    shingles: np.ndarray, count: int, levels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first `count` shingles by level and fingerprint, as (level 0, higher levels)."""
    shingles = shingles.view(np.int64)
    shingle_levels = levels[shingles & (len(levels) - 1)]
    rare = shingles[shingle_levels == 0][:count]
    if len(rare) == count:
        return rare, rare[:0]
    return rare, shingles[np.argsort(shingle_levels, kind="stable")[len(rare) : count]]


def _packed(counts: np.ndarray) -> bytes:
    byte_planes = counts.astype("<f4").view(np.uint8).reshape(-1, 4).T
    return zstandard.compress(byte_planes.tobytes(), 1)


def _unpack_sketch(packed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1)
    return np.frombuffer(byte_planes.T.tobytes(), "<f4")
