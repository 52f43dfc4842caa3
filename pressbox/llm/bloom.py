"""A distributed pair of Bloom filters, once-seen and twice-seen, for detecting duplicate hashes.

Each hash sets a few bits of one 64-bit word. A bit that is set a second time is also set in the
twice-seen filter, which therefore contains every duplicate hash with few false positives. Pairs
merge in any order: twice = twice(a) | twice(b) | once(a) & once(b). Tasks shuffle only the bits
they set, and each filter slice is merged by one task, so the filters scale with the data.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pressbox.llm.arrays import to_binary_array

PARTIAL_FILTER_SCHEMA = "slice long, bits binary"

_BITS_PER_HASH = 4
_HASHES_PER_WORD = 4
_MAX_SLICE_WORDS = 1 << 19
_HASHES_PER_PARTIAL = 1 << 19


@dataclass(frozen=True)
class BloomFilterPair:
    """The layout shared by both filters: the number of slices and the words per slice."""

    slices: int
    slice_words: int

    @classmethod
    def for_hashes(cls, n_hashes: int, tasks: int) -> BloomFilterPair:
        """Size the filters for a false positive rate of about 0.5% on `n_hashes` hashes."""
        n_words = n_hashes // _HASHES_PER_WORD + 1
        slice_words = min(-(-n_words // tasks), _MAX_SLICE_WORDS)
        return cls(-(-n_words // slice_words), slice_words)

    @property
    def words(self) -> int:
        return self.slices * self.slice_words

    def probes(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each hash's word index and its bitmask within that word."""
        return self._word(hashes), np.bitwise_or.reduce(1 << self._bits(hashes), axis=1)

    def partials(self, hash_batches: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
        """Yield one task's partial filters as rows of PARTIAL_FILTER_SCHEMA."""
        buffer, count = [], 0
        for batch in hash_batches:
            buffer.append(batch)
            count += len(batch)
            if count >= _HASHES_PER_PARTIAL:
                yield self._partial(np.concatenate(buffer))
                buffer, count = [], 0
        if count:
            yield self._partial(np.concatenate(buffer))

    def twice_seen(self, partials: DataFrame) -> DataFrame:
        """Merge partials into the twice-seen filter, one (first_word, words) row per used slice."""

        def merge_slice(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            seen_once, seen_twice = np.zeros((2, self.slice_words * 64), bool)
            for batch in batches:
                for partial in batch["bits"].to_pylist():
                    bits, is_repeated = np.divmod(np.frombuffer(partial, "<u4"), 2)
                    seen_twice[bits] |= seen_once[bits] | (is_repeated == 1)
                    seen_once[bits] = True
            words = np.packbits(seen_twice, bitorder="little").view("<i8")
            first_word = key[0].as_py() * self.slice_words
            yield pa.record_batch({"first_word": [first_word], "words": [words]})

        return partials.groupBy("slice").applyInArrow(
            merge_slice, "first_word long, words array<long>"
        )

    def gather(self, twice_seen: DataFrame) -> np.ndarray:
        """Collect all words of a merged filter to the driver. Check its size before calling."""
        words = np.zeros(self.words, np.int64)
        slices = twice_seen.toArrow()
        for start, chunk in zip(
            slices["first_word"].to_pylist(), slices["words"], strict=True
        ):
            words[start : start + self.slice_words] = chunk.values
        return words

    def _word(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> 6 * _BITS_PER_HASH) % self.words).astype(np.int64)

    def _bits(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes.view(np.int64)[:, None] >> 6 * np.arange(_BITS_PER_HASH)) & 63

    def _partial(self, hashes: np.ndarray) -> pa.RecordBatch:
        """Encode each slice's set bits as 2 * bit index, plus 1 if the bit is also twice-seen."""
        set_bits = self._word(hashes)[:, None] * 64 + self._bits(hashes)
        bits, counts = np.unique(set_bits, return_counts=True)
        slice_ids, bits = np.divmod(bits, self.slice_words * 64)
        slices, starts = np.unique(slice_ids, return_index=True)
        entries = (bits * 2 + (counts > 1)).astype("<u4")
        return pa.record_batch(
            {
                "slice": slices,
                "bits": to_binary_array(entries, np.append(starts, len(entries))),
            }
        )
