"""Pack documents, in order, into training sequences by dynamic programming.

Token IDs from consecutive documents are concatenated and split into context windows. A window's
cost is its padding, plus a penalty if it ends inside a document. The minimum cost at a boundary
depends on the lowest-cost boundary at most one window earlier, which a monotonic queue provides in
amortized constant time.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressbox.llm import tokenizing
from pressbox.llm.arrays import to_binary_array, concat_ranges
from pressbox.llm.ordering import MIN_SHARD_BYTES, shard_by_id
from pressbox.llm.texts import rebatch_by_bytes
from pressbox.llm.tokenizing import ID_TYPE, EncodedBatch, BroadcastEncoder

PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, "
    "sequence_id long, offset long, ids binary"
)


@dataclass(frozen=True)
class PackingConfig:
    """Sequence length and penalties for splitting a document, measured in padding tokens.

    A sentence longer than 1/16 of the window may be split mid-sentence, at the higher penalty.
    Splits are optimized over `horizon` windows at a time, which bounds memory use per task.
    """

    window: int = 4096
    between_sentences: int = 16
    inside_sentence: int = 64
    horizon: int = 256

    def __post_init__(self) -> None:
        if self.window < 1 or self.horizon < 2:
            raise ValueError(
                "the window must be at least 1 id, and the horizon 2 windows"
            )
        if min(self.between_sentences, self.inside_sentence) < 0:
            raise ValueError("a penalty cannot be negative")


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    config: PackingConfig = PackingConfig(),
    min_shard_bytes: int = MIN_SHARD_BYTES,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per document piece in a sequence.

    Every token belongs to exactly one piece. `start` is the piece's token offset in the document,
    `offset` is its token offset in the sequence, and `ids` holds its token IDs as little-endian
    uint32. Sorting by `sequence_id` and `offset` puts pieces in `doc_id` order. Each `doc_id` range
    is packed by one task, whose partition ID forms the high 32 bits of `sequence_id`.

    Null or empty text encodes to just `end_id`. Duplicate rows are preserved. Null IDs sort first,
    and ties on `doc_id` are broken by text. Other columns are ignored. Empty input returns no rows.
    """
    encoder = BroadcastEncoder(docs.sparkSession, tokenizer_path)

    def pack_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = _TokenBuffer(
            config, first_sequence=TaskContext.get().partitionId() << 32
        )
        for batch in rebatch_by_bytes(batches, tokenizing.BATCH_BYTES):
            buffer.extend(batch["doc_id"], encoder.get().encode(batch["text"], end_id))
            while len(buffer) > config.horizon * config.window:
                yield buffer.cut()
        if len(buffer):
            yield buffer.cut()

    return shard_by_id(docs, min_shard_bytes).mapInArrow(pack_shard, PIECE_SCHEMA)


def build_padded_sequences(pieces: DataFrame, window: int, pad_id: int) -> DataFrame:
    """Aggregate pieces into one row per sequence, with `length`, `ids` and document `offsets`.

    Sequences are padded to `window` tokens unless their length is a power of two, in which case
    they already fit a batch of shorter sequences.
    """
    grouped = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    padded = F.rpad(
        ids, window * ID_TYPE.itemsize, F.lit(np.array(pad_id, ID_TYPE).tobytes())
    )
    return grouped.select(
        "sequence_id",
        "length",
        F.when(F.bit_count("length") == 1, ids).otherwise(padded).alias("ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def find_optimal_splits(
    positions: Sequence[int],
    penalties: Sequence[int],
    window: int,
    open_ended: bool = False,
) -> list[int]:
    """Return the splits from the first position to the last that minimize padding plus penalties.

    Adjacent positions must be at most one window apart. If `open_ended` is set, more input follows,
    so the final split may fall anywhere within one window of the last position.
    """
    # Each window is counted in full, so a boundary's cost is padding + penalties + its position.
    costs, predecessors = [0], [0]
    queue = deque([0])
    for i in range(1, len(positions)):
        min_start = positions[i] - window
        while positions[queue[0]] < min_start:
            queue.popleft()
        cost = costs[queue[0]] + window + penalties[i]
        costs.append(cost)
        predecessors.append(queue[0])
        while costs[queue[-1]] >= cost:
            queue.pop()
        queue.append(i)

    end = (
        min(reversed(queue), key=lambda j: costs[j] - positions[j])
        if open_ended
        else queue[-1]
    )
    path = [end]
    while path[-1]:
        path.append(predecessors[path[-1]])
    return [positions[j] for j in reversed(path)]


def _find_split_candidates(
    encoded: EncodedBatch, config: PackingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate split positions and their penalties, excluding position 0."""
    penalties = np.full(len(encoded.ids) + 1, -1, np.int32)
    penalties[encoded.sentence_ends] = config.between_sentences
    penalties[encoded.offsets] = 0

    boundaries = np.flatnonzero(penalties >= 0)
    gaps = np.diff(boundaries)
    stride = max(1, config.window // 128)
    n_extra_splits = np.where(gaps > config.window // 16, (gaps - 1) // stride, 0)
    steps = concat_ranges(np.ones_like(n_extra_splits), n_extra_splits)
    penalties[np.repeat(boundaries[:-1], n_extra_splits) + stride * steps] = (
        config.inside_sentence
    )

    positions = np.flatnonzero(penalties >= 0)[1:]
    return positions, penalties[positions]


class _TokenBuffer:
    """Buffers a shard's tokens until they are packed. Positions are relative to the buffer."""

    def __init__(self, config: PackingConfig, first_sequence: int) -> None:
        self._packing = config
        self._next_sequence = first_sequence
        self._ids = np.empty(0, ID_TYPE)
        self._doc_ids = pa.array([], pa.int64())
        self._doc_offsets = np.zeros(1, np.int64)
        self._positions = np.zeros(1, np.int64)
        self._penalties = np.zeros(1, np.int32)

    def __len__(self) -> int:
        return len(self._ids)

    def extend(self, doc_ids: pa.Array, encoded: EncodedBatch) -> None:
        positions, penalties = _find_split_candidates(encoded, self._packing)
        self._positions = np.concatenate([self._positions, positions + len(self)])
        self._penalties = np.concatenate([self._penalties, penalties])
        self._doc_offsets = np.concatenate(
            [self._doc_offsets, encoded.offsets[1:] + len(self)]
        )
        self._doc_ids = pa.concat_arrays([self._doc_ids, doc_ids])
        self._ids = np.concatenate([self._ids, encoded.ids])

    def cut(self) -> pa.RecordBatch:
        """Pack and remove up to one horizon of tokens from the front, returning their pieces."""
        window = self._packing.window
        stop = np.searchsorted(
            self._positions, self._packing.horizon * window, side="right"
        )
        positions = self._positions[:stop].tolist()
        penalties = self._penalties[:stop].tolist()
        splits = np.array(
            find_optimal_splits(
                positions, penalties, window, stop < len(self._positions)
            )
        )
        pieces = self._pieces(splits)
        self._next_sequence += len(splits) - 1
        self._drop(splits[-1])
        return pieces

    def _pieces(self, splits: np.ndarray) -> pa.RecordBatch:
        boundaries = np.union1d(splits, self._doc_offsets.clip(0, splits[-1]))
        starts = boundaries[:-1]
        doc_indices = np.searchsorted(self._doc_offsets, starts, side="right") - 1
        sequence_indices = np.searchsorted(splits, starts, side="right") - 1
        return pa.record_batch(
            {
                "doc_id": self._doc_ids.take(doc_indices),
                "start": starts - self._doc_offsets[doc_indices],
                "length": np.diff(boundaries),
                "doc_tokens": np.diff(self._doc_offsets)[doc_indices],
                "sequence_id": self._next_sequence + sequence_indices,
                "offset": starts - splits[sequence_indices],
                "ids": to_binary_array(self._ids, boundaries),
            }
        )

    def _drop(self, n_tokens: int) -> None:
        first_doc = np.searchsorted(self._doc_offsets, n_tokens, side="right") - 1
        first_candidate = np.searchsorted(self._positions, n_tokens)
        self._ids = self._ids[n_tokens:]
        self._doc_ids = self._doc_ids[first_doc:]
        self._doc_offsets = self._doc_offsets[first_doc:] - n_tokens
        self._positions = self._positions[first_candidate:] - n_tokens
        self._penalties = self._penalties[first_candidate:]
