"""Tokenize text with a `tokenizers` file, encoding each distinct word once per worker.

Byte-pair tokenizers pre-tokenize text with a regex, and no token crosses a split. A text can
therefore be split wherever the regex is guaranteed to split it, and its token ids are the
concatenated ids of the pieces. Most pieces are cache hits, which makes this several times faster
than encoding whole texts.
"""

from __future__ import annotations

import json
import os
import string
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from pressbox.llm.arrays import iter_slices, lengths_to_offsets, concat_ranges
from pressbox.llm.texts import get_utf8_buffer

ID_TYPE = np.dtype("<u4")
BATCH_BYTES = 4 << 20
MEMO_BYTES = 64 << 20

# The normalizer and pre-tokenizer configs for which `_flag_piece_starts` is correct: byte-level
# splitting of raw text, and word splitting of lowercased text.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    _BYTE_LEVEL | {"use_regex": False},
]
_SPLITTABLE_CONFIGS = [
    (None, _BYTE_LEVEL | {"use_regex": True}),
    (
        {"type": "Sequence", "normalizers": _WORD_NORMALIZERS},
        {"type": "Sequence", "pretokenizers": _WORD_PRE_TOKENIZERS},
    ),
]

_LETTERS = string.ascii_letters.encode()
_PUNCTUATION = b'.,;:!?"()#$%&*'
# The second-to-last byte of every non-ASCII whitespace character is one of these.
_WIDE_SPACE_BYTES = b"\x80\x81\x9a\xa0\xc2"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to TOKENIZER_DIR."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


@dataclass(frozen=True)
class EncodedBatch:
    """Concatenated token ids for a batch of texts, with text offsets and sentence end positions."""

    ids: np.ndarray
    offsets: np.ndarray
    sentence_ends: np.ndarray


class Encoder:
    """Batch encoder that produces the ids of `Tokenizer.encode(text, add_special_tokens=False)`.

    If the tokenizer is not known to support splitting, texts are encoded whole and no sentence
    ends are detected within them.
    """

    def __init__(self, definition: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._may_cut = _supports_splitting(json.loads(definition))
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        self._forget()

    def encode(self, texts: pa.Array, end_id: int) -> EncodedBatch:
        """Encode `texts`, which must not contain nulls, and append `end_id` to each."""
        data, text_offsets = get_utf8_buffer(texts)
        is_boundary = (
            _flag_piece_starts(data) if self._may_cut else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        pieces = pa.Array.from_buffers(pa.large_string(), len(boundaries) - 1, buffers)

        dict_encoded = pieces.dictionary_encode()
        slots = self._memo_places(dict_encoded.dictionary)
        starts = self._offsets[slots]
        counts = self._offsets[slots + 1] - self._offsets[slots]
        dict_indices = dict_encoded.indices.to_numpy()
        ids = self._ids[concat_ranges(starts[dict_indices], counts[dict_indices])]

        token_offsets = lengths_to_offsets(counts[dict_indices])
        offsets = token_offsets[np.searchsorted(boundaries, text_offsets)]
        sentence_ends = _find_sentence_boundaries(data, boundaries)
        end_ids_before = np.searchsorted(
            text_offsets[1:], boundaries[sentence_ends], side="right"
        )
        return EncodedBatch(
            ids=np.insert(ids, offsets[1:], end_id),
            offsets=offsets + np.arange(len(offsets)),
            sentence_ends=token_offsets[sentence_ends] + end_ids_before,
        )

    def _forget(self) -> None:
        self._pieces = pa.array([], pa.large_string())
        self._ids = np.empty(0, ID_TYPE)
        self._offsets = np.zeros(1, np.int64)

    def _memo_places(self, pieces: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct piece, encoding and adding any cache misses."""
        if self._pieces.nbytes + self._ids.nbytes + self._offsets.nbytes > MEMO_BYTES:
            self._forget()
        piece_indices = (
            pc.index_in(self._pieces, value_set=pieces).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(piece_indices >= 0)
        slots = np.full(len(pieces), -1)
        slots[piece_indices[hits]] = hits
        misses = np.flatnonzero(slots < 0)
        slots[misses] = len(self._pieces) + np.arange(len(misses))
        self._learn(pieces.take(misses))
        return slots

    def _learn(self, pieces: pa.Array) -> None:
        ids, counts = [self._ids], []
        for batch in iter_slices(len(pieces), 512):
            strings = pieces[batch].to_numpy(zero_copy_only=False).tolist()
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            id_lists = [encoding.ids for encoding in encodings]
            ids.append(np.fromiter(chain.from_iterable(id_lists), ID_TYPE))
            counts.extend(map(len, id_lists))
        self._pieces = pa.concat_arrays([self._pieces, pieces])
        self._offsets = np.concatenate(
            [self._offsets[:-1], len(self._ids) + lengths_to_offsets(counts)]
        )
        self._ids = np.concatenate(ids)


class BroadcastEncoder:
    """Reads a tokenizer file on the driver and broadcasts it, so executors need no local copy."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        definition = Path(path).read_text(encoding="utf-8")
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def get(self) -> Encoder:
        """Return this worker's encoder, kept in the broadcast value so tasks reuse its cache."""
        state = self._shared.value
        if "encoder" not in state:
            state["encoder"] = Encoder(state["definition"])
        return state["encoder"]


def _supports_splitting(definition: dict) -> bool:
    def is_split_safe(token: dict) -> bool:
        needs_context = token["lstrip"] or token["rstrip"] or token["single_word"]
        return (
            not needs_context
            and not _flag_piece_starts(token["content"].encode()).any()
        )

    config = (definition["normalizer"], definition["pre_tokenizer"])
    dropout = definition["model"].get("dropout")
    return (
        config in _SPLITTABLE_CONFIGS
        and not dropout
        and all(map(is_split_safe, definition["added_tokens"]))
    )


def _byte_mask(data: bytes, members: bytes) -> np.ndarray:
    return np.frombuffer(
        data.translate(bytes(byte in members for byte in range(256))), bool
    )


def _flag_piece_starts(data: bytes) -> np.ndarray:
    """Flag the first byte of each whitespace run, and punctuation that follows a letter."""
    values = np.frombuffer(data, np.uint8)
    is_visible = values > 0x20
    is_visible[1:] &= (values[1:] < 0x80) | ~_byte_mask(data, _WIDE_SPACE_BYTES)[:-1]
    starts = np.zeros(len(data) + 1, bool)
    starts[1:-1] = is_visible[:-1] & (
        (values[1:] == ord(" ")) | (values[1:] == ord("\n"))
    )
    starts[1:-1] |= _byte_mask(data, _LETTERS)[:-1] & _byte_mask(data, _PUNCTUATION)[1:]
    return starts


def _find_sentence_boundaries(data: bytes, boundaries: np.ndarray) -> np.ndarray:
    """Return indices of the boundaries before a newline, or between `.`, `!` or `?` and a space."""
    values = np.frombuffer(data, np.uint8)
    before = values[boundaries[1:-1] - 1]
    after = values[boundaries[1:-1]]
    is_sentence_end = _byte_mask(before.tobytes(), b".!?") & (after == ord(" "))
    return np.flatnonzero(is_sentence_end | (after == ord("\n"))) + 1
