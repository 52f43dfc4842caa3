"""Language-agnostic document statistics that distinguish prose from low-quality text.

All except `log_words` are largely independent of text length, so rules learnt on typical documents
generalize to very long ones.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from pressbox.llm.arrays import lengths_to_offsets, concat_ranges
from pressbox.llm.texts import hashes, slice_by_bytes, split_words

STATISTIC_NAMES = (
    "log_words",
    "mean_word_length",
    "short_word_share",
    "letterless_word_share",
    "word_variety",
    "top_word_share",
    "echo_word_share",
    "repeated_triple_share",
    "log_words_per_line",
    "log_words_per_sentence",
    "letter_share",
    "upper_case_share",
    "digit_share",
    "exclamation_share",
    "symbol_share",
)

_VARIETY_WINDOW = 64
_TRIGRAM_BITS = 40

_CHAR_CLASSES = range(9)
_LOWER, _UPPER, _DIGIT, _SPACE, _BREAK, _STOP, _EXCLAMATION, _PUNCTUATION, _SYMBOL = (
    _CHAR_CLASSES
)


def compute_text_statistics(text: Column) -> Column:
    """Return a struct column of all statistics as finite doubles, treating null text as empty."""

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        class_lookup = np.array(
            [_classify_character(chr(code_point)) for code_point in range(0x10000)],
            np.uint8,
        )
        for texts in batches:
            results = [
                _compute_batch_statistics(texts[rows], class_lookup)
                for rows in slice_by_bytes(texts)
            ]
            yield pa.concat_arrays(results)

    schema = ", ".join(f"{name} double" for name in STATISTIC_NAMES)
    return F.arrow_udf(compute, f"struct<{schema}>")(F.coalesce(text, F.lit("")))


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return _UPPER if category == "Lu" else _LOWER
    if category[0] == "N":
        return _DIGIT
    if character.isspace():
        return _BREAK if character == "\n" else _SPACE
    if character in ".?。":
        return _STOP
    if character == "!":
        return _EXCLAMATION
    is_punctuation = character in ",;:'\"、，" or category in (
        "Pd",
        "Ps",
        "Pe",
        "Pi",
        "Pf",
    )
    return _PUNCTUATION if is_punctuation else _SYMBOL


def _classify_characters(
    strings: pa.Array, class_lookup: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the class of every character and the character count of each string."""
    joined = "".join(strings.to_numpy(zero_copy_only=False))
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    return (
        class_lookup.take(code_points, mode="clip"),
        pc.utf8_length(strings).to_numpy(),
    )


def _compute_batch_statistics(
    texts: pa.Array, class_lookup: np.ndarray
) -> pa.StructArray:
    char_classes, n_chars = _classify_characters(texts, class_lookup)
    classes_by_text = np.split(char_classes, lengths_to_offsets(n_chars)[1:-1])
    class_counts = np.array(
        [
            np.bincount(classes, minlength=len(_CHAR_CLASSES))
            for classes in classes_by_text
        ]
    ).T
    n_letters = class_counts[_LOWER] + class_counts[_UPPER]
    n_non_whitespace = n_chars - class_counts[_SPACE] - class_counts[_BREAK]

    words, n_words = split_words(texts)
    word_ids = words.indices.to_numpy()
    text_ids = np.repeat(np.arange(len(texts)), n_words)
    word_char_classes, word_lengths = _classify_characters(
        words.dictionary, class_lookup
    )
    letters_per_word = np.diff(
        lengths_to_offsets(word_char_classes <= _UPPER)[
            lengths_to_offsets(word_lengths)
        ]
    )

    def count_per_text(indices: np.ndarray) -> np.ndarray:
        return np.bincount(indices, minlength=len(texts))

    vocab_size = max(len(words.dictionary), 1)
    text_word_keys, term_freqs = np.unique(
        text_ids * vocab_size + word_ids, return_counts=True
    )
    max_term_freqs = np.zeros(len(texts), np.int64)
    np.maximum.at(max_term_freqs, text_word_keys // vocab_size, term_freqs)
    adjacent_repeats = count_per_text(
        text_ids[1:][(text_ids[1:] == text_ids[:-1]) & (word_ids[1:] == word_ids[:-1])]
    )

    word_positions = concat_ranges(np.zeros_like(n_words), n_words)
    window_start = np.arange(len(word_ids)) - word_positions % _VARIETY_WINDOW
    window_repeats = count_per_text(
        text_ids[_find_duplicates(window_start * vocab_size + word_ids) // vocab_size]
    )

    word_hashes = hashes(words.dictionary)[word_ids]
    trigrams = (word_hashes[:-2] * 5 + word_hashes[1:-1] * 3 + word_hashes[2:]) >> (
        64 - _TRIGRAM_BITS
    )
    trigrams = (text_ids[2:] << _TRIGRAM_BITS | trigrams.view(np.int64))[
        word_positions[2:] >= 2
    ]
    trigram_repeats = count_per_text(_find_duplicates(trigrams) >> _TRIGRAM_BITS)

    stats = {
        "log_words": np.log1p(n_words),
        "mean_word_length": _safe_ratio(n_non_whitespace, n_words),
        "short_word_share": _safe_ratio(
            count_per_text(text_ids[word_lengths[word_ids] <= 3]), n_words
        ),
        "letterless_word_share": _safe_ratio(
            count_per_text(text_ids[letters_per_word[word_ids] == 0]), n_words
        ),
        "word_variety": _safe_ratio(n_words - window_repeats, n_words),
        "top_word_share": _safe_ratio(np.maximum(max_term_freqs - 1, 0), n_words),
        "echo_word_share": _safe_ratio(adjacent_repeats, n_words),
        "repeated_triple_share": _safe_ratio(trigram_repeats, n_words),
        "log_words_per_line": np.log1p(n_words / (class_counts[_BREAK] + 1)),
        "log_words_per_sentence": np.log1p(
            _safe_ratio(n_words, class_counts[_STOP] + class_counts[_EXCLAMATION])
        ),
        "letter_share": _safe_ratio(n_letters, n_non_whitespace),
        "upper_case_share": _safe_ratio(class_counts[_UPPER], n_letters),
        "digit_share": _safe_ratio(class_counts[_DIGIT], n_non_whitespace),
        "exclamation_share": _safe_ratio(class_counts[_EXCLAMATION], n_non_whitespace),
        "symbol_share": _safe_ratio(class_counts[_SYMBOL], n_non_whitespace),
    }
    return pa.StructArray.from_arrays(
        [stats[name] for name in STATISTIC_NAMES], STATISTIC_NAMES
    )


def _find_duplicates(keys: np.ndarray) -> np.ndarray:
    """Return all duplicate keys, excluding the first occurrence of each."""
    sorted_keys = np.sort(keys)
    return sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]]


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
