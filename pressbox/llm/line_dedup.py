"""Deduplicate lines shared by many documents, keeping them in a single document.

The first pass inserts all line hashes into a pair of Bloom filters. The second pass shuffles only
the candidate lines that match the twice-seen filter. Candidates are grouped by their exact key, so
a false positive adds a shuffled row but never causes a line to be dropped.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressbox import scratch, settings
from pressbox.functions.columns import null_to_zero
from pressbox.llm.arrays import concat_ranges
from pressbox.llm.bloom import PARTIAL_FILTER_SCHEMA, BloomFilterPair
from pressbox.llm.texts import hashes, rebatch_by_bytes, bind_once, text_or_empty
from pressbox.operators.skew import aggregate_by_group

MAX_BROADCAST_BYTES = 64 << 20

_IDENTITY_FIELD = "identity struct<doc_id: long, version: long>"
_CANDIDATE_SCHEMA = f"{_IDENTITY_FIELD}, line_no int, key string"


def drop_duplicate_lines(
    docs: DataFrame,
    min_chars: int = 20,
    min_docs: int = 3,
    keeper: Literal["smallest_id", "largest_id"] = "smallest_id",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return all rows with duplicate lines removed from `text`, adding `n_lines` and `n_dropped`.

    Texts are split on line feeds. A line's key is the line with ASCII whitespace trimmed and A-Z
    lowercased. If a key has at least `min_chars` code points and appears in at least `min_docs`
    documents, the document selected by `keeper` retains all its occurrences and the rest drop them.

    A null or empty text counts as one empty line and is left unchanged. Rows that share a doc_id
    count as one document, as do rows with a null doc_id, which are never the keeper. Other columns
    pass through, except that existing `n_lines` and `n_dropped` columns are overwritten. Empty
    input returns no rows.
    """
    if min_docs < 2:
        raise ValueError("a repeated line is in at least 2 documents")
    keeper_agg = {"smallest_id": F.min, "largest_id": F.max}[keeper]
    texts = docs.select(_identity(), text_or_empty().alias("text"))
    candidates = scratch.materialize(
        _find_candidates(texts, min_chars, max_broadcast_bytes), "suspects"
    )

    doc_keys = candidates.select("key", "identity.doc_id").distinct()
    key_stats = aggregate_by_group(
        doc_keys, ["key"], docs=F.count("*"), keeper=keeper_agg("doc_id")
    )
    duplicates = candidates.join(
        key_stats.filter(F.col("docs") >= min_docs), "key"
    ).filter(~F.col("identity.doc_id").eqNullSafe(F.col("keeper")))
    lines_to_drop = duplicates.groupBy("identity").agg(
        F.collect_set("line_no").alias("dropped")
    )
    return _remove_lines(docs, scratch.materialize(lines_to_drop, "dropped-lines"))


def _identity() -> Column:
    """Build a row key from the doc_id and a hash that distinguishes texts with the same id."""
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return F.struct(doc_id, F.xxhash64(text_or_empty()).alias("version")).alias(
        "identity"
    )


def _line_count(text: Column) -> Column:
    n_newlines = F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n")))
    return null_to_zero(n_newlines).cast("long") + 1


@dataclass(frozen=True)
class _LineBatch:
    """The lines of a record batch whose keys meet the minimum length."""

    batch: pa.RecordBatch
    rows: np.ndarray
    numbers: np.ndarray
    keys: pa.Array
    hashes: np.ndarray

    def suspects(self, is_candidate: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "identity": self.batch["identity"].take(self.rows[is_candidate]),
                "line_no": self.numbers[is_candidate].astype(np.int32),
                "key": self.keys.filter(is_candidate),
            }
        )


def _iter_line_batches(
    batches: Iterator[pa.RecordBatch], min_chars: int
) -> Iterator[_LineBatch]:
    for batch in rebatch_by_bytes(batches):
        lines = pc.split_pattern(pc.ascii_lower(batch["text"]), "\n")
        line_counts = pc.list_value_length(lines).to_numpy()
        keys = pc.ascii_trim_whitespace(lines.flatten())
        meets_min_length = pc.utf8_length(keys).to_numpy() >= min_chars
        row_indices = np.repeat(np.arange(len(batch)), line_counts)[meets_min_length]
        line_numbers = concat_ranges(np.zeros_like(line_counts), line_counts)[
            meets_min_length
        ]
        keys = keys.filter(meets_min_length)
        yield _LineBatch(batch, row_indices, line_numbers, keys, hashes(keys))


def _find_candidates(
    texts: DataFrame, min_chars: int, max_broadcast_bytes: int
) -> DataFrame:
    """Return the lines whose hash may occur more than once according to the Bloom filter."""
    spark = texts.sparkSession
    n_lines = texts.agg(null_to_zero(F.sum(_line_count(F.col("text"))))).first()[0]
    filters = BloomFilterPair.for_hashes(n_lines, settings.shuffle_partitions(spark))

    def build_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return filters.partials(
            lines.hashes for lines in _iter_line_batches(batches, min_chars)
        )

    twice_seen = filters.twice_seen(
        texts.select("text").mapInArrow(build_partials, PARTIAL_FILTER_SCHEMA)
    )
    if filters.words * 8 > max_broadcast_bytes:
        return _find_candidates_by_join(texts, min_chars, filters, twice_seen)
    filter_bc = spark.sparkContext.broadcast(filters.gather(twice_seen))

    def probe_filter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lines in _iter_line_batches(batches, min_chars):
            word_indices, masks = filters.probes(lines.hashes)
            yield lines.suspects((filter_bc.value[word_indices] & masks) == masks)

    return texts.mapInArrow(probe_filter, _CANDIDATE_SCHEMA)


def _find_candidates_by_join(
    texts: DataFrame, min_chars: int, filters: BloomFilterPair, twice_seen: DataFrame
) -> DataFrame:
    """Find candidate lines with a join when the Bloom filter is too large to broadcast.

    The join against the filter shuffles only the probes, not the line text.
    """

    def build_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lines in _iter_line_batches(batches, min_chars):
            word_indices, masks = filters.probes(lines.hashes)
            identity = lines.batch["identity"].take(lines.rows)
            yield pa.record_batch(
                {
                    "identity": identity,
                    "line_no": lines.numbers,
                    "word": word_indices,
                    "mask": masks,
                }
            )

    def fetch_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lines in _iter_line_batches(batches, min_chars):
            hits = lines.batch["hits"]
            hit_positions = (
                pc.list_parent_indices(hits).to_numpy() << 32
                | hits.flatten().to_numpy()
            )
            yield lines.suspects(
                np.isin(lines.rows << 32 | lines.numbers, hit_positions)
            )

    filter_words = twice_seen.select(
        "first_word", F.posexplode("words").alias("place", "bits")
    )
    filter_words = filter_words.filter("bits <> 0").selectExpr(
        "first_word + place AS word", "bits"
    )
    probes = texts.mapInArrow(
        build_probes, f"{_IDENTITY_FIELD}, line_no long, word long, mask long"
    )
    matches = probes.join(filter_words, "word").filter("bits & mask = mask")
    hits = matches.groupBy("identity").agg(F.collect_set("line_no").alias("hits"))
    return texts.join(hits, "identity").mapInArrow(fetch_candidates, _CANDIDATE_SCHEMA)


def _remove_lines(docs: DataFrame, lines_to_drop: DataFrame) -> DataFrame:
    def rebuild_text(lines: Column) -> Column:
        line_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), F.col("dropped")
        )
        return F.array_join(
            F.transform(line_numbers, lambda line_no: lines[line_no]), "\n"
        )

    text = F.col("row.text")
    cleaned_text = F.when(F.isnull("dropped"), text).otherwise(
        bind_once(F.split(text, "\n"), rebuild_text)
    )
    row = (
        F.col("row")
        .withField("text", cleaned_text)
        .withField("n_lines", _line_count(text))
        .withField("n_dropped", null_to_zero(F.array_size("dropped")).cast("long"))
    )
    keyed_docs = docs.select(_identity(), F.struct("*").alias("row"))
    return (
        keyed_docs.join(lines_to_drop, "identity", "left")
        .select(row.alias("row"))
        .select("row.*")
    )
