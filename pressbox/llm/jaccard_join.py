"""Cluster documents by exact Jaccard similarity of word shingles, using count-vector R-trees.

A corpus does not fit in one tree, so documents are distributed across many trees such that every
similar pair shares at least one:

1. Documents with identical sets are linked to the one with the smallest id, their representative.
2. Similar sets share one of their rarest shingles (prefix filtering). Each such shingle's leader is
   the first document that contains it. Documents are grouped by the leaders of these shingles and
   split into size bands to form *canopies*.
3. An R-tree over a canopy's count vectors (`count_tree`) bounds the overlaps. Only the vectors are
   shuffled, at about a third of a byte per shingle.
4. The remaining candidate pairs connect documents into clusters. Only then is each full set
   fetched for its single cluster, where a tree finds the candidate pairs again and verifies them.

A canopy or cluster that is too large for one task is split into chunks. After a first pass over
each chunk, only documents outside the largest component need to be compared with the other chunks.
Tasks emit one edge per document rather than all pairs in a component.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pressbox import scratch
from pressbox.llm.arrays import runs, rebatch_by_key
from pressbox.llm.count_tree import cluster_similar_sets, pack_count_vector, stand_ins
from pressbox.llm.shingles import (
    SHINGLE_TYPE,
    estimate_frequency_levels,
    select_rarest_shingles,
    build_shingle_sets,
)
from pressbox.llm.texts import select_id_and_text, rebatch_by_bytes
from pressbox.operators.components import single_graph_components
from pressbox.operators.skew import aggregate_by_group

CHUNK_SHINGLES = 1 << 20
MAX_BROADCAST_IDS = 2_000_000

_PROFILE_SCHEMA = (
    "doc_id long, n_shingles long, digest binary, vector binary, "
    "rare array<long>, common array<long>"
)

# Approximate overhead of a document in a tree, measured in shingles and added to its own count.
_DOCUMENT_WEIGHT = 200
# About this many documents are replicated to every chunk of their canopy, to connect components
# across chunks.
_NUM_ANCHORS = 8


def cluster_similar_documents(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    chunk_shingles: int = CHUNK_SHINGLES,
    sketch_bits: int = 20,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id` (its component's smallest id).

    Two documents are connected if the Jaccard similarity of their sets of `width`-word shingles,
    with A-Z lowercased, is at least `threshold`. Shingles are compared by 64-bit fingerprints.
    `chunk_shingles` sets the tree size and `sketch_bits` the size of the shingle frequency sketch;
    neither affects the result.

    A text shorter than `width` words has one shingle. Null, empty and blank texts have none and
    never match. Rows with a null id never match either. Rows that share an id belong to the same
    component. Other columns are ignored. Empty input returns no rows.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError("width must be positive, and threshold above 0 and at most 1")
    min_jaccard = Fraction(threshold).limit_denominator(1_000_000)
    texts = select_id_and_text(docs)
    profiles = scratch.materialize(
        _build_profiles(texts, width, min_jaccard, sketch_bits), "set-profiles"
    )

    valid_profiles = profiles.filter("doc_id IS NOT NULL AND n_shingles > 0")
    originals = aggregate_by_group(valid_profiles, ["digest"], original=F.min("doc_id"))
    duplicates = valid_profiles.join(originals, "digest").filter("doc_id <> original")

    canopies = _build_canopies(
        valid_profiles, originals.select(F.col("original").alias("doc_id")), min_jaccard
    )
    vectors = _filter_to_members(valid_profiles.select("doc_id", "vector"), canopies)
    candidates = _find_components(
        _find_edges(canopies, vectors, min_jaccard, chunk_shingles)
    )

    weights = canopies.groupBy("doc_id").agg(F.max("weight").alias("weight"))
    clustered = candidates.join(weights, "doc_id").withColumnRenamed(
        "component", "canopy"
    )
    clusters = _filter_canopies_with_sizes(clustered, F.count("*") > 1)
    edges = _find_edges(
        clusters,
        _sets(_filter_to_members(texts, clusters), width),
        min_jaccard,
        chunk_shingles,
    )
    labels = _find_components(edges.union(duplicates.select("doc_id", "original")))
    return profiles.join(labels, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Drop near-duplicates, keeping the rows with each component's smallest id unchanged."""
    duplicate_ids = (
        cluster_similar_documents(docs, width, threshold)
        .filter("doc_id <> component_id")
        .select("doc_id")
    )
    duplicate_ids = scratch.materialize(duplicate_ids, "near-copies")
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def _build_profiles(
    texts: DataFrame, width: int, min_jaccard: Fraction, sketch_bits: int
) -> DataFrame:
    """Compute each set's size, digest and count vector, and its rarest shingles for prefix filtering."""
    levels_bc = texts.sparkSession.sparkContext.broadcast(
        estimate_frequency_levels(texts, width, sketch_bits)
    )

    def get_prefix_length(size: int) -> int:
        """Return one more than the maximum number of a set's shingles that a similar set can lack."""
        return (
            size
            * (min_jaccard.denominator - min_jaccard.numerator)
            // min_jaccard.denominator
            + 1
        )

    def compute_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            sets = build_shingle_sets(batch["text"], width)
            rare, common = zip(
                *(
                    select_rarest_shingles(
                        s, get_prefix_length(len(s)), levels_bc.value
                    )
                    for s in sets
                )
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(s) for s in sets],
                    "digest": [xxhash.xxh3_128_digest(s) for s in sets],
                    "vector": [pack_count_vector(s) for s in sets],
                    "rare": pa.array(rare, pa.list_(pa.int64())),
                    "common": pa.array(common, pa.list_(pa.int64())),
                }
            )

    return texts.mapInArrow(compute_profiles, _PROFILE_SCHEMA)


def _build_canopies(
    profiles: DataFrame, originals: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    rare, common = (
        profiles.select("doc_id", "n_shingles", F.explode(name).alias("shingle"))
        for name in ("rare", "common")
    )
    # The sketch guarantees that rare shingles are not hot keys, so a single-shuffle window is safe.
    id_bounds = {"leader": F.min("doc_id"), "last": F.max("doc_id")}
    window = Window.partitionBy("shingle")
    with_leader = rare.withColumns(
        {name: agg.over(window) for name, agg in id_bounds.items()}
    ).unionByName(
        common.join(aggregate_by_group(common, ["shingle"], **id_bounds), "shingle")
    )
    members = (
        with_leader.filter("leader < last")
        .select("leader", "doc_id", "n_shingles")
        .distinct()
    )
    members = members.join(originals, "doc_id", "left_semi")

    # A pair is compared in the size band of its larger set, so replicate each set to every higher
    # band that could contain a match.
    first_band = F.floor(F.log2("n_shingles"))
    last_band = F.floor(
        F.log2(
            F.ceil(
                F.col("n_shingles") * min_jaccard.denominator / min_jaccard.numerator
            )
        )
    )
    banded = members.withColumn(
        "band", F.explode(F.sequence(first_band, last_band))
    ).select(
        F.xxhash64("leader", "band").alias("canopy"),
        "doc_id",
        (F.col("n_shingles") + _DOCUMENT_WEIGHT).alias("weight"),
    )
    # Most canopies contain only two documents and can often be pruned by set size alone.
    min_size, max_size = (
        agg_fn("weight") - _DOCUMENT_WEIGHT for agg_fn in (F.min, F.max)
    )
    passes_size_filter = (
        min_size * min_jaccard.denominator >= max_size * min_jaccard.numerator
    )
    return _filter_canopies_with_sizes(
        banded, F.count("*") > F.when(passes_size_filter, 1).otherwise(2)
    )


def _filter_canopies_with_sizes(members: DataFrame, condition: Column) -> DataFrame:
    """Keep rows of canopies that satisfy `condition`, adding `members` count and `total` weight."""
    members = scratch.materialize(members, "members")
    aggs = {"members": F.count("*"), "total": F.sum("weight"), "is_needed": condition}
    sizes = (
        aggregate_by_group(members, ["canopy"], **aggs)
        .filter("is_needed")
        .drop("is_needed")
    )
    return scratch.materialize(members.join(sizes, "canopy"), "canopies")


def _filter_to_members(df: DataFrame, canopies: DataFrame) -> DataFrame:
    """Return the distinct rows of `df` that belong to canopy members.

    The member ids are broadcast when there are few enough, which avoids shuffling the other rows.
    """
    ids = canopies.select("doc_id").distinct()
    ids = F.broadcast(ids) if canopies.count() <= MAX_BROADCAST_IDS else ids
    return df.join(ids, "doc_id", "left_semi").distinct()


def _find_edges(
    canopies: DataFrame, sets: DataFrame, min_jaccard: Fraction, chunk_shingles: int
) -> DataFrame:
    """Return edges that form the same connected components as all pairs the trees accept.

    `sets` holds each document's count `vector` or, if pairs should be verified, its `shingles`.
    """
    n_chunks = F.ceil(F.col("total") / chunk_shingles)
    is_anchor = F.pmod(F.xxhash64("canopy", "doc_id"), F.col("members")) < _NUM_ANCHORS
    tiles = F.when(is_anchor, F.sequence(F.lit(0), n_chunks - 1)).otherwise(
        F.array(_chunk_id(n_chunks))
    )
    initial_tiles = canopies.select("canopy", "doc_id", F.explode(tiles).alias("tile"))

    oversized = canopies.filter(n_chunks > 1)
    if oversized.isEmpty():
        return _search_tiles(initial_tiles, sets, min_jaccard)
    sets = scratch.materialize(sets, "sets")
    labels = scratch.materialize(
        _find_components(_search_tiles(initial_tiles, sets, min_jaccard)),
        "first-groups",
    )
    return labels.union(
        _search_tiles(
            _get_pending_tiles(oversized, labels, chunk_shingles), sets, min_jaccard
        )
    )


def _get_pending_tiles(
    canopies: DataFrame, labels: DataFrame, chunk_shingles: int
) -> DataFrame:
    """Pair chunks to compare each document outside a canopy's largest component with all others."""
    labelled = canopies.join(labels, "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id")
    )
    components = labelled.groupBy("canopy", "component").agg(
        F.sum("weight").alias("weight")
    )
    largest = aggregate_by_group(
        components, ["canopy"], largest=F.max(F.struct("weight", "component"))
    )

    n_outer_chunks = F.ceil((F.col("total") - F.col("largest.weight")) / chunk_shingles)
    n_inner_chunks = F.ceil(F.col("largest.weight") / chunk_shingles)
    in_largest = F.col("component") == F.col("largest.component")
    last_partner = (
        F.when(in_largest, n_outer_chunks).otherwise(n_outer_chunks + n_inner_chunks)
        - 1
    )
    chunk_pairs = (
        labelled.join(largest, "canopy")
        .filter(n_outer_chunks > 0)
        .select(
            "canopy",
            "doc_id",
            F.when(in_largest, n_outer_chunks + _chunk_id(n_inner_chunks))
            .otherwise(_chunk_id(n_outer_chunks))
            .alias("own"),
            F.explode(F.sequence(F.lit(0), last_partner)).alias("partner"),
        )
    )
    tile = F.shiftleft(F.least("own", "partner"), 32) + F.greatest("own", "partner")
    return chunk_pairs.select("canopy", "doc_id", tile.alias("tile"))


def _chunk_id(n_chunks: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id"), n_chunks)


def _sets(texts: DataFrame, width: int) -> DataFrame:
    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            sets = [s.tobytes() for s in build_shingle_sets(batch["text"], width)]
            yield pa.record_batch({"doc_id": batch["doc_id"], "shingles": sets})

    return texts.mapInArrow(compute_shingles, "doc_id long, shingles binary").filter(
        "length(shingles) > 0"
    )


def _search_tiles(
    tiles: DataFrame, sets: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    """Index each tile and link each document to the smallest id in its component within that tile."""
    verify = "shingles" in sets.columns
    decode_tokens = partial(np.frombuffer, dtype=SHINGLE_TYPE) if verify else stand_ins

    def emit_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_key(batches, "key"):
            keys, ids, payloads = (column.to_numpy() for column in table.columns)
            root_ids = np.empty_like(ids)
            for tile in runs(keys):
                token_sets = list(map(decode_tokens, payloads[tile]))
                root_ids[tile] = ids[tile][
                    cluster_similar_sets(token_sets, min_jaccard, verify)
                ]
            yield pa.record_batch(
                {"doc_id": ids[ids != root_ids], "other": root_ids[ids != root_ids]}
            )

    key = F.xxhash64("canopy", "tile").alias("key")
    tiles_with_sets = tiles.join(sets, "doc_id").select(key, *sets.columns)
    sorted_tiles = tiles_with_sets.repartition("key").sortWithinPartitions(
        "key", "doc_id"
    )
    return sorted_tiles.mapInArrow(emit_edges, "doc_id long, other long")


def _find_components(edges: DataFrame) -> DataFrame:
    return single_graph_components(edges, *edges.columns).withColumnRenamed(
        "node", "doc_id"
    )
