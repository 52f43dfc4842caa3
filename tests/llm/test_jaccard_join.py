import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from pressbox.llm.count_tree import CountTree, pack_count_vector, stand_ins
from pressbox.llm.jaccard_join import drop_near_duplicates, cluster_similar_documents
from tests.llm import corpus


def shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_jaccard_join(rows, width, threshold):
    shingle_sets = [(doc_id, shingles(text, width)) for doc_id, text in rows]
    exact_threshold = Fraction(str(threshold))
    valid_sets = [
        (doc_id, shingle_set)
        for doc_id, shingle_set in shingle_sets
        if shingle_set and doc_id is not None
    ]
    edges = [
        (a, b)
        for (a, set_a), (b, set_b) in combinations(valid_sets, 2)
        if (overlap := len(set_a & set_b))
        >= exact_threshold * (len(set_a) + len(set_b) - overlap)
    ]
    component_ids = corpus.reference_components([doc_id for doc_id, _ in rows], edges)
    return Counter(
        (doc_id, len(shingle_set), component_ids[doc_id])
        for doc_id, shingle_set in shingle_sets
    )


def documents():
    rng = random.Random(9)

    def apply_random_edits(words, n_edits):
        words = list(words)
        for _ in range(n_edits):
            words[rng.randrange(len(words))] = f"edit{rng.random()}"
        return words

    passage = corpus.words(70, "passage")
    chain = [corpus.words(150, "chain")]
    for _ in range(25):
        chain.append(apply_random_edits(chain[-1], 1))
    distinct_words = [f"w{n}" for n in range(140)]
    texts = [
        *chain,
        *(
            apply_random_edits(corpus.words(128, "family"), rng.randint(0, 5))
            for _ in range(120)
        ),
        *(
            apply_random_edits(corpus.words(9 * n, n), n_edits)
            for n in range(1, 30)
            for n_edits in (0, 2)
        ),
        *(passage + corpus.words(rng.randint(0, 30), -n) for n in range(1, 60)),
        *(distinct_words[:length] for length in (10, 11, 12, 14, 92, 102, 128, 140)),
        *[["same", "text"]] * 30,
        *(
            ["Same", "TEXT\t"],
            ["same"],
            ["É", "b", "c"],
            ["é", "b", "c"],
            ["a"] * 500,
            ["a"] * 9,
        ),
    ]
    ids = rng.sample(range(10, 10_000), len(texts))
    rows = [(doc_id, " ".join(words)) for doc_id, words in zip(ids, texts, strict=True)]
    return rows + corpus.edge_case_documents() + [(5, ""), (None, "same text")]


@pytest.mark.parametrize(
    ("width", "threshold", "options"),
    [
        (5, 0.8, {}),
        (3, 0.9, {"chunk_shingles": 4000, "sketch_bits": 6}),
        (5, 0.8, {"chunk_shingles": 8000, "sketch_bits": 12}),
    ],
)
def test_clusters_match_brute_force_join(spark, configure, width, threshold, options):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    rows = documents()
    actual = cluster_similar_documents(
        corpus.make_dataframe(spark, rows), width, threshold, **options
    ).collect()
    assert Counter(map(tuple, actual)) == brute_force_jaccard_join(
        rows, width, threshold
    )


def test_count_tree_prunes_candidates_without_false_negatives():
    rng = np.random.default_rng(4)
    bases = [
        rng.integers(0, 2**63, rng.integers(60, 200), np.uint64) for _ in range(60)
    ]
    sets = [
        np.sort(base[rng.random(len(base)) < 0.93]) for base in bases for _ in range(6)
    ]
    tree = CountTree(sets, Fraction(17, 20))
    tree_from_vectors = CountTree(
        [stand_ins(pack_count_vector(hashes)) for hashes in sets], Fraction(17, 20)
    )
    for index in range(0, len(sets), 7):
        overlaps = [len(np.intersect1d(sets[index], other)) for other in sets]
        unions = [len(np.union1d(sets[index], other)) for other in sets]
        expected = np.flatnonzero(20 * np.array(overlaps) >= 17 * np.array(unions))
        assert sorted(tree.similar(index)) == expected.tolist()
        assert len(tree.candidates(index)) <= 6
        assert sorted(tree_from_vectors.candidates(index)) == sorted(
            tree.candidates(index)
        )


def test_keeps_one_document_per_cluster_with_broadcast_disabled(
    spark, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr("pressbox.llm.jaccard_join.MAX_BROADCAST_IDS", 0)
    text = corpus.generate_prose(200, 1)
    rows = [
        (3, text),
        (2, text + " more"),
        (4, text.upper().replace("É", "é").replace("Ö", "ö")),
    ]
    docs = corpus.make_dataframe(
        spark, [*rows, (5, corpus.generate_prose(200, 2)), (6, None), (7, None)]
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [2, 5, 6, 7]


def test_empty_input_returns_no_rows(spark):
    assert cluster_similar_documents(corpus.make_dataframe(spark, [])).collect() == []
