import random
import string
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from pressbox.llm.bloom import BloomFilterPair
from pressbox.llm.line_dedup import MAX_BROADCAST_BYTES, drop_duplicate_lines
from tests.llm import corpus

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def normalize_line(line):
    return line.strip(" \t\n\v\f\r").translate(ASCII_LOWERCASE_TABLE)


def reference_line_dedup(rows, choose):
    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize_line(line)].add(doc_id)

    def should_keep(key, doc_id):
        return (
            len(key) < 20
            or len(doc_ids_by_line[key]) < 3
            or doc_id == choose(doc_ids_by_line[key] - {None})
        )

    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line for line in lines if should_keep(normalize_line(line), doc_id)
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def documents():
    rng = random.Random(5)
    line_pool = [" ".join(corpus.words(6, seed)) for seed in range(250)]
    frequent_lines = [
        "a line that a third of all hold",
        "é" * 19,
        "é" * 20,
        "É" * 20,
        "",
        "short",
    ]

    def generate_line():
        text = rng.choice(rng.choice([line_pool, line_pool, frequent_lines]))
        return rng.choice(["", " ", "\t", "\xa0"]) + rng.choice(
            [text, text.upper(), text + "\r"]
        )

    ids = [*range(10, 160), 10, 11, None, None]
    rows = [
        (doc_id, "\n".join(generate_line() for _ in range(rng.randint(1, 12))))
        for doc_id in ids
    ]
    return (
        rows
        + rows[:5]
        + corpus.edge_case_documents()
        + [(9, "thrice in just one document\n" * 3)]
    )


@pytest.mark.parametrize(
    ("keeper", "choose", "broadcast_bytes"),
    [("largest_id", max, MAX_BROADCAST_BYTES), ("smallest_id", min, 0)],
)
def test_line_dedup_matches_reference(spark, keeper, choose, broadcast_bytes):
    rows = documents()
    docs = corpus.make_dataframe(spark, rows).selectExpr("*", "-1 AS n_lines")
    actual = drop_duplicate_lines(
        docs, keeper=keeper, max_broadcast_bytes=broadcast_bytes
    ).collect()
    expected = Counter(reference_line_dedup(rows, choose))
    assert (
        Counter((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in actual) == expected
    )
    assert sum(row.n_dropped for row in actual) > 100
    assert {row[name] for row in actual for name in corpus.CONFLICTING_COLUMNS} == {
        "extra"
    }


def test_bloom_filter_flags_all_duplicates_with_few_false_positives(spark):
    hashes = np.random.default_rng(2).integers(0, 2**64, 20_000, dtype=np.uint64)
    tasks = [[hashes[:10_000], hashes[:500]], [hashes[9_500:]]]
    filters = BloomFilterPair.for_hashes(21_000, tasks=3)
    partials = pa.Table.from_batches(
        [batch for task in tasks for batch in filters.partials(task)]
    )
    duplicate_filter = filters.gather(
        filters.twice_seen(spark.createDataFrame(partials))
    )

    word_indices, masks = filters.probes(hashes)
    is_candidate = (duplicate_filter[word_indices] & masks) == masks
    assert is_candidate[:500].all() and is_candidate[9_500:10_000].all()
    assert is_candidate[10_000:].mean() < 0.02


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")]])
def test_corpus_without_long_lines_is_unchanged(spark, rows):
    actual = (
        drop_duplicate_lines(corpus.make_dataframe(spark, rows))
        .select("doc_id", "text")
        .collect()
    )
    assert sorted(actual) == rows
