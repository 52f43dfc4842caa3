from itertools import accumulate, combinations, groupby, pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pressbox.llm.packing import (
    PackingConfig,
    find_optimal_splits,
    pack_documents,
    build_padded_sequences,
)
from pressbox.llm.tokenizing import resolve_tokenizer_path
from tests.llm import corpus

EOS_TOKEN_ID = 2


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path("word_bpe_49k.json")


def collect_sorted(segments):
    return sorted(
        segments.collect(), key=lambda segment: (segment.sequence_id, segment.offset)
    )


@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 12)), min_size=1, max_size=9)
)
def test_splits_match_brute_force_minimum_cost(steps):
    positions = [0, *accumulate(gap for gap, _ in steps)]
    penalties = [0, *(penalty for _, penalty in steps)]

    def compute_cost(splits):
        if any(end - start > 10 for start, end in pairwise(splits)):
            return float("inf")
        return sum(
            10 - (b - a) + penalties[positions.index(b)] for a, b in pairwise(splits)
        )

    candidates = (
        c for n in range(len(steps)) for c in combinations(positions[1:-1], n)
    )
    splits = find_optimal_splits(positions, penalties, 10)
    assert (splits[0], splits[-1]) == (0, positions[-1])
    assert compute_cost(splits) == min(
        compute_cost([0, *inner, positions[-1]]) for inner in candidates
    )


def test_sequences_contain_every_token_once_in_order(spark, path):
    rows = corpus.edge_case_documents() + [
        (10 + n, corpus.generate_prose(n * 7, n)) for n in range(40)
    ]
    config = PackingConfig(
        window=128, between_sentences=2, inside_sentence=8, horizon=4
    )
    segments = collect_sorted(
        pack_documents(
            corpus.make_dataframe(spark, rows), path, EOS_TOKEN_ID, config, 10_000
        )
    )

    tokenizer = Tokenizer.from_file(path)
    remaining = iter(segments)
    for doc_id, text in corpus.sort_by_id(rows):
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids + [
            EOS_TOKEN_ID
        ]
        actual = []
        while len(actual) < len(expected):
            segment = next(remaining)
            assert segment[:4] == (
                doc_id,
                len(actual),
                len(segment.ids) // 4,
                len(expected),
            )
            actual += np.frombuffer(segment.ids, "<u4").tolist()
        assert actual == expected
    assert next(remaining, None) is None

    assert len({segment.sequence_id >> 32 for segment in segments}) > 1
    for _, sequence_segments in groupby(segments, lambda segment: segment.sequence_id):
        offsets, lengths = zip(
            *((segment.offset, segment.length) for segment in sequence_segments),
            strict=True,
        )
        assert [*offsets, sum(lengths)] == [0, *accumulate(lengths)]
        assert sum(lengths) <= 128

    shuffled_df = corpus.make_dataframe(spark, rows[::-1]).repartition(3)
    assert (
        collect_sorted(pack_documents(shuffled_df, path, EOS_TOKEN_ID, config, 10_000))
        == segments
    )


def test_prose_is_split_at_sentence_boundaries_with_little_padding(spark, path):
    rows = [(n, corpus.generate_prose(300 + 37 * n, n)) for n in range(100)]
    segments = collect_sorted(
        pack_documents(corpus.make_dataframe(spark, rows), path, EOS_TOKEN_ID)
    )
    before_last_sequence = [
        segment
        for segment in segments
        if segment.sequence_id < segments[-1].sequence_id
    ]
    assert (
        sum(segment.length for segment in before_last_sequence)
        > 0.99 * 4096 * segments[-1].sequence_id
    )

    split_segments = [
        segment
        for segment in segments
        if segment.start + segment.length < segment.doc_tokens
    ]
    period_token_id = Tokenizer.from_file(path).token_to_id(".</w>")
    assert {np.frombuffer(segment.ids, "<u4")[-1] for segment in split_segments} == {
        period_token_id
    }


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark, path):
    docs = corpus.make_dataframe(spark, [(1, "a b c d e f g"), (2, "a b c"), (3, "a")])
    segments = pack_documents(docs, path, EOS_TOKEN_ID, PackingConfig(window=10))
    first, second = (
        build_padded_sequences(segments, 10, pad_id=9).orderBy("sequence_id").collect()
    )
    assert (first.length, len(first.ids) // 4, first.offsets) == (8, 8, [0])
    assert (second.length, second.offsets) == (6, [0, 4])
    assert np.frombuffer(second.ids, "<u4")[3:].tolist() == [
        EOS_TOKEN_ID,
        320,
        EOS_TOKEN_ID,
        9,
        9,
        9,
        9,
    ]


def test_empty_input_returns_no_segments(spark, path):
    assert (
        pack_documents(corpus.make_dataframe(spark, []), path, EOS_TOKEN_ID).collect()
        == []
    )
