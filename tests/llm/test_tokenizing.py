import json
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pressbox.llm import tokenizing
from pressbox.llm.tokenizing import Encoder, resolve_tokenizer_path
from tests.llm import corpus

TOKENIZER_FILES = ("word_bpe_49k.json", "byte_bpe_50k.json")
FRAGMENTS = [
    *" \t\n\r\x0b\x0c\x1c\x85\xa0\u1680\u2003\u2028\u205f\u3000",
    *"aZéΣİß中😀07.,!?#*'\u0301\u0338=",
    *["  ", "'s", "'ll", "word", " word", "<|endoftext|>", "\x00"],
]
texts = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=25).map(
    "".join
)


@cache
def both(name):
    tokenizer_json = Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8")
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def assert_same_ids(encoder, tokenizer, batch):
    encoded = encoder.encode(pa.array(batch, pa.string()), end_id=7)
    actual = [
        token_ids.tolist() for token_ids in np.split(encoded.ids, encoded.offsets[1:-1])
    ]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids + [7] for text in batch
    ]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=300, deadline=None)
@given(st.lists(texts, min_size=1, max_size=6))
def test_piecewise_encoding_matches_full_text_encoding(name, batch):
    assert_same_ids(*both(name), batch)


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "MEMO_BYTES", 2000)
    for seed in range(4):
        assert_same_ids(*both(TOKENIZER_FILES[1]), [corpus.generate_prose(200, seed)])


def test_unknown_tokenizer_config_falls_back_to_full_text_encoding():
    config = json.loads(both(TOKENIZER_FILES[1])[1].to_str())
    config["pre_tokenizer"]["add_prefix_space"] = True
    modified_json = json.dumps(config)
    assert_same_ids(
        Encoder(modified_json),
        Tokenizer.from_str(modified_json),
        ["One, two.\nThree", "", "x"],
    )


def test_sentences_end_after_terminal_punctuation_and_before_line_breaks():
    encoded = both(TOKENIZER_FILES[0])[0].encode(
        pa.array(["", "a b. c\nd e.f", "g! h"]), end_id=2
    )
    assert encoded.offsets.tolist() == [0, 1, 10, 14]
    assert encoded.sentence_ends.tolist() == [4, 5, 12]


def test_unset_tokenizer_dir_raises_descriptive_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        resolve_tokenizer_path("any.json")
