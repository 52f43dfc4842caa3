import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pressbox.llm.planes import Layout, PlaneReader, PlaneWriter
from pressbox.llm.token_files import read_token_files, write_token_files
from pressbox.llm.tokenizing import resolve_tokenizer_path
from tests.llm import corpus


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path("byte_bpe_50k.json")


def serialize_token_ids(ids, layout):
    stream = pa.BufferOutputStream()
    writer = PlaneWriter(stream, layout)
    writer.add(pa.array([1]), np.array([len(ids)]), np.array(ids, "<u4"))
    writer.finish()
    return stream.getvalue().to_pybytes()


@given(
    st.lists(st.integers(0, 2**32 - 1), max_size=40), st.sampled_from([1, 8]), st.data()
)
def test_any_slice_of_token_ids_round_trips(ids, plane_bits, data):
    reader = PlaneReader(
        pa.BufferReader(
            serialize_token_ids(ids, Layout(plane_bits, 32 // plane_bits, 7))
        )
    )
    start = data.draw(st.integers(0, len(ids)))
    stop = data.draw(st.integers(start, len(ids)))
    assert reader.ids(start, stop).tolist() == ids[start:stop]


def test_reader_rejects_truncated_and_corrupted_files():
    # These files are corrupted on purpose.
    ids = np.random.default_rng(1).integers(0, 256, 500)
    data = bytearray(serialize_token_ids(ids, Layout(8, 1, 1000)))
    with pytest.raises(ValueError, match="complete"):
        PlaneReader(pa.BufferReader(data[:-1]))
    data[100] ^= 1
    with pytest.raises(ValueError, match="checksum"):
        PlaneReader(pa.BufferReader(data)).ids(0, 1)


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_corpus_round_trips_in_doc_id_order(spark, tmp_path, path, plane_bits):
    rows = corpus.edge_case_documents() + [
        (900 - 3 * n, corpus.generate_prose(n * 9, n)) for n in range(60)
    ]
    output_dir = tmp_path / "token files"
    write_token_files(
        corpus.make_dataframe(spark, rows),
        str(output_dir),
        path,
        0,
        plane_bits,
        4096,
        10_000,
    )
    files = list(output_dir.glob("*.planes"))
    (output_dir / "ids-000000-lost-attempt.planes").write_bytes(
        b"left by a task that failed"
    )

    tokenizer = Tokenizer.from_file(path)
    expected = []
    start = 0
    for doc_id, text in corpus.sort_by_id(rows):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        expected.append((doc_id, start, len(ids), np.array(ids, "<u4").tobytes()))
        start += len(ids)
    actual = read_token_files(spark, str(output_dir)).collect()
    assert sorted(map(tuple, actual), key=lambda row: row[1]) == expected
    assert len(files) > 1
    assert sum(file.stat().st_size for file in files) < 2 * start


def test_empty_corpus_round_trips(spark, tmp_path, path):
    write_token_files(corpus.make_dataframe(spark, []), str(tmp_path), path, end_id=0)
    assert read_token_files(spark, str(tmp_path)).collect() == []
