"""Test reading ZIP members. The malformed archives and text are intentionally corrupted."""

import csv
import io
import zipfile
from unittest.mock import Mock, patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pressbox.sources import zip_io
from tests.support.deliveries import make_zip_bytes

LINES = [f"record {number},{number**5}" for number in range(400)]
CONTENT = "\n".join(LINES).encode()


def read(zip_bytes, extent, lenient=False):
    results = []
    for records, errors in zip_io.read_records(io.BytesIO(zip_bytes), extent, lenient):
        results += zip(records, errors or [None] * len(records), strict=True)
    return results


def read_single_member(zip_bytes, lenient=False):
    [(_, extent)] = zip_io.read_directory(io.BytesIO(zip_bytes))
    return read(zip_bytes, extent, lenient)


@settings(deadline=None, database=None)
@given(
    rows=st.lists(
        st.lists(st.text(',"\r\n aé\U0001f41d', max_size=6), min_size=1, max_size=4)
    ),
    chunk_bytes=st.integers(1, 40),
)
def test_records_round_trip_for_any_chunk_size(rows, chunk_bytes):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    with patch.object(zip_io, "CHUNK_BYTES", chunk_bytes):
        records = read_single_member(make_zip_bytes([("a.csv", buffer.getvalue())]))
    assert [next(csv.reader([record])) for record, _ in records] == rows
    assert not any(error for _, error in records)


@pytest.mark.parametrize(
    ("content", "expected"),
    [
        (b"", []),
        (b"\n\r\na\r\n\n \nb", [("a", None), (" ", None), ("b", None)]),
        (b'5" tall,x\ny', [('5" tall,x', None), ("y", None)]),
        (b"a\nb\xff\nc\n", [("a", None), ("b�", zip_io.NOT_UTF8), ("c", None)]),
        (b'a\n"b\nc', [("a", None), ('"b', zip_io.UNCLOSED_QUOTE), ("c", None)]),
        (b'"a\nb","c\r\n""', [('"a\nb","c', zip_io.UNCLOSED_QUOTE), ('""', None)]),
        (b'"a\nb\xff', [('"a', zip_io.UNCLOSED_QUOTE), ("b�", zip_io.NOT_UTF8)]),
        (b'"a\xff\nb', [('"a�', zip_io.NOT_UTF8), ("b", None)]),
    ],
)
def test_errors_are_reported_per_record(content, expected):
    assert read_single_member(make_zip_bytes([("a.csv", content)])) == expected


@pytest.mark.parametrize("field", ["x" * 5000, '"' + 'say ""when""\n' * 400 + '"'])
def test_multi_chunk_record_and_subsequent_records_are_intact(field):
    with patch.object(zip_io, "CHUNK_BYTES", 16):
        content = f"a\n1,{field},2\nb\nc"
        records = read_single_member(
            make_zip_bytes([("a.csv", content)], zipfile.ZIP_STORED)
        )
    assert records == [("a", None), (f"1,{field},2", None), ("b", None), ("c", None)]


def test_text_after_unclosed_quote_is_not_buffered_in_memory():
    zip_bytes = make_zip_bytes([("a.csv", b'1,"open\n' + CONTENT)], zipfile.ZIP_STORED)
    [(_, extent)] = zip_io.read_directory(io.BytesIO(zip_bytes))
    with patch.object(zip_io, "CHUNK_BYTES", 100):
        batches = [
            records for records, _ in zip_io.read_records(io.BytesIO(zip_bytes), extent)
        ]
    assert [record for batch in batches for record in batch] == ['1,"open', *LINES]
    assert max(sum(map(len, batch)) for batch in batches) < 500


@settings(deadline=None, database=None, max_examples=500)
@given(st.text(',"\n\ra', max_size=40), st.integers(1, 9), st.booleans())
def test_stray_quote_parsing_is_independent_of_chunk_size(
    content, chunk_bytes, lenient
):
    zip_bytes = make_zip_bytes([("a.csv", content)])
    expected = read_single_member(zip_bytes, lenient)
    with patch.object(zip_io, "CHUNK_BYTES", chunk_bytes):
        assert read_single_member(zip_bytes, lenient) == expected


def test_later_quoted_field_does_not_close_stray_quote_in_lenient_mode():
    records = read_single_member(
        make_zip_bytes([("a.csv", '1,"a\n2,b\n3,"c\nd"')]), lenient=True
    )
    assert records == [
        ('1,"a', zip_io.UNCLOSED_QUOTE),
        ("2,b", None),
        ('3,"c\nd"', None),
    ]


@pytest.mark.parametrize(
    "method",
    [zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA],
)
def test_reads_every_compression_method(method):
    assert read_single_member(make_zip_bytes([("a.csv", CONTENT)], method)) == [
        (x, None) for x in LINES
    ]


def test_checksum_mismatch_is_reported_as_corruption():
    corrupted_bytes = make_zip_bytes([("a.csv", CONTENT)], zipfile.ZIP_STORED).replace(
        b"record 7,", b"record 8,"
    )
    assert read_single_member(corrupted_bytes)[-1][1] == zip_io.CORRUPTED


@pytest.mark.parametrize("streamed", [False, True])
def test_truncated_archive_yields_only_intact_or_flagged_records(streamed):
    zip_bytes = make_zip_bytes(
        [("é.csv", CONTENT), ("b.csv", CONTENT)], streamed=streamed
    )
    for length in [*range(0, len(zip_bytes), 37), len(zip_bytes) - 1]:
        truncated_bytes = zip_bytes[:length]
        assert zip_io.read_directory(io.BytesIO(truncated_bytes)) is None
        entries = zip_io.scan_local_headers(io.BytesIO(truncated_bytes))
        for _, extent in entries:
            records = read(truncated_bytes, extent)
            valid_records = [record for record, error in records if not error]
            assert valid_records == LINES[: len(valid_records)]
            assert valid_records == LINES or records[-1][1] is not None
    assert [name for name, _ in entries] == ["é.csv", "b.csv"]
    assert valid_records == LINES


@settings(deadline=None, database=None, max_examples=500)
@given(data=st.data(), streamed=st.booleans())
def test_corrupted_archive_does_not_raise(data, streamed):
    corrupted_bytes = bytearray(
        make_zip_bytes([("a.csv", "x,y\n1,2\n"), ("b.csv", "z\n")], streamed=streamed)
    )
    offsets = st.integers(0, len(corrupted_bytes) - 1)
    for offset, value in data.draw(
        st.dictionaries(offsets, st.integers(0, 255), max_size=4)
    ).items():
        corrupted_bytes[offset] = value
    entries = zip_io.read_directory(
        io.BytesIO(corrupted_bytes)
    ) or zip_io.scan_local_headers(io.BytesIO(corrupted_bytes))
    for _, extent in entries:
        read(corrupted_bytes, extent)


def test_storage_failure_is_not_treated_as_corruption():
    file = Mock(
        **{"size.return_value": 1000, "read_at.side_effect": OSError("timed out")}
    )
    filesystem = Mock(**{"open_input_file.return_value": file})
    with patch.object(zip_io, "resolve", return_value=(filesystem, "a.zip")):
        archive = zip_io.open_archive("a.zip")
    with pytest.raises(zip_io.StorageError):
        zip_io.read_directory(archive)
    with pytest.raises(zip_io.StorageError):
        list(zip_io.read_records(archive, zip_io.Extent(0, 0, 0, 10, 10)))
