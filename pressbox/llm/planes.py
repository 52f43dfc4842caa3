"""Token file format: blocks of token IDs, transposed into bit or byte planes and compressed.

    chunks          per block: one zstandard frame per plane, least significant plane first
    chunk index     per chunk: file offset, token count, CRC-32 of the token IDs, frame sizes
    document index  per document: ID, ID validity flag, token count
    footer          bits per plane, plane count, block size, chunk count, document count, signature

All numbers are little-endian. Frequent tokens have small IDs, so the high planes are mostly zero.
Every block except the last is full, so a token's chunk can be computed from its position.
"""

from __future__ import annotations

import struct
import zlib
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import zstandard

from pressbox.llm.arrays import lengths_to_offsets
from pressbox.llm.tokenizing import ID_TYPE

_SIGNATURE = b"IDPLANE1"
_FOOTER_FORMAT = "<BBIQQ8s"
_FOOTER_BYTES = struct.calcsize(_FOOTER_FORMAT)
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<i8")])


@dataclass(frozen=True)
class Layout:
    """Block layout: bits per plane (1 or 8), number of planes, and token IDs per block."""

    plane_bits: int
    planes: int
    block_ids: int

    @property
    def chunk_entry(self) -> np.dtype:
        sizes_field = ("sizes", "<u4", (self.planes,))
        return np.dtype(
            [("offset", "<i8"), ("n_ids", "<u4"), ("crc32", "<u4"), sizes_field]
        )

    def plane(self, ids: np.ndarray, plane_index: int) -> bytes:
        values = (ids >> (plane_index * self.plane_bits)).astype(np.uint8)
        return (values if self.plane_bits == 8 else np.packbits(values & 1)).tobytes()

    def bits_of(self, plane: bytes, plane_index: int, n_ids: int) -> np.ndarray:
        values = np.frombuffer(plane, np.uint8)
        if self.plane_bits == 1:
            values = np.unpackbits(values, count=n_ids)
        return values.astype(ID_TYPE) << (plane_index * self.plane_bits)


class PlaneWriter:
    """Writes tokenized documents to a stream, buffering less than one block between calls."""

    def __init__(self, stream: pa.NativeFile, layout: Layout) -> None:
        self._stream, self._layout = stream, layout
        self._compressor = zstandard.ZstdCompressor(level=1)
        self._waiting = np.empty(0, ID_TYPE)
        self._chunks: list[tuple] = []
        self._documents = [np.empty(0, _DOCUMENT_DTYPE)]

    def add(self, doc_ids: pa.Array, n_tokens: np.ndarray, ids: np.ndarray) -> None:
        entries = np.empty(len(doc_ids), _DOCUMENT_DTYPE)
        entries["doc_id"] = doc_ids.fill_null(0)
        entries["has_id"] = doc_ids.is_valid()
        entries["n_tokens"] = n_tokens
        self._documents.append(entries)
        self._waiting = np.concatenate([self._waiting, ids])
        while len(self._waiting) >= self._layout.block_ids:
            self._write_chunk()

    def finish(self) -> tuple[int, int]:
        """Write the last chunk, indexes and footer, and return the document and token counts."""
        if len(self._waiting):
            self._write_chunk()
        documents = np.concatenate(self._documents)
        counts = len(self._chunks), len(documents)
        self._stream.write(np.array(self._chunks, self._layout.chunk_entry).tobytes())
        self._stream.write(documents.tobytes())
        self._stream.write(
            struct.pack(_FOOTER_FORMAT, *astuple(self._layout), *counts, _SIGNATURE)
        )
        return len(documents), int(documents["n_tokens"].sum())

    def _write_chunk(self) -> None:
        ids, self._waiting = np.split(self._waiting, [self._layout.block_ids])
        planes = (self._layout.plane(ids, i) for i in range(self._layout.planes))
        frames = [self._compressor.compress(plane) for plane in planes]
        sizes = [len(frame) for frame in frames]
        self._chunks.append((self._stream.tell(), len(ids), zlib.crc32(ids), sizes))
        self._stream.write(b"".join(frames))


class PlaneReader:
    """Reads any range of token IDs from a file, decompressing only the chunks it overlaps."""

    def __init__(self, file: pa.NativeFile) -> None:
        footer_offset = max(0, file.size() - _FOOTER_BYTES)
        footer = file.read_at(_FOOTER_BYTES, footer_offset)
        if len(footer) < _FOOTER_BYTES or not footer.endswith(_SIGNATURE):
            raise ValueError("not a complete token file")
        *layout_fields, n_chunks, n_documents, _ = struct.unpack(_FOOTER_FORMAT, footer)
        self._file = file
        self._layout = Layout(*layout_fields)
        self._decompressor = zstandard.ZstdDecompressor()

        chunk_dtype = self._layout.chunk_entry
        index_size = (
            n_chunks * chunk_dtype.itemsize + n_documents * _DOCUMENT_DTYPE.itemsize
        )
        index_data = file.read_at(index_size, footer_offset - index_size)
        self._chunks = np.frombuffer(index_data, chunk_dtype, n_chunks)
        self.documents = np.frombuffer(
            index_data, _DOCUMENT_DTYPE, offset=self._chunks.nbytes
        )

    def ids(self, start: int, stop: int) -> np.ndarray:
        block_size = self._layout.block_ids
        chunks = self._chunks[start // block_size : -(-stop // block_size)]
        ids = np.concatenate([np.empty(0, ID_TYPE), *map(self._inflate, chunks)])
        return ids[start % block_size :][: stop - start]

    def _inflate(self, chunk: np.void) -> np.ndarray:
        frame_offsets = lengths_to_offsets(chunk["sizes"])
        frames = self._file.read_at(frame_offsets[-1], chunk["offset"])
        ids = np.zeros(chunk["n_ids"], ID_TYPE)
        for i in range(self._layout.planes):
            plane = self._decompressor.decompress(
                frames[frame_offsets[i] : frame_offsets[i + 1]]
            )
            ids |= self._layout.bits_of(plane, i, len(ids))
        if zlib.crc32(ids) != chunk["crc32"]:
            raise ValueError(f"the chunk at byte {chunk['offset']} fails its checksum")
        return ids
