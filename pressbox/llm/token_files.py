"""Read and write a corpus as token ID files. See `planes` for the file format.

Each `doc_id` range is written to one file. Every task attempt uses a unique file name, and the
`manifest` table committed by Spark lists the valid files. A retried or speculative task therefore
cannot corrupt a file that is visible to readers.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pressbox.filesystem import HadoopPath
from pressbox.llm import tokenizing
from pressbox.llm.arrays import to_binary_array, lengths_to_offsets, runs
from pressbox.llm.ordering import MIN_SHARD_BYTES, shard_by_id
from pressbox.llm.planes import Layout, PlaneReader, PlaneWriter
from pressbox.llm.texts import rebatch_by_bytes
from pressbox.llm.tokenizing import BroadcastEncoder

MANIFEST_SCHEMA = "shard long, file string, n_documents long, n_tokens long"
DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"

_IDS_PER_READ = 1 << 20


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int,
    plane_bits: int = 8,
    block_size: int = 1 << 16,
    min_shard_bytes: int = MIN_SHARD_BYTES,
) -> None:
    """Write each document's token IDs followed by `end_id`, in ascending `doc_id` order.

    `output_dir` must be accessible to executors through Arrow and must not already contain a
    manifest. Null or empty text encodes to just `end_id`. Duplicate rows are preserved. Null IDs
    sort first, and ties on `doc_id` are broken by text. Other columns are ignored. Empty input
    produces an empty corpus.
    """
    if plane_bits not in (1, 8) or block_size < 1:
        raise ValueError("a plane has 1 or 8 bits, and a block at least 1 id")
    encoder = BroadcastEncoder(docs.sparkSession, tokenizer_path)
    output_path = HadoopPath(docs.sparkSession, output_dir)
    output_path.make_folder()
    uri = output_path.uri()

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        id_bits = max(encoder.get().vocabulary_size - 1, end_id, 1).bit_length()
        layout = Layout(plane_bits, -(-id_bits // plane_bits), block_size)
        shard_id = TaskContext.get().partitionId()
        name = f"ids-{shard_id:06d}-{uuid.uuid4().hex}.planes"
        fs, path = FileSystem.from_uri(uri)
        with fs.open_output_stream(f"{path}/{name}") as stream:
            writer = PlaneWriter(stream, layout)
            for batch in rebatch_by_bytes(batches, tokenizing.BATCH_BYTES):
                encoded = encoder.get().encode(batch["text"], end_id)
                writer.add(batch["doc_id"], np.diff(encoded.offsets), encoded.ids)
            n_documents, n_tokens = writer.finish()
        entry = {
            "shard": shard_id,
            "file": name,
            "n_documents": n_documents,
            "n_tokens": n_tokens,
        }
        yield pa.RecordBatch.from_pylist([entry])

    manifest = shard_by_id(docs, min_shard_bytes).mapInArrow(
        write_shard, MANIFEST_SCHEMA
    )
    manifest.write.parquet(f"{output_dir}/manifest")


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read token files into one row per document, with its token offset in the corpus as `start`.

    `ids` holds token IDs as little-endian uint32. A corrupt file fails the job.
    """
    uri = HadoopPath(spark, input_dir).uri()
    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{input_dir}/manifest")

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(uri)
        for batch in batches:
            for shard in batch.to_pylist():
                with fs.open_input_file(f"{path}/{shard['file']}") as file:
                    yield from _documents(PlaneReader(file), shard["start"])

    # The manifest has only one row per file, so an unpartitioned window is safe.
    start = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    shards = manifest.withColumn("start", start)
    repartitioned = shards.repartitionById(
        max(1, manifest.count()), F.col("shard").cast("int")
    )
    return repartitioned.mapInArrow(read_shards, DOCUMENT_SCHEMA)


def _documents(reader: PlaneReader, shard_offset: int) -> Iterator[pa.RecordBatch]:
    offsets = lengths_to_offsets(reader.documents["n_tokens"])
    for rows in runs(offsets[1:] // _IDS_PER_READ):
        entries = reader.documents[rows]
        bounds = offsets[rows.start : rows.stop + 1]
        yield pa.record_batch(
            {
                "doc_id": pa.array(entries["doc_id"].copy(), mask=~entries["has_id"]),
                "start": shard_offset + bounds[:-1],
                "n_tokens": np.diff(bounds),
                "ids": to_binary_array(
                    reader.ids(bounds[0], bounds[-1]), bounds - bounds[0]
                ),
            }
        )
