"""Read a folder of ZIP files as DataFrames of archives, their members and record blocks.

Work is redistributed at each stage: listing folders, reading ZIP central directories and
decompressing individual members. Blocks from large members are also shuffled before parsing, so
even a single very large archive is processed across the whole cluster.

Archives are ordered by arrival. For files named `<YYYYMMDDTHHMMSS.ffffff>_<id>.zip`, the arrival
time and id are parsed from the name. Other ZIP files use their modification time as the arrival
time, and a hash of their path and that time as the id.
"""

from __future__ import annotations

import math
import posixpath
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pressbox import scratch
from pressbox.filesystem import HadoopPath
from pressbox.operators.ranking import with_position
from pressbox.operators.skew import SizeSplit
from pressbox.schemas import TableSpec
from pressbox.sources import layouts, zip_io

# Target uncompressed bytes parsed per task. The task count is capped because sizes come from the
# ZIP central directories, and a corrupt one can report arbitrary values.
BYTES_PER_TASK = 128 << 20
MAX_TASKS = 200_000

# Members above this size are repartitioned across tasks immediately after decompression.
LARGE_MEMBER_BYTES = 8 << 20

_TIMESTAMPED_NAME_PATTERN = (
    r"(?is)\A(?:.*/)?(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d\.\d{6})_(-?\d+)\.zip\z"
)

# Maximum characters in a file name, chosen to fit filesystem limits in any encoding.
_NAME_LENGTH = 60

_FILE_SCHEMA = "path string, uri string, size bigint, millis bigint"
_NAMED_ARCHIVE_SCHEMA = "archive_id bigint, arrived_at timestamp_ntz, uri string"
_LISTED_ARCHIVE_SCHEMA = f"{_NAMED_ARCHIVE_SCHEMA}, size bigint"
_MEMBER_SCHEMA = (
    "member_no int, member_name string, is_recovered boolean, "
    "extent struct<offset: bigint, method: int, crc: bigint, packed_size: bigint, size: bigint>"
)
_LINEAGE_COLUMNS = ("file_seq", "archive_id", "member_no")
_BLOCK_SCHEMA = (
    "file_seq bigint, archive_id bigint, member_no int, header string, first_row bigint, "
    "records array<string>, faults array<string>"
)

# Target size of each Arrow batch returned to Spark, and the estimated row size excluding records.
_BATCH_BYTES = 4 << 20
_ROW_BYTES = 500


class MemberSizes(NamedTuple):
    """Total and maximum uncompressed member size in bytes; null if there are no members."""

    total: float | None
    largest: int | None


def aggregate_member_sizes(condition: Column) -> Column:
    """Aggregate the members matching `condition` into a struct with the `MemberSizes` fields."""
    size = F.when(condition, F.col("extent.size"))
    return F.struct(
        F.sum(size.cast("double")).alias("total"), F.max(size).alias("largest")
    )


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list `.zip` files (case-insensitive), or just `folder` itself if it is a file.

    Unlike Spark's file sources, this includes empty files, because empty deliveries must be
    reported. Like Spark, it skips names starting with `.` or `_`, such as incomplete uploads.
    """
    uri = HadoopPath(spark, folder).uri()
    filesystem, path = zip_io.resolve(uri)
    is_file = filesystem.get_file_info(path).is_file
    if is_file:
        uri = posixpath.dirname(uri)
        names = [posixpath.basename(path)]
    else:
        names = [
            child.base_name for child in filesystem.get_file_info(fs.FileSelector(path))
        ]
    children = spark.createDataFrame(pa.table({"name": pa.array(names, pa.string())}))
    return _with_archive_metadata(
        _flat_map_rows(children, partial(_find_archives, uri, is_file), _FILE_SCHEMA)
    )


def resolve_streamed_archives(batch_df: DataFrame, folder: str) -> DataFrame:
    """Return `list_archives` rows for a `watch_archives` micro-batch without listing folders."""
    location = HadoopPath(batch_df.sparkSession, folder)
    start = F.length(F.lit(location.qualified().rstrip("/"))) + 2
    # Coalesce because Spark plans a task for every few files, even though no content is read.
    names = batch_df.select(F.substr("path", start).alias("name")).coalesce(
        _default_parallelism(batch_df)
    )
    return _with_archive_metadata(
        _flat_map_rows(
            names, partial(_find_archives, location.uri(), False), _FILE_SCHEMA
        )
    )


def resolve_named_archives(archives: DataFrame) -> DataFrame:
    """Build `list_archives` rows from `archive_id`, `arrived_at` and `uri`, for any file name."""
    return _flat_map_rows(
        archives.select("archive_id", "arrived_at", "uri"),
        _with_size,
        _LISTED_ARCHIVE_SCHEMA,
    )


def watch_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the `path` of each ZIP file as it arrives, without reading its content."""
    files = spark.readStream.load(
        folder,
        format="binaryFile",
        schema="path string, modificationTime timestamp, length bigint, content binary",
        recursiveFileLookup=True,
        pathGlobFilter="*.[zZ][iI][pP]",
        # A file that is moved in keeps its old modification time, and must still count as new.
        maxFileAge="36500d",
    )
    return files.select("path")


def list_members(archives: DataFrame, *, recover: bool = False) -> DataFrame:
    """Expand each archive to one row per member, adding `feed` and an arrival-ordered `file_seq`.

    An archive with no readable central directory, such as a truncated upload, yields a row with
    `member_no` 0. With `recover`, any recoverable members follow, flagged `is_recovered`.
    """
    return scratch.materialize(_expand_members(archives, recover), "members")


def list_members_with_sizes(
    archives: DataFrame, conditions: Sequence[Column]
) -> tuple[DataFrame, list[MemberSizes]]:
    """Return the `list_members` rows and the member sizes for each condition in a single pass."""
    sizes = [
        aggregate_member_sizes(condition).alias(f"kind_{i}")
        for i, condition in enumerate(conditions)
    ]
    members = _expand_members(archives, recover=False).observe(
        observation := Observation(), *sizes
    )
    members = scratch.materialize(members, "members")
    return members, [
        MemberSizes(*observation.get[f"kind_{i}"]) for i in range(len(conditions))
    ]


def _expand_members(archives: DataFrame, recover: bool) -> DataFrame:
    sort_key = ("arrived_at", "archive_id")
    sorted_df = archives.repartitionByRange(
        _default_parallelism(archives), *sort_key
    ).sortWithinPartitions(*sort_key)
    ddl = f"{TableSpec.like('archives', archives).ddl}, {_MEMBER_SCHEMA}"
    return _flat_map_rows(
        sorted_df, partial(_iter_archive_members, recover), ddl
    ).withColumns(
        {
            "feed": layouts.feed_from_file_name(F.col("member_name")),
            "file_seq": F.monotonically_increasing_id(),
        }
    )


def is_unreadable() -> Column:
    """Match `list_members` rows that represent an archive with no readable central directory."""
    return F.col("member_no") == 0


def describe_members(members: DataFrame) -> DataFrame:
    """Return members with their uncompressed size, ranking feed files from 1 in arrival order."""
    is_feed_file = F.col("feed").isNotNull()
    size = F.col("extent.size").alias("size_bytes")
    metadata_df = members.select(*_LINEAGE_COLUMNS, "member_name", size, "feed")
    ranked_df = with_position(metadata_df.where(is_feed_file).orderBy("file_seq"))
    return (
        metadata_df.where(~is_feed_file)
        .unionByName(
            ranked_df.withColumnRenamed("position", "file_rank"),
            allowMissingColumns=True,
        )
        .drop("file_seq")
    )


def read_blocks(members: DataFrame) -> DataFrame:
    """Decompress members into blocks of unparsed CSV `records`, numbered from `first_row`.

    Row 0 is the `header`, repeated in every block. `faults` is empty or aligned with `records`.
    """
    small_blocks, large_blocks = read_blocks_by_size(members)
    return small_blocks if large_blocks is None else small_blocks.union(large_blocks)


def read_blocks_by_size(
    members: DataFrame, sizes: MemberSizes | None = None, *, lenient: bool = False
) -> SizeSplit:
    """Read small and large members separately, repartitioning the blocks of the large ones.

    `lenient` is for recovery: a stray quote affects only its line, and unknown columns are ignored.
    """
    size = F.col("extent.size")
    total_bytes, max_bytes = (
        sizes or members.agg(aggregate_member_sizes(F.lit(True))).first()[0]
    )
    num_tasks = max(
        _default_parallelism(members),
        min(math.ceil((total_bytes or 0) / BYTES_PER_TASK), MAX_TASKS),
    )

    def decompress(df: DataFrame) -> DataFrame:
        repartitioned_df = df.select(*_LINEAGE_COLUMNS, "uri", "extent").repartition(
            num_tasks, "file_seq"
        )
        blocks = _flat_map_rows(
            repartitioned_df, partial(_read_member, lenient), _BLOCK_SCHEMA
        )
        return blocks.withColumn("is_lenient", F.lit(lenient))

    if (max_bytes or 0) <= LARGE_MEMBER_BYTES:
        return SizeSplit(decompress(members), None)
    is_large = size > LARGE_MEMBER_BYTES
    large_blocks = decompress(members.where(is_large)).repartition(
        num_tasks, "file_seq", "first_row"
    )
    return SizeSplit(decompress(members.where(~is_large)), large_blocks)


def write_archives(feed_archives: DataFrame, folder: str) -> None:
    """Export archives from a table as ZIP files, with one subfolder per month."""
    location = HadoopPath(feed_archives.sparkSession, folder)
    location.make_folder()
    deliveries = feed_archives.select("archive_id", "arrived_at", "zip_bytes")
    written_df = _flat_map_rows(
        deliveries, partial(_write_archive, location.uri()), "archive_id bigint"
    )
    written_df.write.format("noop").mode("append").save()


def write_named_archives(feed_archives: DataFrame, folder: str) -> DataFrame:
    """Write each archive to its own subfolder under its sanitized file name.

    Returns the `archive_id`, `arrived_at` and `uri` of each file written.
    """
    uri = HadoopPath(feed_archives.sparkSession, folder).uri()
    written_df = _flat_map_rows(
        feed_archives, partial(_write_named_archive, uri), _NAMED_ARCHIVE_SCHEMA
    )
    return scratch.materialize(written_df, "delivered")


def _with_archive_metadata(files: DataFrame) -> DataFrame:
    parsed_id = _parse_timestamped_name("$7").try_cast("bigint")
    archive_id = F.coalesce(parsed_id, F.xxhash64("path", "millis")).alias("archive_id")
    return files.select(archive_id, _arrived_at(F.col("millis")), "uri", "size")


def _parse_timestamped_name(replacement: str) -> Column:
    path = F.col("path")
    return F.when(
        path.rlike(_TIMESTAMPED_NAME_PATTERN),
        F.regexp_replace(path, _TIMESTAMPED_NAME_PATTERN, replacement),
    )


def _arrived_at(modified_millis: Column) -> Column:
    parsed_timestamp = _parse_timestamped_name("$1-$2-$3 $4:$5:$6").try_cast(
        "timestamp_ntz"
    )
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01'")
    millisecond = F.expr("INTERVAL 1 MILLISECOND")
    return F.coalesce(parsed_timestamp, epoch + modified_millis * millisecond).alias(
        "arrived_at"
    )


def _default_parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism


def _flat_map_rows(
    df: DataFrame, expand_row: Callable[[dict], Iterable[dict]], ddl: str
) -> DataFrame:
    """Map each row of a small DataFrame, such as a file listing, to zero or more output rows."""
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    def expand_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for batch in batches:
            for row in batch.to_pylist():
                for result in expand_row(row):
                    buffer.append(result)
                    buffer_bytes += _ROW_BYTES + sum(
                        map(len, result.get("records", ()))
                    )
                    if buffer_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                        buffer, buffer_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(expand_batches, schema)


def _find_archives(folder_uri: str, is_named: bool, child: dict) -> Iterator[dict]:
    filesystem, folder = zip_io.resolve(folder_uri)
    file_infos = [filesystem.get_file_info(posixpath.join(folder, child["name"]))]
    if file_infos[0].type == fs.FileType.Directory:
        file_infos = filesystem.get_file_info(
            fs.FileSelector(file_infos[0].path, recursive=True)
        )
    for file in file_infos:
        relative_path = posixpath.relpath(file.path, folder)
        is_hidden = any(
            part.startswith((".", "_")) for part in relative_path.split("/")
        )
        if file.is_file and (
            is_named or relative_path.lower().endswith(".zip") and not is_hidden
        ):
            uri = f"{folder_uri.rstrip('/')}/{quote(relative_path)}"
            millis = file.mtime_ns // 1_000_000
            yield {
                "path": relative_path,
                "uri": uri,
                "size": file.size,
                "millis": millis,
            }


def _with_size(archive: dict) -> Iterator[dict]:
    filesystem, path = zip_io.resolve(archive["uri"])
    with filesystem.open_input_file(path) as file:
        yield {**archive, "size": file.size()}


def _iter_archive_members(recover: bool, archive: dict) -> Iterator[dict]:
    with zip_io.open_archive(archive["uri"]) as file:
        entries = zip_io.read_directory(file)
        is_directory_missing = entries is None
        if is_directory_missing:
            yield {**archive, "member_no": 0, "is_recovered": False}
            entries = zip_io.scan_local_headers(file) if recover else []
    for member_no, (name, extent) in enumerate(entries, start=1):
        yield {
            **archive,
            "member_no": member_no,
            "member_name": name,
            "is_recovered": is_directory_missing,
            "extent": extent._asdict(),
        }


def _read_member(lenient: bool, member: dict) -> Iterator[dict]:
    block = {name: member[name] for name in _LINEAGE_COLUMNS} | {"first_row": 0}
    extent = zip_io.Extent(**member["extent"])
    with zip_io.open_archive(member["uri"]) as file:
        for records, errors in zip_io.read_records(file, extent, lenient):
            block.setdefault("header", records[0])
            yield {**block, "records": records, "faults": errors}
            block["first_row"] += len(records)


def _write_archive(folder_uri: str, delivery: dict) -> Iterator[dict]:
    arrived_at = delivery["arrived_at"]
    archive_id = delivery["archive_id"]
    relative_path = f"{arrived_at:%Y-%m}/{arrived_at:%Y%m%dT%H%M%S.%f}_{archive_id}.zip"
    _write_atomically(folder_uri, relative_path, delivery["zip_bytes"])
    yield {"archive_id": archive_id}


def _write_named_archive(folder_uri: str, delivery: dict) -> Iterator[dict]:
    # Sanitize the sender's file name to prevent path traversal out of the archive's subfolder.
    name = (
        re.sub(r"[^\w .-]", "_", delivery["file_name"])[-_NAME_LENGTH:].rstrip(".")
        or "_"
    )
    relative_path = f"{delivery['archive_id']}/{name}"
    _write_atomically(folder_uri, relative_path, delivery["zip_bytes"])
    uri = f"{folder_uri.rstrip('/')}/{quote(relative_path)}"
    yield {
        "archive_id": delivery["archive_id"],
        "arrived_at": delivery["arrived_at"],
        "uri": uri,
    }


def _write_atomically(folder_uri: str, relative_path: str, content: bytes) -> None:
    filesystem, folder = zip_io.resolve(folder_uri)
    path = posixpath.join(folder, relative_path)
    filesystem.create_dir(posixpath.dirname(path))
    # Streaming readers must never see a partial file, even if the task fails and is retried.
    temp_path = f"{posixpath.dirname(path)}/.{uuid.uuid4().hex}.part"
    with filesystem.open_output_stream(temp_path) as file:
        file.write(content)
    filesystem.move(temp_path, path)
