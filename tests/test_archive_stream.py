"""Streaming archive ingestion must not create one Spark task per input file."""

from pressbox.sources import archives
from pressbox.streaming import deliveries


def land_archives(folder, count):
    # Placeholder content: the files are only listed, so they need not be valid ZIP archives.
    (folder / "month").mkdir(parents=True)
    for index in range(count):
        (folder / "month" / f"{index}.zip").write_bytes(b"x")
    return str(folder)


def test_partition_count_does_not_exceed_default_parallelism(spark, tmp_path):
    folder = land_archives(tmp_path, 300)
    paths_df = spark.read.load(folder, "binaryFile", recursiveFileLookup=True).select(
        "path"
    )
    archives_df = archives.resolve_streamed_archives(paths_df, folder)
    assert archives_df.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
    assert archives_df.count() == 300
