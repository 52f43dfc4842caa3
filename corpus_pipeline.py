"""Build packed training sequences from raw documents: filter, deduplicate, mix and pack.

Each stage takes the Spark session, the previous stage's output and the input table directory.
All stages except the last preserve the schema of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressbox import scratch
from pressbox.llm import jobs
from pressbox.llm.jaccard_join import drop_near_duplicates
from pressbox.llm.line_dedup import drop_duplicate_lines
from pressbox.llm.mixing import apply_mix, plan_mix
from pressbox.llm.quality import drop_low_quality
from pressbox.llm.texts import WORD_PATTERN


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a model trained on `labels`. Keep all if there are no labels."""
    return drop_low_quality(
        docs, jobs.train_quality_model(docs, jobs.table(spark, sf_dir, "labels"))
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in three or more documents and recompute `n_chars`.

    A document is dropped only if removing these lines leaves it with no words.
    """
    nested_df = docs.select(
        "doc_id", "text", F.struct("*").dropFields("text").alias("others")
    )
    deduplicated_df = drop_duplicate_lines(nested_df, **jobs.LINE_DEDUP_CONFIG)
    is_changed = F.col("n_dropped") > 0
    n_chars = F.when(is_changed, F.length("text")).otherwise(F.col("others.n_chars"))
    filtered_df = deduplicated_df.filter(
        ~is_changed | F.col("text").rlike(WORD_PATTERN)
    )
    updated_doc = (
        F.col("others").withField("text", F.col("text")).withField("n_chars", n_chars)
    )
    return filtered_df.select(*(updated_doc[name].alias(name) for name in docs.columns))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster (5-word shingles, Jaccard threshold 0.8)."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the configured source mix, emitting each document zero, one or two times."""
    return apply_mix(docs, plan_mix(docs, **jobs.MIX_CONFIG))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split the documents' token IDs into pieces packed into 4,096-token sequences."""
    return jobs.build_packed_pieces(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("ngram_jaccard_join", deduplicate_documents),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in the shared scratch directory."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output_dir = scratch.new_folder(spark, name)
        with scratch.scope(spark):
            stage(spark, docs, sf_dir).write.parquet(output_dir)
        docs = spark.read.parquet(output_dir)
    return docs
