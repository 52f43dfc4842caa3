"""Jobs that run the operators with production parameters, given a session and a folder of tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pressbox import scratch
from pressbox.llm.chat import format_conversations
from pressbox.llm.embedding_dedup import cluster_near_duplicates
from pressbox.llm.html_extraction import extract_articles
from pressbox.llm.jaccard_join import cluster_similar_documents
from pressbox.llm.line_dedup import drop_duplicate_lines
from pressbox.llm.mixing import plan_mix
from pressbox.llm.neighbours import nearest_neighbours
from pressbox.llm.packing import pack_documents
from pressbox.llm.quality import fit_quality_model, with_quality_score
from pressbox.llm.rule_ensemble import RuleEnsemble
from pressbox.llm.texts import select_id_and_text, text_or_empty
from pressbox.llm.token_files import read_token_files, write_token_files
from pressbox.llm.tokenizing import resolve_tokenizer_path

LINE_DEDUP_CONFIG = {"min_chars": 20, "min_docs": 3, "keeper": "largest_id"}
MIX_CONFIG = {"weights": (3, 1, 2), "volume": 1.5, "max_epochs": 2}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the third of the documents held out for model evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def train_quality_model(docs: DataFrame, labels: DataFrame) -> RuleEnsemble:
    return fit_quality_model(docs, labels.filter(~is_held_out()))


def build_packed_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences of 4,096 word tokens, adding a token id checksum per piece."""
    pieces = pack_documents(docs, resolve_tokenizer_path("word_bpe_49k.json"), end_id=2)
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece in the training sequences."""
    return build_packed_pieces(table(spark, folder, "documents")).drop("ids")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the approximate top 20 neighbours by inner product for every 20th embedding."""
    return nearest_neighbours(
        table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20
    )


def embedding_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's links and cluster at a cosine similarity threshold of 0.95."""
    return cluster_near_duplicates(table(spark, folder, "embeddings"), threshold=0.95)


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    articles = extract_articles(table(spark, folder, "pages"))
    return articles.withColumn("n_chars", F.length("text").cast("long"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a rule ensemble trained without the held-out labels."""
    docs = select_id_and_text(table(spark, folder, "documents"))
    scored = with_quality_score(
        docs, train_quality_model(docs, table(spark, folder, "labels"))
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate lines and return each document's line counts and a digest of the remaining text."""
    cleaned = drop_duplicate_lines(
        select_id_and_text(table(spark, folder, "documents")), **LINE_DEDUP_CONFIG
    )
    digest = F.sha2(text_or_empty(), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Format each conversation as training text with its loss mask spans."""
    return format_conversations(table(spark, folder, "conversations"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the source mix."""
    return plan_mix(table(spark, folder, "documents"), **MIX_CONFIG).drop("version")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents by three-word shingles at a Jaccard similarity threshold of 0.9."""
    return cluster_similar_documents(
        table(spark, folder, "documents"), width=3, threshold=0.9
    )


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as byte-level token files, then read them back and summarize each document."""
    output_dir = scratch.new_folder(spark, "token-files")
    docs = table(spark, folder, "documents")
    write_token_files(
        docs, output_dir, resolve_tokenizer_path("byte_bpe_50k.json"), end_id=0
    )
    reloaded = read_token_files(spark, output_dir)
    return reloaded.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


JOBS = (
    page_articles,
    quality_scores,
    deduplicated_lines,
    similar_documents,
    embedding_neighbours,
    embedding_near_copies,
    chat_texts,
    source_mix,
    packed_pieces,
    token_file_round_trip,
)
