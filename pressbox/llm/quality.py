"""Score document quality with a sparse rule ensemble trained on text statistics."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressbox.llm.ordering import sample_by_hash
from pressbox.llm.rule_ensemble import RuleEnsemble, fit_rules
from pressbox.llm.text_statistics import STATISTIC_NAMES, compute_text_statistics

_log = logging.getLogger(__name__)

MAX_TRAINING_ROWS = 20_000


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> RuleEnsemble:
    """Train a model to predict `labels.quality` (1 for good, 0 for bad) from document text alone.

    At most `max_training_rows` labelled documents are sampled by ID hash, which bounds the size of
    the label broadcast and of the statistics collected to the driver. Other label values and labels
    with no matching document are ignored, and rows are deduplicated. With fewer than two classes,
    the score is constant: above 0.5 for all good, below 0.5 for all bad, and 0.5 for no labels.
    """
    valid_labels = labels.select("doc_id", "quality").filter(
        "doc_id IS NOT NULL AND quality IN (0, 1)"
    )
    valid_labels = valid_labels.join(
        docs.select("doc_id"), "doc_id", "left_semi"
    ).distinct()
    sampled_labels = sample_by_hash(
        valid_labels, valid_labels.columns, valid_labels.count(), max_training_rows
    )

    labelled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    train_df = labelled_docs.select(
        "doc_id", "quality", compute_text_statistics(F.col("text")).alias("statistics")
    )
    train_df = train_df.distinct().orderBy(train_df.columns).limit(max_training_rows)
    table = train_df.select(F.col("quality").cast("double"), "statistics.*").toArrow()

    model = fit_rules(
        {name: table[name].to_numpy() for name in STATISTIC_NAMES},
        table["quality"].to_numpy(),
    )
    _log.info("quality rules from %d documents:\n%s", len(table), model)
    return model


def with_quality_score(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Add a `score` column in [0, 1], replacing any existing column of that name.

    Null text is treated as empty, and identical texts get the same score. Requires no shuffle.
    """
    scored_row = F.col("row").withField("score", F.col("score"))
    return _score_documents(docs, model).select(scored_row.alias("row")).select("row.*")


def drop_low_quality(
    docs: DataFrame, model: RuleEnsemble, min_score: float = 0.5
) -> DataFrame:
    """Return the rows of `docs` that score at least `min_score`, with their columns unchanged."""
    return (
        _score_documents(docs, model)
        .filter(F.col("score") >= min_score)
        .select("row.*")
    )


def _score_documents(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    features_df = docs.select(
        F.struct("*").alias("row"),
        compute_text_statistics(F.col("text")).alias("statistics"),
    )
    return features_df.select(
        "row", model.probability(F.col("statistics")).alias("score")
    )
