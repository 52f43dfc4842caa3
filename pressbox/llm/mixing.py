"""Mix data sources to target weights using only DataFrame functions.

Each source first contributes as many full epochs as fit in its target. The remainder is a weighted
sample without replacement (Efraimidis and Spirakis, "Weighted Random Sampling with a Reservoir",
2006): each document gets an exponentially distributed key divided by its quality, and documents
are selected in key order until the word budget is filled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressbox import scratch
from pressbox.functions.columns import null_to_zero
from pressbox.llm.ordering import with_prefix_sums
from pressbox.llm.texts import WORD_PATTERN, text_or_empty

_MIN_QUALITY = 1e-9


def plan_mix(
    docs: DataFrame,
    weights: Sequence[float],
    volume: float,
    max_epochs: int,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute each row's `copies` in the mix and its word contribution, `taken = copies * size`.

    `weights` are assigned cyclically to the sources in code point order, nulls last. The total
    budget is `volume` times the corpus word count. Each `target` is capped at `max_epochs` times
    its `source_size`, and the excess is redistributed to the other sources by weight. Documents are
    never split, so a source can miss its target by up to half a document. Sampling keys are derived
    from a hash of the row and the seed, so results are deterministic.

    `quality` is a document's sampling weight in the final, partial epoch. It defaults to lexical
    diversity; null, NaN and non-positive values are sampled last. Null and empty texts have size 0,
    and a source with no words contributes nothing. Duplicate rows are counted separately. Other
    columns are ignored, and empty input returns no rows.
    """
    if not weights or min(weights) <= 0 or volume < 0 or max_epochs < 1:
        raise ValueError(
            "weights and max_epochs must be positive, and volume not negative"
        )
    keyed_df = scratch.materialize(_with_sampling_keys(docs, quality, seed), "mix-keys")
    targets_df = _compute_source_targets(
        keyed_df, weights, volume, max_epochs
    ).withColumnRenamed("source", "named")
    order_by = [
        F.asc_nulls_last("source"),
        F.col("key"),
        F.col("doc_id"),
        F.col("version"),
    ]
    ranked_df = with_prefix_sums(keyed_df, order_by, {"words_before": F.col("size")})

    full_epochs = null_to_zero(F.floor(F.try_divide("target", "source_size")))
    remaining_budget = F.col("target") - full_epochs * F.col("source_size")
    doc_midpoint = F.col("words_before") - F.col("source_start") + F.col("size") / 2
    copies = full_epochs + (doc_midpoint < remaining_budget).cast("long")
    return ranked_df.join(
        targets_df, F.col("source").eqNullSafe(F.col("named"))
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (copies * F.col("size")).alias("taken"),
        copies.alias("copies"),
        "source",
        "version",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each row of `docs`, unchanged, as many times as the plan specifies.

    Rows with the same id, source and text are treated as one document and their copy counts are
    summed. The remaining columns come from an arbitrary one of those rows.
    """
    copy_counts_df = plan.groupBy(F.struct("doc_id", "version").alias("identity")).agg(
        F.sum("copies").alias("copies"), F.count("*").alias("rows")
    )
    copy_counts_df = scratch.materialize(
        copy_counts_df.filter("copies > 0"), "mix-copies"
    )
    join_key = F.struct("doc_id", _version_hash().alias("version"))
    keyed_df = docs.select(join_key.alias("identity"), F.struct("*").alias("row"))
    if not copy_counts_df.filter("rows > 1").isEmpty():
        keyed_df = keyed_df.dropDuplicates(["identity"])
    exploded_df = keyed_df.join(copy_counts_df, "identity").select(
        "row", F.explode(F.sequence(F.lit(1), "copies"))
    )
    return exploded_df.select("row.*")


def _version_hash() -> Column:
    """Hash the text and source to distinguish rows that share an id."""
    return F.xxhash64(text_or_empty(), "source", F.isnull("source"))


def _with_sampling_keys(
    docs: DataFrame, quality: Column | None, seed: int
) -> DataFrame:
    words = F.regexp_extract_all(text_or_empty(), F.lit(WORD_PATTERN), 0)
    quality_cols = [] if quality is None else [quality.cast("double").alias("quality")]
    version = _version_hash().alias("version")
    tokenized_df = docs.select(
        "doc_id", "source", version, words.alias("words"), *quality_cols
    )
    if quality is None:
        # Unlike the raw type-token ratio, the log ratio barely decreases with text length.
        diversity = F.try_divide(
            F.log1p(F.size(F.array_distinct("words"))), F.log1p(F.size("words"))
        )
        tokenized_df = tokenized_df.withColumn("quality", diversity)

    hash_bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "version"), 12)
    weight = F.greatest(F.nanvl("quality", F.lit(0.0)), F.lit(_MIN_QUALITY))
    key = -F.log((hash_bits + 0.5) / 2.0**52) / weight
    size = F.size("words").cast("long")
    return tokenized_df.select(
        "doc_id", "source", "version", size.alias("size"), key.alias("key")
    )


def _compute_source_targets(
    keyed_df: DataFrame, weights: Sequence[float], volume: float, max_epochs: int
) -> DataFrame:
    """Return each source's word count, the total words in preceding sources, and its target."""
    sizes_df = keyed_df.groupBy("source").agg(F.sum("size").alias("source_size"))
    prefix_sum_cols = {"turn": F.lit(1), "source_start": F.col("source_size")}
    sources_df = with_prefix_sums(
        sizes_df, [F.asc_nulls_last("source")], prefix_sum_cols
    )
    weights_array = F.lit([float(weight) for weight in weights])
    sources_df = sources_df.withColumns(
        {
            "weight": F.get(weights_array, (F.col("turn") % len(weights)).cast("int")),
            "cap": F.col("source_size") * max_epochs,
        }
    )
    sources_df = with_prefix_sums(
        sources_df,
        [F.col("cap") / F.col("weight"), F.col("turn")],
        {"caps_before": F.col("cap"), "weight_before": F.col("weight")},
    )
    sources_df = scratch.materialize(sources_df, "mix-sources")

    # Water-filling: sources reach their caps in this order. For each source, compute the words per
    # unit of weight left for the rest when all preceding sources are capped. Redistribution stops
    # where this value is at its maximum.
    total_words, total_weight = sources_df.agg(
        null_to_zero(F.sum("source_size")), null_to_zero(F.sum("weight"))
    ).first()
    words_per_weight = (volume * total_words - F.col("caps_before")) / (
        total_weight - F.col("weight_before")
    )
    max_words_per_weight = sources_df.agg(
        null_to_zero(F.max(words_per_weight))
    ).first()[0]
    target = F.least(
        F.col("cap").cast("double"), F.col("weight") * max_words_per_weight
    )
    return sources_df.select(
        "source", "source_size", "source_start", target.alias("target")
    )
