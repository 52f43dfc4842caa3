"""Extract articles from web pages using wrappers inferred per host.

Pages of a host that have the same token stream share a *shape*. All pages are aggregated by shape
before any shuffle, a template's shapes are aligned into a wrapper (`wrappers`), its article slots
are selected (`main_content`), and those slots are mapped back to text positions in each shape.
Inference uses every page without sampling and never shuffles page text.

Shapes are aligned pairwise along a binary tree defined by the bits of their ids. A template that is
too large for one task is split into *shards*, which are subtrees of that tree. Shard wrappers are
aligned before any slot is selected, so sharding changes neither the wrapper nor the articles.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pressbox import scratch
from pressbox.functions.columns import null_to_zero
from pressbox.llm.main_content import (
    TextStats,
    find_article_slots,
    limit_nesting_depth,
    aggregate_slot_stats,
)
from pressbox.llm.markup import get_headline_path, read_page
from pressbox.llm.texts import rebatch_by_bytes
from pressbox.llm.wrappers import Node, align, to_expression, from_tokens, to_tokens
from pressbox.operators.skew import aggregate_by_group

# A template with more text blocks than this across all its shapes is aligned by multiple tasks.
MAX_WRAPPER_TEXTS = 100_000
MAX_BROADCAST_PLACES = 2_000_000

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:]*)"
_PARSED_SCHEMA = pa.schema(
    {
        "tokens": pa.string(),
        "texts": pa.list_(pa.string()),
        "link_chars": pa.list_(pa.int32()),
    }
)
_TEMPLATE_KEY = ["host", "template"]
_SHAPE_FIELDS = {"host": pa.string(), "template": pa.int64(), "shape": pa.int64()}
_RULE_SCHEMA = pa.schema(
    _SHAPE_FIELDS | {"places": pa.list_(pa.int32()), "wrapper": pa.string()}
)
_TEXT_STATS_TYPE = pa.struct(
    dict.fromkeys(["place", "pages", "chars", "link_chars"], pa.int64())
    | dict.fromkeys(["texts", "longest_texts"], pa.list_(pa.int64()))
    | {"cohorts": pa.list_(pa.list_(pa.int64()))}
)
_MEMBER_TYPE = pa.struct({"shape": pa.int64(), "slots": pa.list_(pa.int32())})
_SHARD_SCHEMA = pa.schema(
    _SHAPE_FIELDS
    | {"tokens": pa.string(), "pages": pa.int64()}
    | {"seen": pa.list_(_TEXT_STATS_TYPE), "members": pa.list_(_MEMBER_TYPE)}
)


def infer_wrappers(
    pages: DataFrame, max_wrapper_texts: int = MAX_WRAPPER_TEXTS
) -> DataFrame:
    """Return the positions (`places`) of the article's text blocks for each `host` and `shape`.

    Wrappers do not support alternation, so shapes with headlines in different elements are treated
    as separate templates, each with its own wrapper. The most frequent shape of each template (or
    of each shard of a large template) also holds the corresponding `wrapper` as a regular expression.
    """

    def extract_headline_paths(token_streams: pa.Array) -> pa.Array:
        paths = (
            get_headline_path(tokens.split()) for tokens in token_streams.to_pylist()
        )
        return pa.array(map(" ".join, paths), pa.string())

    template = F.xxhash64(F.arrow_udf(extract_headline_paths, "string")("tokens"))
    shapes = _aggregate_shapes(_parse_pages(pages)).withColumn("template", template)
    rules = _infer_rules(scratch.materialize(shapes, "page-shapes"), max_wrapper_texts)
    return scratch.materialize(rules.drop("template"), "wrappers")


def extract_articles(
    pages: DataFrame, max_wrapper_texts: int = MAX_WRAPPER_TEXTS
) -> DataFrame:
    """Return each row's `page_id`, `url` and article `text`, one block per line in page order.

    Null or empty HTML and pages without an article produce empty text. Pages without a parsable
    URL are treated as one host. If a host has only one page, extraction relies on its markup and
    links alone. Duplicate rows are preserved and other columns are ignored. Empty input returns
    no rows.
    """
    rules = infer_wrappers(pages, max_wrapper_texts).select("shape", "places")
    rules_size = rules.agg(null_to_zero(F.sum(F.size("places") + 8))).first()[0]
    pages_with_rules = _parse_pages(pages).join(
        F.broadcast(rules) if rules_size <= MAX_BROADCAST_PLACES else rules,
        "shape",
        "left",
    )
    blocks = F.transform("places", lambda position: F.get("texts", position))
    return pages_with_rules.select(
        "page_id", "url", F.concat_ws("\n", blocks).alias("text")
    )


def _parse_pages(pages: DataFrame) -> DataFrame:
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            parsed_pages = map(read_page, batch["text"].to_numpy(zero_copy_only=False))
            rows = [
                vars(page) | {"tokens": " ".join(limit_nesting_depth(page.tokens))}
                for page in parsed_pages
            ]
            parsed = pa.RecordBatch.from_pylist(rows, _PARSED_SCHEMA).append_column(
                "url", batch["url"]
            )
            yield parsed.append_column("page_id", batch["page_id"])

    raw_pages = pages.select(
        F.col("page_id").cast("long"),
        "url",
        F.coalesce("html", F.lit("")).alias("text"),
    )
    schema = "tokens string, texts array<string>, link_chars array<int>, url string, page_id long"
    host = F.lower(F.coalesce(F.regexp_extract("url", _HOST_PATTERN, 1), F.lit("")))
    pages_with_host = raw_pages.mapInArrow(parse, schema).withColumn("host", host)
    return pages_with_host.withColumn("shape", F.xxhash64("host", "tokens"))


def _aggregate_shapes(parsed_pages: DataFrame) -> DataFrame:
    """Aggregate pages to one row per host and shape, with statistics for each text position."""

    def compute_metrics(text: Column, link_chars: Column) -> Column:
        digest = F.xxhash64(text).alias("text")
        return F.struct(
            F.length(text).alias("chars"), digest, link_chars.alias("links")
        )

    with_metrics = parsed_pages.withColumn(
        "measures", F.zip_with("texts", "link_chars", compute_metrics)
    )
    with_metrics = with_metrics.withColumn("longest", F.array_max("measures")["text"])
    texts = with_metrics.select(
        "host",
        "shape",
        "tokens",
        "longest",
        F.posexplode("measures").alias("place", "at"),
    )
    text_stats = F.struct(
        "place",
        F.count("*").alias("pages"),
        F.sum("at.chars").alias("chars"),
        F.sum("at.links").alias("link_chars"),
        F.array(F.min("at.text"), F.max("at.text")).alias("texts"),
        F.array(F.min("longest"), F.max("longest")).alias("longest_texts"),
    )
    # Keep the token stream only on a shape's first position to reduce shuffle size.
    tokens = F.when(F.col("place") == 0, F.col("tokens")).alias("tokens")
    position_stats = texts.groupBy("host", "shape", "place", tokens).agg(
        text_stats.alias("seen")
    )
    return position_stats.groupBy("host", "shape").agg(
        F.max("tokens").alias("tokens"),
        F.max("seen.pages").alias("pages"),
        F.sort_array(F.collect_list("seen")).alias("seen"),
    )


def _infer_rules(shapes: DataFrame, max_texts: int, max_bits: int = 62) -> DataFrame:
    """Infer the extraction rule for each shape.

    Large templates are sharded recursively. Each shard becomes a single shape at the next level,
    which reduces the number of shapes to align.
    """

    def infer_unsharded(df: DataFrame) -> DataFrame:
        return df.groupBy(_TEMPLATE_KEY).applyInArrow(
            _infer_group_rules, from_arrow_schema(_RULE_SCHEMA)
        )

    shard_bits = F.least(
        F.ceil(F.log2(F.sum(F.size("seen")) / max_texts)), F.lit(max_bits)
    )
    sizes = aggregate_by_group(
        shapes, _TEMPLATE_KEY, bits=shard_bits.cast("int"), shapes=F.count("*")
    )
    oversized = sizes.where("bits > 0 AND shapes > 1")
    max_shard_bits = oversized.agg(F.max("bits")).first()[0]
    if not max_shard_bits:
        return infer_unsharded(shapes)

    oversized = scratch.materialize(oversized, "large-templates")
    shard_id = F.expr("pmod(shape, shiftleft(1L, bits))")
    by_shard = (
        shapes.join(oversized, _TEMPLATE_KEY)
        .withColumn("shard", shard_id)
        .groupBy(*_TEMPLATE_KEY, "shard")
    )
    shards = scratch.materialize(
        by_shard.applyInArrow(_build_shard, from_arrow_schema(_SHARD_SCHEMA)), "shards"
    )
    shard_rules = _infer_rules(shards.drop("members"), max_texts, max_shard_bits - 1)
    shard_rules = scratch.materialize(shard_rules.drop("wrapper"), "shard-rules")
    cogrouped = (
        shards.drop("seen")
        .groupBy(*_SHAPE_FIELDS)
        .cogroup(shard_rules.groupBy(*_SHAPE_FIELDS))
    )
    member_rules = cogrouped.applyInArrow(
        _propagate_shard_rule, from_arrow_schema(_RULE_SCHEMA)
    )
    return infer_unsharded(
        shapes.join(oversized, _TEMPLATE_KEY, "left_anti")
    ).unionByName(member_rules)


def _sort_by_frequency(group: pa.Table) -> list[dict]:
    return group.sort_by([("pages", "descending"), ("shape", "ascending")]).to_pylist()


def _count_pages(shapes: list[dict]) -> int:
    return sum(shape["pages"] for shape in shapes)


def _align_shapes(shapes: list[dict], bit: int = 0) -> list[Node]:
    """Align distinct shapes into one wrapper. Their ids must match in all bits below `bit`."""
    if len(shapes) == 1:
        [shape] = shapes
        text_stats = (TextStats(shape["shape"], **stats) for stats in shape["seen"])
        return from_tokens(shape["tokens"].split(), text_stats)
    branches = (
        [shape for shape in shapes if shape["shape"] >> bit & 1 == value]
        for value in (0, 1)
    )
    larger, smaller = sorted(branches, key=_count_pages, reverse=True)
    wrapper = _align_shapes(larger, bit + 1)
    return align(wrapper, _align_shapes(smaller, bit + 1)) if smaller else wrapper


def _infer_group_rules(group: pa.Table) -> pa.Table:
    shapes = _sort_by_frequency(group)
    wrapper = _align_shapes(shapes)

    positions_by_shape = defaultdict(list)
    for slot in find_article_slots(wrapper, _count_pages(shapes)):
        for stats in slot.evidence:
            positions_by_shape[stats.shape].append(stats.place)
    rules = [
        shape | {"places": sorted(positions_by_shape[shape["shape"]])}
        for shape in shapes
    ]
    rules[0]["wrapper"] = to_expression(wrapper)
    return pa.Table.from_pylist(rules, _RULE_SCHEMA)


def _build_shard(group: pa.Table) -> pa.Table:
    """Merge a shard's shapes into one, with `members` mapping their text positions to its slots."""
    shapes = _sort_by_frequency(group)
    wrapper = _align_shapes(shapes)
    shard_id = shapes[0]["shard"]
    slots = [node for root in wrapper for node in root.walk() if node.is_text]

    slots_by_shape = {shape["shape"]: [None] * len(shape["seen"]) for shape in shapes}
    for slot_index, slot in enumerate(slots):
        for stats in slot.evidence:
            slots_by_shape[stats.shape][stats.place] = slot_index
    summary = {
        "shape": shard_id,
        "tokens": " ".join(to_tokens(wrapper)),
        "pages": _count_pages(shapes),
        "seen": [stats._asdict() for stats in aggregate_slot_stats(slots, shard_id)],
        "members": list(slots_by_shape.items()),
    }
    return pa.Table.from_pylist([shapes[0] | summary], _SHARD_SCHEMA)


def _propagate_shard_rule(shards: pa.Table, chosen: pa.Table) -> pa.Table:
    """Derive a rule for each member shape of a single shard from the shard's rule, `chosen`."""
    [shard], article_slots = shards.to_pylist(), set(chosen["places"][0].as_py())
    rules = [
        shard
        | member
        | {
            "places": [
                i for i, slot in enumerate(member["slots"]) if slot in article_slots
            ]
        }
        for member in shard["members"]
    ]
    rules[0]["wrapper"] = to_expression(
        from_tokens(shard["tokens"].split(), repeat(None))
    )
    return pa.Table.from_pylist(rules, _RULE_SCHEMA)
