import re
from collections import Counter
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from pressbox.llm.mixing import apply_mix, plan_mix
from pressbox.llm.ordering import with_prefix_sums
from tests.llm import corpus

SCHEMA = corpus.DOCUMENT_SCHEMA + ", source string"
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": False}


def count_words(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def compute_redistributed_targets(sizes, weights, volume, max_epochs):
    names = sorted(sizes, key=lambda name: (name is None, name))
    uncapped_weights = dict(zip(names, cycle(weights)))
    targets = {}
    while uncapped_weights:
        scale = (volume * sum(sizes.values()) - sum(targets.values())) / sum(
            uncapped_weights.values()
        )
        over_cap = [
            name
            for name in uncapped_weights
            if scale * uncapped_weights[name] > max_epochs * sizes[name]
        ]
        if not over_cap:
            break
        for name in over_cap:
            targets[name] = max_epochs * sizes[name]
            del uncapped_weights[name]
    return targets | {name: scale * weight for name, weight in uncapped_weights.items()}


@pytest.fixture(scope="module")
def rows():
    sources = cycle(["hot", "Zed", "hot", "é", None, "hot", "a", "😀", "\uffee"])
    regular_rows = [
        (100 + n, corpus.generate_prose(5 + n % 23, n), next(sources))
        for n in range(500)
    ]
    edge_case_rows = [
        (*row, "odd") for row in corpus.edge_case_documents() if row[0] != 3
    ]
    return [
        *regular_rows,
        *edge_case_rows,
        (7, None, "silent"),
        (8, corpus.generate_prose(3000, 8), "long"),
    ]


@pytest.mark.parametrize("volume", [0.4, 1.5, 3.0])
def test_each_source_is_within_tolerance_of_target(spark, configure, rows, volume):
    configure(NO_COALESCE_CONF)
    plan = plan_mix(
        corpus.make_dataframe(spark, rows, SCHEMA), (3, 1, 2), volume, 2
    ).collect()
    assert Counter((r.doc_id, r.size) for r in plan) == Counter(
        (r[0], count_words(r[1])) for r in rows
    )

    sizes = {
        name: sum(count_words(r[1]) for r in rows if r[2] == name)
        for _, _, name in rows[-30:]
    }
    for name, target in compute_redistributed_targets(
        sizes, (3, 1, 2), volume, 2
    ).items():
        source_rows = [row for row in plan if row.source == name]
        assert all(
            r.source_size == sizes[name] and r.target == pytest.approx(target)
            for r in source_rows
        )
        assert (
            abs(sum(r.taken for r in source_rows) - target)
            <= max(r.size for r in source_rows) / 2
        )
        assert all(r.taken == r.copies * r.size and r.copies <= 2 for r in source_rows)
        assert (
            max(r.copies for r in source_rows) - min(r.copies for r in source_rows) <= 1
        )


def test_plan_is_deterministic_and_mix_replicates_full_rows(spark, rows):
    docs = corpus.make_dataframe(spark, rows, SCHEMA)
    plan = plan_mix(docs, (3, 1, 2), 1.2, 2)
    plan_rows = plan.collect()
    assert Counter(plan_rows) == Counter(
        plan_mix(docs.repartition(7), (3, 1, 2), 1.2, 2).collect()
    )

    mixed_df = apply_mix(docs, plan)
    assert mixed_df.columns == docs.columns
    expected = Counter(row.doc_id for row in plan_rows for _ in range(row.copies))
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected
    assert not re.search("Python|Arrow|Pandas", corpus.get_executed_plan(plan))


def test_partial_epoch_sampling_is_weighted_by_quality(spark):
    docs = spark.range(3000).selectExpr(
        "id AS doc_id", "'word' AS text", "'only' AS source"
    )
    quality = F.expr("CASE doc_id % 3 WHEN 0 THEN 4 WHEN 1 THEN 1 END")
    sampled_rows = plan_mix(docs, (1,), 0.1, 1, quality).where("copies = 1").collect()
    group_counts = Counter(row.doc_id % 3 for row in sampled_rows)
    assert len(sampled_rows) == 300 and group_counts[2] == 0
    assert 2.5 < group_counts[0] / group_counts[1] < 5.5


def test_prefix_sums_accumulate_across_range_partitions(spark, configure):
    configure(NO_COALESCE_CONF)
    prefix_sums_df = with_prefix_sums(
        spark.range(200), [F.desc("id")], {"before": F.col("id")}
    )
    assert dict(prefix_sums_df.collect()) == {
        n: sum(range(n + 1, 200)) for n in range(200)
    }


def test_empty_input_returns_no_rows(spark):
    docs = corpus.make_dataframe(spark, [], SCHEMA)
    assert apply_mix(docs, plan_mix(docs, (1,), 1.0, 1)).collect() == []
