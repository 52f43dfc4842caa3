"""Small test corpora. All text is synthetic."""

import random

DOCUMENT_SCHEMA = "doc_id long, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "identity",
    "version",
    "key",
    "size",
    "score",
    "copies",
    "cell",
    "component",
)

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pé ri sö tu va wi zo".split()


def words(count, seed):
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_prose(num_words, seed):
    rng = random.Random(seed)
    separators = rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 4, 1], k=num_words)
    return (
        "".join(map("".join, zip(words(num_words, seed), separators, strict=True)))
        .strip()
        .capitalize()
    )


def edge_case_documents():
    """Return null, empty, blank and very long texts, a duplicate row, and duplicate and null IDs."""
    return [
        (None, generate_prose(30, "anonymous")),
        (-5, None),
        (1, ""),
        (2, " \t\n\r "),
        (3, generate_prose(30_000, "long")),
        (4, generate_prose(50, "twice")),
        (4, generate_prose(50, "twice")),
        (4, generate_prose(40, "same id")),
        (1 << 60, "x" * 3000 + " 😀 中文"),
    ]


def make_dataframe(spark, rows, schema=DOCUMENT_SCHEMA):
    """Build a multi-partition DataFrame with extra columns to expose column name collisions."""
    extra_columns = [f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS]
    return spark.createDataFrame(rows, schema).selectExpr("*", *extra_columns)


def sort_by_id(rows):
    return sorted(
        rows, key=lambda row: (row[0] is not None, row[0], (row[1] or "").encode())
    )


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def reference_components(nodes, edges):
    """Map each node to the smallest node in its connected component, using label propagation."""
    labels = {node: node for node in nodes}
    while pending_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in pending_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
