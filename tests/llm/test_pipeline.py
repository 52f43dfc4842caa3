from collections import Counter

import corpus_pipeline
from pressbox import scratch
from tests.llm import corpus
from tests.llm.test_quality import LABELS_SCHEMA, make_low_quality_text

SCHEMA = corpus.DOCUMENT_SCHEMA + ", lang string, source string, n_chars long"
BOILERPLATE_NOTICE = "A made-up notice that many documents carry"


def test_every_stage_takes_effect_and_keeps_clean_documents(spark, tmp_path):
    clean = {n: corpus.generate_prose(80 + n, n) for n in range(100, 300) if n % 5}
    with_boilerplate = {n: f"{clean[n]}\n{BOILERPLATE_NOTICE}" for n in (101, 102, 103)}
    near_dups = {400: clean[104] + " appended", 401: clean[106]}
    exact_dups = dict.fromkeys(
        (500, 501, 502), " ".join(corpus.generate_prose(90, "copied").split())
    )
    texts = (
        clean
        | with_boilerplate
        | near_dups
        | exact_dups
        | {n: make_low_quality_text(n) for n in range(100, 300, 5)}
    )
    rows = [(n, text, "xx", f"source{n % 3}", len(text)) for n, text in texts.items()]
    rows += [(*row, None, None, None) for row in corpus.edge_case_documents()]
    labels = spark.createDataFrame(
        [(n, int(n in clean)) for n in range(100, 300)], LABELS_SCHEMA
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")

    docs = input_df = corpus.make_dataframe(spark, rows, SCHEMA).selectExpr(
        "*", "'extra' AS n_dropped"
    )
    results = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = scratch.materialize(stage(spark, docs, str(tmp_path)), name)
        results.append([row for row in docs.collect() if row.doc_id in texts])
    filtered, line_deduped, doc_deduped, mixed, segments = results

    assert {row.doc_id for row in filtered} == {*clean, *near_dups, *exact_dups}
    expected = clean | near_dups | {103: with_boilerplate[103], 502: exact_dups[502]}
    assert {row.doc_id: row.text for row in line_deduped} == expected
    assert all(
        row.n_chars == len(row.text) and row.n_dropped == "extra"
        for row in line_deduped
    )
    assert {row.doc_id for row in doc_deduped} == {*clean, 502}
    assert set(mixed) <= set(doc_deduped) and max(Counter(mixed).values()) == 2
    packed_doc_counts = Counter(
        segment.doc_id for segment in segments if segment.start == 0
    )
    assert packed_doc_counts == Counter(row.doc_id for row in mixed)


def test_empty_corpus_returns_no_segments(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], LABELS_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).collect() == []
