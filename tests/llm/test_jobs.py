import duckdb
import pytest

from pressbox.llm import expected_sql, jobs
from pressbox.llm.__main__ import main


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.deduplicated_lines, expected_sql.DEDUPLICATED_LINES),
        (jobs.similar_documents, expected_sql.SIMILAR_DOCUMENTS),
    ],
    ids=["lines", "documents"],
)
def test_job_matches_reference_sql(spark, sample_dir, job, statement):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(statement)
        actual = job(spark, sample_dir)
        assert actual.columns == expected.columns
        assert sorted(actual.collect()) == sorted(expected.fetchall())


def test_quality_model_meets_per_class_recall_on_held_out_labels(spark, sample_dir):
    scores = jobs.quality_scores(spark, sample_dir).filter("held_out")
    labeled_rows = scores.join(
        jobs.table(spark, sample_dir, "labels"), "doc_id"
    ).collect()
    for label in (0, 1):
        predictions = [row.predicted for row in labeled_rows if row.quality == label]
        assert predictions.count(label) >= 0.95 * len(predictions) > 0


def test_cli_writes_job_output(spark, sample_dir, tmp_path):
    main(["chat_texts", sample_dir, f"{tmp_path}/texts"])
    conversations = (
        jobs.table(spark, sample_dir, "conversations").select("conv_id").distinct()
    )
    assert spark.read.parquet(f"{tmp_path}/texts").count() == conversations.count()
