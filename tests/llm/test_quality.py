import numpy as np
import pytest
from pyspark.sql import functions as F

from pressbox.llm.quality import drop_low_quality, fit_quality_model, with_quality_score
from pressbox.llm.rule_ensemble import evaluate_rule, fit_rules, fit_lasso_logistic
from pressbox.llm.text_statistics import compute_text_statistics
from tests.llm import corpus

LABELS_SCHEMA = "doc_id long, quality int"


def make_low_quality_text(seed):
    """Generate deliberately low-quality text in one of four patterns, selected by the seed."""
    words = corpus.words(40 + seed % 200, seed)
    return [
        "!! ".join(words).upper(),
        " | ".join(words),
        "$$$ ".join(words),
        " ".join(word for word in words[:6] for _ in range(25)),
    ][seed // 5 % 4]


@pytest.fixture(scope="module")
def trained(spark):
    rows = [
        (
            n,
            (
                corpus.generate_prose(20 + n % 300, n)
                if n % 5
                else make_low_quality_text(n)
            ),
        )
        for n in range(100, 900)
    ]
    labels = [(n, int(n % 5 > 0)) for n in range(100, 600)]
    labels += [*labels[:9], (None, 1), (101, None), (102, 7), (99_999, 0)]
    docs = corpus.make_dataframe(spark, rows + corpus.edge_case_documents())
    return docs, fit_quality_model(
        docs, spark.createDataFrame(labels, LABELS_SCHEMA), max_training_rows=400
    )


def test_classifies_unseen_documents_and_scores_edge_cases(trained):
    docs, model = trained
    scored_rows = with_quality_score(docs, model).collect()
    scores_by_id = {row.doc_id: row.score for row in scored_rows}
    assert len(scored_rows) == docs.count() and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert (
        np.mean([(scores_by_id[n] >= 0.5) == (n % 5 > 0) for n in range(600, 900)])
        >= 0.98
    )
    assert scores_by_id[-5] == scores_by_id[1]
    assert scores_by_id[3] >= 0.5


def test_filter_computes_statistics_once_without_shuffle(trained):
    docs, model = trained
    filtered_df = drop_low_quality(docs, model)
    plan = corpus.get_executed_plan(filtered_df)
    assert filtered_df.columns == docs.columns
    assert "Exchange" not in plan and plan.count("compute(") == 1


def test_text_statistics_match_expected_values(spark):
    text = F.lit("A b a b a | 12\nfour four.!")
    actual = spark.range(1).select(compute_text_statistics(text)).first()[0].asDict()
    assert actual == pytest.approx(
        {
            "log_words": np.log(10),
            "mean_word_length": 2,
            "short_word_share": 7 / 9,
            "letterless_word_share": 2 / 9,
            "word_variety": 6 / 9,
            "top_word_share": 2 / 9,
            "echo_word_share": 0,
            "repeated_triple_share": 1 / 9,
            "log_words_per_line": np.log(5.5),
            "log_words_per_sentence": np.log(5.5),
            "letter_share": 13 / 18,
            "upper_case_share": 1 / 13,
            "digit_share": 2 / 18,
            "exclamation_share": 1 / 18,
            "symbol_share": 1 / 18,
        }
    )


def test_compiled_rules_recover_conjunction_despite_label_noise(spark):
    rng = np.random.default_rng(1)
    x_train, x_test = ({name: rng.random(3000) for name in "abcd"} for _ in range(2))
    y_train, y_test = (
        (features["a"] > 0.4) & (features["b"] <= 0.7) for features in (x_train, x_test)
    )
    model = fit_rules(
        x_train, (y_train ^ (rng.random(3000) < 0.05)).astype(float), penalty=3e-3
    )
    assert len(model.weights) < 40

    test_df = spark.createDataFrame(
        np.stack(list(x_test.values()), axis=1).tolist(), list(x_test)
    )
    probabilities = np.array(
        test_df.select(model.probability(F.struct(*x_test))).collect()
    ).ravel()
    logits = model.intercept + sum(
        w * evaluate_rule(rule, x_test) for rule, w in model.weights.items()
    )
    assert probabilities == pytest.approx(1 / (1 + np.exp(-logits)))
    assert ((probabilities >= 0.5) == y_test).mean() > 0.98


def test_lasso_satisfies_kkt_conditions():
    rng = np.random.default_rng(2)
    features = rng.random((2000, 30)) < 0.4
    labels = (
        rng.random(2000) < 1 / (1 + np.exp(1 - features[:, :3] @ [3, -2, 1]))
    ).astype(float)
    intercept, weights = fit_lasso_logistic(
        [np.flatnonzero(c) for c in features.T], labels, 0.01
    )
    gradient = (
        features.T @ (labels - 1 / (1 + np.exp(-intercept - features @ weights))) / 2000
    )
    assert 3 <= np.count_nonzero(weights) <= 6
    assert gradient[weights != 0] == pytest.approx(
        0.01 * np.sign(weights[weights != 0]), abs=2e-4
    )
    assert np.abs(gradient[weights == 0]).max() <= 0.0102


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(1, 1)], 2 / 3)])
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, score):
    docs = corpus.make_dataframe(spark, [(1, "some text"), (2, None)])
    model = fit_quality_model(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert [
        row.score for row in with_quality_score(docs, model).collect()
    ] == pytest.approx([score] * 2)


def test_empty_input_returns_no_rows(spark):
    docs = corpus.make_dataframe(spark, [])
    model = fit_quality_model(
        docs, spark.createDataFrame([(1, 1), (2, 0)], LABELS_SCHEMA)
    )
    assert with_quality_score(docs, model).collect() == []
