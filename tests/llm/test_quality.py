from __future__ import annotations

import re

import numpy as np
import pytest

from clicksieve.llm.logistic import fit_calibration, fit_logistic, sigmoid
from clicksieve.llm.quality import (
    CoTrainingSettings,
    drop_low_quality,
    score_quality,
    train_quality_model,
)
from tests.llm.made_up import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_key,
    collect_dicts,
    make_documents,
    generate_text,
    table,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


def page(number: int) -> tuple:
    """Build a synthetic page row. Even IDs are prose; odd IDs are two spam types from one source."""
    text = generate_text(number, 40 + number % 30)
    if number % 4 == 1:
        text = text.replace("e", "#")
    if number % 4 == 3:
        text = re.sub(r" (\S+ ?)", r"\1", text)
    return (
        number,
        text,
        None,
        "spam" if number % 2 else f"site {number % 3}",
        len(text),
    )


@pytest.fixture(scope="module")
def pages(spark):
    return table(
        spark, [*map(page, range(300)), page(0), (None, *page(2)[1:])], DOCUMENTS_SCHEMA
    )


@pytest.fixture(scope="module")
def labels(spark):
    """Return labels covering all symbol-substitution spam but no concatenated-word spam."""
    valid_rows = [(n, 1 - n % 2) for n in range(300) if n % 4 < 2]
    invalid_rows = [(None, 0), (2, None), (6, 7), (10, 0), (10, 1), (999, 0)]
    return table(spark, [*valid_rows, *valid_rows[:5], *invalid_rows], LABELS_SCHEMA)


@pytest.fixture(scope="module")
def model(pages, labels):
    conflicting_df = with_conflicting_columns(pages, "label", "content")
    return train_quality_model(conflicting_df, with_conflicting_columns(labels, "text"))


def test_co_training_generalizes_content_view_to_unlabelled_spam_type(
    pages, labels, model
):
    def get_content_scores(quality_model):
        scored_spam_df = score_quality(pages.filter("doc_id % 4 = 3"), quality_model)
        return [row["content_score"] for row in collect_dicts(scored_spam_df)]

    baseline = train_quality_model(pages, labels, CoTrainingSettings(rounds=0))
    assert all(model.exchanged[0].values()) and not baseline.exchanged
    assert (
        np.median(get_content_scores(model)) < 0.1
        and np.median(get_content_scores(baseline)) > 0.9
    )


def test_scores_all_pages_and_filter_matches_keep_flag(pages, model):
    conflicting_df = with_conflicting_columns(pages, "keep", "quality_score")
    scored = collect_dicts(score_quality(conflicting_df, model))
    assert len(scored) == 302
    assert all(row["keep"] == (row["source"] != "spam") for row in scored)
    expected = [row for row in collect_dicts(conflicting_df) if row["source"] != "spam"]
    assert collect_dicts(drop_low_quality(conflicting_df, model)) == expected


def test_scores_edge_case_and_long_texts(spark, model):
    spam_after_prose = generate_text(1, 200) + f" {page(1)[1]}" * 8000
    rows = collect_by_key(
        score_quality(
            make_documents(spark, [*EDGE_CASE_TEXTS, spam_after_prose]), model
        )
    )
    assert [(rows[n]["quality_score"], rows[n]["keep"]) for n in range(3)] == [
        (0, False)
    ] * 3
    assert all(0 <= row["quality_score"] <= 1 for row in rows.values())
    assert rows[len(EDGE_CASE_TEXTS)]["content_score"] < 0.5


@pytest.mark.parametrize("rated", [[], [(0, 1), (2, 1)]])
def test_keeps_all_pages_without_negative_labels(spark, pages, rated):
    quality_model = train_quality_model(pages, table(spark, rated, LABELS_SCHEMA))
    assert drop_low_quality(pages, quality_model).count() == 302


def test_empty_input_returns_no_rows(spark, labels):
    empty_df = make_documents(spark, [])
    assert (
        collect_dicts(score_quality(empty_df, train_quality_model(empty_df, labels)))
        == []
    )


def test_regression_recovers_weights_and_calibration_corrects_overconfidence():
    rng = np.random.default_rng(0)
    features = rng.normal(3, 2, (20_000, 2))
    log_odds = features @ [1.0, -0.5] - 1
    outcomes = (rng.random(20_000) < sigmoid(log_odds)).astype(float)
    fitted = fit_logistic(features, outcomes)
    assert [*fitted.weights, fitted.bias] == pytest.approx([1, -0.5, -1], abs=0.08)
    calibration = fit_calibration(4 * log_odds[:, None], outcomes)
    assert calibration.weights == pytest.approx([0.25], abs=0.02)
