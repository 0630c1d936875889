"""Tests for co-training on synthetic high-quality and low-quality documents."""

import numpy as np
import pytest

from gaugeworks.llm.quality import Logistic, score_quality
from gaugeworks.llm.queries import quality_scores
from gaugeworks.session import create_report_df
from gaugeworks.sources.tables import read_table
from tests.llm.corpus import documents, generate_text, add_conflicting_columns
from tests.support import assert_rows, collect_rows, fetch_sql_rows


def labels(spark, rows):
    return add_conflicting_columns(
        create_report_df(spark, rows, "doc_id long, quality int")
    )


def generate_article(seed: int) -> str:
    return "\n".join(f"{generate_text(30, 10 * seed + line)}." for line in range(4))


def generate_word_list(seed: int, suffix: str) -> str:
    return "\n".join(word + suffix for word in generate_text(120, seed).split())


def test_co_training_lets_content_model_detect_unlabelled_low_quality_pattern(spark):
    texts = {doc_id: generate_article(doc_id) for doc_id in range(200)}
    texts |= {doc_id: generate_word_list(doc_id, "###") for doc_id in range(200, 240)}
    texts |= {
        doc_id: generate_word_list(doc_id, "").upper()[:40]
        + generate_word_list(doc_id, "")
        + "." * 4
        for doc_id in range(240, 300)
    }
    labels_df = labels(
        spark, [(doc_id, int(doc_id < 200)) for doc_id in range(160, 240)]
    )

    def compute_content_scores(exchanges: int) -> np.ndarray:
        scored_df = score_quality(
            documents(spark, texts), labels_df, exchanges=exchanges, per_exchange=40
        )
        return np.array(
            [row.content_score for row in scored_df.orderBy("doc_id").collect()]
        )

    baseline_scores = compute_content_scores(0)
    co_trained_scores = compute_content_scores(3)
    assert baseline_scores[240:].min() > 0.5 > co_trained_scores[240:].max()
    assert co_trained_scores[:200].min() > 0.5


def test_edge_case_rows_are_scored_independently_of_partitioning(spark):
    rows = [
        (
            doc_id,
            (
                generate_article(doc_id)
                if doc_id % 2
                else generate_word_list(doc_id, "$$")
            ),
        )
        for doc_id in range(60)
    ]
    rows += [
        (60, None, None),
        (61, ""),
        (62, generate_word_list(0, "$$") * 2000),
        (63, generate_article(1)),
        rows[1],
        (None, "no id"),
    ]
    labels_df = labels(
        spark,
        [(doc_id, doc_id % 2) for doc_id in range(40)]
        + [(None, 1), (41, None), (999, 0), (0, 0)],
    )
    scored_rows = collect_rows(
        score_quality(documents(spark, rows), labels_df, exchanges=1, per_exchange=6)
    )
    kept_by_id = {row[0]: row[-1] for row in scored_rows}
    assert len(scored_rows) == len(kept_by_id) == 64 and all(
        0 <= score <= 1 for row in scored_rows for score in row[1:4]
    )
    assert all(
        kept_by_id[doc_id] == bool(doc_id % 2) for doc_id in [*range(60), 62, 63]
    )
    assert_rows(
        score_quality(
            documents(spark, rows, partitions=7), labels_df, exchanges=1, per_exchange=6
        ),
        scored_rows,
    )


@pytest.mark.parametrize(
    "known, kept", [([], True), ([(1, 1)], True), ([(1, 0), (2, 0)], False)]
)
def test_handles_empty_or_single_class_labels(spark, known, kept):
    scored_df = score_quality(
        documents(spark, {1: generate_article(1), 2: None}),
        labels(spark, known),
        exchanges=1,
    )
    assert_rows(scored_df.select("doc_id", "kept"), [(1, kept), (2, kept)])


def test_handles_empty_input(spark):
    assert_rows(score_quality(documents(spark, []), labels(spark, [(1, 1)])), [])


def test_logistic_regression_recovers_true_coefficients():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 2))
    outcomes = (rng.logistic(size=20_000) < features @ [2, -1] + 0.5).astype(int)
    model = Logistic.fit(features, outcomes, np.ones(20_000), ridge=0.01)
    assert [*model.weights, model.bias] == pytest.approx([2, -1, 0.5], abs=0.1)


def test_held_out_accuracy_on_the_sample_corpus(spark, data_dir):
    train_labels_df = read_table(spark, data_dir, "labels").filter("doc_id % 3 > 0")
    kept_by_id = dict(
        collect_rows(
            score_quality(
                read_table(spark, data_dir, "documents"), train_labels_df
            ).select("doc_id", "kept")
        )
    )
    for label, min_recall in ((0, 0.7), (1, 0.96)):
        held_out = fetch_sql_rows(
            f"SELECT doc_id FROM labels WHERE doc_id % 3 = 0 AND quality = {label}",
            data_dir,
        )
        assert (
            np.mean([kept_by_id[doc_id] == label for (doc_id,) in held_out])
            > min_recall
        )

    kept_with_all_labels = dict(
        collect_rows(quality_scores(spark, data_dir).select("doc_id", "kept"))
    )
    assert kept_with_all_labels.keys() == kept_by_id.keys()
    assert (
        np.mean(
            [
                kept_by_id[doc_id] == is_kept
                for doc_id, is_kept in kept_with_all_labels.items()
            ]
        )
        > 0.98
    )
