"""Tests for the subword classifier on held-out texts. The insults and surrounding text are synthetic."""

import random

import pytest

from gaugeworks.llm.queries import toxicity_scores
from gaugeworks.llm.toxicity import fit_subword_classifier
from gaugeworks.session import create_report_df
from gaugeworks.sources.tables import read_table
from tests.llm.corpus import documents, generate_text, add_conflicting_columns
from tests.support import (
    assert_rows,
    compute_pairwise_auc,
    collect_rows,
    fetch_sql_rows,
)

INSULTS = ["blockhead", "nincompoop", "dunderpate"]
MISSPELLED_INSULTS = ["blockheaad", "NINCOMPOP!!", "dunderpaet"]


def text(seed: int, insults: list[str] | None = None) -> str:
    words = generate_text(60, seed).split()
    if insults:
        words[::20] = random.Random(seed).choices(insults, k=3)
    return " ".join(words)


def labels(spark, rows):
    return add_conflicting_columns(
        create_report_df(spark, rows, "doc_id long, toxic int")
    )


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        (doc_id, text(doc_id, INSULTS if doc_id % 5 == 0 else None))
        for doc_id in range(400)
    ]
    label_rows = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(402)] + [
        (None, 1),
        (7, None),
        (999, 1),
    ]
    docs_df = documents(spark, [*texts, texts[0], (400, None), (401, "")])
    return fit_subword_classifier(docs_df, labels(spark, label_rows), max_per_label=150)


@pytest.mark.parametrize(
    "insults, predicted", [(None, 0), (INSULTS, 1), (MISSPELLED_INSULTS, 1)]
)
def test_generalizes_to_unseen_texts_and_misspellings(spark, model, insults, predicted):
    docs_df = documents(
        spark, {doc_id: text(doc_id, insults) for doc_id in range(1000, 1050)}
    )
    assert_rows(model.score(docs_df).groupBy("predicted").count(), [(predicted, 50)])


def test_scores_all_edge_case_rows_without_truncation(spark, model):
    long_text = generate_text(200_000, 1)
    rows = [
        (1, None),
        (2, ""),
        (3, "?! ..."),
        (None, text(5)),
        (4, long_text),
        (4, long_text),
        (5, long_text + " blockhead" * 20_000),
    ]
    scored_rows = model.score(documents(spark, rows)).collect()
    assert_rows(
        [(row.doc_id, row.predicted) for row in scored_rows],
        [(doc_id, int(doc_id == 5)) for doc_id, _ in rows],
    )
    assert len({row.score for row in scored_rows if row.doc_id in (1, 2, 3)}) == 1
    assert_rows(model.score(documents(spark, [])), [])


@pytest.mark.parametrize("known, predicted", [([], 0), ([(1, 0)], 0), ([(1, 1)], 1)])
def test_handles_empty_or_single_class_labels(spark, known, predicted):
    docs_df = documents(spark, {1: "some words", 2: None})
    scored_df = fit_subword_classifier(docs_df, labels(spark, known)).score(docs_df)
    assert_rows(
        scored_df.select("doc_id", "predicted"), [(1, predicted), (2, predicted)]
    )


def test_training_on_empty_texts_gives_neutral_scores(spark):
    docs_df = documents(spark, {1: "", 2: None})
    scored_df = fit_subword_classifier(docs_df, labels(spark, [(1, 0), (2, 1)])).score(
        docs_df
    )
    assert [row.score for row in scored_df.collect()] == pytest.approx(
        [0.5, 0.5], abs=0.05
    )


def test_predicts_held_out_labels_without_leakage(spark, data_dir, tmp_path):
    scored_rows = toxicity_scores(spark, data_dir).collect()
    true_labels = dict(fetch_sql_rows("SELECT doc_id, toxic FROM labels", data_dir))
    held_out = [
        row for row in scored_rows if row.held_out and row.doc_id in true_labels
    ]
    assert (
        compute_pairwise_auc(
            [true_labels[row.doc_id] for row in held_out],
            [row.score for row in held_out],
        )
        > 0.85
    )
    assert sum(
        true_labels[row.doc_id] == row.predicted for row in held_out
    ) > 0.93 * len(held_out)

    flip_held_out_expr = "if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic) AS toxic"
    read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", flip_held_out_expr
    ).write.parquet(f"{tmp_path}/labels.parquet")
    read_table(spark, data_dir, "documents").select("doc_id", "text").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_rows(
        collect_rows(toxicity_scores(spark, str(tmp_path))),
        list(map(tuple, scored_rows)),
        rel=0,
        near_zero=0,
    )
