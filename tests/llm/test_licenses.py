"""Tests for the filtered containment join, checked against a brute-force comparison of blocks and templates."""

import random
import re

import pytest

from gaugeworks.llm.licenses import PHRASES, TEMPLATES, scan_licenses
from gaugeworks.llm.queries import license_findings
from tests.llm.corpus import documents, generate_text
from tests.support import assert_rows, fetch_sql_rows


def tokens(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_license_matches(
    text: str | None, templates: dict, threshold: float
) -> tuple[int, list, list]:
    words, template_matches = tokens(text), set()
    phrase_matches = [
        (start, label)
        for phrase, label in zip(map(tokens, PHRASES), PHRASES.values())
        for start in range(len(words))
        if words[start : start + len(phrase)] == phrase
    ]
    for template, label in templates.items():
        template_tokens = set(tokens(template))
        stride = min(
            2**power for power in range(9) if 2**power >= len(tokens(template))
        )
        for start in range(0, len(words), stride):
            containment = len(
                template_tokens.intersection(words[start : start + 2 * stride])
            ) / len(template_tokens)
            if containment >= threshold:
                template_matches.add((start, label, containment))
    return len(words), sorted(phrase_matches), sorted(template_matches)


def assert_scan_matches_brute_force(
    spark, texts: dict, templates: dict, threshold: float, more_rows=()
):
    results = scan_licenses(
        documents(spark, [*texts.items(), *more_rows]), templates, threshold=threshold
    ).collect()
    assert len(results) == len(texts)
    for row in results:
        assert row[1:] == brute_force_license_matches(
            texts[row.doc_id], templates, threshold
        )
    return {row.doc_id: {match.label for match in row.matches} for row in results}


def test_detects_reworded_notices_and_handles_edge_case_texts(spark):
    texts = {
        0: "/* This Source Code Form is subject to the\n * terms of the Mozilla Public Licence, v. 2.0. */",
        1: f"{generate_text(120_000, 1)} released_under-the MIT license",
        2: "Released under the Apache License",
        3: "CC BY, cc-by; ALL RIGHTS\nRESERVED all rights reservedé acc by cc",
        4: "by",
        5: None,
        6: "",
    }
    labels = assert_scan_matches_brute_force(
        spark, texts, TEMPLATES, 0.9, more_rows=[(3, texts[3]), (None, "cc by")]
    )
    assert [labels[doc_id] for doc_id in range(3)] == [{"mpl-2.0"}, {"mit"}, set()]


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_candidate_filters_have_no_false_negatives(spark, threshold):
    rng = random.Random(4)

    def generate_letters(count: int) -> str:
        return " ".join(rng.choices("abcdefghijklmnop", range(16, 0, -1), k=count))

    templates = {
        generate_letters(length): f"t{length}" for length in (1, 3, 4, 6, 7, 8, 12, 20)
    }
    labels = assert_scan_matches_brute_force(
        spark,
        {doc_id: generate_letters(doc_id) for doc_id in range(60)},
        templates,
        threshold,
    )
    assert len(set().union(*labels.values())) > 4


def test_handles_empty_inputs_and_rejects_templates_without_words(spark):
    assert_rows(scan_licenses(documents(spark, [])), [])
    assert_scan_matches_brute_force(spark, {1: None}, TEMPLATES, 0.9)
    assert_scan_matches_brute_force(spark, {1: "cc by"}, {}, 0.9)
    with pytest.raises(ValueError, match="no words"):
        scan_licenses(documents(spark, []), {"...": "empty"})


def test_sample_corpus_matches_brute_force(spark, data_dir):
    expected = []
    for doc_id, text in fetch_sql_rows("SELECT doc_id, text FROM documents", data_dir):
        n_words, phrase_matches, template_matches = brute_force_license_matches(
            text, TEMPLATES, 0.9
        )
        starts = [start for start, _ in phrase_matches]
        joined_labels = [
            ",".join(sorted({match[1] for match in matches}))
            for matches in (phrase_matches, phrase_matches + template_matches)
        ]
        score = max(
            [float(bool(phrase_matches)), *(match[2] for match in template_matches)]
        )
        start_bounds = min(starts, default=None), max(starts, default=None)
        expected.append(
            (doc_id, n_words, len(phrase_matches), *start_bounds, *joined_labels, score)
        )
    assert any(row[5] != row[6] for row in expected)
    assert_rows(license_findings(spark, data_dir), expected)
