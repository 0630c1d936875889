"""Tests for repeated passage removal, checked against a brute-force scan that tracks every window seen."""

import random
import re

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from gaugeworks.llm import substrings
from gaugeworks.llm.queries import repeated_passage_removal
from gaugeworks.llm.queries_sql import REPEATED_PASSAGE_REMOVAL
from gaugeworks.llm.rows import text_bytes
from gaugeworks.llm.substrings import remove_repeated_passages
from tests.llm.corpus import documents, generate_text
from tests.support import assert_matches_sql, assert_rows


def brute_force_repeated_substrings(texts: dict, window_words: int) -> list[tuple]:
    seen, rows = set(), []
    for doc_id in sorted(texts):
        words, removed_positions = (
            re.findall(r"[^\x20\x09-\x0D]+", texts[doc_id] or ""),
            set(),
        )
        for start in range(len(words) - window_words + 1):
            window = tuple(words[start : start + window_words])
            if window in seen:
                removed_positions.update(range(start, start + window_words))
            seen.add(window)
        cleaned_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        rows.append((doc_id, len(words), len(removed_positions), cleaned_text))
    return rows


def test_removes_window_length_repeats_and_handles_edge_case_texts(spark):
    passage = generate_text(20, 1)
    short_text = generate_text(19, 2)
    long_text = generate_text(400_000, 3)
    texts = {
        -5: f"{short_text} first {passage}",
        1: f"{passage.replace(' ', chr(10) + chr(9))} second {short_text}",
        2: passage.upper(),
        3: None,
        4: "",
        5: "again " * 100,
        6: f"{long_text} {passage}",
        7: f"third {long_text[-900:]}",
        8: short_text,
    }
    expected = brute_force_repeated_substrings(texts, 20)
    assert [row[2] for row in expected[:7]] == [0, 20, 0, 0, 0, 99, 20]
    assert_rows(
        remove_repeated_passages(
            documents(spark, [*texts.items(), (2, texts[2]), (None, short_text)])
        ),
        expected,
    )


@pytest.mark.parametrize(
    "width, minimiser, capacity", [(8, 2, 10**6), (8, 1, 25), (1, 1, 5), (5, 5, 100)]
)
def test_small_vocabulary_matches_brute_force_with_and_without_hot_minimisers(
    spark, width, minimiser, capacity
):
    rng = random.Random(width)
    texts = {
        doc_id: " ".join(rng.choices("aabé", k=rng.randrange(40)))
        for doc_id in range(80)
    }
    cleaned_df = remove_repeated_passages(
        documents(spark, texts), width, minimiser, capacity
    )
    assert_rows(cleaned_df, brute_force_repeated_substrings(texts, width))


@pytest.mark.parametrize("variants", [1, 2000])
def test_frequent_phrase_or_duplicate_text_does_not_skew_buckets(
    spark, monkeypatch, variants
):
    def report_bucket_size(batches, window_words, dictionary):
        size = pa.array(
            [sum(pc.sum(batch["windows"].flatten()).as_py() for batch in batches)],
            pa.int32(),
        )
        yield pa.record_batch({"doc_id": [0], "start": size, "windows": size})

    monkeypatch.setattr(substrings, "_repeats_in_bucket", report_bucket_size)
    seeds = [1 + doc_id % variants for doc_id in range(2000)]
    texts = [
        (
            doc_id,
            f"{generate_text(8, seed)} {generate_text(15, 0)} {generate_text(8, seed + 2000)}",
        )
        for doc_id, seed in enumerate(seeds)
    ]
    binary_docs_df = documents(spark, texts).select("doc_id", text_bytes())
    bucket_sizes = [
        row.windows
        for row in substrings.find_repeated_windows(
            binary_docs_df, 20, 4, bucket_windows=300
        ).collect()
    ]
    assert sum(bucket_sizes) == 2000 * 12
    assert max(bucket_sizes) < sum(bucket_sizes) / 15


def test_hash_collisions_do_not_cause_false_matches(spark):
    texts = {
        doc_id: f"{generate_text(19, 0)} samefront-{middle}-sameending"
        for doc_id, middle in enumerate("abca")
    }
    assert_rows(
        remove_repeated_passages(documents(spark, texts)),
        brute_force_repeated_substrings(texts, 20),
    )


def test_zstd_dictionary_improves_single_string_compression_and_round_trips(spark):
    binary_docs_df = documents(
        spark, {doc_id: generate_text(500, doc_id) for doc_id in range(200)}
    ).select("doc_id", text_bytes())
    # The last string is synthetic and deliberately invalid UTF-8.
    strings = [generate_text(28, seed).encode() for seed in range(1000, 1100)] + [
        b"",
        b"\xff\x00 \xc3",
    ]
    indices = pa.array(range(len(strings)))
    runs = pa.table(
        {"doc_id": indices, "start": indices, "windows": indices, "text": strings}
    )
    compressed_sizes = []
    for dictionary in (b"", substrings._build_zstd_dictionary(binary_docs_df, 100_000)):
        compressed_runs = substrings._compress_runs(
            runs.append_column("bucket", indices), dictionary
        )
        assert (
            substrings._decompress_runs(compressed_runs, dictionary).to_pylist()
            == runs.to_pylist()
        )
        compressed_sizes.append(compressed_runs["packed"].nbytes)
    assert compressed_sizes[1] < 0.7 * compressed_sizes[0]


def test_handles_empty_input(spark):
    assert_rows(remove_repeated_passages(documents(spark, [])), [])


def test_sample_corpus_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        repeated_passage_removal(spark, data_dir), REPEATED_PASSAGE_REMOVAL, data_dir
    )
