"""Tests that mixed blocks match their source documents and meet the per-source word count targets."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from gaugeworks.llm.mixing import capped_targets, mix_sources, permute
from gaugeworks.llm.queries import source_mix, source_weights
from tests.llm.corpus import documents, generate_text
from tests.support import assert_rows, get_executed_plan, collect_rows, fetch_sql_rows

ROWS = [
    *((doc_id, generate_text(doc_id % 40 + 1, doc_id), "big") for doc_id in range(100)),
    (100, generate_text(20, 100).replace(" ", "\n"), "Tiny"),
    (101, generate_text(900, 101), None),
    (102, None, "big"),
    (103, " ", "érased"),
]
WORDS_BY_DOC_ID = {doc_id: (text or "").split() for doc_id, text, _ in ROWS}


@pytest.fixture(scope="module")
def mixture(spark):
    docs_df = documents(spark, [*ROWS, ROWS[3], (None, "no id", "big")])
    return mix_sources(docs_df, source_weights, block_words=16, shards=5)


@pytest.mark.parametrize("count", [1, 2, 3, 4, 17, 1000])
def test_permutations_are_bijections(count):
    permutations = [
        permute(np.arange(count), np.full(count, count), np.full(count, key, np.uint64))
        for key in (1, 99)
    ]
    assert all(
        sorted(permutation) == list(range(count)) for permutation in permutations
    )
    assert count < 17 or permutations[0].tolist() != permutations[1].tolist()


def test_excess_is_redistributed_until_no_cap_is_exceeded():
    assert capped_targets(
        np.array([5.0, 2, 1, 0]), np.array([10, 40, 900, 5]), 100
    ).tolist() == [10, 40, 50, 0]
    assert capped_targets(np.array([1.0, 1]), np.array([10, 20]), 100).tolist() == [
        10,
        20,
    ]
    with pytest.raises(ValueError):
        capped_targets(np.array([-1.0]), np.array([1]), 1)


def test_sampled_word_counts_match_source_targets(mixture):
    usage = mixture.usage().collect()
    assert {row.doc_id: row.size for row in usage} == {
        doc_id: len(words) for doc_id, words in WORDS_BY_DOC_ID.items()
    }
    remaining_budget = sum(map(len, WORDS_BY_DOC_ID.values())) - 60
    targets = {
        "Tiny": 60,
        "big": remaining_budget * 2 / 7,
        "érased": 0,
        None: remaining_budget * 5 / 7,
    }
    assert {row.source: row.target for row in usage} == pytest.approx(targets)
    for source, target in targets.items():
        assert sum(row.taken for row in usage if row.source == source) == round(target)
    assert all(row.taken <= 3 * row.size for row in usage)


def test_blocks_match_source_spans_and_are_evenly_sharded(mixture):
    blocks = mixture.blocks.collect()
    slots_by_shard = defaultdict(list)
    for block in blocks:
        expected_words = [
            word
            for doc_id, start, count in block.pieces
            for word in WORDS_BY_DOC_ID[doc_id][start : start + count]
        ]
        assert (
            block.text.split(" ") == expected_words
            and len(expected_words) == block.n_words <= 16
        )
        slots_by_shard[block.shard].append(block.slot)
    assert (
        max(
            Counter(
                (block.source, block.epoch) for block in blocks if block.n_words < 16
            ).values()
        )
        == 1
    )
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert (
        len(slots_by_shard) == 5
        and np.ptp([len(slots) for slots in slots_by_shard.values()]) <= 1
    )
    assert (
        len({(block.shard, block.source) for block in blocks if block.source != "Tiny"})
        == 10
    )


def test_as_documents_returns_full_documents_or_sampled_spans(spark, mixture):
    docs_df = documents(spark, ROWS)
    mixed_df = mixture.as_documents(docs_df)
    assert mixed_df.columns == docs_df.columns
    rows, word_counts = mixed_df.collect(), Counter()
    for row in rows:
        word_counts[row.doc_id] += len(row.text.split())
        assert all(
            line in " ".join(WORDS_BY_DOC_ID[row.doc_id])
            for line in row.text.split("\n")
        )
    assert word_counts == Counter(
        dict(collect_rows(mixture.usage().select("doc_id", "taken")))
    )
    assert [row.text for row in rows if row.doc_id == 100] == [ROWS[100][1]] * 3


def test_mixture_depends_on_seed_but_not_partitioning(spark, mixture):
    def build_blocks(seed: int):
        docs_df = documents(spark, ROWS, partitions=7)
        return mix_sources(
            docs_df, {"Tiny": 5, "big": 2, None: 5}, block_words=16, shards=5, seed=seed
        ).blocks

    expected = collect_rows(mixture.blocks.drop("pieces"))
    assert_rows(build_blocks(42).drop("pieces"), expected)
    assert set(collect_rows(build_blocks(7).drop("pieces"))) != set(expected)


def test_usage_plan_does_not_tokenize_text(mixture):
    assert "regexp_extract_all" not in get_executed_plan(mixture.usage())


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_input_without_words(spark, rows):
    mixture = mix_sources(documents(spark, rows), source_weights)
    assert_rows(
        mixture.usage().select("doc_id", "target", "taken"), [(1, 0.0, 0)] * len(rows)
    )


def test_sample_corpus_meets_weighted_source_targets(spark, data_dir):
    sizes_sql = r"""
        SELECT doc_id, len(regexp_extract_all(text, '[^\x20\x09-\x0D]+')) AS size,
            sum(size) OVER (PARTITION BY source)::BIGINT
        FROM documents"""
    rows = source_mix(spark, data_dir).collect()
    assert_rows([row[:3] for row in rows], fetch_sql_rows(sizes_sql, data_dir))
    targets = dict(sorted({row.source: row.target for row in rows}.items()))
    weights = np.array(source_weights(list(targets)))
    assert list(targets.values()) == pytest.approx(
        sum(row.size for row in rows) * weights / weights.sum()
    )
    for source, target in targets.items():
        assert sum(row.taken for row in rows if row.source == source) == round(target)
