"""Tests for SimHash clustering, checked against a pairwise comparison of fingerprints computed bit by bit."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from gaugeworks.llm.components import connected_components
from gaugeworks.llm.queries import near_duplicate_documents
from gaugeworks.llm.simhash import find_near_duplicate_edges, cluster_by_simhash
from gaugeworks.session import create_report_df
from tests.llm.corpus import documents, generate_text, find_connected_components
from tests.support import assert_rows, fetch_sql_rows


def fingerprint(text: str | None, shingle_size: int = 3) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        words[start : start + shingle_size]
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hash_bits = [
        f"{xxhash.xxh64(' '.join(shingle).encode(), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            "01"[2 * column.count("1") > len(hash_bits)] for column in zip(*hash_bits)
        ),
        2,
    )


def brute_force_components(fingerprints: dict, max_distance: int = 3) -> dict:
    pairs = combinations(fingerprints, 2)
    return find_connected_components(
        fingerprints,
        [
            (a, b)
            for a, b in pairs
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
        ],
    )


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


@pytest.mark.parametrize("width, distance", [(3, 3), (2, 6)])
def test_clusters_near_duplicates_and_handles_edge_case_texts(spark, width, distance):
    base_text = generate_text(600, 0)
    texts = [
        None,
        "",
        " \n",
        "one",
        "One\ttwo",
        "one two",
        "É é",
        "a b c d",
        "a\xa0b c",
        generate_text(70_000, 1),
        base_text,
        base_text,
    ]
    texts += [f"{base_text} {generate_text(seed % 9, seed)}" for seed in range(40)] + [
        generate_text(50, seed) for seed in range(2, 20)
    ]
    texts = dict(enumerate(texts, start=-3))
    fingerprints = {doc_id: fingerprint(text, width) for doc_id, text in texts.items()}
    roots = brute_force_components(fingerprints, distance)
    assert len(set(roots.values())) < len(set(fingerprints.values()))

    docs_df = documents(spark, [*texts.items(), (0, texts[0]), (None, base_text)])
    expected = [
        (doc_id, signed(fingerprints[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    ]
    assert_rows(cluster_by_simhash(docs_df, width, distance), expected)


def test_tiling_skewed_bucket_preserves_connected_components(spark):
    rng = random.Random(3)
    values = {sum(1 << bit for bit in rng.sample(range(34, 64), 4)) for _ in range(250)}
    values |= {value ^ 0b111 for value in sorted(values)[:20]} | {
        value ^ 0b1111000 for value in sorted(values)[:20]
    }
    fingerprints = dict(enumerate(sorted(values)))
    fingerprints_df = create_report_df(
        spark,
        list(enumerate(map(signed, sorted(values)))),
        "node long, fingerprint long",
    )
    components_df = connected_components(
        find_near_duplicate_edges(
            fingerprints_df, max_distance=3, key_blocks=1, tile_size=16
        )
    )
    assert_rows(
        components_df,
        [
            (node, root)
            for node, root in brute_force_components(fingerprints).items()
            if node != root
        ],
    )


def test_handles_empty_input(spark):
    assert_rows(cluster_by_simhash(documents(spark, [])), [])


def test_sample_corpus_matches_brute_force(spark, data_dir):
    texts = fetch_sql_rows("SELECT doc_id, text FROM documents", data_dir)
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in texts}
    roots = brute_force_components(fingerprints)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", root, root == doc_id)
        for doc_id, root in roots.items()
    ]
    assert_rows(near_duplicate_documents(spark, data_dir), expected)
