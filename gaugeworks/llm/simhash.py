"""Near-duplicate document detection using SimHash fingerprints and a pigeonhole join on bit blocks."""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeworks.llm.components import (
    LINK_SCHEMA,
    IdPairs,
    compress_edge_stream,
    connected_components,
)
from gaugeworks.llm.rows import deduplicate_by_id, text_bytes
from gaugeworks.llm.words import concat_ranges
from gaugeworks.session import materialize_table

_HASH_SEED = 42

# Shingles per batch, capped so that the per-bit counts fit in a uint16.
_SHINGLE_BATCH_SIZE = 65_535


def cluster_by_simhash(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    key_blocks: int = 3,
    tile_size: int = 2048,
) -> DataFrame:
    """Cluster documents by transitively linking fingerprints within Hamming distance `max_distance`.

    Returns `doc_id`, `fingerprint` (64 bits in a long), `component_id` (the smallest id in the
    cluster) and `kept` (whether that is the document's own id).

    Text is split on ASCII whitespace, with A-Z lower-cased. Every shingle of `shingle_words`
    words, including duplicates, is hashed with XXH64; a shorter text is one shingle.
    Each fingerprint bit is a majority vote over the hashes, with ties giving 0. Null and blank
    texts have fingerprint 0 and are linked like any other. Long texts are not truncated. Ids are
    deduplicated by `deduplicate_by_id`, other columns are ignored, and empty input returns no rows.

    `key_blocks` and `tile_size` affect only performance; see `find_near_duplicate_edges`.
    """
    texts = deduplicate_by_id(docs, "doc_id", "text").select("doc_id", text_bytes())
    fingerprints = texts.mapInArrow(
        partial(_fingerprint_batches, shingle_words), "doc_id long, fingerprint long"
    )
    fingerprints = materialize_table(fingerprints, "fingerprints")
    distinct_fingerprints = materialize_table(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")),
        "fingerprints",
    )
    components = connected_components(
        find_near_duplicate_edges(
            distinct_fingerprints, max_distance, key_blocks, tile_size
        )
    )
    component_id = F.coalesce("parent", "node").alias("component_id")
    clusters = distinct_fingerprints.join(components, "node", "left").select(
        "fingerprint", component_id
    )
    is_canonical = (F.col("doc_id") == F.col("component_id")).alias("kept")
    return fingerprints.join(clusters, "fingerprint").select(
        "doc_id", "fingerprint", "component_id", is_canonical
    )


def find_near_duplicate_edges(
    distinct_fingerprints: DataFrame, max_distance: int, key_blocks: int, tile_size: int
) -> DataFrame:
    """Return enough edges to connect all `node`s whose `fingerprint`s differ in at most `max_distance` bits.

    The bits are split into `max_distance + key_blocks` blocks, so near-duplicate fingerprints match on
    at least `key_blocks` of them. Each such combination of blocks is a join key: with the defaults
    there are 20 keys of about 32 bits, which keeps random collisions rare among billions of rows.

    A bucket larger than `tile_size` is split into tiles, and each pair of tiles is compared in its own
    group. Each task verifies distances and emits a spanning forest instead of all matching pairs.
    """
    n_blocks = max_distance + key_blocks
    if max_distance < 0 or key_blocks < 1 or n_blocks > 64:
        raise ValueError(
            "max_distance and key_blocks must add up to between 1 and 64 blocks"
        )
    block_masks = [
        sum(1 << bit for bit in range(first_bit, 64, n_blocks))
        for first_bit in range(n_blocks)
    ]
    key_masks = (
        np.array(
            [sum(subset) for subset in combinations(block_masks, key_blocks)], np.uint64
        )
        .view(np.int64)
        .tolist()
    )
    join_keys = F.array(
        *(
            F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask))
            for mask in key_masks
        )
    )
    bucketed = distinct_fingerprints.select(
        "node", "fingerprint", F.explode(join_keys).alias("bucket")
    )

    candidate_buckets = bucketed.groupBy("bucket").count().filter("count > 1")
    candidate_buckets = materialize_table(
        candidate_buckets.select(
            "bucket", F.ceil(F.col("count") / tile_size).alias("tiles")
        ),
        "buckets",
    )
    tiled = bucketed.join(candidate_buckets, "bucket").select(
        "*",
        F.pmod(F.xxhash64("fingerprint"), "tiles").alias("own"),
        F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other"),
    )
    tile_pair_key = F.xxhash64(
        "bucket", F.least("own", "other"), F.greatest("own", "other")
    )
    groups = tiled.groupBy(tile_pair_key).agg(
        F.collect_list(F.struct("node", "fingerprint")).alias("members")
    )
    return groups.select("members").mapInArrow(
        lambda batches: compress_edge_stream(
            _find_pairs_within_distance(batches, max_distance)
        ),
        LINK_SCHEMA,
    )


def _fingerprint_batches(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        packed = b"".join(
            _compute_fingerprint(text.as_py(), shingle_words) for text in batch["text"]
        )
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "fingerprint": np.frombuffer(packed, np.int64)}
        )


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _find_pairs_within_distance(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[IdPairs]:
    """Yield each group's node pairs within `max_distance` bits, comparing members at offsets 1, 2, ... in turn."""
    for batch in batches:
        group_sizes = batch["members"].value_lengths().to_numpy()
        nodes, fingerprints = (
            field.to_numpy() for field in batch["members"].flatten().flatten()
        )
        fingerprints = fingerprints.view(np.uint64)
        remaining_in_group = -concat_ranges(1 - group_sizes, group_sizes)
        active = np.arange(len(nodes))
        for offset in range(1, group_sizes.max(initial=0)):
            active = active[remaining_in_group[active] >= offset]
            matches = active[
                np.bitwise_count(fingerprints[active] ^ fingerprints[active + offset])
                <= max_distance
            ]
            if len(matches):
                yield nodes[matches], nodes[matches + offset]
