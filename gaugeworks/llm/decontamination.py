"""Detect benchmark contamination in documents using size-partitioned MinHash containment search."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeworks.llm.rows import deduplicate_by_id, valid_text
from gaugeworks.llm.words import (
    LOWER_ALPHANUMERIC,
    run_start_mask,
    split_words,
    text_chunks,
    window_hashes,
)
from gaugeworks.session import materialize_table, create_report_df

# Small enough to pack a hash and its row index within a chunk into 64 bits, and to be exact as a double.
_HASH_BITS = 47

# Bitmap filter sizing: bits allocated per item hash, with the total capped at 64 MB.
_FILTER_BITS_PER_HASH = 2048
_MAX_FILTER_BITS = 1 << 29

_SIZE_CLASSES = 32

_SKETCH_SCHEMA = "id long, size_class int, signature array<struct<hash long, level int>>, shingles array<string>"


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """Find documents that contain at least a `threshold` fraction of a benchmark item's shingles.

    Returns `doc_id`, `item_id` and `containment`. A shingle is `shingle_words` consecutive lowercased
    words; ASCII punctuation and whitespace act only as delimiters. Containment is the exact fraction of
    the item's distinct shingles that occur anywhere in the document. The false negative probability for
    a qualifying pair is at most about `miss_rate`.

    Signatures use one-permutation MinHash: the hash range is split into 2 ** level bins, and each bin
    keeps its minimum hash. An item overlaps only a small part of a long document, so no single signature
    length suits all pairs. Documents and items are therefore partitioned by size, and each pair of
    partitions is compared at the coarsest level that meets `miss_rate`; see `signature_level`. Pairs that
    match in any bin are candidates. Before the join, a bitmap filter drops hashes that occur in no item,
    so clean documents are filtered out map-side and no text is shuffled.

    Null texts and texts shorter than a shingle never match, and long texts are not truncated. Identical
    items are reported separately. Both inputs are deduplicated with `deduplicate_by_id`, other columns
    are ignored, and the result is empty if either input is empty.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    spark = docs.sparkSession
    required_overlap = F.ceil(F.round(threshold * F.size("shingles"), 9)).alias(
        "needed"
    )
    items = materialize_table(
        _compute_sketches(items, "item_id", _MinHashSketcher(shingle_words)).select(
            "*", required_overlap
        ),
        "items",
    )
    partitions = (
        items.groupBy("size_class").agg(F.min("needed").alias("needed")).collect()
    )
    min_overlap = min((partition.needed for partition in partitions), default=1)
    docs = _compute_sketches(
        docs,
        "doc_id",
        _MinHashSketcher(shingle_words, _build_hash_filter(items), min_overlap),
    )
    docs = materialize_table(docs, "suspects")

    levels = [
        (
            doc_class,
            item_class,
            signature_level(2**doc_class + 2**item_class, class_min_overlap, miss_rate),
        )
        for doc_class in range(_SIZE_CLASSES)
        for item_class, class_min_overlap in partitions
    ]
    levels = create_report_df(spark, levels, "doc_class int, item_class int, level int")
    doc_bins = docs.select(
        "id", "size_class", F.size("shingles"), F.inline("signature")
    )
    item_bins = items.select("id", "size_class", "needed", F.inline("signature"))
    candidates = (
        doc_bins.toDF("doc_id", "doc_class", "offered", "hash", "doc_level")
        .join(
            item_bins.toDF("item_id", "item_class", "needed", "hash", "item_level"),
            "hash",
        )
        .filter("offered >= needed")
        .join(F.broadcast(levels), ["doc_class", "item_class"])
        .filter("doc_level <= level AND item_level <= level")
        .select("doc_id", "item_id")
        .distinct()
    )
    pairs = candidates.join(
        docs.select("id", "shingles").toDF("doc_id", "present"), "doc_id"
    )
    pairs = pairs.join(
        items.select("id", "shingles", "needed").toDF("item_id", "wanted", "needed"),
        "item_id",
    )
    overlap = F.size(F.array_intersect("wanted", "present"))
    containment = (overlap / F.size("wanted")).alias("containment")
    return pairs.filter(overlap >= F.col("needed")).select(
        "doc_id", "item_id", containment
    )


def signature_level(union_size: int, overlap: int, miss_rate: float) -> int:
    """Return the coarsest level at which the probability of two sets matching in no bin is at most `miss_rate`."""
    for level in range(_HASH_BITS):
        load_factor = union_size / 2**level
        bin_min_probability = -math.expm1(-load_factor) / load_factor
        if (1 - bin_min_probability) ** overlap <= miss_rate:
            return level
    return _HASH_BITS


@dataclass(frozen=True)
class _MinHashSketcher:
    """Computes MinHash signatures and shingles, optionally filtered by the packed bitmap `wanted`."""

    shingle_words: int
    wanted: np.ndarray | None = None
    least_shingles: int = 1

    def sketch(self, chunk: pa.RecordBatch) -> pa.RecordBatch:
        """Compute the signature and shingles of each text in `chunk`.

        A hash's `level` is the coarsest at which it is its bin's minimum, so one signature covers all levels.
        """
        words = split_words(
            pc.utf8_lower(chunk["text"]).cast(pa.binary()).to_pylist(),
            LOWER_ALPHANUMERIC,
        )
        starts = words.window_starts(self.shingle_words)
        hashes = (
            window_hashes(words.hashes(), self.shingle_words)[starts]
            >> (64 - _HASH_BITS)
        ).astype(np.int64)
        row_indices = words.owners()[starts]

        keys = np.sort(row_indices << _HASH_BITS | hashes)
        keys = keys[run_start_mask(keys)]
        boundary_keys = np.arange(len(chunk) + 1) << _HASH_BITS
        sizes = np.diff(np.searchsorted(keys, boundary_keys))
        selected = np.flatnonzero(self._passes(keys))
        differing_bits = np.frexp(
            np.where(selected > 0, keys[selected] ^ keys[selected - 1], 1 << _HASH_BITS)
        )[1]
        bins = [
            keys[selected] % (1 << _HASH_BITS),
            np.maximum(_HASH_BITS + 1 - differing_bits, 0),
        ]
        bins = pa.StructArray.from_arrays(bins, ["hash", "level"])

        starts = starts[self._passes(hashes)]
        offsets = np.searchsorted(starts, words.bounds)
        shingles = pa.array(
            words.joined(starts, starts + self.shingle_words), pa.string()
        )
        columns = {
            "id": chunk["id"],
            "size_class": np.frexp(sizes)[1],
            "signature": pa.ListArray.from_arrays(
                np.searchsorted(keys[selected], boundary_keys), bins
            ),
            "shingles": pa.ListArray.from_arrays(offsets, shingles),
        }
        return pa.record_batch(columns).filter(np.diff(offsets) >= self.least_shingles)

    def _passes(self, hashes: np.ndarray) -> np.ndarray:
        if self.wanted is None:
            return np.ones(len(hashes), bool)
        return (
            self.wanted[(hashes >> 6) & (len(self.wanted) - 1)] >> (hashes & 63)
        ) & 1 == 1


def _compute_sketches(
    texts: DataFrame, id_col: str, sketcher: _MinHashSketcher
) -> DataFrame:
    texts = deduplicate_by_id(texts, id_col, "text").select(
        F.col(id_col).alias("id"), valid_text()
    )
    sketches = texts.mapInArrow(
        lambda batches: map(sketcher.sketch, text_chunks(batches)), _SKETCH_SCHEMA
    )
    return sketches.withColumn("shingles", F.array_distinct("shingles"))


def _build_hash_filter(items: DataFrame) -> np.ndarray:
    """Build a bitmap of item hashes, indexed by their low bits and packed into 64-bit words."""
    hashes = items.select(F.explode("signature.hash").alias("hash"))
    n_bits = min(
        1 << (_FILTER_BITS_PER_HASH * (hashes.count() + 1)).bit_length() - 1,
        _MAX_FILTER_BITS,
    )
    word_masks = hashes.groupBy(F.shiftright(F.col("hash") % n_bits, 6).alias("word"))
    word_masks = word_masks.agg(
        F.expr("bit_or(shiftleft(1L, int(hash % 64)))").alias("bits")
    ).toArrow()
    bitmap = np.zeros(n_bits // 64, np.int64)
    bitmap[word_masks["word"].to_numpy()] = word_masks["bits"].to_numpy()
    return bitmap
