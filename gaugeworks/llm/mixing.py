"""Mix corpus sources by target weight into shards of fixed-length word blocks."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeworks.functions.reuse import bind
from gaugeworks.llm.rows import deduplicate_by_id, text_bytes, with_offsets
from gaugeworks.llm.words import splitmix64_mix, split_words, text_chunks
from gaugeworks.session import materialize_table, get_parallelism, create_report_df

# Size limit for the sampling plan, which holds one count per (shard, source) and is sent to every task.
_MAX_PLAN_CELLS = 4_000_000

Weights = Mapping[str | None, float] | Callable[[list[str | None]], Sequence[float]]


@dataclass(frozen=True)
class Mixture:
    """A corpus sampled from weighted sources.

    `blocks` has `shard`, `slot`, `source`, `epoch`, `n_words`, the block's `text`, and its document spans
    in `pieces` (`doc_id`, `first_word`, `n_words`). Text is only shuffled if that column is selected.
    `sizes` has every input document's `doc_id`, `source` and `size`, with `source_size` and `target`.
    """

    blocks: DataFrame
    sizes: DataFrame

    def usage(self) -> DataFrame:
        """Return `sizes` with `taken`, the number of words sampled from each document, including repeats."""
        sampled_counts = (
            self.blocks.select(F.inline("pieces"))
            .groupBy("doc_id")
            .agg(F.sum("n_words").alias("taken"))
        )
        return self.sizes.join(sampled_counts, "doc_id", "left").fillna(0, "taken")

    def as_documents(self, docs: DataFrame) -> DataFrame:
        """Return the mixture as rows of `docs`, one per sampled (document, epoch). `docs` must have unique ids.

        Fully sampled documents keep their original text. The others contain their sampled spans, one per line.
        """
        spans = self.blocks.select("epoch", F.inline("pieces")).groupBy(
            "doc_id", "epoch"
        )
        spans = spans.agg(
            F.sort_array(F.collect_list(F.struct("first_word", "n_words"))).alias(
                "pieces"
            ),
            F.sum("n_words").alias("taken"),
        )
        partial_spans = F.when(F.col("taken") < F.col("size"), F.col("pieces")).alias(
            "pieces"
        )
        sampled = spans.join(self.sizes, "doc_id").select("doc_id", partial_spans)

        def render_spans(words: Column) -> Column:
            span_texts = F.transform(
                sampled["pieces"],
                lambda span: _join_word_slice(
                    words, span["first_word"], span["n_words"]
                ),
            )
            return F.array_join(span_texts, "\n")

        text = F.when(sampled["pieces"].isNull(), F.col("text")).otherwise(
            bind(_extract_words(), render_spans)
        )
        return (
            docs.join(sampled, "doc_id")
            .withColumn("text", text)
            .drop(sampled["pieces"])
        )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    sample_ratio: float = 1.0,
    max_epochs: float = 3,
    block_words: int = 2048,
    shards: int = 40,
    seed: int = 42,
) -> Mixture:
    """Sample `sample_ratio` times the corpus word count from its sources in proportion to `weights`.

    `weights` is either a mapping of source to weight (default 0) or a function of the list of sources,
    sorted by code point with null last. Each source is capped at `max_epochs` epochs, and any excess is
    redistributed among the others by weight. Each source's target is met to the nearest word.

    Each source's documents are randomly ordered, concatenated and packed into blocks of `block_words`.
    Each shard samples its per-source block counts from a multinomial over the remaining source quotas.
    A source's blocks are read in a new permutation every epoch and joined to the slots by index. Only a
    source's tail block and its last sampled block can be partial. The result depends on `seed`, but not
    on how the input is partitioned.

    Words are delimited by ASCII whitespace. Null texts and texts with no words have size 0 and are never
    sampled, long texts span multiple blocks, and null is treated as a regular source. Rows are
    deduplicated with `deduplicate_by_id`, other columns are ignored, and empty input returns no rows.
    """
    spark = docs.sparkSession
    docs = deduplicate_by_id(docs, "doc_id", "text", "source")
    doc_sizes = docs.select("doc_id", F.col("source").cast("string"), text_bytes())
    doc_sizes = materialize_table(
        doc_sizes.mapInArrow(_count_words, "doc_id long, source string, size long"),
        "sizes",
    )
    totals = (
        doc_sizes.groupBy("source")
        .agg(F.sum("size").alias("size"))
        .orderBy(F.asc_nulls_last("source"))
    )
    totals = totals.limit(_MAX_PLAN_CELLS // shards + 1).collect()
    if len(totals) * shards > _MAX_PLAN_CELLS:
        raise ValueError(
            f"sources times shards may not exceed {_MAX_PLAN_CELLS}; group the sources first"
        )

    names = [row.source for row in totals]
    sizes = np.array([row.size for row in totals], np.int64)
    source_weights = (
        [weights.get(name, 0) for name in names]
        if isinstance(weights, Mapping)
        else weights(names)
    )
    targets = capped_targets(
        np.array(source_weights, float), max_epochs * sizes, sample_ratio * sizes.sum()
    )
    plan = _Plan.draw(
        sizes, np.rint(targets).astype(np.int64), block_words, shards, seed
    )
    rows = list(zip(range(len(names)), names, sizes.tolist(), targets.tolist()))
    sources = F.broadcast(
        create_report_df(
            spark, rows, "stream long, name string, source_size long, target double"
        )
    )
    doc_sizes = doc_sizes.join(sources, F.col("source").eqNullSafe(F.col("name"))).drop(
        "name"
    )

    slots = spark.range(
        plan.counts.sum().item(), numPartitions=get_parallelism(spark)
    ).mapInArrow(
        lambda batches: (plan.slots(batch["id"].to_numpy()) for batch in batches),
        "shard int, slot long, stream long, epoch int, block long, n_words long",
    )
    doc_offsets = with_offsets(
        doc_sizes.filter("size > 0").select("doc_id", "stream", "size"),
        "stream",
        "size",
        seed,
    )
    filled_slots = slots.join(
        _pack_blocks(doc_offsets, docs, block_words), ["stream", "block"]
    ).join(sources, "stream")
    blocks = filled_slots.select(
        "shard",
        "slot",
        F.col("name").alias("source"),
        "epoch",
        "n_words",
        *_trimmed_block_columns(),
    )
    return Mixture(blocks, doc_sizes.drop("stream"))


def capped_targets(weights: np.ndarray, caps: np.ndarray, budget: float) -> np.ndarray:
    """Allocate `budget` by weight, redistributing any excess until no cap is exceeded or all caps are reached."""
    if not (np.isfinite(weights) & (weights >= 0)).all():
        raise ValueError("weights must be finite and not negative")
    is_capped = np.zeros(len(weights), bool)
    while True:
        allocations = (
            weights
            * (budget - caps[is_capped].sum())
            / (weights[~is_capped].sum() or 1.0)
        )
        targets = np.where(is_capped, caps, allocations)
        if not (targets > caps).any():
            return targets
        is_capped |= targets > caps


def permute(index: np.ndarray, count: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Map each `index` through a keyed pseudorandom permutation of `count` items without materializing it.

    Uses a Feistel network over the next power of four, with cycle walking for out-of-range results.
    """
    half_bits = ((np.frexp(count)[1] + 1) // 2).astype(np.uint64)
    result = index.astype(np.uint64)
    pending = np.arange(len(index))
    while len(pending):
        shift = half_bits[pending]
        mask = (np.uint64(1) << shift) - np.uint64(1)
        left = result[pending] >> shift
        right = result[pending] & mask
        for round_index in range(4):
            left, right = right, left ^ (
                splitmix64_mix(
                    right + splitmix64_mix(key[pending] + np.uint64(round_index))
                )
                & mask
            )
        result[pending] = (left << shift) | right
        pending = pending[result[pending] >= count[pending]]
    return result.astype(np.int64)


@dataclass(frozen=True)
class _Plan:
    """Sampling plan with available and target word counts per source, and block counts per (shard, source)."""

    sizes: np.ndarray
    wanted: np.ndarray
    counts: np.ndarray
    block_words: int
    seed: int

    @classmethod
    def draw(
        cls,
        sizes: np.ndarray,
        targets: np.ndarray,
        block_words: int,
        shards: int,
        seed: int,
    ) -> "_Plan":
        epochs, remainder = np.divmod(targets, np.maximum(sizes, 1))
        remaining_blocks = epochs * -(-sizes // block_words) + -(
            -remainder // block_words
        )
        rng = np.random.default_rng(seed)
        counts = np.zeros((shards, len(sizes)), np.int64)
        for shard in range(shards):
            shard_size = -(-remaining_blocks.sum() // (shards - shard))
            while open_slots := shard_size - counts[shard].sum():
                sampled = np.minimum(
                    rng.multinomial(
                        open_slots, remaining_blocks / remaining_blocks.sum()
                    ),
                    remaining_blocks,
                )
                counts[shard] += sampled
                remaining_blocks -= sampled
        return cls(sizes, targets, counts, block_words, seed)

    def slots(self, sample_ids: np.ndarray) -> pa.RecordBatch:
        """Map sample ids, numbered by shard and then by source, to their shard slots and source blocks."""
        ends = np.cumsum(self.counts)
        cell = np.searchsorted(ends, sample_ids, "right")
        shard, stream = np.divmod(cell, len(self.sizes))
        shard_sizes = self.counts.sum(axis=1)
        slot = permute(
            sample_ids - (np.cumsum(shard_sizes) - shard_sizes)[shard],
            shard_sizes[shard],
            self._key(shard),
        )

        stream_position = (
            np.cumsum(self.counts, axis=0)[shard, stream] + sample_ids - ends[cell]
        )
        size = self.sizes[stream]
        epoch, block = np.divmod(stream_position, -(-size // self.block_words))
        remaining_words = (
            np.minimum(size, self.wanted[stream] - epoch * size)
            - block * self.block_words
        )
        # Keep a source's partial block last in every epoch so the cumulative word count is known.
        is_full = block < size // self.block_words
        block[is_full] = permute(
            block[is_full],
            size[is_full] // self.block_words,
            self._key(stream[is_full], epoch[is_full]),
        )
        columns = [
            shard.astype(np.int32),
            slot,
            stream,
            epoch.astype(np.int32),
            block,
            remaining_words.clip(max=self.block_words),
        ]
        return pa.record_batch(
            columns, ["shard", "slot", "stream", "epoch", "block", "n_words"]
        )

    def _key(self, *parts: np.ndarray) -> np.ndarray:
        key = np.full(len(parts[0]), self.seed, np.uint64)
        for part in parts:
            key = splitmix64_mix(
                splitmix64_mix(key + np.uint64(1)) + part.astype(np.uint64)
            )
        return key


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        sizes = pa.array(split_words(chunk["text"].to_pylist()).counts())
        yield chunk.drop_columns("text").append_column("size", sizes)


def _pack_blocks(
    doc_offsets: DataFrame, docs: DataFrame, block_words: int
) -> DataFrame:
    """Split each document stream at multiples of `block_words` and aggregate the spans of each block."""
    blocks = F.sequence(
        F.expr(f"offset div {block_words:d}"),
        F.expr(f"(offset + size - 1) div {block_words:d}"),
    )
    tokenized = (
        doc_offsets.join(docs.select("doc_id", "text"), "doc_id")
        .withColumn("words", _extract_words())
        .drop("text")
    )
    doc_blocks = tokenized.withColumn("block", F.explode(blocks))
    block_start = F.col("block") * block_words - F.col("offset")
    position = F.greatest(-block_start, F.lit(0)).alias("position")
    first_word = F.greatest(block_start, F.lit(0))
    n_words = F.least(block_start + block_words, F.col("size")) - first_word
    spans = F.collect_list(
        F.struct(
            position, "doc_id", first_word.alias("first_word"), n_words.alias("n_words")
        )
    )
    texts = F.collect_list(
        F.struct(
            position,
            _join_word_slice(F.col("words"), first_word, n_words).alias("text"),
        )
    )
    return doc_blocks.groupBy("stream", "block").agg(
        F.sum(n_words).alias("length"),
        F.array_join(F.sort_array(texts)["text"], " ").alias("text"),
        F.sort_array(spans).alias("pieces"),
    )


def _trimmed_block_columns() -> list[Column]:
    """Return a block's `text` and `pieces` columns, truncated to its slot's `n_words`."""

    def trim_span(span: Column) -> Column:
        n_words = F.least(span["n_words"], F.col("n_words") - span["position"])
        return span.withField("n_words", n_words).dropFields("position")

    uses_whole_block = F.col("n_words") == F.col("length")
    text = F.when(uses_whole_block, F.col("text")).otherwise(
        _join_word_slice(F.split("text", " "), F.lit(0), F.col("n_words"))
    )
    spans = F.filter(F.transform("pieces", trim_span), lambda span: span["n_words"] > 0)
    return [text.alias("text"), spans.alias("pieces")]


def _extract_words() -> Column:
    return F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+"), 0)


def _join_word_slice(words: Column, start: Column, length: Column) -> Column:
    return F.array_join(F.slice(words, start.cast("int") + 1, length.cast("int")), " ")
