"""Exact substring deduplication using word windows bucketed by minimiser."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeworks.llm.rows import deduplicate_by_id, text_bytes, unit_hash
from gaugeworks.llm.words import (
    TokenizedTexts,
    run_start_mask,
    splitmix64_mix,
    split_words,
    text_chunks,
    window_hashes,
)
from gaugeworks.session import get_parallelism

# Larger chunks put more strings into each compressed block, which improves the compression ratio,
# but packing needs about 20x the chunk size in memory.
_PACKING_BYTES = 4 << 20
_COMPRESSION_LEVEL = 6

# Size of the compression dictionary, and the limit on its training sample (5 MB).
_DICTIONARY_BYTES = 256 << 10
_SNIPPETS, _SNIPPET_BYTES = 25_000, 200

# Limits the broadcast array of hot (skewed) minimisers to 32 MB.
_MAX_CROWDED = 4_000_000

# Approximate number of windows sampled to estimate a full bucket's size, accurate to about 10%.
_SKETCHED_WINDOWS = 2_000

# A run is `windows` consecutive windows of a document, the first of which begins at word `start`.
_RUN_COLUMNS = ["doc_id", "start", "windows"]
_RUN_SCHEMA = "doc_id long, start int, windows int"
_PARCEL_SCHEMA = "bucket long, doc_id array<long>, start array<int>, windows array<int>, packed binary"


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = 20,
    minimiser_words: int = 4,
    bucket_windows: int = 500_000,
) -> DataFrame:
    """Remove every word covered by a window of `window_words` words that also occurs earlier.

    Returns `doc_id`, `n_words`, `n_removed` and `text`, the remaining words joined by single spaces.
    Words are split on ASCII whitespace and compared without normalization. "Earlier" means a smaller
    document id, or a lower position in the same document. Duplicates are detected on the original input.

    Null texts have no words, texts shorter than a window keep all their words, and long texts are not
    truncated. Ids are deduplicated by `deduplicate_by_id`, other columns are ignored, and empty input
    returns no rows. The other two parameters only affect performance; see `find_repeated_windows`.
    """
    texts = deduplicate_by_id(docs, "doc_id", "text").select("doc_id", text_bytes())
    duplicates = find_repeated_windows(
        texts, window_words, minimiser_words, bucket_windows
    )
    runs = duplicates.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "windows")).alias("runs")
    )
    schema = "doc_id long, n_words long, n_removed long, text binary"
    cleaned = texts.join(runs, "doc_id", "left").mapInArrow(
        partial(_remove_windows, window_words), schema
    )
    return cleaned.withColumn("text", F.col("text").cast("string"))


def find_repeated_windows(
    texts: DataFrame, window_words: int, minimiser_words: int, bucket_windows: int
) -> DataFrame:
    """Return the runs (`doc_id`, `start`, `windows`) of windows that also occur earlier. `text` must be binary.

    A window's minimiser is the smallest hash of its n-grams of `minimiser_words` words. Identical windows
    share it, as do about nine adjacent windows, which are shuffled to its bucket as one string. Each word
    is therefore shuffled three times instead of twenty. Each bucket sorts about `bucket_windows` windows
    and compares the actual words, so hash collisions cannot cause false positives. Strings are compressed
    with a shared dictionary, because with many buckets each block is too small to compress well on its own.

    Skew is handled in two ways. A very frequent passage is sent to its bucket only once per input chunk;
    its other copies are known duplicates and are partitioned by document. Hot minimisers, those shared by
    too many distinct strings, are detected up front. Their windows are partitioned by a longer minimiser
    or, if that is also hot, individually by the window hash.
    """
    if not 1 <= minimiser_words <= window_words:
        raise ValueError("minimiser_words must be between 1 and window_words")
    spark = texts.sparkSession
    splitter = _MinimiserSplitter(
        window_words, (minimiser_words, (minimiser_words + window_words) // 2)
    )
    sample_mod = max(bucket_windows // _SKETCHED_WINDOWS, 1)
    sketch = texts.select("text").mapInArrow(
        partial(splitter.sketch, sample_mod), "minimiser long, run long, windows long"
    )
    key_sizes = (
        sketch.distinct()
        .rollup("minimiser")
        .agg((F.sum("windows") * sample_mod).alias("windows"))
    )
    heavy_hitters = key_sizes.filter(
        F.col("minimiser").isNull() | (F.col("windows") > bucket_windows)
    )
    heavy_hitters = (
        heavy_hitters.orderBy(F.desc("windows"), "minimiser")
        .limit(_MAX_CROWDED)
        .toArrow()
    )
    total_windows = (pc.max(heavy_hitters["windows"]).as_py() or 0) / len(
        splitter.minimiser_lengths
    )
    hot_keys = spark.sparkContext.broadcast(
        np.sort(heavy_hitters["minimiser"].drop_null().to_numpy().view(np.uint64))
    )

    buckets = max(math.ceil(total_windows / bucket_windows), 4 * get_parallelism(spark))
    dictionary = _build_zstd_dictionary(texts, total_windows)
    # Which copy is sent to the bucket depends on the chunking, so it must be deterministic across task retries.
    sorted_texts = texts.sortWithinPartitions("doc_id")
    blocks = sorted_texts.mapInArrow(
        partial(splitter.parcels, hot_keys, buckets, dictionary), _PARCEL_SCHEMA
    )

    def find_bucket_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _repeats_in_bucket(batches, window_words, dictionary)

    return blocks.groupBy("bucket").applyInArrow(find_bucket_duplicates, _RUN_SCHEMA)


@dataclass(frozen=True)
class _MinimiserSplitter:
    """Splits texts into runs of windows that share a minimiser."""

    window_words: int
    minimiser_lengths: tuple[int, ...]

    def sketch(
        self, sample_mod: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Sample 1 in `sample_mod` runs by hash at each length, yielding their minimiser, hash and window count.

        The sample estimates the distinct strings per minimiser and only affects partitioning.
        """
        for chunk in text_chunks(batches):
            words = split_words(chunk["text"].to_pylist())
            starts, get_minimisers = self._windows(words)
            hashes = get_minimisers(self.window_words)
            for minimisers in map(get_minimisers, self.minimiser_lengths):
                run_starts, windows = _find_window_runs(
                    starts, minimisers, words.bounds
                )
                run_hashes = (
                    splitmix64_mix(hashes[run_starts])
                    ^ hashes[run_starts + windows - 1]
                )
                columns = [
                    minimisers[run_starts].view(np.int64),
                    run_hashes.view(np.int64),
                    windows.clip(max=self.window_words),
                ]
                yield pa.record_batch(columns, ["minimiser", "run", "windows"]).filter(
                    run_hashes % np.uint64(sample_mod) == 0
                )

    def parcels(
        self,
        hot_keys: Broadcast,
        buckets: int,
        dictionary: bytes,
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Yield one row per chunk and bucket, containing its runs and a compressed block of their strings."""
        for large_chunk in text_chunks(batches, _PACKING_BYTES):
            runs = pa.concat_tables(
                self._cut(chunk, hot_keys.value) for chunk in text_chunks([large_chunk])
            )
            if len(runs):
                runs = _clear_duplicate_texts(runs)
                keys = np.where(
                    pc.binary_length(runs["text"]), runs["key"], runs["doc_id"]
                ).view(np.uint64)
                bucket = (splitmix64_mix(keys) % np.uint64(buckets)).astype(np.int64)
                yield _compress_runs(
                    runs.append_column("bucket", pa.array(bucket)).sort_by("bucket"),
                    dictionary,
                )

    def _cut(self, chunk: pa.RecordBatch, hot_keys: np.ndarray) -> pa.Table:
        words = split_words(chunk["text"].to_pylist())
        starts, get_minimisers = self._windows(words)
        keys = get_minimisers(self.minimiser_lengths[0])
        for length in (
            (*self.minimiser_lengths[1:], self.window_words) if len(hot_keys) else ()
        ):
            is_hot = hot_keys.take(np.searchsorted(hot_keys, keys), mode="clip") == keys
            keys = np.where(is_hot, get_minimisers(length), keys)
        run_starts, windows = _find_window_runs(starts, keys, words.bounds)
        starts = starts[run_starts]
        doc_indices = np.searchsorted(words.bounds, starts, "right") - 1
        columns = {
            "doc_id": chunk["doc_id"].to_numpy()[doc_indices],
            "start": (starts - words.bounds[doc_indices]).astype(np.int32),
            "windows": windows.astype(np.int32),
            "text": pa.array(
                words.joined(starts, starts + windows + self.window_words - 1),
                pa.large_binary(),
            ),
            "key": keys[run_starts].view(np.int64),
        }
        return pa.table(columns)

    def _windows(
        self, words: TokenizedTexts
    ) -> tuple[np.ndarray, Callable[[int], np.ndarray]]:
        """Return the window start indices and a function computing their minimisers, up to the window length."""
        hashes = words.hashes()
        starts = words.window_starts(self.window_words)

        def get_minimisers(length: int) -> np.ndarray:
            minima, span = window_hashes(hashes, length), 1
            while step := min(span, self.window_words - length + 1 - span):
                minima = np.minimum(minima[:-step], minima[step:])
                span = span + step
            return minima[starts]

        return starts, get_minimisers


def _find_window_runs(
    starts: np.ndarray, keys: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of adjacent windows with the same key in the same text."""
    is_run_start = run_start_mask(keys) | run_start_mask(
        starts - np.arange(len(starts))
    )
    text_starts = np.searchsorted(starts, bounds)
    is_run_start[text_starts[text_starts < len(starts)]] = True
    run_starts = np.flatnonzero(is_run_start)
    return run_starts, np.diff(run_starts, append=len(starts))


def _clear_duplicate_texts(runs: pa.Table) -> pa.Table:
    """Sort runs in corpus order and clear previously seen strings, since all their windows are duplicates."""
    runs = runs.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    codes = runs["text"].combine_chunks().dictionary_encode().indices.to_numpy()
    text = pc.if_else(
        run_start_mask(np.maximum.accumulate(codes)),
        runs["text"],
        pa.scalar(b"", pa.large_binary()),
    )
    return runs.drop_columns("text").append_column("text", text)


def _build_zstd_dictionary(texts: DataFrame, windows: float) -> bytes:
    """Train a Zstandard dictionary for a corpus of about `windows` windows. It only affects compressed size."""
    # Words average at least five bytes, so this fraction of the documents is enough to fill the sample.
    sampled_texts = texts.filter(
        unit_hash("doc_id") < _SNIPPETS * _SNIPPET_BYTES / max(5 * windows, 1)
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.length("text"), F.lit(1)), F.lit(_SNIPPET_BYTES)
    )
    snippets = F.transform(
        starts, lambda start: F.substring("text", start, _SNIPPET_BYTES)
    )
    sample = (
        sampled_texts.select(F.explode(snippets))
        .distinct()
        .limit(_SNIPPETS)
        .toArrow()[0]
        .to_pylist()
    )
    try:
        trained = zstandard.train_dictionary(
            _DICTIONARY_BYTES, sample, k=_SNIPPET_BYTES, d=8, level=_COMPRESSION_LEVEL
        )
    except zstandard.ZstdError:
        # A corpus too small to train a dictionary on doesn't need one.
        return b""
    return trained.as_bytes()


def _compress_runs(runs: pa.Table, dictionary: bytes) -> pa.RecordBatch:
    buckets = runs["bucket"].to_numpy()
    strings = runs["text"].to_numpy()
    offsets = np.append(np.flatnonzero(run_start_mask(buckets)), len(runs))
    payloads = [b"\n".join(strings[start:stop]) for start, stop in pairwise(offsets)]
    list_cols = {
        name: pa.ListArray.from_arrays(offsets, runs[name].combine_chunks())
        for name in _RUN_COLUMNS
    }
    codec = zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL,
        zstandard.ZstdCompressionDict(dictionary),
        write_dict_id=False,
    )
    return pa.record_batch(
        {
            "bucket": buckets[offsets[:-1]],
            **list_cols,
            "packed": list(map(codec.compress, payloads)),
        }
    )


def _decompress_runs(blocks: pa.RecordBatch, dictionary: bytes) -> pa.Table:
    codec = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    strings = b"\n".join(map(codec.decompress, blocks["packed"].to_pylist())).split(
        b"\n"
    )
    columns = {name: blocks[name].flatten() for name in _RUN_COLUMNS}
    return pa.table({**columns, "text": pa.array(strings, pa.large_binary())})


def _repeats_in_bucket(
    batches: Iterator[pa.RecordBatch], window_words: int, dictionary: bytes
) -> Iterator[pa.RecordBatch]:
    """Yield a bucket's duplicate runs, streaming whole-string duplicates so only distinct strings stay in memory."""
    distinct_runs = []
    for batch in batches:
        runs = _clear_duplicate_texts(
            pa.concat_tables([*distinct_runs, _decompress_runs(batch, dictionary)])
        )
        is_duplicate = pc.equal(pc.binary_length(runs["text"]), 0)
        yield from runs.select(_RUN_COLUMNS).filter(is_duplicate).to_batches()
        distinct_runs = [runs.filter(pc.invert(is_duplicate))]
    for runs in distinct_runs:
        yield _find_duplicate_windows_in_runs(runs, window_words)


def _find_duplicate_windows_in_runs(
    runs: pa.Table, window_words: int
) -> pa.RecordBatch:
    """Find duplicate windows by sorting on hash, then on text where hashes match. `runs` must be in corpus order."""
    words = split_words(runs["text"].to_numpy().tolist())
    starts = words.window_starts(window_words)
    hashes = window_hashes(words.hashes(), window_words)[starts]
    order = np.argsort(hashes)
    is_new_hash = run_start_mask(hashes[order])
    candidates = starts[np.sort(order[~(is_new_hash & np.roll(is_new_hash, -1))])]

    texts = pa.array(
        words.joined(candidates, candidates + window_words), pa.large_binary()
    )
    order = pc.sort_indices(texts).to_numpy()
    duplicates = np.sort(
        candidates[
            order[~run_start_mask(texts.take(order).to_numpy(zero_copy_only=False))]
        ]
    )

    run_indices = np.searchsorted(words.bounds, duplicates, "right") - 1
    run_starts, windows = _find_window_runs(duplicates, run_indices, words.bounds)
    run_indices = run_indices[run_starts]
    start = (
        runs["start"].to_numpy()[run_indices]
        + duplicates[run_starts]
        - words.bounds[run_indices]
    )
    columns = [
        runs["doc_id"].to_numpy()[run_indices],
        start.astype(np.int32),
        windows.astype(np.int32),
    ]
    return pa.record_batch(columns, _RUN_COLUMNS)


def _remove_windows(
    window_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        words = split_words(chunk["text"].to_pylist())
        start, windows = (
            field.to_numpy() for field in chunk["runs"].flatten().flatten()
        )
        span_starts = (
            words.bounds[
                pc.list_parent_indices(pa.concat_arrays([chunk["runs"]])).to_numpy()
            ]
            + start
        )
        start_counts = np.bincount(span_starts, minlength=len(words) + 1)
        end_counts = np.bincount(
            span_starts + windows + window_words - 1, minlength=len(words) + 1
        )
        keep_indices = np.flatnonzero(np.cumsum(start_counts - end_counts)[:-1] == 0)
        bounds = np.searchsorted(keep_indices, words.bounds)
        tokens = pa.LargeListArray.from_arrays(
            bounds, words.spaced().take(keep_indices)
        )
        text = pc.binary_slice(
            pc.binary_join(tokens, pa.scalar(b"", pa.large_binary())), 0, -1
        ).cast(pa.binary())
        columns = [
            chunk["doc_id"],
            words.counts(),
            words.counts() - np.diff(bounds),
            text,
        ]
        yield pa.record_batch(columns, ["doc_id", "n_words", "n_removed", "text"])
