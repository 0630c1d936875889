"""Feature extraction for the content and metadata views used by the quality classifiers."""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeworks.llm.rows import text_bytes
from gaugeworks.llm.words import (
    TokenizedTexts,
    run_start_mask,
    split_words,
    text_chunks,
    window_hashes,
)

# Character classes counted by the content view. All other bytes fall into one additional class.
_CHARACTER_CLASSES = [
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    *string.punctuation,
]
_WORD_BUCKETS, _WORD_LENGTHS = 32, 16
_SOURCE_BUCKETS, _LANGUAGE_BUCKETS = 32, 8

# The number of features in each view.
VIEWS = {
    "content": len(_CHARACTER_CLASSES) + 1 + _WORD_BUCKETS + _WORD_LENGTHS + 3,
    "metadata": _SOURCE_BUCKETS + _LANGUAGE_BUCKETS + 7,
}


def extract_view_features(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and the features of both views, packed as float16; `feature_matrix` unpacks them.

    `content` has the distributions of character classes, hashed words and word lengths, plus the
    repetition rates of words, adjacent words and trigrams. `metadata` does not use the words: it has
    the page's source, language and declared length, plus line layout statistics.
    """
    inputs = docs.select(
        "doc_id",
        text_bytes(),
        F.pmod(F.xxhash64("source"), F.lit(_SOURCE_BUCKETS)).alias("source"),
        F.pmod(F.xxhash64("lang"), F.lit(_LANGUAGE_BUCKETS)).alias("lang"),
        F.greatest(
            F.coalesce(F.col("n_chars").cast("long"), F.length("text")), F.lit(0)
        ).alias("n_chars"),
    )
    return inputs.mapInArrow(
        _featurize_batches, "doc_id long, content binary, metadata binary"
    )


def feature_matrix(rows: pa.Table | pa.RecordBatch, view: str) -> np.ndarray:
    """Unpack one view of `extract_view_features` output into a matrix with one row per document."""
    return (
        np.frombuffer(b"".join(rows[view].to_pylist()), np.float16)
        .reshape(-1, VIEWS[view])
        .astype(np.float64)
    )


def _featurize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        texts = chunk["text"].to_pylist()
        one_hot = [
            np.eye(_SOURCE_BUCKETS)[chunk["source"]] / 10,
            np.eye(_LANGUAGE_BUCKETS)[chunk["lang"]] / 10,
        ]
        metadata = np.column_stack(
            [
                *one_hot,
                np.log1p(chunk["n_chars"]) / 10,
                [_layout_features(text) for text in texts],
            ]
        )
        views = {"content": _content_features(split_words(texts)), "metadata": metadata}
        packed = {
            view: [row.tobytes() for row in matrix.astype(np.float16)]
            for view, matrix in views.items()
        }
        yield pa.record_batch({"doc_id": chunk["doc_id"], **packed})


def _content_features(words: TokenizedTexts) -> np.ndarray:
    n_docs = len(words.counts())
    word_doc_indices = words.owners()
    hashes = words.hashes()

    def count_by_bin(
        doc_indices: np.ndarray, bins: np.ndarray, n_bins: int
    ) -> np.ndarray:
        return np.bincount(
            doc_indices * n_bins + bins, minlength=n_docs * n_bins
        ).reshape(n_docs, n_bins)

    def count_repeats(doc_indices: np.ndarray, values: np.ndarray) -> np.ndarray:
        keys = np.sort(doc_indices.astype(np.uint64) << 44 | values >> 20)
        return np.bincount(
            (keys[~run_start_mask(keys)] >> 44).astype(np.int64), minlength=n_docs
        )

    byte_to_class = np.full(256, len(_CHARACTER_CLASSES), np.uint8)
    for class_index, characters in enumerate(_CHARACTER_CLASSES):
        byte_to_class[list(characters.encode())] = class_index
    byte_doc_indices = np.repeat(
        np.arange(n_docs), np.diff(words.offsets[words.bounds])
    )
    histograms = [
        count_by_bin(
            byte_doc_indices,
            byte_to_class[np.frombuffer(words.data, np.uint8)],
            len(_CHARACTER_CLASSES) + 1,
        ),
        count_by_bin(
            word_doc_indices,
            (hashes % np.uint64(_WORD_BUCKETS)).astype(np.int64),
            _WORD_BUCKETS,
        ),
        count_by_bin(
            word_doc_indices,
            np.minimum(words.lengths(), _WORD_LENGTHS) - 1,
            _WORD_LENGTHS,
        ),
    ]
    trigram_starts = words.window_starts(3)
    repeat_counts = [
        count_repeats(word_doc_indices, hashes),
        count_repeats(
            word_doc_indices[trigram_starts], window_hashes(hashes, 3)[trigram_starts]
        ),
        np.bincount(
            word_doc_indices[
                ~(run_start_mask(hashes) | run_start_mask(word_doc_indices))
            ],
            minlength=n_docs,
        ),
    ]
    frequencies = [
        counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        for counts in histograms
    ]
    return np.column_stack(
        [
            *map(np.sqrt, frequencies),
            np.transpose(repeat_counts / np.maximum(words.counts(), 1)),
        ]
    )


def _layout_features(text: bytes) -> list[float]:
    lines = text.splitlines()
    nonblank = [line for line in map(bytes.strip, lines) if line]
    n_nonblank = max(len(nonblank), 1)
    log_sizes = (
        np.log1p(
            [len(nonblank), len(text) / n_nonblank, max(map(len, nonblank), default=0)]
        )
        / 10
    )
    n_punctuated = sum(line.endswith((b".", b"?", b'"')) for line in nonblank)
    return [
        *log_sizes,
        n_punctuated / n_nonblank,
        1 - len(set(nonblank)) / n_nonblank,
        1 - len(nonblank) / max(len(lines), 1),
    ]
