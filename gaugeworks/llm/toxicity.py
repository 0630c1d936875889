"""Toxicity scoring with averaged subword embeddings and a linear softmax classifier."""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeworks.llm.rows import (
    binary_labels,
    deduplicate_by_id,
    sample_per_label,
    valid_text,
)
from gaugeworks.llm.words import (
    concat_ranges,
    splitmix64_mix,
    split_words,
    text_chunks,
    window_hashes,
)

_NGRAM_LENGTHS = range(3, 7)
_BUCKETS = 1 << 21

# Padding words included in every average, so that a single word can't dominate a very short text.
_BLANK_WORDS = 20


@dataclass(frozen=True)
class SubwordClassifier:
    """Binary softmax classifier over hashed n-gram embeddings. N-grams not in `buckets` have zero embeddings."""

    buckets: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `score` and `predicted` (1 if score >= 0.5) for every row, based only on its text.

        The score is the probability of label 1 assuming balanced classes. Null texts and texts without
        words are scored from the bias alone, and long texts are not truncated. Rows are scored
        independently, even with null or duplicate ids. Other columns are ignored, and there is no shuffle.
        """
        texts = docs.select(F.col("doc_id").cast("long"), valid_text())
        scored = texts.mapInArrow(self._scores, "doc_id long, score double")
        return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

    def _scores(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        margins = self.embeddings @ (self.output[:, 1] - self.output[:, 0])
        # Quantize to multiples of a power of two, which sum exactly in any order, so identical texts score the same.
        margins = _scatter(self.buckets, np.round(margins * 2**12) / 2**12)
        for chunk in text_chunks(batches):
            bags = _Bags.of(_word_counts(chunk["text"]))
            scores = _softmax(bags.average(margins), self.bias)
            yield pa.record_batch({"doc_id": chunk["doc_id"], "score": scores})


def fit_subword_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    max_per_label: int = 2_500,
    embedding_dim: int = 8,
    steps: int = 80,
    l1_reg: float = 0.02,
    seed: int = 42,
) -> SubwordClassifier:
    """Jointly train the embeddings and softmax layer on at most `max_per_label` untruncated texts per label.

    Texts are lower-cased and split on whitespace, and surrounding punctuation is stripped from each word.
    A word's vector is the sum of the embeddings of its character 3- to 6-grams, including word boundaries,
    so an unseen misspelling shares most of its vector with the correct word. A text's vector is the
    average of its word vectors. The loss is class-balanced.

    Toxicity depends on only a few words, and there are far more n-grams than examples, so an L1 penalty
    of strength `l1_reg` keeps the embeddings of uninformative n-grams at zero.

    Labels are prepared by `binary_labels` and ids are deduplicated by `deduplicate_by_id`. With a single
    class, the model always predicts that class; with no labels, it scores every text just below 0.5.
    """
    docs = deduplicate_by_id(docs, "doc_id", "text")
    labelled = binary_labels(labels, label_column).join(docs, "doc_id", "left_semi")
    sample = docs.join(
        F.broadcast(sample_per_label(labelled, max_per_label, seed)), "doc_id"
    )
    schema = "doc_id long, label int, words array<struct<word string, count int>>"
    examples = sample.select("doc_id", "label", valid_text()).mapInArrow(
        _build_examples, schema
    )
    examples = (
        examples.withColumn("words", F.sort_array("words")).toArrow().sort_by("doc_id")
    )
    targets = examples["label"].to_numpy()
    if len(np.unique(targets)) < 2:
        bias = np.log(np.bincount(targets, minlength=2) + [1.01, 1])
        return SubwordClassifier(
            np.zeros(0, int),
            np.zeros((0, embedding_dim)),
            np.zeros((embedding_dim, 2)),
            bias,
        )
    return _train_classifier(
        _Bags.of(examples["words"].combine_chunks()),
        targets,
        embedding_dim,
        steps,
        l1_reg,
        seed,
    )


@dataclass(frozen=True)
class _Bags:
    """A bag of words per text and a bag of n-grams per word, as two sparse matrices in COO format."""

    sizes: np.ndarray
    text: np.ndarray
    word: np.ndarray
    count: np.ndarray
    ngram_word: np.ndarray
    ngram: np.ndarray

    @classmethod
    def of(cls, word_counts: pa.ListArray) -> "_Bags":
        text_ids = np.repeat(np.arange(len(word_counts)), word_counts.value_lengths())
        words, counts = word_counts.flatten().flatten()
        words, counts = words.dictionary_encode(), counts.to_numpy()
        sizes = np.bincount(text_ids, counts, len(word_counts)) + _BLANK_WORDS

        padded_words = "".join(f" {word} " for word in words.dictionary.to_pylist())
        char_hashes = splitmix64_mix(
            np.frombuffer(padded_words.encode("utf-32-le"), "<u4").astype(np.uint64)
        )
        lengths = pc.utf8_length(words.dictionary).to_numpy() + 2
        word_ids, ngrams = [], []
        for width in _NGRAM_LENGTHS:
            ngram_counts = np.maximum(lengths - width + 1, 0)
            word_ids.append(np.repeat(np.arange(len(lengths)), ngram_counts))
            hashes = window_hashes(char_hashes, width)[
                concat_ranges(np.cumsum(lengths) - lengths, ngram_counts)
            ]
            ngrams.append((hashes % np.uint64(_BUCKETS)).astype(np.int32))
        return cls(
            sizes,
            text_ids,
            words.indices.to_numpy(),
            counts,
            *map(np.concatenate, (word_ids, ngrams)),
        )

    def average(self, ngram_values: np.ndarray) -> np.ndarray:
        """Sum the n-gram values of each word, then average over the words of each text."""
        word_values = np.bincount(self.ngram_word, ngram_values[self.ngram])
        return (
            np.bincount(self.text, word_values[self.word] * self.count, len(self.sizes))
            / self.sizes
        )

    def spread(self, text_values: np.ndarray) -> np.ndarray:
        """Apply the transpose of `average`, which backpropagates a gradient from texts to n-grams."""
        word_values = np.bincount(
            self.word, (text_values / self.sizes)[self.text] * self.count
        )
        return np.bincount(self.ngram, word_values[self.ngram_word], _BUCKETS)


def _word_counts(texts: pa.Array) -> pa.ListArray:
    words = split_words(pc.utf8_lower(texts).cast(pa.binary()).to_pylist())
    encoded = words.spaced().dictionary_encode()
    vocab = pc.ascii_trim(
        encoded.dictionary.cast(pa.string()), string.punctuation + " "
    )
    pairs, counts = np.unique(
        words.owners() * len(vocab) + encoded.indices.to_numpy(), return_counts=True
    )
    text_ids, word_ids = np.divmod(pairs, max(len(vocab), 1))
    nonempty = pc.binary_length(vocab).to_numpy()[word_ids] > 0
    entries = pa.StructArray.from_arrays(
        [vocab.take(word_ids[nonempty]), counts[nonempty].astype(np.int32)],
        ["word", "count"],
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(text_ids[nonempty], np.arange(len(texts) + 1)), entries
    )


def _build_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        yield chunk.drop_columns("text").append_column(
            "words", _word_counts(chunk["text"])
        )


def _softmax(margins: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """Return the probability of class 1. With two classes, only the difference of their logits matters."""
    return 0.5 + 0.5 * np.tanh((margins + bias[1] - bias[0]) / 2)


def _train_classifier(
    bags: _Bags,
    targets: np.ndarray,
    embedding_dim: int,
    steps: int,
    l1_reg: float,
    seed: int,
) -> SubwordClassifier:
    """Minimize cross-entropy with full-batch Adam, using a proximal step for the L1 penalty.

    Averaging and the output layer are both linear, so they are applied in the cheaper order.
    """
    weights = 0.5 / np.bincount(targets)[targets]
    frequencies = bags.spread(weights)
    buckets = np.flatnonzero(frequencies)
    # Scale each penalty to the approximate gradient noise of an irrelevant n-gram.
    penalties = (l1_reg * np.sqrt((frequencies[buckets] + 1e-4) / len(targets))).astype(
        np.float32
    )

    embeddings = np.zeros((len(buckets), embedding_dim), np.float32)
    output = (
        np.random.default_rng(seed)
        .normal(0, 0.7, (embedding_dim, 2))
        .astype(np.float32)
    )
    bias = np.array([1, -1], np.float32)
    signs = np.array([-1, 1], np.float32)
    embedding_opt = _AdamOptimizer(embeddings, 0.25)
    output_opt = _AdamOptimizer(output, 0.01)
    bias_opt = _AdamOptimizer(bias, 0.1)
    for _ in range(steps):
        direction = output @ signs
        errors = weights * (
            _softmax(bags.average(_scatter(buckets, embeddings @ direction)), bias)
            - targets
        )
        ngram_grads = bags.spread(errors)[buckets].astype(np.float32)
        output_opt.step(np.outer(ngram_grads @ embeddings, signs))
        bias_opt.step(errors.sum() * signs)
        shrinkage = embedding_opt.step(np.outer(ngram_grads, direction)) * np.outer(
            penalties, np.abs(direction)
        )
        embeddings -= np.clip(embeddings, -shrinkage, shrinkage)
    is_nonzero = embeddings.any(axis=1)
    return SubwordClassifier(buckets[is_nonzero], embeddings[is_nonzero], output, bias)


def _scatter(buckets: np.ndarray, values: np.ndarray) -> np.ndarray:
    table = np.zeros(_BUCKETS, np.float32)
    table[buckets] = values
    return table


class _AdamOptimizer:
    """Adam optimizer that updates a single parameter array in place."""

    _MOMENTUM, _MEMORY = 0.8, 0.99

    def __init__(self, values: np.ndarray, learning_rate: float):
        self.values = values
        self.rate = learning_rate
        self.steps = 0
        self.mean = np.zeros_like(values)
        self.square = np.zeros_like(values)

    def step(self, gradient: np.ndarray) -> np.ndarray:
        """Apply one update for `gradient` and return the effective step size of each parameter."""
        self.steps += 1
        self.mean += (1 - self._MOMENTUM) * (gradient - self.mean)
        self.square += (1 - self._MEMORY) * (gradient * gradient - self.square)
        step_sizes = self.rate / (
            np.sqrt(self.square / (1 - self._MEMORY**self.steps)) + 1e-9
        )
        self.values -= step_sizes * self.mean / (1 - self._MOMENTUM**self.steps)
        return step_sizes
