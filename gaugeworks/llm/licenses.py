"""Detect license notices using an exact set-containment join between text blocks and templates."""

import math
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeworks.llm.rows import deduplicate_by_id, text_bytes
from gaugeworks.llm.words import (
    LOWER_ALPHANUMERIC,
    TokenizedTexts,
    run_start_mask,
    split_words,
    text_chunks,
)
from gaugeworks.session import materialize_table, create_report_df

# Exact-match phrases that identify a license, mapped to their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Standard notices and opening sentences of common public licenses, mapped to their labels.
TEMPLATES = {
    "Licensed under the Apache License, Version 2.0": "apache-2.0",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met": "bsd",
    "Licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
    "Licensed under CC BY-NC 4.0": "cc-by-nc",
    "Creative Commons Attribution-NonCommercial 4.0 International License": "cc-by-nc",
    "Licensed under CC BY-SA 4.0": "cc-by-sa",
    "Creative Commons Attribution-ShareAlike 4.0 International License": "cc-by-sa",
    "CC0 1.0 Universal Public Domain Dedication": "cc0",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
    "Public License as published by the Free Software Foundation": "gpl",
    "Licensed under the GNU General Public License, version 3": "gpl-3.0",
    "Released under the MIT License": "mit",
    "Licensed under the MIT License": "mit",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the Software), to deal in the Software without restriction": "mit",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0": "mpl-2.0",
    "This is free and unencumbered software released into the public domain": "unlicense",
}

_SCAN_SCHEMA = (
    "doc_id long, n_words long, places array<struct<word long, label string>>,"
    " blocks array<struct<stride long, word long, tokens array<long>>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, str] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = 0.9,
) -> DataFrame:
    """Find exact occurrences of `phrases` and text blocks whose template containment is at least `threshold`.

    Returns `doc_id`, `n_words`, phrase matches in `places` (`word`, `label`) and template matches in
    `matches` (`word`, `label`, `containment`), both sorted by `word`, the zero-based start offset. Words
    are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.

    Containment is the fraction of a template's distinct words that occur in a block, so matching
    tolerates minor rewording, reordering and comment markers. A template's stride is its length
    rounded up to a power of two. Blocks are sliding windows two strides long that start at every
    multiple of the stride, so any template-length passage fits entirely within one block.

    Tokens are sorted by ascending corpus frequency. A block can only reach the threshold if it has
    enough tokens (length filter), its prefix shares a token with the template's (prefix filter), and
    enough tokens follow that one on both sides (positional filter). These filters have no false
    negatives, and the remaining pairs are verified. Only the templates are broadcast; no text is shuffled.

    Null texts and texts with no words never match, and long texts are not truncated. A phrase or template
    with no words raises `ValueError`. Rows are deduplicated with `deduplicate_by_id`, other columns are
    ignored, and empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    texts = deduplicate_by_id(docs, "doc_id", "text").select("doc_id", text_bytes())
    vocabulary = _sort_tokens_by_frequency(
        texts,
        sorted({token for text in [*templates, *phrases] for token in _tokenize(text)}),
    )
    ranks = {token: rank for rank, token in enumerate(vocabulary)}
    encoded = {
        text: [ranks[token] for token in _tokenize(text)]
        for text in [*templates, *phrases]
    }
    encoded_templates = [
        _Template.of(label, encoded[text], threshold)
        for text, label in templates.items()
    ]
    scanner = _LicenseScanner(
        _with_trailing_spaces(vocabulary),
        [(encoded[text], label) for text, label in phrases.items()],
        encoded_templates,
    )

    scanned = materialize_table(
        texts.mapInArrow(scanner.scan, _SCAN_SCHEMA), "license-blocks"
    )
    matches = _containment_join(
        scanned.select("doc_id", F.inline("blocks")), encoded_templates
    ).groupBy("doc_id")
    matches = matches.agg(
        F.sort_array(F.collect_set(F.struct("word", "label", "containment"))).alias(
            "matches"
        )
    )
    result = scanned.drop("blocks").join(matches, "doc_id", "left")
    return result.withColumns(
        {"places": F.sort_array("places"), "matches": F.coalesce("matches", F.array())}
    )


@dataclass(frozen=True)
class _Template:
    """A template's distinct tokens as frequency ranks, rarest first, and the overlap required for a match."""

    label: str
    stride: int
    tokens: list[int]
    needed: int

    @classmethod
    def of(cls, label: str, ranks: list[int], threshold: float) -> "_Template":
        tokens = sorted(set(ranks))
        return cls(
            label,
            1 << (len(ranks) - 1).bit_length(),
            tokens,
            math.ceil(round(threshold * len(tokens), 9)),
        )

    def prefix(self) -> list[int]:
        """Return the rarest tokens, at least one of which must occur in any matching block."""
        return self.tokens[: len(self.tokens) - self.needed + 1]


@dataclass(frozen=True)
class _LicenseScanner:
    """Extracts exact phrase matches and candidate blocks for template matching."""

    vocabulary: pa.Array
    phrases: list[tuple[list[int], str]]
    templates: list[_Template]

    def scan(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            words = split_words(chunk["text"].to_pylist(), LOWER_ALPHANUMERIC)
            ranks = (
                pc.index_in(words.spaced(), self.vocabulary)
                .fill_null(len(self.vocabulary))
                .to_numpy()
            )
            row_indices = words.owners()
            phrase_matches = [[] for _ in range(len(chunk))]
            blocks = [[] for _ in range(len(chunk))]
            for phrase, label in self.phrases:
                for start in _find_phrase_starts(phrase, ranks, row_indices):
                    phrase_matches[row_indices[start]].append(
                        (start - words.bounds[row_indices[start]], label)
                    )
            for stride in sorted({template.stride for template in self.templates}):
                for start, tokens in self._blocks(stride, words, ranks, row_indices):
                    blocks[row_indices[start]].append(
                        (stride, start - words.bounds[row_indices[start]], tokens)
                    )
            match_type = pa.struct({"word": pa.int64(), "label": pa.string()})
            block_type = pa.struct(
                {
                    "stride": pa.int64(),
                    "word": pa.int64(),
                    "tokens": pa.list_(pa.int64()),
                }
            )
            list_columns = pa.array(phrase_matches, pa.list_(match_type)), pa.array(
                blocks, pa.list_(block_type)
            )
            yield pa.record_batch(
                [chunk["doc_id"], words.counts(), *list_columns],
                ["doc_id", "n_words", "places", "blocks"],
            )

    def _blocks(
        self,
        stride: int,
        words: TokenizedTexts,
        ranks: np.ndarray,
        row_indices: np.ndarray,
    ) -> Iterator[tuple]:
        """Yield the start offset and template tokens of blocks that pass the loosest length and prefix filters."""
        templates = [
            template for template in self.templates if template.stride == stride
        ]
        n_ranks = len(self.vocabulary) + 1
        in_template = np.isin(
            np.arange(n_ranks),
            [token for template in templates for token in template.tokens],
        )
        in_prefix = np.isin(
            np.arange(n_ranks),
            [token for template in templates for token in template.prefix()],
        )

        hits = np.flatnonzero(in_template[ranks])
        positions = hits - words.bounds[row_indices[hits]]
        keys = (hits - positions % stride) * n_ranks + ranks[hits]
        keys = np.sort(
            np.concatenate([keys, keys[positions >= stride] - stride * n_ranks])
        )
        starts, tokens = np.divmod(keys[run_start_mask(keys)], n_ranks)
        offsets = np.flatnonzero(run_start_mask(starts))
        sizes = np.diff(offsets, append=len(starts))
        is_candidate = np.logical_or.reduceat(in_prefix[tokens], offsets) & (
            sizes >= min(template.needed for template in templates)
        )
        for offset, size in zip(offsets[is_candidate], sizes[is_candidate]):
            yield starts[offset], tokens[offset : offset + size]


def _containment_join(blocks: DataFrame, templates: list[_Template]) -> DataFrame:
    """Join blocks to templates on prefix tokens, apply the length and positional filters, and verify the overlap."""
    spark = blocks.sparkSession
    postings = [
        (
            template.stride,
            token,
            template_id,
            len(template.tokens) - position,
            template.needed,
        )
        for template_id, template in enumerate(templates)
        for position, token in enumerate(template.prefix())
    ]
    postings = create_report_df(
        spark,
        postings,
        "stride long, token long, template int, template_rest int, needed int",
    )
    token_sets = [
        (template_id, template.label, template.tokens)
        for template_id, template in enumerate(templates)
    ]
    token_sets = create_report_df(
        spark, token_sets, "template int, label string, wanted array<long>"
    )

    size = F.size("tokens")
    min_overlap = min((template.needed for template in templates), default=1)
    probes = blocks.select(
        "*",
        F.posexplode(F.slice("tokens", 1, size - min_overlap + 1)).alias(
            "position", "token"
        ),
    )
    candidates = (
        probes.join(F.broadcast(postings), ["stride", "token"])
        .filter(size >= F.col("needed"))
        .filter(F.least(size - F.col("position"), "template_rest") >= F.col("needed"))
    )
    overlap = F.size(F.array_intersect("tokens", "wanted"))
    verified = candidates.join(F.broadcast(token_sets), "template").filter(
        overlap >= F.col("needed")
    )
    return verified.select(
        "doc_id", "word", "label", (overlap / F.size("wanted")).alias("containment")
    )


def _sort_tokens_by_frequency(texts: DataFrame, tokens: list[bytes]) -> list[bytes]:
    """Sort `tokens` by ascending corpus frequency. Other tokens cannot affect an overlap, so they are not counted."""
    counts = texts.select("text").mapInArrow(
        partial(_count_tokens, _with_trailing_spaces(tokens)), "token long, count long"
    )
    counts = Counter(dict(counts.groupBy("token").sum("count").collect()))
    return [
        tokens[token_id]
        for token_id in sorted(range(len(tokens)), key=counts.__getitem__)
    ]


def _count_tokens(
    tokens: pa.Array, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(len(tokens), np.int64)
    for chunk in text_chunks(batches):
        words = split_words(chunk["text"].to_pylist(), LOWER_ALPHANUMERIC)
        counts += np.bincount(
            pc.index_in(words.spaced(), tokens).drop_null().to_numpy(),
            minlength=len(tokens),
        )
    yield pa.record_batch(
        {"token": np.flatnonzero(counts), "count": counts[counts > 0]}
    )


def _find_phrase_starts(
    phrase: list[int], ranks: np.ndarray, row_indices: np.ndarray
) -> np.ndarray:
    starts = np.flatnonzero(ranks[: max(len(ranks) - len(phrase) + 1, 0)] == phrase[0])
    for offset, rank in enumerate(phrase):
        starts = starts[
            (ranks[starts + offset] == rank)
            & (row_indices[starts + offset] == row_indices[starts])
        ]
    return starts


def _tokenize(text: str) -> list[bytes]:
    tokens = text.encode().translate(LOWER_ALPHANUMERIC).split()
    if not tokens:
        raise ValueError(f"{text!r} has no words")
    return tokens


def _with_trailing_spaces(tokens: list[bytes]) -> pa.Array:
    return pa.array([token + b" " for token in tokens], pa.large_binary())
