"""Helpers for building small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession

from gaugeworks.session import create_report_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators also use, for testing name collisions.
CONFLICTING_COLUMNS = "size shard slot offset bin label score kept fingerprint node parent pieces words runs count template".split()

_SYLLABLES = "ka lo mi ra tu ben sor vel din pa ne gu ost ül ré ño".split()


def generate_text(num_words: int, seed: int) -> str:
    """Generate random nonsense words separated by single spaces."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def documents(
    spark: SparkSession, texts: dict | list, partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame from `{id: text}` or `(id, text[, source])` rows, adding conflicting columns."""
    rows = [
        (*row, "web")[:3]
        for row in (texts.items() if isinstance(texts, dict) else texts)
    ]
    rows = [
        (doc_id, text, text and "en", source, text and len(text) or None)
        for doc_id, text, source in rows
    ]
    return add_conflicting_columns(
        create_report_df(spark, rows, DOCUMENT_SCHEMA).repartition(partitions)
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add any `CONFLICTING_COLUMNS` that are missing from `df`."""
    return df.selectExpr(
        "*",
        *(
            f"'extra' AS {name}"
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def find_connected_components(node_ids, edges) -> dict:
    """Find connected components by propagating the minimum label until convergence."""
    labels = {node: node for node in node_ids}
    while any(labels[src] != labels[dst] for src, dst in edges):
        for src, dst in edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels
