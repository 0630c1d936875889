"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeworks.session import materialize_table

# Each group is split into 2 ** _BIN_BITS hash bins so that its offsets are computed across tasks.
_BIN_BITS = 10


def text_bytes() -> Column:
    """Return the `text` column as UTF-8 bytes, treating null as empty."""
    return _text_or_empty().cast("binary").alias("text")


def valid_text() -> Column:
    """Return the `text` column with null as empty and invalid UTF-8 replaced, for character-level processing."""
    return F.make_valid_utf8(_text_or_empty()).alias("text")


def unit_hash(*columns: Column | str) -> Column:
    """Hash `columns` to a deterministic, uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def deduplicate_by_id(df: DataFrame, key: str, *columns: str) -> DataFrame:
    """Return `key` (cast to long) and `columns`, with exactly one row per id.

    Rows with a null id can't be referenced and are dropped. For duplicate ids, the greatest
    row ordered by `columns` is kept. Only rows with duplicate ids are aggregated.
    """
    df = df.select(F.col(key).cast("long"), *columns).filter(F.col(key).isNotNull())
    duplicate_ids = (
        df.groupBy(key).agg(F.count("*").alias("rows")).filter("rows > 1").select(key)
    )
    if not duplicate_ids.count():
        return df
    duplicate_ids = materialize_table(duplicate_ids, "repeated-ids")
    deduplicated = (
        df.join(duplicate_ids, key, "left_semi")
        .groupBy(key)
        .agg(F.max(F.struct(*columns)).alias("row"))
    )
    return df.join(duplicate_ids, key, "left_anti").unionByName(
        deduplicated.select(key, "row.*")
    )


def with_offsets(
    df: DataFrame, group_column: str, weight_column: str, seed: int = 0
) -> DataFrame:
    """Add `offset`, the exclusive running sum of `weight_column` per group, in a seeded order of unique `doc_id`s.

    To avoid processing a whole group in one task, hash bins are totalled first and the running sum
    is then computed within each bin. `df` is read twice.
    """
    sort_key = F.xxhash64("doc_id", F.lit(seed))
    binned = df.withColumn("bin", F.shiftright(sort_key, 64 - _BIN_BITS))
    bin_offset = F.sum("total").over(
        Window.partitionBy(group_column).orderBy("bin")
    ) - F.col("total")
    bin_totals = binned.groupBy(group_column, "bin").agg(
        F.sum(weight_column).alias("total")
    )
    bin_window = (
        Window.partitionBy(group_column, "bin")
        .orderBy(sort_key, "doc_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        binned.join(
            bin_totals.select(group_column, "bin", bin_offset.alias("offset")),
            [group_column, "bin"],
        )
        .withColumn(
            "offset",
            F.col("offset")
            + F.sum(weight_column).over(bin_window)
            - F.col(weight_column),
        )
        .drop("bin")
    )


def binary_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return `doc_id` and `label` for documents labelled 0 or 1, dropping other values and conflicting labels."""
    valid_labels = labels.select(
        "doc_id", F.col(column).cast("double").alias("label")
    ).filter("label IN (0, 1)")
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .filter("label IN (0, 1)")
    )
    return consistent_labels.select("doc_id", F.col("label").cast("int"))


def sample_per_label(labelled: DataFrame, max_per_label: int, seed: int) -> DataFrame:
    """Sample at most `max_per_label` rows per label by `doc_id` hash, so the result is safe to broadcast.

    `weight` is the number of labelled rows that each sampled row represents.
    """
    labelled = materialize_table(labelled, "labels")
    label_counts = dict(labelled.groupBy("label").count().collect())
    sample_key = unit_hash("doc_id", F.lit(seed))

    def sample_label(label: int) -> DataFrame:
        total = label_counts.get(label, 1)
        # Prefilter to about twice the sample size to keep the final top-k small at any scale.
        candidates = labelled.filter(
            (F.col("label") == label) & (sample_key < (2 * max_per_label + 100) / total)
        )
        return (
            candidates.orderBy(sample_key, "doc_id")
            .limit(max_per_label)
            .withColumn("weight", F.lit(max(total / max_per_label, 1.0)))
        )

    return sample_label(0).unionByName(sample_label(1))


def _text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))
