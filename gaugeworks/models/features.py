"""Feature assembly, classifier training and label indexing."""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeworks.functions.numeric import present
from gaugeworks.functions.readings import ALERT, MEASUREMENTS, NORMAL, alert_label
from gaugeworks.operators import ordered
from gaugeworks.session import materialize, materialize_table, make_scratch_path

# Declare both classes so the model outputs two probabilities even if one is missing from the training data.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "vals": [NORMAL, ALERT]}}

_BROADCAST_THRESHOLD_BYTES = 32 * 2**20
_BYTES_PER_ENTRY = 64
_SALT_BUCKETS = 16

# A 20-tree forest caches about 200 bytes per training row and rescans them at every tree level.
_ROWS_PER_TASK = 500_000


def build_assembler() -> VectorAssembler:
    """Build the `features` assembler for the three measurements. Nulls become NaN, so no rows are dropped."""
    return VectorAssembler(
        inputCols=list(MEASUREMENTS), outputCol="features", handleInvalid="keep"
    )


@contextmanager
def bounded_partitions(
    rows: DataFrame, task_rows: int = _ROWS_PER_TASK
) -> Iterator[DataFrame]:
    """Yield `rows`, evenly repartitioned and persisted until exit if any partition exceeds `task_rows`.

    Spark splits scans by compressed size, which can put many millions of readings in one task. Repartitioned
    rows are sorted because bootstrap sampling depends on row order, which is nondeterministic after a shuffle.
    """
    total_rows, max_partition_rows = (
        rows.groupBy(F.spark_partition_id())
        .count()
        .agg(F.sum("count"), F.max("count"))
        .first()
    )
    if (max_partition_rows or 0) <= task_rows:
        yield rows
        return
    cores = rows.sparkSession.sparkContext.defaultParallelism
    repartitioned = rows.repartition(
        cores * math.ceil(total_rows / (cores * task_rows))
    ).sortWithinPartitions(*rows.columns)
    try:
        yield repartitioned.persist()
    finally:
        repartitioned.unpersist()


def fit_classifier(classifier: Estimator, usable_readings: DataFrame) -> PipelineModel:
    """Fit an MLlib classifier and return a pipeline that scores raw measurements without a status column.

    The training summary is removed by copying the model or, failing that, saving and reloading it.
    Otherwise it would be sent to every scoring task along with the session, which Spark 4.1 can't
    serialise once any query has used an `Observation`.
    """
    labelled = usable_readings.select(
        *MEASUREMENTS, alert_label().alias("label", metadata=_BINARY_LABEL_METADATA)
    )
    with bounded_partitions(labelled) as training_data:
        model = classifier.fit(build_assembler().transform(training_data)).copy()
    if model.hasSummary:
        path = make_scratch_path(usable_readings.sparkSession, "model")
        model.save(path)
        model = model.load(path)
    return PipelineModel([build_assembler(), model])


def alert_probability() -> Column:
    """Extract the alert class probability from a classifier's `probability` vector."""
    return vector_to_array(F.col("probability"))[1].alias("alert_probability")


def fit_frequency_index(rows: DataFrame, column: str = "status") -> DataFrame:
    """Assign each non-null value a `label` starting at 0.0, ordered by descending count, then code point.

    The index is a table rather than a `StringIndexerModel` because a dirty column can have
    unbounded cardinality.
    """
    counts = materialize(rows.filter(present(column)).groupBy(column).count())
    with_sort_key = counts.withColumn("_order", F.struct(-F.col("count"), column))
    ranked = ordered.scan(
        ordered.split_into_blocks(with_sort_key, [], "_order"),
        [],
        "_order",
        {"rank": ordered.position()},
    )
    return materialize_table(
        ranked.select(column, (F.col("rank") - 1.0).alias("label")), "label-index"
    )


def apply_frequency_index(
    rows: DataFrame, index: DataFrame, broadcast_bytes: int = _BROADCAST_THRESHOLD_BYTES
) -> DataFrame:
    """Add `label` from a fitted index, dropping rows with unseen values.

    The index is broadcast if its estimated size is at most `broadcast_bytes`. Otherwise the join is
    salted to handle skew, since the most frequent value usually accounts for most rows.
    """
    join_key = index.columns[0]
    index_bytes = (
        index.agg(F.sum(F.octet_length(join_key) + _BYTES_PER_ENTRY)).first()[0] or 0
    )
    if index_bytes <= broadcast_bytes:
        joined = rows.join(F.broadcast(index), join_key)
    else:
        salted = rows.withColumn("_salt", F.pmod(F.hash(*rows.columns), _SALT_BUCKETS))
        joined = salted.join(
            index.withColumn("_salt", F.explode(F.lit(list(range(_SALT_BUCKETS))))),
            [join_key, "_salt"],
        )
    return joined.select(*rows.columns, "label")
