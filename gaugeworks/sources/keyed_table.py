"""Crash-safe, idempotent upserts on plain Parquet."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeworks.session import create_report_df
from gaugeworks.sources import journal, storage

DEFAULT_BUCKETS = 16


def assign_hash_bucket(*keys: Column | str, buckets: int = DEFAULT_BUCKETS) -> Column:
    """Hash-bucket keys that have no natural partitioning. Choose `buckets` so that each is cheap to rewrite."""
    return F.pmod(F.xxhash64(F.lit(0), *keys), F.lit(buckets))


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer Parquet table with one row per key.

    `merge` must reduce rows to one per key, preserve the schema and be independent of batching.
    `partition` derives a non-null number or date from the key, and must not change during the
    table's lifetime. An upsert reads only the affected partitions and rewrites them into a new
    directory. It commits atomically when a journal record references that directory.

    Streams with small, frequent batches should set `max_pending`: a partition then accumulates up to
    that many deltas, which are merged on read, before it is compacted. Directories that the
    latest record doesn't reference may be expired.
    """

    path: str
    merge: Callable[[DataFrame], DataFrame]
    partition: Column
    max_pending: int = 0

    def upsert(self, df: DataFrame, delivery: int | None = None) -> bool:
        """Merge `df` into the table. Return False if the batch ID `delivery` was already applied.

        Omit `delivery` only if the merge is idempotent.
        """
        spark = df.sparkSession
        state = journal.read_latest_record(spark, f"{self.path}/_journal") or {
            "applied": [],
            "folders": {},
        }
        applied_ranges = state["applied"]
        manifest = state["folders"]
        if delivery is not None and any(
            first <= delivery <= last for first, last in applied_ranges
        ):
            return False

        schema = df.schema.toDDL()
        written_partitions = self._write(df, manifest)
        if to_compact := {
            part: manifest.pop(part)
            for part in written_partitions
            if len(manifest[part]) > 1 + self.max_pending
        }:
            self._write(self._stored(spark, schema, to_compact), manifest)
        if delivery is not None:
            is_consecutive = applied_ranges and applied_ranges[-1][1] == delivery - 1
            applied_ranges.append(
                [applied_ranges.pop()[0] if is_consecutive else delivery, delivery]
            )
        journal.append(spark, f"{self.path}/_journal", {**state, "schema": schema})
        return True

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table as of the latest commit."""
        state = journal.read_latest_record(spark, f"{self.path}/_journal")
        if not state:
            raise FileNotFoundError(f"nothing has been delivered to {self.path}")
        stored_df = self._stored(spark, state["schema"], state["folders"])
        return (
            self.merge(stored_df)
            if any(len(data_dirs) > 1 for data_dirs in state["folders"].values())
            else stored_df
        )

    def _write(self, df: DataFrame, manifest: dict[str, list[str]]) -> list[str]:
        """Merge `df` into a new directory, register it in `manifest` and return the partitions written."""
        data_dir = uuid.uuid4().hex
        merged_df = (
            self.merge(df)
            .withColumn("_part", self.partition)
            .hint("rebalance", "_part")
        )
        merged_df.write.partitionBy("_part").parquet(f"{self.path}/{data_dir}")
        entries = storage.list_names(df.sparkSession, f"{self.path}/{data_dir}")
        written_partitions = [
            entry.removeprefix("_part=")
            for entry in entries
            if entry.startswith("_part=")
        ]
        for part in written_partitions:
            manifest.setdefault(part, []).append(data_dir)
        return written_partitions

    def _stored(
        self, spark: SparkSession, schema: str, manifest: dict[str, list[str]]
    ) -> DataFrame:
        paths = [
            f"{self.path}/{data_dir}/_part={part}"
            for part in manifest
            for data_dir in manifest[part]
        ]
        if not paths:
            return create_report_df(spark, [], schema)
        return spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)
