"""A partitioned Parquet table with exactly-once writes for named batches."""

import json
from collections.abc import Callable, Collection
from hashlib import sha256
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, GroupedData, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wagebasket.operators.skew import cluster_parallelism
from wagebasket.storage.files import Folder, NumberedTextStore
from wagebasket.storage.scratch import cached
from wagebasket.storage.tables import replace_partitions

Combine = Callable[[DataFrame, DataFrame], DataFrame]

# Changing this requires rebuilding existing tables.
ID_PARTS = 1024

# Using more salt buckets (slots) than tasks balances the write but produces more files.
SLOTS_PER_TASK = 2


def bucket_by_id_range(id_col: str, range_size: int) -> Column:
    """Bucket IDs by range, so that a batch of consecutive IDs touches few partitions."""
    return F.expr(f"pmod({id_col} DIV {range_size}, {ID_PARTS})")


class _Commit(NamedTuple):
    version: int
    batch: str
    mark: str
    parts: dict[int, dict]


class BatchTable:
    """A crash-safe table that rewrites only the partitions affected by each batch.

    Each partition has two directories. A batch is written to the inactive ones, then published
    atomically by a small commit file that also records the batch as complete. Concurrent writers
    are not supported, and a DataFrame from :meth:`read` stays valid for one subsequent batch.

    ``part`` is the partition expression: a non-null integer expression over the table's columns
    with bounded cardinality, such as a year or :func:`bucket_by_id_range`. It must not change
    during the table's lifetime.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, part: Column):
        self._spark, self._path = spark, path
        self._schema = StructType.fromDDL(schema)
        self._part = part.cast("int")
        self._commits = NumberedTextStore(spark, f"{path}/commits")
        self._earlier_batches = Folder(spark, f"{path}/batches")

    def has(self, batch: str) -> bool:
        """Return whether ``batch`` has been committed."""
        return batch == self._last_commit().batch or self._earlier_batches.has(
            _file_name(batch)
        )

    def mark(self) -> str:
        """Return the latest committed progress marker, or an empty string if there is none."""
        return self._last_commit().mark

    def parts(self) -> list[int]:
        """Return all committed partitions, including those that are now empty."""
        return list(self._last_commit().parts)

    def parts_of(self, rows: DataFrame) -> list[int]:
        """Return the distinct partition values of ``rows``."""
        return rows.agg(F.collect_set(self._part)).first()[0]

    def read(self, parts: Collection[int] | None = None) -> DataFrame:
        """Read the current snapshot, optionally pruned to the partitions in ``parts``."""
        partition_paths = [
            f"{self._path}/rows/part={part}/copy={entry['copy']}"
            for part, entry in self._last_commit().parts.items()
            if entry["has_rows"] and (parts is None or part in parts)
        ]
        return self._spark.read.schema(self._schema).parquet(*partition_paths)

    def merge(
        self, changes_df: DataFrame, merge_fn: Combine, batch: str = "", mark: str = ""
    ) -> None:
        """Overwrite the affected partitions with ``merge_fn(existing_rows, changes_df)``.

        ``changes_df`` must be what the table would contain if this were its only batch. Named
        batches are skipped if already committed. Unnamed batches are always applied, which suits
        idempotent changes.
        """
        if batch and self.has(batch):
            return
        if not self._last_commit().parts:
            self.replace(changes_df, batch=batch, mark=mark)
            return
        with cached(changes_df):
            parts = self.parts_of(changes_df)
            self.replace(merge_fn(self.read(parts), changes_df), parts, batch, mark)

    def upsert(
        self,
        changes_df: DataFrame,
        key: str,
        agg_fn: Callable[[GroupedData], DataFrame],
    ) -> None:
        """Upsert ``changes_df`` into the table. Both must be unique on ``key``.

        ``agg_fn`` combines each key's existing and incoming rows into one. The partition must
        depend only on the key, so that one shuffle serves both the aggregation and the write.
        """
        if not self._last_commit().parts:
            self.replace(changes_df)
            return
        with cached(changes_df):
            parts = self.parts_of(changes_df)
            salted_df = self._in_slots(
                self.read(parts).unionByName(changes_df), parts, [key]
            )
            grouped = salted_df.repartition("part", "slot").groupBy("part", "slot", key)
            self._store(agg_fn(grouped), parts)

    def replace(
        self,
        rows: DataFrame,
        parts: Collection[int] = (),
        batch: str = "",
        mark: str = "",
    ) -> None:
        """Overwrite the partitions present in ``rows`` and truncate any others in ``parts``."""
        salted_df = self._in_slots(rows, parts, self._schema.names)
        self._store(salted_df.hint("rebalance", "part", "slot"), parts, batch, mark)

    def clear(self) -> None:
        """Truncate the table by marking every partition as empty."""
        last_commit = self._last_commit()
        entries = {
            part: entry | {"has_rows": False}
            for part, entry in last_commit.parts.items()
        }
        self._commit(last_commit, entries)

    def follow(self, consumer: str, on_change: Callable[[list[int]], None]) -> None:
        """Call ``on_change`` with the partitions changed since ``consumer`` last succeeded."""
        offsets = NumberedTextStore(self._spark, f"{self._path}/followers/{consumer}")
        (offset, _), commit = offsets.last(), self._last_commit()
        if commit.version > offset:
            on_change(
                [
                    part
                    for part, entry in commit.parts.items()
                    if entry["version"] > offset
                ]
            )
            offsets.add(commit.version, "")

    def _in_slots(
        self, rows: DataFrame, parts: Collection[int], hash_cols: list[str]
    ) -> DataFrame:
        """Salt rows by hash to spread each partition, however large, over its share of tasks."""
        num_slots = -(
            -SLOTS_PER_TASK * cluster_parallelism(self._spark) // max(len(parts), 1)
        )
        shuffle_cols = {
            "part": self._part,
            "slot": F.pmod(F.hash(*hash_cols), num_slots),
        }
        return rows.to(self._schema).withColumns(shuffle_cols)

    def _store(
        self, rows: DataFrame, parts: Collection[int], batch: str = "", mark: str = ""
    ) -> None:
        last_commit = self._last_commit()
        observation = Observation()
        first_copy_parts = [
            part for part, entry in last_commit.parts.items() if entry["copy"] == 0
        ]
        output_df = (
            rows.to(self._schema)
            .withColumn("part", self._part)
            .withColumn("copy", F.col("part").isin(first_copy_parts).cast("int"))
            .observe(observation, F.collect_set("part").alias("parts"))
        )
        replace_partitions(output_df, f"{self._path}/rows", "part", "copy")
        written_parts = set(observation.get["parts"])
        entries = {
            part: {
                "copy": int(part in first_copy_parts),
                "has_rows": part in written_parts,
            }
            for part in written_parts.union(parts)
        }
        self._commit(last_commit, entries, batch, mark)

    def _commit(
        self, previous: _Commit, entries: dict, batch: str = "", mark: str = ""
    ) -> None:
        if previous.batch and not self._earlier_batches.has(_file_name(previous.batch)):
            self._earlier_batches.add_text(_file_name(previous.batch), previous.batch)
        version = previous.version + 1
        updates = {
            part: entry | {"version": version} for part, entry in entries.items()
        }
        self._commits.add(
            version,
            json.dumps([batch, mark or previous.mark, previous.parts | updates]),
        )

    def _last_commit(self) -> _Commit:
        version, commit_json = self._commits.last()
        batch, mark, parts = json.loads(commit_json) if commit_json else ("", "", {})
        return _Commit(
            version, batch, mark, {int(part): entry for part, entry in parts.items()}
        )


def _file_name(batch: str) -> str:
    return sha256(batch.encode()).hexdigest()
