"""Tests for scratch storage, table overwrites and incremental batch merges."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import Stopped, list_data_files, settings, format_rows, stopping_at
from wagebasket.operators.lookups import sum_by_key
from wagebasket.storage.batch_table import BatchTable
from wagebasket.storage.files import Folder, NumberedTextStore, TemporaryFolder
from wagebasket.storage.scratch import shared_folder
from wagebasket.storage.tables import read_table, replace_table

SCHEMA = "year int, amount bigint"


def _make_fake_session(master: str, **conf: str):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    assert (
        shared_folder(
            _make_fake_session("yarn", **{"spark.checkpoint.dir": "hdfs:/work"})
        )
        == "hdfs:/work"
    )
    assert shared_folder(_make_fake_session("local[2]")).startswith("file:")
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            shared_folder(_make_fake_session(master))


def test_numbered_text_store_finds_latest_entry_across_subdirectories(spark, tmp_path):
    store = NumberedTextStore(spark, str(tmp_path))
    assert store.last() == (0, "")
    for number in (999, 1000):
        store.add(number, f"text {number}")
    (tmp_path / "000000002").mkdir()
    assert store.last() == (1000, "text 1000")


def test_temporary_folder_cleanup_preserves_sibling_files(spark, tmp_path):
    (tmp_path / "theirs").write_text("kept")
    with pytest.raises(Stopped), TemporaryFolder(spark, str(tmp_path), "work") as path:
        Path(path, "ours").write_text("gone")
        raise Stopped
    assert [entry.name for entry in tmp_path.iterdir()] == ["theirs"]


def test_add_text_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.add_text("note", "první")
    with pytest.raises(FileExistsError):
        folder.add_text("note", "second")
    assert folder.read_text("note") == "první"


def test_replace_table_removes_stale_partitions(spark, tmp_path):
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        for row in [(1, 10), (2, 20)]:
            replace_table(spark.createDataFrame([row], SCHEMA), str(tmp_path), "year")
    assert format_rows(read_table(spark, str(tmp_path), SCHEMA), "year") == ["2"]


def test_read_table_raises_on_incomplete_write(spark, tmp_path):
    (tmp_path / "_temporary").mkdir()
    with pytest.raises(FileNotFoundError):
        read_table(spark, str(tmp_path), SCHEMA)


class YearlyTotalsHarness:
    """Sum amounts per year in a BatchTable, reopening it on every call to simulate a restart."""

    def __init__(self, spark, path):
        self.spark, self.path = spark, path

    @property
    def table(self) -> BatchTable:
        return BatchTable(self.spark, str(self.path), SCHEMA, F.col("year"))

    def add(self, batch_id: str, *rows: tuple) -> None:
        def merge_totals(existing_df, batch_df):
            return sum_by_key(existing_df.union(batch_df), ["year"], ["amount"]).filter(
                "amount != 0"
            )

        self.table.merge(
            self.spark.createDataFrame(rows, SCHEMA), merge_totals, batch_id
        )

    def content(self) -> list[str]:
        return sorted(format_rows(self.table.read()))


@pytest.fixture
def ledger(spark, tmp_path):
    return YearlyTotalsHarness(spark, tmp_path)


def test_merge_is_idempotent_for_arbitrary_batch_ids(ledger):
    assert ledger.content() == []
    for batch_id in ["1", "11", "*", "a/b: [c]@1", "1", "*"]:
        ledger.add(batch_id, (2000, 1))
    assert ledger.content() == ["2000 4"]


def test_merge_rewrites_only_affected_partitions(ledger):
    ledger.add("a", (2000, 1), (2001, 1))
    files_before = list_data_files(ledger.path)
    ledger.add("b", (2001, 1))
    assert {file.parts[-3] for file in list_data_files(ledger.path) ^ files_before} == {
        "part=2001"
    }


def test_large_partition_is_written_by_multiple_tasks_without_aqe(spark, ledger):
    df = spark.range(8000, numPartitions=8).selectExpr("2000 AS year", "id AS amount")
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        ledger.table.replace(df, [2000])
    row_counts = [
        pq.read_metadata(file).num_rows for file in list_data_files(ledger.path)
    ]
    assert sum(row_counts) == 8000 and max(row_counts) < 8000 / 3


def test_emptied_partition_returns_no_stale_rows(ledger):
    for batch_id, amount, expected in [
        ("a", 1, 1),
        ("b", 1, 2),
        ("c", -2, None),
        ("d", 5, 5),
    ]:
        ledger.add(batch_id, (2000, amount))
        assert ledger.content() == ([f"2000 {expected}"] if expected else [])


def test_failure_before_commit_leaves_table_unchanged(ledger):
    ledger.add("a", (2000, 1))
    with stopping_at(Folder, "add_text"):
        ledger.add("b", (2000, 1), (2001, 1))
    assert ledger.content() == ["2000 1"]
    ledger.add("b", (2000, 1), (2001, 1))
    assert ledger.content() == ["2000 2", "2001 1"]


def test_follow_redelivers_changed_partitions_until_consumer_succeeds(ledger):
    def raise_stopped(_partitions):
        raise Stopped

    ledger.add("a", (2000, 1))
    with pytest.raises(Stopped):
        ledger.table.follow("report", raise_stopped)
    received = []
    for batch_id, year in [("b", 2001), ("b", 2001), ("c", 2002)]:
        ledger.add(batch_id, (year, 1))
        ledger.table.follow("report", received.append)
    assert [sorted(partitions) for partitions in received] == [[2000, 2001], [2002]]
