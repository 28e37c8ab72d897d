"""Track incremental ingestion of growing source tables with per-file watermarks."""

import json
import re
from collections import defaultdict
from collections.abc import Mapping
from datetime import datetime
from hashlib import sha256
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagebasket.storage.files import Folder

# Watermarks are load timestamps in ISO format. These sentinels sort before and after all others.
_NOTHING = ""
_EVERYTHING = datetime.max.isoformat()


class IncrementalBatch(NamedTuple):
    """The new ``rows`` of each table, and the checkpoint id (``mark``) to commit with them.

    If ``starts_over`` is true, the batch is a full refresh that replaces all ingested rows.
    """

    rows: dict[str, DataFrame]
    mark: str
    starts_over: bool


class FileLedger:
    """Records the size, modification time and ingestion watermark of each source file.

    Each state is stored under its own checkpoint id and takes effect only once the caller commits
    that id together with the rows. The file list is the same size as Spark's own scan listing.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def plan(
        self, checkpoint_id: str, tables: Mapping[str, DataFrame], until: datetime
    ) -> IncrementalBatch:
        """Return the rows loaded before ``until`` and not yet ingested as of ``checkpoint_id``.

        A non-empty table that isn't file-backed has no history and always forces a full refresh.
        """
        versions = {name: _get_file_versions(table) for name, table in tables.items()}
        has_checkpoint = checkpoint_id.isalnum() and self._folder.has(checkpoint_id)
        prev_state = (
            json.loads(self._folder.read_text(checkpoint_id)) if has_checkpoint else {}
        )
        files_unchanged = all(
            versions[name].get(file) == version
            for name, entries in prev_state.items()
            for file, (version, _) in entries.items()
        )
        if not files_unchanged or not all(
            versions[name] or tables[name].isEmpty() for name in tables
        ):
            prev_state = {}

        new_rows = {}
        state = {}
        cutoff = until.isoformat(timespec="microseconds")
        for name, table in tables.items():
            prev_watermarks = {
                file: watermark
                for file, (_, watermark) in prev_state.get(name, {}).items()
            }
            watermarks = {
                file: prev_watermarks.get(file, _NOTHING) for file in versions[name]
            }
            is_new = _is_new(watermarks, cutoff) if prev_watermarks else F.lit(True)
            new_rows[name] = table.filter(is_new & _is_loaded_before(cutoff))
            state[name] = {
                file: (versions[name][file], max(watermarks[file], cutoff))
                for file in watermarks
            }
        state_json = json.dumps(state, sort_keys=True)
        new_checkpoint_id = sha256(state_json.encode()).hexdigest()
        if not self._folder.has(new_checkpoint_id):
            self._folder.add_text(new_checkpoint_id, state_json)
        return IncrementalBatch(new_rows, new_checkpoint_id, starts_over=not prev_state)


def _get_file_versions(table: DataFrame) -> dict[str, str]:
    """Return the size and modification time of each input file without opening it."""
    paths = [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(file))
        for file in table.inputFiles()
    ]
    version = F.concat_ws(" ", "length", F.unix_micros("modificationTime"))
    listing = table.sparkSession.read.load(paths, "binaryFile")
    return dict(listing.select("_metadata.file_path", version).collect())


def _is_new(watermarks: Mapping[str, str], cutoff: str) -> Column:
    """Match rows not yet ingested. The path filter lets Spark prune fully ingested files."""
    pending_files = defaultdict(list)
    for file, watermark in watermarks.items():
        if watermark < cutoff:
            pending_files[watermark].append(file)
    file = F.col("_metadata.file_path")
    is_unprocessed = F.lit(False)
    for watermark, files in pending_files.items():
        is_unprocessed |= file.isin(files) & ~_is_loaded_before(watermark)
    return (
        file.isin([name for files in pending_files.values() for name in files])
        & is_unprocessed
    )


def _is_loaded_before(timestamp: str) -> Column:
    if timestamp in (_NOTHING, _EVERYTHING):
        return F.lit(timestamp == _EVERYTHING)
    return F.col("loaded_at") < F.lit(timestamp).cast("timestamp_ntz")
