"""The ``price_export`` Spark data source and sink for survey export files.

Usage, after calling :func:`register`::

    spark.read.format("price_export").option("years", "2010,2011").load(folder)
    prices.write.format("price_export").option("delivery", "march").save(folder, mode="append")

Files are opened with Arrow, so they must be on a shared disk, HDFS, S3, Google Cloud or Azure.
"""

import json
import operator
import re
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import ExitStack
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import SparkSession
from pyspark.sql import datasource as ds

from wagebasket.sources.export_format import HEADER, format_lines, parse
from wagebasket.storage.arrow_files import resolve_filesystem

FORMAT = "price_export"
SCHEMA = (
    "file_name string, year int, status string, value decimal(18,2), category_code bigint, "
    "region_code string, date_from date, outlet_id bigint, raw_line string"
)

# Each task reads up to SPLIT_BYTES from one or more files, buffering CHUNK_BYTES at a time.
SPLIT_BYTES = 64 * 2**20
CHUNK_BYTES = 4 * 2**20

# Matches the folder name that Spark uses for null partition values.
NO_YEAR = "__HIVE_DEFAULT_PARTITION__"

_LOOK_AHEAD_BYTES = 2**12
_COMPARISONS = {
    ds.EqualTo: operator.eq,
    ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le,
    ds.GreaterThan: operator.gt,
    ds.GreaterThanOrEqual: operator.ge,
}


def register(spark: SparkSession) -> None:
    """Register the data source with the session and enable filter pushdown.

    Also sets ``spark`` as the thread's active session, because writes resolve formats there.
    """
    spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(PriceExportDataSource)


def validate_delivery_name(delivery: str) -> None:
    """Reject names that readers would skip as hidden or that would allow path traversal."""
    if not re.fullmatch(r"[^\W_][\w.-]*", delivery):
        raise ValueError(f"{delivery!r} can't be the name of a visible folder")


class PriceExportDataSource(ds.DataSource):
    """Reads every line of the files at a path, and appends named deliveries to a folder.

    Each row has the line's ``status``, typed fields and ``file_name``, and the ``year`` of the
    file's ``year=...`` partition. Lines end in LF or CRLF, and invalid UTF-8 bytes are replaced.
    Files and folders whose names start with ``_`` or ``.`` are skipped. Read options:

    * ``split_bytes``: the number of bytes each task reads.
    * ``years``: the partitions to read, such as ``2010,null``. Others are not listed or opened.
    * ``push_filters``: whether to push filters down to prune partitions and rows. Enable it only
      for a DataFrame that is scanned once: Spark 4.1 reuses the filtered reader for later scans.
    """

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> ds.DataSourceReader:
        pushdown_enabled = self.options.get("push_filters", "").lower() == "true"
        return (FilterPushdownReader if pushdown_enabled else ExportReader)(
            self.options
        )

    def writer(self, schema, overwrite: bool) -> ds.DataSourceWriter:
        if overwrite:
            raise ValueError("deliveries can only be appended")
        return ExportWriter(self.options)


class FileSplit(NamedTuple):
    """An input split covering the lines of a file that begin in the byte range ``[start, end)``."""

    file: str
    year: int | None
    start: int
    end: int


class ExportReader(ds.DataSourceReader):
    """Splits the files into equal-sized input partitions, regardless of line boundaries."""

    def __init__(self, options: Mapping[str, str]):
        self._path = options["path"]
        self._split_bytes = int(options.get("split_bytes", SPLIT_BYTES))
        self._on_years = self._on_rows = pc.scalar(True)
        if "years" in options:
            years = json.loads(f"[{options['years']}]")
            self._on_years = pc.field("year").isin(pa.array(years, pa.int32()))

    def partitions(self) -> list[ds.InputPartition]:
        split_groups = [[]]
        remaining_bytes = self._split_bytes
        for file, year, size in self._files():
            start = 0
            while start < size:
                if not remaining_bytes:
                    split_groups.append([])
                    remaining_bytes = self._split_bytes
                end = min(size, start + remaining_bytes)
                split_groups[-1].append(FileSplit(file, year, start, end))
                start, remaining_bytes = end, remaining_bytes - (end - start)
        return list(map(ds.InputPartition, split_groups))

    def read(self, partition: ds.InputPartition) -> Iterator[pa.RecordBatch]:
        filesystem, _ = resolve_filesystem(self._path)
        for file, year, start, end in partition.value:
            with filesystem.open_input_file(file) as stream:
                for offset in range(start, end, CHUNK_BYTES):
                    lines = _read_lines_in_range(
                        stream, offset, min(offset + CHUNK_BYTES, end)
                    )
                    meta = {
                        "file_name": pa.scalar(file),
                        "year": pa.scalar(year, pa.int32()),
                    }
                    columns = {
                        name: pa.repeat(value, len(lines))
                        for name, value in meta.items()
                    }
                    table = pa.table(columns | parse(lines) | {"raw_line": lines})
                    yield from table.filter(self._on_rows).to_batches()

    def _files(self) -> Iterator[tuple[str, int | None, int]]:
        filesystem, root = resolve_filesystem(self._path)
        stack = [(filesystem.get_file_info(root), None)]
        while stack:
            entry, year = stack.pop()
            if year_match := re.fullmatch(r"year=([0-9]{1,9})", entry.base_name):
                year = int(year_match[1])
            if (year_match or entry.is_file) and not self._wants(year):
                continue
            if entry.is_file:
                yield entry.path, year, entry.size
            else:
                children = filesystem.get_file_info(fs.FileSelector(entry.path))
                stack += [
                    (child, year)
                    for child in children
                    if child.base_name[0] not in "_."
                ]

    def _wants(self, year: int | None) -> bool:
        return (
            pa.table({"year": pa.array([year], pa.int32())})
            .filter(self._on_years)
            .num_rows
            > 0
        )


class FilterPushdownReader(ExportReader):
    """Prunes partitions with ``year`` filters and applies other filters before rows reach Spark."""

    def pushFilters(self, filters: list[ds.Filter]) -> Iterable[ds.Filter]:
        for predicate in filters:
            if (condition := _to_arrow_filter(predicate)) is None:
                yield predicate
            elif predicate.attribute == ("year",):
                self._on_years &= condition
            else:
                self._on_rows &= condition


@dataclass
class _ExportCommitMessage(ds.WriterCommitMessage):
    files: list[str]


class ExportWriter(ds.DataSourceArrowWriter):
    """Writes the five fields to ``<delivery>/year=.../``, one file with a header per task and year.

    Tasks write to a hidden staging folder that is renamed on commit, so a delivery is atomic. It
    is skipped if one with the same name already exists. This requires a file system that can
    rename folders. A row that the format can't represent fails the delivery.
    """

    def __init__(self, options: Mapping[str, str]):
        self._path = options["path"]
        self._draft = f"_draft-{uuid.uuid4().hex}"
        self._delivery = options.get("delivery", uuid.uuid4().hex)
        validate_delivery_name(self._delivery)

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _ExportCommitMessage:
        filesystem, root = resolve_filesystem(self._path)
        streams, attempt_id = {}, uuid.uuid4().hex
        with ExitStack() as stack:
            for batch in iterator:
                lines = pc.binary_join_element_wise(format_lines(batch), "", "\n")
                years = pc.year(batch["date_from"]).cast(pa.string()).fill_null(NO_YEAR)
                for year in years.unique().to_pylist():
                    folder = f"{root}/{self._draft}/year={year}"
                    if (file := f"{folder}/_{attempt_id}.csv") not in streams:
                        filesystem.create_dir(folder)
                        streams[file] = stack.enter_context(
                            filesystem.open_output_stream(file)
                        )
                        streams[file].write(f"{HEADER}\n".encode())
                    year_lines = lines.filter(pc.equal(years, year)).cast(pa.binary())
                    streams[file].write(b"".join(year_lines.to_pylist()))
        return _ExportCommitMessage(list(streams))

    def commit(self, messages: list[_ExportCommitMessage]) -> None:
        """Publish the files that tasks reported. Files from failed attempts stay hidden."""
        filesystem, root = resolve_filesystem(self._path)
        if _exists(filesystem, f"{root}/{self._delivery}"):
            self.abort(messages)
            return
        filesystem.create_dir(f"{root}/{self._draft}")
        for file in (file for message in messages for file in message.files):
            folder, _, name = file.rpartition("/")
            filesystem.move(file, f"{folder}/part{name}")
        filesystem.move(f"{root}/{self._draft}", f"{root}/{self._delivery}")

    def abort(self, messages: list[_ExportCommitMessage | None]) -> None:
        """Delete only this write's staging folder."""
        filesystem, root = resolve_filesystem(self._path)
        if _exists(filesystem, f"{root}/{self._draft}"):
            filesystem.delete_dir(f"{root}/{self._draft}")


def _exists(system: fs.FileSystem, path: str) -> bool:
    return system.get_file_info(path).type != fs.FileType.NotFound


def _to_arrow_filter(predicate: ds.Filter) -> pc.Expression | None:
    """Convert a Spark filter to an Arrow expression, or return None if it is unsupported."""
    if type(predicate) in _COMPARISONS:
        return _COMPARISONS[type(predicate)](
            pc.field(*predicate.attribute), predicate.value
        )
    if isinstance(predicate, ds.In):
        return pc.field(*predicate.attribute).isin(
            [v for v in predicate.value if v is not None]
        )
    if isinstance(predicate, ds.IsNull):
        return pc.field(*predicate.attribute).is_null()
    if isinstance(predicate, ds.IsNotNull):
        return pc.field(*predicate.attribute).is_valid()
    return None


def _read_lines_in_range(stream: pa.NativeFile, start: int, end: int) -> pa.Array:
    """Read the complete lines that begin in a byte range, stripping their line endings."""
    offset = _find_line_start(stream, start)
    end_offset = _find_line_start(stream, end)
    text = (
        stream.read_at(end_offset - offset, offset)
        .decode(errors="replace")
        .replace("\r\n", "\n")
    )
    return pc.split_pattern([text.removesuffix("\n")], "\n").flatten()[
        : None if text else 0
    ]


def _find_line_start(stream: pa.NativeFile, at: int) -> int:
    """Return the offset of the first line starting at or after ``at``, or the file size if none."""
    while at and (buffer := stream.read_at(_LOOK_AHEAD_BYTES, at - 1)):
        if b"\n" in buffer:
            return at + buffer.index(b"\n")
        at += len(buffer)
    return min(at, stream.size())
