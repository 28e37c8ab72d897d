"""Split large archives into byte ranges that tasks can read in parallel.

Split offsets are arbitrary, and the first valid record after one may be embedded in another
record's payload. Each range must therefore start where the previous one ends, which is only known
after reading it. All ranges are scanned in parallel from their split offsets. A range's first record
almost always lines up with the end of the previous range; if not, the range is rescanned from the
correct offset.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagebasket.llm.batches import map_column
from wagebasket.llm.gzip_members import FileBytes
from wagebasket.llm.warc_records import Gap, Record, recover_records
from wagebasket.storage.arrow_files import resolve_filesystem


class ByteRange(NamedTuple):
    """A file split covering the entries that begin in ``[start, stop)``."""

    file: str
    start: int
    stop: int

    def entries(self) -> Iterator[Record | Gap]:
        """Stream this range's records and gaps from the file."""
        filesystem, path = resolve_filesystem(self.file)
        with filesystem.open_input_file(path) as file:
            yield from recover_records(FileBytes(file), self.start, self.stop)

    def extent(self) -> tuple[int, int]:
        """Return the first record's offset and the last entry's end. Each defaults to ``start``."""
        first_offset, end = None, self.start
        for entry in self.entries():
            if first_offset is None and isinstance(entry, Record):
                first_offset = entry.offset
            end = entry.offset + entry.length
        return self.start if first_offset is None else first_offset, end


def plan_task_ranges(
    spark: SparkSession, file_sizes: Mapping[str, int], range_bytes: int
) -> DataFrame:
    """Run :func:`resolve_ranges` with distributed scans and return one range per partition.

    Only range bounds are collected, and there are fewer of them than the splits Spark would plan.
    """

    def parallelize_ranges(ranges: Sequence[ByteRange]) -> DataFrame:
        ranges_df = spark.createDataFrame(ranges, "file string, start long, stop long")
        return ranges_df.repartitionByRange(len(ranges), "file", "start")

    def compute_extents(ranges: list[dict]) -> Iterator[tuple[int, int]]:
        return (ByteRange(**row).extent() for row in ranges)

    def scan_ranges(ranges: list[ByteRange]) -> Iterator[tuple[ByteRange, int, int]]:
        bounds = F.struct(*ByteRange._fields)
        result_schema = "first long, end long"
        extents = map_column(
            parallelize_ranges(ranges),
            ByteRange._fields,
            bounds,
            compute_extents,
            result_schema,
        )
        return ((ByteRange(*row[:3]), *row[3:]) for row in extents.collect())

    return parallelize_ranges(resolve_ranges(file_sizes, range_bytes, scan_ranges))


def resolve_ranges(
    file_sizes: Mapping[str, int],
    range_bytes: int,
    scan_ranges: Callable[[list[ByteRange]], Iterable[tuple[ByteRange, int, int]]],
) -> list[ByteRange]:
    """Return ranges that yield the same records as reading each file sequentially.

    ``scan_ranges`` returns each range with its :meth:`ByteRange.extent`. The last range of a file is
    never scanned.
    """
    end_offsets: dict[ByteRange, int] = {}
    while True:
        ranges = []
        for file, size in file_sizes.items():
            offset = 0
            for stop in [*range(range_bytes, size, range_bytes), size]:
                if offset < stop:
                    ranges.append(ByteRange(file, offset, stop))
                    offset = end_offsets.get(ranges[-1], stop)
        unresolved = [
            r for r in ranges if r not in end_offsets and r.stop < file_sizes[r.file]
        ]
        if not unresolved:
            return ranges
        for scanned, first_offset, end in scan_ranges(unresolved):
            end_offsets[scanned] = end_offsets[scanned._replace(start=first_offset)] = (
                end
            )
