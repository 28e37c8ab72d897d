"""Test price file I/O and the export connector. Malformed lines and fields are synthetic."""

from datetime import date
from decimal import Decimal
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import datasource as ds

from tests.awkward import EXPORT_LINES
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    observation,
    collect_rows,
    make_source_df,
    stopping_at,
    write_sources,
)
from wagebasket.plans import upkeep, upkeep_sql
from wagebasket.sources import export_connector, price_files
from wagebasket.sources.export_connector import ExportWriter, FilterPushdownReader
from wagebasket.sources.export_format import HEADER, TYPES, format_lines, parse
from wagebasket.sources.price_export import FIELDS, parse_lines

ROUND_TRIP_REGIONS = [
    None,
    '"N"',
    'a"b',
    "\\",
    "#",
    "\0",
    "\tN\t",
    "Ž😀",
    " ",
    "﻿",
    "a,b c",
]
INVALID_ROW_CASES = {
    "bad_shape": {"region": "N;S"},
    "line_break": {"region": "N\rS"},
    "altered": {"region": " N"},
    "bad_id": {"outlet": -1},
}

IDS = st.none() | st.integers(0, 10**18 - 1)
ROWS = st.tuples(
    st.none()
    | st.integers(1 - 10**18, 10**18 - 1).map(lambda cents: Decimal(cents).scaleb(-2)),
    *(IDS, st.sampled_from(ROUND_TRIP_REGIONS), st.none() | st.dates(), IDS),
)


def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        [dict(zip(FIELDS, row)) for row in rows], pa.schema(TYPES)
    )


def read_locally(path, *filters: ds.Filter, split_bytes: int = 2**20) -> list[str]:
    reader = FilterPushdownReader({"path": str(path), "split_bytes": split_bytes})
    assert list(reader.pushFilters(list(filters))) == []
    batches = (batch for split in reader.partitions() for batch in reader.read(split))
    return [line for batch in batches for line in batch["raw_line"].to_pylist()]


def test_spark_and_arrow_parsers_agree_on_malformed_lines(spark):
    lines = [line for line in EXPORT_LINES if line is not None]
    lines += [
        f"1;1;N;2010-{month}-{day};1"
        for month in ("00", "02")
        for day in ("00", "28", "99")
    ]
    parsed = pa.table(parse(pa.array(lines)) | {"raw_line": lines})
    assert_same_rows(
        parse_lines(spark.createDataFrame(zip(lines), ["raw_line"])),
        collect_rows(parsed),
    )


@settings(deadline=None)
@given(st.lists(ROWS, max_size=5))
def test_format_and_parse_round_trip(rows):
    assert collect_rows(pa.table(parse(format_lines(to_record_batch(rows))))) == [
        ("loaded", *r) for r in rows
    ]


def test_reads_each_line_once_for_any_split_size(tmp_path, monkeypatch):
    monkeypatch.setattr(export_connector, "CHUNK_BYTES", 11)
    monkeypatch.setattr(export_connector, "_LOOK_AHEAD_BYTES", 3)
    (tmp_path / "a").write_bytes(
        "\n1;2;Ž😀;;\r\n\n\nlone\rreturn\n".encode() + b"\xff no ending"
    )
    for name, text in {"b": "x\n", "empty": "", "_hidden": "no", ".crc": "no"}.items():
        (tmp_path / name).write_text(text)
    expected = sorted(["", "1;2;Ž😀;;", "", "", "lone\rreturn", "� no ending", "x"])
    for split_bytes in range(1, 45):
        assert sorted(read_locally(tmp_path, split_bytes=split_bytes)) == expected


def test_export_preserves_edge_case_values_and_quarantines_invalid_rows(
    spark, tmp_path
):
    valid_rows = [
        observation(n, -0.5, None, region=region)
        for n, region in enumerate(ROUND_TRIP_REGIONS)
    ]
    valid_rows.append(observation(50, None, None, None, None, None))
    invalid_rows = [
        observation(100 + n, 1, **fields)
        for n, fields in enumerate(INVALID_ROW_CASES.values())
    ]
    source = write_sources(
        tmp_path / "source", price_obs=(valid_rows + invalid_rows) * 2
    )
    result_df = upkeep.export_price_files(spark, source, str(tmp_path))
    assert_matches_sql(result_df, upkeep_sql.EXPORT_PRICE_FILES, source)
    rejected_df = price_files.read_rejected(spark, f"{tmp_path}/price_files")
    assert_same_rows(
        rejected_df.select("obs_id", "reason"), enumerate(INVALID_ROW_CASES, 100)
    )


def test_export_fully_overwrites_previous_export(spark, awkward, tmp_path):
    upkeep.export_price_files(spark, awkward, str(tmp_path))
    assert all(
        file.read_text().startswith(f"{HEADER}\n") for file in tmp_path.rglob("*.csv")
    )
    source = write_sources(tmp_path / "source", price_obs=[observation(1, 3)])
    with stopping_at(price_files, "replace_table"):
        upkeep.export_price_files(spark, source, str(tmp_path))
    upkeep.export_price_files(spark, source, str(tmp_path))
    contents_by_partition = {
        file.parent.name: file.read_text() for file in tmp_path.rglob("*.csv")
    }
    assert contents_by_partition == {"year=2010": f"{HEADER}\n3.00;1;N;2010-01-04;1\n"}


def test_filter_results_match_with_and_without_pushdown(spark, awkward, tmp_path):
    upkeep.export_price_files(spark, awkward, str(tmp_path))

    def load_lines_df(through_connector: bool = True, **options):
        with patch.object(price_files, "can_open", return_value=through_connector):
            lines_df = price_files.read_lines(
                spark, f"{tmp_path}/price_files/files", **options
            )
        return lines_df.drop("file_name")

    conditions = [
        "year = 2011",
        "year IS NULL",
        "year IN (2005, 2006, NULL) AND value > 12.5 AND category_code <> 1",
        "date_from <= DATE '2006-01-01' AND region_code IN ('N', 'n') AND value IN (11, 12.00)",
        "true",
    ]
    reused_df = load_lines_df()
    for condition in conditions:
        expected = collect_rows(
            load_lines_df(through_connector=False).filter(condition)
        )
        assert_same_rows(load_lines_df(scanned_once=True).filter(condition), expected)
        assert_same_rows(reused_df.filter(condition), expected)
    expected = collect_rows(reused_df.filter("year = 2011 OR year IS NULL"))
    for through_connector in (True, False):
        assert_same_rows(load_lines_df(through_connector, years=[2011, None]), expected)


def test_year_filter_prunes_partitions(tmp_path):
    writer = ExportWriter({"path": str(tmp_path)})
    days = [date(2010, 5, 1), date(2011, 5, 1), None]
    writer.commit(
        [writer.write([to_record_batch([(None, None, None, day, 1) for day in days])])]
    )
    reader = FilterPushdownReader({"path": str(tmp_path)})
    unsupported_filter = ds.StringContains(("raw_line",), "x")
    assert list(
        reader.pushFilters([ds.GreaterThan(("year",), 2010), unsupported_filter])
    ) == [unsupported_filter]
    assert [
        [file_range.year for file_range in split.value] for split in reader.partitions()
    ] == [[2011]]
    assert read_locally(tmp_path, ds.IsNull(("year",))) == [HEADER, ";;;;1"]


def test_delivery_is_atomic_idempotent_and_discards_uncommitted_attempts(tmp_path):
    for _ in range(2):
        lines_before = read_locally(tmp_path)
        writer = ExportWriter({"path": str(tmp_path), "delivery": "may"})
        _, commit_message = (
            writer.write([to_record_batch([(None, n, None, None, None)])])
            for n in (1, 2)
        )
        assert read_locally(tmp_path) == lines_before
        writer.commit([commit_message])
        assert read_locally(tmp_path) == [HEADER, ";2;;;"]
    assert [entry.name for entry in tmp_path.iterdir()] == ["may"]


def test_delivery_with_invalid_row_fails_without_adding_rows(spark, tmp_path):
    valid_df = make_source_df(
        spark, "price_obs", [observation(1, 2), observation(2, None, None)]
    )
    price_files.deliver(valid_df, str(tmp_path), "good")
    with pytest.raises(Exception, match="can't carry"):
        invalid_df = make_source_df(spark, "price_obs", [observation(3, 2, region="")])
        price_files.deliver(invalid_df, str(tmp_path), "bad")
    loaded_df = price_files.read_lines(spark, str(tmp_path)).filter("status = 'loaded'")
    assert_same_rows(loaded_df.select(*FIELDS), collect_rows(valid_df.select(*FIELDS)))


def test_delivery_guarantees_hold_without_connector(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(price_files, "can_open", lambda path: False)
    rows = [
        observation(n, -0.5, region=region)
        for n, region in enumerate(ROUND_TRIP_REGIONS)
    ]
    rows += [
        observation(50, None, None, None, None, None),
        observation(51, 1, "2011-01-03"),
    ] * 2
    valid_df = make_source_df(spark, "price_obs", rows)
    for name in ("may", "june", "may"):
        price_files.deliver(valid_df, str(tmp_path), name)
    price_files.deliver(valid_df.limit(0), str(tmp_path), "empty")
    with pytest.raises(Exception, match="can't carry"):
        invalid_df = make_source_df(
            spark, "price_obs", [*rows, observation(3, 2, region="")]
        )
        price_files.deliver(invalid_df, str(tmp_path), "bad")
    with pytest.raises(ValueError, match="visible folder"):
        price_files.deliver(valid_df, str(tmp_path), "../outside")
    assert {entry.name for entry in tmp_path.iterdir()} == {"may", "june", "empty"}

    for through_connector in (False, True):
        with patch.object(price_files, "can_open", return_value=through_connector):
            loaded_df = price_files.read_lines(spark, str(tmp_path)).filter(
                "status = 'loaded'"
            )
        assert_same_rows(
            loaded_df.select(*FIELDS), collect_rows(valid_df.select(*FIELDS)) * 2
        )


def test_year_filter_prunes_partitions_without_connector(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(price_files, "can_open", lambda path: False)
    for file in ("may/year=2010/lines.csv", "june/year=2011/not_compressed.csv.gz"):
        (tmp_path / file).parent.mkdir(parents=True)
        (tmp_path / file).write_text(";;;;1\n")
    lines_df = price_files.read_lines(spark, str(tmp_path), years=[2010])
    assert collect_rows(lines_df.select("year", "outlet_id")) == [(2010, 1)]
