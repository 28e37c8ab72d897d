"""Test writing, refreshing and reading the marts and other persisted tables."""

import shutil
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.streams import FileStreamSource
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    list_data_files,
    get_executed_operators,
    get_file_scans,
    count_files_read,
    observation,
    report,
    make_revision,
    collect_rows,
    run_sql,
    format_rows,
    make_source_df,
    stopping_at,
    write_sources,
)
from wagebasket.analysis.report import deliver_answer, write_answers
from wagebasket.marts import restatement, wage_price
from wagebasket.marts.incremental import IncrementalMart
from wagebasket.marts.revisions import (
    ReportTable,
    merge_versions,
    original_versions,
    version_table,
)
from wagebasket.plans import marts, marts_sql, questions, questions_sql, upkeep
from wagebasket.plans.study import Study
from wagebasket.sources.ledger import FileLedger
from wagebasket.sources.price_export import read_quarantined_lines
from wagebasket.storage import batch_table
from wagebasket.storage import scratch

CODE_LISTS = {
    "industries": [("A", "Farming"), ("L", "x" * 71)],
    "categories": [(1, "Milk")],
    "regions": [("N", "North")],
}


def test_rebuild_removes_stale_rows_and_staging_files(
    spark, small, awkward, tmp_path, monkeypatch
):
    scratch_dir = tmp_path / "shared"
    marts_dir = tmp_path / "marts"
    monkeypatch.setattr(scratch, "shared_folder", lambda _spark: str(scratch_dir))
    marts.build_marts(spark, small, str(marts_dir))
    with stopping_at(wage_price, "replace_table"):
        marts.build_marts(spark, awkward, str(marts_dir))
    totals_df = marts.build_marts(spark, awkward, str(marts_dir))
    assert_matches_sql(totals_df, marts_sql.BUILD_MARTS, awkward)
    assert sorted(entry.name for entry in marts_dir.iterdir()) == ["gdp", "wage_price"]
    assert not list(scratch_dir.iterdir())


def test_long_branch_name_fails_without_modifying_mart(spark, tmp_path):
    valid_dir = write_sources(
        tmp_path / "good", payroll=[report(1, 100, "A")], **CODE_LISTS
    )
    invalid_dir = write_sources(
        tmp_path / "bad", payroll=[report(1, 100, "L")], **CODE_LISTS
    )
    marts_dir = str(tmp_path / "marts")
    marts.wage_price_mart(spark, valid_dir, marts_dir)
    with pytest.raises(Exception, match="branch is longer than 70 characters"):
        marts.wage_price_mart(spark, invalid_dir, marts_dir)
    assert format_rows(wage_price.read(spark, marts_dir)) == [
        "Farming 2010 100 None None"
    ]
    with pytest.raises(Exception, match="branch is longer than 70 characters"):
        marts.incremental_mart_refresh(spark, invalid_dir)


def test_incremental_refresh_rejects_fully_rebuilt_mart(spark, tmp_path):
    source_dir = write_sources(
        tmp_path / "source", payroll=[report(1, 100)], **CODE_LISTS
    )
    marts.wage_price_mart(spark, source_dir, str(tmp_path))
    with pytest.raises(ValueError, match="fully rebuilt"):
        marts.incremental_mart_refresh(spark, source_dir, str(tmp_path))


def test_branch_lookup_prunes_buckets(spark, small, tmp_path):
    result_df = marts.branch_lookup(spark, small, str(tmp_path))
    assert 0 < count_files_read(result_df) <= len(list_data_files(tmp_path)) / 4
    assert wage_price.lookup(spark, str(tmp_path), ["No such trade"]).isEmpty()


def test_year_filter_prunes_observation_partitions(spark, small, tmp_path):
    observations_df = upkeep.labelled_price_observations(spark, small, str(tmp_path))
    partition_files = list_data_files(tmp_path / "price_observations" / "year=2010")
    assert (
        count_files_read(observations_df.filter("year = 2010"))
        == len(partition_files)
        > 0
    )


def test_answers_depend_only_on_marts_and_are_written_sorted(spark, awkward, tmp_path):
    source_dir = shutil.copytree(awkward, tmp_path / "sources")
    marts.build_marts(spark, str(source_dir), str(tmp_path / "marts"))
    write_sources(source_dir)
    write_answers(spark, str(tmp_path / "marts"), str(tmp_path / "answers"))

    def read_answer(name: str) -> pa.Table:
        return pa.concat_tables(
            map(pq.read_table, sorted(list_data_files(tmp_path / "answers" / name)))
        )

    for name, (_, sql, _) in questions_sql.RESULTS.items():
        assert_same_rows(read_answer(name), collect_rows(run_sql(sql, awkward)))
    gaps = read_answer("industry_price_wage_gap")["diff"].to_pylist()
    assert gaps == sorted(gaps, reverse=True)
    assert_matches_sql(
        spark.table("wage_declines"), questions_sql.WAGE_DECLINES, awkward
    )
    assert_matches_sql(
        spark.table("yearly_wage_price"), questions_sql.YEARLY_WAGE_PRICE, awkward
    )


def test_resumed_refresh_diffs_against_initial_mart(spark, awkward, tmp_path):
    with stopping_at(wage_price, "with_changes"):
        marts.incremental_mart_refresh(spark, awkward, str(tmp_path))
    resumed_df = marts.incremental_mart_refresh(spark, awkward, str(tmp_path))
    assert_matches_sql(resumed_df, marts_sql.INCREMENTAL_MART_REFRESH, awkward)


def test_refreshed_mart_accepts_subsequent_loads(spark, tmp_path):
    reports = [report(1, 100), report(2, 300, loaded_at=datetime(2025, 6, 1))]
    for row_count, expected in [
        (1, "100 unchanged"),
        (2, "200 updated"),
        (2, "200 updated"),
    ]:
        source_dir = write_sources(
            tmp_path / "source", payroll=reports[:row_count], **CODE_LISTS
        )
        mart_df = marts.incremental_mart_refresh(
            spark, source_dir, str(tmp_path / "marts")
        )
        assert format_rows(mart_df, "avg_wage_per_branch", "change") == [expected]


def test_new_files_are_ingested_regardless_of_load_timestamp(spark, tmp_path):
    source_dir = tmp_path / "odd %20name"
    source_dir.mkdir()
    payroll, prices = (
        FileStreamSource(spark, source_dir, name) for name in ("payroll", "price_obs")
    )
    code_lists = [
        make_source_df(spark, name, rows) for name, rows in CODE_LISTS.items()
    ]

    def refresh_and_read() -> list[str]:
        mart = IncrementalMart(spark, str(tmp_path / "marts"), *code_lists)
        mart.advance(*Study(spark, str(source_dir)).tables("payroll", "price_obs"))
        return format_rows(mart.read(), "avg_wage_per_branch", "avg_price_year")

    payroll.deliver(report(1, 100, loaded_at=datetime(2023, 1, 1)))
    prices.deliver(observation(1, 10, loaded_at=datetime(2020, 1, 1)))
    assert refresh_and_read() == ["100 10.00"]
    prices.deliver(observation(2, 20, loaded_at=datetime(2021, 1, 1)))
    assert refresh_and_read() == ["100 15.00"]
    payroll.deliver(report(2, 300, loaded_at=datetime(2011, 1, 1)))
    prices.deliver(observation(3, 60, loaded_at=datetime(2021, 1, 1)))
    with stopping_at(wage_price, "store_years"):
        refresh_and_read()
    assert refresh_and_read() == ["200 30.00"]
    files = list_data_files(tmp_path / "marts")
    assert (
        refresh_and_read() == ["200 30.00"]
        and list_data_files(tmp_path / "marts") == files
    )


def test_ledger_skips_fully_processed_files(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "payroll")
    ledger = FileLedger(spark, str(tmp_path / "ledger"))
    checkpoint, batches = "", []
    for years, cutoff in [
        ([2001], 2005),
        ([2002, 2007], 2005),
        ([], 2003),
        ([], 2009),
        ([], 2009),
    ]:
        if years:
            source.deliver(
                *(report(year, 1, loaded_at=datetime(year, 1, 1)) for year in years)
            )
        tables = {"payroll": Study(spark, str(tmp_path))["payroll"]}
        batch, checkpoint, _ = ledger.plan(checkpoint, tables, datetime(cutoff, 1, 1))
        batches.append(
            (
                format_rows(batch["payroll"], "payroll_id"),
                count_files_read(batch["payroll"]),
            )
        )
    assert batches == [(["2001"], 1), (["2002"], 1), ([], 0), (["2007"], 2), ([], 0)]


def test_overwritten_source_is_reingested_and_stale_years_are_dropped(spark, tmp_path):
    for years in ([2010, 2011], [2011], []):
        reports = [report(year, 100, year=year) for year in years]
        source_dir = write_sources(tmp_path / "source", payroll=reports, **CODE_LISTS)
        mart_df = marts.incremental_mart_refresh(
            spark, source_dir, str(tmp_path / "marts")
        )
        assert_same_rows(mart_df.select("payroll_year"), zip(years))


def test_single_question_reads_only_required_tables(spark, awkward, tmp_path):
    marts_dir = tmp_path / "marts"
    answers_dir = tmp_path / "answers"
    marts.wage_price_mart(spark, awkward, str(marts_dir))
    files = list_data_files(marts_dir)
    with patch.object(wage_price, "read_prices", side_effect=AssertionError):
        deliver_answer(spark, str(marts_dir), str(tmp_path / "wages"), 1)
    deliver_answer(spark, str(marts_dir), str(answers_dir), 2)
    assert [entry.name for entry in answers_dir.iterdir()] == ["purchasing_power"]
    with pytest.raises(FileNotFoundError, match="gdp"):
        deliver_answer(spark, str(marts_dir), str(answers_dir), 5)
    with pytest.raises(ValueError, match="no question 6"):
        deliver_answer(spark, str(marts_dir), str(answers_dir), 6)
    assert list_data_files(marts_dir) == files


def test_wage_panel_is_read_separately_and_is_never_stale(
    spark, small, awkward, tmp_path
):
    marts.wage_price_mart(spark, small, str(tmp_path))
    wages_df = wage_price.read_wages(spark, str(tmp_path))
    assert not any("branch_bucket" in file for file in wages_df.inputFiles())
    assert_matches_sql(wages_df, marts_sql.INDUSTRY_WAGES, small)
    with stopping_at(wage_price, "_wage_panel_path"):
        marts.wage_price_mart(spark, awkward, str(tmp_path))
    wages_df = wage_price.read_wages(spark, str(tmp_path))
    assert_matches_sql(wages_df, marts_sql.INDUSTRY_WAGES, awkward)


def test_price_panel_read_prunes_buckets(spark, small, tmp_path):
    marts.wage_price_mart(spark, small, str(tmp_path))
    wages_df = spark.createDataFrame(
        wage_price.read_wages(spark, str(tmp_path)).toArrow()
    )
    prices_df = wage_price.read_prices(spark, str(tmp_path), wages_df)
    assert 0 < count_files_read(prices_df) <= len(list_data_files(tmp_path)) / 4


def test_views_reflect_republished_data_across_sessions(spark, awkward, tmp_path):
    questions.publish_catalog(spark, awkward, str(tmp_path), "study")
    spark.range(1).write.saveAsTable("study.theirs")
    for name in ("wage_declines", "yearly_wage_price"):
        sql = getattr(questions_sql, name.upper())
        assert_matches_sql(spark.newSession().table(f"study.{name}"), sql, awkward)

    declining_wages = [report(1, 200, year=2009), report(2, 199)]
    source_dir = write_sources(
        tmp_path / "source", payroll=declining_wages, **CODE_LISTS
    )
    questions.publish_catalog(spark, source_dir, str(tmp_path), "study")
    write_sources(tmp_path / "source")
    new_session = spark.newSession()
    declines_df = new_session.table("study.wage_declines")
    assert format_rows(declines_df) == ["Farming 2010 199 2009 200 -0.50 Decrease"]
    assert len(new_session.catalog.listTables("study")) == 5


def test_restatement_logs_changes_between_mart_versions(spark, tmp_path):
    # The second export line is malformed on purpose.
    source_dir = write_sources(
        tmp_path / "source",
        payroll=[report(1, 100, year=2009), report(2, 200), report(3, 50, year=2011)],
        payroll_revisions=[make_revision(1, 1, 1, 120, year=2009)],
        price_export=[(1, "a.csv", "9,5;1;N;2010-02-01;1"), (2, "a.csv", "dear;1;N;;")],
        **CODE_LISTS,
    )
    with stopping_at(restatement, "replace_table"):
        upkeep.restate_mart(spark, source_dir, str(tmp_path))
    assert sorted(
        format_rows(upkeep.restate_mart(spark, source_dir, str(tmp_path)))
    ) == [
        "Farming 2009 None updated 100 120 None None",
        "Farming 2010 Milk inserted None 200 None 9.50",
        "Farming 2010 None deleted 200 None None None",
    ]
    assert "Farming 2009 100 None None" in format_rows(
        wage_price.read(spark, f"{tmp_path}/first")
    )
    assert "Farming 2009 120 None None" in format_rows(
        wage_price.read(spark, f"{tmp_path}/restated")
    )
    quarantined_df = read_quarantined_lines(spark, f"{tmp_path}/price_export")
    assert format_rows(quarantined_df) == ["2 a.csv dear;1;N;; bad_value"]


def test_merge_scans_target_table_once(spark, tmp_path):
    table = version_table(spark, str(tmp_path))
    table.replace(original_versions(make_source_df(spark, "payroll", [report(1, 10)])))
    incoming_df = original_versions(make_source_df(spark, "payroll", [report(2, 20)]))
    assert len(get_file_scans(merge_versions(table.read(), incoming_df))) == 1


class IncrementalMartHarness:
    """Ingests batches into an incremental mart, reopening it each time to simulate a restart."""

    def __init__(self, spark, base_dir: Path):
        self.spark = spark
        self.marts_dir = base_dir / "marts"
        self.code_lists = Study(
            spark, write_sources(base_dir / "lists", **CODE_LISTS)
        ).code_lists

    def open(self) -> IncrementalMart:
        return IncrementalMart(self.spark, str(self.marts_dir), *self.code_lists)

    def offer(self, batch_id: str, payroll=(), prices=()) -> list[str]:
        reports_df = make_source_df(self.spark, "payroll", payroll)
        self.open().take_in(
            batch_id, reports_df, make_source_df(self.spark, "price_obs", prices)
        )
        return sorted(format_rows(self.open().read()))


@pytest.fixture
def loads(spark, tmp_path):
    return IncrementalMartHarness(spark, tmp_path)


def test_batch_rewrites_only_affected_partitions_and_replaces_placeholders(loads):
    initial_rows = loads.offer(
        "a", [report(1, 100, year=2009), report(2, 200), report(3, 5, year=None)]
    )
    assert "Farming 2010 200 None None" in initial_rows
    initial_files = list_data_files(loads.marts_dir / "wage_price")
    assert loads.offer(
        "b", prices=[observation(1, 10), observation(2, 12, "2011-05-05")]
    ) == [
        "Farming 2009 100 None None",
        "Farming 2010 200 Milk 10.00",
        "Farming None None None None",
    ]
    rewritten_files = list_data_files(loads.marts_dir / "wage_price") ^ initial_files
    assert {file.parent.name for file in rewritten_files} == {"payroll_year=2010"}
    assert "Farming 2011 300 Milk 12.00" in loads.offer(
        "c", [report(4, 300, year=2011)]
    )
    assert (
        wage_price.lookup(loads.spark, str(loads.marts_dir), ["FARMING"]).count() == 4
    )


@pytest.mark.parametrize(
    "step, untouched_years", [("replace_table", []), ("replace_partitions", [2011])]
)
def test_retrying_interrupted_batch_is_idempotent(loads, step, untouched_years):
    loads.offer(
        "a", [report(1, 100), *(report(year, 7, year=year) for year in untouched_years)]
    )
    with stopping_at(wage_price, step):
        loads.offer("b", [report(2, 400)])
    untouched_rows = [f"Farming {year} 7 None None" for year in untouched_years]
    for _ in range(2):
        assert loads.offer("b", [report(2, 400)]) == [
            "Farming 2010 250 None None",
            *untouched_rows,
        ]


def test_apply_revisions_shuffles_stored_reports_once(spark, tmp_path):
    table = ReportTable(spark, str(tmp_path))
    table.add_reports(
        make_source_df(spark, "payroll", [report(n, 1) for n in range(500)])
    )
    original_write = batch_table.replace_partitions
    shuffle_row_counts = []

    def record_shuffles_and_write(df, *args):
        exchanges = [
            node for node in get_executed_operators(df) if node.nodeName() == "Exchange"
        ]
        shuffle_row_counts.extend(
            node.metrics().apply("shuffleRecordsWritten").value() for node in exchanges
        )
        original_write(df, *args)

    with patch.object(batch_table, "replace_partitions", record_shuffles_and_write):
        table.apply_revisions(
            make_source_df(spark, "payroll_revisions", [make_revision(1, 7, 1, 9)])
        )
    assert shuffle_row_counts == [501]
    assert format_rows(table.read().filter("value > 1"), "payroll_id", "origin") == [
        "7 updated"
    ]


def test_apply_revisions_handles_out_of_order_and_duplicate_revisions(spark, tmp_path):
    table = ReportTable(spark, str(tmp_path))
    newer = [
        make_revision(1, 1, day=9, change="delete"),
        make_revision(3, 2, 5, 22),
        make_revision(5, 3, 9, 33),
    ]
    older = [
        make_revision(7, 1, 1, 11),
        make_revision(2, 2, 5, 21),
        make_revision(6, 3, day=1, change="delete"),
    ]
    unmatched = [
        make_revision(8, 5, 1, 55),
        make_revision(9, 6, day=1, change="delete"),
    ]
    table.apply_revisions(make_source_df(spark, "payroll_revisions", newer))
    table.add_reports(
        make_source_df(spark, "payroll", [report(n, 10 * n) for n in (1, 2, 3, 4, 4)])
    )
    for revisions in (older + unmatched, older):
        table.apply_revisions(make_source_df(spark, "payroll_revisions", revisions))
    assert sorted(format_rows(table.read(), "payroll_id", "value", "origin")) == [
        "2 22.00 updated",
        "3 33.00 updated",
        "4 40.00 original",
        "5 55.00 inserted",
    ]
