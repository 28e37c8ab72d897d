"""Tests that streaming matches batch results regardless of arrival order, batching and restarts."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward import generate_edge_case_tables
from tests.streams import FileStreamSource, stopping_after_a_batch
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    list_data_files,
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
from wagebasket.marts import panels
from wagebasket.plans import streams, streams_sql
from wagebasket.plans.details_sql import CLEAN_PRICES
from wagebasket.plans.study import Study
from wagebasket.storage.files import Folder
from wagebasket.streaming import prices
from wagebasket.streaming.feeds import replay
from wagebasket.streaming.first_deliveries import first_deliveries
from wagebasket.streaming.load_volumes import LoadVolumes
from wagebasket.streaming.prices import LatestPrices, PriceWageAlerts, QuarterlyPrices
from wagebasket.streaming.report_revisions import ReportRevisions
from wagebasket.streaming.silent_outlets import SilentOutlets
from wagebasket.streaming.survey_rounds import SurveyRounds
from wagebasket.streaming.wages import IndustryWages, RevisedWages, WagePriceMart

# Job class -> (streamed source names, static input factory, reference SQL for the final result).
STREAM_JOBS = {
    IndustryWages: (
        ["payroll"],
        lambda s: [s["industries"]],
        streams_sql.STREAM_INDUSTRY_WAGES,
    ),
    RevisedWages: (
        ["payroll_revisions"],
        lambda s: s.tables("industries", "payroll"),
        streams_sql.STREAM_REVISED_WAGES,
    ),
    WagePriceMart: (
        ["payroll", "price_obs"],
        lambda s: s.code_lists,
        streams_sql.STREAM_WAGE_PRICE_MART,
    ),
    QuarterlyPrices: (["price_obs"], lambda s: [], streams_sql.STREAM_QUARTERLY_PRICES),
    LatestPrices: (["price_obs"], lambda s: [], streams_sql.STREAM_LATEST_PRICES),
    PriceWageAlerts: (
        ["price_obs"],
        lambda s: [s.wages],
        streams_sql.STREAM_PRICE_WAGE_ALERTS,
    ),
    LoadVolumes: (
        ["payroll", "price_obs"],
        lambda s: [],
        streams_sql.STREAM_LOAD_VOLUMES,
    ),
    SilentOutlets: (["price_obs"], lambda s: [], streams_sql.STREAM_SILENT_OUTLETS),
    ReportRevisions: (
        ["payroll", "payroll_revisions"],
        lambda s: [],
        streams_sql.STREAM_REPORT_REVISIONS,
    ),
    SurveyRounds: (["price_obs"], lambda s: [], streams_sql.STREAM_SURVEY_ROUNDS),
}


@pytest.mark.parametrize("kind", STREAM_JOBS)
def test_stream_matches_reference_sql_across_batches_and_restarts(
    spark, awkward, tmp_path, kind
):
    source_names, get_static_inputs, sql = STREAM_JOBS[kind]
    sources = [FileStreamSource(spark, tmp_path, name) for name in source_names]
    stream_dfs = [source.stream for source in sources]
    tables = generate_edge_case_tables()
    static_inputs = get_static_inputs(Study(spark, awkward))

    def create_job():
        return kind(spark, str(tmp_path / "job"), *static_inputs)

    def deliver_batch(batch_index: int):
        for source in sources:
            source.deliver(*tables[source.name][batch_index::3])

    deliver_batch(0)
    create_job().catch_up(*stream_dfs)
    deliver_batch(1)
    with stopping_at(Folder, "add_text", StreamingQueryException):
        create_job().catch_up(*stream_dfs)
    with stopping_after_a_batch(create_job()) as job:
        job.catch_up(*stream_dfs)
    deliver_batch(2)
    assert_matches_sql(create_job().catch_up(*stream_dfs), sql, awkward)


def test_late_observations_are_stored_separately_exactly_once(spark, awkward, tmp_path):
    for _ in range(2):
        streams.stream_quarterly_prices(spark, awkward, str(tmp_path))
    expected_sql = f"SELECT obs_id, value FROM {CLEAN_PRICES} WHERE loaded_at::DATE - date_from > 90"
    late_df = QuarterlyPrices(spark, str(tmp_path)).late_observations()
    assert_same_rows(
        late_df.select("obs_id", "value"), collect_rows(run_sql(expected_sql, awkward))
    )


def test_alert_is_raised_retracted_and_raised_again(spark, tmp_path):
    payroll = make_source_df(
        spark, "payroll", [report(1, 100, year=2009), report(2, 105, year=2010)]
    )
    wages = panels.industry_wages(
        payroll, make_source_df(spark, "industries", [("A", "Farming")])
    )
    source = FileStreamSource(spark, tmp_path, "price_obs")
    job = PriceWageAlerts(spark, str(tmp_path / "job"), wages)

    def ingest_and_get_alerts(*rows: dict) -> list[str]:
        source.deliver(*rows)
        return format_rows(job.catch_up(source.stream), "month_start", "raise_diff")

    high_price = observation(2, 12, "2011-03-09")
    assert ingest_and_get_alerts(observation(1, 10, "2010-03-01"), high_price) == [
        "2011-03-01 15.00"
    ]
    assert ingest_and_get_alerts(observation(3, 12, "2010-03-20"), high_price) == []
    assert ingest_and_get_alerts(observation(4, 21, "2011-03-30")) == [
        "2011-03-01 45.00"
    ]


def test_revisions_move_reports_between_groups_and_drop_empty_groups(spark, tmp_path):
    payroll = make_source_df(
        spark, "payroll", [report(1, 100), report(2, None), report(3, 50, "B")]
    )
    industries = make_source_df(
        spark, "industries", [("A", "Farming"), ("B", "Mining")]
    )
    source = FileStreamSource(spark, tmp_path, "payroll_revisions")
    job = RevisedWages(spark, str(tmp_path / "job"), industries, payroll)
    assert sorted(format_rows(job.catch_up(source.stream))) == [
        "Farming 2010 2 50",
        "Mining 2010 1 50",
    ]

    group_change = make_revision(2, 3, day=9, value=70, code="B", year=2011)
    source.deliver(make_revision(1, 1, day=9, change="delete"), group_change)
    source.deliver(make_revision(3, 1, day=1, value=999))
    assert sorted(format_rows(job.catch_up(source.stream))) == [
        "Farming 2010 1 None",
        "Mining 2011 1 70",
    ]


def test_running_job_updates_result_as_data_arrives(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "price_obs")
    job = LatestPrices(spark, str(tmp_path / "job"))
    query = job.start(source.stream, every="100 milliseconds")
    try:
        for row, expected in [
            (observation(5, 11, "2010-02-01"), "11.00 None None"),
            (observation(4, 10, "2010-02-01"), "11.00 10.00 10.00"),
        ]:
            source.deliver(row)
            query.processAllAvailable()
            assert format_rows(job.result(), "price", "prev_price", "change_pct") == [
                expected
            ]
    finally:
        query.stop()


@pytest.mark.parametrize(
    "files, in_place", [(1, None), (2, None), (6, None), (6, True)]
)
def test_replay_uses_multiple_batches_and_ingests_new_files(
    spark, tmp_path, files, in_place
):
    source = FileStreamSource(spark, tmp_path, "payroll")
    for file_index in range(files):
        source.deliver(*(report(n, 100) for n in range(file_index, 6, files)))
    job = IndustryWages(
        spark, str(tmp_path / "job"), make_source_df(spark, "industries", [])
    )

    def replay_and_get_batch_sizes(**options) -> list[int]:
        query = job.start(
            replay(spark, str(tmp_path), "payroll", job.folder, **options)
        )
        query.awaitTermination()
        return [progress.numInputRows for progress in query.recentProgress]

    batch_sizes = replay_and_get_batch_sizes(in_place=in_place)
    assert len(batch_sizes) > 1 and sum(batch_sizes) == 6
    source.deliver(report(7, 800))
    assert replay_and_get_batch_sizes() == [1]
    assert format_rows(job.result()) == ["None 2010 7 200"]
    assert (tmp_path / "job/inbox").exists() != bool(in_place)


@pytest.mark.parametrize("stored_as", ["parquet", "orc", "csv", "catalog"])
def test_replay_applies_same_casts_as_batch_read(spark, tmp_path, stored_as):
    payroll = make_source_df(
        spark, "payroll", [report(n, 10.25 * n, year=2000 + n) for n in range(4)]
    )
    writer = (
        payroll.withColumn("value", payroll["value"].cast("double"))
        .repartition(3)
        .write
    )
    if stored_as == "catalog":
        spark.sql("CREATE DATABASE streamed")
        writer.saveAsTable("streamed.payroll")
    else:
        writer.save(
            f"{tmp_path}/payroll.{stored_as}",
            stored_as,
            None,
            "payroll_year",
            header=True,
        )
    location = "catalog:streamed" if stored_as == "catalog" else str(tmp_path)
    replay(spark, location, "payroll", str(tmp_path / "work"))
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/work/inbox/payroll"), collect_rows(payroll)
    )


@pytest.mark.parametrize("in_place", [False, True])
def test_replay_raises_on_rewritten_source_file(spark, tmp_path, in_place):
    source = write_sources(tmp_path / "source", payroll=[report(1, 100)])
    replay(spark, source, "payroll", str(tmp_path), in_place=in_place)
    write_sources(tmp_path / "source", payroll=[report(1, 100), report(2, 100)])
    with pytest.raises(ValueError, match="rewritten"):
        replay(spark, source, "payroll", str(tmp_path))


def test_latest_prices_rewrites_table_only_on_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(prices, "BATCHES_PER_COMPACTION", 2)
    job = LatestPrices(spark, str(tmp_path))
    rewrites = []
    for batch_id in range(4):
        files_before = list_data_files(tmp_path / "shelves")
        batch_df = make_source_df(
            spark, "price_obs", [observation(batch_id, 10 + batch_id)]
        )
        job.take_in(job.prepare(batch_df), batch_id)
        rewrites.append(list_data_files(tmp_path / "shelves") != files_before)
        assert format_rows(job.result(), "price") == [f"1{batch_id}.00"]
    assert rewrites == [False, True, False, True]


def test_deduplication_reads_only_matching_load_date_partitions(spark, tmp_path):
    def deduplicate_batch(batch_id: int, *rows: dict) -> tuple[list[str], set[str]]:
        batch_df = make_source_df(spark, "price_obs", rows)
        with first_deliveries(batch_df, batch_id, str(tmp_path)) as deduplicated_df:
            ids = sorted(format_rows(deduplicated_df, "obs_id"))
        return ids, {
            Path(file).parts[-3]
            for file in deduplicated_df.select("obs_id").inputFiles()
        }

    monday = observation(1, 10, "2010-01-04")
    tuesday = observation(2, 10, "2010-01-05")
    assert deduplicate_batch(0, monday, tuesday) == (["1", "2"], set())
    assert deduplicate_batch(1, tuesday, observation(3, 10, "2010-01-05")) == (
        ["3"],
        {"period=2010-01-05"},
    )
