"""Tests for state, output and late-data handling in the event-time streaming jobs."""

from datetime import datetime, timedelta

import pytest

from tests.awkward import generate_edge_case_tables
from tests.streams import FileStreamSource
from tests.support import (
    assert_matches_sql,
    list_data_files,
    observation,
    report,
    make_revision,
    settings,
    format_rows,
    write_sources,
)
from wagebasket.operators.skew import MIN_HOT_ROWS_SETTING
from wagebasket.plans import streams_sql
from wagebasket.streaming.load_volumes import LoadVolumes
from wagebasket.streaming.report_revisions import (
    ReportRevisions,
    find_skewed_report_ids,
)
from wagebasket.streaming.silent_outlets import SilentOutlets
from wagebasket.streaming.survey_rounds import SurveyRounds

MONDAY = datetime(2010, 1, 4)
ONE_MICROSECOND = timedelta(microseconds=1)


@pytest.fixture(autouse=True)
def zone_with_summer_time(spark):
    overrides = {
        "spark.sql.session.timeZone": "Europe/Prague",
        "spark.sql.shuffle.partitions": 2,
    }
    with settings(spark, overrides):
        yield


def day(offset: float) -> datetime:
    return MONDAY + timedelta(days=offset)


def delivery(obs_id: int, loaded_at: datetime, outlet=1, seen="2010-01-04") -> dict:
    return observation(obs_id, 1, seen, outlet=outlet, loaded_at=loaded_at)


def run(job, *sources: FileStreamSource) -> list:
    """Process all available input and return the final state operator metrics."""
    query = job.start(*(source.stream for source in sources))
    query.awaitTermination()
    return query.lastProgress.stateOperators


def test_closed_windows_are_written_evicted_from_state_and_updated_by_late_rows(
    spark, tmp_path
):
    sources = payroll, prices = [
        FileStreamSource(spark, tmp_path, name) for name in ("payroll", "price_obs")
    ]
    job = LoadVolumes(spark, str(tmp_path / "job"), patience=timedelta(0))
    on_time = delivery(1, day(0), seen="2009-10-06")
    late = delivery(2, day(0), seen="2009-10-05")
    prices.deliver(
        on_time, late, delivery(3, day(7) - ONE_MICROSECOND), delivery(4, day(7))
    )
    payroll.deliver(report(1, 1, loaded_at=day(700)))

    [state] = run(job, *sources)
    assert state.numRowsTotal == 2
    assert format_rows(job.finished_windows()) == ["price_obs 2009-12-14 3 0 1"]

    prices.deliver(on_time, late, late, delivery(500, day(6)), delivery(4, day(7)))
    [state] = run(job, *sources)
    assert (state.numRowsTotal, state.numRowsDroppedByWatermark) == (2, 2)
    assert format_rows(job.finished_windows()) == ["price_obs 2009-12-14 7 3 1"]
    windows = job.result().filter("source = 'price_obs'").orderBy("window_start")
    assert format_rows(windows, "row_count", "repeated_rows") == [
        "7 3",
        "9 4",
        "9 4",
        "9 4",
        "2 1",
    ]


def test_alert_is_raised_on_timeout_then_closed_split_and_retracted(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "price_obs")
    job = SilentOutlets(spark, str(tmp_path / "job"))
    outlet = 2**63 - 1

    def ingest_and_get_alerts(
        *event_times: datetime, outlet_id: int | None = outlet
    ) -> list[str]:
        source.deliver(
            *(delivery(0, event_time, outlet_id) for event_time in event_times)
        )
        run(job, source)
        assert set(format_rows(job.alerts(), "outlet_id")) <= {str(outlet)}
        return sorted(format_rows(job.alerts().drop("outlet_id")))

    assert ingest_and_get_alerts(day(0)) == []
    assert ingest_and_get_alerts(day(60), outlet_id=None) == []
    assert ingest_and_get_alerts(day(60) + ONE_MICROSECOND, outlet_id=None) == [
        "2010-01-04 None silent 60"
    ]
    assert ingest_and_get_alerts(day(150) - ONE_MICROSECOND) == [
        "2010-01-04 2010-06-02 resumed 149"
    ]
    assert ingest_and_get_alerts(day(70)) == [
        "2010-01-04 2010-03-15 resumed 70",
        "2010-03-15 2010-06-02 resumed 79",
    ]
    assert ingest_and_get_alerts(day(10), day(130)) == []


def test_due_alert_is_reported_before_state_timeout_fires(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "price_obs")
    job = SilentOutlets(spark, str(tmp_path / "job"))
    source.deliver(delivery(1, day(0)), delivery(2, day(99), outlet=2))
    writer = (
        job.prepare(source.stream)
        .writeStream.outputMode("update")
        .foreachBatch(job.take_in)
    )
    writer.trigger(once=True).start(
        checkpointLocation=job.checkpoint
    ).awaitTermination()
    assert format_rows(job.alerts()) == []
    assert format_rows(job.result()) == ["1 2010-01-04 None silent 99"]


def test_matches_are_written_immediately_and_unmatched_rows_after_watermark(
    spark, tmp_path
):
    sources = [
        FileStreamSource(spark, tmp_path, name)
        for name in ("payroll", "payroll_revisions")
    ]
    job = ReportRevisions(spark, str(tmp_path / "job"))

    def ingest(reports: dict, revisions: dict) -> tuple[list[str], int]:
        sources[0].deliver(
            *(report(n, 1, loaded_at=event_time) for n, event_time in reports.items())
        )
        revision_rows = (
            make_revision(n, n // 10, 1) | {"revised_at": event_time}
            for n, event_time in revisions.items()
        )
        sources[1].deliver(*revision_rows)
        [join_state] = [
            op for op in run(job, *sources) if op.operatorName == "symmetricHashJoin"
        ]
        return read_output(), join_state.numRowsTotal

    def read_output() -> set[str]:
        rows = format_rows(
            job.result(), "payroll_id", "revision_id", "status", "delay_days"
        )
        assert len(rows) == len(set(rows))
        return set(rows)

    assert ingest({1: day(0), 2: day(0)}, {10: day(0)}) == ({"1 10 matched 0"}, 3)
    finalized = {"1 10 matched 0", "1 11 matched 365", "1 12 revision_only None"}
    unmatched = {"2 None report_only None", "3 30 revision_only None"}
    revisions = {
        10: day(0),
        11: day(365),
        12: day(365) + ONE_MICROSECOND,
        30: day(9),
        90: day(400),
    }
    assert ingest({4: day(400)}, revisions) == (finalized | unmatched, 2)

    finalized |= {"2 20 matched 5", "3 30 matched 1"}
    assert ingest(
        {1: day(0), 3: day(8)}, {11: day(365), 20: day(6) - ONE_MICROSECOND}
    ) == (finalized, 2)

    job.close()
    assert read_output() == finalized | {
        "4 None report_only None",
        "9 90 revision_only None",
    }
    assert ingest({}, {40: day(401)})[0] == finalized | {
        "4 40 matched 1",
        "9 90 revision_only None",
    }


def test_detects_reports_with_large_share_of_revisions_as_skewed(spark):
    revisions = spark.range(9000).selectExpr("if(id % 3 = 0, -7, id) AS payroll_id")
    assert find_skewed_report_ids(revisions) == []
    with settings(spark, {MIN_HOT_ROWS_SETTING: 100}):
        assert find_skewed_report_ids(revisions) == [-7]


def test_skewed_reports_bypass_join_state_and_can_change_across_restarts(
    spark, tmp_path
):
    sources = [
        FileStreamSource(spark, tmp_path, name)
        for name in ("payroll", "payroll_revisions")
    ]
    reports = [report(n, 1, loaded_at=day(0)) for n in (1, 2, 3)]

    def make_revisions(payroll_id: int, *days: int) -> list[dict]:
        revisions_by_day = {
            n: make_revision(1000 * payroll_id + n, payroll_id, 1) for n in days
        }
        return [row | {"revised_at": day(n)} for n, row in revisions_by_day.items()]

    first_batch = [
        *make_revisions(1, *range(-5, 400)),
        *make_revisions(2, 366),
        *make_revisions(4, 1),
    ]
    sources[0].deliver(*reports)
    sources[1].deliver(*first_batch)
    job = ReportRevisions(spark, str(tmp_path / "job"), hot_reports=[1, 2, 4])
    [join_state] = [
        op for op in run(job, *sources) if op.operatorName == "symmetricHashJoin"
    ]
    assert join_state.numRowsTotal == 1
    counts = job.result().groupBy("status").count().orderBy("status")
    assert format_rows(counts) == ["matched 366", "report_only 1", "revision_only 41"]

    second_batch = [
        *make_revisions(1, 7, 400),
        *make_revisions(2, 20),
        *make_revisions(3, 30),
    ]
    reports.append(report(4, 1, loaded_at=day(0.5)))
    sources[0].deliver(*reports)
    sources[1].deliver(*second_batch)
    job = ReportRevisions(spark, str(tmp_path / "job"), hot_reports=[3, 4])
    result = job.catch_up(*(source.stream for source in sources))
    source_dir = write_sources(
        tmp_path / "source",
        payroll=reports,
        payroll_revisions=first_batch + second_batch,
    )
    assert_matches_sql(result, streams_sql.STREAM_REPORT_REVISIONS, source_dir)


def test_late_visit_merges_two_rounds_without_rewriting_old_partitions(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "price_obs")
    job = SurveyRounds(spark, str(tmp_path / "job"))
    visits = [
        ("2007-01-01", 1),
        ("2009-12-01", 1),
        ("2010-02-09", 2),
        ("2010-03-17", None),
    ]
    rows = [observation(n, None, *visit) for n, visit in enumerate(visits)]
    source.deliver(*rows)
    assert job.catch_up(source.stream).count() == 4
    old_partition_files = list_data_files(tmp_path / "job/pieces/rows/part=2007")

    source.deliver(
        rows[1], *(observation(n, 5, "2010-01-05", category=2) for n in (8, 9))
    )
    assert sorted(format_rows(job.catch_up(source.stream))) == [
        "1 2007-01-01 2007-01-01 1 1 1",
        "1 2009-12-01 2010-02-09 3 4 2",
        "1 2010-03-17 2010-03-17 1 1 0",
    ]
    assert (
        list_data_files(tmp_path / "job/pieces/rows/part=2007")
        == old_partition_files
        != set()
    )


@pytest.mark.parametrize("backwards", [False, True], ids=["in order", "backwards"])
@pytest.mark.parametrize(
    "kind, names, sql",
    [
        (LoadVolumes, ["payroll", "price_obs"], streams_sql.STREAM_LOAD_VOLUMES),
        (SilentOutlets, ["price_obs"], streams_sql.STREAM_SILENT_OUTLETS),
        (
            ReportRevisions,
            ["payroll", "payroll_revisions"],
            streams_sql.STREAM_REPORT_REVISIONS,
        ),
    ],
    ids=["volumes", "silences", "revisions"],
)
def test_result_is_independent_of_arrival_order(
    spark, tmp_path, kind, names, sql, backwards
):
    def get_event_time(row: dict) -> datetime:
        return row.get("revised_at") or row["loaded_at"]

    all_tables = generate_edge_case_tables()
    sources = [FileStreamSource(spark, tmp_path, name) for name in names]
    tables = {
        name: [row for row in all_tables[name] if get_event_time(row).year < 9999]
        for name in names
    }
    for source in sources:
        rows = sorted(tables[source.name], key=get_event_time, reverse=backwards)
        for batch_index in range(4):
            source.deliver(
                *rows[batch_index * len(rows) // 4 : (batch_index + 1) * len(rows) // 4]
            )
    result = kind(spark, str(tmp_path / "job")).catch_up(
        *(source.stream for source in sources)
    )
    assert_matches_sql(result, sql, write_sources(tmp_path / "source", **tables))


def test_outlets_share_state_rows_but_alert_independently(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "price_obs")
    job = SilentOutlets(spark, str(tmp_path / "job"))
    outlets = range(5000)
    batches = [
        [delivery(n, day(n % 50), n) for n in outlets],
        [delivery(5000 + n, day(80), n) for n in outlets[::7]],
        [delivery(10_000 + n, day(40), n) for n in outlets[::14]],
        [delivery(15_000, day(95), None)],
    ]
    for batch in batches:
        source.deliver(*batch)
    [state] = run(job, source)
    assert state.numRowsTotal < len(outlets) / 4
    source_dir = write_sources(tmp_path / "source", price_obs=sum(batches, []))
    assert_matches_sql(job.alerts(), streams_sql.STREAM_SILENT_OUTLETS, source_dir)
