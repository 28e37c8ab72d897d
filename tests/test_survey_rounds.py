"""Tests for the state that SurveyRounds persists between batches."""

from datetime import date, timedelta

import pytest

from tests.streams import FileStreamSource
from tests.support import ALL_KEYS_HOT_CONF, observation, settings, format_rows
from wagebasket.streaming.survey_rounds import SurveyRounds


@pytest.mark.parametrize("route", [{}, ALL_KEYS_HOT_CONF], ids=["ordinary", "hot"])
def test_round_state_row_count_does_not_grow_with_visits(spark, tmp_path, route):
    source = FileStreamSource(spark, tmp_path, "price_obs")
    job = SurveyRounds(spark, str(tmp_path / "job"))
    days = [str(date(2010, 1, 4) + timedelta(weeks=n // 2)) for n in range(80)]
    rows = [observation(n, 1, day, [1, 2, None][n % 3]) for n, day in enumerate(days)]
    source.deliver(*rows[:21], *rows[50:])
    source.deliver(*rows[19:50])
    with settings(spark, route):
        assert format_rows(job.catch_up(source.stream)) == [
            "1 2010-01-04 2010-10-04 40 80 2"
        ]
    assert job._pieces.read().count() == 3


def test_single_visit_state_merges_into_visit_list(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "price_obs")
    job = SurveyRounds(spark, str(tmp_path / "job"))
    day = date(2010, 1, 4)
    state_rows = [(1, day, day, day, None, None, 2), (1, day, day, None, None, 5, None)]
    job._pieces.replace(spark.createDataFrame(state_rows, job._pieces.read().schema))
    source.deliver(observation(1, 1, "2010-01-04"), observation(2, 1, "2010-02-08"))
    assert format_rows(job.catch_up(source.stream)) == ["1 2010-01-04 2010-02-08 2 4 2"]
