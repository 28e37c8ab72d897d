"""Tests for the CLI, from building the marts to querying them."""

import re
from datetime import datetime
from pathlib import Path

import pyarrow.csv
import pytest

from tests.support import assert_matches_sql
from wagebasket.cli import main
from wagebasket.marts import wage_price
from wagebasket.plans import marts_sql
from wagebasket.plans.catalog import JOBS


def test_every_job_is_listed_with_a_description(capsys):
    main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _description in lines] == list(JOBS)


def test_every_job_is_documented():
    jobs_doc = (Path(__file__).parents[1] / "JOBS.md").read_text()
    assert re.findall(r"^\| `(\w+)`", jobs_doc, re.MULTILINE) == list(JOBS)


def test_read_only_job_rejects_target(capsys):
    with pytest.raises(SystemExit):
        main(["run", "industry_wages", "anywhere", "--target", "elsewhere"])
    assert "use --output" in capsys.readouterr().err


def test_job_that_writes_tables_requires_target(capsys):
    with pytest.raises(SystemExit):
        main(["run", "build_marts", "anywhere"])
    assert "with --target" in capsys.readouterr().err


def test_build_then_look_up_and_query(spark, awkward, tmp_path, capsys):
    marts_dir = str(tmp_path / "marts")
    output_dir = tmp_path / "output"
    main(["run", "build_marts", awkward, "--target", marts_dir])
    main(["lookup", marts_dir, "building TRADES", "--rows", "1000"])
    assert "BUILDING TRADES" in capsys.readouterr().out

    query = "SELECT min(payroll_year) first FROM wage_price_mart JOIN wage_declines USING (branch)"
    main(["sql", marts_dir, query, "--output", str(output_dir), "--format", "csv"])
    assert pyarrow.csv.read_csv(next(output_dir.glob("*.csv"))).to_pylist() == [
        {"first": 1999}
    ]


def test_incremental_refreshes_match_full_build(spark, awkward, tmp_path):
    for cutoff in (
        "2012-06-01 12:00",
        "2011-01-01",
        "2100-01-01",
        datetime.max.isoformat(),
    ):
        main(["refresh", awkward, str(tmp_path), cutoff])
    assert_matches_sql(
        wage_price.read(spark, str(tmp_path)), marts_sql.WAGE_PRICE_MART, awkward
    )
