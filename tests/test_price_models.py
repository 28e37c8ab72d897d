"""Tests for price and GDP models using brute-force references, synthetic data or a holdout year."""

import math
import random
from datetime import date
from itertools import count, product

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    ALL_KEYS_HOT_CONF,
    assert_same_rows,
    to_money,
    observation,
    report,
    collect_rows,
    run_sql,
    settings,
    format_rows,
    make_source_df,
    write_sources,
)
from wagebasket.models import gdp_fits
from wagebasket.models.forecasting import price_forecast
from wagebasket.models.region_levels import regional_price_levels
from wagebasket.models.trend_breaks import price_trend_breaks
from wagebasket.plans import estimates
from wagebasket.plans.details_sql import MONTHLY_PRICES, PRICE_SEASONALITY
from wagebasket.plans.follow_ups_sql import DOMESTIC_GDP_GROWTH, SERIES_GROWTH
from wagebasket.plans.marts_sql import REGIONAL_PRICES
from wagebasket.plans.study import Study


@pytest.fixture(params=["awkward", "medium"])
def source(request):
    return request.getfixturevalue(request.param)


def test_regression_matches_least_squares(spark, source):
    series_sql = f"""
    WITH home AS ({DOMESTIC_GDP_GROWTH})
    SELECT panel, entity, list([growth, 1, a.gdp_pct, b.gdp_pct]::DOUBLE[])
    FROM ({SERIES_GROWTH}) AS s JOIN home AS a USING (year) JOIN home AS b ON b.year = s.year - 1
    GROUP BY ALL HAVING count(*) >= 5
    """
    expected = []
    for panel, entity, samples in collect_rows(run_sql(series_sql, source)):
        growth = np.array(samples)[:, 0]
        design = np.array(samples)[:, 1:]
        coefs, [rss], *_ = np.linalg.lstsq(design, growth, rcond=None)
        expected.append(
            (
                panel,
                entity,
                len(samples),
                *coefs,
                1 - rss / (len(samples) * growth.var()),
            )
        )
    assert expected
    assert_same_rows(estimates.gdp_growth_regression(spark, source), expected)


def test_degenerate_fits_are_null(spark):
    years = range(2000, 2008)
    doubling_wages = [("Steady", year, 2 ** (year - 2000)) for year in years]
    wages_df = spark.createDataFrame(
        doubling_wages, ["branch", "payroll_year", "avg_wage_per_branch"]
    )
    prices_df = spark.createDataFrame(
        [], "foodstuff string, year int, avg_price_year decimal(18,2)"
    )

    def make_gdp_df(prev_gdp_fn):
        rows = [
            (year, to_money(0.1 * n * n), to_money(prev_gdp_fn(n)))
            for n, year in enumerate(years)
        ]
        schema = "year int, gdp_pct decimal(18,2), prev_gdp_pct decimal(18,2)"
        return spark.createDataFrame(rows, schema)

    collinear_df = make_gdp_df(lambda n: 0.7 - 0.3 * n * n)
    independent_df = make_gdp_df(lambda n: n)
    assert_same_rows(
        gdp_fits.gdp_growth_regression(wages_df, prices_df, collinear_df),
        [("wage", "Steady", 7, None, None, None, None)],
    )
    assert_same_rows(
        gdp_fits.gdp_growth_regression(wages_df, prices_df, independent_df),
        [("wage", "Steady", 7, 100.0, 0.0, 0.0, None)],
    )
    assert_same_rows(
        gdp_fits.gdp_lag_correlations(wages_df, prices_df, independent_df),
        [("wage", "Steady", lag, 7, None) for lag in (0, 1)],
    )


def test_region_levels_match_least_squares_with_food_fixed_effects(spark, source):
    prices_sql = (
        f"SELECT * FROM ({REGIONAL_PRICES}) WHERE food IS NOT NULL AND avg_price > 0"
    )
    levels_pdf = estimates.regional_price_levels(spark, source).toPandas()
    pdf = (
        run_sql(prices_sql, source)
        .to_pandas()
        .merge(levels_pdf, how="outer", validate="many_to_one")
    )
    assert (pdf.groupby(["year", "region"]).food.transform("count") == pdf.foods).all()
    for _, year_pdf in pdf.groupby("year"):
        log_prices = np.log(year_pdf.avg_price.astype(float))
        dummies = pd.get_dummies(year_pdf[["food", "region"]]).to_numpy(dtype=float)
        ols_residuals = (
            log_prices - dummies @ np.linalg.lstsq(dummies, log_prices, rcond=None)[0]
        )
        adjusted = log_prices - np.log(year_pdf.price_level / 100)
        residuals = adjusted - adjusted.groupby(year_pdf.food).transform("mean")
        assert residuals.to_numpy() == pytest.approx(ols_residuals.to_numpy(), abs=1e-9)


def test_region_levels_are_normalized_per_connected_component(spark):
    chain = [("a", "N", 1), ("a", "S", 2), ("b", "S", 50), ("b", "Ž", 100)]
    pair_and_singleton = [
        ("c", "E", 1),
        ("c", "W", 9),
        ("d", "X", 7),
        (None, "X", 1),
        ("a", "X", 0),
    ]
    rows = [
        (food, 2010, region, to_money(price))
        for food, region, price in chain + pair_and_singleton
    ]
    schema = "food string, year int, region string, avg_price decimal(18,2)"
    assert_same_rows(
        regional_price_levels(spark.createDataFrame(rows, schema)).select(
            "region", "price_level"
        ),
        {
            "N": 50.0,
            "S": 100.0,
            "Ž": 200.0,
            "E": 100 / 3,
            "W": 300.0,
            "X": 100.0,
        }.items(),
    )


def test_regional_wages_are_deflated_by_price_level_and_price_index(spark, tmp_path):
    prices = [
        ("2006", "N", 10),
        ("2006", "S", 40),
        ("2007", "N", 25),
        ("2007", "S", 100),
    ]
    reports = [
        (1, 2006, 100),
        (1, 2006, 101),
        (2, 2007, 500),
        (3, 2007, 700),
        (1, 2009, 9),
    ]
    reports += [(4, 2006, 1), (None, 2006, 1), (1, 2006, 0)]
    source = write_sources(
        tmp_path,
        categories=[(1, "Milk")],
        regions=[("N", "North"), ("S", "South"), ("T", "South")],
        employers=[(1, "N"), (2, "S"), (3, "T"), (4, "n")],
        payroll=[
            report(n, v, None, y, employer=e) for n, (e, y, v) in enumerate(reports)
        ]
        * 2,
        price_obs=[observation(v, v, f"{y}-01-02", region=r) for y, r, v in prices],
    )
    assert_same_rows(
        estimates.regional_real_wages(spark, source),
        [
            ("North", 2006, 2, 101, 50.0, 100.0, 202.0, 202.0),
            ("South", 2007, 2, 600, 200.0, 250.0, 300.0, 120.0),
            ("North", 2009, 1, 9, None, None, None, None),
        ],
    )


def test_forecast_has_twelve_months_for_each_recent_category(spark, source):
    expected_sql = f"""
    WITH months AS ({MONTHLY_PRICES}), wanted AS (
        SELECT category_code, make_date(2018, unnest(range(1, 13)), 1) AS month_start,
               arg_max(avg_price, months.month_start) AS last_price
        FROM months WHERE year(months.month_start) = 2017 GROUP BY category_code
    )
    SELECT wanted.*, avg_price, true FROM wanted LEFT JOIN months USING (category_code, month_start)
    """
    is_valid_price = (F.col("forecast_price") > 0) & (
        F.col("forecast_price") < math.inf
    )
    forecast_df = estimates.price_forecast(spark, source).withColumn(
        "forecast_price", is_valid_price
    )
    assert_same_rows(forecast_df, collect_rows(run_sql(expected_sql, source)))


def test_forecast_beats_last_price_baseline_on_holdout_year(spark, medium):
    forecast_error, baseline_error = (
        estimates.price_forecast(spark, medium)
        .select(
            *[
                F.avg(F.abs(F.log(prediction_col) - F.log("actual_price")))
                for prediction_col in ("forecast_price", "last_price")
            ]
        )
        .first()
    )
    assert forecast_error <= 0.8 * baseline_error


def test_forecast_has_no_data_leakage_from_holdout_year(spark, awkward):
    price_obs = Study(spark, awkward)["price_obs"]
    expected = collect_rows(price_forecast(price_obs).drop("actual_price"))
    with settings(spark, ALL_KEYS_HOT_CONF):
        forecast_df = price_forecast(price_obs.where("date_from < '2018-01-01'"))
        assert_same_rows(forecast_df.drop("actual_price"), expected)


def test_forecast_from_single_observation_repeats_its_price(spark):
    forecast_df = price_forecast(
        make_source_df(spark, "price_obs", [observation(1, 8, "2017-03-01")])
    )
    assert_same_rows(forecast_df.select("forecast_price"), [(8.0,)] * 12)


def test_forecast_tracks_permanent_level_shift(spark):
    months = [
        date(year, month, 1) for year, month in product(range(2008, 2018), range(1, 13))
    ]
    rows = [
        observation(n, 50 if day.year > 2015 else 10, str(day))
        for n, day in enumerate(months)
    ]
    forecast_df = price_forecast(make_source_df(spark, "price_obs", rows))
    assert list(forecast_df.toPandas().forecast_price) == pytest.approx(
        [50] * 12, rel=0.1
    )


def test_clusters_have_low_inertia_and_correct_centroid_distances(spark, medium):
    profiles_sql = f"""
    SELECT cluster, distance, list(seasonal_factor ORDER BY month_of_year)
    FROM ({PRICE_SEASONALITY}) FULL JOIN found USING (category_code) GROUP BY category_code, 1, 2
    """
    profiles = run_sql(
        profiles_sql, medium, found=estimates.food_price_clusters(spark, medium)
    )
    clusters, distances, points = map(np.array, zip(*collect_rows(profiles)))

    def compute_distances(labels):
        centroids = [
            points[labels == label].mean(axis=0) for label in np.unique(labels)
        ]
        return np.linalg.norm(points[:, None] - np.array(centroids), axis=2)

    assert set(clusters) == {0, 1, 2, 3}
    assert distances == pytest.approx(compute_distances(clusters).min(axis=1))
    for labels in np.random.default_rng(0).integers(4, size=(100, len(points))):
        for _ in range(20):
            labels = compute_distances(labels).argmin(axis=1)
        assert (distances**2).sum() <= 1.01 * (
            compute_distances(labels).min(axis=1) ** 2
        ).sum()


def test_detects_injected_trend_breaks_without_false_positives(spark):
    # Synthetic log price paths: steady trend, slope change in month 48, level shift in month 40.
    paths = {
        1: lambda month: 0.004 * month,
        2: lambda month: 0.015 * max(0, month - 48),
        3: lambda month: 0.002 * month + 0.2 * (month >= 40),
    }
    rng, ids, rows = random.Random(0), count(), []
    for (category, path), outlet in product(paths.items(), range(60)):
        markup = rng.gauss(0, 0.3)
        start_month = rng.randint(-30, 90)
        for month in range(max(0, start_month), min(96, start_month + 36)):
            seasonal = 0.1 * math.sin(2 * math.pi * month / 12)
            outlier_factor = rng.choices([1, 0.8, 10, 0.1], [93, 5, 1, 1])[0]
            price = (
                50
                * outlier_factor
                * math.exp(path(month) + seasonal + markup + rng.gauss(0, 0.01))
            )
            day = date(2008 + month // 12, month % 12 + 1, 15)
            rows.append(
                observation(next(ids), price, str(day), category, outlet=outlet)
            )
    rows += rows[::7]
    rows += [
        observation(-1, None),
        observation(-2, 5, None),
        observation(-3, 5, outlet=None),
    ]

    breaks_df = price_trend_breaks(make_source_df(spark, "price_obs", rows))
    steady, slope_change, level_shift = breaks_df.orderBy("category_code").collect()
    assert steady[:3] == (1, "no break", None)
    assert (
        slope_change.category_code == 2
        and abs((slope_change.break_month - date(2012, 1, 1)).days) < 65
    )
    assert (
        slope_change.trend_before_pct,
        slope_change.trend_after_pct,
    ) == pytest.approx((0, 19.7), abs=3)
    assert (level_shift.category_code, level_shift.break_month) == (3, date(2011, 5, 1))
    assert level_shift.level_shift_pct == pytest.approx(22, abs=4)


def test_detects_all_permanent_level_shifts_and_reports_every_category(spark):
    def make_step(factor, break_month):
        return lambda month: factor if month >= break_month else 1

    def seasonal_factor(month):
        return 1 + 0.1 * math.sin(2 * math.pi * month / 12)

    # Synthetic noise-free series as (months, price function, expected result).
    cases = [
        (range(96), make_step(1.3, 48), "break 2012-01-01 30"),
        (range(96), make_step(3.5, 48), "break 2012-01-01 250"),
        (range(36), make_step(1.3, 18), "break 2009-07-01 30"),
        (range(20), make_step(0.5, 10), "break 2008-11-01 -50"),
        (range(96), make_step(1.3, 14), "break 2009-03-01 30"),
        (range(96), make_step(1.3, 15), "break 2009-04-01 30"),
        (range(96), make_step(1.3, 83), "break 2014-12-01 30"),
        ([*range(30), *range(45, 80)], make_step(1.3, 45), "break 2011-10-01 30"),
        # The seasonal dip before this shift resembles a promotion, lowering the estimate by 2 points.
        (
            range(48),
            lambda month: seasonal_factor(month) * make_step(1.3, 20)(month),
            "break 2009-09-01 28",
        ),
        (range(96), lambda month: 1, "no break None None"),
        (
            range(96),
            lambda month: 10 if month in (40, 41, 95) else 1,
            "no break None None",
        ),
        (range(60), lambda month: 1.4 if month % 12 > 5 else 1, "no break None None"),
        (range(24), lambda month: 1.4 if month % 12 > 5 else 1, "no break None None"),
        *[
            (range(months), seasonal_factor, "no break None None")
            for months in (18, 24, 36, 96)
        ],
        (range(17), make_step(1.3, 8), "too short None None"),
    ]
    ids, rows = count(), []
    for (category, (months, price_fn, _)), outlet in product(
        enumerate(cases), range(5)
    ):
        for month in months:
            day = str(date(2008 + month // 12, month % 12 + 1, 15))
            for outlier_factor in (1, 10) if category == 9 and month % 5 == 0 else (1,):
                value = (1000 + 100 * outlet) * price_fn(month) * outlier_factor
                rows.append(observation(next(ids), value, day, category, outlet=outlet))
    rows.append(observation(-1, 5, category=99, outlet=None))

    breaks_df = price_trend_breaks(make_source_df(spark, "price_obs", rows)).orderBy(
        "category_code"
    )
    result_df = breaks_df.select(
        "status", "break_month", F.round("level_shift_pct").cast("int")
    )
    assert format_rows(result_df) == [expected for *_, expected in cases] + [
        "too short None None"
    ]


def test_break_detection_on_sticky_prices_has_few_false_positives_and_high_recall(
    spark, tmp_path
):
    """Simulate outlets repricing with monthly probability 0.2, around a 3% trend or their last price."""
    rng = np.random.default_rng(0)
    months = np.arange(120)
    tables = []
    scenarios = [
        (2, 0, 0),
        (5, 0, 0),
        (50, 0, 0),
        (5, 1, 0),
        (5, 0, 0.25),
        (50, 0, 0.1),
    ]
    for scenario_id, (num_outlets, is_random_walk, level_shift) in enumerate(scenarios):
        log_prices = np.zeros((120, 200, num_outlets))
        for month in months[1:]:
            baseline = log_prices[month - 1] if is_random_walk else 0.03 * month / 12
            repriced = baseline + rng.normal(0, 0.05, log_prices[0].shape)
            log_prices[month] = np.where(
                rng.random(repriced.shape) < 0.2, repriced, log_prices[month - 1]
            )
        log_prices[60:] += level_shift
        month, category, outlet = np.indices(log_prices.shape).reshape(3, -1)
        columns = {
            "value": (50 * np.exp(log_prices.ravel())).round(2),
            "category_code": 1000 * scenario_id + category,
            "date_from": (np.datetime64("2008-01") + month).astype("datetime64[D]"),
            "outlet_id": outlet,
        }
        tables.append(pa.table(columns))
    pq.write_table(
        pa.concat_tables(tables), tmp_path / "prices.parquet", row_group_size=200_000
    )
    result_df = price_trend_breaks(spark.read.parquet(str(tmp_path)))
    breaks = result_df.where("status = 'break'").collect()
    false_positives = {row.category_code for row in breaks if row.category_code < 4000}
    detected = {
        row.category_code for row in breaks if row.break_month == date(2013, 1, 1)
    }
    rates = (
        np.bincount([code // 1000 for code in false_positives | detected], minlength=6)
        / 200
    )
    assert max(rates[:4]) <= 0.05 and min(rates[4:]) >= 0.9, rates
