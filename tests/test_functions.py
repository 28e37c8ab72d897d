"""Tests for column expressions, checked against exact fractions and string edge cases."""

import random
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.errors import PySparkException

from tests.support import round_half_up, collect_rows, settings
from wagebasket.functions.decimals import pct_change, safe_divide, trend_label
from wagebasket.functions.text import (
    enforce_max_length,
    contains_none,
    isin_ignore_case,
)


def _from_hundredths(number: int) -> Decimal:
    return Decimal(f"{number}e-2")


def _generate_division_cases(places: int) -> list[tuple[Decimal, Decimal]]:
    """Generate operands of varied magnitude and sign: random, rounding ties, and 0.01 off a tie."""
    rng, cases = random.Random(places), []
    for _ in range(3000):
        sign = rng.choice([1, -1])
        factor = rng.choice([1, -1]) * rng.randint(1, 10 ** rng.randint(0, 14))
        odd = 2 * rng.randint(0, 10 ** rng.randint(0, 17)) + 1
        cases += [
            (sign * odd * factor + offset, 2 * 10**places * factor)
            for offset in (-1, 0, 1)
        ]
        cases.append((sign * rng.randint(0, 10 ** rng.randint(0, 15)), factor))
    return [
        (_from_hundredths(dividend), _from_hundredths(divisor))
        for dividend, divisor in cases
    ]


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize("places", [0, 2])
def test_safe_divide_is_exact(spark, places, ansi):
    df = spark.createDataFrame(
        _generate_division_cases(places), "a decimal(38,2), b decimal(38,2)"
    )
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        results = collect_rows(df.withColumn("q", safe_divide("a", "b", places)))
    for dividend, divisor, result in results:
        assert result == round_half_up(
            Fraction(dividend) / Fraction(divisor), places
        ), (dividend, divisor)


def test_safe_divide_returns_null_when_undefined_or_on_overflow(spark):
    cases = [
        (1, 0),
        (0, 0),
        (None, 1),
        (1, None),
        (10**16, 1),
        (2**64, 1),
        (10**35, -1),
    ]
    rows = [
        [value if value is None else Decimal(value) for value in case] for case in cases
    ]
    df = spark.createDataFrame(rows, "a decimal(38,2), b decimal(38,2)")
    assert collect_rows(df.select(safe_divide("a", "b", 2))) == [(None,)] * len(cases)


def test_trend_label_uses_rounded_percentage(spark):
    pairs = [(99999, 100000), (99995, 100000), (100005, 100000), (5, 0), (-5, -10)]
    df = spark.createDataFrame(pairs, "new long, old long")
    labels = [
        label
        for (label,) in collect_rows(df.select(trend_label(pct_change("new", "old"))))
    ]
    assert labels == ["No change", "Decrease", "Increase", None, "Decrease"]


def test_names_match_ignoring_case_but_not_accents_or_spaces(spark):
    names = spark.createDataFrame(
        [("CHLÉB",), ("chleb",), ("chléb ",), (None,)], "name string"
    )
    assert collect_rows(names.filter(isin_ignore_case("name", "Chléb"))) == [("CHLÉB",)]


def test_contains_none_matches_terms_literally_and_excludes_nulls(spark):
    names = spark.createDataFrame([("a%b",), ("axb",), ("",), (None,)], "name string")
    assert collect_rows(names.filter(contains_none("name", ["A%B"]))) == [
        ("axb",),
        ("",),
    ]
    assert names.filter(contains_none("name", [])).count() == 3


def test_enforce_max_length_counts_characters(spark):
    names = spark.createDataFrame([("žžž",), (None,)], "name string")
    assert collect_rows(names.select(enforce_max_length("name", 3))) == [
        ("žžž",),
        (None,),
    ]
    with pytest.raises(PySparkException, match="longer than 2 characters: žžž"):
        names.select(enforce_max_length("name", 2)).collect()
