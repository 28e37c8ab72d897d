"""Small synthetic source tables with far more data quality issues than real data would have.

They contain nulls in every nullable column, zero, negative and huge amounts, rounding ties,
unknown codes, near-matching names, restated and missing years, and a heavily duplicated row whose
copies make up a third of its table.
"""

import random
from datetime import date, datetime, timedelta
from itertools import count, product

from tests.support import to_money, observation, report, make_revision
from wagebasket.defaults import HEADCOUNT_TYPE, STAPLES, WAGE_TYPE

MILK, BREAD = STAPLES

INDUSTRY_ROWS = [
    ("A", "Building trades"),
    ("B", "Building trades"),
    ("C", "BUILDING TRADES"),
    ("D", "Schools and tutoring "),
    ("E", None),
    ("F", "Žluťoučký " * 7),
    ("G", "Unused " * 11),
    ("H", ""),
]
CATEGORY_ROWS = [
    (1, MILK),
    (2, BREAD),
    (3, MILK.upper()),
    (4, BREAD),
    (5, None),
    (6, "Ångström pie"),
]
REGION_ROWS = [
    ("N", "North"),
    ("S", "South"),
    ("T", "South"),
    ("U", None),
    ("W", "West"),
]
COUNTRY_ROWS = [
    ("Czech Republic", "Europe", "Republic"),
    ("CZECH REPUBLIC", "Asia", ""),
    ("Alba", "EUROPE", "Monarchy"),
    ("Alba", "Europe", "Occupied"),
    ("Brix", "Europe", "Professional guild"),
    ("Cora", "Europe ", "Republic"),
    ("Dorn", None, "Republic"),
    ("Esta", "Europe", None),
    (None, "Europe", "Republic"),
]

# Export fields and lines that are deliberately malformed or borderline valid.
BAD_VALUES = [
    "1.",
    ".5",
    "+1",
    "1.234",
    "1e3",
    "\N{ARABIC-INDIC DIGIT ONE}",
    "1\n",
    "9" * 17,
]
BAD_IDS = ["-1", "1.0", "9" * 19, "\N{NO-BREAK SPACE}1"]
BAD_DATES = ["0000-01-01", "1900-02-29", "2010-1-04", "2010-01-04T", "2010-13-01"]
EXPORT_LINES = [
    None,
    "",
    "   ",
    "\t",
    " value ;x",
    "Value;1;N;2010-01-04;1",
    ";;;;",
    ";;;;;",
    "1;2;3",
    " 12,5 ; 007 ; n ; 2012-02-29 ; 9 ",
    "-0.00;1;N;0001-01-01;1",
    "9999999999999999.99;999999999999999999;N;9999-12-31;1",
    "1;1;N;1582-10-10;1",
    *[f"{value};1;N;2010-01-04;1" for value in BAD_VALUES],
    *[f"1;{code};N;2010-01-04;1" for code in BAD_IDS],
    *[f"1;1;N;{day};1" for day in BAD_DATES],
    "1;1;N;2010-01-04;1\n",
    "1;1;N;2010-01-04;1\r",
    '"1";"1";"N";"2010-01-04";"1"',
    "x;y;N;never;z",
]

# Boundary values for ids, years and timestamps.
EXTREME_REPORTS = [
    report(2**63 - 1, 1000, year=99999, quarter=-(2**31), loaded_at=datetime.min),
    report(2**63 - 2, 1000, year=2011, employer=2**63 - 1, loaded_at=datetime.max),
]
EXTREME_OBSERVATIONS = [
    observation(-(2**63), 5, "0001-01-01", category=-(2**63), loaded_at=datetime.max),
    observation(2**63 - 1, 5, "9999-12-31", outlet=-(2**63), loaded_at=datetime.min),
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list]:
    rng = random.Random(seed)
    payroll = _generate_payroll(rng)
    return {
        "industries": INDUSTRY_ROWS,
        "categories": CATEGORY_ROWS,
        "regions": REGION_ROWS,
        "countries": COUNTRY_ROWS,
        "economies": _generate_economies(rng),
        "employers": list(enumerate([*"NNSTUWNS", "n", None, *"SWN"])),
        "payroll": _inject_duplicates(payroll, rng) + EXTREME_REPORTS,
        "payroll_revisions": _inject_duplicates(_revisions(payroll, rng), rng),
        "price_obs": _inject_duplicates(_generate_prices(rng), rng)
        + EXTREME_OBSERVATIONS,
        "price_export": [
            (n, f"{n % 2}.csv", line) for n, line in enumerate(EXPORT_LINES * 2)
        ],
    }


def _maybe_edge_case_amount(amount: float, rng: random.Random) -> float:
    edge_cases = [0, -amount, amount * 10, amount * 1e4, 0.01]
    return rng.choice(edge_cases) if rng.random() < 0.04 else amount


def _inject_nulls(row: dict, rng: random.Random) -> dict:
    required = {
        "payroll_id",
        "obs_id",
        "revision_id",
        "change_type",
        "loaded_at",
        "revised_at",
    }
    return {
        k: None if k not in required and rng.random() < 0.02 else v
        for k, v in row.items()
    }


def _inject_duplicates(rows: list, rng: random.Random) -> list:
    half = len(rows) // 2
    rows = rows + rng.choices(rows, k=len(rows) // 10) + [rows[half]] * half
    rng.shuffle(rows)
    return rows


def _generate_payroll(rng: random.Random) -> list[dict]:
    industry_codes = dict(enumerate([*"AAAAAAAABBCDEFH", "a", ""]))
    ids, rows = count(1), []
    for (employer, code), year in product(industry_codes.items(), range(1999, 2023)):
        if year == 2010 or rng.random() < 0.15:
            continue
        wage = rng.choice([1000, 1000, 1001, 950, 1100]) + 20 * (year - 1999) * (
            employer % 3
        )
        base_value = rng.choice([None, 0, -500]) if rng.random() < 0.1 else wage
        for quarter in rng.sample([1, 2, 3, 4, 4, 7], 3):
            value_type = rng.choice([WAGE_TYPE] * 4 + [HEADCOUNT_TYPE])
            value = base_value and _maybe_edge_case_amount(
                base_value + rng.choice([0, 0.5, 1]), rng
            )
            loaded_at = datetime(year, 12, 31) + timedelta(
                days=rng.choice([0, 0, 1, 400, 2000])
            )
            fields = {"value_type_code": value_type, "loaded_at": loaded_at}
            row = report(next(ids), value, code, year, quarter, employer, **fields)
            rows.append(_inject_nulls(row, rng))
    return rows


def _revisions(payroll: list[dict], rng: random.Random) -> list[dict]:
    ids = [row["payroll_id"] for row in rng.sample(payroll, 150)] + [-5, 10**12, 10**15]
    rows = []
    for revision_id in rng.sample(range(1000), 400):
        change = rng.choice(["upsert", "upsert", "delete", "DELETE"])
        revision = make_revision(
            revision_id, rng.choice(ids), rng.randint(1, 3), change=change
        )
        fields = ("revision_id", "payroll_id", "change_type", "revised_at")
        restated = {} if change == "delete" else rng.choice(payroll)
        rows.append(restated | {name: revision[name] for name in fields})
    return rows


def _generate_prices(rng: random.Random) -> list[dict]:
    regions = dict(enumerate([*"NNSTUW", "n"]))
    ids, rows = count(1), []
    for (outlet, region), category in product(regions.items(), [1, 2, 3, 4, 5, 6, 99]):
        price = 10.0 + category
        for year in [1998, *range(2005, 2020)]:
            if year == 2014 or rng.random() > (0.6 if category <= 2 else 0.15):
                continue
            for month in [*range(1, 13), rng.randint(1, 12)]:
                price += rng.choice([0, 0, 0, 0, 0.01, -0.2, 0.75])
                obs_date = date(year, month, rng.choice([1, 28]))
                delay = timedelta(days=rng.choice([-3, 0, 0, 5, 90, 91, 800]), hours=23)
                loaded_at = datetime(*obs_date.timetuple()[:3]) + delay
                value = _maybe_edge_case_amount(price, rng)
                row = observation(
                    next(ids), value, str(obs_date), category, region, outlet
                )
                rows.append(_inject_nulls(row | {"loaded_at": loaded_at}, rng))
    return rows


def _generate_economies(rng: random.Random) -> list[tuple]:
    countries = [
        "Czech Republic",
        "czech republic",
        "Alba",
        "Brix",
        "Cora",
        "Dorn",
        "Esta",
        "Fen",
    ]
    rows = []
    for country in [*countries, None]:
        gdp = 1e12
        for year in range(1998, 2024):
            gdp *= rng.choice([0.98, 1, 1.05, 1.05, 1.08])
            for multiplier in rng.choice(
                [[], [1], [1], [1], [1], [1], [1, 1], [1, 1.01], [0]]
            ):
                row = (
                    country,
                    year,
                    to_money((gdp + 0.5) * multiplier),
                    30.5,
                    rng.randint(0, 3),
                )
                rows.append(
                    tuple(None if rng.random() < 0.03 else value for value in row)
                )
    return rows
