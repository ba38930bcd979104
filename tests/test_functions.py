"""Test column expressions against hand-computed results. The malformed strings are synthetic."""

from __future__ import annotations

import math
import random
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from reelcast.functions import dates, metrics, numeric, text
from reelcast.functions.records import RecordListSpec
from reelcast.operators.lists import extract_list_items
from reelcast.runtime import create_local_dataframe
from tests import brute_force


@pytest.fixture
def apply(spark):
    def evaluate(column_fn, values: list, dtype: str = "string") -> list:
        return [
            row[0]
            for row in create_local_dataframe(spark, zip(values), f"x {dtype}")
            .select(column_fn("x"))
            .collect()
        ]

    return evaluate


@pytest.fixture(
    params=[{}, {"id": "bigint", "name": "string"}],
    ids=["no fields declared", "fields declared"],
)
def names_in(spark, request):
    def parse_names(cells: list) -> list:
        spec = RecordListSpec("x", "name", request.param)
        return [
            row.x
            for row in extract_list_items(
                create_local_dataframe(spark, zip(cells), "x string"), [spec]
            ).collect()
        ]

    return parse_names


def test_month_first_dates(apply):
    valid = {
        "1/1/19": date(2019, 1, 1),
        "1/1/20": date(1920, 1, 1),
        "02/29/00": date(2000, 2, 29),
    }
    valid |= {"2/20/2015": date(2015, 2, 20), "10/10/1582": date(1582, 10, 10)}
    invalid = ["2/30/15", "2/29/1900", "13/1/15", "0/1/15", "1/1/1000", "1/1/015"]
    invalid += [" 1/1/15", "1/1/15\n", "\u0661/\u0661/\u0661\u0665", "", None]
    assert apply(dates.month_first_date, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_date_layouts(apply):
    cases = {
        "2015/2/20": "year_first",
        "2/20/15": "month_first",
        "1000/1/1": "invalid",
        "": "invalid",
        None: "null",
    }
    assert apply(dates.date_layout, list(cases)) == list(cases.values())


def test_date_parts_use_iso_weeks(apply):
    (parts,) = apply(
        lambda x: F.array(
            *dates.extract_date_parts(dates.month_first_date(x), "d").values()
        ),
        ["1/1/16"],
    )
    assert parts == [2016, 4, 1, 53, 1, 1]


def test_utc_date_ignores_session_time_zone(spark, apply):
    timestamps = [
        datetime(2024, 5, 1, 23, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 5, tzinfo=UTC),
    ]
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert apply(dates.utc_date, timestamps, "timestamp") == [
            date(2024, 5, 1),
            date(1969, 12, 31),
        ]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_text_statistics(apply):
    texts = ["Big Red Dog", "a  b\tc", "\U0001f3ace\u0301", "", None]
    assert apply(text.char_count, texts) == [11, 6, 3, 0, 0]
    assert apply(text.word_count, texts) == [3, 3, 1, 0, 0]
    assert apply(text.printed_word_length, texts) == [21, 16, 7, 4, 4]
    assert apply(text.presence, texts) == ["not null"] * 4 + ["null"]


def test_unigrams_and_bigrams(apply):
    actual = apply(
        lambda x: text.unigrams_and_bigrams(text.tokenize(x)),
        ["Été, a_1! B", "one", None],
    )
    assert actual == [["été", "a_1", "b", "été a_1", "a_1 b"], ["one"], []]


@pytest.mark.parametrize(
    ("values", "expected"),
    [([1, 2, 3, 10], 1.763633), ([0.1] * 3, 0), ([1, 2, None], None)],
)
def test_sample_skewness(apply, values, expected):
    assert apply(numeric.sample_skewness, values, "double") == [
        pytest.approx(expected, abs=1e-6)
    ]


def test_finite_and_scaling(apply):
    assert apply(
        numeric.finite, [0.0, math.nan, math.inf, -math.inf, None], "double"
    ) == [0.0, None, None, None, None]
    assert apply(
        lambda x: numeric.min_max_scaled(x, 1.0, 5.0), [1, 2, 9, None], "double"
    ) == [0.0, 0.25, 2.0, None]
    assert apply(
        lambda x: numeric.min_max_scaled(x, 3.0, 3.0), [3, 4, None], "double"
    ) == [0.0, 0.0, None]


def test_metrics(spark):
    df = create_local_dataframe(
        spark, [(1, 1), (2, 2), (3, 5), (9, None)], "y double, p double"
    )
    assert df.agg(metrics.mse("y", "p"), metrics.r2("y", "p")).first() == pytest.approx(
        (4 / 3, -1)
    )
    df = create_local_dataframe(spark, [(1, 3), (1, -2)], "y double, p double")
    metrics_df = df.agg(
        metrics.rmsle("y", "p"),
        metrics.rmsle("y", "p", "ln"),
        metrics.count_outside_log_domain("y", "p"),
    )
    assert metrics_df.first() == pytest.approx((math.log(2), math.log(3), 1))


def test_list_parsing_edge_cases(names_in):
    cases = {
        "[]": [],
        "[{}, {'name': None}, {'name': 'None'}, {'name': ''}]": [
            None,
            None,
            "None",
            "",
        ],
        r"[{'name': 'a\xa0b\u200b\101\q\\x41'}]": ["a\xa0b\u200bA\\q\\x41"],
        "[{'name': 'first', 'name': 'last'}]": ["last"],
        "[{'name': 1984}]": ["1984"],
    }
    malformed = ["", "[", "]", "[,]", "[[]", "[{}][]", "[{},[]", "[{} {}]"]
    malformed += ["[{'a': [1]}]", "[{'a': null}]", "x\0]", r"[{'a': '\x1'}]"]
    assert names_in([*cases, *malformed, None]) == [
        *cases.values(),
        *[None] * (len(malformed) + 1),
    ]


def test_list_parsing_matches_python_on_random_and_truncated_input(names_in):
    rng = random.Random(1)
    tokens = [
        *"ab '\"\\{}[],:$\t\n\0\xa0\u200b\ufeff\U000e0001\U0001f3ac中",
        "None",
        "'name': ",
    ]

    def make_text() -> str | None:
        return rng.choice(
            [None, *["".join(rng.choices(tokens, k=rng.randrange(8)))] * 5]
        )

    def make_record() -> dict:
        return dict(
            rng.sample(
                [
                    ("name", make_text()),
                    ("id", rng.randint(-5, 5)),
                    ("job", make_text()),
                ],
                rng.randrange(4),
            )
        )

    valid_cells = [
        repr([make_record() for _ in range(rng.randrange(4))]) for _ in range(1500)
    ]
    cells = valid_cells + [cell[: rng.randrange(len(cell))] for cell in valid_cells]
    parsed = map(brute_force.records, cells)
    assert names_in(cells) == [
        records and [record.get("name") for record in records] for records in parsed
    ]


def test_parses_very_large_list_cell(names_in):
    records = [{"name": "x'" * 20_000 + '"'}] + [
        {"id": i, "name": f"n{i}"} for i in range(20_000)
    ]
    assert names_in([repr(records), repr(records)[:-1]]) == [
        [record["name"] for record in records],
        None,
    ]
