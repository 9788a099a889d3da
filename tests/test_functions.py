import math
from datetime import date, datetime
from itertools import product

import pytest
from pyspark.sql.functions import col

from touchline.functions.numbers import ratio, to_score
from touchline.functions.splits import allowed_splits
from touchline.functions.text import badge_path, is_bad_decimal, kickoff, plain_decimal
from touchline.rules import SquadRules


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates a column function and maps each input (a value or argument tuple) to its result."""

    def evaluate(column_fn, schema, inputs):
        df = spark.createDataFrame(
            [args if isinstance(args, tuple) else (args,) for args in inputs], schema
        )
        return dict(
            zip(
                inputs,
                (
                    row[0]
                    for row in df.select(column_fn(*map(col, df.columns))).collect()
                ),
            )
        )

    return evaluate


def test_parses_only_plain_decimals(apply):
    invalid_inputs = [
        None,
        "",
        " ",
        "NaN",
        "Infinity",
        "4,5",
        "1e3",
        "+1",
        ".5",
        "5.",
        "1d",
        "\t2",
        "2\n",
        "1 2",
    ]
    expected = {"1.5": 1.5, " -20 ": -20.0, "007.50": 7.5} | dict.fromkeys(
        invalid_inputs
    )
    assert apply(plain_decimal, "text string", expected) == expected


def test_missing_decimal_is_not_flagged_as_malformed(apply):
    expected = {None: False, "": False, " 2 ": False, " ": True, "n/a": True}
    assert apply(is_bad_decimal, "text string", expected) == expected


def test_kickoff_parses_only_valid_timestamps_in_exact_format(apply):
    invalid_inputs = [
        None,
        "",
        "TBC",
        "2025-02-29T15:00:00Z",
        "2025-01-04T24:00:00Z",
        "2025-01-04T15:00:00",
        " 2025-01-04T15:00:00Z",
    ]
    expected = {
        "2024-02-29T15:00:00Z": datetime(2024, 2, 29, 15),
        "2025-03-09T02:30:00Z": datetime(2025, 3, 9, 2, 30),
    }
    assert apply(
        kickoff, "text string", [*expected, *invalid_inputs]
    ) == expected | dict.fromkeys(invalid_inputs)


def test_badge_path_preserves_punctuation_and_replaces_each_space(apply):
    expected = {
        "St Mary's": "/st_mary's.svg",
        "ÉTOILE  Söder ": "/étoile__söder_.svg",
        None: None,
    }
    assert apply(badge_path, "name string", expected) == expected


def test_division_by_zero_returns_null_or_signed_infinity(apply):
    expected = {
        (12, 2.0): 6.0,
        (0, 0.0): None,
        (-1, 0.0): -math.inf,
        (2, 0.0): math.inf,
        (None, 0.0): None,
        (1, None): None,
    }
    assert apply(ratio, "points long, games double", expected) == expected


def test_to_score_rounds_to_millionths_and_nulls_non_finite_values(apply):
    expected = {
        0.1: 100_000,
        4e-7: 0,
        6e-7: 1,
        -2.5: -2_500_000,
        math.inf: None,
        -math.inf: None,
        math.nan: None,
    }
    assert apply(to_score, "value double", expected) == expected


@pytest.mark.parametrize(("rising", "splits_of_100"), [(True, 67), (False, 1140)])
def test_allowed_splits_match_brute_force(apply, rising, splits_of_100):
    max_budget_rules = SquadRules(budget=120, rising_shares=rising)
    splits_by_budget = apply(
        lambda budget: allowed_splits(max_budget_rules, budget),
        "budget long",
        [0, 82, 92, 93, 100, 120],
    )
    assert len(splits_by_budget[100]) == splits_of_100
    for budget, splits in splits_by_budget.items():
        candidates = (
            [g, d, m, budget - g - d - m]
            for g, d, m in product(range(8, 70), range(25, 70), range(30, 70))
        )
        assert (splits or []) == [
            split
            for split in candidates
            if split[3] >= 20 and (not rising or split == sorted(split))
        ]
        if splits:
            rules = SquadRules(budget=budget, rising_shares=rising)
            assert rules.greatest_shares == [max(shares) for shares in zip(*splits)]


def test_squad_rules_reject_budget_below_minimum():
    with pytest.raises(ValueError, match="need 93"):
        SquadRules(budget=92)
