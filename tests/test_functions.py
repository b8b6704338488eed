import pytest

from gangway.functions import numeric, text, voting
from gangway.plans.passenger_columns import age_cat
from gangway.runtime import create_small_df
from gangway.schema import VOTE_WEIGHTS
from tests.odd_tables import NAN


@pytest.fixture
def check(spark):
    """Assert that an expression over column ``x`` maps each input to its expected output."""

    def assert_outputs(expression, input_type, cases, name="x"):
        df = create_small_df(
            spark, [(value,) for value in cases], f"{name} {input_type}"
        )
        assert [row[0] for row in df.select(expression).collect()] == list(
            cases.values()
        )

    return assert_outputs


def test_split_part_returns_null_for_missing_part_and_keeps_empty_string(check):
    cases = {
        "A/1/P": "P",
        "A/1": None,
        "A/1/": "",
        "A/1/P/x": "P",
        "": None,
        None: None,
    }
    check(text.split_part("x", "/", 2), "string", cases)


def test_split_part_treats_separator_as_literal(check):
    check(text.split_part("x", ".", 1), "string", {"a.b": "b", "ab": None})


def test_parse_numeric_id_returns_null_for_invalid_ids(check):
    cases = {
        "0001_01": 101,
        "0001": 1,
        "_": None,
        " 1": None,
        "1\n": None,
        "9" * 19: None,
    }
    check(text.parse_numeric_id("x"), "string", cases)


def test_age_buckets_include_upper_bound(check):
    cases = {
        -1.0: None,
        0.0: None,
        12.0: "Child",
        17.0: "Teen",
        17.5: "Adult",
        64.0: "Adult",
    }
    check(
        age_cat(),
        "double",
        {**cases, 65.0: "Senior", NAN: None, None: None},
        name="age",
    )


def test_bucketize_requires_strictly_increasing_edges():
    with pytest.raises(ValueError, match="rising edges"):
        numeric.bucketize("x", [0, 5, 5], ["a", "b"])


def test_threshold_flags_are_strict_and_zero_for_missing_values(check):
    check(numeric.below_flag("x", 18), "double", {17.9: 1, 18.0: 0, NAN: 0, None: 0})
    check(numeric.above_flag("x", 18), "double", {18.1: 1, 18.0: 0, NAN: 0, None: 0})


def test_row_sum_treats_missing_values_as_zero(check):
    check(numeric.row_sum(["x", "x"]), "double", {2.0: 4.0, NAN: 0.0, None: 0.0})


def test_decode_label_maps_only_one_to_true(check):
    check(voting.decode_label("x"), "int", {1: True, 0: False, 2: False, None: False})


def test_soft_vote_applies_weights_and_resolves_ties_to_false(spark):
    scores = [
        (0.5, 0.5, 0.5, 0.5, 0.5),
        (0.4, 0.9, 0.4, 0.9, 0.4),
        (0.0, 0.5, 0.5, 0.95, 0.5),
        (NAN, None, 0.7, None, None),
        (None, None, NAN, None, None),
    ]
    df = create_small_df(
        spark, scores, ", ".join(f"p_{name} double" for name in VOTE_WEIGHTS)
    )
    for scale in (1, 7):
        blended = voting.weighted_mean_probability(
            {name: scale * weight for name, weight in VOTE_WEIGHTS.items()}
        )
        probabilities, predictions = zip(
            *df.select(blended, voting.is_positive_vote(blended)).collect()
        )
        assert probabilities == pytest.approx(
            [0.5, 0.6176, 0.5124, 0.7, None], abs=1e-4
        )
        assert predictions == (False, True, True, True, False)
