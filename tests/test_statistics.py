import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedgauge.operators import ranks, significance
from feedgauge.operators.histograms import histogram
from tests.compare import assert_rows_equal
from tests.rows import create_df

ARMS = (1, 2)

# Cover frequent ties, both signs, and values that fall in the same range as well as far apart.
VALUES = st.one_of(
    st.sampled_from([0.0, -0.0, 0.5, 1.0, 5e-324]),
    st.floats(-1e6, 1e6),
    st.floats(0.25, 0.2501),
)
SAMPLES = st.lists(VALUES, min_size=1, max_size=40)
FAST_HYPOTHESIS_SETTINGS = settings(max_examples=4, deadline=None, database=None)


def create_samples_df(spark, *groups):
    """Create a DataFrame of numbered groups, each given as one sequence of values per arm."""
    observations = [
        (group, arm, None if value is None else float(value))
        for group, arms in enumerate(groups)
        for arm, values in enumerate(arms, start=1)
        for value in values
    ]
    rows = [(unit_id, *observation) for unit_id, observation in enumerate(observations)]
    return create_df(spark, rows, "unit long, group int, exp_group int, x double")


def test_welch_matches_known_values_in_both_arm_orders(spark):
    samples_df = create_samples_df(spark, ([1, 2, 3, 4, 5, None], [2, 4, 6, 8, 10]))
    result = tuple(significance.welch_test(samples_df, "x", ARMS).first())
    assert result == pytest.approx(
        (5, 5, 3, 6, -1.897367, 5.882353, 0.107531), abs=1e-6
    )
    swapped_result = tuple(significance.welch_test(samples_df, "x", (2, 1)).first())
    assert swapped_result == pytest.approx(
        (5, 5, 6, 3, 1.897367, 5.882353, 0.107531), abs=1e-6
    )


def test_mann_whitney_matches_known_values_and_ignores_other_arms(spark):
    samples_df = create_samples_df(
        spark, ([1, 2, 3, 4, 5, None], [2, 4, 6, 8, 10], [3.5, 4])
    )
    result = tuple(significance.mann_whitney_test(samples_df, "x", ARMS).first())
    assert result == pytest.approx((5, 5, 5, 1.471196, 0.141238), abs=1e-6)


def test_degenerate_samples_return_nulls_without_raising(spark):
    samples_df = create_samples_df(
        spark, ([1, 2], []), ([1], [1, 1]), ([0.1] * 30, [0.1] * 70), ([None], [None])
    )
    sample_sizes = [(0, 2, 0), (1, 1, 2), (2, 30, 70), (3, 0, 0)]
    assert_rows_equal(
        significance.build_scorecard(samples_df.repartition(5), "x", ARMS, ["group"]),
        [
            (group, test, n1, n2, None, None, None)
            for group, n1, n2 in sample_sizes
            for test in ("welch", "mann_whitney")
        ],
    )
    assert_rows_equal(
        significance.welch_test(create_samples_df(spark), "x", ARMS),
        [(0, 0, *[None] * 5)],
    )
    assert_rows_equal(
        significance.mann_whitney_test(create_samples_df(spark), "x", ARMS),
        [(0, 0, *[None] * 3)],
    )


def test_only_mann_whitney_detects_bimodal_effect_with_equal_means(spark):
    rng = np.random.default_rng(1)
    control = rng.normal(0.2, 0.05, 5000)
    treated = np.concatenate(
        [rng.normal(0.1, 0.03, 3000), rng.normal(0.35, 0.05, 2000)]
    )
    samples_df = create_samples_df(
        spark, (control, treated - treated.mean() + control.mean())
    )
    scorecard_df = significance.build_scorecard(samples_df, "x", ARMS).select(
        "test", "significant"
    )
    assert_rows_equal(scorecard_df, [("welch", False), ("mann_whitney", True)])


@FAST_HYPOTHESIS_SETTINGS
@given(st.lists(st.tuples(SAMPLES, SAMPLES), min_size=10, max_size=10))
def test_u_statistic_matches_pairwise_comparison_count(spark, groups):
    expected = [
        (group, sum((a > b) + (a == b) / 2 for a in first_arm for b in second_arm))
        for group, (first_arm, second_arm) in enumerate(groups)
        if len({*first_arm, *second_arm}) > 1
    ]
    results_df = significance.mann_whitney_test(
        create_samples_df(spark, *groups), "x", ARMS, ["group"]
    )
    assert_rows_equal(results_df.select("group", "u").dropna(), expected)


@FAST_HYPOTHESIS_SETTINGS
@given(st.lists(SAMPLES, min_size=10, max_size=10))
def test_midranks_and_quantiles_match_brute_force(spark, groups):
    samples_df = create_samples_df(spark, *(([*values, None],) for values in groups))
    assert_rows_equal(
        ranks.add_midranks(samples_df, "x", "unit", ["group"]).select(
            "group", "x", "tied", "midrank"
        ),
        [
            (
                group,
                x,
                values.count(x),
                sum(y < x for y in values) + (values.count(x) + 1) / 2,
            )
            for group, values in enumerate(groups)
            for x in values
        ],
    )
    quantile_levels = {"least": 0, "p10": 0.1, "median": 0.5, "p90": 0.9, "greatest": 1}
    assert_rows_equal(
        ranks.exact_quantiles(samples_df, "x", quantile_levels, ["group"]),
        [
            (
                group,
                len(values),
                *np.quantile(values, list(quantile_levels.values())).tolist(),
            )
            for group, values in enumerate(groups)
        ],
    )


def test_histogram_assigns_edge_values_to_upper_bin_and_max_to_last_bin(spark):
    samples_df = create_samples_df(
        spark, ([0, 0.1, 0.25, 0.5 - 1e-13, 0.75, 1, None], [0.3]), ([7, 7],)
    )
    bin_bounds = [(1, 0.0, 0.25), (2, 0.25, 0.5), (3, 0.5, 0.75), (4, 0.75, 1.0)]
    assert_rows_equal(
        histogram(samples_df, "x", "group", "exp_group", bins=4, keep_empty=True),
        [
            *(
                (0, 1, *bounds, count)
                for bounds, count in zip(bin_bounds, [2, 1, 1, 2])
            ),
            *(
                (0, 2, *bounds, count)
                for bounds, count in zip(bin_bounds, [0, 1, 0, 0])
            ),
            (1, 1, 1, 7.0, 7.0, 2),
        ],
    )


def test_auto_binning_uses_finer_of_freedman_diaconis_and_sturges(spark):
    rng = np.random.default_rng(2)
    cases = [
        ("fd", rng.normal(size=3000)),
        ("sturges", rng.uniform(size=64)),
        ("sturges", np.array([0.0] * 30 + [1.0, 2.5])),
    ]
    expected = []
    for group, (bin_rule, values) in enumerate(cases):
        counts, edges = np.histogram(values, bin_rule)
        expected += [
            (group, 1, n + 1, float(edges[n]), float(edges[n + 1]), int(count))
            for n, count in enumerate(counts)
            if count
        ]
    samples_df = create_samples_df(spark, *((values,) for _, values in cases))
    assert_rows_equal(histogram(samples_df, "x", "group", "exp_group"), expected)


def test_auto_binning_raises_on_bin_index_overflow(spark):
    samples_df = create_samples_df(spark, ([0.0, 1e-9, 2e-9, 3e-9, 4e-9, 1e6],))
    with pytest.raises(Exception, match="too spread out"):
        histogram(samples_df, "x", "group", "exp_group").collect()


def test_estimated_percentiles_are_within_rank_error_tolerance(spark):
    values = np.random.default_rng(3).exponential(size=50_000)
    percentiles_df = ranks.estimate_percentiles(
        create_samples_df(spark, ([*values, None],)), "x", [10, 50, 90]
    )
    assert Counter(row.percent for row in percentiles_df.collect()) == {
        10: 1,
        50: 1,
        90: 1,
    }
    for n, percent, estimate in percentiles_df.collect():
        assert n == len(values)
        assert math.isclose((values <= estimate).mean(), percent / 100, abs_tol=0.001)
