"""Compare the generic operators with window functions or brute-force references."""

from itertools import groupby
from random import Random

import pytest
from pyspark.sql.functions import col

from tests.brute_force import least_of_component, page_ranks, absorption_probabilities
from tests.support import collect_sorted_tuples
from tidemart.operators.compare import build_change_feed, count_column_differences
from tidemart.operators.components import connected_components
from tidemart.operators.joins import lookup_join
from tidemart.operators.markov import page_rank, compute_hitting_probabilities
from tidemart.operators.sequences import as_of_join, collapse_runs, with_neighbours
from tidemart.session import overridden, create_small_df

LINKS = "source string, target string, share double"


@pytest.fixture
def many_slices(spark):
    """Spread even small inputs across many partitions to simulate a hot key at scale."""
    settings = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with overridden(spark, settings):
        yield


def random_series(values, count=200):
    choice = Random(3).choice
    keys = ["hot"] * 6 + ["a", "m", "z"]
    return sorted((choice(keys), time, choice(values)) for time in range(count))


@pytest.mark.usefixtures("many_slices")
@pytest.mark.parametrize("values", [["x", "y", "z"], ["x", "y", *[None] * 40]])
def test_with_neighbours_matches_window_partitioned_by_key(spark, values):
    df = create_small_df(
        spark, random_series(values), "key string, time int, value string"
    )
    window = "OVER (PARTITION BY key ORDER BY time)"
    window_exprs = (
        "row_number()",
        "lag(value) IGNORE NULLS",
        "lead(value) IGNORE NULLS",
    )
    result_df = with_neighbours(df, ["key"], ["time"], col("value"))
    assert collect_sorted_tuples(result_df) == collect_sorted_tuples(
        df, "*", *(f"{expr} {window}" for expr in window_exprs)
    )


@pytest.mark.usefixtures("many_slices")
@pytest.mark.parametrize("values", [["x", "y", None], ["x", *[None] * 40]])
def test_collapse_runs_merges_across_partition_boundaries(spark, values):
    rows, expected = random_series(values), []
    for key, key_rows in groupby(rows, lambda row: row[0]):
        starts = [next(run)[1] for _, run in groupby(key_rows, lambda row: row[2])]
        spans = zip(starts, [*starts[1:], None])
        expected += [
            (key, position, *span) for position, span in enumerate(spans, start=1)
        ]
    df = create_small_df(spark, rows, "key string, time int, value string")
    result_df = collapse_runs(df, ["key"], "time", ["value"])
    assert (
        collect_sorted_tuples(result_df, "key", "position", "time", "next.time")
        == expected
    )


@pytest.mark.usefixtures("many_slices")
def test_as_of_join_matches_latest_state_at_event_time(spark):
    events = [(key, time // 4) for key, time, _ in random_series([None])] + [
        ("hot", 20)
    ] * 100
    states = [("hot", 5), ("hot", 20), ("hot", 21), ("a", 30), ("unused", 0)]
    result_df = as_of_join(
        create_small_df(spark, events, "key string, time int"),
        create_small_df(spark, states, "key string, since int"),
        ["key"],
        "time",
        "since",
    )
    assert collect_sorted_tuples(result_df, "key", "time", "state.since") == [
        (key, time, max((s for k, s in states if k == key and s <= time), default=None))
        for key, time in sorted(events)
    ]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_lookup_join_matches_standard_join(spark, how):
    df = create_small_df(
        spark, [("a", 1), ("a", 1), ("b", 2), (None, 3)], "key string, value int"
    )
    lookup_df = create_small_df(
        spark, [("a", "x"), ("c", "y"), (None, "z")], "key string, detail string"
    )
    assert collect_sorted_tuples(
        lookup_join(df, lookup_df, ["key"], how)
    ) == collect_sorted_tuples(df.join(lookup_df, "key", how))


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    chain = Random(5).sample(range(100), 100)
    star = [(150, leaf) for leaf in range(100, 200)]
    edges = [
        *zip(chain, chain[1:]),
        *star,
        (201, 202),
        (202, 203),
        (203, 201),
        (202, 201),
    ]
    result_df = connected_components(create_small_df(spark, edges, "a int, b int"))
    expected = least_of_component(edges)
    assert collect_sorted_tuples(result_df) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


@pytest.mark.parametrize(
    "links",
    [
        [
            ("a", "b", 0.5),
            ("a", "a", 0.25),
            ("a", "end", 0.25),
            ("b", "a", 1.0),
            ("c", "b", 1.0),
        ],
        [("a", "b", 1.0), ("b", "a", 0.9), ("b", "b", 0.1)],
    ],
    ids=["with a dead end", "without"],
)
def test_page_rank_matches_power_iteration(spark, links):
    actual = dict(
        collect_sorted_tuples(page_rank(create_small_df(spark, links, LINKS), steps=7))
    )
    assert actual == pytest.approx(page_ranks(links, steps=7), abs=1e-12)


def test_hitting_probabilities_handle_cycles_and_closed_classes(spark):
    edges = [
        *(("a", "goal", 0.5), ("a", "b", 0.25), ("a", "trap", 0.25)),
        *(("b", "a", 0.25), ("b", "end", 0.75)),
        *(("trap", "loop", 1.0), ("loop", "trap", 1.0), ("goal", "end", 1.0)),
    ]
    result_df = compute_hitting_probabilities(
        create_small_df(spark, edges, LINKS), "goal"
    )
    nonzero_probabilities = dict(
        collect_sorted_tuples(result_df.filter("probability > 0"))
    )
    assert nonzero_probabilities == pytest.approx(
        {"goal": 1, "a": 8 / 15, "b": 2 / 15}, abs=1e-11
    )
    assert nonzero_probabilities == pytest.approx(
        absorption_probabilities(edges, "goal"), abs=1e-11
    )


def test_hitting_probabilities_are_exact_for_cycle_with_low_exit_probability(spark):
    edges = [
        ("a", "b", 0.998),
        ("a", "goal", 0.001),
        ("a", "end", 0.001),
        ("b", "a", 1.0),
    ]
    actual = dict(
        collect_sorted_tuples(
            compute_hitting_probabilities(create_small_df(spark, edges, LINKS), "goal")
        )
    )
    assert actual == pytest.approx({"goal": 1, "a": 0.5, "b": 0.5}, abs=1e-15)


def test_hitting_probabilities_handle_thousands_of_intermediate_states(spark):
    intermediate_states = [f"typo {i}" for i in range(2000)]
    edges = [
        ("a", "goal", 0.5),
        *(("a", state, 0.5 / 2000) for state in intermediate_states),
    ]
    edges += [
        (state, target, 0.5) for state in intermediate_states for target in ("a", "end")
    ]
    actual = dict(
        collect_sorted_tuples(
            compute_hitting_probabilities(create_small_df(spark, edges, LINKS), "goal")
        )
    )
    assert actual == pytest.approx(
        {"goal": 1, "a": 2 / 3, **dict.fromkeys(intermediate_states, 1 / 3)}
    )


def test_comparisons_distinguish_nulls_from_values_and_missing_rows(spark):
    schema = "id string, value int"
    old_df = create_small_df(
        spark, [("same", None), ("filled", None), ("gone", 1)], schema
    )
    new_df = create_small_df(
        spark, [("same", None), ("filled", 0), ("added", None)], schema
    )
    assert collect_sorted_tuples(build_change_feed(old_df, new_df, "id")) == [
        ("delete", "gone", 1),
        ("insert", "added", None),
        ("update", "filled", 0),
    ]
    assert collect_sorted_tuples(count_column_differences(old_df, new_df, "id")) == [
        ("id", 4, 2),
        ("value", 2, 1),
    ]
