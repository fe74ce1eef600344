"""Test deduplication, lookups, incremental filters and timelines against brute-force results."""

from datetime import timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from aerostrata.operators import dedup, incremental, timeline
from aerostrata.operators.lookups import (
    MAX_BROADCAST_KEYS,
    backfill,
    join_lookup,
    prefilter_history,
)
from tests.support import at, to_multiset, make_df

VERSIONS = [
    ("a", 1, "x"),
    ("a", 2, None),
    ("a", None, "z"),
    ("b", 1, "y"),
    ("b", 1, "y"),
]
VERSIONS += [(None, 5, "n"), (None, 4, "m")]


@pytest.fixture
def versions():
    return make_df("key string, version int, value string", VERSIONS).repartition(3)


def test_first_per_key_preserves_whole_rows_and_null_keys(versions):
    latest_first = [F.desc_nulls_last("version")]
    expected = [("a", 2, None), ("b", 1, "y"), (None, 5, "n")]
    assert to_multiset(
        dedup.first_per_key(versions, ["key"], latest_first)
    ) == to_multiset(expected)
    assert to_multiset(
        dedup.first_per_key(versions, ["key"], latest_first, "rn"), "rn"
    ) == {(1,): 3}
    assert to_multiset(
        dedup.max_per_key(versions, ["key"], ["version", "value"])
    ) == to_multiset(expected)
    assert dedup.distinct_on(versions, ["key"], latest_first).collect() == expected


def test_first_complete_per_key_matches_natural_join(spark, versions):
    latest_first = [F.desc_nulls_last("version")]
    joined_df = spark.sql(
        "SELECT DISTINCT * FROM {rows} NATURAL JOIN {winners}",
        rows=versions,
        winners=dedup.first_per_key(versions, ["key"], latest_first),
    )
    complete_df = dedup.first_complete_per_key(versions, ["key"], latest_first)
    assert (
        to_multiset(complete_df)
        == to_multiset(joined_df)
        == to_multiset([("b", 1, "y")])
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_lookup_matches_regular_join(versions, how):
    lookup_df = make_df("key string, size int", [("a", 1), ("c", 3), (None, 9)])
    assert to_multiset(join_lookup(versions, lookup_df, ["key"], how)) == to_multiset(
        versions.join(lookup_df, "key", how)
    )


def test_history_is_prefiltered_only_when_increment_is_broadcastable():
    history_df = make_df("id string", [(" 007",), ("7",), ("8",), ("junk",), (None,)])
    increment_df = make_df("id bigint", [(7,), (7,), (None,)])
    assert to_multiset(
        prefilter_history(history_df, increment_df, 3, "id")
    ) == to_multiset([(" 007",), ("7",)])
    assert (
        prefilter_history(history_df, increment_df, MAX_BROADCAST_KEYS + 1, "id")
        is history_df
    )


def test_backfill_replaces_only_the_placeholder():
    df = make_df("id int, place string", [(1, "?"), (2, "?"), (3, "known"), (1, "A")])
    lookup_df = make_df(
        "id int, place string", [(1, "A"), (1, "A"), (1, ""), (2, None), (3, "other")]
    )
    expected = [(1, "A"), (1, ""), (2, "?"), (3, "known")]
    assert to_multiset(backfill(df, lookup_df, "id", "place", "?")) == to_multiset(
        expected
    )


def test_require_unique_reports_duplicate_key(versions):
    incremental.require_unique(versions.distinct(), ["key", "version"])
    with pytest.raises(
        incremental.DuplicateKeyError, match="2 rows with key='b', version=1"
    ):
        incremental.require_unique(versions, ["key", "version"])


def test_watermark_filter_is_exclusive_and_keeps_all_rows_for_empty_target():
    rows = [
        (at("2025-03-01"),),
        (at("2025-03-05"),),
        (at("2025-03-05 00:00:00.000001"),),
        (None,),
    ]
    source_df = make_df("time timestamp_ntz", rows)

    def filter_new_rows(target_rows, lookback=timedelta(0)):
        target_df = make_df("time timestamp_ntz", target_rows)
        return to_multiset(
            incremental.filter_after_watermark(source_df, target_df, "time", lookback)
        )

    assert filter_new_rows(rows[:2]) == to_multiset(rows[2:3])
    assert filter_new_rows(rows[:2], timedelta(days=4)) == to_multiset(rows[1:3])
    assert filter_new_rows([]) == filter_new_rows([(None,)]) == to_multiset(rows)


def test_merge_actions_use_null_safe_equality():
    target_df = make_df("id int, value string", [(1, "a"), (2, None), (3, "c")])
    source_df = make_df("id int, value string", [(2, None), (3, None), (4, "d")])
    actions = dict(
        incremental.classify_merge_actions(target_df, source_df, ["id"]).collect()
    )
    assert actions == {1: "kept", 2: "unchanged", 3: "updated", 4: "inserted"}


def generate_skewed_rows(seed: int, num_rows: int) -> list[tuple]:
    """Generate (key, time, value) rows with a hot key, timestamp ties and null values."""
    rng = Random(seed)
    return [
        (
            rng.choice(["hot", "hot", "a", f"rare{rng.randrange(20)}"]),
            at("2025-03-01") + timedelta(minutes=15 * rng.randrange(60)),
            rng.choice([None, 1, 2, 3]),
        )
        for _ in range(num_rows)
    ]


@pytest.fixture(params=["whole", "sliced"])
def any_length(request, monkeypatch):
    """Run a test with the default slice size, then with one that splits timelines across tasks."""
    if request.param == "sliced":
        monkeypatch.setattr(timeline, "ROWS_PER_SLICE", 10)


def test_running_values_match_per_key_scan(any_length):
    rows = list({row[:2]: row for row in generate_skewed_rows(1, 200)}.values())
    events_df = make_df("key string, time timestamp_ntz, value int", rows)
    timelines = (
        timeline.Timelines.of(events_df, ["key"], "time")
        .with_previous("previous", F.col("value"))
        .with_running_count("large", F.col("value") > 1)
    )

    def compute_expected_row(key, time, value):
        prior_values = [
            v for k, _, v in sorted(r for r in rows if r[1] < time) if k == key and v
        ]
        running_count = sum(v > 1 for v in [*prior_values, value or 0])
        return (
            key,
            time,
            value,
            prior_values[-1] if prior_values else None,
            running_count,
        )

    assert to_multiset(timelines.rows) == to_multiset(
        compute_expected_row(*row) for row in rows
    )


def test_as_of_joins_match_brute_force(any_length):
    facts = [row[:2] for row in generate_skewed_rows(2, 150)] + [
        ("hot", None),
        (None, at("2025-03-02")),
    ]
    events = [
        (key, time, value or 0) for key, time, value in generate_skewed_rows(3, 150)
    ]
    input_dfs = (
        make_df("key string, time timestamp_ntz", facts),
        make_df("key string, happened timestamp_ntz, value int", events),
    )

    def brute_force_join(select_match, predicate):
        for key, time in facts:
            matches = [
                (t, v) for k, t, v in events if k == key and time and predicate(t, time)
            ]
            yield key, time, *select_match(matches, default=(None, None))

    latest_df = timeline.join_latest(*input_dfs, ["key"], "time", ["happened", "value"])
    next_df = timeline.join_next(*input_dfs, ["key"], "time", ["happened", "value"])
    assert to_multiset(latest_df) == to_multiset(
        brute_force_join(max, lambda event_time, time: event_time <= time)
    )
    assert to_multiset(next_df) == to_multiset(
        brute_force_join(min, lambda event_time, time: event_time > time)
    )
