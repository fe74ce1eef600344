"""Test graph algorithms and connection reports against brute-force implementations."""

import re
from collections import Counter
from datetime import timedelta
from itertools import count
from random import Random

import numpy as np
import pytest

from aerostrata import plain_sql
from aerostrata.operators import graph
from aerostrata.operators.graph import shortest_paths, page_rank
from aerostrata.reports import network
from aerostrata.sinks import scratch
from tests.support import at, to_multiset, make_df, run_sql

LEG_SCHEMA = (
    "flight_id string, origin string, destination string, departure_date timestamp_ntz"
)
EDGE_SCHEMA = "origin string, destination string, weight bigint"


def generate_legs(seed: int, max_legs: int, span_hours: int) -> list[tuple]:
    rng = Random(seed)
    routes = (rng.sample("HHHABCDE", 2) for _ in range(max_legs))
    return [
        (
            f"f{index}",
            *route,
            at("2025-03-01") + timedelta(hours=3 * rng.randrange(span_hours // 3)),
        )
        for index, route in enumerate(routes)
        if route[0] != route[1]
    ]


def is_valid_connection(inbound: tuple, outbound: tuple, max_gap: timedelta) -> bool:
    return (
        inbound[2] == outbound[1]
        and timedelta(hours=3) <= outbound[3] - inbound[3] <= max_gap
    )


def power_iteration(weights: Counter, damping: float = 0.85) -> dict[str, float]:
    nodes = sorted({node for edge in weights for node in edge})
    adjacency = np.array(
        [[weights[source, target] for source in nodes] for target in nodes], float
    )
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    ranks = np.full(len(nodes), 1 / len(nodes))
    for _ in range(400):
        ranks = (1 - damping) / len(nodes) + damping * (
            adjacency / adjacency.sum(axis=0)
        ) @ ranks
    return dict(zip(nodes, ranks))


def test_shortest_paths_are_directed_and_break_ties_by_smallest_first_hop():
    edges_df = make_df(
        "origin string, destination string", ["AC", "AB", "AB", "BD", "CD", "DA", "EE"]
    )
    expected = "AB1B AC1C AD2B BD1D BA2D BC3D CD1D CA2D CB3D DA1A DB2A DC2A".split()
    actual = ["".join(map(str, row)) for row in shortest_paths(edges_df).collect()]
    assert sorted(actual) == sorted(expected)


def test_page_rank_converges_using_native_distributed_joins(monkeypatch, capsys):
    def explain_and_materialize(df, purpose):
        df.explain()
        return scratch.materialized(df, purpose)

    monkeypatch.setattr(graph, "materialized", explain_and_materialize)
    weights = Counter(
        [leg[1:3] for leg in generate_legs(1, 40, 30)] + [("A", "dead end")]
    )
    edges_df = make_df(
        EDGE_SCHEMA, [(*edge, weight) for edge, weight in weights.items()]
    )
    ranks = dict(page_rank(edges_df, damping=0.3, tolerance=1e-3).collect())
    expected_ranks = power_iteration(weights, damping=0.3)
    assert ranks.keys() == expected_ranks.keys()
    assert (
        sum(abs(ranks[node] - expected_ranks[node]) for node in expected_ranks) <= 1e-3
    )
    plans = capsys.readouterr().out
    assert "Join" in plans and not re.search(
        "Python|Pandas|Arrow|Coalesce|SinglePartition", plans
    )


def test_airport_importance_matches_power_iteration(spark, awkward_bronze):
    legs_sql = plain_sql.inline_dependencies(
        "SELECT origin, destination FROM flight_legs"
    )
    weights = Counter(run_sql(legs_sql, awkward_bronze)[1])
    airports = network.airport_importance(spark, awkward_bronze).collect()
    importance = {row.airport: row.importance for row in airports}
    assert importance == pytest.approx(power_iteration(weights), abs=1e-11)
    for row in airports:
        assert row.departures == sum(
            n for edge, n in weights.items() if edge[0] == row.airport
        )
        assert row.arrivals == sum(
            n for edge, n in weights.items() if edge[1] == row.airport
        )


def test_onward_connections_match_brute_force():
    legs = generate_legs(2, 200, 200)

    def compute_expected_row(leg):
        connections = [
            b
            for b in legs
            if is_valid_connection(leg, b, timedelta(hours=24)) and b[2] != leg[1]
        ]
        earliest_departure = min((b[3] for b in connections), default=None)
        return (
            leg[0],
            len(connections),
            len({b[2] for b in connections}),
            earliest_departure,
        )

    assert to_multiset(
        network.count_onward_connections(make_df(LEG_SCHEMA, legs))
    ) == to_multiset(map(compute_expected_row, legs))


def test_min_legs_to_airport_match_brute_force():
    legs = generate_legs(3, 90, 900)
    min_legs = {leg: 1 for leg in legs if leg[2] == "E"}
    for path_length in count(2):
        visited = list(min_legs)
        for leg in set(legs) - set(visited):
            if any(
                is_valid_connection(leg, next_leg, timedelta(hours=72))
                for next_leg in visited
            ):
                min_legs[leg] = path_length
        if len(min_legs) == len(visited):
            break
    assert path_length > 4
    journeys_df = network.compute_min_legs_to_airport(make_df(LEG_SCHEMA, legs), "E")
    assert to_multiset(journeys_df) == to_multiset(
        (leg[0], min_legs.get(leg)) for leg in legs
    )
