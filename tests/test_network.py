"""Tests for delay propagation through aircraft rotations and the route network."""

import random
from collections import Counter

import numpy as np
import pytest

from tarmac.operators.centrality import compute_delay_centrality
from tarmac.operators.propagation import find_delay_chains
from tarmac.queries.dashboards import airport_delay_centrality
from tests.builders import flight, flights, record, records, collect_sorted_tuples


def assert_solves_the_linear_system(centrality_df, routes):
    airports = sorted({airport for route in routes for airport in route})
    n_airports = len(airports)
    adjacency = np.zeros((n_airports, n_airports))
    for (origin, dest), count in Counter(routes).items():
        adjacency[airports.index(origin), airports.index(dest)] = count
    transition_matrix = np.array(
        [
            row / row.sum() if row.any() else np.full(n_airports, 1 / n_airports)
            for row in adjacency
        ]
    )
    exact_pagerank = np.linalg.solve(
        np.eye(n_airports) - 0.85 * transition_matrix.T,
        np.full(n_airports, 0.15 / n_airports),
    )

    rows = collect_sorted_tuples(centrality_df)
    assert [row[:3] for row in rows] == list(
        zip(airports, adjacency.sum(axis=1), adjacency.sum(axis=0))
    )
    assert [row[3] for row in rows] == pytest.approx(exact_pagerank, rel=1e-4)


def test_centrality_on_flight_history_matches_exact_pagerank(spark, data_dir, duck):
    delayed_routes = duck.sql(
        "SELECT ORIGIN, DEST FROM flight_history WHERE ARR_DELAY > 0 AND ORIGIN || DEST IS NOT NULL"
    )
    assert_solves_the_linear_system(
        airport_delay_centrality(spark, data_dir), delayed_routes.fetchall()
    )


def test_centrality_handles_cycles_self_loops_dangling_and_disconnected_nodes(spark):
    routes = [
        ("A", "B"),
        ("B", "A"),
        ("C", "A"),
        ("C", "A"),
        ("C", "C"),
        ("C", "D"),
        ("E", "E"),
    ]
    delayed_flights = [
        flight(ORIGIN=origin, DEST=dest, ARR_DELAY=1.0) for origin, dest in routes
    ]
    ignored_flights = [
        flight(ORIGIN="F", ARR_DELAY=0.0),
        flight(ORIGIN=None, ARR_DELAY=1.0),
    ]
    assert_solves_the_linear_system(
        compute_delay_centrality(flights(spark, *delayed_flights, *ignored_flights)),
        routes,
    )


def test_delay_chains_break_on_disconnected_legs_or_no_propagated_delay(spark):
    legs = [
        ("0600", "A", "B", "20", "7"),
        ("0600", "A", "B", "30", None),
        ("0800", "B", "C", "25", "25"),
        ("1000", "C", "D", "0", "10"),
        ("1200", "D", "E", "15", "15"),
        ("1400", "X", "F", "40", "15"),
        ("900", "F", "Y", "99", "99"),
        ("1600", "F", "G", "x", "5"),
    ]
    columns = ("CRSDepTime", "Origin", "Dest", "ArrDelay", "LateAircraftDelay")
    tail_numbers = ("N1", "", None)
    raw_df = records(
        spark,
        *(
            record(Tail_Number=tail, **dict(zip(columns, leg)))
            for leg in legs
            for tail in tail_numbers
        ),
    )
    assert [row[2:] for row in collect_sorted_tuples(find_delay_chains(raw_df))] == [
        ("0600", "A", "B", 30.0, 3, "D", 35.0),
        ("1400", "X", "F", 40.0, 2, "G", 5.0),
    ]


def test_multi_hour_chains_for_placeholder_tail_number_match_python_reference(spark):
    rng = random.Random(0)
    departure_times = sorted(
        rng.sample(range(1200), 150) + rng.sample(range(1200, 2400), 12)
    )
    legs = [
        (f"{time:04}", *rng.choices("AAAAAAAAAB", k=2), *rng.choices(range(12), k=2))
        for time in departure_times
    ]
    chains = []
    for prev_leg, leg in zip([None, *legs], legs):
        if prev_leg and leg[4] > 0 and prev_leg[3] > 0 and leg[1] == prev_leg[2]:
            chains[-1].append(leg)
        else:
            chains.append([leg])
    columns = ("CRSDepTime", "Origin", "Dest", "ArrDelay", "LateAircraftDelay")
    raw_df = records(
        spark,
        *(
            record(Tail_Number="UNKNOWN", **dict(zip(columns, map(str, leg))))
            for leg in legs
        ),
    )
    assert any(len({leg[0][:2] for leg in chain}) > 2 for chain in chains)
    assert [row[2:] for row in collect_sorted_tuples(find_delay_chains(raw_df))] == [
        (*chain[0][:4], len(chain), chain[-1][2], sum(leg[4] for leg in chain[1:]))
        for chain in chains
        if len(chain) > 1
    ]
