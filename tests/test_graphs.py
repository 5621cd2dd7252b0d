import random

import pytest

from tests.brute_force import find_nearby_pairs, groups_of
from weirhouse.operators.components import connected_components
from weirhouse.operators.markov import compute_hitting_probabilities
from weirhouse.operators.proximity import build_proximity_edges

HOUR = 3_600_000


@pytest.mark.parametrize("edges_per_task", [60, 100_000])
def test_connected_components_on_chain_star_and_random_edges(table, edges_per_task):
    rng = random.Random(4)
    chain_edges = [(f"c{i:04}", f"c{i + 1:04}") for i in range(300)]
    star_edges = [("hub", f"s{i}") for i in range(150)]
    random_edges = [
        tuple(f"r{n}" for n in rng.sample(range(200), 2)) for _ in range(80)
    ]
    edges = chain_edges + star_edges + random_edges + chain_edges[:5]
    edges_df = table(
        [*edges, ("loop", "loop"), ("half", None)], "source string, target string"
    )
    labels = connected_components(edges_df, edges_per_task).collect()
    assert len(labels) == len({node for edge in edges for node in edge})
    assert len({label.component for label in labels}) == len(groups_of(edges))
    assert groups_of(labels) == groups_of(edges)


def test_empty_graph_has_no_components(table):
    assert (
        connected_components(table([], "source bigint, target bigint")).collect() == []
    )


def generate_random_events():
    rng = random.Random(5)
    centres = [(179.99, 10, 0.3), (0, 89.9, 0.05), (20, 20, 0.3)]
    return [
        (
            rng.randrange(-5 * HOUR, 5 * HOUR),
            rng.gauss(lon, stddev),
            rng.gauss(lat, stddev),
        )
        for lon, lat, stddev in centres
        for _ in range(200)
    ]


def generate_boundary_clusters():
    """Generate dense clusters spaced just inside or outside the distance and time thresholds."""
    rng = random.Random(6)
    offsets = [
        (0, 0.0),
        (0, 0.0985),
        (0, 0.1995),
        (HOUR + 90, 0.0),
        (2 * HOUR + 200, 0.0),
    ]
    events = [
        (
            time + rng.randrange(100),
            50 + rng.random() / 100,
            40 + lat_offset + rng.random() / 100,
        )
        for time, lat_offset in offsets
        for _ in range(60)
    ]
    return events + events[:1] * 40


@pytest.mark.parametrize(
    ("positions", "exact_pairs"),
    [(generate_random_events(), 1_024), (generate_boundary_clusters(), 400)],
)
def test_proximity_graph_components_match_brute_force(table, positions, exact_pairs):
    events = [(f"e{index}", *position) for index, position in enumerate(positions)]
    events_df = table(
        events, "id string, time bigint, longitude double, latitude double"
    )
    edges = build_proximity_edges(events_df, 10, HOUR, exact_pairs).collect()
    expected = groups_of(find_nearby_pairs(events, 10, HOUR))
    assert len(expected) > 1
    assert groups_of(edges) == expected


def test_hitting_probabilities_with_cycles_and_absorbing_states(table):
    transitions = [
        ("new", "held", 1),
        ("new", "done", 499),
        ("new", "lost", 500),
        ("held", "new", 1),
        ("held", "ping", 999),
        ("ping", "pong", 1),
        ("pong", "ping", 1),
        ("done", "new", 5),
    ]
    transitions_df = table(transitions, "source string, target string, moves bigint")
    prob_from_new = 0.499 / (1 - 1e-6)
    probabilities = dict(
        compute_hitting_probabilities(transitions_df, "done").collect()
    )
    assert probabilities == pytest.approx(
        {"done": 1, "new": prob_from_new, "held": prob_from_new / 1_000}, abs=1e-11
    )


def test_hitting_probabilities_for_long_cycle_with_low_exit_probability(table):
    cycle = [(f"s{n}", f"s{(n + 1) % 3_000}", 3_996) for n in range(3_000)]
    exits = [("s0", "done", 1), ("s0", "lost", 3)]
    transitions_df = table(cycle + exits, "source string, target string, moves bigint")
    probabilities = dict(
        compute_hitting_probabilities(transitions_df, "done").collect()
    )
    assert probabilities == pytest.approx(
        {"done": 1, **{source: 0.25 for source, _, _ in cycle}}
    )
