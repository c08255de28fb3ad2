"""Test connected components and partner counts against a breadth-first search reference."""

import random
from collections import defaultdict

import pytest

from recordlens.operators.components import connected_components
from recordlens.plans.identities.networks import build_business_networks
from tests.support import assert_same_rows, frame


def reference_components(edges):
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    components = {}
    for start in sorted(neighbours):
        members, frontier = set(), set() if start in components else {start}
        while frontier:
            members |= frontier
            frontier = set().union(*(neighbours[node] for node in frontier)) - members
        components |= dict.fromkeys(members, (start, len(members)))
    return [(node, *component) for node, component in components.items()]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("edges_per_task", [0, 100_000])
def test_components_match_reference_for_chain_hub_and_random_edges(
    spark, edges_per_task
):
    rng = random.Random(1)
    chain = [(n, n + 1) for n in range(3000)]
    hub = [(7000, n) for n in range(5000, 8000)]
    random_edges = [tuple(rng.choices(range(10_000, 14_000), k=2)) for _ in range(2000)]
    edges = chain + hub + random_edges + [(-1, -1)]
    assert_same_rows(
        connected_components(
            frame(spark, "a long, b long", [*edges, (None, -5)]), edges_per_task
        ),
        reference_components(edges),
    )


def test_ad_with_many_names_avoids_pairwise_expansion(spark):
    names = [f"n{number:05d}" for number in range(40_000)]
    name_ids = [
        "; ".join(names),
        "n00001; n00002; outsider",
        "outsider; friend",
        "loner; loner",
        None,
    ]
    networks = build_business_networks(
        frame(spark, "row_id long, name_id string", enumerate(name_ids))
    )
    partner_counts = dict.fromkeys(names, 39_999)
    partner_counts |= {"n00001": 40_000, "n00002": 40_000, "outsider": 3, "friend": 1}
    assert_same_rows(
        networks,
        [
            ("loner", 0, "loner", 1),
            *((name, n, "friend", 40_002) for name, n in partner_counts.items()),
        ],
    )


def test_large_overlapping_ads_avoid_pairwise_expansion(spark):
    names = [f"n{number:05d}" for number in range(50_000)]
    name_ids = ["; ".join(names[:40_000]), "; ".join(names[10_000:])]
    networks = build_business_networks(
        frame(spark, "row_id long, name_id string", enumerate(name_ids))
    )
    assert_same_rows(
        networks.groupBy("partners").count(), [(39_999, 20_000), (49_999, 30_000)]
    )
