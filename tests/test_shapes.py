"""Test polygon simplification and spatial overlay against brute-force references."""

import math
import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations, pairwise, product

import pytest
from pyspark.sql import functions as F

from recordlens import Study
from recordlens.functions.projection import STATE_PLANE
from recordlens.operators.overlay import locate_points
from recordlens.plans.shapes.jobs import (
    load_boundaries,
    simplify_towns,
    simplify_with_repair,
)
from recordlens.sources.outputs import Outputs
from recordlens.sources.schemas import TABLE_SCHEMAS
from recordlens.sources.tables import read_table
from tests.layers import (
    edges_cross,
    edges,
    holds,
    open_rings,
    make_town_grid,
    signed_area,
    square,
    touches,
    town,
)
from tests.support import assert_same_rows, frame, read_input_rows, make_inputs


def brute_force_weights(rings):
    """Return the Visvalingam weight of each vertex in a layer; arc endpoints get infinity."""
    neighbours = defaultdict(set)
    for a, b in (edge for ring in rings for edge in edges(ring)):
        neighbours[a].add(b)
        neighbours[b].add(a)
    weights = {}
    for ring in rings:
        endpoints = [i for i, p in enumerate(ring) if len(neighbours[p]) > 2] or [
            ring.index(min(ring))
        ]
        for start, end in pairwise([*endpoints, endpoints[0] + len(ring)]):
            arc, max_area = (ring + ring)[start : end + 1], 0
            weights[arc[0]] = math.inf
            while len(arc) > 2:
                triangles = zip(arc, arc[1:], arc[2:])
                area, point = min(
                    (abs(signed_area(a, b, c)), b) for a, b, c in triangles
                )
                weights[point] = max_area = max(max_area, area)
                arc.remove(point)
    return weights


def brute_force_simplify(towns, keep_share):
    rings = open_rings(towns)
    weights = brute_force_weights(rings.values())

    def top_by_weight(points, count):
        return set(sorted(points, key=lambda point: (-weights[point], point))[:count])

    num_removable = sum(weight < math.inf for weight in weights.values())
    retained = top_by_weight(
        weights,
        len(weights)
        - num_removable
        + math.ceil(num_removable * Fraction(str(keep_share))),
    )
    retained = retained.union(*(top_by_weight(ring, 3) for ring in rings.values()))
    return [
        (*key, position, *point)
        for key, ring in rings.items()
        for position, point in enumerate(ring, 1)
        if point in retained
    ]


def read_stored_rings(spark, output_dir, name):
    layer = (
        Outputs(spark, output_dir)
        .read_table(name, TABLE_SCHEMAS["towns"])
        .toArrow()
        .to_pylist()
    )
    assert all(
        ring[0] == ring[-1]
        for row in layer
        for part in row["geometry"]
        for ring in part
    )
    return open_rings(layer)


def as_rings(vertices):
    rings = defaultdict(list)
    for name, polygon, ring, _, x, y, *_ in sorted(vertices):
        rings[name, polygon, ring].append((x, y))
    return dict(rings)


def test_simplify_matches_brute_force_on_sample(spark, sample, tmp_path):
    expected = brute_force_simplify(read_input_rows(sample, "towns"), 0.02)
    assert_same_rows(simplify_towns(spark, sample, tmp_path), expected)
    assert read_stored_rings(spark, tmp_path, "simplified_towns") == as_rings(expected)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("share", [0.0, 0.02, 0.3, 0.9, 1.0])
def test_simplify_handles_ties_holes_and_multipolygons(spark, tmp_path, share):
    touching = [town("CORNER", [square(0, 0, 5)]), town("TO CORNER", [square(5, 5, 5)])]
    wedge = town("WEDGE", [[(20, 0), (30, 0), (20, 9)]])
    towns = [*make_town_grid(3, random.Random(1)), *touching, wedge]
    simplified_df = simplify_towns(
        spark, make_inputs(tmp_path, towns=towns), study=Study(keep_share=share)
    )
    assert_same_rows(simplified_df, brute_force_simplify(towns, share))


def assert_same_topology(original, simplified):
    all_edges = {
        tuple(sorted(edge)) for ring in simplified.values() for edge in edges(ring)
    }
    assert not any(
        edges_cross(first, second) for first, second in combinations(all_edges, 2)
    )
    points = {point for ring in simplified.values() for point in ring}
    for key, ring in simplified.items():
        assert ring == [point for point in original[key] if point in points]
        xs, ys = zip(*original[key])
        for x, y in points - set(ring):
            if min(xs) <= x <= max(xs) and min(ys) <= y <= max(ys):
                assert not touches(ring, (x, y))
                assert holds(ring, (x, y)) == holds(original[key], (x, y))


def test_repair_preserves_topology_on_sample(spark, sample, tmp_path):
    original = open_rings(read_input_rows(sample, "towns"))
    simplified = as_rings(simplify_with_repair(spark, sample, tmp_path).collect())
    assert_same_topology(original, simplified)
    assert {name for name, _, _ in simplified} == {name for name, _, _ in original}
    assert len(simplified) < len(original)
    assert sum(map(len, simplified.values())) < 0.08 * sum(map(len, original.values()))
    stored = read_stored_rings(spark, tmp_path, "publication_towns")
    assert sorted(stored.values()) == sorted(simplified.values())


@pytest.mark.usefixtures("as_if_large")
def test_repair_restores_vertices_to_avoid_overlap_and_drops_tiny_polygon(
    spark, tmp_path
):
    bay = [(100, 45), (70, 44), (40, 46), (40, 54), (70, 56), (100, 55)]
    cape = [(50, 50), (110, 48), (110, 0), (200, 0), (200, 100), (110, 100), (110, 52)]
    towns = [
        town(
            "BAY", [[(0, 0), (100, 0), *bay, (100, 100), (0, 100)]], [square(-9, -9, 1)]
        ),
        town("CAPE", [cape]),
        town("ISLET", [square(42, 48, 3)]),
    ]
    input_dir = make_inputs(tmp_path, towns=towns)
    vertices = simplify_with_repair(
        spark, input_dir, study=Study(keep_share=0.25)
    ).collect()
    assert any(vertex.restored for vertex in vertices)
    assert set(as_rings(vertices)) == {("BAY", 1, 1), ("CAPE", 1, 1), ("ISLET", 1, 1)}
    assert_same_topology(open_rings(towns), as_rings(vertices))


def test_repair_prefers_gentle_bend_over_larger_spike(spark, tmp_path):
    spike, bend = (50, -40), (50, 103)
    ring = [(0, 0), (45, 0), spike, (55, 0), (100, 0), (100, 100), bend, (0, 100)]
    touching = [
        town(f"AT {x}", [[(x, 0), (base_x, -1), (base_x, -2)]])
        for x, base_x in ((45, 44), (55, 56))
    ]
    input_dir = make_inputs(tmp_path, towns=[town("A", [ring]), *touching])
    # Keep half of the ten removable vertices: the four corners and one more.
    study = Study(keep_share=0.5)
    without_repair, with_repair = (
        {(row.x, row.y) for row in job(spark, input_dir, study=study).collect()}
        & {spike, bend}
        for job in (simplify_towns, simplify_with_repair)
    )
    assert (without_repair, with_repair) == ({spike}, {bend})


@pytest.mark.parametrize("job", [simplify_towns, simplify_with_repair, load_boundaries])
def test_empty_layer_returns_empty_result(spark, tmp_path, job):
    assert job(spark, make_inputs(tmp_path)).isEmpty()


@pytest.mark.usefixtures("as_if_large")
def test_locate_points_handles_vertices_edges_and_holes(spark, tmp_path):
    towns = [
        town("B", [square(0, 0, 8), square(1, 1, 2), [(4, 4), (7, 4), (4, 7)]]),
        town("A", [[(8, 0), (12, 4), (10, 4), (12, 8), (8, 8)]]),
        town(
            "C",
            [square(1, 1, 2)],
            [square(-1e6, -1e6, 1e6 - 1)],
            [square(13, 1, 0.001)],
        ),
    ]
    rings = open_rings(towns)

    def find_town(point):
        touching = [key[0] for key, ring in rings.items() if touches(ring, point)]
        containing = [key[:2] for key, ring in rings.items() if holds(ring, point)]
        return min(
            touching
            or [part[0] for part in containing if containing.count(part) == 1]
            or [None]
        )

    points = list(product([step / 2 for step in range(-4, 28)], repeat=2))
    rows = [
        (-1, None, None),
        (-2, 1e300, 0.0),
        *((n, *point) for n, point in enumerate(points)),
    ]
    layer = read_table(spark, make_inputs(tmp_path, towns=towns), "towns")
    located_df = locate_points(
        frame(spark, "id int, x double, y double", rows), "id", layer, "town"
    )
    assert_same_rows(
        located_df.select("id", "town"),
        [(-1, None), (-2, None), *enumerate(map(find_town, points))],
    )


def test_projection_is_true_to_scale_on_standard_parallel(spark):
    lat, step = STATE_PLANE.parallels[0], 1e-4
    coords = [(-71.5, 41.0), (-73.0, lat), (-73 + step, lat)]
    points_df = frame(spark, "lon double, lat double", coords)
    origin, west, east = points_df.select(
        *STATE_PLANE.project(F.col("lon"), F.col("lat"))
    ).collect()
    assert tuple(origin) == pytest.approx((200_000, 750_000), abs=1e-6)
    lat_rad = math.radians(lat)
    radius = (
        6378137
        * math.cos(lat_rad)
        / math.sqrt(1 - 0.00669438002290 * math.sin(lat_rad) ** 2)
    )
    assert math.dist(west, east) == pytest.approx(radius * math.radians(step), rel=1e-7)
