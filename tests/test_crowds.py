"""Test spatial joins and density clustering on skewed data with many points in one hotspot."""

import numpy as np
import pytest

from recordlens.operators.clusters import assign_density_clusters
from recordlens.operators.overlay import join_points_to_boxes
from recordlens.sources.scratch import checkpoint
from tests.support import assert_same_rows, frame, max_partition_fraction

DEGREES_PER_METRE = 180 / np.pi / 6_371_000


@pytest.mark.usefixtures("as_if_large")
def test_quadtree_reduces_partition_skew_without_losing_matches(spark):
    rng = np.random.default_rng(1)
    scattered = rng.uniform(-64, 64, (8000, 2))
    hotspot = rng.normal(0, 0.001, (8000, 2))
    coords = np.vstack([scattered.round(), hotspot, np.tile([-12.0, 8.0], (8000, 1))])
    bounds = [
        (x, y, x + 16, y + 16) for x in range(-76, 64, 16) for y in range(-72, 64, 16)
    ]
    bounds += [(*min_corner, *(min_corner + 0.0004)) for min_corner in hotspot[:20]] + [
        (-12, 8, -12, 8),
        (0, 0, 13, 15),
    ]
    points_df = frame(
        spark,
        "id long, x double, y double",
        [(n, *point) for n, point in enumerate(coords)],
    )
    schema = "box long, min_x double, min_y double, max_x double, max_y double"
    boxes_df = frame(spark, schema, [(n, *box) for n, box in enumerate(bounds)])

    joined_df = join_points_to_boxes(checkpoint(points_df), boxes_df, crowd=100)
    containment_masks = [
        ((coords >= box[:2]) & (coords <= box[2:])).all(axis=1) for box in bounds
    ]
    assert_same_rows(
        joined_df.select("box", "id"), np.argwhere(containment_masks).tolist()
    )
    assert max_partition_fraction(joined_df) < 0.22
    assert max_partition_fraction(join_points_to_boxes(points_df, boxes_df)) > 0.22


def brute_force_clusters(keys, coords):
    lon, lat = np.radians(coords).T
    lat_term, lon_term = (
        np.sin((angle[:, None] - angle) / 2) ** 2 for angle in (lat, lon)
    )
    haversine = np.minimum(lat_term + np.cos(lat[:, None]) * np.cos(lat) * lon_term, 1)
    is_neighbor = 2 * 6371 * np.arcsin(np.sqrt(haversine)) <= 0.05
    is_core = is_neighbor.sum(axis=1) >= 5
    noise_label = len(keys)
    labels, previous_labels = (
        np.where(is_core, np.arange(noise_label), noise_label),
        None,
    )
    while not np.array_equal(labels, previous_labels):
        labels, previous_labels = (
            np.where(is_neighbor & is_core, labels, noise_label).min(axis=1),
            labels,
        )
    roles = np.where(
        is_core, "core", np.where(labels < noise_label, "edge", "alone")
    ).tolist()
    return list(zip(keys, roles, [[*keys, None][label] for label in labels]))


@pytest.mark.usefixtures("as_if_large")
def test_clusters_match_brute_force_near_pole_date_line_and_adjacent_hotspots(spark):
    rng = np.random.default_rng(2)
    diagonal = rng.uniform(0, 12, (300, 1)) * [1, 1]
    parallel_lines = [
        diagonal + np.array([offset, -offset]) / np.sqrt(2)
        for offset in (0, 49.999, 100.1)
    ]
    coords_in_metres = [
        *parallel_lines,
        rng.uniform(1000, 1900, (400, 2)),
        np.tile([5000.0, 0], (5, 1)),
    ]
    date_line = (
        rng.uniform(-120, 120, (40, 2)) * DEGREES_PER_METRE + [360, 180]
    ) % 360 - 180
    pole = np.column_stack([rng.uniform(-180, 180, 30), 90 - rng.uniform(0, 0.001, 30)])
    coords = rng.permutation(
        np.vstack([np.vstack(coords_in_metres) * DEGREES_PER_METRE, date_line, pole])
    )
    keys = [f"{n:04d}" for n in range(len(coords))]
    points_df = frame(spark, "key string, lon double, lat double", zip(keys, *coords.T))
    expected = brute_force_clusters(keys, coords)
    assert {role for _, role, _ in expected} == {"core", "edge", "alone"}
    clustered_df = assign_density_clusters(checkpoint(points_df), "key", 0.05, 5)
    assert_same_rows(clustered_df.select("key", "role", "cluster"), expected)


def test_clusters_hotspot_without_all_pairs_comparison(spark):
    points_df = spark.range(200_000).selectExpr(
        "string(id) AS key",
        "-71 + id % 500 / 5e5 AS lon",
        "42 + id DIV 500 / 5e5 AS lat",
    )
    clustered_df = assign_density_clusters(checkpoint(points_df), "key", 0.05, 5)
    assert_same_rows(
        clustered_df.groupBy("role", "cluster").count(), [("core", "0", 200_000)]
    )
