"""Test the point maps, whose jitter cannot be expressed in the SQL definitions."""

import math
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal
from itertools import pairwise

import numpy as np
import pytest

from recordlens import Study
from recordlens.operators.geocode import compute_bounding_box
from recordlens.operators.jitter import (
    add_noise,
    compute_jitter_from_gaps,
    number_duplicates,
)
from recordlens.plans.geocoding.jobs import jitter_coordinates
from recordlens.plans.maps import jobs
from recordlens.sources.outputs import Outputs
from tests.support import assert_same_rows, run_sql_definition, frame, to_sorted_tuples

AXES = ("lon", "lat")


def reference_jitter_amount(values):
    extent = max(values) - min(values) or abs(values[0]) or 1
    precision = Decimal(1).scaleb(math.floor(math.log10(extent)) - 3)
    rounded = sorted(
        {Decimal(repr(value)).quantize(precision, ROUND_HALF_UP) for value in values}
    )
    min_gap = min(
        (b - a for a, b in pairwise(rounded)),
        default=abs(rounded[0]) / 10 or extent / 10,
    )
    return 0.001 * float(min_gap)


def positions_by_row(table):
    """Return a (non-coordinate values, (lon, lat)) pair for each row."""
    other_columns = [name for name in table.column_names if name not in AXES]
    return [
        (tuple(row[n] for n in other_columns), (row["lon"], row["lat"]))
        for row in table.to_pylist()
    ]


@pytest.mark.parametrize(
    ("job", "before_noise"),
    [
        (jobs.listing_points, "located_listings"),
        (jobs.ad_points, "located_ads"),
        (jobs.person_points, "located_people"),
    ],
)
def test_jittered_points_are_distinct_and_within_jitter_amount(
    spark, any_inputs, job, before_noise
):
    published = job(spark, any_inputs).toArrow()
    located = run_sql_definition(before_noise, any_inputs)
    assert published.column_names == located.column_names
    jittered = positions_by_row(published)
    exact = positions_by_row(located)
    assert Counter((row, p[0] is None) for row, p in jittered) == Counter(
        (row, p[0] is None) for row, p in exact
    )

    origins = {row: position for row, position in exact if position[0] is not None}
    pairs = [(position, origins[row]) for row, position in jittered if row in origins]
    assert len({position for position, _ in pairs}) == len(pairs)
    for axis in (0, 1) if pairs else ():
        amount = reference_jitter_amount([origin[axis] for origin in origins.values()])
        max_offset = max(
            abs(position[axis] - origin[axis]) for position, origin in pairs
        )
        assert amount / 2 < max_offset <= amount * (1 + 1e-6)


@pytest.mark.parametrize(
    ("job", "color"),
    [
        (jobs.listing_markers, "short_color"),
        (jobs.ad_markers, "long_color"),
        (jobs.person_markers, "short_color"),
    ],
)
def test_markers_are_colored_by_full_job_title(spark, any_inputs, job, color):
    markers = job(spark, any_inputs)
    title_columns = ["job_title"] if "job_title" in markers.columns else []
    query = f"SELECT {', '.join([*title_columns, color])} FROM result WHERE layer = '{job.__name__}'"
    expected = run_sql_definition("marker_colors", any_inputs, query)
    assert_same_rows(markers.select(*title_columns, "fill_color"), expected)


def test_jitter_coordinates_reports_jitter_amounts(spark, any_inputs):
    points = jitter_coordinates(spark, any_inputs).toArrow()
    query = "SELECT row_id, lon, lat FROM result WHERE lon IS NOT NULL"
    expected = run_sql_definition("geocode_addresses", any_inputs, query)
    assert_same_rows(points.select(["row_id", *AXES]), expected)
    for axis in AXES if points.num_rows else ():
        amount = reference_jitter_amount(points[axis].to_pylist())
        assert points[f"{axis}_amount"].unique().to_pylist() == [
            pytest.approx(amount, rel=1e-9)
        ]
        offsets = points[f"new_{axis}"].to_numpy() - points[axis].to_numpy()
        assert amount / 2 < np.abs(offsets).max() <= amount * (1 + 1e-6)


def test_spread_points_span_jitter_range_and_are_published(spark, sample, tmp_path):
    spread_df = jobs.spread_listing_points(spark, sample, tmp_path)
    query = """
        SELECT name, street_address, popup, lon, lat, 'EPSG:4326' FROM result WHERE lon IS NOT NULL
    """
    assert_same_rows(
        spread_df.drop("x", "y"), run_sql_definition("located_listings", sample, query)
    )

    points = spread_df.toPandas()
    max_offset = 0.002 * math.hypot(np.ptp(points.lon), np.ptp(points.lat))
    lon_scale = math.cos(math.radians((points.lat.min() + points.lat.max()) / 2))
    assert 0.99 < (points.y - points.lat).abs().max() / max_offset <= 1
    assert 0.99 < (points.x - points.lon).abs().max() / (max_offset * lon_scale) <= 1

    path = Outputs(spark, tmp_path).current_path("spread_listing_points")
    wkt_rows = (
        spark.read.csv(path, header=True, escape='"').select("geometry").collect()
    )
    written_coords = [
        tuple(map(float, wkt.removeprefix("POINT (")[:-1].split()))
        for (wkt,) in wkt_rows
    ]
    assert sorted(written_coords) == sorted(zip(points.x, points.y))


@pytest.mark.parametrize(
    "values",
    [
        [0.0, 0.0],
        [-72.123456],
        [1e-9, 1.0, 0.5],
        [-170.0, 15.25, 15.35],
        [2.0005, 2.0, 3.0],
    ],
)
def test_jitter_amounts_match_reference_for_small_inputs(spark, values):
    points = frame(
        spark, "lon double, lat double", [(value, value) for value in [*values, None]]
    )
    assert compute_jitter_from_gaps(points, 0.005) == dict.fromkeys(
        AXES, pytest.approx(reference_jitter_amount(values))
    )


def test_noise_is_uniform_independent_and_ignores_row_order(spark):
    rows = [("a", None, 0.0, 0.0)] * 3000 + [(None, "a", 0.0, 0.0)] * 3000
    schema = "p string, q string, lon double, lat double"
    amounts = {"lon": 1.0, "lat": 1.0}
    jittered = to_sorted_tuples(add_noise(frame(spark, schema, rows), amounts, seed=0))
    reordered_df = frame(spark, schema, rows[::-1]).repartition(5)
    assert jittered == to_sorted_tuples(add_noise(reordered_df, amounts, seed=0))

    _, _, lon, lat = zip(*jittered)
    assert len(set(lon)) == len(rows)
    assert np.abs(np.sort(lon) - np.linspace(-1, 1, len(rows))).max() < 0.05
    assert abs(np.corrcoef(lon, lat)[0, 1]) < 0.05


def test_noise_is_determined_by_seed(spark, data_dir):
    def get_positions(seed):
        points = jobs.person_points(
            spark, str(data_dir / "sf0.001"), study=Study(seed=seed)
        )
        return set(to_sorted_tuples(points.select(*AXES).dropna()))

    assert get_positions(1) == get_positions(1)
    assert get_positions(1).isdisjoint(get_positions(2))


def test_duplicates_are_numbered_across_blocks(spark):
    df = frame(spark, "v string", [["hot"]] * 10 + [[None]] * 3 + [["once"]])
    assert_same_rows(
        number_duplicates(df, "n", block_size=3),
        [
            (v, n + 1)
            for v, count in (("hot", 10), (None, 3), ("once", 1))
            for n in range(count)
        ],
    )


def test_bounding_box_pads_only_zero_width_axis(spark):
    points = frame(
        spark, "lon double, lat double", [(1.0, 5.0), (2.0, 5.0), (None, 9.0)]
    )
    assert_same_rows(
        compute_bounding_box(points, padding=0.5), [(2, 1.0, 4.5, 2.0, 5.5)]
    )
