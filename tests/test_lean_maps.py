"""Tests for the shuffle volume and storage footprint of the map jobs. All rows are synthetic."""

import gzip
from itertools import product

import pytest

from recordlens import Study
from recordlens.operators.borders import layer_borders
from recordlens.plans.inputs import Inputs
from recordlens.plans.reports.jobs import rebuild_maps
from recordlens.plans.reports.steps import ReportRun
from recordlens.session import session_settings
from recordlens.sources import scratch
from recordlens.sources.outputs import Outputs
from tests.layers import square, town
from tests.support import make_inputs, to_sorted_tuples


@pytest.fixture
def inputs(tmp_path):
    """One existing tailoress ad and two identical new milliner ads, one of them delivered twice."""
    location = {"city": "Quillbury", "state": "MA"}
    text = "New,Milliner,,Quillbury,MA,,Bonnets of all kinds,,,,1845,,,"
    return make_inputs(
        tmp_path / "in",
        ads=[
            {"row_id": 1, "name": 'Zoë "Z",\nHem', "job_title": "Tailoress", **location}
        ],
        listings=[{"name": "Ada", "street_address": "1 Mill St", **location}] * 500,
        people=[{"row_id": 1, "name": "Ada", "ad_id": "a", **location}],
        ad_links=[{"ad_id": "a", "ad_link": "a.png"}],
        towns=[town("QUILLBURY", [square(0, 0, 10)])],
        gazetteer=[
            {"address": "Quillbury, MA", "lon": -71.0, "lat": 42.0},
            {"address": "1 Mill St, Quillbury, MA", "lon": -71.5, "lat": 42.5},
        ],
        ad_lines=[
            {"file_name": "a.csv", "line_no": n, "line_text": text} for n in (2, 3, 3)
        ],
    )


def publish(spark, inputs, output_dir, **settings):
    ReportRun(
        Inputs(spark, inputs), Outputs(spark, output_dir), Study(**settings)
    ).point_files()
    return [file.read_bytes() for file in output_dir.glob("*_points/part-*")]


def count_shuffled_rows(plan):
    metric = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    child_total = sum(
        count_shuffled_rows(children.apply(i)) for i in range(children.size())
    )
    return child_total + (metric.get().value() if metric.isDefined() else 0)


def test_gzipped_point_files_yield_same_content_and_maps(spark, inputs, tmp_path):
    published_dir = tmp_path / "published"
    uncompressed = publish(spark, inputs, published_dir)
    features = to_sorted_tuples(
        rebuild_maps(spark, inputs, tmp_path / "a", published_dir)
    )
    compressed = publish(spark, inputs, published_dir, gzip_point_files=True)

    decompressed = b"".join(map(gzip.decompress, compressed))
    assert sorted(decompressed.splitlines()) == sorted(
        b"".join(uncompressed).splitlines()
    )
    assert 4 * sum(map(len, compressed)) < len(decompressed)
    assert len(features) == 504
    assert (
        to_sorted_tuples(rebuild_maps(spark, inputs, tmp_path / "b", published_dir))
        == features
    )


def test_rebuild_materializes_only_required_columns_of_new_ads(
    spark, inputs, tmp_path, monkeypatch
):
    publish(spark, inputs, tmp_path / "out")
    stored_dfs, original_store = [], scratch._stored

    def spy_store(df, path):
        stored_dfs.append(stored_df := original_store(df, path))
        return stored_df

    monkeypatch.setattr(scratch, "_stored", spy_store)
    rebuild_maps(spark, inputs, tmp_path / "out")
    (new_ads_df,) = [df for df in stored_dfs if "job_title" in df.columns]
    assert to_sorted_tuples(new_ads_df) == [("Milliner", "Quillbury", "MA")] * 2


def test_layer_borders_avoids_shuffling_one_row_per_vertex(spark, tmp_path):
    def make_ring(x, y):
        sides = zip(square(x, y, 50), [(1, 0), (0, 1), (-1, 0), (0, -1)])
        return [
            (x0 + dx * n, y0 + dy * n)
            for (x0, y0), (dx, dy) in sides
            for n in range(50)
        ]

    towns = [
        town(f"T {x} {y}", [make_ring(x, y)])
        for x, y in product((-50, 0, 50), repeat=2)
    ]
    towns_df = Inputs(spark, make_inputs(tmp_path, towns=towns)).read("towns")
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        borders_df = layer_borders(towns_df, "town")
        actual = sorted(
            (len(border.uses), len(border.xs)) for border in borders_df.collect()
        )
    assert actual == [(1, 51)] * 4 + [(1, 101)] * 4 + [(2, 51)] * 12
    # The nine rings have 1,800 vertices in total.
    assert (
        0 < count_shuffled_rows(borders_df._jdf.queryExecution().executedPlan()) < 180
    )
