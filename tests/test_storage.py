"""Check that partitioned and bucketed inputs give the same results with fewer reads and shuffles."""

import re

import pytest
from pyspark.sql import functions as F

from recordlens.cli import find_jobs
from recordlens.operators.geocode import geocode
from recordlens.plans.geocoding.index import read_positions
from recordlens.plans.inputs import Inputs
from recordlens.plans.maps.points import AD_POINTS
from recordlens.plans.storage.jobs import arrange_tables, index_gazetteer
from recordlens.plans.towns.counts import count_ads_per_town
from recordlens.settings import DEFAULT_STUDY
from recordlens.sources.buckets import is_bucketed
from recordlens.sources.tables import read_table
from tests.support import (
    add_rows,
    assert_same_rows,
    run_sql_definition,
    max_partition_fraction,
)


@pytest.fixture(scope="module")
def arranged(spark, awkward, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("tables") / "Ada's tables")
    arrange_tables(spark, awkward, output_dir)
    return output_dir


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "name",
    ["ads_per_town", "job_titles", "stream_ads_per_town", "geocode_with_fallback"],
)
def test_storage_layout_does_not_change_results(spark, awkward, arranged, name):
    assert_same_rows(
        find_jobs()[name](spark, arranged), run_sql_definition(name, awkward)
    )


def test_state_filter_prunes_partitions(spark, arranged, capsys):
    counts_df = count_ads_per_town(
        *Inputs(spark, arranged).state(DEFAULT_STUDY), DEFAULT_STUDY
    )
    assert re.search(
        r"PartitionFilters: \[[^\]]*state_folder#\d+ = MA",
        get_query_plan(counts_df, capsys),
    )


def test_nonstandard_states_share_a_partition_and_remain_queryable(spark, tmp_path):
    states = ["MA", " MA\t", "VT", "ma", "Mass./x=y", "NA", "", None]
    add_rows(
        tmp_path / "in",
        "ads",
        [{"row_id": n, "state": s} for n, s in enumerate(states)],
    )
    partition_sizes_df = arrange_tables(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert_same_rows(
        partition_sizes_df, [("ads", "MA", 2), ("ads", "VT", 1), ("ads", "other", 5)]
    )
    for state, row_ids in {"MA": [[0], [1]], "Mass./x=y": [[4]], "NH": []}.items():
        ads_df = read_table(spark, f"{tmp_path}/out", "ads", state=state)
        assert_same_rows(ads_df.select("row_id"), row_ids)
    with pytest.raises(ValueError, match="of their own"):
        arrange_tables(spark, f"{tmp_path}/in", f"{tmp_path}/in/")


@pytest.mark.usefixtures("as_if_large")
def test_bucketed_lookups_shuffle_only_the_query_side(spark, arranged, capsys):
    positions_df = AD_POINTS.positions(Inputs(spark, arranged), DEFAULT_STUDY)
    for lookup_df in (positions_df, find_jobs()["geocode_addresses"](spark, arranged)):
        plan = get_query_plan(lookup_df, capsys)
        assert "Bucketed: true" in plan and plan.count("Exchange") == 1
    assert not spark.catalog.listTables()


@pytest.mark.usefixtures("as_if_large")
def test_skewed_addresses_are_balanced_without_shuffling_the_index(
    spark, tmp_path, capsys
):
    entries = [
        {"address": str(n), "lon": 1.0, "lat": n / 1000} for n in range(0, 9000, 2)
    ]
    add_rows(tmp_path, "gazetteer", entries)
    index_gazetteer(spark, str(tmp_path), str(tmp_path))
    address_expr = (
        "string(CASE id % 5 WHEN 0 THEN 8 WHEN 1 THEN 7 WHEN 2 THEN id END) AS address"
    )
    df = spark.range(500_000).selectExpr("id", address_expr)
    geocoded_df = geocode(df, "address", read_positions(spark, tmp_path))
    plan = get_query_plan(geocoded_df, capsys)
    assert "Bucketed: true" in plan and plan.count("Exchange hash") == 1
    has_expected_lat = (
        "lat <=> if(int(address) % 2 = 0 AND address < 9000, int(address) / 1000, NULL)"
    )
    assert_same_rows(
        geocoded_df.groupBy(F.expr(has_expected_lat)).count(), [(True, 500_000)]
    )
    assert max_partition_fraction(geocoded_df) < 0.15


def test_stale_index_is_ignored(spark, tmp_path):
    add_rows(tmp_path, "gazetteer", [{"address": "a", "lon": 1.0, "lat": 2.0}])
    index_gazetteer(spark, str(tmp_path), str(tmp_path))
    assert is_bucketed(read_positions(spark.newSession(), tmp_path), "address_key")
    add_rows(tmp_path, "gazetteer", [{"address": "b", "lon": 3.0, "lat": 4.0}])
    assert_same_rows(
        read_positions(spark, tmp_path), [("A", 1.0, 2.0), ("B", 3.0, 4.0)]
    )
