"""Migration flows from birthplace to home and from home to place of death."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordlens.functions.places import great_circle_km, text_key
from recordlens.functions.text import pieces, replace_values
from recordlens.operators.geocode import geocode
from recordlens.operators.joins import join_lookup
from recordlens.settings import Study
from recordlens.sources.scratch import checkpoint_all


def compute_migration_flows(
    people: DataFrame, positions: DataFrame, study: Study
) -> DataFrame:
    """Compute the person count, share and distance per ``leg``, ``origin`` and ``destination``."""

    def build_place_key(town: Column, state: Column) -> Column:
        return text_key(
            F.concat(replace_values(town, study.town_aliases), F.lit(", "), state)
        )

    death_parts = pieces("death_place")
    is_town_and_state = (F.size(death_parts) == 2) & ~F.array_contains(death_parts, "")
    place_keys = {
        "birth": build_place_key(F.col("birth_city"), F.col("birth_state")),
        "home": build_place_key(F.col("city"), F.col("state")),
        "death": F.when(
            is_town_and_state,
            build_place_key(F.get(death_parts, 0), F.get(death_parts, 1)),
        ),
    }
    legs = [
        F.struct(
            F.lit(f"{start}_to_{end}").alias("leg"),
            F.col(start).alias("origin"),
            F.col(end).alias("destination"),
        )
        for start, end in pairwise(place_keys)
    ]
    moves = people.withColumns(place_keys).select(F.inline(F.array(*legs))).dropna()
    flow_counts, positions = checkpoint_all(
        moves.groupBy(moves.columns).agg(F.count("*").alias("persons")), positions
    )

    geocoded = geocode(
        geocode(flow_counts, "origin", positions, "from_"), "destination", positions
    )
    origin_totals = flow_counts.groupBy("leg", "origin").agg(
        F.sum("persons").alias("leaving")
    )
    return join_lookup(geocoded, origin_totals, ["leg", "origin"]).select(
        *flow_counts.columns,
        (F.col("persons") / F.col("leaving")).alias("share"),
        great_circle_km(*map(F.col, ("from_lon", "from_lat", "lon", "lat"))).alias(
            "distance_km"
        ),
    )
