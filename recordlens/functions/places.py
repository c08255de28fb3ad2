"""Join keys for place names, and longitude/latitude calculations."""

import math
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from recordlens.functions.text import replace_values

LON_LAT_CRS = "EPSG:4326"
EARTH_RADIUS_KM = 6371.0


def town_key(city: Column | str, aliases: Mapping[str, str]) -> Column:
    """Normalize a town name to the town layer's join key: the modern spelling, in uppercase."""
    return F.upper(replace_values(city, aliases))


def text_key(text: Column | str) -> Column:
    """Build a join key by uppercasing, trimming and collapsing repeated spaces."""
    has_repeated_spaces = F.contains(text, F.lit("  "))
    collapsed = F.when(has_repeated_spaces, F.regexp_replace(text, " +", " "))
    return F.upper(F.trim(F.coalesce(collapsed, text)))


def split_address(address: Column | str) -> list[Column]:
    """Split a full address into street line, town and state. Missing parts are empty strings."""
    pattern = r"(?s)\A(?:(.*),)?([^,]*),([^,]*)\z"
    return [F.trim(F.regexp_extract(address, pattern, group)) for group in (1, 2, 3)]


def is_valid_lon_lat(lon: Column, lat: Column) -> Column:
    """Test whether longitude and latitude are in range. Null and NaN are invalid."""
    return F.coalesce(lon.between(-180, 180) & lat.between(-90, 90), F.lit(False))


def great_circle_km(
    lon_a: Column, lat_a: Column, lon_b: Column, lat_b: Column
) -> Column:
    """Compute the haversine distance in kilometres between two points on a spherical Earth."""
    hav_lat, hav_lon = (
        F.sin(F.radians(delta) / 2) ** 2 for delta in (lat_b - lat_a, lon_b - lon_a)
    )
    haversine = hav_lat + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * hav_lon
    return (
        2 * EARTH_RADIUS_KM * F.atan2(F.sqrt(haversine), F.sqrt(F.abs(1 - haversine)))
    )


def web_mercator_tile(lon: Column, lat: Column, zoom: Column) -> tuple[Column, Column]:
    """Return the x and y indices of the Web Mercator tile that contains a point."""
    tiles_per_axis = F.pow(F.lit(2), zoom)
    tile_x = F.least(F.floor(tiles_per_axis * (lon + 180) / 360), tiles_per_axis - 1)
    tile_y = F.floor(
        tiles_per_axis * (1 - F.asinh(F.tan(F.radians(lat))) / math.pi) / 2
    )
    return tile_x.cast("int"), tile_y.cast("int")
