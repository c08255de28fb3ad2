"""Parse logged responses from a geocoding service."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordlens.functions.json_values import (
    get_json_number,
    parse_json_object,
    get_json_string,
)
from recordlens.functions.places import is_valid_lon_lat, text_key
from recordlens.operators.cleaning import compute_once

_FIRST_LOCATION_PATH = "$.results[0].geometry.location"


def parse_replies(replies: DataFrame) -> DataFrame:
    """Add ``address_key``, ``status``, ``lon``, ``lat`` and ``good``. Supports streaming input.

    A body that is not a valid JSON object with a status is marked ``UNREADABLE``. ``good`` is true
    if the address key is non-empty, the status is ``OK`` and the first result has valid coordinates.
    """
    json_df = compute_once(replies, document=parse_json_object("body"))
    parsed_df = compute_once(
        json_df,
        address_key=text_key("address"),
        status=F.coalesce(get_json_string("document", "$.status"), F.lit("UNREADABLE")),
        lon=get_json_number("document", f"{_FIRST_LOCATION_PATH}.lng"),
        lat=get_json_number("document", f"{_FIRST_LOCATION_PATH}.lat"),
    )
    is_success = (F.col("address_key") != "") & (F.col("status") == "OK")
    is_valid = is_success & is_valid_lon_lat(F.col("lon"), F.col("lat"))
    return parsed_df.drop("document").withColumn("good", is_valid)
