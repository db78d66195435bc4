"""Sales area of a user: the user's city matched to ``city_info`` by name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.operators.joins import broadcast_if_small


def user_areas(users: DataFrame, cities: DataFrame) -> DataFrame:
    """(user_id, city_name, area): one row per matching city row.

    Names match exactly; users whose city is unknown drop out, and a city
    listed twice gives the user two rows. Both inputs are dimensions, far
    smaller than the fact tables this is joined to; the city list is
    broadcast when its size allows.
    """
    return users.select("user_id", "city").join(
        broadcast_if_small(cities.select("city_name", "area")),
        F.col("city") == F.col("city_name"),
        "inner",
    ).select("user_id", "city_name", "area")
