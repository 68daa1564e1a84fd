"""Build the vehicle register used by the analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverbook.distributed.joins import lookup_join

# A vehicle's owner can change, so policies and claims join to it on vehicle_id alone.
VEHICLE_KEY = ["vehicle_id"]


def vehicle_register(vehicles: DataFrame, models: DataFrame) -> DataFrame:
    """Enrich each vehicle with its model's segment and list price, and normalize its territory.

    Territories are lower-cased and trimmed; blank values become null.
    """
    return lookup_join(vehicles, models, ["model_id"], "left").select(
        "vehicle_id",
        "segment",
        F.nullif(F.lower(F.trim("territory")), F.lit("")).alias("territory"),
        "build_date",
        "annual_km",
        "list_price",
    )
