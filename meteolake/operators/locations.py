"""The location catalog: recognising places registered more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.functions.calendar import month_of, year_of
from meteolake.functions.text import normalize_name
from meteolake.session import checkpoint_root


def location_catalog_dedupe(locations: DataFrame) -> DataFrame:
    """Map every location id to the smallest id of its place.

    Two rows are one place when their normalised names are equal and their
    coordinates, rounded half away from zero to 2 decimals, are equal; a null
    name matches nothing.  Places are aggregated and joined back, so a place
    registered very often is never gathered into one window partition.  The
    normalised keys (one row per location, computed by a Python UDF) are
    checkpointed to the shared checkpoint folder, so the UDF runs once for
    both the aggregate and the join.
    """
    checkpoint_root(locations.sparkSession)
    keyed = locations.select(
        "location_id",
        normalize_name(F.col("name")).alias("norm_name"),
        F.round("lat", 2).alias("_lat"),
        F.round("lon", 2).alias("_lon"),
    ).checkpoint()
    place = ["norm_name", "_lat", "_lon"]
    places = (
        keyed.where(F.col("norm_name").isNotNull())
        .groupBy(*place)
        .agg(F.min("location_id").alias("canonical_id"), F.count(F.lit(1)).alias("n_registrations"))
    )
    return keyed.join(places, place, "left").select(
        "location_id", "norm_name",
        F.coalesce("canonical_id", "location_id").alias("canonical_id"),
        F.coalesce("n_registrations", F.lit(1)).cast("bigint").alias("n_registrations"),
    )


def with_canonical_location(rows: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace each row's ``location_id`` by its place's canonical id (ids
    unknown to the catalog keep their own).  The mapping has one row per
    registered location."""
    ids = mapping.select("location_id", "canonical_id")
    return rows.join(ids, "location_id", "left").withColumn(
        "location_id", F.coalesce("canonical_id", "location_id")).drop("canonical_id")


def monthly_means_by_place(raw: DataFrame, mapping: DataFrame) -> DataFrame:
    """Monthly means of the three measures per canonical place, as input of the climatology.

    Sums and counts are built per location first, so only one row per location and month
    meets the mapping, however many rows a busy location has.
    """
    month = ["location_id", "year", "month"]
    averages = {"avg_temp_min": "temperature_min", "avg_temp_max": "temperature_max", "avg_precip": "precipitation"}
    sums = (
        raw.where(F.col("date").isNotNull())
        .groupBy("location_id", year_of("date").alias("year"), month_of("date").alias("month"))
        .agg(*[F.sum(c).alias(f"_sum_{c}") for c in averages.values()], *[F.count(c).alias(f"_n_{c}") for c in averages.values()])
    )
    return with_canonical_location(sums, mapping).groupBy(*month).agg(
        *[F.try_divide(F.sum(f"_sum_{c}"), F.sum(f"_n_{c}")).alias(name) for name, c in averages.items()])
