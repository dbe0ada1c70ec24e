"""Enrich trips with pickup and dropoff zone attributes.

Locations are joined to ``LocationID`` by exact string match, and unmatched trips are kept with null
attributes. A small lookup is broadcast to avoid shuffling trips; with a larger one, trips with a
skewed location key are spread over many tasks.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbflow.operators.conform import with_typed
from curbflow.operators.skew import join_lookup
from curbflow.schemas import ZONE_ATTRIBUTES, ZONE_KEY

ROLES = ("pickup", "dropoff")

# Sentinel epoch days for open-ended validity intervals.
_MIN_DAY = -(2**31)
_MAX_DAY = 2**31 - 1


def zone_columns(role: str) -> list[str]:
    """Return the zone attribute column names for a role, such as ``Pickup_Borough``."""
    if role not in ROLES:
        raise ValueError(f"role must be one of {ROLES}, not {role!r}")
    return [f"{role.capitalize()}_{name}" for name in ZONE_ATTRIBUTES]


def _role_column_mapping(role: str) -> dict[str, str]:
    return {
        ZONE_KEY: f"{role}_location",
        **dict(zip(ZONE_ATTRIBUTES, zone_columns(role))),
    }


def attach_zones(trips: DataFrame, zones: DataFrame, *roles: str) -> DataFrame:
    """Add or replace the zone attribute columns for the given roles, by default both."""
    lookup = zones.select(ZONE_KEY, *ZONE_ATTRIBUTES)
    for role in roles or ROLES:
        base_df = trips.drop(*zone_columns(role))
        renamed = lookup.withColumnsRenamed(_role_column_mapping(role))
        trips = join_lookup(base_df, renamed, [f"{role}_location"], how="left")
    return trips


def enrich_trips(
    trips: DataFrame, zones: DataFrame, time_zone: str = "UTC"
) -> DataFrame:
    """Parse ``date`` and join pickup and dropoff zones to batch or streaming trips."""
    return attach_zones(with_typed(trips, "date", time_zone=time_zone), zones)


def build_zone_history(zones: DataFrame, revisions: DataFrame) -> DataFrame:
    """Build SCD Type 2 zone records, each valid for epoch days ``from_day <= day < until_day``.

    The base lookup applies until a zone's first revision. Among same-day revisions the highest
    ``revision_id`` is kept. Revisions with a null date or zone key are ignored.
    """
    zone_cols = (ZONE_KEY, *ZONE_ATTRIBUTES)
    original = zones.select(*zone_cols, F.lit(_MIN_DAY).alias("from_day"))
    revised = revisions.dropna(subset=[ZONE_KEY, "valid_from"]).select(
        *zone_cols, F.unix_date("valid_from").alias("from_day"), "revision_id"
    )
    zone_window = Window.partitionBy(ZONE_KEY).orderBy("from_day", "revision_id")
    return (
        original.unionByName(revised, allowMissingColumns=True)
        .withColumn("until_day", F.lead("from_day", default=_MAX_DAY).over(zone_window))
        .filter("from_day < until_day")
        .drop("revision_id")
    )


def enrich_trips_as_of(
    trips: DataFrame, zones: DataFrame, revisions: DataFrame, *roles: str
) -> DataFrame:
    """Like ``enrich_trips``, but with a point-in-time join on each trip's date.

    A zone's validity intervals never overlap, so each location matches at most one record. Trips
    with a null date use the base lookup.
    """
    history = build_zone_history(zones, revisions)
    trip_day = F.coalesce(F.unix_date("date"), F.lit(_MIN_DAY))
    is_effective = (F.col("from_day") <= trip_day) & (trip_day < F.col("until_day"))
    trips = with_typed(trips, "date")
    for role in roles or ROLES:
        base_df = trips.drop(*zone_columns(role))
        renamed = history.withColumnsRenamed(_role_column_mapping(role))
        joined = join_lookup(
            base_df, renamed, [f"{role}_location"], how="left", also=is_effective
        )
        trips = joined.drop("from_day", "until_day")
    return trips
