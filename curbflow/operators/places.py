"""Trip aggregations by zone attributes.

Trips are pre-aggregated by location before the zone lookup join. This is cheaper than joining every
trip, and a hot location cannot skew the join even when the lookup is too large to broadcast.

When ``zones`` is None, the trips must already include their zone columns, as stored trips and the
output of ``enrich_trips_as_of`` do.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbflow.functions.measures import route_label
from curbflow.functions.parsing import quoted
from curbflow.operators.enrich import ROLES, attach_zones, zone_columns


def ensure_zones(trips: DataFrame, zones: DataFrame | None, *roles: str) -> DataFrame:
    """Add zone columns for the given roles (pickup, dropoff) if ``zones`` is provided."""
    return trips if zones is None else attach_zones(trips, zones, *roles)


def _sum_by(
    trips: DataFrame,
    zones: DataFrame | None,
    roles: Sequence[str],
    trip_keys: Sequence[str],
    keys: Sequence[Column | str],
    aggs: Sequence[Column],
) -> DataFrame:
    if zones is None or not roles:
        return trips.groupBy(*keys).agg(*aggs)
    location_cols = [f"{role}_location" for role in roles]
    by_location = trips.groupBy(*dict.fromkeys([*location_cols, *trip_keys])).agg(*aggs)
    final_aggs = [
        F.sum(quoted(name)).alias(name) for name in by_location.columns[-len(aggs) :]
    ]
    return attach_zones(by_location, zones, *roles).groupBy(*keys).agg(*final_aggs)


def sum_by_place(
    trips: DataFrame, zones: DataFrame | None, keys: Sequence[str], *aggs: Column
) -> DataFrame:
    """Compute aliased counts and sums by trip or zone ``keys``, such as ``Pickup_Borough``."""
    col_roles = {name: role for role in ROLES for name in zone_columns(role)}
    roles = list(dict.fromkeys(col_roles[key] for key in keys if key in col_roles))
    return _sum_by(
        trips, zones, roles, [key for key in keys if key not in col_roles], keys, aggs
    )


def sum_by_route(
    trips: DataFrame,
    zones: DataFrame | None,
    attribute: str,
    keys: Sequence[str],
    *aggs: Column,
) -> DataFrame:
    """Compute aliased counts and sums by ``keys`` and the ``Route`` label of a zone attribute."""
    return _sum_by(trips, zones, ROLES, keys, [*keys, route_label(attribute)], aggs)
