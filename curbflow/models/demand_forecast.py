"""Daily pickup forecasts per zone.

A forecast is the zone's share of the city's pickups on that weekday, times the city's level on that
weekday, times the city's trend. All earlier trips are used, with exponentially decaying weights.
Level and trend also weight days by trip count, so an outlier date is not mistaken for zero demand.
"""

import datetime
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbflow.operators.lineage import broadcast_if_small, checkpoint
from curbflow.reports.demand import count_daily_pickups
from curbflow.schemas import ZONE_KEY

# Trip count at which a zone's own weekday pattern has the same weight as the city-wide prior.
_PRIOR_TRIPS = 20
# Fraction of the city's historical growth that is assumed to continue.
_TREND_DAMPING = 0.8


def _sum_by_weekday(term: str) -> Column:
    """Sum an SQL expression by weekday into a 7-element array, starting at day 0's weekday."""
    sums = (
        f"coalesce(sum(if(pmod(day, 7) = {weekday}, {term}, 0D)), 0D)"
        for weekday in range(7)
    )
    return F.expr(f"array({', '.join(sums)})")


def _lookup_by_weekday(values: np.ndarray) -> Column:
    return F.lit(values.tolist())[F.pmod("day", 7)]


@dataclass(frozen=True)
class _City:
    """City-wide demand model, with weighted ``trips``, mean day and daily ``level`` per weekday."""

    trips: np.ndarray
    mean_day: np.ndarray
    level: np.ndarray
    daily_growth: float

    @classmethod
    def of(cls, history: DataFrame) -> "_City":
        """Fit per-weekday intercepts and a shared slope, shrunk towards zero when uncertain."""
        daily = history.groupBy("day").sum("trip_count", "recent").toDF("day", "n", "w")
        terms = ("1", "day", "n", "day * day", "day * n", "n * n", "w")
        weights, *sums = np.array(
            daily.agg(*(_sum_by_weekday(f"w * {term}") for term in terms)).first()
        )
        sum_x, sum_y, sum_xx, sum_xy, sum_yy, squared_weights = sums
        mean_day, level = np.divide(
            [sum_x, sum_y], weights, out=np.zeros((2, 7)), where=weights > 0
        )
        ss_xx = (sum_xx - sum_x * mean_day).sum()
        ss_xy = (sum_xy - sum_x * level).sum()
        ss_yy = (sum_yy - sum_y * level).sum()
        growth = 0.0
        if min(ss_xx, ss_yy, squared_weights.sum()) > 0:
            dof = (
                weights.sum() ** 2 / squared_weights.sum()
                - np.count_nonzero(weights)
                - 1
            )
            r_squared = min((ss_xy / ss_xx) * (ss_xy / ss_yy), 1.0)
            if dof * r_squared > 1 - r_squared:
                shrinkage_factor = 1 - (1 - r_squared) / (dof * r_squared)
                mean_level = sum_y.sum() / weights.sum()
                growth = _TREND_DAMPING * shrinkage_factor * ss_xy / ss_xx / mean_level
        return cls(weights, mean_day, level, float(growth))

    def zone_share(self) -> Column:
        """Estimate a zone's weekday share, shrunk towards its overall share if data is sparse."""
        overall = F.try_divide("past_trips", F.lit(float(self.trips.sum())))
        expected = overall * _lookup_by_weekday(self.trips)
        observed = F.col("weekdays")[F.pmod("day", 7)]
        return overall * (observed + _PRIOR_TRIPS) / (expected + _PRIOR_TRIPS)

    def pickups(self) -> Column:
        """Forecast the day's city-wide pickups, floored at zero."""
        trend = (
            1 + (F.col("day") - _lookup_by_weekday(self.mean_day)) * self.daily_growth
        )
        return _lookup_by_weekday(self.level) * F.greatest(trend, F.lit(0.0))


def forecast_zone_demand(
    trips: DataFrame,
    zones: DataFrame,
    start_date: datetime.date,
    horizon_days: int,
    half_life_days: float = 112,
) -> DataFrame:
    """Return each zone's daily ``forecast`` and actual ``trip_count`` over ``horizon_days``.

    The model is fitted on all trips before ``start_date`` and no others.
    """
    if horizon_days < 1 or half_life_days <= 0:
        raise ValueError("a forecast needs at least one day and a positive half-life")
    zone_ids = zones.select(ZONE_KEY)
    pickups = checkpoint(
        count_daily_pickups(trips)
        .select(
            ZONE_KEY, F.datediff("date", F.lit(start_date)).alias("day"), "trip_count"
        )
        .filter(F.col("day") < horizon_days)
        .join(broadcast_if_small(zone_ids), ZONE_KEY)
    )
    decayed_count = F.col("trip_count") * F.pow(F.lit(2), F.col("day") / half_life_days)
    history = pickups.rows.filter("day < 0").withColumn("recent", decayed_count)
    city_model = _City.of(history)
    by_zone = history.groupBy(ZONE_KEY).agg(
        F.sum("recent").alias("past_trips"), _sum_by_weekday("recent").alias("weekdays")
    )
    return (
        zone_ids.join(by_zone, ZONE_KEY, "left")
        .withColumn("day", F.expr(f"explode(sequence(0, {horizon_days - 1}))"))
        .join(pickups.sized(), [ZONE_KEY, "day"], "left")
        .select(
            ZONE_KEY,
            F.date_add(F.lit(start_date), "day").alias("date"),
            "trip_count",
            (city_model.zone_share() * city_model.pickups()).alias("forecast"),
        )
        .fillna(0)
    )
