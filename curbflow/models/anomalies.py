"""Route-level anomaly scoring of trips, used to prioritise audits.

The features are the logarithms of trip length and of four ratios between trip measures. Each is
compared with a leave-one-out route mean under a random-effects model, so a trip is excluded from
its own route mean. Routes with few trips are shrunk towards the city mean and get a wider variance.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from curbflow.functions.measures import route_label
from curbflow.operators.conform import with_typed
from curbflow.operators.enrich import attach_zones
from curbflow.operators.lineage import checkpoint
from curbflow.operators.skew import join_lookup
from curbflow.schemas import ROUTE_KEY

MEASURES = ("trip_length", "total_ride_time", "passenger_fare", "driver_total_pay")
# Maps each feature to its numerator and optional denominator.
ASPECTS = {
    "length": ("trip_length",),
    "pace": ("total_ride_time", "trip_length"),
    "fare_rate": ("passenger_fare", "total_ride_time"),
    "pay_rate": ("driver_total_pay", "total_ride_time"),
    "fare_to_pay": ("passenger_fare", "driver_total_pay"),
}
# Non-positive measures have no logarithm. They are scored as this value and excluded from fitting.
_NON_POSITIVE_FALLBACK = 0.01
_MIN_VARIANCE = 0.05**2


@dataclass(frozen=True)
class _Spread:
    """A feature's city-wide mean and its within-route and between-route variances."""

    mean: float
    within: float
    between: float

    @classmethod
    def of(cls, totals: Row) -> "_Spread":
        if not totals.trips:
            return cls(0.0, 1.0, 1.0)
        mean = totals.total / totals.trips
        total_variance = totals.squares / totals.trips - mean**2
        within_dof = totals.trips - totals.routes
        within = (
            (totals.squares - totals.explained) / within_dof
            if within_dof
            else total_variance
        )
        return cls(
            mean,
            max(within, _MIN_VARIANCE),
            max(total_variance - within, _MIN_VARIANCE),
        )

    def deviation_sql(self, feature: str) -> str:
        """Build SQL for a trip's absolute z-score against the leave-one-out route mean."""
        prior_weight = self.within / self.between
        other_count = (
            f"coalesce({feature}_trips - int({feature}_learned IS NOT NULL), 0)"
        )
        other_sum = f"coalesce({feature}_total - coalesce({feature}_learned, 0), 0)"
        weight = f"({other_count} + {prior_weight}D)"
        expected = f"({other_sum} + {prior_weight * self.mean}D) / {weight}"
        return (
            f"abs({feature} - {expected}) / sqrt({self.within}D * (1 + 1 / {weight}))"
        )


def _with_aspects(trips: DataFrame) -> DataFrame:
    logs = [
        f"ln(if({name} <= 0, {_NON_POSITIVE_FALLBACK}, {name})) AS log_{name}"
        for name in MEASURES
    ]
    features = []
    for feature, measures in ASPECTS.items():
        value = " - ".join(f"log_{name}" for name in measures)
        positive = " AND ".join(f"{name} > 0" for name in measures)
        features += [
            f"{value} AS {feature}",
            f"if({positive}, {value}, NULL) AS {feature}_learned",
        ]
    return (
        with_typed(trips, *MEASURES).selectExpr("*", *logs).selectExpr("*", *features)
    )


def _route_aggregates_sql(feature: str) -> list[str]:
    return [
        f"count({feature}_learned) AS {feature}_trips",
        f"sum({feature}_learned) AS {feature}_total",
        f"sum({feature}_learned * {feature}_learned) AS {feature}_squares",
    ]


def _city_aggregates_sql(feature: str) -> str:
    return f"""struct(
        sum({feature}_trips) AS trips,
        count({feature}_total) AS routes,
        sum({feature}_total) AS total,
        sum({feature}_squares) AS squares,
        sum(try_divide({feature}_total * {feature}_total, {feature}_trips)) AS explained)"""


def trip_anomaly_scores(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return every trip with its ``anomaly_score`` and most anomalous feature (``main_reason``).

    The score is the root mean square of the non-null features' z-scores. It is about 1 for a
    typical trip and rarely above 3. A trip with no parseable measures scores 0, with a null reason.
    """
    features_df = _with_aspects(trips)
    route_totals = (
        features_df.dropna(subset=ROUTE_KEY)
        .groupBy(*ROUTE_KEY)
        .agg(
            *(
                F.expr(sql)
                for feature in ASPECTS
                for sql in _route_aggregates_sql(feature)
            )
        )
    )
    routes = checkpoint(
        attach_zones(route_totals, zones).select(
            *route_totals.columns, route_label("Zone")
        ),
        **{feature: F.expr(_city_aggregates_sql(feature)) for feature in ASPECTS},
    )
    output_cols = ("business", *ROUTE_KEY, "Route", "time_of_day", "date", *MEASURES)
    z_scores = [
        f"{_Spread.of(routes.metrics[f]).deviation_sql(f)} AS {f}" for f in ASPECTS
    ]
    sum_squares = " + ".join(
        f"coalesce({feature} * {feature}, 0)" for feature in ASPECTS
    )
    non_null_count = " + ".join(f"int({feature} IS NOT NULL)" for feature in ASPECTS)
    reason_cases = " ".join(f"WHEN {feature} THEN '{feature}'" for feature in ASPECTS)
    typed = with_typed(features_df, "date")
    return (
        join_lookup(
            typed,
            routes.rows,
            ROUTE_KEY,
            ["date", *MEASURES],
            "left",
            routes.byte_count,
        )
        .selectExpr(*output_cols, *z_scores)
        .withColumn("largest", F.greatest(*ASPECTS))
        .selectExpr(
            *output_cols,
            f"sqrt(({sum_squares}) / greatest({non_null_count}, 1)) AS anomaly_score",
            f"CASE largest {reason_cases} END AS main_reason",
        )
    )
