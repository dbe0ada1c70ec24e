"""Ordinary least squares estimates of each business's driver pay formula."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbflow.operators.conform import with_typed
from curbflow.operators.lineage import checkpoint
from curbflow.operators.skew import join_lookup

# Relative tolerance below which a residual is treated as floating-point error.
_NUMERICAL_TOLERANCE = 1e-13


def _regress_on_miles(rides: DataFrame, min_trips: int) -> DataFrame:
    """Fit simple linear regressions of minutes and pay on miles for each business."""
    coefs = []
    for name in ("minutes", "pay"):
        slope = f"try_divide(covar_pop(miles, {name}), var_pop(miles))"
        coefs += [
            f"{slope} AS {name}_slope",
            f"avg({name}) - {slope} * avg(miles) AS {name}_base",
        ]
    return (
        rides.groupBy("business")
        .agg(F.count("*").alias("trip_count"), *map(F.expr, coefs))
        .filter(F.col("trip_count") >= min_trips)
    )


def fit_driver_pay(trips: DataFrame, min_trips: int = 30) -> DataFrame:
    """Return ``base_pay``, ``pay_per_mile``, ``pay_per_minute`` and ``rmse`` for each business.

    The first pass regresses minutes and pay on miles. The second fits the residuals, which stays
    numerically stable when an extreme outlier makes miles and minutes nearly collinear.
    If they are truly collinear, all four values are null.
    """
    rides = (
        with_typed(trips, "driver_total_pay", "trip_length", "total_ride_time")
        .filter("driver_total_pay > 0 AND trip_length > 0 AND total_ride_time > 0")
        .selectExpr(
            "business",
            "driver_total_pay AS pay",
            "trip_length AS miles",
            "total_ride_time / 60 AS minutes",
        )
    )
    coefs = checkpoint(_regress_on_miles(rides, min_trips))
    moments = (
        join_lookup(
            rides, coefs.rows, ["business"], byte_count=coefs.byte_count, null_safe=True
        )
        .selectExpr(
            "*",
            "minutes - minutes_slope * miles - minutes_base AS delay",
            "pay - pay_slope * miles - pay_base AS extra",
        )
        .groupBy(*coefs.rows.columns)
        .agg(
            *(
                F.avg(name).alias(f"mean_{name}")
                for name in ("miles", "delay", "extra")
            ),
            *(
                F.var_pop(name).alias(f"var_{name}")
                for name in ("miles", "delay", "extra")
            ),
            F.expr("covar_pop(miles, delay) AS miles_delay"),
            F.expr("covar_pop(miles, extra) AS miles_extra"),
            F.expr("covar_pop(delay, extra) AS delay_extra"),
            F.expr(
                f"avg(pow({_NUMERICAL_TOLERANCE} * (minutes + abs(minutes_slope) * miles), 2)) AS noise"
            ),
            F.expr("min(miles) < max(miles) AS miles_vary"),
        )
    )
    return moments.selectExpr(
        "*",
        "nanvl(var_miles * var_delay - miles_delay * miles_delay, 0D) AS spread",
        "if(miles_vary AND spread > noise * var_miles, spread, NULL) AS determinant",
        "(var_delay * miles_extra - miles_delay * delay_extra) / determinant AS per_mile",
        "(var_miles * delay_extra - miles_delay * miles_extra) / determinant AS per_minute",
        "mean_extra - per_mile * mean_miles - per_minute * mean_delay AS base",
        "var_extra - per_mile * miles_extra - per_minute * delay_extra AS unexplained",
    ).selectExpr(
        "business",
        "trip_count",
        "pay_base + base - per_minute * minutes_base AS base_pay",
        "pay_slope + per_mile - per_minute * minutes_slope AS pay_per_mile",
        "per_minute AS pay_per_minute",
        f"if(unexplained < {_NUMERICAL_TOLERANCE} * var_extra, 0, sqrt(unexplained)) AS rmse",
    )
