"""Input table schemas and related domain constants."""

from collections.abc import Iterable

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The columns of a trip record, in file order.
TRIP_COLUMNS = (
    "business",
    "pickup_location",
    "dropoff_location",
    "trip_length",
    "request_to_pickup",
    "total_ride_time",
    "on_scene_to_pickup",
    "on_scene_to_dropoff",
    "time_of_day",
    "date",
    "passenger_fare",
    "driver_total_pay",
    "rideshare_profit",
    "hourly_rate",
    "dollars_per_mile",
)
TRIP_LABELS = ("business", "pickup_location", "dropoff_location", "time_of_day")
TRIP_MEASURES = tuple(
    name for name in TRIP_COLUMNS if name not in (*TRIP_LABELS, "date")
)
ROUTE_KEY = ("pickup_location", "dropoff_location")

ZONE_KEY = "LocationID"
ZONE_ATTRIBUTES = ("Borough", "Zone", "service_zone")

MAIN_BUSINESSES = ("Uber", "Lyft")
DAY_PERIODS = ("morning", "afternoon", "evening", "night")
LONG_WAIT_SECONDS = 300


def _build_schema(
    string_columns: Iterable[str], **leading_fields: DataType
) -> StructType:
    column_types = {**leading_fields, **dict.fromkeys(string_columns, StringType())}
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def _trip_type(name: str) -> DataType:
    if name in TRIP_LABELS:
        return StringType()
    return DateType() if name == "date" else DoubleType()


TRIP_TEXT_SCHEMA = _build_schema(TRIP_COLUMNS)
TRIP_SCHEMA = StructType([StructField(name, _trip_type(name)) for name in TRIP_COLUMNS])
ZONE_SCHEMA = _build_schema((ZONE_KEY, *ZONE_ATTRIBUTES))
ZONE_REVISION_SCHEMA = _build_schema(
    ZONE_SCHEMA.names, revision_id=LongType(), valid_from=DateType()
)
FEED_SCHEMA = _build_schema(
    TRIP_COLUMNS,
    message_id=LongType(),
    trip_id=LongType(),
    change_type=StringType(),
    sent_at=TimestampType(),
)
FILE_LINE_SCHEMA = _build_schema(["line_text"], file_id=LongType(), line_no=LongType())
RAW_LINE_SCHEMA = _build_schema(["line_text"], line_id=LongType())
