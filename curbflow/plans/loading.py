"""Queries that read, cast and enrich trips."""

from pyspark.sql import DataFrame, SparkSession

from curbflow.operators import conform, enrich
from curbflow.plans.sql_parts import DECIMAL_SQL, SPACES_SQL, with_trip_ctes, typed_sql
from curbflow.schemas import TRIP_COLUMNS, TRIP_MEASURES, ZONE_ATTRIBUTES
from curbflow.sources import csv_lines
from curbflow.sources.tables import read_table, read_trips, read_zones


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast trips to the declared schema, setting only the invalid fields to null."""
    return conform.conform_trips(read_trips(spark, data_dir))


CONFORM_SCHEMA_SQL = with_trip_ctes("SELECT * EXCLUDE (start) FROM typed")


def enrich_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each trip with its date and its pickup and dropoff borough, zone and service zone."""
    return enrich.enrich_trips(read_trips(spark, data_dir), read_zones(spark, data_dir))


_ZONE_COLUMNS_SQL = ", ".join(
    f"{alias}.{name} AS {role}_{name}"
    for alias, role in (("p", "Pickup"), ("d", "Dropoff"))
    for name in ZONE_ATTRIBUTES
)
ENRICH_TRIPS_SQL = f"""
    SELECT {", ".join("date" if name == "date" else f"t.raw.{name}" for name in TRIP_COLUMNS)},
        {_ZONE_COLUMNS_SQL}
    FROM ({typed_sql("(SELECT *, trips AS raw FROM trips)")}) t
    LEFT JOIN zones p ON p.LocationID = t.pickup_location
    LEFT JOIN zones d ON d.LocationID = t.dropoff_location"""


def enrich_trips_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each trip with the zone records effective as of its date."""
    revisions = read_table(spark, data_dir, "zone_revisions")
    trips = read_trips(spark, data_dir).drop("time_of_day", *TRIP_MEASURES)
    return enrich.enrich_trips_as_of(trips, read_zones(spark, data_dir), revisions)


_ZONE_AS_OF_SQL = """coalesce(
    (SELECT struct_pack(Borough, Zone, service_zone) FROM zone_revisions
        WHERE LocationID = {0} AND valid_from <= date
        ORDER BY valid_from DESC, revision_id DESC LIMIT 1),
    (SELECT struct_pack(Borough, Zone, service_zone) FROM zones WHERE LocationID = {0}))"""
ENRICH_TRIPS_AS_OF_SQL = with_trip_ctes(f"""
    SELECT business, pickup_location, dropoff_location, date, {_ZONE_COLUMNS_SQL}
    FROM (
        SELECT *, {_ZONE_AS_OF_SQL.format("pickup_location")} AS p,
            {_ZONE_AS_OF_SQL.format("dropoff_location")} AS d
        FROM typed)""")


def csv_scan_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse trip CSV lines into string columns, mapping fields by each file's header."""
    return csv_lines.scan_trip_lines(read_table(spark, data_dir, "trip_lines"))


_SPLIT_FIELDS_SQL = """CASE WHEN regexp_full_match({0} || ',', '(("([^"]|"")*"|[^",]*),)*')
    THEN [CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END
        FOR f IN regexp_extract_all({0} || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] END"""
_NAMED_FIELDS_SQL = ", ".join(
    f"nullif(fields[list_position(names, '{name}')], '') AS {name}"
    for name in TRIP_COLUMNS
)
PARSED_LINES_SQL = f"""(
    SELECT file_id, line_no, replace(line_text, ' ', '') = '' AS blank,
        {_SPLIT_FIELDS_SQL.format("line_text")} AS fields, names, {_NAMED_FIELDS_SQL}
    FROM trip_lines JOIN (
        SELECT *, coalesce({_SPLIT_FIELDS_SQL.format("head")}, []) AS names
        FROM (
            SELECT file_id, min(line_no) AS header_no,
                regexp_replace(arg_min(line_text, line_no), '^' || chr(65279), '') AS head
            FROM trip_lines GROUP BY file_id)) USING (file_id)
    WHERE line_no > header_no)"""
CSV_SCAN_TRIPS_SQL = (
    f"SELECT * EXCLUDE (blank, fields, names) FROM {PARSED_LINES_SQL} WHERE NOT blank"
)


def valid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw lines that have nine comma-separated fields with a numeric fare and pay."""
    return csv_lines.valid_lines(read_table(spark, data_dir, "raw_lines"))


_FLOAT_PATTERN = f"{SPACES_SQL}[+-]?({DECIMAL_SQL}|(?i:nan|inf|infinity)){SPACES_SQL}"
VALID_LINES_SQL = f"""
    SELECT line_id, line_text FROM (SELECT *, string_split(line_text, ',') AS f FROM raw_lines)
    WHERE len(f) = 9 AND regexp_full_match(f[7], '{_FLOAT_PATTERN}') AND regexp_full_match(f[8], '{_FLOAT_PATTERN}')
"""
