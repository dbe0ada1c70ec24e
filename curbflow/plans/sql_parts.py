"""SQL fragments shared by the query definitions."""

from curbflow.schemas import TRIP_MEASURES

SPACES_SQL = r"[ \t\n\v\f\r]*"
DECIMAL_SQL = r"([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def number_sql(expr: str) -> str:
    """Build SQL that parses a string expression as a finite double, or NULL if invalid."""
    value = f"try_cast({expr} AS DOUBLE)"
    is_decimal = (
        f"regexp_full_match({expr}, '{SPACES_SQL}[+-]?{DECIMAL_SQL}{SPACES_SQL}')"
    )
    return f"CASE WHEN {is_decimal} AND isfinite({value}) THEN {value} END"


def typed_sql(source: str) -> str:
    """Build SQL that casts raw trip measures and ``date``, and adds ``start`` in epoch seconds."""
    numeric_casts = ", ".join(
        f"{number_sql(name)} AS {name}" for name in (*TRIP_MEASURES, "date")
    )
    return f"""
        SELECT * REPLACE (DATE '1970-01-01' + floor(start / 86400)::INT AS date)
        FROM (
            SELECT *, CASE WHEN floor(date) BETWEEN -62135596800 AND 253402300799
                THEN floor(date)::BIGINT END AS start
            FROM (SELECT * REPLACE ({numeric_casts}) FROM {source}))"""


def with_trip_ctes(query: str) -> str:
    """Wrap a query in a statement that defines the ``typed``, ``enriched`` and ``links`` CTEs."""
    return f"""
    WITH typed AS ({typed_sql("trips")}),
    enriched AS (
        SELECT t.*,
            p.Borough AS Pickup_Borough, p.Zone AS Pickup_Zone,
            d.Borough AS Dropoff_Borough, d.Zone AS Dropoff_Zone,
            p.LocationID AS src, d.LocationID AS dst
        FROM typed t
        LEFT JOIN zones p ON p.LocationID = t.pickup_location
        LEFT JOIN zones d ON d.LocationID = t.dropoff_location),
    links AS (
        SELECT src, dst, count(*) AS n, n / sum(n) OVER (PARTITION BY src) AS share
        FROM enriched WHERE src IS NOT NULL AND dst IS NOT NULL GROUP BY src, dst)
    SELECT * FROM ({query})"""
