"""Parse the raw string columns of trip records into typed columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbflow.functions.dates import date_from_epoch
from curbflow.functions.parsing import epoch_second, number
from curbflow.schemas import TRIP_COLUMNS, TRIP_MEASURES


def _build_conversions(
    trips: DataFrame, columns: tuple[str, ...], time_zone: str
) -> dict[str, Column]:
    dtypes = dict(trips.dtypes)
    conversions = {}
    for name in columns:
        if name == "start" and name not in dtypes:
            if dtypes.get("date") != "string":
                raise ValueError("a trip's start needs the raw text of its date column")
            conversions[name] = epoch_second("date")
        elif name not in dtypes:
            raise ValueError(f"the trips have no column {name}")
        elif dtypes[name] == "string":
            is_date = name == "date"
            conversions[name] = (
                date_from_epoch(epoch_second(name), time_zone)
                if is_date
                else number(name)
            )
    return conversions


def with_typed(trips: DataFrame, *columns: str, time_zone: str = "UTC") -> DataFrame:
    """Parse the given columns if they are still strings, leaving the rest unchanged.

    ``date`` is parsed as a date, ``start`` is added as Unix epoch seconds, and any other column is
    parsed as a double. Unparseable values become null. Reports call this for the few columns they
    use, so they accept raw, conformed and stored trips alike.
    """
    conversions = _build_conversions(trips, columns, time_zone)
    if not conversions:
        return trips
    parsed = trips.withColumns(conversions)
    other_cols = [name for name in parsed.columns if name not in conversions]
    # Catalyst would inline the parsing into every later filter on these columns, tripling its cost.
    # A generator blocks predicate pushdown on its output; other filters still reach the scan.
    parsed_once = parsed.select(*other_cols, F.inline(F.array(F.struct(*conversions))))
    return parsed_once.select(*parsed.columns)


def conform_trips(trips: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Conform trips to the declared schema by column name, with ``passthrough_cols`` first.

    Invalid values and missing columns become null; rows are never dropped.
    """
    missing_cols = [name for name in TRIP_COLUMNS if name not in trips.columns]
    padded = trips.withColumns(
        {name: F.lit(None).cast("string") for name in missing_cols}
    )
    conversions = _build_conversions(padded, ("date", *TRIP_MEASURES), "UTC")
    return padded.withColumns(conversions).select(*passthrough_cols, *TRIP_COLUMNS)
