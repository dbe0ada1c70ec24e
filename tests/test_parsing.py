import datetime
import itertools
import math
import re

import pyarrow as pa
import pytest
from hypothesis import given, strategies
from hypothesis import settings as hypothesis_settings

from curbflow.functions.parsing import epoch_second, number
from curbflow.operators.conform import conform_trips, with_typed
from curbflow.schemas import TRIP_SCHEMA
from tests.awkward import EDGE_CASE_NUMBERS
from tests.support import make_df, collect_tuples

DECIMAL_PATTERN = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def expected_number(text):
    if text is None or not DECIMAL_PATTERN.fullmatch(text.strip(" \t\n\v\f\r")):
        return None
    return float(text) if math.isfinite(float(text)) else None


def parsed(spark, texts, parser):
    df = spark.createDataFrame(pa.table({"text": pa.array(texts, pa.string())}))
    return df.select(parser("text").alias("value")).toArrow()["value"].to_pylist()


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_number_parser_matches_grammar_on_short_strings(spark, settings, ansi):
    texts = [
        *EDGE_CASE_NUMBERS,
        *map("".join, itertools.product(["", *"1.+-e dx,\x01"], repeat=4)),
    ]
    with settings({"spark.sql.ansi.enabled": ansi}):
        assert parsed(spark, texts, number) == list(map(expected_number, texts))


@hypothesis_settings(max_examples=10, deadline=None, database=None)
@given(
    strategies.lists(
        strategies.floats().map(repr) | strategies.text(max_size=6), min_size=30
    )
)
def test_number_parser_matches_grammar_on_arbitrary_strings(spark, texts):
    assert parsed(spark, texts, number) == list(map(expected_number, texts))


def test_epoch_second_is_floored_and_null_outside_years_1_to_9999(spark):
    cases = {
        "12.9": 12,
        "-0.5": -1,
        "-62135596800": -62135596800,
        "-62135596800.5": None,
        "253402300799.9": 253402300799,
        "253402300800": None,
        "1e300": None,
        "2023-01-01": None,
    }
    assert parsed(spark, list(cases), epoch_second) == list(cases.values())


def test_date_uses_utc_unless_time_zone_is_specified(spark):
    trips = make_df(spark, "trips", [{"date": "1675209599"}, {"date": "1675209600"}])
    jan_31 = (datetime.date(2023, 1, 31),)
    feb_1 = (datetime.date(2023, 2, 1),)
    assert collect_tuples(with_typed(trips, "date").select("date")) == [jan_31, feb_1]
    assert (
        collect_tuples(with_typed(trips, "date", time_zone="Asia/Tokyo").select("date"))
        == [feb_1] * 2
    )


def test_conform_resolves_by_name_adds_missing_columns_and_is_idempotent(spark):
    raw = spark.createDataFrame(
        [("4.5", "x", "Uber")], ["trip_length", "note", "business"]
    )
    conformed = conform_trips(conform_trips(raw))
    assert conformed.schema == TRIP_SCHEMA
    populated = {
        name: value for name, value in conformed.first().asDict().items() if value
    }
    assert populated == {"business": "Uber", "trip_length": 4.5}


def test_deriving_start_time_from_parsed_date_raises(spark):
    with pytest.raises(ValueError, match="raw text"):
        with_typed(conform_trips(make_df(spark, "trips", [])), "start")
