"""A small test dataset in which nearly every row is an edge case.

All names, values and malformed lines are synthetic.
"""

import datetime
import random

from curbflow.schemas import TRIP_COLUMNS, TRIP_MEASURES, ZONE_SCHEMA
from tests.support import to_epoch_string, parse_utc_datetime

ZONES = [
    ("1", "Brooklyn", "Pier, North", "Core"),
    ("2", "Brooklyn", 'The "Yard"', "Core"),
    ("3", "Brooklyn", "Pier, North", None),
    ("7", "Staten Island", "Two\nLines\r\nand\rmore", "Outer"),
    ("07", "Staten Island", " padded ", "Outer"),
    ("9", "Île", "A to B", "N/A"),
    ("10", "Île", None, "N/A"),
    ("11", None, "back\\slash\\", "Outer"),
    ("12", "brooklyn", "#hash \U0001f695", "Core"),
    ("13", "Brooklyn ", "～ wide", "Core"),
    ("x:1", "Far", "Only pickups", "Outer"),
    ("é", "Far", "Only dropoffs", "Outer"),
    ("99", "Empty", "No trips", "Core"),
]
LOCATIONS = [
    "1",
    "1",
    "1",
    "2",
    "3",
    "7",
    "07",
    "9",
    "10",
    "11",
    "12",
    "13",
    " 1",
    "404",
    "",
    None,
]
BUSINESSES = (
    ["Uber"] * 6
    + ["Lyft"] * 4
    + ["uber", "Uber ", 'A "B", C', "a\nb", "c\rd", "", None]
)
PERIODS = [
    "morning",
    "afternoon",
    "evening",
    "evening",
    "night",
    "Evening",
    "night ",
    "",
    None,
]
EDGE_CASE_NUMBERS = [
    *(
        None,
        "",
        " ",
        "-",
        ".",
        "N/A",
        "NaN",
        "inf",
        "-Infinity",
        "$4.2",
        "4,20",
        "4d",
        "4f",
        "1e",
    ),
    *(
        "0x1p3",
        "1e999",
        "9" * 400,
        "\x014",
        "4\x01",
        "4\xa0",
        "٤",
        "1_0",
        "+-1",
        "1 2",
        "4\x85",
    ),
    *(
        " 4.25 ",
        "\t7\n",
        "+4.5",
        "4.5e1",
        "25E-2",
        ".5",
        "7.",
        "0",
        "-0",
        "-3.5",
        "300",
        "007",
    ),
]
EDGE_CASE_DATES = [
    *(
        None,
        "",
        "N/A",
        "2023-01-05",
        "1672531200000",
        "1e30",
        "-1e30",
        "1675209599d",
        "0",
        "-0.5",
    ),
    *(
        "1675209599.5",
        " 1675209600 ",
        "1.6752096e9",
        "1704067200",
        "253402300799",
        "253402300800",
    ),
    *("-62135596800", "-62135596801", "-12219724800"),
]
BASE_DATES = [
    "2023-01-01",
    "2023-01-02",
    "2023-01-31",
    "2023-02-01",
    "2023-02-08",
    "2023-05-01",
]


def _make_trip(rng: random.Random) -> dict:
    def random_measure() -> str | None:
        if rng.random() < 0.2:
            return rng.choice(EDGE_CASE_NUMBERS)
        return str(rng.choice([rng.randrange(-40, 2800) / 4, 900, 1800, 899.5, 12.25]))

    epoch_seconds = (
        int(to_epoch_string(rng.choice(BASE_DATES))) + rng.randrange(-8, 8) * 900
    )
    epoch_seconds += rng.choice([0, 0, 0, 1, -1])
    return {
        **{name: random_measure() for name in TRIP_MEASURES},
        "business": rng.choice(BUSINESSES),
        "pickup_location": rng.choice([*LOCATIONS, "x:1"]),
        "dropoff_location": rng.choice([*LOCATIONS, "é"]),
        "time_of_day": rng.choice(PERIODS),
        "date": (
            rng.choice(EDGE_CASE_DATES) if rng.random() < 0.1 else str(epoch_seconds)
        ),
    }


def _trips(rng: random.Random) -> list[dict]:
    trips = [_make_trip(rng) for _ in range(1500)]
    outlier = {
        **_make_trip(rng),
        **dict.fromkeys(TRIP_MEASURES, "1e100"),
        "business": "Giant",
    }
    return [
        *trips,
        *trips[:20],
        *trips[:3],
        {**outlier, "date": to_epoch_string("2023-01-02")},
        {},
        {},
    ]


def _make_revisions(rng: random.Random) -> list[dict]:
    dates = [
        None,
        datetime.date(1960, 1, 1),
        *map(datetime.date.fromisoformat, BASE_DATES),
    ]
    return [
        {
            "revision_id": revision_id,
            "valid_from": rng.choice(dates),
            "LocationID": rng.choice(["1", "1", "7", "404", None]),
            "Borough": rng.choice(["Brooklyn", "Renamed", None]),
            "Zone": rng.choice([f"Revision {revision_id}", None]),
        }
        for revision_id in rng.sample(range(-5, 100), 30)
    ]


def _make_feed(rng: random.Random) -> list[dict]:
    messages = [
        {
            **_make_trip(rng),
            "message_id": message_id,
            "trip_id": rng.randrange(-20, 60) + rng.choice([0, 0, 2**23, 2**62]),
            "change_type": rng.choice(
                ["add", "add", "add", "correct", "void", "VOID", None]
            ),
            "sent_at": parse_utc_datetime(rng.choice(BASE_DATES))
            + datetime.timedelta(
                days=rng.randrange(3), microseconds=rng.choice([0, -1])
            ),
        }
        for message_id in rng.sample(range(10_000), 600)
    ]
    return messages + rng.choices(messages, k=80)


def _line(rng: random.Random, values: list[str | None], quote_all: bool) -> str:
    def format_field(value: str | None) -> str:
        text = (value or "").replace("\n", " ").replace("\r", " ")
        needs_quotes = quote_all or '"' in text or "," in text
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    line = ",".join(map(format_field, values))
    malformed = [
        "",
        "  ",
        "\t",
        line[:25],
        line + line,
        line + ",",
        '"' + line,
        line + '"',
    ]
    malformed += [f" {line}", line.replace(",", ";")]
    return rng.choice(malformed) if rng.random() < 0.3 else line


def _make_file_lines(rng: random.Random) -> list[dict]:
    note = 'a "long", long note ' * 2000
    layouts = [
        ("", TRIP_COLUMNS, False),
        ("\N{BYTE ORDER MARK}", TRIP_COLUMNS, True),
        ("", TRIP_COLUMNS[::-1], False),
        ("", ("note", "date", *TRIP_COLUMNS[1:]), False),
        ('"', TRIP_COLUMNS, False),
        ("", ("Business", " date", "passenger_fare"), False),
        ("", ("",), False),
    ]
    rows = [{"file_id": 99, "line_no": 1, "line_text": "business,date"}]
    for file_id, (prefix, columns, quote_all) in enumerate(layouts):
        header = prefix + ",".join(
            f'"{name}"' if quote_all else name for name in columns
        )
        body = [
            _line(rng, [_make_trip(rng).get(name, note) for name in columns], quote_all)
            for _ in range(50)
        ]
        rows += [
            {
                "file_id": file_id,
                "line_no": 3 * i + 10 * (file_id - 1),
                "line_text": text,
            }
            for i, text in enumerate([header, *body, header, body[0]])
        ]
    rng.shuffle(rows)
    return rows


def _make_raw_lines() -> list[dict]:
    lines = [
        f"a,b,c,d,e,f,{amount},2,"
        for amount in [*EDGE_CASE_NUMBERS, "+nAn", "infinit", "ınf"]
    ]
    lines += ["", "a", '"a,b",b,c,d,e,f,1,2,z', ",,,,,,1,2,", ",,,,,,1,2"]
    lines += [",,,,,,1,x," + "z" * 40_000]
    return [
        {"line_id": line_id, "line_text": text}
        for line_id, text in enumerate(lines * 2)
    ]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        "trips": _trips(rng),
        "zones": [dict(zip(ZONE_SCHEMA.names, zone)) for zone in ZONES],
        "zone_revisions": _make_revisions(rng),
        "trip_feed": _make_feed(rng),
        "trip_lines": _make_file_lines(rng),
        "raw_lines": _make_raw_lines(),
    }
