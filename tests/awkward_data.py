"""Small input tables that cover edge cases. All data, including the malformed text, is synthetic."""

import json
import math
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

from skyledger.plans.dataset import TABLES
from tests.support import make_catalog_line, make_date_range, observation, write_parquet

NAN, INF = math.nan, math.inf
FEED_START = datetime(2012, 1, 1, tzinfo=UTC)

# Covers a cluster with two co-located stations, the edges of the default bounding box, the antimeridian, a pole,
# signed zeros, rounding ties, and out-of-range coordinates.
POSITIONS = {
    1: ("40.75", "-74.0"),
    2: ("40.75", "-74.0"),
    3: ("40.753", "-74.0"),
    4: ("40.757", "-74.0"),
    5: ("41.753875732421875", "-74.0"),
    6: ("40.03125", "-74.9787750244140625"),
    7: ("39.75387954711914", "-72.9787826538086"),
    8: ("-36.5", "180"),
    9: ("-36.5", "-179.999"),
    10: ("90", "12"),
    11: ("90", "-130"),
    12: ("-0.00001", "0"),
    13: ("-00.000", "-0.5"),
    14: ("131.5", "1048.25"),
    5_000_000_001: ("4.1e1", " -073.5 "),
}
EDGE_CASE_TEMPS = [
    0.0,
    -0.001,
    1e-4,
    7.450581e-09,
    0.125,
    -0.375,
    9.5,
    10.5,
    150.0,
    -150.0,
    150.1,
    9999.9,
    1e7,
    123456792.0,
]


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> Path:
    rng = random.Random(seed)
    tables = {
        "station_lines": [(line,) for line in _make_station_lines()],
        "station_updates": _make_station_updates(rng),
        "observations": _make_observations(rng),
        "observation_feed": _make_feed_messages(rng),
        "export_lines": [(line,) for line in _make_export_lines()],
        "stored_cells": _make_stored_cells(rng),
        "stored_temps": _make_stored_temps(rng),
        "key_scans": list(enumerate(_make_key_prefixes())),
        "target_areas": [
            (area_id, None, *box) for area_id, box in enumerate(_make_boxes())
        ],
    }
    for name, rows in tables.items():
        write_parquet(
            output_dir / f"{name}.parquet", TABLES[name], rng.sample(rows, len(rows))
        )
    return output_dir


def write_empty_tables(output_dir: Path) -> Path:
    for name, schema in TABLES.items():
        write_parquet(output_dir / f"{name}.parquet", schema, [])
    return output_dir


def _make_station_lines() -> list[str]:
    base_lines = [
        make_catalog_line(f"{station:06d}", f"SITE {station}", *position)
        for station, position in POSITIONS.items()
    ]
    return [
        *base_lines,
        base_lines[0],
        base_lines[1] + ",,",
        '"USAF","WBAN","STATION NAME"',
        '"usaf","wban","name","","","","lat","lon","","",""',
        "",
        ",,,",
        make_catalog_line(
            "000003", "SITE 3", "40.0", "-80.0", opened="20090101", closed="20091231"
        ),
        make_catalog_line("000003", "OLDER", opened="20080101", closed="20090630"),
        make_catalog_line("000003", "BACKWARDS", opened="20100101", closed="20080101"),
        make_catalog_line("000004", "BAD DATES", opened="20090230", closed="2009"),
        make_catalog_line("000004", "ANCIENT", opened="17000101", closed="18991231"),
        make_catalog_line("000014", "ON THE GLOBE"),
        make_catalog_line("999999", "\U0001f321 ASTRAL", wban="00001"),
        make_catalog_line("999999", "Ａ WIDE", wban="2"),
        make_catalog_line("15", "UNPADDED"),
        make_catalog_line("0000016", "OVERPADDED"),
        make_catalog_line("0000-5", "NEGATIVE"),
        make_catalog_line("000000", ""),
        make_catalog_line("", "NO ID"),
        make_catalog_line("A00001", ' padded ""quoted"" '),
        make_catalog_line("A00002", "TWO\r\nLINES"),
        make_catalog_line("000017", "WITH, COMMA"),
        make_catalog_line("000018", 'LONE " QUOTE' + "G" * 2000),
        *[
            make_catalog_line("000019", "BROKEN", lat)
            for lat in ("", "N/A", "NaN", "1e60", "Infinity", ".")
        ],
        '"000020","1",X,"","","","1","2","","",""',
        "000021,7,PLAIN,XX,,,40.75,-74.25,1e60,19990101,29991231",
    ]


def _make_station_updates(rng: random.Random) -> list[tuple]:
    lines = [
        make_catalog_line("000001", "SITE 1", "40.753", "-74.0"),
        make_catalog_line("000001", "RENAMED", "40.753", "-74.0"),
        make_catalog_line("000003", "SITE 3", "1", "1"),
        make_catalog_line("000004", "SITE 4", *POSITIONS[4]),
        make_catalog_line("000008", "SITE 8", "-36.50001", "180"),
        make_catalog_line("000019", "REPAIRED"),
        make_catalog_line("000777", "NEW"),
        make_catalog_line("000002", "UNREADABLE", ""),
        '"USAF"',
    ]
    return [
        (
            update_id,
            FEED_START + timedelta(hours=12 * rng.randrange(20)),
            rng.choice(lines),
        )
        for update_id in range(60)
    ]


def _make_observations(rng: random.Random) -> list[tuple]:
    rows = []
    for station in [*POSITIONS, 777, -5]:
        for day in make_date_range(
            date(2007, 1, 1), 1600 if station in (1, 2, 3, 4, 5, 8) else 400
        ):
            mean = round(50 - 20 * math.cos(day.toordinal() / 58.13) + rng.gauss(0, 9))
            if rng.random() < 0.98:
                low, high = (
                    rng.choice([None, NAN, 9999.9, 32.0, mean - 9.0, mean + 9.0])
                    for _ in range(2)
                )
                rows.append(
                    observation(
                        station,
                        day.year,
                        day.month,
                        day.day,
                        20.1 if station == 9 else mean,
                        low,
                        high,
                    )
                )
    rows += rng.sample(rows, 300)
    rows += [
        (None, *row[1:6], rng.choice([None, NAN, 1.0]), row[7])
        for row in rng.sample(rows, 300)
    ]
    rows += [
        observation(999999, day=1 + i % 2, mean=i % 7, wban=i % 4) for i in range(3000)
    ]
    rows += [
        observation(1, 2012, 2, 1 + index // 2, temp)
        for index, temp in enumerate(EDGE_CASE_TEMPS)
    ]
    rows += [
        observation(station)
        for station in (0, 15, 16, 17, 19, 20, 21, None, 2**63 - 1, -(2**63))
    ]
    rows += [observation(mean=temp) for temp in (None, NAN, INF, -INF, 1e39)]
    edge_case_dates = [
        (2010, 2, 30),
        (2010, 13, 1),
        (1900, 2, 29),
        (1900, 1, 1),
        (1899, 12, 31),
        (2099, 12, 31),
        (0, 0, 0),
    ]
    edge_case_dates += [
        (-5, -1, 100),
        (2010, 2010, 5),
        (2**31, 1, 1),
        (2010, 1, -(2**31)),
        (None, 1, 1),
        (2010, None, 1),
    ]
    return (
        rows
        + [observation(6, *date_parts) for date_parts in edge_case_dates]
        + [(None,) * 8] * 2
    )


def _make_feed_messages(rng: random.Random) -> list[tuple]:
    messages = []
    for message_id in range(500):
        sent_at = FEED_START + timedelta(
            hours=12 * rng.randrange(40), microseconds=rng.choice([0, 0, 1, -1])
        )
        day = sent_at.date() - timedelta(rng.choice([-1, 0, 1, 1, 3, 4, 300]))
        station = rng.choice([1, 1, 1, 2, 3, 8, 10, 14, 19, 777, 778, 999999, None])
        mean = rng.choice([9.5, 10.5, 40.25, 120.0, -100.0, 9999.9, NAN, None])
        month = rng.choice([day.month] * 20 + [13, None, 2**40])
        reading = observation(
            station, day.year, month, day.day, mean, wban=rng.choice([99999, None, 1])
        )
        messages.append((message_id, sent_at, *reading))
    return messages + rng.sample(messages, 100)


def _make_export_lines() -> list[str]:
    valid_record = {
        "station_number": "994",
        "year": "2012",
        "month": 4,
        "day": "+07",
        "mean_temp": 48.2,
    }
    edge_case_values = [
        None,
        "",
        " 7",
        "-3",
        -3,
        12.5,
        True,
        [1],
        {"day": 1},
        "NaN",
        "1e60",
        "1e1",
        2**31,
        10**30,
        "٣",
    ]
    mutated_lines = [
        json.dumps({**valid_record, key: value})
        for key in valid_record
        for value in edge_case_values
    ]
    line = json.dumps(valid_record)
    nested_line = json.dumps({"remark": {"day": "x" * 5000}, **valid_record})
    non_object_lines = [line[:-1], f"[{line}]", line * 2, "", "null"]
    return [
        *mutated_lines,
        line,
        line,
        f"  {line} ",
        nested_line,
        line.upper(),
        "{}",
        *non_object_lines,
    ]


def _make_stored_cells(rng: random.Random) -> list[tuple]:
    locations = [
        "+040.7500|-074.0000",
        "+040.7530|-074.0000",
        "-000.0000|+000.0000",
        "+131.5000|+048.2500",
    ]
    dates = ["2007-01-01", "2007-01-02", "2006-13-40", "2006-2006-07", "2006-2007-07"]
    dates += [f"2006-10-{day}" for day in range(10, 19)]
    row_keys = [f"{location}|{day}" for location in locations for day in dates]
    row_keys += ["", "short", "+040,7500|-074,0000|2006-10-07", row_keys[0] + "\n"]
    columns = [("location", "Station Name"), ("weather", "mean_temp")] * 5
    columns += [("weather", "remark"), ("Weather", "mean_temp")]
    versions = [
        -1,
        5,
        6,
        7,
        1_165_112_100_000,
        1_165_112_100_001,
        1_325_376_000_000,
        2**62,
    ]
    values = [
        b"",
        b"50",
        b"50.0",
        b"50.0",
        b" -1e1 ",
        b"9.5",
        b"NaN",
        b"1e999",
        b"41,5",
        b"\xff\xfe",
        "Zoë".encode(),
    ]
    cells = [
        (
            rng.choice(row_keys),
            *rng.choice(columns),
            rng.choice(versions),
            rng.choice(values),
        )
        for _ in range(300)
    ]
    hot_key_cells = [
        (row_keys[5], *columns[1], rng.randrange(2**25), rng.choice(values[:5]))
        for _ in range(150)
    ]
    return cells + hot_key_cells + rng.sample(cells, 30)


def _make_stored_temps(rng: random.Random) -> list[tuple]:
    names = ["50", "50.0", "", None]
    temps = [50.0, 50.0, -10.0, 9.5, None, NAN]
    years = [2006] * 8 + [2007, None, -1, 2**40]
    days = range(10, 19)
    return [
        (rng.choice(names), rng.choice(years), 10, rng.choice(days), rng.choice(temps))
        for _ in range(120)
    ]


def _make_key_prefixes() -> list[str | None]:
    row_key = "+040.7500|-074.0000|2006-10-12"
    unmatched_prefixes = [None, row_key + "x", " +040", "+0_0", "%", ".*"]
    return (
        [row_key[:length] for length in range(len(row_key) + 1)]
        + unmatched_prefixes
        + ["-"]
        + ["+"] * 20
    )


def _make_boxes() -> list[tuple]:
    valid_boxes = [(40.753876, -73.978777, 1.0)] * 2 + [
        (40.75, -74.0, 0.001),
        (0.0, 0.0, 0.5),
        (-0.0, 0.0, 200.0),
    ]
    extreme_boxes = [
        (-36.5, 179.7, 2.0),
        (90.0, 0.0, 25.0),
        (131.5, 48.25, 1.0),
        (131.5, 1048.0, 1.0),
        (0.0, 0.0, 1e30),
    ]
    invalid_boxes = [(40.75, -74.0, width) for width in (0.0, -1.0, None, NAN, INF)] + [
        (None, -74.0, 1.0),
        (NAN, NAN, 1.0),
    ]
    return valid_boxes + extreme_boxes + invalid_boxes
