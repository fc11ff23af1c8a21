"""Helpers for building small test warehouses. All users, sessions and bookings are synthetic."""

import csv
import io
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from perkwise.sources import schemas

ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
MAY_START = datetime(2023, 5, 1, 12)


def add_file(warehouse_dir, table, rows):
    """Append one Parquet file to a table. Columns missing from a row are null."""
    path = Path(warehouse_dir) / f"{table}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in schemas.TABLES[table].items()}
    )
    file_index = len(list(path.iterdir()))
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema), path / f"part-{file_index}.parquet"
    )


def write_warehouse(warehouse_dir, files=1, **tables):
    """Write each table round-robin across `files` files. Tables not provided are written empty."""
    for table in schemas.TABLES:
        for file_index in range(files):
            add_file(warehouse_dir, table, tables.get(table, [])[file_index::files])
    return str(warehouse_dir)


def make_sessions(user_id, count=8, **columns):
    """Build daily sessions for one user from 1 May 2023. Eight sessions make the user active."""
    return [
        {
            "session_id": f"{user_id}-{day}",
            "user_id": user_id,
            "session_start": MAY_START + timedelta(days=day),
            "session_end": MAY_START + timedelta(days=day, minutes=10),
            **columns,
        }
        for day in range(count)
    ]


def make_delivery(delivery_id, offset_hours, session):
    """Build a feed row for `session`, received `offset_hours` after the start of July 2024."""
    received_at = datetime(2024, 7, 1) + timedelta(hours=offset_hours)
    return {**session, "delivery_id": delivery_id, "received_at": received_at}


def csv_line(**fields):
    """Format a CSV export record, leaving unspecified fields empty."""
    buffer = io.StringIO()
    csv.writer(buffer).writerow(fields.get(name) for name in schemas.BASE)
    return buffer.getvalue().removesuffix("\r\n")


def make_edge_case_tables(seed=0, hot_copies=False):
    """Generate tables with ties, nulls, duplicates and invalid values.

    Keys are skewed: one user and one trip each account for about a third of the rows with that
    key column. `hot_copies` adds the same skew for one session by duplicating it.
    """
    rng = random.Random(seed)
    user_ids = [-3, 0, *range(2**33, 2**33 + 60)]
    trip_ids = ["", "T", "t", *(f"trip-{i}" for i in range(150))]
    values_by_type = {
        "string": [
            "",
            " ",
            "M",
            "F",
            "Oslo",
            "oslo",
            "Oslo ",
            'a "b", c',
            "～",
            "\U0001f600",
        ],
        "boolean": [True, False, False],
        "int": [-1, 0, 1, 1, 2, 3, 5, 8, 40],
        "double": [0.0, 0.125, 0.25, 61.5, 89.0, 179.5, 420.0, math.nan, math.inf],
        "date": [
            date(year, 8, day)
            for year in (1900, 1964, 1985, 2000, 2031)
            for day in (1, 2)
        ],
        # The cutoff boundary, a timestamp in New York's DST gap, then regular timestamps.
        "timestamp_ntz": [datetime(2023, 1, 4), datetime(2023, 3, 12, 2, 30, 0, 1)]
        + [datetime(2022, 12, 20) + timedelta(hours=311 * step) for step in range(25)],
    }

    def random_value(dtype):
        return None if rng.random() < 0.08 else rng.choice(values_by_type[dtype])

    def make_row(table, **overrides):
        columns = schemas.TABLES[table].items()
        return {
            name: random_value(dtype)
            for name, dtype in columns
            if name not in overrides
        } | overrides

    def skewed_choice(keys):
        return keys[0] if rng.random() < 1 / 3 else rng.choice(keys)

    def make_session(session_id):
        user_id = skewed_choice(user_ids) if rng.random() < 0.97 else None
        trip_id = skewed_choice(trip_ids) if rng.random() < 0.4 else None
        return make_row(
            "sessions", session_id=session_id, user_id=user_id, trip_id=trip_id
        )

    def with_duplicates(rows):
        rows = rows + rng.choices(rows, k=len(rows) // 10)
        rng.shuffle(rows)
        return rows

    def make_export_line():
        dirty_values = [
            "two",
            "3.0",
            "+7",
            " 1",
            "1e3",
            "1e999",
            "NaN",
            "?",
            "TRUE",
            "2023-02-30",
            "a\nb",
        ]
        fields = {
            name: random_value(dtype)
            for name, dtype in schemas.BASE.items()
            if dtype != "bigint"
        }
        fields["user_id"] = rng.choice([*range(12), "4.0", "guest", None])
        fields |= {
            name: rng.choice(dirty_values) for name in rng.sample(list(schemas.BASE), 3)
        }
        line = csv_line(**fields)
        malformed_lines = [
            None,
            "",
            ",".join(schemas.BASE),
            line[:40],
            line + ",",
            'x"' + line,
        ]
        return rng.choice(malformed_lines) if rng.random() < 0.25 else line

    session_ids = ["", *(f"s{i}" for i in range(1100))]
    sessions = [make_session(session_id) for session_id in session_ids[:1000]]
    if hot_copies:
        sessions += make_sessions(user_ids[5], 1, trip_id=trip_ids[5]) * 550
    feed_ids = [None] * 5 + session_ids[940:]
    dates = [
        "2023-05-01",
        "2023-05-31",
        "2024-05-01",
        "2023-02-30",
        "2023-5-1",
        "soon",
        "",
        None,
    ]
    offers = [
        {"offer_id": i, "user_id": rng.choice([None, 7, *user_ids])}
        | {"arm": rng.choice(["perk", "control"] * 3 + ["Perk", None])}
        | {"sent_at": random_value("timestamp_ntz")}
        for i in range(120)
    ]
    return {
        "users": [make_row("users", user_id=user_id) for user_id in user_ids[:-4]],
        "sessions": with_duplicates(sessions),
        "flights": with_duplicates(
            [make_row("flights", trip_id=skewed_choice(trip_ids)) for _ in range(350)]
        ),
        "hotels": with_duplicates(
            [make_row("hotels", trip_id=skewed_choice(trip_ids)) for _ in range(350)]
        ),
        "session_extras": with_duplicates(
            [
                make_row(
                    "session_extras",
                    session_id=session_id,
                    booking_date=rng.choice(dates),
                )
                for session_id in session_ids[::2]
            ]
        ),
        "session_feed": with_duplicates(
            [
                make_delivery(i, rng.randrange(5), make_session(rng.choice(feed_ids)))
                for i in range(300)
            ]
        ),
        "perk_offers": with_duplicates(offers),
        "export_lines": [
            {
                "line_id": i,
                "file_name": rng.choice(["a.csv", "A.csv"]),
                "csv_line": make_export_line(),
            }
            for i in range(150)
        ],
    }
