"""Derived session-level columns that feed the per-user aggregates."""

from __future__ import annotations

from collections.abc import Callable, Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, trunc

from perkwise.functions.geo import great_circle_km
from perkwise.functions.numbers import zero_if_null
from perkwise.functions.parsing import parse
from perkwise.functions.timing import days_between, minutes_between
from perkwise.sources.schemas import NIGHTLY_PRICE_COLUMN


class Quantity(NamedTuple):
    """A derived column definition: its input columns and the function that computes it."""

    inputs: tuple[str, ...]
    compute: Callable[..., Column]


_STAY_COLUMNS = ("check_in_time", "check_out_time")
_AIRPORT_COORDINATE_COLUMNS = (
    "home_airport_lat",
    "home_airport_lon",
    "destination_airport_lat",
    "destination_airport_lon",
)

DERIVED_QUANTITIES = {
    "session_duration_min": Quantity(("session_start", "session_end"), minutes_between),
    "discount_amount": Quantity(
        ("flight_discount_amount", "hotel_discount_amount"),
        lambda flight, hotel: zero_if_null(flight) + zero_if_null(hotel),
    ),
    "lead_days": Quantity(("session_start", "departure_time"), days_between),
    "flight_fare_usd": Quantity(("base_fare_usd",), lambda fare: fare),
    "flight_distance_km": Quantity(_AIRPORT_COORDINATE_COLUMNS, great_circle_km),
    "stay_days": Quantity(_STAY_COLUMNS, days_between),
    "room_cost": Quantity(
        (NIGHTLY_PRICE_COLUMN, *_STAY_COLUMNS),
        lambda price, check_in, check_out: price * days_between(check_in, check_out),
    ),
    "stay_cost": Quantity(
        (NIGHTLY_PRICE_COLUMN, *_STAY_COLUMNS, "rooms"),
        lambda price, check_in, check_out, rooms: price
        * days_between(check_in, check_out)
        * rooms,
    ),
    "hotel_total_spend_usd": Quantity(
        (NIGHTLY_PRICE_COLUMN, "nights", "rooms"),
        lambda price, nights, rooms: price * zero_if_null(nights) * zero_if_null(rooms),
    ),
    "booking_day": Quantity(("booking_date",), lambda text: parse(text, "date")),
    "booking_month": Quantity(
        ("booking_date",), lambda text: trunc(parse(text, "date"), "MM")
    ),
}


def get_input_columns(quantity: str) -> tuple[str, ...]:
    """Return a quantity's source columns, or the column itself if it is not derived."""
    return (
        DERIVED_QUANTITIES[quantity].inputs
        if quantity in DERIVED_QUANTITIES
        else (quantity,)
    )


def is_available(quantity: str, columns: Collection[str]) -> bool:
    """Return whether `columns` contains the quantity or all of its inputs."""
    return quantity in columns or all(
        name in columns for name in get_input_columns(quantity)
    )


def with_quantities(sessions: DataFrame, quantities: Collection[str]) -> DataFrame:
    """Derive any missing `quantities` and cast the boolean ones to 0 or 1."""
    dtypes = dict(sessions.dtypes)
    exprs = {}
    for name in quantities:
        if name not in dtypes:
            inputs, compute = DERIVED_QUANTITIES[name]
            exprs[name] = compute(*map(col, inputs))
        elif dtypes[name] == "boolean":
            exprs[name] = col(name).cast("int")
    return sessions.withColumns(exprs)
