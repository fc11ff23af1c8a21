"""Input table schemas, defined as ordered mappings from column name to Spark SQL type."""

from __future__ import annotations

from collections.abc import Mapping

Schema = Mapping[str, str]

SESSIONS = {
    "session_id": "string",
    "user_id": "bigint",
    "trip_id": "string",
    "session_start": "timestamp_ntz",
    "session_end": "timestamp_ntz",
    "flight_discount": "boolean",
    "hotel_discount": "boolean",
    "flight_discount_amount": "double",
    "hotel_discount_amount": "double",
    "flight_booked": "boolean",
    "hotel_booked": "boolean",
    "page_clicks": "int",
    "cancellation": "boolean",
}

USER_DETAILS = {
    "birthdate": "date",
    "gender": "string",
    "married": "boolean",
    "has_children": "boolean",
    "home_country": "string",
    "home_city": "string",
    "home_airport": "string",
    "home_airport_lat": "double",
    "home_airport_lon": "double",
    "sign_up_date": "date",
}

FLIGHT_DETAILS = {
    "origin_airport": "string",
    "destination": "string",
    "destination_airport": "string",
    "seats": "int",
    "return_flight_booked": "boolean",
    "departure_time": "timestamp_ntz",
    "return_time": "timestamp_ntz",
    "checked_bags": "int",
    "trip_airline": "string",
    "destination_airport_lat": "double",
    "destination_airport_lon": "double",
    "base_fare_usd": "double",
}

STORED_NIGHTLY_PRICE_COLUMN = "hotel_per_room_usd"
NIGHTLY_PRICE_COLUMN = "hotel_price_per_room_night_usd"

_STAY_DETAILS = {
    "hotel_name": "string",
    "nights": "int",
    "rooms": "int",
    "check_in_time": "timestamp_ntz",
    "check_out_time": "timestamp_ntz",
}

HOTEL_DETAILS = {**_STAY_DETAILS, NIGHTLY_PRICE_COLUMN: "double"}

TRACKING_DETAILS = {
    "device": "string",
    "is_logged_in": "boolean",
    "is_mobile": "boolean",
    "email_opens": "int",
    "email_clicks": "int",
    "page_views": "int",
    "country": "string",
    "trip_type": "string",
    "booking_date": "string",
}

# A session joined with its user, flight and hotel: the schema of the base table and CSV exports.
BASE = {**SESSIONS, **USER_DETAILS, **FLIGHT_DETAILS, **HOTEL_DETAILS}

DELIVERY_METADATA = {"delivery_id": "bigint", "received_at": "timestamp_ntz"}

TABLES: Mapping[str, Schema] = {
    "sessions": SESSIONS,
    "users": {"user_id": "bigint", **USER_DETAILS},
    "flights": {"trip_id": "string", **FLIGHT_DETAILS},
    "hotels": {
        "trip_id": "string",
        **_STAY_DETAILS,
        STORED_NIGHTLY_PRICE_COLUMN: "double",
    },
    "session_extras": {"session_id": "string", **TRACKING_DETAILS},
    "session_feed": {**DELIVERY_METADATA, **SESSIONS},
    "export_lines": {"line_id": "bigint", "file_name": "string", "csv_line": "string"},
    "perk_offers": {
        "offer_id": "bigint",
        "user_id": "bigint",
        "arm": "string",
        "sent_at": "timestamp_ntz",
    },
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to the DDL string format that Spark readers accept."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())
