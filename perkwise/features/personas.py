"""Rule-based personas: the first matching rule determines each user's single perk."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, expr, lit, try_divide, when

from perkwise.features import profile, travel
from perkwise.features.totals import Features, Sessions, UserTotals
from perkwise.functions.columns import Expression, nth_name
from perkwise.functions.numbers import zero_if_null
from perkwise.operators.quantiles import (
    unpivot_to_series,
    exact_quantiles,
    weighted_quantiles,
)
from perkwise.sources import schemas
from perkwise.sources.sinks import create_local_df
from perkwise.workspace import materialize

ASSIGNMENT_SCHEMA = {
    "user_id": "bigint",
    "priority": "int",
    "persona": "string",
    "perk": "string",
}

USER_MEASURES = {
    "user_id": "bigint",
    "num_sessions": "bigint",
    "revenue": "double",
    "clicks": "double",
    "cancel_share": "double",
    "nights": "double",
    "hotels": "bigint",
    "is_parent": "boolean",
    "bags": "double",
    "discount_usage": "double",
}

Thresholds = Mapping[str, float | None]


class QuantileLevels(NamedTuple):
    """Quantile levels that define typical and high values of a measure across all users."""

    typical: float = 0.5
    high: float = 0.75


class Persona(NamedTuple):
    """A user segment, its perk, and its SQL predicate over the measures and thresholds."""

    name: str
    perk: str
    condition: str


DEFAULT_LEVELS = QuantileLevels()

# Personas and their perks in priority order, starting at 1. Comparisons with null never match.
PERSONAS = (
    Persona(
        "Jetsetter",
        "1 Free Hotel Night with Flight",
        "revenue > high_revenue AND clicks > typical_clicks",
    ),
    Persona("Flexer", "No Cancellation Fees", "cancel_share > high_cancel_share"),
    Persona(
        "Lounger",
        "Free Hotel Meal",
        "nights > high_nights AND hotels >= typical_hotels",
    ),
    Persona("Packmaster", "Free Checked Bag", "is_parent OR bags > high_bags"),
    Persona(
        "Bargainer",
        "Exclusive Special Discounts",
        "discount_usage > high_discount_usage",
    ),
    Persona("Default", "10% Discount", "true"),
)

# Thresholds referenced by the persona conditions, as (level, measure) pairs.
_THRESHOLDS = (
    ("high", "revenue"),
    ("typical", "clicks"),
    ("high", "cancel_share"),
    ("high", "nights"),
    ("typical", "hotels"),
    ("high", "bags"),
    ("high", "discount_usage"),
)
NUMERIC_MEASURES = tuple(measure for _, measure in _THRESHOLDS)


def measure_definitions(totals: UserTotals) -> Features:
    """Return column expressions for the measures used by the persona rules."""
    cancel_share = try_divide(totals.sum("cancellation"), totals.distinct("trip_id"))
    return {
        "revenue": profile.revenue(totals),
        "clicks": totals.mean("page_clicks"),
        "cancel_share": zero_if_null(cancel_share),
        "nights": totals.mean("nights"),
        "hotels": totals.sum("hotel_booked"),
        "is_parent": totals.account("has_children"),
        "bags": totals.mean("checked_bags"),
        "discount_usage": profile.discount_usage(totals),
    }


def user_measures(sessions: Sessions) -> DataFrame:
    """Compute num_sessions and the persona measures for each user."""
    totals = UserTotals(sessions)
    return totals.select(
        {"num_sessions": totals.session_count(), **measure_definitions(totals)}
    )


def fit_thresholds(
    users: DataFrame, levels: QuantileLevels = DEFAULT_LEVELS
) -> Thresholds:
    """Compute each threshold as an exact quantile of its measure, ignoring nulls."""
    quantile_specs = {
        f"{level}_{measure}": (measure, getattr(levels, level))
        for level, measure in _THRESHOLDS
    }
    quantiles = exact_quantiles(users, quantile_specs.values())
    return {name: quantiles[spec] for name, spec in quantile_specs.items()}


def assign_personas(users: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Add priority, persona and perk columns by comparing user measures to `thresholds`."""
    threshold_cols = {
        name: lit(value).cast("double") for name, value in thresholds.items()
    }
    matches = (
        when(expr(rule.condition), priority)
        for priority, rule in enumerate(PERSONAS, start=1)
    )
    return (
        users.withColumns(threshold_cols)
        .withColumn("priority", coalesce(*matches))
        .withColumns(
            {"persona": persona_name("priority"), "perk": perk_name("priority")}
        )
        .drop(*threshold_cols)
    )


def segment(users: DataFrame, levels: QuantileLevels = DEFAULT_LEVELS) -> DataFrame:
    """Fit thresholds on `users` and apply them with `assign_personas`."""
    users = materialize(users)
    return assign_personas(users, fit_thresholds(users, levels))


def segment_by_period(
    users: DataFrame, period_col: str, periods: Sequence, levels: QuantileLevels
) -> DataFrame:
    """Assign personas using thresholds fitted per period. Expects a small number of `periods`."""
    users = materialize(users)
    unpivoted = unpivot_to_series(users, NUMERIC_MEASURES, by=[period_col])
    unpivoted = unpivoted.selectExpr(
        f"concat_ws(' ', {period_col}, series) series", "value", "1 AS weight"
    )
    specs_by_period = {
        period: [
            (f"{period} {measure}", getattr(levels, level))
            for level, measure in _THRESHOLDS
        ]
        for period in periods
    }
    quantiles = weighted_quantiles(
        unpivoted, [spec for specs in specs_by_period.values() for spec in specs]
    )
    threshold_names = [f"{level}_{measure}" for level, measure in _THRESHOLDS]
    schema = schemas.to_ddl(
        {
            period_col: dict(users.dtypes)[period_col],
            **dict.fromkeys(threshold_names, "double"),
        }
    )
    rows = [
        (period, *map(quantiles.get, specs))
        for period, specs in specs_by_period.items()
    ]
    thresholds = broadcast(create_local_df(users.sparkSession, rows, schema))
    return assign_personas(users.join(thresholds, period_col), {}).drop(
        *threshold_names
    )


def with_model_features(sessions: Sessions) -> DataFrame:
    """Compute each user's model features, priority, persona and perk in one pass over sessions."""
    totals = UserTotals(sessions)
    measures = measure_definitions(totals)
    users = segment(totals.select({**travel.model_definitions(totals), **measures}))
    return travel.with_recency(users, travel.get_latest_check_out(users)).drop(
        *measures
    )


def persona_name(priority: Expression) -> Column:
    """Map a priority to its persona name."""
    return nth_name(priority, [persona.name for persona in PERSONAS])


def perk_name(priority: Expression) -> Column:
    """Map a priority to its persona's perk."""
    return nth_name(priority, [persona.perk for persona in PERSONAS])
