"""Jobs that assign personas and perks to users, profile the personas, and A/B test the perks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    expr,
    inline,
    lag,
    lit,
    sqrt,
    struct,
    try_divide,
    var_samp,
    when,
)

from perkwise.features import personas, profile, travel
from perkwise.features.cohort import IS_BOOKED, Cohort, filter_after_cutoff
from perkwise.features.history import MONTH, MonthlyTotals, compute_spell_stats
from perkwise.features.personas import DEFAULT_LEVELS, QuantileLevels
from perkwise.features.totals import UserTotals
from perkwise.functions.columns import alias_columns
from perkwise.functions.numbers import zero_if_null
from perkwise.functions.timing import month_start
from perkwise.operators import summaries
from perkwise.operators.ranking import first_per_key
from perkwise.operators.skew import salted_join
from perkwise.reports import conversion
from perkwise.sources import feed
from perkwise.sources.sinks import write_table
from perkwise.sources.warehouse import Source, Warehouse
from perkwise.workspace import resolve_output_folder, staging_scope

ARMS = ("perk", "control")


def persona_perks(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    typical_level: float = DEFAULT_LEVELS.typical,
    high_level: float = DEFAULT_LEVELS.high,
) -> DataFrame:
    """Assign one persona and its perk to each active user, and write the assignments.

    The levels are the quantiles, over all active users, used as the typical and high thresholds.
    """
    assignments = _assign_personas(
        Cohort.of(spark, source), QuantileLevels(typical_level, high_level)
    )
    folder = resolve_output_folder(spark, output_dir, "persona_perks")
    return write_table(
        assignments.select(*personas.ASSIGNMENT_SCHEMA), f"{folder}/perks"
    )


def persona_history(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    typical_level: float = DEFAULT_LEVELS.typical,
    high_level: float = DEFAULT_LEVELS.high,
) -> DataFrame:
    """Compute each user's persona and perk as of the end of every month with sessions.

    Writes `history`, and `moves` with user counts by month, previous persona and persona.
    """
    cohort = Cohort.of(spark, source)
    folder = resolve_output_folder(spark, output_dir, "persona_history")
    sessions = filter_after_cutoff(cohort.warehouse.table("sessions"), cohort.warehouse)
    months_df = (
        sessions.select(month_start("session_start").alias(MONTH)).dropna().distinct()
    )
    months = sorted(month for (month,) in months_df.collect())
    totals = MonthlyTotals(cohort, months)
    with staging_scope(spark):
        measures = totals.select(
            {MONTH: col(MONTH), **personas.measure_definitions(totals)}
        )
        assignments = personas.segment_by_period(
            measures, MONTH, months, QuantileLevels(typical_level, high_level)
        )
        previous = lag("persona").over(Window.partitionBy("user_id").orderBy(MONTH))
        history = assignments.select(
            MONTH, *personas.ASSIGNMENT_SCHEMA, previous.alias("previous_persona")
        )
        history = write_table(history, f"{folder}/history")
    transitions = history.groupBy(MONTH, "previous_persona", "persona")
    write_table(transitions.agg(count("*").alias("n_users")), f"{folder}/moves")
    return history


def persona_stability(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    typical_level: float = DEFAULT_LEVELS.typical,
    high_level: float = DEFAULT_LEVELS.high,
) -> DataFrame:
    """Measure persona durations and return frequency, to decide how often to refresh perks.

    Writes the `persona_history` tables, and the result as `stability`. See `compute_spell_stats`
    for the output columns.
    """
    folder = resolve_output_folder(spark, output_dir, "persona_stability")
    history = persona_history(spark, source, folder, typical_level, high_level)
    return write_table(compute_spell_stats(history, "persona"), f"{folder}/stability")


def persona_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Return each perk's reach: user count, revenue and the share of both per persona."""
    persona_structs = []
    for priority, persona in enumerate(personas.PERSONAS, start=1):
        is_member = col("priority") == priority
        fields = {
            "priority": lit(priority),
            "persona": lit(persona.name),
            "perk": lit(persona.perk),
            "n_users": count_if(is_member),
            "user_share": avg(is_member.cast("int")),
            "revenue_usd": zero_if_null(F.sum(when(is_member, col("revenue")))),
        }
        fields["revenue_share"] = try_divide(fields["revenue_usd"], F.sum("revenue"))
        persona_structs.append(struct(*alias_columns(fields)))
    users = _assign_personas(Cohort.of(spark, source))
    return users.agg(array(persona_structs).alias("entries")).select(inline("entries"))


def persona_profile_numeric(
    spark: SparkSession, source: Source, segment: str = "persona"
) -> DataFrame:
    """Return the mean of each model feature per `segment` (persona, perk or priority)."""
    users = personas.with_model_features(Cohort.of(spark, source))
    return summaries.segment_means(
        users.select(segment, *travel.MODEL_FEATURES), segment
    )


def persona_profile_categorical(
    spark: SparkSession, source: Source, segment: str = "persona"
) -> DataFrame:
    """Return the mode of each categorical feature per `segment` (persona, perk or priority)."""
    totals = UserTotals(Cohort.of(spark, source))
    attributes = profile.categorical_features(totals)
    users = personas.segment(
        totals.select({**personas.measure_definitions(totals), **attributes})
    )
    return summaries.segment_modes(users.select(segment, *attributes), segment)


def persona_distinguishing_features(
    spark: SparkSession, source: Source, segment: str = "persona", top_n: int = 5
) -> DataFrame:
    """Return the model features where each `segment` differs most from the active-user mean."""
    users = personas.with_model_features(Cohort.of(spark, source))
    features = users.select(segment, *travel.MODEL_FEATURES)
    return summaries.distinguishing_features(features, segment, top_n)


def persona_discount_response(spark: SparkSession, source: Source) -> DataFrame:
    """Compute `discount_conversion` per persona to show which ones respond to discounts."""
    cohort = Cohort.of(spark, source)
    assignments = _assign_personas(cohort).select("user_id", "persona")
    sessions = cohort.sessions(conversion.discount_conversion.columns)
    sessions = salted_join(sessions, "user_id", [assignments], cohort.hot, "inner")
    return conversion.discount_conversion(sessions, by=["persona"])


def perk_test_lift(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the booking rate lift of the perk arm over the control arm, per persona.

    z_score is the two-proportion test statistic under the pooled booking rate of both arms.
    """
    cohort = Cohort.of(spark, source)
    participants = _get_participants(cohort).join(
        _get_latest_booking_times(cohort.warehouse), "user_id", "left"
    )
    agg_exprs = {}
    for arm in ARMS:
        in_arm = col("arm") == arm
        n_users = count_if(in_arm)
        n_bookers = count_if(in_arm & expr("last_booking > sent_at"))
        rate = try_divide(n_bookers, n_users)
        agg_exprs |= {
            f"{arm}_users": n_users,
            f"{arm}_bookers": n_bookers,
            f"{arm}_rate": rate,
        }

    lift = expr("perk_rate - control_rate")
    pooled_rate = expr(
        "(perk_bookers + control_bookers) / (perk_users + control_users)"
    )
    inverse_size_sum = expr("try_divide(1, perk_users) + try_divide(1, control_users)")
    z_score = try_divide(lift, sqrt(pooled_rate * (1 - pooled_rate) * inverse_size_sum))
    arm_stats = participants.groupBy("persona").agg(*alias_columns(agg_exprs))
    return arm_stats.withColumns({"lift": lift, "z_score": z_score})


def perk_test_balance(spark: SparkSession, source: Source) -> DataFrame:
    """Check baseline covariate balance between the perk test arms, to validate the lift.

    Returns each arm's user count and mean, and the standardized mean difference (in pooled standard
    deviations), per persona and measure. Beyond about 0.1, a large test is poorly randomized.
    """
    measures = _get_participants(Cohort.of(spark, source)).unpivot(
        ["persona", "arm"], list(personas.NUMERIC_MEASURES), "measure", "value"
    )
    agg_exprs, variances = {}, []
    for arm in ARMS:
        value = when(col("arm") == arm, col("value"))
        agg_exprs |= {f"{arm}_users": count(value), f"{arm}_mean": avg(value)}
        variances.append(var_samp(value))
    mean_diff = agg_exprs["perk_mean"] - agg_exprs["control_mean"]
    agg_exprs["standardized_difference"] = try_divide(
        mean_diff, sqrt(sum(variances) / len(ARMS))
    )
    return measures.groupBy("persona", "measure").agg(*alias_columns(agg_exprs))


def _get_participants(cohort: Cohort) -> DataFrame:
    """Return active users in the perk test, with their measures, persona and first enrolment."""
    offers = cohort.warehouse.table("perk_offers").where(col("arm").isin(*ARMS))
    offers = offers.where("user_id IS NOT NULL AND sent_at IS NOT NULL")
    first_offers = first_per_key(offers, "user_id", ["sent_at", "offer_id"])
    return first_offers.join(_assign_personas(cohort), "user_id")


def _assign_personas(
    cohort: Cohort, levels: QuantileLevels = DEFAULT_LEVELS
) -> DataFrame:
    return personas.segment(personas.user_measures(cohort), levels)


def _get_latest_booking_times(warehouse: Warehouse) -> DataFrame:
    """Return the start time of each user's latest booking session, after merging the full feed."""
    columns = ["session_id", "user_id", "session_start"]
    is_booking = expr(IS_BOOKED) & expr("cancellation IS NOT TRUE")
    deliveries = feed.get_latest_deliveries(warehouse.table("session_feed"))
    existing = warehouse.table("sessions").where(is_booking).select(*columns)
    unchanged = existing.dropDuplicates(["session_id"]).join(
        deliveries, "session_id", "left_anti"
    )
    bookings = unchanged.unionByName(deliveries.where(is_booking).select(*columns))
    return bookings.groupBy("user_id").agg(F.max("session_start").alias("last_booking"))
