"""Jobs that build per-user feature tables."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from perkwise.clustering.scaling import Scaler
from perkwise.clustering.storage import Model
from perkwise.features import profile, summary, travel
from perkwise.features.cohort import Cohort
from perkwise.features.totals import UserTotals
from perkwise.functions.timing import AGE_DATE
from perkwise.sources import exports, schemas
from perkwise.sources.sinks import write_csv
from perkwise.sources.warehouse import Source, Warehouse
from perkwise.workspace import run_concurrently, materialize, resolve_output_folder

_BASE_AND_TRACKING_COLUMNS = (*schemas.BASE, *schemas.TRACKING_DETAILS)


def user_travel_features(
    spark: SparkSession, source: Source, as_of: date = AGE_DATE
) -> DataFrame:
    """Build travel, spending, engagement, timing, demographic and discount features.

    Unknown values are null.
    """
    return travel.travel_features(Cohort.of(spark, source), as_of)


def user_model_features(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    as_of: date = AGE_DATE,
) -> DataFrame:
    """Build the 29 non-null numeric clustering features per active user and write them to CSV."""
    features = travel.model_features(Cohort.of(spark, source), as_of)
    write_csv(
        features,
        f"{resolve_output_folder(spark, output_dir, 'user_model_features')}/features",
    )
    return features


def standardized_features(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Scale the model features to zero mean and unit variance, and save the fitted scaler."""
    features = travel.model_features(Cohort.of(spark, source))
    model = Model(Scaler.of(features))
    model.save(
        spark,
        f"{resolve_output_folder(spark, output_dir, 'standardized_features')}/model",
    )
    return model.transform(features)


def export_user_features(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Build model features for all users in a CSV export and write raw and standardized CSVs.

    See `load_session_export` for the expected `source`.
    """
    output_path = resolve_output_folder(spark, output_dir, "export_user_features")
    features = build_export_features(Warehouse.of(spark, source))
    run_concurrently(
        spark,
        lambda: write_csv(features, f"{output_path}/features"),
        lambda: write_csv(
            Scaler.of(features).transform(features), f"{output_path}/standardized"
        ),
    )
    return features


def user_features_sessions_only(spark: SparkSession, source: Source) -> DataFrame:
    """Build model features for all users from the sessions table only, defaulting the rest."""
    unfiltered_warehouse = replace(
        Warehouse.of(spark, source), cutoff=None, min_sessions=1
    )
    features = travel.undated_model_features(
        Cohort.of(spark, unfiltered_warehouse).using(schemas.SESSIONS)
    )
    return travel.with_recency(features, horizon=None)


def user_summary_features(
    spark: SparkSession, source: Source, as_of: date = AGE_DATE
) -> DataFrame:
    """Build the 16 summary features per active user that feed the component and segment jobs."""
    return summary.summary_features(Cohort.of(spark, source), as_of)


def user_profile_features(spark: SparkSession, source: Source) -> DataFrame:
    """Build marketing profiles: rates, revenue, favourite destination, cadence, age and value."""
    return profile.profile_features(Cohort.of(spark, source))


def user_tracked_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Build marketing profiles with added login, e-mail engagement and favourite device columns."""
    return profile.profile_features(
        Cohort.of(spark, source).using(_BASE_AND_TRACKING_COLUMNS)
    )


def session_cadence(spark: SparkSession, source: Source) -> DataFrame:
    """Compute churn signals per active user: days since last visit and typical session interval."""
    totals = UserTotals(Cohort.of(spark, source))
    return totals.select(
        {"sessions_count": totals.session_count(), **profile.cadence_features(totals)}
    )


def user_age_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each active user's age and age group as of the end of the data."""
    totals = UserTotals(Cohort.of(spark, source))
    return totals.select(profile.age_features(totals))


def user_value_flags(spark: SparkSession, source: Source) -> DataFrame:
    """Flag the top decile of active users by revenue and the top quartile by session count."""
    totals = UserTotals(Cohort.of(spark, source))
    return totals.select(profile.value_flags(totals))


def approx_value_flags(spark: SparkSession, source: Source) -> DataFrame:
    """Compute `user_value_flags` with both percentile thresholds approximated in a single scan."""
    totals = UserTotals(Cohort.of(spark, source), exact=False)
    return totals.select(profile.value_flags(totals))


def user_channel_features(spark: SparkSession, source: Source) -> DataFrame:
    """Build device, login and e-mail features per active user from optional tracking columns."""
    totals = UserTotals(Cohort.of(spark, source).using(_BASE_AND_TRACKING_COLUMNS))
    return totals.select(profile.channel_features(totals))


def user_booking_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize tracked bookings per active user: date span, months, countries and trip types."""
    totals = UserTotals(Cohort.of(spark, source).using(_BASE_AND_TRACKING_COLUMNS))
    return totals.select(summary.booking_activity(totals))


def user_km_flown(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each active user's mean great-circle distance from home airport to destination."""
    totals = UserTotals(Cohort.of(spark, source))
    distance_col = "flight_distance_km"
    return totals.select(
        {
            "measured_sessions": totals.count(distance_col),
            "avg_km_flown": totals.mean(distance_col),
        }
    )


def build_export_features(warehouse: Warehouse) -> DataFrame:
    """Build model features from a CSV export, parsing only the required columns in one pass."""
    sessions = exports.loaded_rows(exports.read_lines(warehouse))
    return travel.model_features(materialize(sessions.selectExpr(*travel.MODEL_INPUTS)))
