"""Flight destination reports. Strings are matched exactly and ties are broken lexicographically."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    posexplode,
    when,
)

from perkwise.functions.columns import nth_name
from perkwise.functions.timing import MONTHS
from perkwise.operators.ranking import top, top_n_per_group
from perkwise.reports import requires_columns
from perkwise.workspace import materialize

_HAS_DEPARTED = "departure_time IS NOT NULL AND destination IS NOT NULL"


@requires_columns("destination", "departure_time")
def top_destinations(sessions: DataFrame, places: int = 10) -> DataFrame:
    """Rank the most frequent destinations separately for 'all' and 'departed' sessions."""
    counts = (
        sessions.where("destination IS NOT NULL")
        .groupBy("destination")
        .agg(count("*").alias("all"), count("departure_time").alias("departed"))
        .unpivot("destination", None, "ranking", "session_count")
        .where("session_count > 0")
    )
    ranked = top_n_per_group(
        counts, "ranking", [desc("session_count"), "destination"], places
    )
    return ranked.select("ranking", "place", "destination", "session_count")


@requires_columns("destination", "base_fare_usd")
def priciest_destinations(sessions: DataFrame, places: int = 10) -> DataFrame:
    """Return the destinations with the highest mean fare."""
    fares = (
        sessions.where("destination IS NOT NULL AND base_fare_usd IS NOT NULL")
        .groupBy("destination")
        .agg(avg("base_fare_usd").alias("avg_fare_usd"), count("*").alias("fare_count"))
    )
    # Round so that equal means tie regardless of floating-point summation order.
    return top(fares, [F.round("avg_fare_usd", 9).desc(), "destination"], places)


@requires_columns("origin_airport", "destination_airport")
def top_routes(sessions: DataFrame, places: int = 10) -> DataFrame:
    """Return the most frequent origin-destination airport pairs."""
    route_counts = (
        sessions.where("origin_airport IS NOT NULL AND destination_airport IS NOT NULL")
        .groupBy(
            concat_ws(" -> ", "origin_airport", "destination_airport").alias("route")
        )
        .agg(count("*").alias("session_count"))
    )
    return top(route_counts, [desc("session_count"), "route"], places)


@requires_columns("destination", "departure_time", "home_city")
def origins_of_top_destinations(
    sessions: DataFrame, destinations: int = 3, cities: int = 5
) -> DataFrame:
    """Return the most common home cities of travellers to each top destination."""
    pair_counts = sessions.where(_HAS_DEPARTED).groupBy("destination", "home_city")
    pair_counts = materialize(pair_counts.agg(count("*").alias("session_count")))
    totals = pair_counts.groupBy("destination").agg(
        F.sum("session_count").alias("total")
    )
    top_ranked = top(
        totals, [desc("total"), "destination"], destinations, "destination_place"
    )
    origins = pair_counts.where("home_city IS NOT NULL").join(
        broadcast(top_ranked), "destination"
    )
    order_by = [desc("session_count"), "home_city"]
    return top_n_per_group(
        origins, "destination", order_by, cities, "city_place"
    ).select(
        "destination_place", "destination", "city_place", "home_city", "session_count"
    )


@requires_columns("destination", "departure_time")
def month_destination_crosstab(sessions: DataFrame, destinations: int = 5) -> DataFrame:
    """Count departures per month to the top destinations.

    Counts are null for months with no departures to any of these destinations.
    """
    month = F.month("departure_time")
    monthly_counts = array(
        [count_if(month == number) for number in range(1, len(MONTHS) + 1)]
    )
    destination_counts = (
        sessions.where(_HAS_DEPARTED)
        .groupBy("destination")
        .agg(count("*").alias("total"), monthly_counts.alias("per_month"))
    )
    monthly_departures = (
        top(destination_counts, [desc("total"), "destination"], destinations)
        .select("destination", posexplode("per_month").alias("position", "departures"))
        .withColumn("month_number", col("position") + 1)
    )
    month_has_departures = (
        F.sum("departures").over(Window.partitionBy("month_number")) > 0
    )
    return monthly_departures.select(
        "month_number",
        nth_name("month_number", MONTHS).alias("month_name"),
        "destination",
        when(month_has_departures, col("departures")).alias("departures"),
    )
