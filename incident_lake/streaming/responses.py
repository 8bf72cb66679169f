"""Monitor the map service's response log. No watermark is used because responses can arrive weeks late."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, struct

from incident_lake.functions.requests import map_outcome_to_status
from incident_lake.operators.fetching import classify_responses
from incident_lake.settings import FetchPolicy
from incident_lake.streaming.dedupe import deduplicate_by_key
from incident_lake.streaming.sinks import upsert_into_table


def track_outcomes(responses: DataFrame, output_dir: str) -> DataFrame:
    """Maintain the response count, failure count and latest response for each request."""
    classified = classify_responses(responses).select(
        "response_id", "request_key", "attempt", "http_status", "outcome"
    )
    attempt_struct = struct(
        col("attempt").alias("last_attempt"), "response_id", "http_status", "outcome"
    )
    request_stats = (
        deduplicate_by_key(classified, "response_id")
        .groupBy("request_key")
        .agg(
            count("*").alias("responses"),
            count_if(col("outcome") != "IMAGE").alias("failures"),
            F.max(attempt_struct).alias("latest"),
        )
    )
    flattened = request_stats.select(
        "request_key", "responses", "failures", "latest.*"
    ).drop("response_id")
    return upsert_into_table(
        flattened.withColumn("status", map_outcome_to_status(col("outcome"))),
        "request_key",
        output_dir,
    )


def track_request_rate(
    responses: DataFrame, output_dir: str, policy: FetchPolicy = FetchPolicy()
) -> DataFrame:
    """Maintain per-minute total, throttled, server error and unanswered counts, and flag rate limit violations."""
    # Subtract the seconds to keep the timestamp timezone-naive; date_trunc would apply the session time zone.
    minute_start = expr(
        "responded_at - make_dt_interval(0, 0, 0, extract(second from responded_at))"
    )
    status = col("http_status")
    response_minutes = responses.select(
        "response_id", minute_start.alias("minute_start"), status
    )
    minute_stats = (
        deduplicate_by_key(response_minutes, "response_id")
        .groupBy("minute_start")
        .agg(
            count("*").alias("responses"),
            count_if(status == 429).alias("throttled"),
            count_if(status >= 500).alias("server_errors"),
            count_if(status.isNull()).alias("unanswered"),
            (count("*") > policy.requests_per_minute).alias("over_limit"),
        )
    )
    return upsert_into_table(minute_stats, "minute_start", output_dir)
