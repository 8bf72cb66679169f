"""Apply map service responses to the request ledger.

This module sends no requests: a fetcher executes ``ledger.plan_requests`` and logs the responses, and
these operators update the ledger from that log.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    get,
    lit,
    max_by,
    sort_array,
    struct,
    try_element_at,
    when,
)

from incident_lake.functions import requests
from incident_lake.functions.text import strip
from incident_lake.operators.ledger import (
    LEDGER_COLUMNS,
    QUEUE_ORDER,
    is_current,
    is_outstanding,
    progress,
    recover,
    update_where,
)
from incident_lake.operators.skew import broadcast_if_small
from incident_lake.settings import FetchPolicy
from incident_lake.sources.scratch import checkpoint_frame

_ATTEMPT_FIELDS = (
    "attempt",
    "response_id",
    "outcome",
    "http_status",
    "media_type",
    "extension",
    "etag",
    "body_text",
)


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add ``media_type``, ``outcome``, the resulting ``status``, ``aborts`` and, for images, the ``extension``."""
    media_type = col("media_type")
    outcome = col("outcome")
    return (
        responses.withColumn("media_type", requests.media_type(col("content_type")))
        .withColumn(
            "outcome", requests.classify_outcome(col("http_status"), media_type)
        )
        .withColumns(
            {
                "status": requests.map_outcome_to_status(outcome),
                "aborts": outcome.isin(*requests.ABORTING_OUTCOMES),
                "extension": when(
                    outcome == "IMAGE", requests.get_image_extension(media_type)
                ),
            }
        )
    )


def _get_latest_responses(responses: DataFrame) -> DataFrame:
    """Return the latest response for each request and attempt."""
    fields = struct("response_id", "http_status", "content_type", "etag", "body_text")
    latest = max_by(fields, "response_id").alias("answer")
    return (
        responses.groupBy("request_key", "attempt")
        .agg(latest)
        .select("request_key", "attempt", "answer.*")
    )


def select_next_run(ledger: DataFrame, policy: FetchPolicy) -> DataFrame:
    """Return the first ``run_size`` outstanding requests in queue order, or all of them if there is no limit."""
    queue = ledger.filter(is_outstanding(policy))
    return (
        queue
        if policy.run_size is None
        else queue.orderBy(*QUEUE_ORDER).limit(policy.run_size)
    )


def claim(ledger: DataFrame, condition: Column, now: str) -> DataFrame:
    """Mark matching rows as PROCESSING. The attempt is counted up front, so crashes cannot cause infinite retries."""
    return update_where(
        ledger,
        condition,
        status="PROCESSING",
        attempts=col("attempts") + 1,
        error=lit(None),
        updated_at=now,
    )


def settle_claims(
    ledger: DataFrame, responses: DataFrame, policy: FetchPolicy, now: str
) -> DataFrame:
    """Return the claimed rows whose current attempt has a response, updated with that response."""
    claimed = ledger.filter(
        is_current(policy.rendering) & (col("status") == "PROCESSING")
    )
    in_flight = claimed.withColumn("attempt", col("attempts"))
    join_keys = ["request_key", "attempt"]
    results = classify_responses(
        _get_latest_responses(responses.join(in_flight, join_keys, "left_semi"))
    )
    joined = claimed.join(
        results.select("request_key", struct(*_ATTEMPT_FIELDS).alias("last")),
        "request_key",
    )
    return _record(joined, policy, now).select(*LEDGER_COLUMNS)


def run_attempts(
    ledger: DataFrame, responses: DataFrame, policy: FetchPolicy
) -> DataFrame:
    """Return the next run's classified attempts: the head of the queue, up to and including the first abort.

    An attempt with no logged response counts as a transport failure. The first abort is found by taking the
    minimum queue position, which avoids an ordered scan regardless of run size.
    """
    queue = select_next_run(ledger, policy).select(
        *QUEUE_ORDER, (col("attempts") + 1).alias("attempt")
    )
    join_keys = ["request_key", "attempt"]
    run_responses = responses.join(
        broadcast_if_small(queue, policy.run_size), join_keys, "left_semi"
    )
    latest_responses = _get_latest_responses(run_responses)
    planned = checkpoint_frame(
        classify_responses(queue.join(latest_responses, join_keys, "left"))
    )
    position = struct(*QUEUE_ORDER)
    last_position = planned.select(
        coalesce(F.min(when(col("aborts"), position)), F.max(position))
    ).scalar()
    return planned.filter(position <= last_position)


def _record(ledger: DataFrame, policy: FetchPolicy, now: str) -> DataFrame:
    """Update each row from its ``last`` struct, which holds the latest classified attempt or null if there is none."""
    outcome = col("last.outcome")
    message = requests.format_failure_message(
        outcome, col("last.http_status"), col("last.body_text")
    )
    stem = requests.object_stem(col("latitude"), col("longitude"), policy)
    updated = update_where(
        ledger,
        outcome.isNotNull(),
        status=requests.map_outcome_to_status(outcome),
        attempts=col("last.attempt"),
        http_status=coalesce("last.http_status", "http_status"),
        error=when(outcome != "IMAGE", message),
        updated_at=now,
    )
    return update_where(
        updated,
        outcome == "IMAGE",
        object_key=concat(stem, lit("."), "last.extension"),
        content_type=col("last.media_type"),
        etag=coalesce(strip(col("last.etag"), '"'), lit("")),
    )


def apply_attempts(
    ledger: DataFrame, attempts: DataFrame, policy: FetchPolicy, now: str
) -> DataFrame:
    """Requeue interrupted requests and record the output of ``run_attempts`` in the ledger."""
    results = attempts.select("request_key", struct(*_ATTEMPT_FIELDS).alias("last"))
    recovered = recover(ledger, policy.rendering, now)
    joined = recovered.join(
        broadcast_if_small(results, policy.run_size), "request_key", "left"
    )
    return _record(joined, policy, now).select(*LEDGER_COLUMNS)


def run_counters(
    ledger: DataFrame, attempts: DataFrame, policy: FetchPolicy
) -> DataFrame:
    """Return a single-row summary of a run's outcomes and the work remaining in the updated ledger."""
    stages = ledger.filter(is_current(policy.rendering)).select(
        progress(policy).alias("stage")
    )
    combined = stages.unionByName(
        attempts.select("request_key", "outcome", "aborts"), allowMissingColumns=True
    )
    outcome, stage = col("outcome"), col("stage")
    return combined.agg(
        count_if(~col("aborts")).alias("processed"),
        count_if(outcome == "IMAGE").alias("uploaded"),
        count_if(outcome.isin(*requests.REQUEST_FAILURES)).alias("permanent_failures"),
        F.max(when(col("aborts"), col("request_key"))).alias("aborted_on"),
        count_if(stage == "uploaded").alias("total_uploaded"),
        count_if(stage == "waiting").alias("remaining"),
        count_if(stage == "exhausted").alias("exhausted"),
    )


def _with_last_attempt(
    outstanding: DataFrame, responses: DataFrame, policy: FetchPolicy
) -> DataFrame:
    """Add ``last``, each request's first successful or else final attempt, and the ``tries`` needed to reach it.

    At most ``max_attempts`` responses are collected per request.
    """
    within_limit = responses.filter(col("attempt") <= policy.max_attempts)
    results = classify_responses(_get_latest_responses(within_limit))
    logs = results.groupBy("request_key").agg(
        sort_array(collect_list(struct(*_ATTEMPT_FIELDS))).alias("log")
    )

    def is_new_image(response: Column) -> Column:
        return (response.attempt > col("attempts")) & (response.outcome == "IMAGE")

    def is_new_http_response(response: Column) -> Column:
        return (
            response.attempt.between(col("attempts") + 1, col("stop"))
            & response.http_status.isNotNull()
        )

    final_attempt = coalesce(
        get(F.filter("log", is_new_image), 0).attempt, lit(policy.max_attempts)
    )
    final_response = get(
        F.filter("log", lambda response: response.attempt == col("stop")), 0
    )
    failure_fields = {"attempt": col("stop"), "outcome": lit("TRANSPORT")}
    transport_failure = struct(
        *(failure_fields.get(name, lit(None)).alias(name) for name in _ATTEMPT_FIELDS)
    )
    last_status = try_element_at(
        F.filter("log", is_new_http_response), lit(-1)
    ).http_status
    return (
        outstanding.join(logs, "request_key", "left")
        .withColumn("stop", final_attempt)
        .withColumns(
            {
                "last": coalesce(final_response, transport_failure),
                "tries": col("stop") - col("attempts"),
                "http_status": coalesce(last_status, "http_status"),
            }
        )
    )


def drain(
    ledger: DataFrame, responses: DataFrame, policy: FetchPolicy, now: str
) -> DataFrame:
    """Return the ledger after draining the queue, with the number of additional attempts per row in ``tries``.

    ``response_id`` identifies the response to a row's last attempt. Aborts and run sizes only delay a request, so
    its final state depends only on its own responses, and a single join replaces repeated runs.
    """
    attempted = _with_last_attempt(
        ledger.filter(is_outstanding(policy)), responses, policy
    )
    completed = checkpoint_frame(
        _record(attempted, policy, now).select(
            *LEDGER_COLUMNS, "tries", "last.response_id"
        )
    )
    skipped = recover(ledger.filter(~is_outstanding(policy)), policy.rendering, now)
    return completed.union(skipped.select(*LEDGER_COLUMNS, lit(0), lit(None)))
