"""Parse raw queue records into audit events and derive their flags and outcome.

All transformations are narrow (no shuffle) and are shared by the batch and streaming jobs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, isnotnull, isnull, lit, when

from millrace.functions.casts import parse_utc_timestamp
from millrace.functions.json_text import first_member, is_non_object, string_value
from millrace.operators.json_parsing import (
    may_exceed_limits,
    with_json_object,
    with_fallback_parse,
)
from millrace.operators.layout import evaluate_once
from millrace.plans.audit import oversized, rules

ALERT, ERROR = "alert", "error"
FLAGS = ("is_console", "is_readonly", "is_replay", "is_manual_change")

# The JSON fields parsed from an envelope or an event.
_SESSION_SCHEMA = "struct<sessionIssuer: struct<userName: variant>>"
_EVENT_SCHEMA = f"""
    Message: variant,
    eventName: variant,
    eventTime: variant,
    userAgent: variant,
    userIdentity: struct<principalId: variant, arn: variant, sessionContext: {_SESSION_SCHEMA}>,
    sessionContext: variant,
    requestParameters: variant
"""


def parse_events(records: DataFrame) -> DataFrame:
    """Parse each record's ``body`` and add the event fields, caller, flags and first parameter."""
    events = _reparse_with_python_fallback(_with_event_fields(records))
    return _with_first_parameter(_with_caller_and_flags(events))


def classify_records(records: DataFrame) -> DataFrame:
    """Apply ``parse_events`` and add ``outcome``, ``status`` and ``error_reason``.

    The outcome is the first failed check, or ``alert`` if all checks pass. The status is ``error``
    for outcomes prefixed with ``bad_`` and equals the outcome otherwise.
    """
    checks = {
        "bad_json": ~col("has_event"),
        "bad_session": col("has_bad_session"),
        "bad_identity": isnull("arn")
        | (isnull("principal_id") & col("names_principal")),
        "bad_name": isnull("event_name"),
        "ignored_event": rules.is_ignored(col("event_name")),
        "bad_time": isnull("event_time"),
        "bad_parameters": col("has_bad_parameters"),
        "denylisted": col("is_denylisted"),
        "not_human": ~col("principal_has_email") & ~col("arn_has_email"),
    }
    failures = [when(condition, name) for name, condition in checks.items()]
    classified = evaluate_once(
        parse_events(records), outcome=coalesce(*failures, lit(ALERT))
    )

    outcome = col("outcome")
    is_error = outcome.startswith("bad_")
    return classified.withColumns(
        {
            "status": when(is_error, ERROR).otherwise(outcome),
            "error_reason": when(is_error, outcome),
        }
    )


def _with_event_fields(records: DataFrame) -> DataFrame:
    """Extract event fields from the body, or from the JSON string in an envelope's ``Message``."""
    message = col("outer.Message")
    is_wrapped = isnotnull("outer.Message")

    def choose_by_envelope(wrapped: Column | str, plain: Column | str) -> Column:
        return when(is_wrapped, wrapped).otherwise(plain)

    df = with_json_object(records, "outer", col("body"), _EVENT_SCHEMA)
    df = df.withColumn("inner_text", string_value(message))
    df = with_json_object(df, "inner", col("inner_text"), _EVENT_SCHEMA)
    df = df.withColumn("event", choose_by_envelope(col("inner"), col("outer")))

    event = col("event")
    identity = col("event.userIdentity")
    sessions = identity["sessionContext"], event["sessionContext"].try_cast(
        _SESSION_SCHEMA
    )
    issuers = [
        string_value(session["sessionIssuer"]["userName"]) for session in sessions
    ]
    event_json = choose_by_envelope(col("inner_text"), col("body"))
    fields = {
        "has_event": event.isNotNull(),
        "envelope": when(event.isNull(), "invalid").otherwise(
            choose_by_envelope("wrapped", "plain")
        ),
        "parameter": first_member(event_json, "requestParameters"),
        "event_name": string_value(event["eventName"]),
        "event_time_text": string_value(event["eventTime"]),
        "user_agent": string_value(event["userAgent"]),
        "principal_id": string_value(identity["principalId"]),
        "arn": string_value(identity["arn"]),
        "issuer_name": coalesce(*issuers),
        "names_principal": identity["principalId"].isNotNull(),
        "has_bad_session": is_non_object(event["sessionContext"]),
        "has_bad_parameters": is_non_object(event["requestParameters"]),
    }
    return evaluate_once(df, **fields).select(*records.columns, *fields)


def _reparse_with_python_fallback(events: DataFrame) -> DataFrame:
    """Reparse in Python where the JVM parser rejected an oversized body or a number overflowed."""
    was_rejected = ~col("has_event") & may_exceed_limits(col("body"))
    fallback_body = when(
        was_rejected | col("parameter.value").contains('Infinity"'), col("body")
    )
    df = with_fallback_parse(
        events,
        "again",
        fallback_body,
        oversized.event_fields,
        oversized.EVENT_FIELDS_SCHEMA,
    )
    merged_fields = {
        name: when(isnotnull("again"), col("again")[name]).otherwise(col(name))
        for name in df.schema["again"].dataType.names
    }
    return df.withColumns(merged_fields).drop("again")


def _with_caller_and_flags(events: DataFrame) -> DataFrame:
    principal_id = col("principal_id")
    event_name = col("event_name")
    flagged = events.withColumns(
        {
            "event_time": parse_utc_timestamp(col("event_time_text")),
            "user_id": rules.caller_user_id(principal_id),
            "email": rules.caller_email(principal_id),
            "principal_has_email": rules.has_email(principal_id),
            "arn_has_email": rules.has_email(col("arn")),
            "is_console": rules.is_console(col("user_agent")),
            "is_readonly": rules.is_readonly(event_name),
            "is_replay": rules.is_replay(col("issuer_name")),
        }
    )
    is_human_caller = ~col("is_replay") & isnotnull("email")
    return flagged.withColumn(
        "is_manual_change", rules.is_disruptive(event_name) & is_human_caller
    )


def _with_first_parameter(events: DataFrame) -> DataFrame:
    """Add columns for the first request parameter, which usually identifies the target resource."""
    placeholder = lit(rules.NOT_AVAILABLE)
    name = coalesce("parameter.key", placeholder)
    value = coalesce(
        "parameter.value", when(isnotnull("parameter"), "null"), placeholder
    )
    return (
        events.withColumns({"parameter_name": name, "parameter_value": value})
        .withColumn(
            "resource_info", concat_ws(": ", "parameter_name", "parameter_value")
        )
        .withColumn("is_denylisted", rules.is_denylisted(col("resource_info")))
        .drop("parameter")
    )
