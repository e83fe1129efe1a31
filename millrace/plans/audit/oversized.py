"""Python fallback parsers for the rare bodies that exceed the limits of Spark's JSON parser."""

from typing import Any

from millrace.operators.json_parsing import (
    to_compact_json,
    parse_object,
    get_string_at_path,
)

EVENT_FIELDS_SCHEMA = """
    has_event boolean, envelope string, event_name string, event_time_text string,
    user_agent string, principal_id string, arn string, issuer_name string,
    names_principal boolean, has_bad_session boolean, has_bad_parameters boolean,
    parameter struct<key: string, value: string>
"""
RECORDS_SCHEMA = "array<struct<message_id: string, body: string>>"

_ISSUER_PATH = ("sessionContext", "sessionIssuer", "userName")


def event_fields(body: str) -> dict[str, Any] | None:
    """Parse a record body into ``EVENT_FIELDS_SCHEMA``, or return None if it has no event."""
    event = parse_object(body)
    is_wrapped = event is not None and "Message" in event
    if is_wrapped:
        event = parse_object(get_string_at_path(event, "Message"))
    if event is None:
        return None
    identity = event.get("userIdentity")
    issuer = get_string_at_path(event, "userIdentity", *_ISSUER_PATH)
    parameters = event.get("requestParameters", {})
    return {
        "has_event": True,
        "envelope": "wrapped" if is_wrapped else "plain",
        "event_name": get_string_at_path(event, "eventName"),
        "event_time_text": get_string_at_path(event, "eventTime"),
        "user_agent": get_string_at_path(event, "userAgent"),
        "principal_id": get_string_at_path(identity, "principalId"),
        "arn": get_string_at_path(identity, "arn"),
        "issuer_name": (
            get_string_at_path(event, *_ISSUER_PATH) if issuer is None else issuer
        ),
        "names_principal": isinstance(identity, dict) and "principalId" in identity,
        "has_bad_session": not isinstance(event.get("sessionContext", {}), dict),
        "has_bad_parameters": not isinstance(parameters, dict),
        "parameter": _get_first_parameter(parameters),
    }


def bundle_records(payload: str) -> list[tuple] | None:
    """Parse a batch payload into ``RECORDS_SCHEMA``, or return None without a ``Records`` list."""
    records = (parse_object(payload) or {}).get("Records")
    if not isinstance(records, list):
        return None
    return [
        (get_string_at_path(record, "messageId"), get_string_at_path(record, "body"))
        for record in records
    ]


def _get_first_parameter(parameters: Any) -> tuple[str, str] | None:
    if not isinstance(parameters, dict) or not parameters:
        return None
    name, value = next(iter(parameters.items()))
    return get_string_at_path(name), get_string_at_path(
        value if isinstance(value, str) else to_compact_json(value)
    )
