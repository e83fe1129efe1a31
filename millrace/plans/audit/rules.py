"""Alerting rules for audit events: match lists and the predicates built on them.

All predicates are case-sensitive and return false for null input.
"""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, get, lit, split, substring_index, when

NOT_AVAILABLE = "N/A"

# Names of events that never raise an alert.
IGNORED_EVENTS = (
    "DownloadDBLogFilePortion",
    "TestScheduleExpression",
    "TestEventPattern",
    "LookupEvents",
    "listDnssec",
    "Decrypt",
    "REST.GET.OBJECT_LOCK_CONFIGURATION",
    "ConsoleLogin",
    "AddCommunicationToCase",
    "ResolveCase",
    "CreateCase",
    "DescribeCases",
    "CreateSecret",
    "PutSecretValue",
    "PutCredentials",
    "DeleteSession",
    "CreateSession",
)

# Names of events that stop or reboot instances or update code.
MANUAL_CHANGE_EVENTS = (
    "TerminateInstances",
    "StopInstances",
    "RebootInstances",
    "UpdateFunctionCode",
)

# Name prefixes of read-only events.
READONLY_PREFIXES = ("Get", "Describe", "List", "Head")

# Console and browser user agents: exact matches, then regex patterns.
CONSOLE_AGENTS = ("console.amazonaws.com", "Coral/Jakarta", "Coral/Netty4")
CONSOLE_AGENT_PATTERNS = (
    "signin.amazonaws.com",
    "^S3Console",
    "^Mozilla/",
    "^console.*amazonaws.com",
    "^aws-internal.*AWSLambdaConsole",
)

# Name substrings of forwarding and replay resources, whose changes are routine.
DENYLISTED_RESOURCES = ("-forwarder", "-fwdr", "-rpy", "-replay")

# Name substring of a role that replays recorded calls.
REPLAY_ROLE = "/replay/"

# An email address identifies the caller as human.
EMAIL_PATTERN = r"[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}"


def has_email(column: Column) -> Column:
    """Return whether the string contains an email address. The @ lookahead ensures linear time."""
    return _matches_any(column, [f"(?=.@){EMAIL_PATTERN}"])


def is_console(user_agent: Column) -> Column:
    """Return whether the call came from a console or a browser."""
    return _is_in(user_agent, CONSOLE_AGENTS) | _matches_any(
        user_agent, CONSOLE_AGENT_PATTERNS
    )


def is_readonly(event_name: Column) -> Column:
    """Return whether the event is read-only."""
    return _matches_any(event_name, [f"^{prefix}" for prefix in READONLY_PREFIXES])


def is_ignored(event_name: Column) -> Column:
    """Return whether the event is excluded from alerting."""
    return _is_in(event_name, IGNORED_EVENTS)


def is_disruptive(event_name: Column) -> Column:
    """Return whether the event counts as a manual change when the caller is human."""
    return _is_in(event_name, MANUAL_CHANGE_EVENTS)


def is_replay(issuer_name: Column) -> Column:
    """Return whether the call ran under a replay role."""
    return _matches_any(issuer_name, [re.escape(REPLAY_ROLE)])


def is_denylisted(resource_info: Column) -> Column:
    """Return whether the resource matches the denylist of routinely changed resources."""
    return _matches_any(resource_info, map(re.escape, DENYLISTED_RESOURCES))


def caller_email(principal_id: Column) -> Column:
    """Return the principal's full session name if it contains an email address, otherwise null."""
    session_name = _session_name(principal_id)
    return when(has_email(session_name), session_name)


def caller_user_id(principal_id: Column) -> Column:
    """Return the principal's session name up to the first @, or N/A if it has no session name."""
    return coalesce(
        substring_index(_session_name(principal_id), "@", 1), lit(NOT_AVAILABLE)
    )


def _session_name(principal_id: Column) -> Column:
    return get(split(principal_id, ":", 3), 1)


def _is_in(column: Column, values: Iterable[str]) -> Column:
    return column.isNotNull() & column.isin(*values)


def _matches_any(column: Column, patterns: Iterable[str]) -> Column:
    """Match any pattern using a single regex. With ``(?d)``, a dot matches anything but LF."""
    return column.isNotNull() & column.rlike("(?d)" + "|".join(patterns))
