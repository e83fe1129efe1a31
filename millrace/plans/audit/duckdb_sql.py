"""Reference implementations of the audit queries in DuckDB SQL."""

from millrace.plans.audit import rules
from millrace.plans.duckdb_sql import CLOCK, DATE


def _json_string(document: str, path: str) -> str:
    return f"if(json_type({document}, '$.{path}') = 'VARCHAR', {document} ->> '$.{path}', NULL)"


def _json_object(expr: str) -> str:
    return f"if(json_type(TRY_CAST({expr} AS JSON)) = 'OBJECT', TRY_CAST({expr} AS JSON), NULL)"


def _matches(expr: str, *patterns: str) -> str:
    return f"coalesce(regexp_matches({expr}, '{'|'.join(patterns)}'), false)"


def _classification_ctes(source_table: str) -> str:
    """Build CTEs ending in ``judged``, which holds the records with all derived columns."""
    return f"""
bodies AS MATERIALIZED (SELECT *, {_json_object("body")} AS doc FROM {source_table}),
unwrapped AS MATERIALIZED (
    SELECT *, json_exists(doc, '$.Message') AS is_wrapped,
        if(is_wrapped, {_json_object(_json_string("doc", "Message"))}, doc) AS event
    FROM bodies),
fields AS MATERIALIZED (
    SELECT *, if(event IS NULL, 'invalid', if(is_wrapped, 'wrapped', 'plain')) AS envelope,
        {_json_string("event", "eventName")} AS event_name,
        {_json_string("event", "eventTime")} AS event_time_text,
        {_json_string("event", "userAgent")} AS user_agent,
        {_json_string("event", "userIdentity.principalId")} AS principal_id,
        {_json_string("event", "userIdentity.arn")} AS arn,
        coalesce({_json_string("event", "userIdentity.sessionContext.sessionIssuer.userName")},
                 {_json_string("event", "sessionContext.sessionIssuer.userName")}) AS issuer_name,
        coalesce(json_type(event, '$.requestParameters'), 'OBJECT') AS parameters_type,
        coalesce(json_keys(event, '$.requestParameters')[1], 'N/A') AS parameter_name,
        json_extract(event, '$.requestParameters.*') AS parameter_values
    FROM unwrapped),
derived AS MATERIALIZED (
    SELECT *,
        if(regexp_full_match(event_time_text, '{DATE}T{CLOCK}Z'),
           try_strptime(event_time_text, '%Y-%m-%dT%H:%M:%SZ'), NULL) AS event_time,
        string_split(principal_id, ':')[2] AS session_name,
        if({_matches("session_name", rules.EMAIL_PATTERN)}, session_name, NULL) AS email,
        coalesce(string_split(session_name, '@')[1], 'N/A') AS user_id,
        {_matches("principal_id", rules.EMAIL_PATTERN)} AS principal_has_email,
        {_matches("arn", rules.EMAIL_PATTERN)} AS arn_has_email,
        coalesce(user_agent IN {rules.CONSOLE_AGENTS}, false)
            OR {_matches("user_agent", *rules.CONSOLE_AGENT_PATTERNS)} AS is_console,
        {_matches("event_name", *("^" + prefix for prefix in rules.READONLY_PREFIXES))}
            AS is_readonly,
        {_matches("issuer_name", rules.REPLAY_ROLE)} AS is_replay,
        coalesce(event_name IN {rules.MANUAL_CHANGE_EVENTS}, false)
            AND NOT is_replay AND email IS NOT NULL AS is_manual_change,
        if(len(parameter_values) > 0, coalesce(parameter_values[1] ->> '$', 'null'), 'N/A')
            AS parameter_value,
        parameter_name || ': ' || parameter_value AS resource_info,
        {_matches("resource_info", *rules.DENYLISTED_RESOURCES)} AS is_denylisted
    FROM fields),
judged AS (
    SELECT *,
        CASE WHEN event IS NULL THEN 'bad_json'
             WHEN json_type(event, '$.sessionContext') <> 'OBJECT' THEN 'bad_session'
             WHEN arn IS NULL OR json_type(event, '$.userIdentity.principalId') <> 'VARCHAR'
                 THEN 'bad_identity'
             WHEN event_name IS NULL THEN 'bad_name'
             WHEN event_name IN {rules.IGNORED_EVENTS} THEN 'ignored_event'
             WHEN event_time IS NULL THEN 'bad_time'
             WHEN parameters_type <> 'OBJECT' THEN 'bad_parameters'
             WHEN is_denylisted THEN 'denylisted'
             WHEN NOT (principal_has_email OR arn_has_email) THEN 'not_human'
             ELSE 'alert' END AS outcome,
        if(starts_with(outcome, 'bad_'), 'error', outcome) AS status,
        if(starts_with(outcome, 'bad_'), outcome, NULL) AS error_reason,
        concat_ws(chr(10),
            '*Manual AWS Change Detected:*',
            '*User ID:* `' || user_id || '`',
            '*User Identity ARN:* `' || arn || '`',
            '*Event:* ' || event_name,
            '*Time:* :clock1: ' || strftime(event_time, '%A, %B %d, %Y %I:%M:%S %p UTC'),
            '*Resource Info:* ```' || resource_info || '```',
            '') AS message
    FROM derived)"""


WITH_CLASSIFIED = f"WITH {_classification_ctes('audit_records')}"

EVENT_FIELDS = f"""{WITH_CLASSIFIED}
SELECT receipt_id, envelope, event_name, event_time_text, user_agent, principal_id, arn, issuer_name
FROM judged
"""

CALLER_IDENTITIES = f"""{WITH_CLASSIFIED}
SELECT receipt_id, user_id, email, principal_has_email, arn_has_email
FROM judged WHERE event IS NOT NULL
"""

EVENT_FLAGS = f"""{WITH_CLASSIFIED}
SELECT receipt_id, is_console, is_readonly, is_replay, is_manual_change
FROM judged WHERE event IS NOT NULL
"""

FIRST_PARAMETER = f"""{WITH_CLASSIFIED}
SELECT receipt_id, parameter_name, parameter_value, resource_info, is_denylisted
FROM judged WHERE event IS NOT NULL AND parameters_type = 'OBJECT'
"""

RECORD_STATUS = f"{WITH_CLASSIFIED} SELECT receipt_id, status, error_reason FROM judged"

ALERTS = f"""{WITH_CLASSIFIED}
SELECT receipt_id, user_id, event_name, event_time, message FROM judged WHERE status = 'alert'
"""

QUARANTINE = f"""{WITH_CLASSIFIED}
SELECT receipt_id, message_id, received_at, error_reason, body FROM judged WHERE status = 'error'
"""

CONSOLE_CHANGE_ALERTS = f"""{WITH_CLASSIFIED}
SELECT receipt_id, user_id, event_name, event_time, is_manual_change, message
FROM judged WHERE status = 'alert' AND is_console AND NOT is_readonly AND NOT is_replay
"""

STATUS_COUNTS = f"""{WITH_CLASSIFIED}
SELECT outcome, status, count(*) AS record_count, count(DISTINCT message_id) AS message_count
FROM judged GROUP BY ALL
"""

MANUAL_CHANGES = f"""{WITH_CLASSIFIED}
SELECT email, event_name, count(*) AS record_count, count(DISTINCT message_id) AS change_count,
    count(DISTINCT message_id) FILTER (is_console) AS console_count,
    min(event_time) AS first_time, max(event_time) AS last_time
FROM judged WHERE is_manual_change AND status <> 'error' GROUP BY ALL
"""

RULE_COVERAGE = f"""{WITH_CLASSIFIED}
SELECT status, is_console, is_readonly, is_replay, is_manual_change, count(*) AS record_count,
    count(DISTINCT arn) AS caller_count
FROM judged WHERE event IS NOT NULL GROUP BY ALL
"""

BATCH_RECORDS = f"""
SELECT batch_id, record_no::INTEGER AS record_no, {_json_string("record", "messageId")} AS message_id,
    {_json_string("record", "body")} AS body
FROM (SELECT batch_id, generate_subscripts(records, 1) AS record_no, unnest(records) AS record
      FROM (SELECT batch_id, json_extract({_json_object("payload")}, '$.Records[*]') AS records
            FROM audit_batches))
"""

BATCH_RESPONSES = f"""
WITH records AS ({BATCH_RECORDS}), {_classification_ctes("records")}
SELECT batch_id, count(status) AS record_count,
    count(*) FILTER (status = 'alert') AS alert_count,
    count(*) FILTER (status = 'error') AS error_count,
    count(*) FILTER (status NOT IN ('alert', 'error')) AS skipped_count,
    coalesce(list(message ORDER BY record_no) FILTER (status = 'alert'), []) AS events_processed
FROM audit_batches LEFT JOIN judged USING (batch_id) GROUP BY batch_id
"""

_CANDIDATE_ATTEMPTS = f"""
SELECT receipt_id, coalesce(http_status BETWEEN 200 AND 299, false) AS delivered,
    attempt_no AS attempts, http_status, reply_text
FROM (SELECT receipt_id, unnest([1, 2, 3, 4]) AS attempt_no FROM ({ALERTS}))
LEFT JOIN chat_replies USING (receipt_id, attempt_no)
QUALIFY row_number() OVER (PARTITION BY receipt_id, attempt_no ORDER BY reply_id) = 1
"""

FIRST_POSTS = f"SELECT * FROM ({_CANDIDATE_ATTEMPTS}) WHERE attempts = 1"

RETRIED_POSTS = f"""
SELECT receipt_id, attempts, http_status,
    if(delivered, 'delivered', if(is_temporary, 'gave_up', 'refused')) AS outcome
FROM (SELECT *, coalesce(http_status = 429 OR http_status BETWEEN 500 AND 599, true) AS is_temporary
      FROM ({_CANDIDATE_ATTEMPTS}))
WHERE attempts = 4 OR NOT is_temporary
QUALIFY attempts = min(attempts) OVER (PARTITION BY receipt_id) AND NOT (delivered AND attempts = 1)
"""
