"""Test the audit pipeline. All caller identities, addresses and malformed records are synthetic."""

import json
from contextlib import nullcontext
from datetime import datetime

import pytest
from pyspark.sql.functions import isnotnull, lit

from millrace.operators.json_parsing import with_json_object
from millrace.plans.audit import alerts, batches, events, rules
from millrace.plans.audit.delivery import DeliveryLog, LiveService, ScriptedService
from millrace.sinks.chat import Reply, open_channel
from millrace.sources.tables import read_table
from tests import samples
from tests.samples import (
    AUDIT_CASES,
    USER_IDENTITY,
    audit_records,
    make_event,
    make_session_context,
)
from tests.support import assert_rows, collect_by_key, read_posted_texts, table


def make_records_df(spark, bodies):
    return table(spark, "audit_records", audit_records(bodies))


def classify_bodies(spark, bodies, *columns) -> list[tuple]:
    rows = (
        events.classify_records(make_records_df(spark, bodies))
        .select("receipt_id", *columns)
        .collect()
    )
    return [row[1:] for row in sorted(rows)]


def test_first_failed_check_determines_outcome(spark):
    bodies = [body for body, _ in AUDIT_CASES]
    assert classify_bodies(spark, bodies, "body", "outcome") == AUDIT_CASES


def test_extracts_user_id_and_email_from_principal_id(spark):
    expected = {
        "R:ada@example.org": ("ada", "ada@example.org"),
        "R: Ada <a@example.org>:rest": (" Ada <a", " Ada <a@example.org>"),
        "R:job:ada@example.org": ("job", None),
        "R:@example.org": ("", None),
        "R:": ("", None),
        "ada@example.org": ("N/A", None),
    }
    bodies = [
        make_event(userIdentity={**USER_IDENTITY, "principalId": principal_id})
        for principal_id in expected
    ]
    assert classify_bodies(spark, bodies, "user_id", "email") == list(expected.values())


def test_detects_console_user_agents(spark):
    expected = {
        "Coral/Netty4": True,
        "Coral/Netty4 ": False,
        "via signin-amazonaws.com": True,
        "console\ramazonaws.com": True,
        "console\namazonaws.com": False,
        "x\nMozilla/5.0": False,
        None: False,
    }
    actual = classify_bodies(
        spark, [make_event(userAgent=agent) for agent in expected], "is_console"
    )
    assert actual == list(zip(expected.values()))


def test_user_identity_issuer_takes_precedence_over_top_level_issuer(spark):
    bodies = [
        make_event(
            userIdentity={
                **USER_IDENTITY,
                "sessionContext": make_session_context(identity_issuer),
            },
            sessionContext=make_session_context("ops/replay/1"),
        )
        for identity_issuer in ("admin", 7)
    ]
    assert classify_bodies(spark, bodies, "is_replay", "is_manual_change") == [
        (False, True),
        (True, False),
    ]


def test_long_fields_are_searched_without_truncation(spark):
    bodies = [
        make_event(requestParameters={"policy": "x" * 300_000 + "-replay"}),
        make_event(userIdentity={"arn": "x" * 300_000 + " a@example.org"}),
    ]
    assert classify_bodies(spark, bodies, "outcome") == [("denylisted",), ("alert",)]


def test_skips_only_ignored_events_and_denylisted_resources(spark):
    ignored_events = (
        """DownloadDBLogFilePortion TestScheduleExpression TestEventPattern LookupEvents
        listDnssec Decrypt REST.GET.OBJECT_LOCK_CONFIGURATION ConsoleLogin AddCommunicationToCase
        ResolveCase CreateCase DescribeCases CreateSecret PutSecretValue PutCredentials
        DeleteSession CreateSession""".split()
    )
    assert list(rules.IGNORED_EVENTS) == ignored_events
    expected = {make_event(eventName=name): "ignored_event" for name in ignored_events}
    for name in ("a-forwarder", "a-fwdr", "a-rpy", "a-replay", "forwarder", "a-Replay"):
        is_denylisted = name.startswith("a-") and name.islower()
        expected[make_event(requestParameters={"name": name})] = (
            "denylisted" if is_denylisted else "alert"
        )
    assert classify_bodies(spark, expected, "outcome") == list(zip(expected.values()))


def test_event_name_determines_manual_change_and_readonly_flags(spark):
    manual_events = (
        "TerminateInstances StopInstances RebootInstances UpdateFunctionCode".split()
    )
    readonly_events = "GetObject DescribeTable ListUsers HeadBucket".split()
    names = [*manual_events, *readonly_events, "StartInstances", "BatchGetItem"]
    bodies = [make_event(eventName=name) for name in names]
    actual = classify_bodies(spark, bodies, "is_manual_change", "is_readonly")
    assert actual == [
        (name in manual_events, name in readonly_events) for name in names
    ]


def make_event_with_raw_field(name: str, raw_json: str) -> str:
    return make_event(**{name: "placeholder"}).replace('"placeholder"', raw_json)


def test_valid_events_exceeding_jvm_parser_limits_trigger_alerts(spark):
    long_key = "n" * 60_000
    nested_array = "[" * 30_000 + "]" * 30_000
    digits = "7" * 1500
    expected = {
        make_event_with_raw_field(
            "requestParameters", f'{{"{long_key}": 1}}'
        ): f"{long_key}: 1",
        make_event_with_raw_field(
            "requestParameters", f'{{"k": {nested_array}}}'
        ): f"k: {nested_array}",
        make_event_with_raw_field(
            "requestParameters", f'{{"k": {digits}}}'
        ): f"k: {digits}",
        make_event_with_raw_field("requestParameters", '{"k": 1e999}'): "k: 1e999",
        make_event_with_raw_field(
            "requestParameters", '{"k": {"é": [-1E999, null]}}'
        ): 'k: {"é":[-1E999,null]}',
        make_event_with_raw_field("unused", nested_array): "zone: west",
        make_event_with_raw_field("unused", digits): "zone: west",
    }
    expected |= {json.dumps({"Message": body}): info for body, info in expected.items()}
    actual = classify_bodies(spark, expected, "outcome", "resource_info")
    assert actual == [("alert", info) for info in expected.values()]

    malformed_bodies = [
        make_event_with_raw_field("unused", text)
        for text in (nested_array[1:], f"0{digits}", f"[{digits}, NaN]")
    ]
    assert classify_bodies(spark, malformed_bodies, "outcome") == [("bad_json",)] * 3
    payload = f'{{"unused": {nested_array}, "Records": [{{"messageId": "m", "body": "b"}}, 7]}}'
    exploded_df = batches.explode_batches(
        table(spark, "audit_batches", [{"batch_id": 1, "payload": payload}])
    )
    assert_rows(exploded_df, [(1, 1, "m", "b"), (1, 2, None, None)])


def test_fallback_parser_matches_primary_parser(spark, any_data_dir, monkeypatch):
    source_df = read_table(spark, any_data_dir, "audit_records")
    primary_rows = events.classify_records(source_df).collect()

    def force_parse_failure(df, name, text, members):
        return with_json_object(df, name, lit(""), members)

    monkeypatch.setattr(events, "with_json_object", force_parse_failure)
    monkeypatch.setattr(events, "may_exceed_limits", isnotnull)
    assert_rows(
        events.classify_records(source_df).where("has_event"),
        [row for row in primary_rows if row.has_event],
    )


def test_write_alerts_appends_to_alert_and_quarantine_tables(spark, tmp_path):
    for _ in range(2):
        source_df = make_records_df(
            spark, [make_event(), "", make_event(eventName="Decrypt")]
        )
        alerts.write_alerts(source_df, f"{tmp_path}/alerts", f"{tmp_path}/quarantine")
    message = (
        "*Manual AWS Change Detected:*\n"
        "*User ID:* `ada`\n"
        "*User Identity ARN:* `arn:role/admin/ada@example.org`\n"
        "*Event:* StopInstances\n"
        "*Time:* :clock1: Friday, January 05, 2024 03:04:09 PM UTC\n"
        "*Resource Info:* ```zone: west```\n"
    )
    alert = (0, "ada", "StopInstances", datetime(2024, 1, 5, 15, 4, 9), message)
    assert spark.read.parquet(f"{tmp_path}/alerts").collect() == [alert] * 2
    failure = (1, 0, samples.NOON, "bad_json", "")
    assert spark.read.parquet(f"{tmp_path}/quarantine").collect() == [failure] * 2


def test_failed_batch_records_are_quarantined(spark, tmp_path):
    batches_df = table(spark, "audit_batches", samples.audit_batches()[1:])
    responses = collect_by_key(batches.process_batches(batches_df, str(tmp_path)))
    assert responses.pop(1)[1:5] == (5, 2, 3, 0)
    assert all(row[1:] == (0, 0, 0, 0, []) for row in responses.values())
    assert collect_by_key(
        spark.read.parquet(str(tmp_path)).select("record_no")
    ).keys() == {1, 2, 3}


@pytest.fixture
def picky_channel():
    """Return a channel that rejects reboot alerts, defined locally so it is pickled by value."""

    class RejectingChannel:
        def connect(self, sender):
            return nullcontext(self.post)

        def post(self, text):
            return (
                Reply(False, 403, "refused") if "Reboot" in text else Reply(True, 200)
            )

    return RejectingChannel()


@pytest.fixture
def ledger(spark, tmp_path) -> DeliveryLog:
    return DeliveryLog(spark, f"{tmp_path}/ledger")


@pytest.fixture
def outbox(spark, tmp_path) -> LiveService:
    return LiveService(open_channel(spark, f"{tmp_path}/outbox", "alerts"), senders=2)


def test_rejected_post_is_logged_without_blocking_other_alerts(
    spark, tmp_path, picky_channel, ledger, outbox
):
    alerts_df = alerts.get_alert_records(
        make_records_df(
            spark, [make_event(), make_event(eventName="Reboot"), make_event(), None]
        )
    )
    ledger.deliver(alerts_df, LiveService(picky_channel, senders=1))
    ledger.deliver(alerts_df, outbox)
    assert not ledger.retry(outbox) and not read_posted_texts(tmp_path / "outbox")
    assert_rows(
        ledger.outcomes()["receipt_id", "delivered"], [(0, True), (1, False), (2, True)]
    )
    [rejected] = ledger.report().collect()
    assert (rejected.outcome, rejected.reply_text) == (
        "refused",
        "refused",
    ) and "Reboot" in rejected.message


def test_unreachable_channel_leaves_alerts_pending_for_retry(
    spark, tmp_path, ledger, outbox
):
    (tmp_path / "file").touch()
    unreachable_service = LiveService(
        open_channel(spark, f"{tmp_path}/file/outbox", "alerts")
    )
    ledger.deliver(
        alerts.get_alert_records(make_records_df(spark, [make_event(), make_event()])),
        unreachable_service,
    )
    assert_rows(
        ledger.report()["attempts", "http_status", "outcome"],
        [(1, None, "waiting")] * 2,
    )
    assert ledger.retry(outbox) and not ledger.retry(outbox)
    assert_rows(ledger.report()["attempts", "outcome"], [(2, "delivered")] * 2)
    assert len(read_posted_texts(tmp_path / "outbox")) == 2


def test_retries_stop_on_delivery_rejection_or_max_attempts(spark, ledger):
    service = ScriptedService(table(spark, "chat_replies", samples.chat_replies()))
    ledger.deliver(
        alerts.get_alert_records(make_records_df(spark, [make_event()] * 6)), service
    )
    assert [ledger.retry(service) for _ in range(4)] == [True, True, True, False]
    expected = [
        (1, 3, 204, "delivered"),
        (2, 1, 403, "refused"),
        (3, 4, 503, "gave_up"),
        (4, 2, 307, "refused"),
        (5, 4, None, "gave_up"),
    ]
    assert_rows(
        ledger.report()["receipt_id", "attempts", "http_status", "outcome"], expected
    )
