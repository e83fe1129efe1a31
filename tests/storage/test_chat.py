"""Tests for the chat sink against a mocked service. The URL and token are dummy values."""

import json
from unittest import mock

import pytest

from millrace.sinks.chat import HttpChannel, Reply, RetryPolicy, open_channel
from tests.support import read_posted_texts

URL = "https://chat.invalid/post?team=1"


def answer(status: int, body: str = "", retry_after: str = "") -> mock.Mock:
    mock_config = {
        "read.return_value": body.encode(),
        "getheader.return_value": retry_after,
    }
    return mock.Mock(status=status, **mock_config)


@pytest.fixture
def connect():
    with mock.patch("http.client.HTTPSConnection") as mock_connection:
        yield mock_connection


@pytest.fixture
def responses(connect):
    return connect.return_value.getresponse


@pytest.fixture(autouse=True)
def sleep():
    with mock.patch("millrace.sinks.chat.time") as mock_time:
        yield mock_time.sleep


def post(text: str = "hello") -> tuple[int, Reply]:
    with HttpChannel(URL, "alerts").connect("sender") as send:
        return RetryPolicy().run(send, text)


def test_request_includes_channel_text_and_token(connect, responses, monkeypatch):
    monkeypatch.setenv("CHAT_TOKEN", "made-up\n")
    responses.return_value = answer(200, '{"ok": true}')
    assert post("é\n") == (1, Reply(True, 200, '{"ok": true}'))
    method, target, body, headers = connect.return_value.request.call_args.args
    assert (method, target, headers["Authorization"]) == (
        "POST",
        "/post?team=1",
        "Bearer made-up",
    )
    assert json.loads(body) == {"channel": "alerts", "text": "é\n"}


def test_backoff_respects_retry_after_header(connect, responses, sleep):
    responses.side_effect = [
        answer(429, retry_after="30"),
        OSError("no route"),
        answer(204),
    ]
    assert post() == (3, Reply(True, 204, ""))
    assert sleep.call_args_list == [mock.call(30), mock.call(2.0)]
    connect.assert_called_once()


def test_long_retry_after_defers_retry_to_later_run(responses, sleep):
    responses.return_value = answer(429, retry_after="86400")
    attempts, reply = post()
    assert (attempts, reply.delivered, reply.is_temporary) == (1, False, True)
    sleep.assert_not_called()


def test_exhausted_retries_return_failure_without_raising(responses):
    responses.side_effect = ConnectionResetError("gone")
    assert post() == (3, Reply(False, None, "ConnectionResetError: gone"))


def test_permanent_failure_is_not_retried(responses):
    responses.side_effect = [
        answer(403, "no"),
        answer(307),
        answer(200, '{"ok": false}'),
    ]
    assert post() == (1, Reply(False, 403, "no"))
    assert post() == (1, Reply(False, 307, ""))
    assert post() == (1, Reply(False, 200, '{"ok": false}'))


def test_open_channel_selects_http_or_outbox_by_destination(spark, tmp_path):
    assert open_channel(spark, URL, "alerts") == HttpChannel(URL, "alerts")
    with open_channel(spark, f"{tmp_path}/out box", "alerts").connect("sender") as send:
        send("two\nlines")
    assert read_posted_texts(tmp_path / "out box") == ["two\nlines"]
