"""Post messages to a chat channel from the executors and report each delivery status."""

import http.client
import json
import os
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, closing, contextmanager
from dataclasses import dataclass
from functools import partial
from typing import Protocol
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession

from millrace.sources.files import get_qualified_uri
from millrace.workspace import ship_package

# HTTP status codes for successful requests and retryable failures.
SUCCESS_STATUS_CODES = range(200, 300)
RATE_LIMITED, SERVER_FAULTS = 429, range(500, 600)

_REPLY_SCHEMA = "delivered boolean, posts int, http_status int, reply_text string"
_REPLY_FIELDS = pa.struct(
    {
        "delivered": "bool",
        "posts": "int32",
        "http_status": "int32",
        "reply_text": "string",
    }
)


@dataclass(frozen=True)
class Reply:
    """Result of one post. If there was no response, ``status`` is None and ``text`` is the error."""

    delivered: bool
    status: int | None
    text: str | None = None
    wait_seconds: float = 0.0

    @classmethod
    def of_failure(cls, exc: Exception) -> "Reply":
        """Build a failed reply from an exception."""
        return cls(False, None, f"{type(exc).__name__}: {exc}")

    @property
    def is_temporary(self) -> bool:
        """Whether this is a retryable failure: no response, rate limiting or a server error."""
        return self.status in (None, RATE_LIMITED, *SERVER_FAULTS)


def is_temporary(status: Column) -> Column:
    """Evaluate the ``Reply.is_temporary`` condition on a column of HTTP status codes."""
    return status.isNull() | status.isin(RATE_LIMITED, *SERVER_FAULTS)


Post = Callable[[str], Reply]


class Channel(Protocol):
    """A message destination. Each sender connects with an ID that is stable across retries."""

    def connect(self, sender_id: str) -> AbstractContextManager[Post]:
        """Return a context manager that yields a function for posting one message."""


@dataclass(frozen=True)
class HttpChannel:
    """A channel that POSTs ``{"channel", "text"}`` to a chat service, one connection per sender.

    The bearer token is read from the executors' environment, so it never appears in a plan or log.
    Redirects are not followed, so the token is never sent to another host.
    """

    url: str
    name: str
    token_variable: str = "CHAT_TOKEN"
    timeout: float = 10.0

    @contextmanager
    def connect(self, sender_id: str) -> Iterator[Post]:
        url_parts = urlsplit(self.url)
        is_https = url_parts.scheme == "https"
        connection_cls = (
            http.client.HTTPSConnection if is_https else http.client.HTTPConnection
        )
        with closing(
            connection_cls(url_parts.netloc, timeout=self.timeout)
        ) as connection:
            yield partial(
                self._post,
                connection,
                url_parts._replace(scheme="", netloc="").geturl(),
            )

    def _post(
        self, connection: http.client.HTTPConnection, target: str, text: str
    ) -> Reply:
        headers = {"Content-Type": "application/json; charset=utf-8"}
        if token := "".join(os.environ.get(self.token_variable, "").split()):
            headers["Authorization"] = f"Bearer {token}"
        try:
            connection.request(
                "POST", target or "/", _build_request_body(self.name, text), headers
            )
            response = connection.getresponse()
            body = response.read().decode(errors="replace")
        except (OSError, http.client.HTTPException):
            # A closed connection reconnects automatically on the next request.
            connection.close()
            raise
        retry_after = response.getheader("Retry-After", "")
        delivered = response.status in SUCCESS_STATUS_CODES and not _is_error_response(
            body
        )
        return Reply(
            delivered,
            response.status,
            body,
            float(retry_after) if retry_after.isdecimal() else 0.0,
        )


@dataclass(frozen=True)
class FolderChannel:
    """A channel that writes request bodies as JSON Lines, for dry runs and air-gapped networks."""

    uri: str
    name: str

    @contextmanager
    def connect(self, sender_id: str) -> Iterator[Post]:
        fs, directory = pyarrow.fs.FileSystem.from_uri(
            self.uri.replace("s3a://", "s3://", 1)
        )
        fs.create_dir(directory)
        with fs.open_output_stream(
            f"{directory}/{sender_id}.jsonl", buffer_size=2**20
        ) as stream:

            def post(text: str) -> Reply:
                stream.write(_build_request_body(self.name, text) + b"\n")
                return Reply(True, http.HTTPStatus.ACCEPTED.value)

            yield post


def open_channel(spark: SparkSession, destination: str, name: str) -> Channel:
    """Return an ``HttpChannel`` for an HTTP(S) URL, or a ``FolderChannel`` for any other path."""
    if destination.startswith(("http://", "https://")):
        return HttpChannel(destination, name)
    return FolderChannel(get_qualified_uri(spark, destination), name)


@dataclass(frozen=True)
class RetryPolicy:
    """Retry policy with an attempt limit and exponential backoff starting at ``pause`` seconds.

    To avoid tying up an executor core, a task never sleeps for more than ``longest_pause``. If a
    longer delay is required, the post fails for this run.
    """

    attempts: int = 3
    pause: float = 1.0
    longest_pause: float = 30.0

    def run(self, post: Post, text: str) -> tuple[int, Reply]:
        """Post a message with retries and return the attempt count and last reply. Never raises."""
        attempt = 1
        while True:
            try:
                reply = post(text)
            except Exception as exc:
                reply = Reply.of_failure(exc)
            delay = max(reply.wait_seconds, self.pause * 2 ** (attempt - 1))
            if (
                not reply.is_temporary
                or attempt >= self.attempts
                or delay > self.longest_pause
            ):
                return attempt, reply
            time.sleep(delay)
            attempt += 1


def post_messages(
    df: DataFrame, channel: Channel, retry_policy: RetryPolicy = RetryPolicy()
) -> DataFrame:
    """Post each row's ``message``, with one sender per partition.

    Adds ``delivered``, ``posts`` (the attempt count), and the last ``http_status`` and
    ``reply_text``. Messages are sent every time the result is evaluated, so write it exactly once.
    """
    ship_package(df.sparkSession)
    run_id = uuid.uuid4().hex

    def post_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_no, batch in enumerate(batches):
            sender_id = f"{run_id}-{TaskContext.get().partitionId()}-{batch_no}"
            replies = _post_with_retries(
                channel, sender_id, retry_policy, batch["message"].to_pylist()
            )
            rows = [
                (reply.delivered, attempts, reply.status, reply.text)
                for attempts, reply in replies
            ]
            columns = [*batch.columns, *pa.array(rows, _REPLY_FIELDS).flatten()]
            yield pa.record_batch(
                columns, names=[*batch.column_names, *_REPLY_FIELDS.names]
            )

    return df.mapInArrow(post_partition, f"{df.schema.toDDL()}, {_REPLY_SCHEMA}")


def _post_with_retries(
    channel: Channel, sender_id: str, retry_policy: RetryPolicy, messages: list[str]
) -> list[tuple[int, Reply]]:
    """Post messages with retries, marking all as failed if the channel cannot open or flush."""
    try:
        with channel.connect(sender_id) as post:
            return [retry_policy.run(post, text) for text in messages]
    except Exception as exc:
        return [(1, Reply.of_failure(exc))] * len(messages)


def _build_request_body(channel_name: str, text: str) -> bytes:
    return json.dumps({"channel": channel_name, "text": text}).encode()


def _is_error_response(body: str) -> bool:
    """Check the body for ``"ok": false``, since some services return HTTP 200 even on failure."""
    try:
        return json.loads(body)["ok"] is False
    except (ValueError, LookupError, TypeError):
        return False
