"""Small input tables covering edge cases. All names, addresses and malformed text are synthetic."""

import json
import math
import random
from datetime import datetime, timedelta
from decimal import Decimal

from millrace.plans.fraud.transactions import EXPORT_FEATURES, FEATURES

NAN, INF = math.nan, math.inf
NOON = datetime(2024, 3, 5, 12)
MISSING = object()

USER_IDENTITY = {
    "principalId": "ROLE1:ada@example.org",
    "arn": "arn:role/admin/ada@example.org",
}
SERVICE_IDENTITY = {"principalId": "ROLE2:build-7", "arn": "arn:role/builder"}


def make_event(**overrides) -> str:
    """Return audit event JSON that alerts by default. Override a field with ``MISSING`` to omit it."""
    fields = {
        "eventName": "StopInstances",
        "eventTime": "2024-01-05T15:04:09Z",
        "userAgent": "Mozilla/5.0",
        "userIdentity": USER_IDENTITY,
        "requestParameters": {"zone": "west", "force": True},
        **overrides,
    }
    return json.dumps(
        {name: value for name, value in fields.items() if value is not MISSING}
    )


def wrap_in_notification(message: str) -> str:
    return json.dumps({"Type": "Notification", "Message": message})


def make_session_context(user_name) -> dict:
    return {"sessionIssuer": {"userName": user_name}}


# Pairs of (audit record body, expected outcome).
AUDIT_CASES = [
    (make_event(), "alert"),
    (wrap_in_notification(make_event()), "alert"),
    (f" \n{json.dumps(json.loads(make_event()), indent=2)}\t", "alert"),
    (make_event(requestParameters=MISSING, userAgent=MISSING), "alert"),
    (make_event(requestParameters={"a": "b", "c": "log-fwdr"}), "alert"),
    (make_event(eventName="decrypt", eventTime="2024-03-10T02:30:00Z"), "alert"),
    (
        make_event(
            eventName="GetObject", sessionContext=make_session_context("ops/replay/1")
        ),
        "alert",
    ),
    (make_event(userIdentity={"arn": USER_IDENTITY["arn"]}), "alert"),
    (None, "bad_json"),
    ("", "bad_json"),
    ("null", "bad_json"),
    (f"[{make_event()}]", "bad_json"),
    (make_event()[:-1], "bad_json"),
    (make_event() + " tail", "bad_json"),
    (make_event() + make_event(), "bad_json"),
    (make_event().replace('"', "'"), "bad_json"),
    (make_event(Message=None), "bad_json"),
    (make_event(Message=json.loads(make_event())), "bad_json"),
    (wrap_in_notification("plain words"), "bad_json"),
    (make_event(sessionContext=None, userIdentity=MISSING), "bad_session"),
    (make_event(sessionContext=[]), "bad_session"),
    (wrap_in_notification(wrap_in_notification(make_event())), "bad_identity"),
    (make_event(userIdentity=None), "bad_identity"),
    (make_event(userIdentity=json.dumps(USER_IDENTITY)), "bad_identity"),
    (make_event(userIdentity={**USER_IDENTITY, "arn": 7}), "bad_identity"),
    (make_event(userIdentity={**USER_IDENTITY, "principalId": None}), "bad_identity"),
    (make_event(eventName=MISSING, EventName="StopInstances"), "bad_name"),
    (make_event(eventName=1), "bad_name"),
    (make_event(eventName="Decrypt", eventTime="never"), "ignored_event"),
    (make_event(eventTime="2024-02-30T10:00:00Z"), "bad_time"),
    (make_event(eventTime="2024-01-05T15:04:09Z\n"), "bad_time"),
    (make_event(eventTime="2024-1-5T15:04:09Z", requestParameters=None), "bad_time"),
    (make_event(requestParameters=None), "bad_parameters"),
    (make_event(requestParameters='{"a": 1}'), "bad_parameters"),
    (
        make_event(
            requestParameters={"name": ["log-forwarder"]}, userIdentity=SERVICE_IDENTITY
        ),
        "denylisted",
    ),
    (
        make_event(requestParameters={"a-rpy": 1}).replace("a-rpy", "a\\u002drpy"),
        "denylisted",
    ),
    (make_event(userIdentity=SERVICE_IDENTITY), "not_human"),
    (
        make_event(userIdentity={"principalId": "R:ada@host", "arn": "ada@example.o"}),
        "not_human",
    ),
]


def audit_records(bodies) -> list[dict]:
    return [
        {"receipt_id": i, "message_id": i // 2, "received_at": NOON, "body": body}
        for i, body in enumerate(bodies)
    ]


def audit_batches() -> list[dict]:
    records = [{"messageId": "m", "body": body} for body, _ in AUDIT_CASES]
    payloads = [
        json.dumps({"Records": records}),
        json.dumps({"Records": [None, 7, {"messageId": 7}, records[0], records[0]]}),
        json.dumps({"records": records[:1]}),
        json.dumps({"Records": records[0]}),
        '{"Records": []}',
        '{"Records": [{"body": "cut',
        None,
    ]
    return [
        {"batch_id": i, "received_at": NOON, "payload": payload}
        for i, payload in enumerate(payloads)
    ]


def customers() -> list[dict]:
    rows = [
        (1, 'A "B" \\ \t\n'),
        (1, "Ærø 山 🙂"),
        (2, None),
        (3, ""),
        (4, "Idle"),
        (None, "No id"),
    ]
    return [
        {"customer_id": customer_id, "fullname": name} for customer_id, name in rows
    ]


def orders() -> list[dict]:
    rows = [
        (10, 1, datetime(2024, 3, 10, 2, 30, 0, 999999), "0.00", 0),
        (11, 2, None, None, 0),
        (12, 3, NOON, "-5.10", 1),
        (12, 3, NOON, "-5.10", 1),
        (12, 3, NOON, "999999999999.99", 2),
        (13, None, NOON, "1.00", 2),
        (14, 99, NOON, "1.00", 3),
        (15, 2, NOON - timedelta(days=90), "7.25", 3),
    ]
    return [
        {
            "sales_order_id": order_id,
            "customer_id": customer_id,
            "order_date": date,
            "total_due": total and Decimal(total),
            "loaded_at": NOON + timedelta(days=load_offset_days),
        }
        for order_id, customer_id, date, total, load_offset_days in rows
    ]


def make_transaction(txn_id: int, fraud_class: str | None = "0", **features) -> dict:
    return (
        dict.fromkeys(FEATURES, 1.0)
        | features
        | {"txn_id": txn_id, "fraud_class": fraud_class}
    )


def transactions(count: int = 600) -> list[dict]:
    """Generate transactions in which a high v1 indicates fraud.

    v3 is perfectly anticorrelated with v2, v4 is constant and v5 is all NaN.
    """
    rng = random.Random(1)
    rows = []
    for txn_id in range(-5, count - 5):
        features = {name: rng.gauss(0, 1) for name in FEATURES}
        features |= {
            "amount": rng.uniform(-5, 95),
            "v3": -2e-9 * features["v2"],
            "v4": 3.0,
        }
        rows.append(
            make_transaction(
                txn_id, str(int(features["v1"] > 1)), **features | {"v5": NAN}
            )
        )
    for row, label in zip(rows, [None, "", "pending", "0.5", "-1", "99999999999"]):
        row["fraud_class"] = label
    for row, edge_value in zip(rows[10:], [None, NAN, INF, -INF, 0.0, -0.0]):
        row |= {
            "amount": edge_value,
            "v6": edge_value,
            "fraud_class": f" +{row['fraud_class']} ",
        }
    return [*rows, rows[20], rows[20]]


def requests() -> list[dict]:
    legit = [20.0] + [0.0] * 28
    fraudulent = [20.0, 3.0] + [0.0] * 27
    vectors = [
        legit,
        legit,
        fraudulent,
        [1e9, None, NAN, INF] + legit[4:],
        None,
        [],
        legit[1:],
        legit * 2,
    ]
    return [
        {"request_id": i, "requested_at": NOON, "features": features}
        for i, features in enumerate(vectors)
    ]


def csv_lines(*files: list[str | None]) -> list[dict]:
    file_lines = [
        (file_id, text) for file_id, lines in enumerate(files) for text in lines
    ]
    return [
        {"line_id": line_id, "file_id": file_id, "line_text": text}
        for line_id, (file_id, text) in enumerate(file_lines)
    ]


def card_lines() -> list[dict]:
    names = ",".join(EXPORT_FEATURES[1:])
    ones = ",".join(["1"] * 28)
    header = f'Memo, Class ,{names},"Amount"'
    amounts = ["1.5", "", " -2e3 ", '"3"', '"1,5"', "NaN", "1e999", "1d", '4"', "1,2"]
    return csv_lines(
        [
            None,
            "  ",
            header,
            *(f'"a,""b""",1,{ones},{amount}' for amount in amounts),
            header,
            "",
        ],
        [header, f",,{ones},1", f",0.5,{ones},1", f",3000000000,{ones},1"],
        [f"Amount,{names}", f"1,{ones}"],
        [f"Amount,Class,Class,{names}", f"1,1,1,{ones}"],
        ['"Amount,Class', "1,1"],
        [
            "At,Mixed,Huge,Empty",
            "2024-02-29 23:59:59,1,9223372036854775808,",
            ",2024-01-01,1,",
        ],
        ["Only,A,Header"],
    )


def readings(rows) -> list[dict]:
    fields = ("reading_time", "traffic_volume", "speed", "road_type")
    return [{"reading_id": i, **dict(zip(fields, row))} for i, row in enumerate(rows)]


def reading_fields(count: int = 900) -> list[tuple]:
    """Generate raw readings whose volume depends on road type and rush hour, plus edge cases."""
    rng = random.Random(2)
    base_volumes = {
        "highway": 900,
        "Highway": 800,
        "ramp": 200,
        "ｚ": 400,
        "🙂": 500,
        None: 300,
    }
    rows = []
    for _ in range(count):
        time = NOON + timedelta(minutes=rng.randrange(200_000))
        road_type = rng.choice(list(base_volumes))
        volume = base_volumes[road_type] * (
            2 if 7 <= time.hour <= 10 else 1
        ) + rng.randrange(60)
        rows.append((str(time), str(volume), f"{rng.uniform(10, 70):.1f}", road_type))
    return [
        *rows,
        ("2024-03-10 02:30:00", "300", "31.5", "ramp"),
        ("2024-03-09T21:30:00-05:00", " +0300", "3.15e+01", "ramp"),
        ("2024-02-30 10:00:00", "n/a", "NaN", ""),
        (None, "12.5", "31,5", None),
        ("2024-03-16 10:59:59", "310", "-1", "ramp"),
        ("2024-03-17 11:00:00", "320", "-0", "ramp "),
        ("2024-03-17T11:00:00Z", "320", "0", "ramp "),
        ("2024-03-18 16:00:00", "-1", "1e39", "ramp"),
        ("2024-03-18 20:00:00", "2147483647", "", "ramp"),
    ]


def counter_lines() -> list[dict]:
    time = "2024-06-03 08:00:00"
    return csv_lines(
        [
            f"{time},400,30,ramp",
            f'"{time}",400,30,"ramp"',
            f'{time},400,,"new, ""wide"" road"',
        ],
        [f"{time},,30", f"{time},9999999,30", "time,volume,speed", ",,,", None, " "],
        [
            f"{time},400",
            f"{time},400,30,ramp,more",
            f'{time},400,30,"ramp',
            f'{time},4"0,30',
        ],
    )


def trial_logs() -> list[dict]:
    lines = [
        ("a", 1, 1, 0, "[1] train-rmse:9 validation-rmse:5.5 validation-rmse:1"),
        ("a", 1, 1, 2, "validation-rmse:8"),
        ("a", 1, 1, 2, "validation-rmse:nan validation-rmse:7."),
        ("a", 1, 1, 1, "validation-rmse:.5"),
        ("a", 1, 1, 3, "validation-rmse:131.207.07"),
        ("a", 1, 2, 0, "validation-rmse:7"),
        ("a", 1, 3, 9, None),
        ("a", 2, 1, 4, "validation-rmse:1"),
        ("A", 1, 1, 0, "Validation-RMSE:3 validation-rmse:."),
    ]
    rows = [
        {
            "log_id": i,
            "model_name": name,
            "run_id": run_id,
            "trial_no": trial_no,
            "logged_at": NOON + timedelta(minutes=minute),
            "log_text": text,
        }
        for i, (name, run_id, trial_no, minute, text) in enumerate(lines)
    ]
    return [*rows, rows[0]]


def split(
    feature: str, threshold: float | None, missing_left: bool | None = True
) -> dict:
    return {"feature": feature, "threshold": threshold, "missing_left": missing_left}


def make_leaf(value: float | None) -> dict:
    return {"leaf_value": value}


def model_trees() -> list[dict]:
    trees = [
        (1, "fraud", [make_leaf(-1.0)]),
        (1, "fraud", [split("v1", 1.0), make_leaf(-2.0), make_leaf(4.0)]),
        (
            2,
            "fraud",
            [
                split("amount", 0.0, None),
                make_leaf(None),
                split("other", 1.0),
                None,
                None,
            ],
        ),
        (2, "fraud", [split("v6", NAN), make_leaf(0.25), make_leaf(9.0)]),
        (2, "fraud", []),
        (3, "traffic", [make_leaf(600.0)]),
        (
            4,
            "traffic",
            [split("hour", 11.0, False), make_leaf(700.0), make_leaf(550.0)],
        ),
        (5, "traffic", [split("hour", 11.0, False), make_leaf(700.0), None]),
    ]
    return [
        {"tree_id": i, "model_id": model_id, "task": task, "tree_no": i, "nodes": nodes}
        for i, (model_id, task, nodes) in enumerate(trees)
    ]


def chat_replies() -> list[dict]:
    """Assign HTTP status sequences to records round-robin.

    Each attempt also gets a second reply row, which must be ignored.
    """
    status_sequences = [
        [200],
        [429, 503, 204],
        [403, 200],
        [None, 500, 502, 503, 200],
        [500, 307, 200],
        [],
    ]
    attempts = [
        {"receipt_id": receipt_id, "attempt_no": attempt_no, "http_status": status}
        for receipt_id in range(len(AUDIT_CASES))
        for attempt_no, status in enumerate(
            status_sequences[receipt_id % len(status_sequences)], start=1
        )
    ]
    rows = [
        *attempts,
        *({**attempt, "http_status": 404} for attempt in attempts),
        {"http_status": 200},
    ]
    return [
        {**row, "reply_id": i, "reply_text": f"reply {i}"} for i, row in enumerate(rows)
    ]


def all_tables() -> dict[str, list[dict]]:
    return {
        "audit_batches": audit_batches(),
        "audit_records": audit_records(body for body, _ in AUDIT_CASES),
        "card_csv_lines": card_lines(),
        "card_transactions": transactions(),
        "catalog_customers": customers(),
        "catalog_orders": orders(),
        "chat_replies": chat_replies(),
        "model_trees": model_trees(),
        "score_requests": requests(),
        "traffic_csv_lines": counter_lines(),
        "traffic_readings": readings(reading_fields()),
        "trial_logs": trial_logs(),
    }
