"""Tests for raw message validation. All payloads are synthetic, and most are deliberately malformed."""

import json
import random
import re
from datetime import UTC, datetime
from decimal import Decimal

import pytest

from tellerlake.schemas import EVENT_FIELDS, MESSAGES
from tellerlake.sources.queue import from_kafka_records
from tests.building import assert_rows, at, make_df, make_payload

VALID_PAYLOAD = make_payload()
DEEPLY_NESTED_JSON = '[{"k": ' * 600 + "1" + "}]" * 600

REJECTED = {
    "BAD_ENCODING": [
        b"\xff",
        VALID_PAYLOAD.replace(b"UPI", b"\xc3("),
        VALID_PAYLOAD.replace(b"UPI", b"\xed\xa0\x80"),
    ],
    "BAD_JSON": [
        *(
            b"",
            b" ",
            b"null",
            b"12",
            b'"text"',
            b"[" + VALID_PAYLOAD + b"]",
            b"\xef\xbb\xbf" + VALID_PAYLOAD,
        ),
        *(
            VALID_PAYLOAD + suffix
            for suffix in (
                b"x",
                b"}",
                b"]",
                b",",
                b"," + VALID_PAYLOAD,
                VALID_PAYLOAD,
                b',"x"]',
                b"\x00",
                b"//",
            )
        ),
        *(
            make_payload(amount=number)
            for number in ("NaN", "Infinity", "01", "+1", ".5", "1.", "0x1")
        ),
        *(
            VALID_PAYLOAD[:-1] + suffix
            for suffix in (b"", b",}", b',"amount":1}', b',"\\u0061mount":1}')
        ),
        VALID_PAYLOAD.replace(b'"', b"'"),
        make_payload(merchant='"line\nbreak"'),
        make_payload(merchant='"\\x"'),
        make_payload(extra="[" * 100_000),
        *(
            make_payload(extra=DEEPLY_NESTED_JSON.replace("1", inner))
            for inner in ("", "NaN", '1, "k": 2', "01", "[1}", '"\\x"', '"')
        ),
        *(
            make_payload(extra=DEEPLY_NESTED_JSON) + suffix
            for suffix in (b"x", b"}", b"]", b"{}")
        ),
        make_payload(extra="0" + "1" * 1100),
    ],
    "MISSING_FIELD": [
        b"{}",
        make_payload(merchant=None, event_ts="1"),
        make_payload(amount=None, Amount="1"),
        make_payload(amount=None, extra='{"amount": 1}'),
    ],
    "BAD_TIMESTAMP": [
        *(
            make_payload(event_ts=value, amount='"x"')
            for value in ("null", "1751364000", "{}", '""', '"2025"')
        ),
        *(
            make_payload(event_ts=f'"{day}T10:00:00"')
            for day in ("2025-02-29", "2025-13-01", "0000-01-01")
        ),
        *(
            make_payload(event_ts=f'"2025-07-01{time}"')
            for time in (
                "",
                " 10:00:00",
                "T10:00",
                "T24:00:00",
                "T23:59:60",
                "T10:00:00.1234567",
            )
        ),
        *(
            make_payload(event_ts=f'"2025-07-01T10:00:00{tz}"')
            for tz in ("z", "+0530", "+05:60", "+24:00", "Z\\n")
        ),
        *(
            make_payload(event_ts=f'"{ts}"')
            for ts in ("9999-12-31T23:59:59-05:00", "0001-01-01T00:00:00+05:00")
        ),
        make_payload(event_ts='"294247-01-10T04:00:54-23:00"'),
    ],
    "BAD_TYPE": [
        *(
            make_payload(amount=value)
            for value in ('"12.5"', "true", "[1]", "1e-10", "0.0000000001", "1e29")
        ),
        *(
            make_payload(amount=value)
            for value in ("1" + "0" * 29, "1." + "0" * 40 + "1", "1e999", "1e-999")
        ),
        *(
            make_payload(amount=value)
            for value in ("1e99999999", "1e-99999999", '"1e-99999999"', "1e9999999999")
        ),
        *(
            make_payload(account_id=value)
            for value in ('"1"', "1.5", "1.0", "1e2", "false", str(2**63))
        ),
        *(
            make_payload(channel=value)
            for value in (
                "7",
                "true",
                "{}",
                '["UPI"]',
                "[" * 900 + "]" * 900,
                DEEPLY_NESTED_JSON,
            )
        ),
        *(make_payload(**{name: "1" * 1100}) for name in ("amount", "account_id")),
        *(
            make_payload(event_id=f'"a{surrogate}"')
            for surrogate in ("\\ud800", "\\uDC00", "\\ud83d\\ud83d\\ude00")
        ),
        make_payload(event_id='"a\\ud800"', extra=DEEPLY_NESTED_JSON),
    ],
}

ACCEPTED_PAYLOADS = [
    (b" \t\r\n" + VALID_PAYLOAD + b"\n", "amount", Decimal("12.5")),
    (
        make_payload(amount="9" * 29 + ".999999999"),
        "amount",
        Decimal("9" * 29 + ".999999999"),
    ),
    (
        make_payload(amount="1.2345678901234567891e10"),
        "amount",
        Decimal("12345678901.234567891"),
    ),
    (make_payload(amount="-1E-9"), "amount", Decimal("-0.000000001")),
    (make_payload(amount="1.5" + "0" * 12), "amount", Decimal("1.5")),
    (make_payload(amount="1." + "0" * 50), "amount", Decimal(1)),
    (make_payload(amount="0e5"), "amount", Decimal(0)),
    (make_payload(amount="-0.0e99999"), "amount", Decimal(0)),
    (make_payload(amount="1.5" + "0" * 1100), "amount", Decimal("1.5")),
    (make_payload(amount="0." + "0" * 20_000 + "25e20002"), "amount", Decimal(25)),
    (make_payload(extra=DEEPLY_NESTED_JSON, merchant='"[é{\\""'), "merchant", '[é{"'),
    (make_payload(extra="[" * 100_000 + "]" * 100_000), "amount", Decimal("12.5")),
    (make_payload(extra="7" * 1100), "account_id", 10),
    (make_payload(**{"k" * 60_000: "1"}), "account_id", 10),
    (
        make_payload(event_id='"a?\\\\ud800"', extra='"\\ud800"'),
        "event_id",
        "a?\\ud800",
    ),
    (make_payload(amount="null"), "amount", None),
    (make_payload(account_id=str(-(2**63))), "account_id", -(2**63)),
    (make_payload(event_id="null"), "event_id", None),
    (
        make_payload(merchant='" caf\\u00e9 \\"\\ud83d\\ude00\\" "'),
        "merchant",
        ' café "😀" ',
    ),
    (
        make_payload(merchant='""', extra='{"merchant": [1, {"a": null}]}'),
        "merchant",
        "",
    ),
    (
        make_payload(event_ts='"2024-02-29T10:00:00"'),
        "event_ts",
        at("2024-02-29 10:00"),
    ),
    (
        make_payload(event_ts='"2025-07-01T00:00:00.5+05:30"'),
        "event_ts",
        at("2025-06-30 18:30:00.5"),
    ),
    (
        make_payload(event_ts='"2025-07-01T00:00:00-23:59"'),
        "event_ts",
        at("2025-07-01 23:59"),
    ),
]


def test_kafka_records_get_unique_ids_and_non_null_payloads(spark):
    columns = {
        "partition": "int",
        "offset": "bigint",
        "timestamp": "timestamp",
        "value": "binary",
    }
    kafka_df = make_df(
        spark, columns, "partition offset value", [(0, 1, b"a"), (1, 1, None)]
    )

    assert_rows(
        from_kafka_records(kafka_df),
        "message_id payload",
        [(1, b"a"), (2**48 + 1, b"")],
    )


def _parse_payload_strictly(payload: bytes) -> dict | None:
    """Parse a payload with the Python standard library and return the event, or None if it is invalid."""
    types = {"account_id": [int], "customer_id": [int], "amount": [int, Decimal]}
    try:
        pairs = json.loads(
            payload.decode(), parse_float=Decimal, object_pairs_hook=tuple
        )
        event = {name: dict(pairs)[name] for name in EVENT_FIELDS}
        event_ts = datetime.fromisoformat(event["event_ts"])
        amount = event["amount"] or 0
    except (KeyError, TypeError, ValueError):
        return None
    is_valid = (
        len(pairs) == len(dict(pairs))
        and all(
            value is None or type(value) in types.get(name, [str])
            for name, value in event.items()
        )
        and re.fullmatch(
            r"[-\d]{10}T\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?", event["event_ts"]
        )
        and amount == round(amount, 9)
    )
    return (
        event | {"event_ts": event_ts.replace(tzinfo=event_ts.tzinfo or UTC)}
        if is_valid
        else None
    )
