"""Generate a small edge-case extract: nulls, duplicates, ties, boundary values and a hot key on a third of rows.

All names, contact details and messages are synthetic, and many are intentionally malformed.
"""

import json
import random
from collections.abc import Callable
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq

from tellerlake import schemas
from tellerlake.functions.clock import END_OF_TIME
from tellerlake.functions.money import MONEY
from tests.building import at

Record = dict[str, Any]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    MONEY: pa.decimal128(38, 9),
}

# Generated timestamps fall on, or one microsecond either side of, the time boundaries used by the jobs.
_WINTER_TIMESTAMPS = [
    "1969-12-31 23:59:59",
    "2025-01-30",
    "2025-03-01",
    "2025-03-01",
    "2025-03-18",
    "2025-04-01",
]
_SPRING_TIMESTAMPS = [
    "2025-03-01",
    "2025-05-01 10:00",
    "2025-06-01",
    "2025-06-01",
    "2025-06-30 10:00",
]
_OFFSET_SECONDS = [0, 0, 0, 30, 60, 120, 300, -300, 600, 1800, 86_400]
_DELAYS = [0, 1, 1, 59, 60, 300, 360, -5, 200_000]

_AMOUNT_STRINGS = [
    "12.50",
    "12.5",
    "-0.01",
    "0",
    "007",
    "100000",
    "100000.01",
    "9999999999999.99",
]
_AMOUNT_STRINGS += [
    None,
    "",
    "N/A",
    "1,250.00",
    "1e3",
    "12.50\n",
    " 1",
    "1.234",
    "٣",
    "9" * 45,
]
_AMOUNTS = [
    "1",
    "1",
    "1",
    "1",
    "10",
    "10.000000001",
    "0",
    "-7.25",
    "0.000000001",
    "50000",
    "90000",
]
_AMOUNTS += [
    "90000",
    "100000",
    "100000.000000001",
    "200000",
    "12345678901234567890.123456789",
]

_VALUES_BY_COLUMN = {
    "first_name": ["Asha", "Asha", " asha ", "Ash", "ÅSHA", "A😀ha", "A￿ha", "", None],
    "last_name": ["Rao", "Rao", "Roa", "RAO", "R", " ", None],
    "date_of_birth": [
        date(1990, 5, 17),
        date(1990, 5, 17),
        date(1900, 1, 1),
        date(1969, 12, 31),
        None,
    ],
    "email": [
        *(f"user{n}@mail.example" for n in range(150)),
        " USER1@mail.example",
        *["", None] * 90,
    ],
    "phone": [
        *(f"+91 555-01{n}" for n in range(150)),
        "91555011",
        *["0000000000", "n/a", None] * 150,
    ],
    "kyc_status": ["VERIFIED", "VERIFIED", "REJECTED", "rejected", None],
    "account_type": ["SAVINGS", "SAVINGS", "CREDIT", "savings", None],
    "currency": ["INR"] * 8 + ["USD", None],
    "opened_date": [date(2020, 1, 1), date(2025, 1, 31), date(2025, 1, 30), None],
    "transaction_type": ["DEBIT"] * 4 + ["CREDIT", "CREDIT", "debit", None],
    "channel": ["UPI"] * 6 + ["ATM", "upi", " UPI", "", None],
    "merchant": ["MART"] * 6 + [" mart ", "café", "😀", "￿", "7", " ", "", None],
    "balance": _AMOUNT_STRINGS,
}
_ACCOUNT_STATUSES = ["ACTIVE", "ACTIVE", "ACTIVE", "CLOSED", "closed", None]
_TRANSACTION_STATUSES = ["SUCCESS"] * 4 + ["FAILED", "PENDING", "success", None, None]


def write_edge_case_extract(output_dir: Path, seed: int = 0) -> str:
    """Write each table to ``output_dir`` as Parquet and return the directory path."""
    generator = _RowGenerator(seed)
    fact_rows = [generator.fact(n) for n in range(600)]
    tables = [
        (schemas.CUSTOMERS.landing, generator.repeating(generator.customer, 150)),
        (schemas.ACCOUNTS.landing, generator.repeating(generator.account, 150)),
        (schemas.TRANSACTIONS.landing, generator.repeating(generator.transaction, 400)),
        (schemas.BRONZE_EVENTS, generator.repeating(generator.event, 400)),
        (schemas.MESSAGES, generator.repeating(generator.message, 300)),
        (
            schemas.DIM_CUSTOMER.table,
            [generator.version(generator.customer(n), n) for n in range(80)],
        ),
        (
            schemas.DIM_ACCOUNT.table,
            [generator.version(generator.account(n), n) for n in range(80)],
        ),
        (
            schemas.FACT_TRANSACTIONS,
            fact_rows + [generator.charged_again(row) for row in fact_rows[:100]],
        ),
        (schemas.CDC_CONFIG, generator.repeating(generator.capture, 7)),
        (schemas.INGESTION_CONFIG, generator.repeating(generator.load, 8)),
        (schemas.QUALITY_RULES, generator.repeating(generator.rule, 40)),
        (schemas.AUDIT_LOG, generator.repeating(generator.attempt, 12)),
    ]
    for spec, rows in tables:
        schema = pa.schema(
            (c, _ARROW_TYPES[dtype])
            for c, dtype in spec.columns.items()
            if c in rows[0]
        )
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{spec.name}.parquet"
        )
    return str(output_dir)


class _RowGenerator:
    """Seeded random row generator with a factory method per table that takes the row index."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def repeating(self, make_row: Callable[[int], Record], count: int) -> list[Record]:
        """Generate ``count`` rows plus duplicates that are either exact or have a later ingestion time."""
        rows = [make_row(index) for index in range(count)]
        for row in self.random.choices(rows, k=count // 4):
            delay = timedelta(days=self.pick([0, 0, 1, 31]))
            rows.append(
                row
                | {
                    c: row[c] + delay
                    for c in ("ingestion_date", "ingest_ts")
                    if c in row
                }
            )
        self.random.shuffle(rows)
        return rows

    def key(self, count: int) -> int:
        return (
            1 if self.random.random() < 1 / 3 else self.pick([*range(-1, count), 2**62])
        )

    def instant(self, base_timestamps: list[str]) -> datetime:
        offset = timedelta(
            seconds=self.pick(_OFFSET_SECONDS), microseconds=self.pick([0, 0, 0, 1, -1])
        )
        return at(self.pick(base_timestamps)) + offset

    def or_null(self, value: Any) -> Any:
        return None if self.random.random() < 0.08 else value

    def values(self) -> Record:
        return {
            name: self.pick(values) for name, values in _VALUES_BY_COLUMN.items()
        } | {
            "account_id": self.or_null(self.key(40)),
            "customer_id": self.or_null(self.key(70)),
            "amount": self.or_null(Decimal(self.pick(_AMOUNTS))),
        }

    def landed(self) -> Record:
        return self.values() | {
            "created_at": self.or_null(at(self.pick(_SPRING_TIMESTAMPS))),
            "updated_at": self.or_null(self.instant(_SPRING_TIMESTAMPS)),
            "ingestion_date": self.pick(
                [date(2025, 4, 30), date(2025, 5, 2), date(2025, 6, 1)]
            ),
        }

    def customer(self, index: int) -> Record:
        return self.landed() | {"customer_id": self.key(60)}

    def account(self, index: int) -> Record:
        return self.landed() | {
            "account_id": self.key(35),
            "status": self.pick(_ACCOUNT_STATUSES),
        }

    def transaction(self, index: int) -> Record:
        return self.landed() | {
            "transaction_id": self.key(200),
            "amount": self.pick(_AMOUNT_STRINGS),
            "transaction_ts": self.or_null(self.instant(_SPRING_TIMESTAMPS)),
            "status": self.pick(_TRANSACTION_STATUSES),
        }

    def event(
        self, index: int, base_timestamps: list[str] = _SPRING_TIMESTAMPS
    ) -> Record:
        event_ts = self.instant(base_timestamps)
        core_id = self.key(250)
        return self.values() | {
            "event_id": self.or_null(f"evt_{self.key(200)}"),
            "transaction_id": self.pick(
                [f"{core_id}", f"{core_id}", f"txn_{core_id}", f"0{core_id}", None]
            ),
            "event_ts": event_ts,
            "ingest_ts": event_ts + timedelta(seconds=self.pick(_DELAYS)),
        }

    def message(self, index: int) -> Record:
        event = self.event(index, ["2025-06-30 23:50", "2025-07-01"])
        tz = timezone(timedelta(minutes=self.pick([0, 330, -480])))
        event_ts_iso = (
            event["event_ts"]
            .astimezone(tz)
            .isoformat()
            .replace("+00:00", self.pick(["Z", ""]))
        )
        body = {name: event[name] for name in schemas.EVENT_FIELDS}
        body |= {
            "event_ts": event_ts_iso,
            "amount": self.pick([12.5, 100, 1e-07, 1.5e16, None]),
        }
        invalid_fields = [
            {"amount": "12"},
            {"account_id": 1.5},
            {"channel": 7},
            {"event_ts": "2025-02-30T00:00:00"},
        ]
        body |= self.pick(
            [*invalid_fields, *[{}, {"status": True}, {"Extra é": {"amount": [1]}}] * 8]
        )
        body.pop(self.pick(["currency", "merchant", "channel", *[""] * 15]), None)
        text = json.dumps(body, ensure_ascii=index % 2 == 0).encode()
        malformed = [
            b"",
            b"\xff" + text,
            text[:-9],
            text + b"}",
            b"[" + text + b"]",
            text.replace(b'"', b"'"),
        ]
        payload = self.pick([*malformed, *[text, b" " + text + b"\n"] * 20])
        return {
            "message_id": index,
            "publish_ts": event["ingest_ts"],
            "payload": payload,
        }

    def version(self, attributes: Record, index: int) -> Record:
        end_ts = self.pick([END_OF_TIME, self.instant(_WINTER_TIMESTAMPS)])
        return attributes | {
            "customer_sk": f"c{index}",
            "account_sk": f"a{index}",
            "account_id": self.key(70),
            "effective_start_ts": self.instant(_WINTER_TIMESTAMPS),
            "effective_end_ts": end_ts,
            "is_current": (end_ts == END_OF_TIME) != (self.random.random() < 0.1),
        }

    def fact(self, index: int) -> Record:
        return self.values() | {
            "transaction_id": f"{index // 2}" if index % 2 else f"txn_{index}",
            "status": self.pick(_TRANSACTION_STATUSES),
            "transaction_ts": self.or_null(self.instant(_WINTER_TIMESTAMPS)),
            "source_system": self.pick(["BATCH", "STREAMING", "batch"]),
            "silver_load_ts": self.instant(_WINTER_TIMESTAMPS),
        }

    def charged_again(self, row: Record) -> Record:
        delay = timedelta(
            seconds=self.pick([0, 30, 60]), microseconds=self.pick([0, 1])
        )
        duplicate_ts = row["transaction_ts"] and row["transaction_ts"] + delay
        return row | {
            "transaction_id": f"again_{row['transaction_id']}",
            "transaction_ts": duplicate_ts,
        }

    def capture(self, index: int) -> Record:
        return {
            "source": self.or_null("core"),
            "table_name": self.or_null(self.pick([*schemas.SOURCES, "loans"])),
            "primary_key": None,
            "watermark_column": self.pick(
                ["updated_at"] * 3 + ["created_at", "status", None]
            ),
            "is_active": self.or_null(index > 0),
            "last_success_ts": self.or_null(at(self.pick(_SPRING_TIMESTAMPS))),
        }

    def load(self, index: int) -> Record:
        source = self.pick(list(schemas.SOURCES.values()))
        return dict.fromkeys(["source_system", "load_type", "file_format"], "any") | {
            "source_table": self.pick([source.name] * 8 + ["loans"]),
            "target_dataset": self.pick(["banking_bronze"] * 8 + ["archive"]),
            "target_table": self.pick([source.bronze.name, "../copy"]),
            "primary_key": self.pick(
                [source.key] * 4 + ["created_at", "created_at", "", "ingestion_date"]
            ),
            "watermark_column": self.or_null(self.pick(["updated_at", "created_at"])),
            "source_path": self.pick([f"landing/{source.name}/"] * 8 + ["", "/"]),
            "is_active": index > 0,
            "expected_frequency": self.pick(["HOURLY", "DAILY", "daily", None]),
        }

    def rule(self, index: int) -> Record:
        source = self.pick(list(schemas.SOURCES.values()))
        column = self.pick([*source.columns, *[source.money or "email"] * 5, "colour"])
        range_exprs = [
            f"{column} > 0",
            f"{column} <= 100000.00",
            f"{column}>0",
            f"{column} > 0 OR true",
            None,
        ]
        return {
            "source_table": self.pick([source.name] * 8 + ["loans"]),
            "column_name": column,
            "rule_type": self.pick(
                ["NOT_NULL", "UNIQUE", "RANGE", "RANGE", "not_null"]
            ),
            "rule_value": self.pick(range_exprs),
            "severity": self.pick(["ERROR", "WARN", "error"]),
            "is_active": index > 2,
        }

    def attempt(self, index: int) -> Record:
        source = self.pick(list(schemas.SOURCES.values()))
        return {
            "run_id": self.pick(["20250629100000", "20250630100000", "20250701090000"]),
            "source_table": source.name,
            "target_table": source.bronze.name,
            "status": self.pick(["SUCCESS", "FAILED", "success"]),
            "end_ts": self.or_null(
                self.instant(["2025-06-30 10:00", "2025-07-01 09:00"])
            ),
        }
