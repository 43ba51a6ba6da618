"""Small input tables covering edge cases: nulls, ties, duplicates, boundary values and hot keys.

All values are synthetic, including the corrupt bodies and records. Each table is shuffled and
split across several files so that streaming jobs read related rows in different micro-batches.
"""

from __future__ import annotations

import datetime as dt
import json
import random
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from queuemill.functions.envelope import TEXT_FIELDS

_TEXT = pa.string()
_LONG = pa.int64()
_INSTANT = pa.timestamp("us", "UTC")
_TRANSACTION = pa.struct(
    {"BaseAmount": pa.int32(), "CustomerAmount": pa.int32(), "Date": _TEXT}
)


def _texts(column_names: str) -> dict:
    return dict.fromkeys(column_names.split(), _TEXT)


ARROW_SCHEMAS = {
    "bet_events": {
        **dict.fromkeys(TEXT_FIELDS, _TEXT),
        "Transaction": _TRANSACTION,
        "received_at": _INSTANT,
    },
    "queue_messages": {
        "delivery_id": _LONG,
        **_texts("virtual_host queue"),
        "enqueued_at": _INSTANT,
        "delivered_at": _INSTANT,
        "redelivered": pa.bool_(),
        "body": _TEXT,
    },
    "outbox_records": {
        "record_id": _LONG,
        **_texts(
            "routing_key customerid id producttype source subject type traceid spanid"
        ),
        "created_at": _INSTANT,
        "booked_at": _INSTANT,
        "base_amount": _LONG,
        "customer_amount": _LONG,
    },
    "publish_log": {"send_id": _LONG, "sent_at": _INSTANT, **_texts("source id")},
    "csv_records": {
        "file_name": _TEXT,
        "record_no": _LONG,
        "batch_id": _LONG,
        "attempt": pa.int32(),
        "record_text": _TEXT,
    },
    "trace_spans": {
        **_texts("traceid spanid parent_spanid service"),
        "started_at": _INSTANT,
    },
    "account_versions": {
        "version_id": _LONG,
        "customerid": _TEXT,
        "valid_from": _INSTANT,
        **_texts("currency market status"),
        "daily_limit": _LONG,
    },
    "currency_rates": {
        "currency": _TEXT,
        "rate_date": pa.date32(),
        "rate": pa.decimal128(12, 6),
    },
    "consumer_settings": _texts(
        "consumer virtual_host exchange_name queue time_limit max_messages"
    ),
    "events": {
        "event_id": _LONG,
        "ts": pa.timestamp("us"),
        "user_id": _LONG,
        "event_type": _TEXT,
        "value": pa.float64(),
        "props": _TEXT,
    },
}
ARROW_SCHEMAS["csv_retry_records"] = ARROW_SCHEMAS["csv_records"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " padded ",
    "\\N",
    "null",
    "007",
    "#note",
    'a "b", c',
    "ends in \\",
    '"',
]
EDGE_CASE_TEXTS += ["two\nlines", "cr\r\nlf", "é 😀", "￮", '{"k": 1}', "long " * 2000]

_CUSTOMERS = ["K0000001"] * 5 + [
    "K0000002",
    "M0000003",
    " k0000002 ",
    "R0000004",
    "",
    None,
]
_PRODUCTS = ["Racing", "Racing", "RACING", "Bingo", "Pétanque", None]
_SOURCES = ["/intake", "/intake", "/settler", "", None]
_TYPES = ["bet.placed"] * 7 + ["bet.settled"] * 3 + ["bet.reversed"] * 2
_TYPES += ["bet.cashed_out", "bet.voided", "Bet.Placed", "bet.placed ", "", None]
_AMOUNTS = [100, 100, 100, 250, 250, 5, 900, 0, -300, None, 2**31 - 1, -(2**31)]
_QUEUES = ["message_queue"] * 6 + [
    "Message_Queue",
    "007",
    "7",
    "a/b=c 100%",
    "café",
    "_hidden",
]
_TRACES = [f"{n:032x}" for n in range(0, 400, 8)]
_DAYS = [
    dt.datetime(2025, 3, day, tzinfo=dt.UTC)
    for day in (9, 10, 10, 11, 17, 24, 24, 25, 30)
]
_OFFSETS_S = [0, 0, 1, 2, 60, 299, 300, 600, 1800, 3600, 5400, 7200, 9000, -1800, 43200]
_DELAYS_S = [0, 0, 1, 2, 10, 11, 60, 3600, 3601, 90000, -60, -61]
_INVALID_TIMESTAMPS = [
    None,
    "",
    "2025-02-30T00:00:00Z",
    "2025-03-10T00:00:00",
    "10/03/2025 08:17",
]
_INVALID_TIMESTAMPS += [
    "2025-03-10T24:00:00Z",
    "2025-03-10T00:00:00Z\n",
    "2025-03-10T00:00:00+18:01",
]


def write_tables(data_dir: Path, tables: dict[str, list[dict]], files: int = 1) -> str:
    """Write each table as ``files`` Parquet part files and return the data directory."""
    for table_name, rows in tables.items():
        for part in range(files):
            add_file(data_dir, table_name, rows[part::files])
    return str(data_dir)


def add_file(data_dir: Path, table_name: str, rows: list[dict]) -> None:
    """Atomically add a Parquet part file to a table. Missing columns are written as null."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(
        pa.Table.from_pylist(rows, pa.schema(ARROW_SCHEMAS[table_name])),
        table_dir / "_arriving",
    )
    (table_dir / "_arriving").rename(part_path)


def make_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    generator = _TableGenerator(seed)
    tables = {name: getattr(generator, name)() for name in ARROW_SCHEMAS}
    for rows in tables.values():
        generator.shuffle(rows)
    return tables


class _TableGenerator(random.Random):
    def instant(self) -> dt.datetime:
        offset = dt.timedelta(0, self.choice(_OFFSETS_S), self.choice([0, 0, 0, 1, -1]))
        return self.choice(_DAYS) + offset

    def after(self, timestamp: dt.datetime) -> dt.datetime:
        return timestamp + dt.timedelta(seconds=self.choice(_DELAYS_S))

    def sometimes_null(self, value):
        return None if self.random() < 0.08 else value

    def time_text(self, timestamp: dt.datetime) -> str | None:
        utc_text = timestamp.strftime("%Y-%m-%dT%H:%M:%S.%f") + self.choice(
            ["0Z", "9Z", "987Z", "Z"]
        )
        offset_text = timestamp.astimezone(
            dt.timezone(-dt.timedelta(hours=3, minutes=30))
        ).isoformat()
        edge_case_text = self.choice([*_INVALID_TIMESTAMPS, "1969-12-31T23:59:59.5Z"])
        return self.choices([utc_text, offset_text, edge_case_text], [8, 1, 1])[0]

    def event_id(self) -> str | None:
        bet_id = self.choice([1, self.randrange(2, 25), self.randrange(25, 120)])
        typical_id = f"{bet_id}-{self.choice([1, 1, 2, 3, 5, '007'])}{self.choice(['_a', '\\_b'])}"
        edge_case_id = self.choice(
            [None, "", "-1_a", "77_a", "8-0_a", "8-12345_a", "8-9999", "é-x-2"]
        )
        return self.choices([typical_id, edge_case_id], [9, 1])[0]

    def envelope(self, timestamp: dt.datetime) -> dict:
        trace_id = self.choice(_TRACES)
        amount = self.choice(_AMOUNTS)
        traceparent = f"00-{trace_id}-{self.randrange(40):016x}-0{self.choice('01a')}"
        unmatched_trace_id = f"{self.getrandbits(128):032x}"
        transaction = {
            "BaseAmount": amount,
            "CustomerAmount": self.choice([amount, amount, 150, 151, 152, 8, None]),
            "Date": self.time_text(timestamp),
        }
        return {
            "customerid": self.choice(_CUSTOMERS),
            "datacontenttype": self.choice(
                ["application/json"] * 8 + ["text/plain", None]
            ),
            "id": self.event_id(),
            "producttype": self.choice(_PRODUCTS),
            "source": self.choice(_SOURCES),
            "specversion": self.choice(["1.0"] * 8 + ["0.3", None]),
            "subject": self.choice(EDGE_CASE_TEXTS[:-1]),
            "time": self.time_text(timestamp),
            "traceid": self.choice(
                [
                    trace_id,
                    unmatched_trace_id,
                    unmatched_trace_id,
                    unmatched_trace_id.upper(),
                    None,
                ]
            ),
            "traceparent": self.choice(
                [traceparent] * 6 + [traceparent[:-1], traceparent + "\n", None]
            ),
            "type": self.choice(_TYPES),
            "Transaction": self.choice(
                [transaction] * 12 + [dict.fromkeys(transaction), None]
            ),
        }

    def bet_events(self) -> list[dict]:
        timestamps = [self.instant() for _ in range(700)]
        rows = [
            {**self.envelope(ts), "received_at": self.after(ts)} for ts in timestamps
        ]
        rows[0]["subject"] = EDGE_CASE_TEXTS[-1]
        duplicates = self.choices(rows, k=60) + [rows[1]] * 200
        redeliveries = [
            {**row, "received_at": self.instant()} for row in self.choices(rows, k=90)
        ]
        near_duplicates = [
            {**row, "subject": "other"} for row in self.choices(rows, k=60)
        ]
        return rows + duplicates + redeliveries + near_duplicates

    def body(self) -> str | None:
        valid = json.dumps(
            self.envelope(self.instant()),
            ensure_ascii=self.random() < 0.5,
            indent=self.choice([None, None, 1]),
        )
        if self.random() < 0.6:
            return valid
        extra_fields = [
            '"type": 5',
            '"type": "5"',
            '"type": true',
            f'"type": "{"x" * self.choice([255, 256])}"',
            '"id": 12, "ID": "upper"',
            '"id": null',
            '"channel": "app", "legs": [{"a": 1, "a": 2}], "ratio": 1.0',
            '"Transaction": 5',
            '"Transaction": "{}"',
            '"Transaction": [], "Transaction": {"BaseAmount": 7, "Currency": "EUR"}',
            '"Transaction": {"BaseAmount": "007", "CustomerAmount": "-3"}',
            '"Transaction": {"BaseAmount": "7", "BaseAmount": 8}',
            '"Transaction": {"BaseAmount": 8, "BaseAmount": 1.5, "Date": "kept"}',
            '"Transaction": {"BaseAmount": 2147483648, "CustomerAmount": "1"}',
            '"Transaction": {"BaseAmount": 1, "CustomerAmount": 99999999999999999999999}',
            '"Tran\\u0073action": {"Ba\\u0073eAmount": "\\u0034"}',
            '"id": "5-1\\_a"',
        ]
        mutated = f"{valid[:-1]}, {self.choice(extra_fields)}}}"
        edge_cases = [
            None,
            "",
            " \r\n",
            "ping",
            "null",
            "12",
            "{}",
            "[]",
            "{'id': 'a'}",
            f" {valid}\n",
        ]
        edge_cases += [
            valid[: self.randrange(len(valid))],
            f"{valid} junk",
            valid + valid,
        ]
        edge_cases += [f"[{mutated}]", f"[{valid}, {valid}]"]
        edge_cases += [json.dumps(mutated), json.dumps(f"[{valid}]")]
        return self.choice([mutated, self.choice(edge_cases)])

    def queue_messages(self) -> list[dict]:
        bodies = [self.body() for _ in range(450)]
        rows = [
            {
                "virtual_host": self.choice(["/", "/", "/", "/staging"]),
                "queue": self.choice(_QUEUES),
                "enqueued_at": self.sometimes_null(ts := self.instant()),
                "delivered_at": self.after(ts),
                "redelivered": self.random() < 0.2,
                "body": body,
            }
            for body in bodies + self.choices(bodies, k=120)
        ]
        rows += [{**rows[0], "queue": "burst of good bodies", "body": "{}"}] * 2100
        delivery_ids = self.sample(range(10**6), len(rows))
        return [
            {**row, "delivery_id": n} for row, n in zip(rows, delivery_ids, strict=True)
        ]

    def outbox_records(self) -> list[dict]:
        rows = [
            {
                **self.envelope(self.instant()),
                "record_id": record_id,
                "routing_key": self.choice(
                    [*_QUEUES, None, "", "é" * 127 + "x", "é" * 128]
                ),
                "subject": self.choice(EDGE_CASE_TEXTS),
                "spanid": self.sometimes_null(f"{record_id:016x}"),
                "created_at": self.sometimes_null(self.instant()),
                "booked_at": self.choice(
                    [None, dt.datetime(1969, 1, 2, 3, 4, 5, 60, dt.UTC)]
                ),
                "base_amount": self.choice([*_AMOUNTS, 2**31, -(2**63)]),
                "customer_amount": self.choice(_AMOUNTS),
            }
            for record_id in range(90)
        ]
        return rows + self.choices(rows, k=40)

    def publish_log(self) -> list[dict]:
        return [
            {
                **self.envelope(self.instant()),
                "send_id": send_id,
                "sent_at": self.instant(),
            }
            for send_id in range(300)
        ]

    def csv_record(self) -> str:
        def format_field(text: str | None) -> str:
            skip_quoting = text and text.isalnum() and self.random() < 0.8
            return (
                ""
                if text is None
                else text if skip_quoting else '"' + text.replace('"', '""') + '"'
            )

        amounts = ["12"] * 9 + [
            "",
            '""',
            '"-5"',
            "0000000000007",
            "1.5",
            "+1",
            " 1",
            "2147483648",
        ]
        fields = [format_field(self.choice(EDGE_CASE_TEXTS[:-1])) for _ in TEXT_FIELDS]
        booked_at = self.choice(["2025-03-10T00:00:00.0000000Z", "\\N", ""])
        record = ",".join(
            [*fields, self.choice(amounts), self.choice(amounts), booked_at]
        )
        header = "customerid,datacontenttype,id"
        return self.choice(
            [record] * 6
            + [record[: self.randrange(len(record))], record + ",", "", header]
        )

    def csv_records(self) -> list[dict]:
        return [
            {
                "file_name": f"part-{batch_id}-{attempt}.csv",
                "record_no": record_no,
                "batch_id": batch_id,
                "attempt": attempt,
                "record_text": self.csv_record(),
            }
            for batch_id in range(25)
            for attempt in range(1, self.choice([2, 2, 4]))
            for record_no in range(1, self.choice([2, 3, 15]))
        ]

    def csv_retry_records(self) -> list[dict]:
        duplicate_pool = [self.csv_record() for _ in range(60)]
        return [
            {
                **row,
                "record_text": self.choice(
                    [row["record_text"], self.choice(duplicate_pool)]
                ),
            }
            for row in self.csv_records()
        ]

    def trace_spans(self) -> list[dict]:
        def choose_parent_id(span: int) -> str | None:
            parent_span = span - 1 if self.random() < 0.97 else self.randrange(45)
            return None if parent_span < 0 else f"{parent_span:016x}"

        rows = [
            {
                "traceid": trace_id,
                "spanid": f"{span:016x}",
                "parent_spanid": choose_parent_id(span),
                "service": self.choice(["edge", "wallet", None]),
                "started_at": self.instant(),
            }
            for trace_id in _TRACES[:30]
            for span in range(36)
        ]
        return rows + self.choices(rows, k=30)

    def account_versions(self) -> list[dict]:
        rows = [
            {
                "version_id": version_id,
                "customerid": self.choice(_CUSTOMERS[3:7] + [""]),
                "valid_from": self.choice([self.instant(), self.choice(_DAYS)]),
                "currency": self.choice(["EUR", "EUR", "SEK", "XXX", None]),
                "market": self.choice(["north", None]),
                "status": self.choice(
                    ["active", "suspended", "closed", "Closed", None]
                ),
                "daily_limit": self.choice([None, -1, 0, 350, 1000, 2**31]),
            }
            for version_id in range(30)
        ]
        closed_version = {
            "version_id": 99,
            "customerid": "K0000002",
            "status": "closed",
        }
        return [
            *rows,
            {**closed_version, "valid_from": dt.datetime(2025, 4, 1, tzinfo=dt.UTC)},
        ]

    def currency_rates(self) -> list[dict]:
        rates = [
            ("EUR", 10, "1"),
            ("EUR", 10, "1"),
            ("EUR", 11, None),
            ("EUR", 24, "1.5"),
        ]
        rates += [
            ("SEK", 11, "1.505"),
            ("SEK", 11, "0.5"),
            ("SEK", 17, "999999.999999"),
        ]
        return [
            {
                "currency": currency,
                "rate_date": dt.date(2025, 3, day),
                "rate": rate and Decimal(rate),
            }
            for currency, day, rate in [*rates, ("XXX", 9, None)]
        ]

    def consumer_settings(self) -> list[dict]:
        return [
            {"consumer": "defaults", "queue": "message_queue"},
            {
                "consumer": "a/b",
                "queue": "007",
                "time_limit": "999999999",
                "max_messages": "020",
            },
            {
                "consumer": "",
                "queue": "message_queue ",
                "virtual_host": "",
                "time_limit": "50",
            },
            {"consumer": "zero", "queue": "7", "max_messages": "000"},
            {"consumer": "too long", "queue": "7", "time_limit": "1000000000"},
            {"consumer": "line end", "queue": "7", "time_limit": "5\n"},
            {"consumer": "exchange", "queue": "7", "exchange_name": "topic"},
            {"consumer": "no queue", "queue": ""},
        ]

    def events(self) -> list[dict]:
        timestamps = [
            None,
            dt.datetime(2025, 3, 9, 2, 30, 0, 1),
            dt.datetime(1901, 12, 31, 23, 59, 59),
        ]
        values = [None, 0.1, 5e-324, 1e300, float("nan"), float("inf"), float("-inf")]
        return 2 * [
            {
                "event_id": n // 2,
                "ts": timestamps[n % len(timestamps)],
                "user_id": self.choice([None, 2**63 - 1]),
                "event_type": self.choice(EDGE_CASE_TEXTS),
                "value": values[n % len(values)],
                "props": text,
            }
            for n, text in enumerate(EDGE_CASE_TEXTS)
        ]
