"""Test data builders. All IDs, addresses and malformed strings are synthetic."""

from __future__ import annotations

import json
import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from leadloom.sources.inputs import SCHEMAS
from leadloom.vocabulary import EMAIL_COUNTS, ENGAGEMENT_TYPES, KNOWN_STAGES

NAN = float("nan")

_SCHEMAS = {
    **SCHEMAS,
    "events": "user_id bigint, ts timestamp_ntz, event_type string, value double",
    "orders": "o_custkey bigint, o_orderdate timestamp_ntz, o_totalprice double",
}
_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "array<string>": pa.list_(pa.string()),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
}


def arrow_table(schema: str, rows: Sequence[tuple]) -> pa.Table:
    """Build an Arrow table from tuples. `schema` is a DDL string or the name of an input table."""
    fields = [field.split() for field in _SCHEMAS.get(schema, schema).split(", ")]
    return pa.table(
        {
            name: pa.array([row[i] for row in rows], _ARROW_TYPES[dtype])
            for i, (name, dtype) in enumerate(fields)
        }
    )


def make_df(spark: SparkSession, schema: str, rows: Sequence[tuple]) -> DataFrame:
    return spark.createDataFrame(
        arrow_table(schema, rows), _SCHEMAS.get(schema, schema)
    )


def make_event_rows(*events: tuple, first_id: int = 1) -> list[tuple]:
    """Build event rows with sequential IDs from (lead, type, time) or (lead, type, time, metadata) tuples."""
    return [
        (i, *event[:3], json.dumps(event[3] if len(event) > 3 else {}))
        for i, event in enumerate(events, first_id)
    ]


def make_feed_rows(*batches: Sequence, first_seq: int = 1) -> list[tuple]:
    """Build feed rows with one batch per day. Strings are used as raw payloads; other records are JSON-encoded."""
    rows = []
    for day, records in enumerate(batches):
        batch_id = first_seq + len(rows)
        for record in records:
            payload = record if isinstance(record, str) else json.dumps(record)
            rows.append(
                (
                    first_seq + len(rows),
                    batch_id,
                    datetime(2025, 1, 1) + timedelta(days=day),
                    payload,
                )
            )
    return rows


def write_tables(input_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Append one Parquet part file to each named table in `input_dir`."""
    for name, rows in tables.items():
        table_dir = input_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        # Write, then rename atomically, so a running stream never reads a partial file.
        pq.write_table(arrow_table(name, rows), table_dir / "_landing")
        (table_dir / "_landing").rename(
            table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        )
    return str(input_dir)


def make_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Build small input tables with many ties, duplicates, nulls and malformed values."""
    return _EdgeCaseGenerator(seed).tables()


class _EdgeCaseGenerator:
    _BAD_TIMES = (
        None,
        "",
        "n/a",
        "2024-02-30",
        "2024-1-5",
        "2024-03-01 24:00",
        "2024-03-01Z",
        " 2024-03-01",
        "2024-03-01\n",
    )
    _BAD_JSON = (
        "null",
        "[]",
        '"retry"',
        "",
        '{"message_id": "M1", "to": "wo',
        '{"to": "won"} x',
        "{'to': 'won'}",
        "7",
    )
    # The second date is a daylight saving transition; the later dates fall near cutoff times.
    _DAYS = (
        (2023, 12, 31),
        (2024, 3, 10),
        (2024, 3, 13),
        (2024, 3, 17),
        (2024, 3, 31),
        (2024, 10, 31),
        (2024, 12, 31),
    )

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.campaign_ids = ["", "c1", *(f"C{i}" for i in range(28))]
        self.lead_ids = ["", "l1", "Ł:1", *(f"L{i}" for i in range(70))]
        self.customer_ids = [
            "",
            " ",
            " U1",
            "u1",
            "Ｕ",
            "\U0001f680",
            *(f"U{i}" for i in range(47)),
        ]

    def tables(self) -> dict[str, list[tuple]]:
        events = self.with_copies([self.event() for _ in range(1800)])
        return {
            "campaigns": [
                tuple(self.campaign(key).values())
                for key in (*self.campaign_ids, None, None)
            ],
            "leads": [
                tuple(self.lead(key).values()) for key in (*self.lead_ids, None, None)
            ],
            "lead_events": [(3 * i + 5, *event) for i, event in enumerate(events)],
            "customer_transactions": self.with_copies(
                [self.transaction() for _ in range(260)]
            ),
            "campaign_feed": self.feed(
                lambda: self.campaign(self.key(self.campaign_ids))
            ),
            "lead_feed": self.feed(lambda: self.lead(self.key(self.lead_ids))),
            "event_feed": self.feed(self.event_record),
            "identity_links": self.with_copies([self.link(i) for i in range(90)]),
            "flow_rules": [
                (1, "acknowledge", "form_submit", "email_sent", 60),
                (2, "call", "form_submit", "sales_call", 4320),
                (3, "mail again", "email_sent", "email_sent", 30),
                (4, "at once", "email_click", "email_sent", 0),
                (5, "never answered", "email_bounce", "card_posted", 90),
                (6, "never triggered", "booth_scan", "sales_call", 90),
            ],
            "flow_definitions": [
                (1, "welcome", ["new", "new", None], 1, 0),
                (2, "welcome", ["new", "mql"], 3, 60),
                (3, "welcome", ["new"], 3, 90),
                (4, "nurture", ["mql", "sql", "lost"], 1, 30),
                (5, "unused", [], 1, 30),
            ],
            "events": [
                (
                    self.pick(None, *range(9)),
                    self.pick(None, self.moment()),
                    "purchase",
                    self.money(),
                )
                for _ in range(60)
            ],
            "orders": [
                (
                    self.pick(None, *range(23)),
                    self.moment(),
                    self.pick(self.money(), 1.005, float("inf")),
                )
                for _ in range(90)
            ],
        }

    def pick(self, *options):
        return self.random.choice(options)

    def rarely(self) -> bool:
        return self.random.random() < 0.06

    def with_copies(self, rows: list) -> list:
        rows = rows + self.random.choices(rows, k=len(rows) // 8)
        return self.random.sample(rows, len(rows))

    def key(self, known_keys: list[str]) -> str | None:
        """Return a random foreign key, skewed so that about a third of references use one hot key."""
        if self.rarely():
            return self.pick(None, "unknown-1", "unknown-2")
        return self.pick(known_keys[-1], self.pick(*known_keys), self.pick(*known_keys))

    def moment(self) -> datetime:
        return datetime(*self.pick(*self._DAYS)) + timedelta(
            minutes=30 * self.pick(0, 1, 2, 4, 5, 6, 47, 48, 50),
            microseconds=self.pick(0, 0, 0, 0, 1, -500_000),
        )

    def time_text(self) -> str | None:
        if self.rarely():
            return self.pick(*self._BAD_TIMES)
        timestamp = self.moment()
        return self.pick(
            f"{timestamp.isoformat()}Z",
            f"{timestamp}",
            f"{timestamp:%Y-%m-%dT%H:%M}Z",
            f"{timestamp + timedelta(hours=5, minutes=30)}+05:30",
            f"{timestamp - timedelta(hours=3, minutes=30):%Y-%m-%d %H:%M}-03:30",
            f"{timestamp.date()}",
        )

    def money(self) -> float | None:
        return self.pick(
            None,
            NAN,
            0.0,
            -20.0,
            100.0,
            100.0,
            *(self.random.randrange(40_000) / 8 for _ in range(6)),
        )

    def stage(self) -> str | None:
        return self.pick(None, "", "Won") if self.rarely() else self.pick(*KNOWN_STAGES)

    def campaign(self, campaign_id: str | None) -> dict:
        return {
            "campaign_id": campaign_id,
            "name": self.pick(None, "Spring", 'It\'s "on",\nnow'),
            "channel": self.pick(
                None,
                "",
                "SEO",
                "seo",
                "start",
                "success",
                "seo > start",
                *["search_ads"] * 9,
            ),
            "start_date": self.time_text(),
            "end_date": self.pick(self.time_text(), "2025-03-01"),
            "budget": self.money(),
            "spend": self.money(),
        }

    def lead(self, lead_id: str | None) -> dict:
        return {
            "lead_id": lead_id,
            "campaign_id": self.key(self.campaign_ids),
            "created_at": self.time_text(),
            "stage": self.stage(),
            "converted": (
                self.pick(None, -1, 2) if self.rarely() else self.pick(0, 1, 1)
            ),
            "converted_at": self.time_text(),
            "deal_value": self.money(),
        }

    def metadata(self) -> dict:
        fields = {
            "message_id": self.pick(None, "", 7, "7", *(f"M{i}" for i in range(40))),
            "campaign_id": self.key(self.campaign_ids),
            "flow": self.pick(None, "welcome", "welcome", "nurture"),
            "step": self.pick(1, 1, 2, 2, 3, 5, "2", 2.5, True),
            "to": self.stage(),
            "bounce": self.pick("hard", "soft", "Hard"),
            "url": self.pick("/a", "/b", ""),
            "device": {"to": "nested", "message_id": "nested", "kind": None},
        }
        return {name: value for name, value in fields.items() if not self.rarely()}

    def event(self) -> tuple:
        common_types = (
            *ENGAGEMENT_TYPES,
            *EMAIL_COUNTS.values(),
            *["email_sent", "stage_changed"] * 3,
            "sales_call",
        )
        event_type = (
            self.pick(None, "", "Email_Open", "unsubscribe")
            if self.rarely()
            else self.pick(*common_types)
        )
        metadata = (
            self.pick(None, *self._BAD_JSON)
            if self.rarely()
            else json.dumps(self.metadata())
        )
        return self.key(self.lead_ids), event_type, self.time_text(), metadata

    def event_record(self) -> dict:
        metadata = self.pick(
            self.metadata(),
            self.metadata(),
            None,
            [1, None],
            "é\n",
            '{"a": 1}',
            0.5,
            False,
        )
        return dict(
            zip(
                ("lead_id", "event_type", "occurred_at", "metadata"),
                (*self.event()[:3], metadata),
                strict=True,
            )
        )

    def transaction(self) -> tuple:
        amount = self.pick(None, "0", "-300", "49", "49", "50", "101", "333.33")
        return self.key(self.customer_ids), self.time_text(), amount and Decimal(amount)

    def link(self, link_id: int) -> tuple:
        email = self.pick(
            "", " ", " P1@Mail.example ", *(f"p{i}@mail.example" for i in range(40))
        )
        identifiers = (
            self.pick(*self.lead_ids),
            self.pick(*self.customer_ids),
            email,
            self.pick("", "L1", *map(str, range(30))),
        )
        return link_id, *(
            self.pick(None, value, value) for value in (self.moment(), *identifiers)
        )

    def feed(self, make_record) -> list[tuple]:
        batches = [
            [self.payload(make_record()) for _ in range(self.pick(1, 2, 5))]
            for _ in range(45)
        ]
        return make_feed_rows(*self.with_copies(batches))

    def payload(self, record: dict) -> str:
        if self.random.random() < 0.04:
            return self.pick(*self._BAD_JSON)
        for name in sorted(record.keys() & {"budget", "spend", "deal_value"}):
            if record[name] is NAN:
                record[name] = self.pick("241.25", "-3", "tbd", "NaN", "1d", True, [1])
        if "converted" in record:
            record["converted"] = (
                self.pick(None, "yes", "true", "0.5", "", [1])
                if self.rarely()
                else self.pick(0, 2, True, False, "1", -1.75, 0.75)
            )
        sampled_fields = {
            name: value for name, value in record.items() if self.random.random() > 0.03
        }
        return json.dumps(
            {"sync": record, **sampled_fields},
            ensure_ascii=self.pick(True, False),
            indent=self.pick(None, 1),
        )
