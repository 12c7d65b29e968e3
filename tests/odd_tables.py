"""Generate small test tables with many edge cases. All data, including the malformed JSON, is synthetic."""

from __future__ import annotations

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from landfall.sources.tables import SCHEMAS

ORG_IDS = range(1, 9)
LEAD_IDS = [f"lead_{i}" for i in range(20)] + ["Lead_1", "lead 2*~/é", "😀", "￮", "7"]
ABSENT = object()
MICROSECOND = timedelta(microseconds=1)

_CUSTOM_FIELDS = {
    "Region": "n",
    "region": 1.5,
    "a.b": None,
    "Größe": {"x": ["😀", 1]},
    "n": "12",
    "": 10**25,
}
_FIELD_SPECS = [
    ("activities", "id", "string", True),
    ("activities", "lead_id", "string", True),
    ("activities", "duration", "integer", True),
    ("activities", "cost", "fraction", False),
    ("activities", "never_sent", "array", True),
    ("activities", "envelope", "object", False),
    ("leads", "id", "string", True),
    ("leads", "contacts", "array", False),
]


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> None:
    """Write a Parquet file for each table in `SCHEMAS`. Tables missing from `tables` are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")


def write_edge_case_tables(data_dir: Path, seed: int) -> None:
    write_tables(data_dir, _EdgeCaseRowGenerator(seed).tables())


class _EdgeCaseRowGenerator(random.Random):
    def tables(self) -> dict[str, list[tuple]]:
        zones = [
            "UTC",
            "Pacific/Kiritimati",
            "America/Los_Angeles",
            "europe/berlin",
            "+05:00",
            "PST8PDT",
            None,
            "HQ",
        ]
        return {
            "orgs": [(org_id + 1, "org", zone) for org_id, zone in zip(ORG_IDS, zones)],
            "ingest_runs": [self.run(i) for i in range(120)],
            "api_responses": self.with_copies(
                [row for org_id in ORG_IDS for row in self.responses(org_id)]
            ),
            "object_updates": self.with_copies([self.update(i) for i in range(900)]),
            "leads": [self.lead(lead_id) for lead_id in LEAD_IDS[2:]],
            "activities": self.with_copies([self.activity(i) for i in range(700)]),
            "landed_activities": self.with_copies(
                [self.landed(self.activity_record()) for _ in range(500)]
            ),
            "landed_leads": self.with_copies(
                [self.landed(self.document(self.lead_id())) for _ in range(250)]
            ),
            "change_events": self.with_copies([self.event(i) for i in range(700)]),
            "field_specs": _FIELD_SPECS,
            "events": self.with_copies([self.log_entry() for _ in range(600)]),
            "retry_responses": self.with_copies(
                [row for org_id in ORG_IDS[1:] for row in self.responses(org_id)]
            ),
        }

    def one_of(self, *values):
        return self.choice(values)

    def mostly(self, default, *edge_cases, share=0.7):
        return default if self.random() < share else self.choice(edge_cases)

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.choices(rows, k=len(rows) // 6)
        self.shuffle(rows)
        return rows

    def org(self) -> int:
        return self.mostly(2, *ORG_IDS, share=0.6)

    def lead_id(self) -> str | None:
        return self.mostly(
            self.choice(LEAD_IDS), "lead_3", "lead_3", "lead_3", "", None, share=0.55
        )

    def instant(self) -> datetime:
        day = datetime(2025, 7, 31, tzinfo=UTC) + timedelta(
            self.one_of(0, 1, 9, 10, 12, 17, 18, 22, 23, 23, 24, 25)
        )
        return (
            day
            + timedelta(minutes=self.one_of(0, 0, 30, 60, 600))
            + self.one_of(0, 0, 1, -1) * MICROSECOND
        )

    def time_text(self) -> str | None:
        naive_ts = self.instant().replace(tzinfo=None)
        with_offset = (naive_ts + timedelta(hours=5, minutes=30)).isoformat() + "+05:30"
        valid = self.one_of(
            naive_ts.isoformat(),
            naive_ts.isoformat() + "Z",
            with_offset,
            "2025-06-30T23:59:59.5-00:01",
        )
        invalid = (
            "",
            None,
            "n/a",
            "2025-02-30T10:00:00Z",
            "2025-08-23 10:00:00",
            "2025-08-23T24:00:00",
            f"{valid}\n",
        )
        return self.mostly(valid, *invalid, share=0.8)

    def text(self, value: dict) -> str:
        format_options = self.one_of({"separators": (",", ":")}, {}, {"indent": 1})
        return json.dumps(value, ensure_ascii=False, **format_options) + self.mostly(
            "", "\r\n", share=0.9
        )

    def maybe_broken(self, text: str, share: float) -> str | None:
        malformed = (
            None,
            "",
            " ",
            "null",
            f"[{text}]",
            text.rstrip()[:-1],
            text + "x",
            text * 2,
            "<p>" + "é" * 150,
        )
        return self.mostly(text, *malformed, text.replace('"', "'"), "{ }", share=share)

    def activity_record(self) -> dict:
        return _drop_absent_fields(
            id=self.mostly(
                f"act_{self.randrange(60)}", "", None, ABSENT, 7, True, share=0.85
            ),
            lead_id=self.mostly(self.lead_id(), ABSENT, 7),
            Lead_ID=self.mostly(ABSENT, "lead_0", share=0.9),
            _type=self.one_of("Call", "Email", "", None, ABSENT, ["😀"]),
            activity_at=self.mostly(self.time_text(), ABSENT, share=0.9),
            date_created=self.time_text(),
            direction=self.one_of("inbound", "outbound", ABSENT),
            status=self.one_of("sent", 'say "hi"\\\n', None, ABSENT),
            duration=self.one_of(
                42, "42", 42.5, -1, "", "4 2", None, ABSENT, ABSENT, 10**18
            ),
            cost=self.one_of(1, 2.5, None, ABSENT),
            pinned=self.one_of(True, False, "true", "yes", ABSENT, ABSENT),
            trace_no=self.one_of(5, 10**25, ABSENT),
            score=self.one_of(3, "", ABSENT),
            envelope=self.one_of(
                {"Region": "a b", "lead_id": "x"}, {"region": ["😀"]}, {}, None, ABSENT
            ),
            meta=self.one_of({}, None, ABSENT),
            **{
                self.one_of(
                    "org_id",
                    "ingest_date",
                    "record",
                    "payload",
                    "a.b",
                    "`c`",
                    "_corrupt_record",
                ): 1
            },
        )

    def document(self, lead_id: str | None) -> dict:
        contact = {
            "id": self.one_of("c", 5),
            "full_name": "Zoë",
            "emails": self.one_of(["a@b", None], [], "[1]", None),
        }
        return _drop_absent_fields(
            id=self.mostly(lead_id, ABSENT, share=0.9),
            display_name=self.one_of("Ünï", None, 12),
            status_label=self.one_of("Won", "won ", "Lost", None, ABSENT),
            date_updated=self.time_text(),
            contacts=self.one_of(
                [contact], [contact, None, "text", contact], [], None, "none", ABSENT
            ),
        )

    def attempts(
        self,
        org_id: int,
        endpoint: str,
        key: str,
        cursor: str,
        page: dict,
        share: float,
    ) -> list[tuple]:
        """Generate a request's attempts: retryable failures, the final one, and sometimes an extra that clients ignore."""
        statuses = self.choices(
            [429, 500, 503], k=self.mostly(self.one_of(0, 0, 0, 1, 6), 7, share=share)
        )
        statuses += self.mostly(
            [200], [None], [404], [204], [302], [], [400, 200], [200, 500], share=share
        )
        attempt_numbers = sorted(self.sample(range(-1, 12), len(statuses)))
        return [
            (
                org_id,
                endpoint,
                key,
                cursor,
                attempt,
                self.instant(),
                self.mostly(self.randrange(900), None),
                status,
                body,
            )
            for attempt, status in zip(attempt_numbers, statuses)
            for body in [self.maybe_broken(self.text(page), share)]
        ]

    def responses(self, org_id: int) -> list[tuple]:
        rows = self.attempts(
            org_id, "me", "", "", {"id": "user"}, share=1 if org_id <= 5 else 0.5
        )
        for day in range(1, 26):
            rows += self.search(
                org_id, f"2025-08-{day:02}", share=1 if org_id <= 3 else 0.93
            )
        for lead_id in self.sample(LEAD_IDS, 20):
            rows += self.history(org_id, lead_id)
            rows += self.attempts(
                org_id,
                "lead",
                lead_id,
                self.mostly("", "x", share=0.95),
                self.document(lead_id),
                share=0.9,
            )
        return rows + self.opportunities(org_id)

    def search(self, org_id: int, day: str, share: float) -> list[tuple]:
        def generate_hit() -> dict:
            object_type = self.one_of("lead", "lead", "Lead", "contact", ABSENT)
            return _drop_absent_fields(
                **{
                    "id": self.mostly(self.choice(LEAD_IDS), "", ABSENT, share=share),
                    "__object_type": object_type,
                }
            )

        rows = []
        cursors = ["", *(f"c+{i}" for i in range(self.randrange(3)))]
        for cursor, next_cursor in zip(
            cursors, [*cursors[1:], self.one_of(None, "", ABSENT)]
        ):
            data = self.mostly(
                [generate_hit() for _ in range(self.randrange(6))],
                None,
                {},
                [1],
                share=0.9,
            )
            page = _drop_absent_fields(
                data=data, cursor=self.mostly(next_cursor, "c+0", share=share)
            )
            rows += self.attempts(org_id, "search", day, cursor, page, share)
        return rows

    def opportunities(self, org_id: int) -> list[tuple]:
        rows, offset = [], 0
        for has_more in (True, True, self.one_of(True, False)):
            values = self.choices(
                [100, -5, 1.0, "100", 2**63, None, [1]], k=self.randint(1, 4)
            )
            data = [
                {"value_cents": value, "id": "deal", "status_type": "won"}
                for value in values
            ]
            rows += self.attempts(
                org_id,
                "opportunity",
                "",
                str(offset or ""),
                {"data": data, "has_more": has_more},
                0.93,
            )
            offset += len(values)
        return rows

    def history(self, org_id: int, lead_id: str) -> list[tuple]:
        rows, cursor, seen_cursors = [], "", set()
        while cursor not in seen_cursors and self.random() < 0.9:
            seen_cursors.add(cursor)
            records = [self.activity_record() for _ in range(self.randint(1, 4))]
            data = self.mostly(
                records,
                [],
                None,
                "[1]",
                [None, 3, '{"id":"x"}', [records[0]], *records],
                share=0.85,
            )
            page = _drop_absent_fields(
                data=data,
                has_more=self.one_of(True, True, True, False, "true", 1, ABSENT),
            )
            rows += self.attempts(org_id, "activity", lead_id, cursor, page, 0.95)
            cursor = (
                records[-1].get("activity_at") or records[-1].get("date_created") or ""
            )
        return rows

    def run(self, run_id: int) -> tuple:
        def generate_date_string() -> str | None:
            return self.mostly(
                f"2025-08-{self.randint(1, 26):02}",
                "",
                None,
                None,
                "2025-02-30",
                "2025-8-1",
                share=0.4,
            )

        def generate_numeric_string() -> str | None:
            return self.mostly(
                None,
                "",
                "0",
                "0",
                "-5",
                "007",
                "150",
                "1234567890",
                "+1",
                "1.5",
                " 1",
                "1\n",
                "٣",
            )

        return (
            run_id,
            self.org(),
            self.instant(),
            *(generate_date_string() for _ in range(2)),
            *(generate_numeric_string() for _ in range(3)),
            self.mostly(None, "true", "false", "True"),
            self.mostly("", "json", "parquet", "Parquet"),
            self.one_of("https://crm.example/api//", "", None, "/"),
            self.one_of("/lake", "/lake//", "/", "", None),
        )

    def update(self, update_id: int) -> tuple:
        object_type = self.mostly("lead", "Lead", "contact", None)
        return (
            update_id,
            self.org(),
            self.lead_id(),
            object_type,
            self.mostly(self.instant(), None, share=0.9),
            "user",
        )

    def contact(self) -> dict | None:
        edge_cases = " A@X ", "a@x", "É@x", "é@x", "none", None
        emails = [self.mostly(f"{self.randrange(25)}@x", *edge_cases) for _ in range(2)]
        return self.mostly(
            {"id": "c", "emails": self.mostly(emails, None, [], share=0.8)},
            None,
            share=0.9,
        )

    def lead(self, lead_id: str) -> tuple:
        return (
            lead_id,
            self.org(),
            "name",
            self.one_of("Won", "Lost", "lost", None),
            self.one_of("list", "List", None),
            "user",
            None,
            self.time_text(),
            self.time_text(),
            self.mostly([self.contact(), self.contact()], None, []),
            [],
            self.maybe_broken(
                self.text(dict(self.sample(list(_CUSTOM_FIELDS.items()), 4))), share=0.7
            ),
        )

    def activity(self, index: int) -> tuple:
        return (
            f"act_{index}",
            self.lead_id(),
            self.one_of("Call", "Email", "SMS", "Note", "Meeting", "call", "", None),
            self.time_text(),
            self.time_text(),
            None,
            self.one_of("user", None),
            self.one_of("inbound", "outbound", "Inbound", None),
            "sent",
            self.one_of(None, 0, 30, -5),
            self.one_of(None, "", 'a "b"\\\r\n\u2028\x00😀'),
            self.one_of(None, {}, {"subject": ""}),
            self.one_of(
                None,
                [],
                [None],
                [{"filename": "a"}, {"filename": "b", "size_bytes": 5}],
            ),
        )

    def landed(self, record: dict) -> tuple:
        ingested_at = self.instant()
        ingest_date = ingested_at.date() + timedelta(self.mostly(0, -1, 3, share=0.9))
        return (
            self.org(),
            ingested_at,
            ingest_date,
            self.maybe_broken(self.text(record), 0.88),
        )

    def event(self, event_id: int) -> tuple:
        occurred_at = self.instant()
        delay = (
            timedelta(hours=self.one_of(0, 0, 1, -1, 72))
            + self.one_of(0, 1) * MICROSECOND
        )
        return (
            event_id,
            self.org(),
            self.one_of("lead", "lead", "activity", "Lead"),
            self.choice(LEAD_IDS),
            self.lead_id(),
            self.mostly(
                "updated",
                "deleted",
                "Deleted",
                self.mostly("created", "merged"),
                share=0.5,
            ),
            occurred_at,
            occurred_at + delay,
            None,
            self.lead_id(),
            self.one_of(None, "{", "{}"),
        )

    def log_entry(self) -> tuple:
        timestamp = self.mostly(
            datetime(2024, 1, self.randint(10, 12)) - self.one_of(0, 1) * MICROSECOND,
            None,
        )
        user_id = self.mostly(self.randrange(90), None, share=0.9)
        return (
            self.randrange(200),
            timestamp,
            user_id,
            self.one_of("signup", "signup", "view", None),
            1.0,
            "{}",
        )


def _drop_absent_fields(**fields: object) -> dict:
    return {name: value for name, value in fields.items() if value is not ABSENT}
