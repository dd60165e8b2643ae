"""A small synthetic data set that covers the data quality issues found in raw telemetry.

Values are sampled from short lists, so ties, adjacent intervals and duplicate keys are common. Timestamps span
New Year, a season boundary and a daylight-saving gap, and some have microseconds. Player 1 is a skewed key with
a third of all rows. The corrupted text in this module is synthetic test data.
"""

import csv
import io
import json
import random
from collections.abc import Callable
from datetime import datetime, timedelta

from playtally.sources.schema import (
    GAME_EVENTS,
    PURCHASES,
    SESSIONS,
    TEAM_MEMBERSHIPS,
    WEBSHOP_PURCHASES,
    Table,
)
from tests.support import parse_timestamp

SKEWED_PLAYER_ID = 1

_DAYS = [
    "2024-12-31",
    "2025-01-01",
    "2025-01-02",
    "2025-01-07",
    "2025-01-08",
    "2025-01-31",
    "2025-03-01",
    "2025-03-09",
]
_OFFSETS_SEC = [0, 0, 0.000001, 1800, 3600, 5400.5, 9000, 43200, 84600, 86399.999999]
_DURATIONS_SEC = [-5, 0, 10, 59, 1800, 1800, 3600, 3601, 86400, 200_000]
_TIME_ZONES = [
    "UTC+0",
    "UTC-8",
    "UTC+14",
    "UTC-05",
    "UTC+9",
    "UTC+15",
    "utc+1",
    "UTC+5:30",
    "UTC+1\n",
    "",
    None,
]
_COUNTRIES = ["US", "us ", " DE", "NA", "", "unknown"]
_TEXTS = [
    "",
    " padded ",
    'say "hi", twice',
    "back\\slash\\",
    "line\nbreak",
    "carriage\r\nreturn\r",
    "霧🎁",
    "\\N",
    '"',
]
_METADATA = [
    '{"a": 1, "b": "1", "c": null, "d": [1], "e": {"x": 1, "x": 2}, "f": true}',
    '{"a": 1, "a": "again"}',
    ' {\n"A" : 1.5e3, "": false} ',
    '{"a": "{\\"quoted\\": [true]}", "\\u0062": "true"}',
    "{}",
    '{"a": 1} trailing',
    '{"a": 1}{"b": 2}',
    '{"a": "cut',
    "{'a': 1}",
    "[1]",
    "null",
    '"text"',
    *_TEXTS,
]
_CATALOG = [
    {
        "sku": "coins",
        "product_type": "CoinPack",
        "list_price_eur": 19.99,
        "soft_grant": 500,
        "hard_grant": 0,
    },
    {
        "sku": "gems",
        "product_type": "GemPack",
        "list_price_eur": 1.125,
        "soft_grant": 0,
        "hard_grant": 15,
    },
    *(
        {"sku": f"cape_{name}", "product_type": "Skin", "list_price_eur": 1.135}
        for name in "aBcdé"
    ),
]


class _EdgeCaseGenerator(random.Random):
    def maybe(self, value: object) -> object:
        return None if self.random() < 0.08 else value

    def player(self) -> int:
        return SKEWED_PLAYER_ID if self.random() < 1 / 3 else self.randint(2, 33)

    def time(self) -> datetime:
        return parse_timestamp(self.choice(_DAYS)) + timedelta(
            seconds=self.choice(_OFFSETS_SEC)
        )

    def received(self, event_time: datetime) -> datetime:
        return event_time + timedelta(
            seconds=self.choice(
                [-0.5, 0, 60, 3600.5, 3601, 86400, 86400.5, 86401, 40 * 86400]
            )
        )

    def holed(self, row: dict, *non_null_columns: str) -> dict:
        return {
            name: value if name in non_null_columns else self.maybe(value)
            for name, value in row.items()
        }

    def with_copies(self, make_row: Callable[[int], dict], count: int) -> list[dict]:
        rows = [make_row(row_id) for row_id in range(1, count + 1)]
        rows += self.choices(rows, k=count // 5) + [rows[0]] * (count // 5)
        self.shuffle(rows)
        return rows

    def profile(self, row_id: int) -> dict:
        return {
            "player_id": row_id,
            "created_at_utc": self.choice(
                [
                    self.time(),
                    parse_timestamp("2024-12-31"),
                    parse_timestamp("2025-05-31"),
                    parse_timestamp("2025-07-01"),
                ]
            ),
            "country_code": self.choice(_COUNTRIES),
            "platform": self.choice(["Android", "iOS", ""]),
            "acquisition_channel": self.choice(["organic", "ads", None]),
            "acquisition_campaign": self.choice(["", "Spring", "spring", None]),
            "time_zone": self.choice(_TIME_ZONES),
        }

    def team(self, row_id: int) -> dict:
        disbanded_at = self.choice([None, self.time()])
        return {
            "team_id": row_id,
            "created_at_utc": self.time(),
            "disbanded_at_utc": disbanded_at,
            "tier_level": 1,
            "max_members": 2,
        }

    def membership(self, row_id: int) -> dict:
        player_id = self.player()
        return {
            "membership_id": row_id,
            "player_id": player_id,
            "team_id": player_id // 2 + self.randint(0, 2),
            "joined_at_utc": self.time(),
            "left_at_utc": self.choice([None, self.time(), self.time()]),
            "is_leader": self.choice([0, 1, 1, 2]),
        }

    def session(self, row_id: int) -> dict:
        start_time = self.time()
        duration_sec = self.choice(_DURATIONS_SEC)
        row = {
            "session_id": self.randint(1, 200),
            "player_id": self.player(),
            "session_start_utc": start_time,
            "session_end_utc": start_time + timedelta(seconds=duration_sec),
            "duration_sec": duration_sec,
            "client_version": self.choice(["2.0.0", "2.1.0"]),
            "build_number": "04100",
            "country_code": self.choice(_COUNTRIES),
            "platform": self.choice(["Android", "iOS"]),
            "entry_point": self.choice(_TEXTS[:4]),
            "season_id": self.choice([0, 1, 2, 4]),
            "received_at": self.received(start_time)
            + timedelta(microseconds=2 * row_id),
        }
        return self.holed(row, "session_id", "received_at")

    def event(self, row_id: int) -> dict:
        event_time = self.time()
        row = {
            "event_id": row_id,
            "player_id": self.player(),
            "session_id": self.maybe(self.randint(1, 210)),
            "event_time_utc": event_time,
            "event_type": self.choice(
                [
                    "match_start",
                    "MATCH_START",
                    "match_end",
                    "Match_End",
                    "level_up",
                    "shop_open",
                    "purchase",
                ]
            ),
            "game_mode": self.choice(["solo", "Solo"]),
            "match_outcome": self.choice(["win", "win", "WIN", "loss", "draw"]),
            "level": self.randint(1, 4),
            "match_id": event_time.day + self.randint(0, 1),
            "soft_delta": self.choice([-30, 0, 20]),
            "soft_currency_purchased": self.choice([0, 0, 30]),
            "hard_delta": self.choice([-1, 0, 0, 2]),
            "metadata_json": self.choice(_METADATA),
            "received_at": self.received(event_time),
        }
        return self.holed(row, "event_id", "received_at")

    def purchase(self, row_id: int) -> dict:
        purchase_time = self.time()
        product = self.choice(_CATALOG)
        row = {
            "purchase_id": row_id,
            "player_id": self.player(),
            "session_id": self.maybe(self.randint(1, 210)),
            "purchase_time_utc": purchase_time,
            "product_id": self.choice([f"prod_{product['sku']}"] * 5 + ["prod_COINS"]),
            "product_type": product["product_type"],
            "currency_code": "EUR",
            "price_local": 1,
            "price_eur": self.choice([1999, 112, 114, 0, -112]),
            "quantity": self.choice([1, 3]),
            "grants_soft_amount": product.get("soft_grant"),
            "grants_hard_amount": product.get("hard_grant"),
            "platform": self.choice(["Android", ""]),
            "country_code": self.choice(_COUNTRIES[:2]),
            "received_at": self.received(purchase_time),
        }
        return self.holed(row, "purchase_id", "received_at")

    def assignment(self, row_id: int) -> dict:
        experiment = self.choice(["shop", "Shop", "no|control"])
        variants = (
            ["holdout"]
            if experiment == "no|control"
            else ["Control", "control", "A", "a", "B", "B "]
        )
        return {
            "experiment_name": experiment,
            "player_id": self.player(),
            "variant": self.choice(variants),
            "assigned_at_utc": self.time(),
        }

    def ranked_event(self, row_id: int) -> dict:
        session_fields = {
            "session_start_utc": self.time(),
            "country_code": self.choice(_COUNTRIES),
            "platform": "iOS",
        }
        return self.event(row_id) | self.holed(session_fields)

    def review(self, row_id: int) -> dict:
        verdict = self.choice(["clean", "clean", "bot", "cheat", "unheard of", None])
        return {
            "review_id": row_id,
            "player_id": self.player(),
            "reviewed_at_utc": self.time(),
            "verdict": verdict,
        }

    def web_purchase(self, row_id: int) -> dict:
        return {
            name: value
            for name, value in self.purchase(row_id).items()
            if name in WEBSHOP_PURCHASES.columns
        }

    def session_report(self, row_id: int) -> dict:
        row = {
            "player_id": self.player(),
            "local_start": self.time(),
            "duration_sec": self.choice(_DURATIONS_SEC),
        }
        return {
            "session_id": row_id,
            "time_zone": self.choice(_TIME_ZONES),
            "build_number": "007",
            **self.holed(row),
        }

    def match_report(self, row_id: int) -> dict:
        row = {
            "player_id": self.player(),
            "session_id": row_id,
            "started_at_utc": self.time(),
            "ended_at_utc": self.time(),
            "game_mode": "duo",
            "outcome": "win",
            "soft_reward": 7,
            "leveled_up": self.choice([0, 1, 2]),
        }
        return {"match_id": row_id, **self.holed(row)}

    def receipt(self, row_id: int) -> dict:
        sku = self.choice(["coins", "gems", "cape_a", "COINS", " gems", ""])
        row = {
            "player_id": self.player(),
            "session_id": row_id,
            "purchase_time_utc": self.time(),
            "sku": sku,
        }
        return {"purchase_id": row_id, **self.holed(row)}

    def uploaded_values(self, table: Table, row: dict) -> dict:
        def to_raw_value(value: object) -> object:
            if isinstance(value, datetime):
                text = value.isoformat(timespec="seconds")
                malformed_timestamps = [
                    f"{text}+09:00",
                    f"{text}.5Z",
                    text.replace("T", " "),
                    "2025-02-30T10:00:00Z",
                    "2025-01-01T24:00:00Z",
                ]
                return self.choice(
                    [f"{text}Z"] * 20 + [text] * 5 + malformed_timestamps
                )
            return (
                self.choice(["12", " 12", 1.0, 2**63, -(2**63), True, "n/a", [1]])
                if self.random() < 0.03
                else value
            )

        return {name: to_raw_value(row[name]) for name in table.as_uploaded().columns}

    def line(self, row_id: int) -> dict:
        feeds = [
            (SESSIONS, self.session),
            (PURCHASES, self.purchase),
            (GAME_EVENTS, self.event),
            (TEAM_MEMBERSHIPS, self.membership),
        ]
        table, make_row = self.choice(feeds)
        values = self.uploaded_values(table, make_row(self.randint(60, 100)))
        if table is SESSIONS:
            buffer = io.StringIO()
            writer = csv.writer(
                buffer,
                quoting=self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
                lineterminator="",
            )
            writer.writerow(values if self.random() < 0.05 else values.values())
            text = buffer.getvalue()
        else:
            names = [
                name
                for name in values
                if self.random() > (0.4 if name in table.defaults else 0.01)
            ]
            text = json.dumps(
                {"extra": {"quantity": 9}}
                | {name: values[name] for name in self.sample(names, len(names))}
            )
        malformed_lines = [
            None,
            "",
            "junk",
            text[: self.randrange(len(text))],
            f"{text},1",
            f"{text}]",
            f"[{text}]",
            f" {text} ",
        ]
        return {
            "line_id": row_id,
            "feed": table.name,
            "file_name": "upload",
            "line_text": self.choice([text] * 25 + malformed_lines),
        }


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate the rows of every table, keyed by table name."""
    generator = _EdgeCaseGenerator(seed)
    players = [generator.profile(row_id) for row_id in range(1, 31)]
    players[0] |= {
        "created_at_utc": parse_timestamp("2024-12-31"),
        "time_zone": "UTC-8",
    }
    return {
        "players": [*players, generator.profile(99)],
        "teams": [generator.team(row_id) for row_id in [*range(1, 17), 40]],
        "team_memberships": [generator.membership(row_id) for row_id in range(1, 81)],
        "sessions": generator.with_copies(generator.session, 300),
        "game_events": generator.with_copies(generator.event, 700),
        "purchases": generator.with_copies(generator.purchase, 200),
        "experiment_assignments": generator.with_copies(generator.assignment, 130),
        "product_catalog": _CATALOG,
        "session_reports": generator.with_copies(generator.session_report, 80),
        "match_reports": generator.with_copies(generator.match_report, 120),
        "store_receipts": generator.with_copies(generator.receipt, 60),
        "landing_lines": [generator.line(row_id) for row_id in range(1, 601)],
        "ranked_events": generator.with_copies(generator.ranked_event, 500),
        "account_reviews": generator.with_copies(generator.review, 60),
        "offer_assignments": generator.with_copies(generator.assignment, 60),
        "webshop_purchases": generator.with_copies(generator.web_purchase, 100),
    }
