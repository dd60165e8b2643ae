"""Schemas and constraints of the telemetry tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

LONG = "bigint"
DOUBLE = "double"
TEXT = "string"
TIME = "timestamp_ntz"


@dataclass(frozen=True)
class Table:
    """A table definition. Timestamps are timezone-naive and in UTC unless the column name says otherwise.

    Attributes:
        columns: Column names and Spark types, in order.
        not_null: Required columns besides the primary key.
        defaults: Default values for omitted columns. An explicit null stays null.
        parents: Maps each foreign key column to the referenced table, whose primary key has the same name.
        time_column: For fact tables, the timestamp column whose date partitions the stored table.
    """

    name: str
    columns: Mapping[str, str]
    primary_key: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()
    defaults: Mapping[str, int] = field(default_factory=dict)
    parents: Mapping[str, str] = field(default_factory=dict)
    time_column: str | None = None

    @property
    def required(self) -> tuple[str, ...]:
        """All columns that must not be null."""
        return self.primary_key + self.not_null

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    def as_uploaded(self) -> "Table":
        """Return the definition as clients upload it, without the `received_at` column that the collector adds."""
        return replace(
            self,
            columns={
                name: data_type
                for name, data_type in self.columns.items()
                if name != "received_at"
            },
        )

    def extended(self, **columns: str) -> "Table":
        """Return a copy of the definition with `columns` appended."""
        return replace(self, columns={**self.columns, **columns})


PLAYERS = Table(
    "players",
    {
        "player_id": LONG,
        "created_at_utc": TIME,
        "country_code": TEXT,
        "platform": TEXT,
        "device_model": TEXT,
        "os_version": TEXT,
        "acquisition_channel": TEXT,
        "acquisition_campaign": TEXT,
        "language_code": TEXT,
        "time_zone": TEXT,
    },
    primary_key=("player_id",),
    not_null=("created_at_utc", "country_code", "platform"),
)

TEAMS = Table(
    "teams",
    {
        "team_id": LONG,
        "created_at_utc": TIME,
        "disbanded_at_utc": TIME,
        "tier_level": LONG,
        "max_members": LONG,
    },
    primary_key=("team_id",),
    not_null=("created_at_utc", "tier_level", "max_members"),
)

TEAM_MEMBERSHIPS = Table(
    "team_memberships",
    {
        "membership_id": LONG,
        "player_id": LONG,
        "team_id": LONG,
        "joined_at_utc": TIME,
        "left_at_utc": TIME,
        "is_leader": LONG,
    },
    primary_key=("membership_id",),
    not_null=("player_id", "team_id", "joined_at_utc", "is_leader"),
    defaults={"is_leader": 0},
    parents={"player_id": "players", "team_id": "teams"},
)

SESSIONS = Table(
    "sessions",
    {
        "session_id": LONG,
        "player_id": LONG,
        "session_start_utc": TIME,
        "session_end_utc": TIME,
        "duration_sec": LONG,
        "client_version": TEXT,
        "build_number": TEXT,
        "country_code": TEXT,
        "platform": TEXT,
        "entry_point": TEXT,
        "season_id": LONG,
        "received_at": TIME,
    },
    primary_key=("session_id",),
    not_null=("player_id", "session_start_utc"),
    parents={"player_id": "players"},
    time_column="session_start_utc",
)

GAME_EVENTS = Table(
    "game_events",
    {
        "event_id": LONG,
        "player_id": LONG,
        "session_id": LONG,
        "event_time_utc": TIME,
        "event_type": TEXT,
        "game_mode": TEXT,
        "match_outcome": TEXT,
        "level": LONG,
        "match_id": LONG,
        "soft_delta": LONG,
        "soft_currency_purchased": LONG,
        "hard_delta": LONG,
        "metadata_json": TEXT,
        "received_at": TIME,
    },
    primary_key=("event_id",),
    not_null=("player_id", "event_time_utc", "event_type"),
    parents={"player_id": "players", "session_id": "sessions"},
    time_column="event_time_utc",
)

# Despite its name, price_eur holds cents.
PURCHASES = Table(
    "purchases",
    {
        "purchase_id": LONG,
        "player_id": LONG,
        "session_id": LONG,
        "purchase_time_utc": TIME,
        "product_id": TEXT,
        "product_type": TEXT,
        "currency_code": TEXT,
        "price_local": LONG,
        "price_eur": LONG,
        "quantity": LONG,
        "grants_soft_amount": LONG,
        "grants_hard_amount": LONG,
        "platform": TEXT,
        "country_code": TEXT,
        "received_at": TIME,
    },
    primary_key=("purchase_id",),
    not_null=(
        "player_id",
        "purchase_time_utc",
        "product_id",
        "product_type",
        "currency_code",
        "price_local",
        "price_eur",
        "quantity",
    ),
    defaults={"quantity": 1},
    parents={"player_id": "players", "session_id": "sessions"},
    time_column="purchase_time_utc",
)

EXPERIMENT_ASSIGNMENTS = Table(
    "experiment_assignments",
    {
        "experiment_name": TEXT,
        "player_id": LONG,
        "variant": TEXT,
        "assigned_at_utc": TIME,
    },
    primary_key=("experiment_name", "player_id"),
    not_null=("variant", "assigned_at_utc"),
    parents={"player_id": "players"},
)

PRODUCT_CATALOG = Table(
    "product_catalog",
    {
        "sku": TEXT,
        "product_type": TEXT,
        "list_price_eur": DOUBLE,
        "soft_grant": LONG,
        "hard_grant": LONG,
    },
)

SESSION_REPORTS = Table(
    "session_reports",
    {
        "session_id": LONG,
        "player_id": LONG,
        "local_start": TIME,
        "time_zone": TEXT,
        "duration_sec": LONG,
        "client_version": TEXT,
        "build_number": TEXT,
        "entry_point": TEXT,
    },
)

MATCH_REPORTS = Table(
    "match_reports",
    {
        "match_id": LONG,
        "player_id": LONG,
        "session_id": LONG,
        "started_at_utc": TIME,
        "ended_at_utc": TIME,
        "game_mode": TEXT,
        "outcome": TEXT,
        "soft_reward": LONG,
        "leveled_up": LONG,
    },
)

STORE_RECEIPTS = Table(
    "store_receipts",
    {
        "purchase_id": LONG,
        "player_id": LONG,
        "session_id": LONG,
        "purchase_time_utc": TIME,
        "sku": TEXT,
    },
)

LANDING_LINES = Table(
    "landing_lines",
    {"line_id": LONG, "feed": TEXT, "file_name": TEXT, "line_text": TEXT},
)

# Events from the ranked servers, denormalized with their session attributes.
RANKED_EVENTS = Table(
    "ranked_events",
    {
        **GAME_EVENTS.columns,
        "session_start_utc": TIME,
        "duration_sec": LONG,
        "client_version": TEXT,
        "country_code": TEXT,
        "platform": TEXT,
        "entry_point": TEXT,
    },
)

ACCOUNT_REVIEWS = Table(
    "account_reviews",
    {"review_id": LONG, "player_id": LONG, "reviewed_at_utc": TIME, "verdict": TEXT},
)

OFFER_ASSIGNMENTS = Table("offer_assignments", EXPERIMENT_ASSIGNMENTS.columns)

WEBSHOP_PURCHASES = Table(
    "webshop_purchases",
    {
        "purchase_id": LONG,
        "player_id": LONG,
        "purchase_time_utc": TIME,
        "product_id": TEXT,
        "price_eur": LONG,
        "received_at": TIME,
    },
)

# Tables with declared constraints, in foreign key dependency order (parents first).
WAREHOUSE_TABLES = (
    PLAYERS,
    TEAMS,
    TEAM_MEMBERSHIPS,
    SESSIONS,
    GAME_EVENTS,
    PURCHASES,
    EXPERIMENT_ASSIGNMENTS,
)
FEED_TABLES = (
    PRODUCT_CATALOG,
    SESSION_REPORTS,
    MATCH_REPORTS,
    STORE_RECEIPTS,
    LANDING_LINES,
)
TABLES = {table.name: table for table in WAREHOUSE_TABLES + FEED_TABLES}
# Tables of the game's auxiliary services, read only by the jobs for those services.
SERVICE_TABLES = (RANKED_EVENTS, ACCOUNT_REVIEWS, OFFER_ASSIGNMENTS, WEBSHOP_PURCHASES)
