"""Feed specifications: columns in file order, types, keys and cleaning rules."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Feed:
    """Everything the pipeline needs to know about one landing feed.

    ``columns`` is the CSV column order; ``types`` maps the non-text columns to
    ``timestamp``, ``date`` or ``double``. ``key`` is the de-duplication key and
    ``order`` the columns that pick the kept row (ascending, NULLs last).
    ``event`` is the column that decides the day partition and the load mark.
    """

    name: str
    cells_table: str
    columns: tuple[str, ...]
    types: dict[str, str]
    key: tuple[str, ...]
    order: tuple[str, ...]
    event: str
    lowercase: tuple[str, ...] = ()
    defaults: dict[str, str] = field(default_factory=dict)
    typed_table: str = ""
    raw_table: str = ""
    source_table: str = ""

    def kind(self, column: str) -> str:
        """``string``, ``timestamp``, ``date`` or ``double``."""
        return self.types.get(column, "string")

    @property
    def text_columns(self) -> tuple[str, ...]:
        return tuple(c for c in self.columns if self.kind(c) == "string")

    def ddl(self, *, text: bool = False) -> str:
        """Spark DDL of the declared schema; ``text=True`` makes every column STRING."""
        return ", ".join(f"{c} {'string' if text else self.kind(c)}" for c in self.columns)


LEADS = Feed(
    name="leads",
    cells_table="lead_rows",
    columns=("lead_id", "created_at", "channel", "source", "campaign"),
    types={"created_at": "timestamp"},
    key=("lead_id",),
    order=("created_at", "channel", "source", "campaign"),
    event="created_at",
    lowercase=("channel",),
    defaults={"source": "Unknown"},
    typed_table="leads_pq",
    raw_table="src_leads",
    source_table="leads_src",
)

MESSAGES = Feed(
    name="messages",
    cells_table="message_rows",
    columns=("msg_id", "lead_id", "channel", "msg_ts", "from_side"),
    types={"msg_ts": "timestamp"},
    key=("msg_id",),
    order=("msg_ts", "lead_id", "channel", "from_side"),
    event="msg_ts",
    lowercase=("channel",),
    typed_table="messages_pq",
    raw_table="src_messages",
    source_table="messages_src",
)

APPOINTMENTS = Feed(
    name="appointments",
    cells_table="booking_rows",
    columns=("booking_id", "lead_id", "booked_ts", "status", "service", "revenue"),
    types={"booked_ts": "timestamp", "revenue": "double"},
    key=("booking_id",),
    order=("booked_ts", "lead_id", "status", "service", "revenue"),
    event="booked_ts",
    typed_table="appointments_pq",
    raw_table="src_appointments",
    source_table="appointments_src",
)

ADS_SPEND = Feed(
    name="ads_spend",
    cells_table="spend_rows",
    columns=("campaign", "dt", "spend"),
    types={"dt": "date", "spend": "double"},
    key=("campaign", "dt"),
    order=("spend",),
    event="dt",
    typed_table="ads_spend_pq",
    raw_table="src_ads_spend",
    source_table="ads_spend_src",
)

FEEDS: dict[str, Feed] = {f.name: f for f in (LEADS, MESSAGES, APPOINTMENTS, ADS_SPEND)}

CALENDAR_COLUMNS = ("event_date", "y", "m", "d")


def feed(name: str) -> Feed:
    """The spec of a feed by name; unknown names are rejected."""
    try:
        return FEEDS[name]
    except KeyError:
        raise ValueError(f"unknown feed {name!r}; expected one of {sorted(FEEDS)}") from None
