"""Issue tracker vocabulary and run configuration."""

from dataclasses import dataclass, replace
from datetime import UTC, date, datetime, timedelta

# State groups shown in the reports.
BACKLOG = "BACKLOG"
BLOCKED = "BLOQUEADA"
CLOSED = "CERRADA"
ACTIVE = "EN_CURSO"
STATES = (BACKLOG, BLOCKED, CLOSED, ACTIVE)

# Tombstone state for an issue version that records a deletion.
DELETED = "DELETED"


@dataclass(frozen=True)
class Vocabulary:
    """The tracker's names for phases, statuses, types and links. All are matched exactly."""

    phases: tuple[str, ...] = ("APS", "RP", "PRE", "IMP", "ARR", "CON", "EXT", "PN3")
    backlog_status: str = "Abierta"
    closed_status: str = "Cerrada"
    blocked_status: str = "Pdte. Información"
    task_type: str = "Tarea general"
    milestone_subtype: str = "Hito"
    blocking_label: str = "Depende de"

    def __post_init__(self) -> None:
        object.__setattr__(self, "phases", tuple(self.phases))


@dataclass(frozen=True)
class Settings:
    """Run configuration. Jobs never read the system clock, so the same settings and inputs give the same results.

    Attributes:
        category: The project category that defines the portfolio.
        as_of: The reference timestamp used as the current time. Its UTC date is ``today``.
        look_back_days: The lookback window for recent comments, in days before ``as_of``.
        exported_at: The timestamp of the full export. Required only by jobs that replay history.
        vocabulary: The tracker's names for phases, statuses, types and links.
    """

    category: str
    as_of: datetime
    look_back_days: int = 14
    exported_at: datetime | None = None
    vocabulary: Vocabulary = Vocabulary()

    def __post_init__(self) -> None:
        if not self.category:
            raise ValueError("category is required")
        if not _is_aware_datetime(self.as_of):
            raise ValueError("as_of is required, as a datetime with a time zone")
        if not isinstance(self.look_back_days, int) or self.look_back_days < 0:
            raise ValueError("look_back_days must be a whole number of days, 0 or more")
        if self.exported_at is not None and not _is_aware_datetime(self.exported_at):
            raise ValueError("exported_at must be a datetime with a time zone")
        if self.exported_at is not None and self.exported_at > self.as_of:
            raise ValueError("exported_at must not be later than as_of")

    @property
    def today(self) -> date:
        return self.as_of.astimezone(UTC).date()

    @property
    def comment_cutoff(self) -> datetime:
        """The inclusive start of the lookback window for recent comments."""
        return self.as_of.astimezone(UTC) - timedelta(days=self.look_back_days)

    @property
    def history_start(self) -> datetime:
        """The earliest timestamp for which issue state is known."""
        if self.exported_at is None:
            raise ValueError("exported_at is required to replay history")
        return self.exported_at.astimezone(UTC)


def _is_aware_datetime(value: object) -> bool:
    return isinstance(value, datetime) and value.tzinfo is not None


# Used, with a warning, when a job is called without settings. Fixed timestamps keep those runs reproducible.
DEFAULT_SETTINGS = Settings(
    category="ROLLOUT",
    as_of=datetime(2024, 2, 10, 12, tzinfo=UTC),
    exported_at=datetime(2024, 1, 13, tzinfo=UTC),
)

# For jobs that take no settings because their results do not depend on the category or time.
VOCABULARY_ONLY = replace(DEFAULT_SETTINGS)
