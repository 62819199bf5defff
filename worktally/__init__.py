"""Portfolio reports and analytics for issue-tracker exports, built on Apache Spark."""

from worktally.config import Settings, Vocabulary
from worktally.session import build_session
from worktally.sources.results import read_result

__all__ = ["Settings", "Vocabulary", "build_session", "read_result"]
