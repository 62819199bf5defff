"""Cleaned views of an export, shared across jobs."""

import logging
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from worktally.config import BLOCKED, DEFAULT_SETTINGS, VOCABULARY_ONLY, Settings
from worktally.operators import issues, versions
from worktally.operators.comments import parse_comment_log
from worktally.operators.keyed import bloom_filter_by_keys
from worktally.sources.export import Export

logger = logging.getLogger(__name__)


class Tracker:
    """Lazy, typed views of a raw or prepared export. Input files are listed once, so all views share one snapshot."""

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = VOCABULARY_ONLY
    ):
        if not isinstance(settings, Settings):
            raise ValueError("Settings are required")
        if settings is DEFAULT_SETTINGS:
            logger.warning(
                "No settings were given; reporting on %s as of %s",
                settings.category,
                settings.as_of,
            )
        self.export = Export(spark, folder)
        self.settings = settings

    @cached_property
    def projects(self) -> DataFrame:
        """All projects in the catalog, with their categories."""
        return issues.project_list(self.export.catalog("projects"))

    @cached_property
    def portfolio_projects(self) -> DataFrame:
        """The projects in the configured reporting category."""
        return issues.projects_in_category(self.projects, self.settings.category)

    @cached_property
    def flat_rows(self) -> DataFrame:
        """All exported rows, flattened to report column names, before type casting."""
        return issues.flatten(self.export.table("issues"))

    @cached_property
    def cleaned_rows(self) -> DataFrame:
        """All exported rows, cleaned but not deduplicated. An issue fetched twice appears twice."""
        return issues.clean(self.flat_rows, self.settings.vocabulary)

    @cached_property
    def issues(self) -> DataFrame:
        """One cleaned row per issue, across all projects."""
        if self.export.prepared:
            return self.export.prepared.issues_in(self.settings.vocabulary)
        return issues.deduplicate_issues(self.cleaned_rows)

    @cached_property
    def portfolio(self) -> DataFrame:
        """One cleaned row per portfolio issue. Other projects are filtered out before the shuffle."""
        if self.export.prepared:
            return self.in_portfolio(self.issues)
        return issues.deduplicate_issues(self.in_portfolio(self.cleaned_rows))

    @cached_property
    def comments(self) -> DataFrame:
        """The parsed comment log, including duplicates and rows with unparseable timestamps."""
        return parse_comment_log(self.export.table("issue_comments"))

    @cached_property
    def comments_on_blocked(self) -> DataFrame:
        """Comments on blocked portfolio issues, Bloom-filtered to avoid a shuffle. May include false positives."""
        issue_rows = self.issues if self.export.prepared else self.cleaned_rows
        return bloom_filter_by_keys(
            self.comments,
            self.in_portfolio(issues.issues_in_state(issue_rows, BLOCKED)),
        )

    @cached_property
    def updates(self) -> DataFrame:
        """The cleaned issue versions received after the export, including duplicates."""
        return versions.clean_updates(
            self.export.table("issue_updates"), self.settings.vocabulary
        )

    def in_portfolio(self, df: DataFrame) -> DataFrame:
        """Filter to the rows whose ``SOLUCION`` is a portfolio project."""
        return issues.issues_in_projects(df, self.portfolio_projects)
