"""Build the issue register."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from worktally.config import BLOCKED
from worktally.functions.issue import in_state
from worktally.operators.comments import LAST_COMMENT_RENAMES
from worktally.operators.issues import ISSUE_COLUMNS
from worktally.operators.relations import attach_relations

REGISTER_COLUMNS = (*ISSUE_COLUMNS, *LAST_COMMENT_RENAMES.values(), "RELACIONES")


def attach_last_comment(issues: DataFrame, last_comments: DataFrame) -> DataFrame:
    """Add the time, author and text of the latest comment to blocked issues; all others get nulls.

    ``last_comments`` has at most one row per issue, so an issue with many comments does not skew the join.
    """
    comments = last_comments.withColumnRenamed("CLAVE", "commented_key")
    join_condition = (col("CLAVE") == col("commented_key")) & in_state(BLOCKED)
    return issues.join(comments, join_condition, "left").drop("commented_key")


def issue_register(issues: DataFrame, last_comments: DataFrame) -> DataFrame:
    """Return ``REGISTER_COLUMNS`` for each issue, followed by ``source_pos``, the published register's sort key."""
    return attach_last_comment(attach_relations(issues), last_comments).select(
        *REGISTER_COLUMNS, "source_pos"
    )
