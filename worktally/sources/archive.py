"""A typed, deduplicated archive of the comment log, partitioned by month."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from worktally.files import Location
from worktally.functions.measures import month_label
from worktally.operators.comments import parse_comment_log, filter_valid, filter_invalid
from worktally.sources.arrivals import iter_pending_batches
from worktally.sources.stored import StoredTable

CONTENT_SCHEMA = "author_login string, AUTOR_COMENTARIO string, COMENTARIO string"
ARCHIVE_SCHEMA = f"comment_id bigint, CLAVE string, MES string, FECHA_COMENTARIO timestamp, {CONTENT_SCHEMA}"
QUARANTINE_SCHEMA = f"comment_id bigint, CLAVE string, created string, {CONTENT_SCHEMA}"


class CommentArchive:
    """Comments partitioned by UTC creation month, with a quarantine table for unparseable timestamps."""

    def __init__(self, root: Location):
        self.months = StoredTable(
            root / "months", StructType.fromDDL(ARCHIVE_SCHEMA), part_by="MES"
        )
        self.quarantine = StoredTable(
            root / "quarantine", StructType.fromDDL(QUARANTINE_SCHEMA)
        )

    def take_in(self, source_df: DataFrame, max_batches: int) -> None:
        """Ingest comments that are not stored yet. Each batch writes only to month partitions that have new rows."""
        for batch_df, commit_metadata in iter_pending_batches(
            self.months, source_df, "comment_id", max_batches
        ):
            comments_df = parse_comment_log(batch_df).withColumnRenamed(
                "login", "author_login"
            )
            # Record the metadata with the second commit, so a failure between the two replays both.
            self.quarantine.append_new(
                self.quarantine.last_batch + 1,
                filter_invalid(comments_df),
                "comment_id",
            )
            valid_df = filter_valid(comments_df).withColumn(
                "MES", month_label(col("FECHA_COMENTARIO"))
            )
            self.months.append_new(
                self.months.last_batch + 1, valid_df, "comment_id", commit_metadata
            )

    def read(self) -> DataFrame:
        """Return all stored comments. Rows flagged ``quarantined`` have a null month and timestamp."""
        quarantined_df = (
            self.quarantine.read().drop("created").withColumn("quarantined", lit(True))
        )
        archived_df = self.months.read().withColumn("quarantined", lit(False))
        return archived_df.unionByName(quarantined_df, allowMissingColumns=True)

    def written_since(self, cutoff: datetime) -> DataFrame:
        """Return the comments created at or after ``cutoff``, pruning older month partitions."""
        recent_df = self.months.parts_from(cutoff.astimezone(UTC).isoformat()[:7])
        return recent_df.filter(col("FECHA_COMENTARIO") >= lit(cutoff)).withColumn(
            "quarantined", lit(False)
        )
