"""The output workbook: a folder with one CSV dataset per tab."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from worktally.files import Location
from worktally.operators.columns import format_for_export, named
from worktally.session import run_in_parallel, configure_session
from worktally.sources.publish import (
    StagedDataset,
    locate_latest_version,
    create_staged_dataset,
)

logger = logging.getLogger(__name__)

# Quotes are escaped by doubling, as spreadsheets expect. An explicit line separator preserves line breaks in cells.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multi-line CSV files are not splittable across tasks, and spreadsheets are limited to about a million rows.
MAX_ROWS_PER_FILE = 500_000


@dataclass(frozen=True)
class Tab:
    """A named output tab of typed rows, optionally sorted by ``order_by`` and projected to ``columns``."""

    name: str
    rows: DataFrame
    order_by: Sequence[str] = ()
    columns: Sequence[str] = ()

    @property
    def header(self) -> list[str]:
        return list(self.columns or self.rows.columns)


class Workbook:
    """Named tabs of string cells. Each file of a tab starts with the header, and file names sort in row order."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure_session(spark)
        self.folder = Location(spark, folder)

    def write(self, *tabs: Tab | Callable[[], Tab]) -> list[str]:
        """Create or overwrite the given tabs, leaving other tabs unchanged, and return their names.

        Tabs are written in parallel, so pass a callable for any tab that is expensive to build. All tabs are staged
        before any is published, so a failed write leaves the workbook unchanged.
        """
        staged_datasets = run_in_parallel(
            self.spark, [partial(self._write_draft, tab) for tab in tabs]
        )
        for dataset in staged_datasets:
            dataset.publish()
        return [dataset.name for dataset in staged_datasets]

    def read(self, name: str, header: Sequence[str] = ()) -> DataFrame:
        """A tab as text that is never null. A missing or empty tab gives a warning and no rows.

        If the ``header`` is known, reading fails on any file that has another.
        """
        tab_location = locate_latest_version(self.folder, name)
        schema = StructType([StructField(column, StringType()) for column in header])
        if not tab_location.exists() or tab_location.size_in_bytes() == 0:
            logger.warning("Tab %s of %s is missing or empty", name, self.folder.path)
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.options(
            **CSV_DIALECT, multiLine=True, enforceSchema=not header
        )
        df = reader.csv(tab_location.path, schema=schema if header else None)
        return format_for_export(df)

    def _write_draft(self, tab: Tab | Callable[[], Tab]) -> StagedDataset:
        tab = tab() if callable(tab) else tab
        staged_dataset = create_staged_dataset(self.spark, self.folder.path, tab.name)
        df = tab.rows.orderBy(*map(named, tab.order_by)) if tab.order_by else tab.rows
        formatted_df = format_for_export(df.select(*map(named, tab.header)))
        formatted_df.write.options(
            **CSV_DIALECT, quoteAll=True, maxRecordsPerFile=MAX_ROWS_PER_FILE
        ).csv(staged_dataset.path)
        return staged_dataset
