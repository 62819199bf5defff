"""Read the tabs of many manually maintained workbooks that are stored as rows of cells.

The row with the lowest ``row_no`` in a tab is its header, so column order can vary between workbooks. Missing
columns, short rows and null cells yield empty strings.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_repeat,
    coalesce,
    col,
    count_distinct,
    count_if,
    get,
    lit,
    min_by,
    posexplode,
    size,
    transform,
    when,
    zip_with,
)

from worktally.operators.columns import deduplicate_column_names
from worktally.operators.keyed import skew_join

logger = logging.getLogger(__name__)

# Name and columns of the tab where teams record their follow-up notes.
FOLLOWUP_TAB = "SEGUIMIENTO"
FOLLOWUP_COLUMNS = ("CLAVE", "FECHA", "REVISOR", "HORAS", "NOTA")

TAB_KEY = ("workbook_id", "tab_name")


def read_tab(sheet_rows: DataFrame, tab_name: str, columns: Sequence[str]) -> DataFrame:
    """Return a tab's data rows from every workbook as ``workbook_id``, ``row_no`` and the requested string columns.

    Column names must match exactly. If a name is duplicated, the leftmost column is used.
    """
    return _select_columns(
        sheet_rows.filter(col("tab_name") == tab_name), [(name, 0) for name in columns]
    )


def read_tab_all_columns(sheet_rows: DataFrame, tab_name: str) -> DataFrame:
    """Like :func:`read_tab`, but return the union of the tab's columns across workbooks, ordered by position.

    Columns with a blank header are called ``unnamed``. Duplicate names (case-insensitive) are numbered to be unique.
    """
    tab_rows = sheet_rows.filter(col("tab_name") == tab_name)
    headers = _get_tab_layouts(tab_rows).select(
        "header", posexplode("header").alias("place", "name")
    )
    occurrence_index = size(
        F.filter(F.slice("header", 1, col("place")), lambda name: name == col("name"))
    )
    columns = headers.groupBy("name", occurrence_index).agg(F.min("place")).collect()
    return _select_columns(
        tab_rows,
        [column[:2] for column in sorted(columns, key=lambda column: column[::-1])],
    )


def explode_cells(sheet_rows: DataFrame) -> DataFrame:
    """Explode data rows into ``column_no``, ``column_name`` and ``cell_text``, padded to the tab's longest row."""
    data_rows = _filter_data_rows(sheet_rows, _get_tab_layouts(sheet_rows))
    position = col("place")
    cells = data_rows.select("*", posexplode("header").alias("place", "column_name"))
    return cells.select(
        *TAB_KEY,
        "row_no",
        (position + 1).alias("column_no"),
        "column_name",
        _get_cell(position).alias("cell_text")
    )


def warn_of_missing_tabs(sheet_rows: DataFrame, tab_name: str | None) -> None:
    """Log how many workbooks lack the tab or have only its header. If ``tab_name`` is None, count all empty tabs."""
    is_target_tab = lit(True) if tab_name is None else col("tab_name") == tab_name
    count_exprs = (
        count_distinct("workbook_id"),
        count_if(is_target_tab),
        count_if(is_target_tab & (col("count") == 1)),
    )
    workbook_count, found_count, empty_count = (
        sheet_rows.groupBy(*TAB_KEY).count().agg(*count_exprs).first()
    )
    if not workbook_count:
        logger.warning("No workbook was found")
    elif tab_name is not None and (found_count < workbook_count or empty_count):
        missing_count = workbook_count - found_count
        logger.warning(
            "Tab %s is missing from %d workbooks and has no data rows in %d",
            tab_name,
            missing_count,
            empty_count,
        )
    elif empty_count:
        logger.warning("%d tabs have no data rows", empty_count)


def _get_tab_layouts(sheet_rows: DataFrame) -> DataFrame:
    """Return each tab's ``header_row`` and ``header``, padded with empty strings to the length of its longest row."""
    padding = array_repeat(lit(""), F.max(size("cells")))
    header = zip_with(
        min_by("cells", "row_no"), padding, lambda name, blank: coalesce(name, blank)
    )
    return sheet_rows.groupBy(*TAB_KEY).agg(
        F.min("row_no").alias("header_row"), header.alias("header")
    )


def _filter_data_rows(sheet_rows: DataFrame, layouts: DataFrame) -> DataFrame:
    return skew_join(sheet_rows, layouts, TAB_KEY).filter(
        col("row_no") > col("header_row")
    )


def _get_cell(position: Column) -> Column:
    return coalesce(get("cells", position), lit(""))


def _select_columns(
    tab_rows: DataFrame, columns: Sequence[tuple[str, int]]
) -> DataFrame:
    """Select columns by ``(name, occurrence_index)``, where the zero-based index disambiguates duplicate names."""

    def find_position(name: str, occurrence_index: int) -> Column:
        matches = array_compact(
            transform(
                "header", lambda header_name, index: when(header_name == name, index)
            )
        )
        return get(matches, occurrence_index)

    positions = array(*(find_position(*column) for column in columns)).alias("places")
    df = _filter_data_rows(
        tab_rows, _get_tab_layouts(tab_rows).select(*TAB_KEY, "header_row", positions)
    )
    df = df.select(
        "workbook_id",
        "row_no",
        *(_get_cell(col("places")[index]) for index in range(len(columns)))
    )
    return df.toDF(
        *deduplicate_column_names(
            ["workbook_id", "row_no", *(name or "unnamed" for name, _ in columns)]
        )
    )
