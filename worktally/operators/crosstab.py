"""Pivot tables with a fixed column for each category value."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from worktally.functions.measures import total
from worktally.operators.columns import suffix_columns
from worktally.operators.keyed import null_safe_skew_join


def conditional_sums(
    pivot_col: str, values: Sequence[str], measure: Column, suffix: str = ""
) -> list[Column]:
    """Build aggregate expressions that sum ``measure`` for each given value of ``pivot_col``, defaulting to 0.

    Unlike ``pivot``, any number of these can share a single aggregation and therefore a single shuffle.
    """
    return [
        total(when(col(pivot_col) == value, measure)).alias(value + suffix)
        for value in values
    ]


def crosstab(
    df: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    values: Sequence[str],
    measure: str,
) -> DataFrame:
    """Group by ``keys`` and sum ``measure`` into a zero-filled column for each given value of ``pivot_col``."""
    return df.groupBy(*keys).agg(*conditional_sums(pivot_col, values, col(measure)))


def row_total(columns: Iterable[str]) -> Column:
    """Return the row-wise sum of ``columns``, which must already be zero-filled."""
    return reduce(operator.add, map(col, columns))


def join_crosstabs(
    crosstabs_by_suffix: Mapping[str, DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Left-join crosstabs on ``keys``, appending each one's suffix to its non-key columns.

    The first crosstab determines the output rows. Values missing from the others are filled with 0.
    """
    suffixed_dfs = [
        suffix_columns(df, suffix, keys) for suffix, df in crosstabs_by_suffix.items()
    ]
    joined_df = reduce(
        lambda left, right: null_safe_skew_join(left, right, keys, "left"), suffixed_dfs
    )
    return joined_df.fillna(0, [name for name in joined_df.columns if name not in keys])
