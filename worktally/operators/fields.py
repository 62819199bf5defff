"""Flatten the semi-structured ``fields`` map of raw JSON issues."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrays_overlap,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    get,
    lit,
    map_from_entries,
    map_keys,
    map_values,
    pmod,
    posexplode,
    reverse,
    size,
    struct,
    transform,
    try_variant_get,
    when,
)

from worktally.functions.documents import (
    to_json_text,
    list_items,
    normalize_value,
    number_text,
    get_text_at_path,
)
from worktally.functions.issue import project_key
from worktally.functions.links import LINK_SIDES
from worktally.functions.measures import total
from worktally.functions.parsing import NUMBER_PATTERN
from worktally.operators.columns import deduplicate_column_names, with_expensive_column
from worktally.schemas import BUILT_IN_FIELDS, FIELD_COLUMNS

# Composite key of a raw issue.
ENTRY_KEY = ("response_id", "page_pos", "CLAVE")
TABLE_COLUMNS = (*ENTRY_KEY, *FIELD_COLUMNS.values())


def get_field(field_id: Column | str) -> Column:
    """Return a value from a raw issue's ``fields``, or null. For duplicate keys, use the last occurrence."""
    reverse_pos = array_position(reverse(map_keys("fields")), field_id).cast("int")
    return get(map_values("fields"), size("fields") - reverse_pos)


def with_json_fields(raw_issues: DataFrame) -> DataFrame:
    """Extract title, status and type as strings, and serialize ``fields`` to JSON so that any tool can read it."""
    return raw_issues.withColumns(
        {
            "TITULO": get_text_at_path(get_field("summary")),
            "ESTADO": get_text_at_path(get_field("status"), "$.name"),
            "TIPO": get_text_at_path(get_field("issuetype"), "$.name"),
            "fields": to_json_text(col("fields")),
        }
    )


def flatten_issue_fields(raw_issues: DataFrame, catalog: DataFrame) -> DataFrame:
    """Flatten to long format: one row per raw issue and catalog field name, with the normalized ``field_value``.

    If two fields of an issue map to the same name, the last one in the payload is kept. Each row is checked
    against its own issue's field IDs, so deduplication needs no shuffle.
    """
    named_fields = _explode_named_fields(raw_issues, catalog)
    return named_fields.select(
        *ENTRY_KEY, "field_name", normalize_value(col("value")).alias("field_value")
    )


def field_totals(raw_issues: DataFrame, catalog: DataFrame) -> DataFrame:
    """Sum every field per project, regardless of its value type.

    ``numeric_values`` counts numbers, booleans and numeric strings. ``other_values`` counts the remaining non-null
    values, which contribute 0. Integer and fractional parts are summed separately as decimals, which is exact for
    28 integer digits and 18 fractional digits. ``whole_total`` is the sum truncated toward zero, or null if it does
    not fit in a 64-bit integer.
    """
    text = col("field_value")
    number = col("number")
    values = with_expensive_column(
        _explode_named_fields(raw_issues, catalog),
        "field_value",
        normalize_value(col("value")),
    )
    numeric_string = coalesce(
        number_text(col("value")), when(text.rlike(NUMBER_PATTERN), text)
    )
    as_decimal = number.try_cast("decimal(38,18)")
    integer_part = coalesce(
        when(as_decimal < 0, ceil(as_decimal)),
        F.floor(as_decimal),
        number.try_cast("decimal(28,0)"),
    )
    sums = (
        with_expensive_column(values, "number", numeric_string)
        .groupBy(project_key(col("CLAVE")).alias("SOLUCION"), "field_name")
        .agg(
            count(number).alias("numeric_values"),
            count(when(number.isNull(), text)).alias("other_values"),
            (total(integer_part) + F.floor(total(as_decimal % 1))).alias("floor"),
            pmod(total(as_decimal % 1), lit(1)).alias("fraction"),
            total(when(integer_part.isNull(), number.cast("double"))).alias("vast"),
        )
    )
    floor = col("floor")
    fraction = col("fraction")
    overflow_sum = col("vast")
    truncated = floor + ((floor < 0) & (fraction > 0)).cast("int")
    total_columns = {
        "total": floor.cast("double") + fraction.cast("double") + overflow_sum,
        "whole_total": when(F.abs(overflow_sum) < 1, truncated.try_cast("long")),
    }
    return sums.withColumns(total_columns).drop("floor", "fraction", "vast")


def known_report_fields(catalog: DataFrame) -> list[str]:
    """Return the IDs of the report fields that are built in or listed in the tracker's catalog."""
    catalog_ids = (
        catalog.filter(col("field_id").isin(*FIELD_COLUMNS))
        .agg(collect_set("field_id"))
        .first()[0]
    )
    return [
        field_id
        for field_id in FIELD_COLUMNS
        if field_id in BUILT_IN_FIELDS or field_id in catalog_ids
    ]


def issues_to_table(raw_issues: DataFrame, field_ids: Sequence[str]) -> DataFrame:
    """Convert to a fixed wide schema: ``TABLE_COLUMNS`` as normalized text, and ``issuelinks`` in the export schema.

    Only the fields in ``field_ids`` are read; the other report columns are null.
    """
    values = transform(lit(list(field_ids)), lambda field_id: get_field(field_id))
    normalized = raw_issues.withColumns(
        {
            "texts": transform(values, normalize_value),
            "issuelinks": _parse_links(get_field("issuelinks")),
        }
    )
    text_by_id = {
        field_id: col("texts")[index] for index, field_id in enumerate(field_ids)
    }
    null_string = lit(None).cast("string")
    return normalized.select(
        *ENTRY_KEY,
        *(
            text_by_id.get(field_id, null_string).alias(name)
            for field_id, name in FIELD_COLUMNS.items()
        ),
        "issuelinks",
    )


def profile_populated_fields(long_df: DataFrame) -> DataFrame:
    """Count ``filled_rows`` and ``distinct_values`` for each ``field_name`` with at least one non-null value."""
    return (
        long_df.filter(col("field_value").isNotNull())
        .groupBy("field_name")
        .agg(
            count("*").alias("filled_rows"),
            count_distinct("field_value").alias("distinct_values"),
        )
    )


def pivot_to_wide(
    entries: DataFrame, long_df: DataFrame, selected_fields: DataFrame
) -> DataFrame:
    """Pivot to one row per entry and one column per ``field_name`` in ``selected_fields``, ordered by name.

    Names that differ only in case are disambiguated with a number. Each column's metadata holds its original name.
    """
    names = sorted(
        row.field_name for row in selected_fields.select("field_name").collect()
    )
    field_map = map_from_entries(collect_list(struct("field_name", "field_value")))
    values = long_df.groupBy(*ENTRY_KEY).agg(field_map.alias("by_name"))
    headers = deduplicate_column_names([*ENTRY_KEY, *names])[len(ENTRY_KEY) :]
    return entries.join(values, list(ENTRY_KEY), "left").select(
        *ENTRY_KEY,
        *(
            col("by_name")[name].alias(header, metadata={"field_name": name})
            for name, header in zip(names, headers)
        ),
    )


def _explode_named_fields(raw_issues: DataFrame, catalog: DataFrame) -> DataFrame:
    """Explode ``fields`` into one row per raw issue and catalog field name, with the parsed ``value``."""
    ids_by_name = catalog.groupBy("field_name").agg(
        collect_list("field_id").alias("namesakes")
    )
    name_lookup = ids_by_name.withColumn("field_id", explode("namesakes"))
    exploded = raw_issues.withColumn("member_ids", map_keys("fields")).select(
        *ENTRY_KEY,
        "member_ids",
        posexplode("fields").alias("place", "field_id", "value"),
    )
    later_ids = F.slice("member_ids", col("place") + 2, size("member_ids"))
    deduplicated = exploded.join(name_lookup, "field_id").filter(
        ~arrays_overlap("namesakes", later_ids)
    )
    return deduplicated.select(*ENTRY_KEY, "field_name", "value")


def _parse_links(links: Column) -> Column:
    def parse_link(link: Column) -> Column:
        def get_string(path: str) -> Column:
            return try_variant_get(link, path, "string")

        return struct(
            struct(
                *(get_string(f"$.type.{side}").alias(side) for side in LINK_SIDES)
            ).alias("type"),
            *(
                struct(get_string(f"$.{side}Issue.key").alias("key")).alias(
                    f"{side}_issue"
                )
                for side in LINK_SIDES
            ),
        )

    return transform(list_items(links), parse_link)
