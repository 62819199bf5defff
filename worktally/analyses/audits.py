"""Data quality checks for export errors that cause reports to omit or misattribute work."""

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    coalesce,
    col,
    collect_list,
    count_distinct,
    count_if,
    explode,
    greatest,
    least,
    lit,
    sequence,
    to_date,
    when,
)

from worktally.config import CLOSED, Vocabulary
from worktally.functions.issue import in_state
from worktally.functions.measures import coalesce_zero, truncate_divide
from worktally.functions.parsing import parse_utc
from worktally.operators.effort import SITE_KEY
from worktally.operators.issues import clean, deduplicate_issues
from worktally.operators.keyed import skew_join
from worktally.operators.ordered import with_running_aggregates
from worktally.operators.relations import extract_relations
from worktally.scratch import stage
from worktally.sources.responses import get_latest_pages

logger = logging.getLogger(__name__)

PAGE_SIZE = 100
SITES_PER_CHUNK = 1_024


def validate_issues(
    raw_issues: DataFrame, projects: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Return one row per issue and violated ``rule_name``. ``raw_issues`` holds all exported rows before casting."""
    unparseable_dates = [
        col(name).isNotNull() & parse_utc(col(name)).isNull()
        for name in ("INICIO", "FIN", "LIMITE")
    ]
    cleaned = clean(
        raw_issues.withColumn("has_unreadable_date", greatest(*unparseable_dates)),
        vocabulary,
    )
    duplicate_keys = (
        raw_issues.groupBy("CLAVE")
        .agg(F.count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    project_lookup = projects.select("SOLUCION", "project_id")
    issues = skew_join(
        deduplicate_issues(cleaned).join(duplicate_keys, "CLAVE", "left"),
        project_lookup,
        "SOLUCION",
        "left",
    )

    def task_has_null(*columns: str) -> Column:
        return col("is_task") & array_contains(
            array(*(col(name).isNull() for name in columns)), True
        )

    rules = {
        "repeated_key": col("copies").isNotNull(),
        "unknown_project": col("project_id").isNull(),
        "unreadable_date": col("has_unreadable_date"),
        "inverted_dates": to_date("FIN") < to_date("INICIO"),
        "closed_with_remaining": in_state(CLOSED) & (col("HBS_RESTANTES") > 0),
        "no_site": task_has_null("CENTRO"),
        "no_dates": task_has_null("INICIO", "FIN"),
        "no_estimate": task_has_null("HBS_ESTIMADAS"),
        "no_work_code": task_has_null("CLAVE_MCMI"),
        "unknown_phase": task_has_null("phase_no"),
    }
    violated_rule = explode(
        array(*(when(condition, name) for name, condition in rules.items()))
    )
    return issues.select("CLAVE", "SOLUCION", violated_rule.alias("rule_name")).dropna(
        subset="rule_name"
    )


def log_violation_counts(violations: DataFrame) -> dict[str, int]:
    """Log and return the number of violations per rule."""
    counts = dict(sorted(violations.groupBy("rule_name").count().collect()))
    for rule, count in counts.items():
        logger.info("Rule %s: %d findings", rule, count)
    return counts


def find_invalid_links(issues: DataFrame) -> DataFrame:
    """Return links that are duplicated, dangling, self-referencing or recorded on only one of the two issues."""
    endpoint_cols = ["CLAVE_ORIGEN", "CLAVE_DESTINO"]
    links = (
        extract_relations(issues)
        .groupBy(*endpoint_cols, "RELACION")
        .agg(F.count("*").alias("edge_count"))
    )
    known_keys = issues.select(
        col("CLAVE").alias("CLAVE_DESTINO"), lit(True).alias("known")
    )
    # Partition by unordered issue pair, so each partition has one row per link type and direction.
    pair_window = Window.partitionBy(least(*endpoint_cols), greatest(*endpoint_cols))
    has_single_source = F.min("CLAVE_ORIGEN").over(pair_window) == F.max(
        "CLAVE_ORIGEN"
    ).over(pair_window)
    is_dangling = col("known").isNull()
    is_self = col("CLAVE_ORIGEN") == col("CLAVE_DESTINO")
    return (
        skew_join(links, known_keys, "CLAVE_DESTINO", "left")
        .select(
            "CLAVE_ORIGEN",
            "RELACION",
            "CLAVE_DESTINO",
            "edge_count",
            is_dangling.alias("is_dangling"),
            is_self.alias("is_self"),
            (~is_dangling & ~is_self & has_single_source).alias("is_one_sided"),
        )
        .filter("edge_count > 1 OR is_dangling OR is_self OR is_one_sided")
    )


def check_search_completeness(
    responses: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return received counts, the server-reported total, the missing page count and a ``complete`` flag per search.

    ``responses`` holds the parsed search responses. It is read more than once, so it should be a staged table.
    """
    is_valid = col("reason").isNull()
    expected_total = col("expected_total")
    searches = responses.groupBy("search_id").agg(
        F.count("*").alias("responses"),
        count_if(~is_valid).alias("bad_responses"),
        F.max(when(is_valid & (col("total") >= 0), col("total"))).alias(
            "expected_total"
        ),
    )
    pages = get_latest_pages(responses)
    is_expected_offset = (col("start_at") % page_size == 0) & col("start_at").between(
        lit(0), coalesce_zero(expected_total)
    )
    page_counts = (
        skew_join(pages, searches, "search_id")
        .groupBy("search_id")
        .agg(
            F.count("*").alias("pages"),
            count_if(is_expected_offset).alias("expected_pages"),
        )
    )
    key_counts = (
        pages.select("search_id", explode("issue_keys").alias("CLAVE"))
        .groupBy("search_id")
        .agg(
            F.count("CLAVE").alias("issue_rows"),
            count_distinct("CLAVE").alias("distinct_keys"),
        )
    )
    # Pagination ends with a partial page, so expect a trailing empty page if the total is a multiple of the page size.
    missing_pages = (
        truncate_divide(coalesce_zero(expected_total), page_size)
        + 1
        - coalesce_zero("expected_pages")
    )
    return (
        searches.join(page_counts, "search_id", "left")
        .join(key_counts, "search_id", "left")
        .select(
            "search_id",
            "responses",
            "bad_responses",
            *(
                coalesce_zero(name).alias(name)
                for name in ("pages", "issue_rows", "distinct_keys")
            ),
            expected_total,
            missing_pages.alias("missing_pages"),
            (
                (missing_pages == 0)
                & coalesce_zero("distinct_keys").eqNullSafe(expected_total)
            ).alias("complete"),
        )
    )


def check_work_code_coverage(issues: DataFrame) -> DataFrame:
    """Return work codes that are duplicated at a site, or missing from it but present at most sites in its project."""
    code_key = ["SOLUCION", "CLAVE_MCMI"]
    coded_issues = issues.dropna(subset=["CENTRO", "CLAVE_MCMI"])
    site_codes = stage(
        coded_issues.groupBy(*SITE_KEY, "CLAVE_MCMI").agg(
            F.count("*").alias("issue_count")
        )
    )
    site_counts = site_codes.groupBy("SOLUCION").agg(
        count_distinct("CENTRO").alias("project_sites")
    )
    coverage = skew_join(
        site_codes.groupBy(*code_key).agg(F.count("*").alias("sites_with_code")),
        site_counts,
        "SOLUCION",
    )

    duplicates = skew_join(
        site_codes.filter(col("issue_count") > 1), coverage, code_key
    ).withColumn("finding", lit("duplicate"))
    common_codes = coverage.filter(2 * col("sites_with_code") > col("project_sites"))
    missing = _find_sites_missing_codes(common_codes, site_codes).withColumns(
        {"finding": lit("missing"), "issue_count": lit(0)}
    )
    output_cols = [
        *SITE_KEY,
        "CLAVE_MCMI",
        "finding",
        "issue_count",
        "sites_with_code",
        "project_sites",
    ]
    return duplicates.select(*output_cols).unionByName(missing.select(*output_cols))


def _find_sites_missing_codes(codes: DataFrame, site_codes: DataFrame) -> DataFrame:
    """Pair each row of ``codes`` with every site (``CENTRO``) in its project that is missing the code.

    Cross joining a project's sites and codes would put a large project in a single task. Instead, number the sites
    and find the missing site numbers for each code in fixed-size chunks.
    """
    chunk_key = ["SOLUCION", "CLAVE_MCMI", "chunk_start"]
    sites = with_running_aggregates(
        site_codes.select(*SITE_KEY).distinct(),
        ["SOLUCION"],
        ["CENTRO"],
        sums={"site_no": lit(1)},
    )
    covered_sites = (
        skew_join(site_codes, sites, SITE_KEY)
        .withColumn("chunk_start", col("site_no") - col("site_no") % SITES_PER_CHUNK)
        .groupBy(*chunk_key)
        .agg(collect_list("site_no").alias("holders"))
    )
    max_site_number = col("project_sites") - 1
    chunks = codes.withColumn(
        "chunk_start", explode(sequence(lit(0), max_site_number, lit(SITES_PER_CHUNK)))
    )
    chunk_site_numbers = sequence(
        "chunk_start",
        least(col("chunk_start") + (SITES_PER_CHUNK - 1), max_site_number),
    )
    missing_sites = chunks.join(covered_sites, chunk_key, "left").withColumn(
        "site_no",
        explode(
            coalesce(array_except(chunk_site_numbers, "holders"), chunk_site_numbers)
        ),
    )
    return skew_join(missing_sites, sites, ["SOLUCION", "site_no"])
