"""Test that the CLI registers every corpus job and writes job output."""

from tests.llm.corpora import read_rows
from worktally.llm.__main__ import JOBS, main


def test_writes_output_to_directory_named_after_job(spark, tiny, output):
    assert len(JOBS) == 10
    main(["archived_pages", "--input", tiny, "--output", output])
    assert spark.read.parquet(f"{output}/archived_pages").count() == len(
        read_rows(tiny, "pages", "page_id")
    )
