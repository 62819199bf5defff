"""Small synthetic corpora shared across tests. All text is meaningless filler."""

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally, added to inputs to test for name collisions.
CLASHING_COLUMNS = (
    "data start end spans position rank bucket block words hash count first fingerprint id component_id score "
    "predicted label quality item_id distance size sources pool epoch rest payload uri digest section shard _recency"
).split()


def make_random_text(seed: int, num_words: int) -> str:
    """Generate random words. Texts from different seeds have no long substring in common."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdeéñ漢xyz", k=rng.randint(2, 7)))
        for _ in range(num_words)
    )


def make_random_lines(seed: int, num_lines: int) -> list[str]:
    return [make_random_text(1000 * seed + line_no, 6) for line_no in range(num_lines)]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("x") for name in CLASHING_COLUMNS if name not in df.columns}
    )


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a repartitioned DataFrame from ``(doc_id, text)`` rows and add all ``CLASHING_COLUMNS``."""
    rows = list(rows)
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    df = spark.createDataFrame(pa.table({"doc_id": ids, "text": texts}))
    return with_clashing_columns(df.repartition(num_partitions))


def make_edge_case_rows() -> list[tuple]:
    """Return rows with null, empty, blank, periodic, duplicate or overlapping text and null, duplicate or extreme ids."""
    passage = make_random_text(1, 80)
    page = "\n".join(make_random_lines(2, 14))
    return [
        (None, passage),
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (4, "a"),
        (5, "a" * 450),
        (6, "ab " * 200),
        (7, f"{make_random_text(3, 30)} {passage}"),
        (7, f"{make_random_text(3, 30)} {passage}"),
        (8, "lesser"),
        (8, f"more {passage} \x00\x1c end"),
        (8, None),
        (9, page),
        (10, page),
        (11, "ab " * 200),
        (-(2**63), f"{passage}\n{page}"),
        (2**63 - 1, passage.replace(" ", "\t \n")),
    ]


def to_document_bytes(rows: Iterable[tuple]) -> dict[int, bytes]:
    """Map each non-null id to its UTF-8 text, sorted by id. Duplicate ids keep the greatest text."""
    return dict(
        sorted(
            (doc_id, (text or "").encode())
            for doc_id, text in rows
            if doc_id is not None
        )
    )


def read_rows(corpus_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{corpus_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def find_contiguous_ranges(positions: Iterable[int]) -> list[tuple[int, int]]:
    """Merge consecutive integers into maximal half-open ranges."""
    positions = set(positions)
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    return list(
        zip(starts, sorted(pos + 1 for pos in positions if pos + 1 not in positions))
    )


def index_by_first_column(df: DataFrame) -> dict:
    """Map the first column to each row's remaining values, asserting that the keys are unique."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: tuple(row[1:]) for row in rows}
