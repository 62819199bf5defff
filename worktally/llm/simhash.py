"""Near-duplicate document clustering using SimHash over word shingles (Charikar, 2002).

Texts are read once and never shuffled. Fingerprints are deduplicated first, so a large group of duplicates becomes a
single row in the :mod:`worktally.llm.hamming` search and a single node in the resulting similarity graph.
"""

from itertools import islice, repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from worktally.llm.batches import map_rows
from worktally.llm.corpus import settle, encode_documents
from worktally.llm.hamming import BITS, find_hamming_pairs
from worktally.operators.graph import connected_components
from worktally.operators.keyed import skew_join

# Matches the seed of Spark's xxhash64, so shingle hashes can be reproduced in SQL.
SHINGLE_SEED = 42

SHINGLES_PER_BATCH = 1 << 15


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``fingerprint`` and ``component_id`` for each document.

    Two documents are connected if the Hamming distance between their fingerprints is at most ``max_distance``.
    ``component_id`` is the smallest id in the connected component; an unmatched document is its own component.
    See :mod:`worktally.llm.corpus` for the handling of null texts, null or duplicate ids and extra columns. Texts
    without words have fingerprint zero and are matched normally. Empty input produces an empty result.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    def compute_fingerprints(rows):
        return ((doc_id, simhash(data, shingle_words)) for doc_id, data in rows)

    fingerprints = settle(
        map_rows(
            encode_documents(documents),
            compute_fingerprints,
            "doc_id long, fingerprint long",
        )
    )
    distinct_fingerprints = settle(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("id"))
    )
    components = connected_components(
        settle(find_hamming_pairs(distinct_fingerprints, max_distance))
    )
    labels = distinct_fingerprints.join(
        components.withColumnRenamed("node", "id"), "id", "left"
    )
    labels = labels.select(
        "fingerprint", coalesce("component", "id").alias("component_id")
    )
    return skew_join(fingerprints, labels, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def simhash(data: bytes, shingle_words: int) -> int:
    """Compute a signed 64-bit SimHash. Each bit is set if it is set in more than half of the XXH64 shingle hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Every occurrence of a shingle is counted. A
    text with fewer than ``shingle_words`` words is treated as a single shingle.
    """
    words = data.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = np.fromiter(
        map(
            xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(SHINGLE_SEED)
        ),
        "<u8",
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_BATCH):
        bits = np.unpackbits(
            hashes[start : start + SHINGLES_PER_BATCH].view(np.uint8), bitorder="little"
        )
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little").tobytes(),
        "little",
        signed=True,
    )
