"""Synthetic corpora and pure-Python reference implementations of the operators."""

import re
from collections import Counter
from collections.abc import Iterable
from itertools import combinations
from random import Random

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "one",
    "Ünï çödé \U0001f600 ΣΟΦΟΣ",
    "a\u00a0b\x0bc\x1cd\r\ne\x00f",
]
_SYLLABLES = "ka te ri su no pel dan vé zö ash en lu bi gra".split()


def generate_prose(rng: Random, n_words: int) -> str:
    """Generate synthetic text with sentences averaging about eight words."""
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    ]
    return " ".join(word + "." * (rng.random() < 0.12) for word in words)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a multi-partition DataFrame of the texts with sequential ids starting at 0."""
    texts = list(texts)
    table = pa.table(
        {
            "doc_id": pa.array(range(len(texts)), pa.int64()),
            "text": pa.array(texts, pa.string()),
        }
    )
    return spark.createDataFrame(table).repartition(3)


def collect_by_doc_id(df: DataFrame, *columns: str) -> list:
    """Collect values ordered by ``doc_id``: scalars for a single column, tuples for multiple columns."""
    sorted_rows = sorted(
        df.select("doc_id", *columns).collect(), key=lambda row: row[0]
    )
    return [row[1] if len(columns) == 1 else tuple(row[1:]) for row in sorted_rows]


def reference_fingerprint(text: str | None, shingle_words: int = 4) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + shingle_words])
        for i in range(max(len(words) - shingle_words + 1, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(fingerprints: list[int], max_distance: int) -> list[int]:
    roots = list(range(len(fingerprints)))
    for i, j in combinations(range(len(roots)), 2):
        if (
            roots[i] != roots[j]
            and (fingerprints[i] ^ fingerprints[j]).bit_count() <= max_distance
        ):
            low, high = sorted((roots[i], roots[j]))
            roots = [low if root == high else root for root in roots]
    return roots


def reference_repeats(
    texts: list[str | None], window_size: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Return the duplicate byte spans and the remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[i : i + window_size]
        for data in encoded
        for i in range(len(data) - window_size + 1)
    )
    results = []
    for data in encoded:
        duplicate_mask = bytearray(len(data))
        for i in range(len(data) - window_size + 1):
            if counts[data[i : i + window_size]] > 1:
                duplicate_mask[i : i + window_size] = b"x" * window_size
        remaining_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results.append(
            (
                [match.span() for match in re.finditer(b"x+", duplicate_mask)],
                remaining_bytes,
            )
        )
    return results


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, left in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, right in enumerate(target, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (left != right))
            )
    return row[-1]
