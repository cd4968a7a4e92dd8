"""Joins texts to a table that matches only some of them, avoiding a shuffle of the unmatched rows."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlake.operators.joins import fits_broadcast
from basketlake.session import materialize

# Each Bloom filter block has 512 bits, so this caps the filter at 32 MB.
MOST_BLOCKS = 1 << 19
_WORDS_PER_BLOCK = 8
# Target and maximum keys per block, giving false positive rates of about 1% and 33% respectively.
_USUAL_LOAD, _MOST_LOAD = 48, 128


def sparse_join(
    rows: DataFrame, table: DataFrame, on: list[str], how: str
) -> DataFrame:
    """Perform an ``inner``, ``left`` or ``left_anti`` join. The columns of ``rows`` come first and keep their order.

    ``table`` is broadcast if its measured size allows. Otherwise a Bloom filter of its join keys is broadcast, and
    only candidate matches are shuffled. If the keys would saturate the largest filter, all rows are shuffled. Every
    strategy gives the same result.
    """
    if how not in ("inner", "left", "left_anti"):
        raise ValueError(f"cannot make a {how} join")
    table = materialize(table)
    if fits_broadcast(table):
        joined = rows.join(F.broadcast(table), on, how)
    elif (n_keys := table.count()) > MOST_BLOCKS * _MOST_LOAD:
        joined = rows.join(table, on, how)
    else:
        candidates, unmatched = _split_by_bloom_filter(
            rows,
            table.select(on),
            min(math.ceil((n_keys + 1) / _USUAL_LOAD), MOST_BLOCKS),
        )
        joined = candidates.join(table, on, how)
        if how != "inner":
            joined = joined.unionByName(unmatched, allowMissingColumns=True)
    right_columns = [] if how == "left_anti" else table.drop(*on).columns
    return joined.select(*map(_quote_identifier, rows.columns + right_columns))


def _split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame, n_blocks: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those that may match one of the ``keys`` and those that definitely do not.

    Uses a blocked Bloom filter: each key hashes to one block and sets one bit in each of that block's words
    (Putze, Sanders and Singler, 2007).
    """
    key = [F.col(field.name).cast(field.dataType) for field in keys.schema]
    hashes = [
        F.pmod(F.xxhash64(*key), F.lit(n_blocks)).alias("block"),
        F.xxhash64(F.lit(1), *key).alias("places"),
    ]
    words = range(_WORDS_PER_BLOCK)

    def mask(word: int) -> Column:
        return F.expr(f"shiftleft(1L, int(shiftright(places, {6 * word}) & 63))")

    blocks = (
        keys.select(hashes)
        .groupBy("block")
        .agg(F.array(*(F.bit_or(mask(word)) for word in words)).alias("bits"))
    )
    probed = rows.select(F.struct("*").alias("row"), *hashes).join(
        F.broadcast(blocks), "block", "left"
    )
    might_match = F.least(
        *(F.col("bits")[word].bitwiseAND(mask(word)) != 0 for word in words)
    ).eqNullSafe(True)
    return probed.filter(might_match).select("row.*"), probed.filter(
        ~might_match
    ).select("row.*")


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
