"""SimHash fingerprints and exact search within a Hamming radius.

Every word votes on the 64 bits of a fingerprint with its hash, weighted by
its length, as long words say more about a text than the short ones that all
texts share. Texts that share most of their words get fingerprints that differ
in few bits.

The search cuts fingerprints into blocks. Two fingerprints within the radius
differ in at most ``radius`` blocks, so they agree on some choice of the other
blocks; there is one table per choice, keyed by the blocks it keeps, and equal
keys meet in a join. No pair within the radius is missed.

Everything is Spark SQL; words are counted in generated code.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tweetsift.llm.native import words

BITS = 64
BLOCKS = 6
MAX_WEIGHT = 12
# Two 32-bit vote counters share one 64-bit sum.
_LANES = (1 << 32) + 1
_LOW = (1 << 32) - 1


def fingerprints(texts: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Replace a text column by its 64-bit fingerprint (a long).

    The other columns stay and should be narrow, as they go through a shuffle.
    Every row gives one row, repeated rows and null keys included. Null texts
    and texts without words have fingerprint 0. A column that is already
    called ``name`` is replaced.
    """
    kept = [c for c in texts.columns if c not in (text, name)]
    # The row number keeps repeated rows apart.
    numbered = texts.select(F.monotonically_increasing_id().alias("_row"), *kept, text)
    exploded = numbered.select("_row", *kept, F.explode_outer(words(F.col(text))).alias("_word")).select(
        "_row",
        *kept,
        F.xxhash64("_word").alias("_hash"),
        F.least(F.coalesce(F.length("_word"), F.lit(0)), F.lit(MAX_WEIGHT)).cast("long").alias("_weight"),
    )
    votes = exploded.groupBy("_row", *kept).agg(
        F.sum("_weight").alias("_all"),
        *(
            F.sum(F.shiftright("_hash", i).bitwiseAND(F.lit(_LANES)) * F.col("_weight")).alias(f"_v{i}")
            for i in range(BITS // 2)
        ),
    )
    bits = [
        F.when(2 * ones > F.col("_all"), F.shiftleft(F.lit(1).cast("long"), bit)).otherwise(F.lit(0).cast("long"))
        for i in range(BITS // 2)
        for bit, ones in (
            (i, F.col(f"_v{i}").bitwiseAND(F.lit(_LOW))),
            (i + 32, F.shiftrightunsigned(f"_v{i}", 32)),
        )
    ]
    value = bits[0]
    for bit in bits[1:]:
        value = value.bitwiseOR(bit)
    return votes.select(*kept, value.alias(name))


def distance(a: Column, b: Column) -> Column:
    """Number of differing bits."""
    return F.bit_count(a.bitwiseXOR(b))


def likeness(a: Column, b: Column) -> Column:
    """Estimated cosine similarity of two texts' weighted words, 0 to 1: the
    share of differing bits is the angle between them over pi."""
    return F.greatest(F.cos(distance(a, b) * F.lit(3.141592653589793 / BITS)), F.lit(0.0))


def _masks(radius: int) -> list[int]:
    """Bits kept by each table: every choice of ``BLOCKS - radius`` blocks."""
    if not 0 <= radius < BLOCKS:
        raise ValueError(f"the radius must be from 0 to {BLOCKS - 1}")
    edges = [round(i * BITS / BLOCKS) for i in range(BLOCKS + 1)]
    block = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    return [sum(choice) for choice in combinations(block, BLOCKS - radius)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _table_rows(fingerprint: str, radius: int) -> Column:
    keys = [
        F.struct(F.lit(i).alias("table"), F.col(fingerprint).bitwiseAND(F.lit(_signed(m))).alias("key"))
        for i, m in enumerate(_masks(radius))
    ]
    return F.inline(F.array(*keys))


def near_fingerprints(
    queries: DataFrame, index: DataFrame, radius: int = 3, name: str = "fingerprint"
) -> DataFrame:
    """All pairs (``fingerprint``, ``match``) of a query's and an index row's
    fingerprint that differ in at most ``radius`` bits, each pair once.

    Equal fingerprints on one side count as one, and equal ones match. Null
    fingerprints match nothing.
    """
    left = queries.select(F.col(name).alias("fingerprint")).distinct()
    right = index.select(F.col(name).alias("match")).distinct()
    left = left.select("fingerprint", _table_rows("fingerprint", radius))
    right = right.select("match", _table_rows("match", radius))
    near = distance(F.col("fingerprint"), F.col("match")) <= radius
    on = (left["table"] == right["table"]) & (left["key"] == right["key"]) & near
    return left.join(right, on).select("fingerprint", "match").distinct()
