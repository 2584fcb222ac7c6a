"""Document fingerprints (SimHash): the hashes of a text's terms vote on 64 signed bits, weighted by term length, so that
similar texts get fingerprints that differ in few bits. All steps are DataFrame expressions.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 64
PAIR = (1 << 32) | 1  # two votes counted in one long, 32 bits each


def fingerprint(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """``keys`` and ``fingerprint`` (long) of each whole text; the keys must name a row.

    Terms are the strings between blanks; each adds its length to the bits that are set in its hash, and a bit of the
    fingerprint is set when it got more than half of all votes. Equal texts have equal fingerprints. A null, empty or
    blank text has 0. Votes are summed where the rows are, so a long text or a frequent key moves only sums."""
    term = F.explode_outer(F.split(F.coalesce(F.col(text), F.lit("")), " ")).alias("term")
    voted = texts.select(*keys, term).select(*keys, F.xxhash64("term").alias("hash"), F.octet_length("term").cast("long").alias("weight"))
    sums = [F.expr(f"sum((shiftrightunsigned(hash, {k}) & {PAIR}L) * weight)").alias(f"votes{k}") for k in range(32)]
    votes = voted.groupBy(*keys).agg(F.sum("weight").alias("all_votes"), *sums)
    low = [f"if((votes{k} & {(1 << 32) - 1}L) * 2 > all_votes, shiftleft(1L, {k}), 0L)" for k in range(32)]
    high = [f"if(shiftrightunsigned(votes{k}, 32) * 2 > all_votes, shiftleft(1L, {k + 32}), 0L)" for k in range(32)]
    return votes.select(*keys, F.expr(" | ".join(low + high)).alias("fingerprint"))


def distance(a: Column, b: Column) -> Column:
    """Number of bits in which two fingerprints differ."""
    return F.bit_count(a.bitwiseXOR(b))


def likeness(a: Column, b: Column) -> Column:
    """1 for equal fingerprints, 0 for opposite ones."""
    return 1 - distance(a, b) / F.lit(float(BITS))


def as_text(value: Column) -> Column:
    """A fingerprint as 16 hexadecimal digits."""
    return F.lower(F.lpad(F.hex(value), 16, "0"))


def block_tables(radius: int, blocks: int) -> list[int]:
    """One bit mask per table. The bits are cut into ``blocks`` blocks; fingerprints that differ in at most ``radius``
    bits agree on at least ``blocks - radius`` blocks, so for some table they agree on all bits of its mask."""
    edges = [BITS * k // blocks for k in range(blocks + 1)]
    whole = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges[:-1], edges[1:], strict=True)]
    masks = [sum(chosen) for chosen in combinations(whole, blocks - radius)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def within_radius(fingerprints: DataFrame, queries: DataFrame, radius: int = 3, blocks: int = 6) -> DataFrame:
    """query_fingerprint, fingerprint, distance: every distinct fingerprint within ``radius`` bits of each distinct
    query fingerprint, itself included. Both inputs have a long column ``fingerprint``; null ones never match.

    Each fingerprint enters one table per choice of blocks, keyed by those blocks' bits, and a pair is reported only by
    the first table that holds both. More blocks give longer keys, and so fewer candidates, but more tables."""
    masks = block_tables(radius, blocks)

    def keyed(frame: DataFrame, name: str) -> DataFrame:
        entries = F.array(*[F.struct(F.lit(t).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("key"))
                            for t, m in enumerate(masks)])
        return (frame.select("fingerprint").filter("fingerprint is not null").distinct()
                .select(F.col("fingerprint").alias(name), F.inline(entries)))

    a, b = F.col("query_fingerprint"), F.col("fingerprint")
    agree = F.when(F.lit(False), F.lit(-1))
    for t, m in enumerate(masks):
        agree = agree.when(a.bitwiseXOR(b).bitwiseAND(F.lit(m)) == 0, F.lit(t))
    left, right = keyed(queries, "query_fingerprint"), keyed(fingerprints, "fingerprint")
    near = (left["table"] == right["table"]) & (left["key"] == right["key"]) & (distance(a, b) <= radius)
    return left.join(right, near & (agree == left["table"])).select(a, b, distance(a, b).alias("distance"))
