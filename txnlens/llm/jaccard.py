"""N-gram Jaccard join: documents whose sets of word runs overlap by a given share, grouped by the links between them.

Two sets can only be that similar if they share one of the few first runs of a common order. Sets that share such a key
are compared in tiles of similar size: a hashed bitmap bounds the overlap from above, and sorted arrays give it exactly.
A large group of near copies is first tied to one of its members, so that its pairs are never listed.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlens.llm.batches import map_batches, slices, texts
from txnlens.operators.components import connected_components
from txnlens.session import new_output_dir, shared_dir

RUN = 5
_RANDOM = np.random.default_rng(20210406)
BY_PLACE = _RANDOM.integers(1, 1 << 63, 4096, np.uint64) | np.uint64(1)
BY_PAGE = _RANDOM.integers(1, 1 << 63, 4096, np.uint64) | np.uint64(1)
BY_PAGE[0] = 1  # the first page goes without a factor, so a word's hash never depends on the words beside it
BY_WORD = _RANDOM.integers(1, 1 << 63, RUN + 1, np.uint64) | np.uint64(1)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(33)) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ x >> np.uint64(33)) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ x >> np.uint64(33)


def shingle_sets(batch: list[str]) -> list[np.ndarray]:
    """The sorted 64-bit hashes of each text's distinct runs of five words. Words are what stands between ASCII blanks,
    with A-Z lower-cased; a text of fewer words is one run, a text without words has none."""
    raw = [t.encode().lower() for t in batch]
    sizes = np.fromiter(map(len, raw), np.int64, len(raw))
    flat = np.frombuffer(b" ".join(raw) + b" ", np.uint8)
    blank = (flat == 32) | (flat - 9 < 5)
    begins = ~blank
    begins[1:] &= blank[:-1]
    start = np.flatnonzero(begins)
    if not len(start):
        return [np.zeros(0, np.uint64)] * len(batch)
    place = np.arange(len(flat)) - start[np.maximum(np.cumsum(begins) - 1, 0)]
    value = (flat.astype(np.uint64) + np.uint64(1)) * BY_PLACE[place & 4095]
    if place.max() > 4095:
        value *= BY_PAGE[(place >> 12) & 4095]
    value[blank] = 0
    words = _mix(np.add.reduceat(value, start))
    runs = _mix(sum(words[k:len(words) - RUN + 1 + k] * BY_WORD[k] for k in range(RUN))) if len(words) >= RUN else words[:0]
    edges = np.searchsorted(start, np.concatenate([[0], np.cumsum(sizes + 1)]))
    out = []
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        if b - a >= RUN:
            out.append(np.unique(runs[a:b - RUN + 1]))
        elif b > a:
            out.append(_mix((words[a:b] * BY_WORD[:b - a]).sum(keepdims=True) + BY_WORD[RUN:] * np.uint64(b - a)))
        else:
            out.append(words[:0])
    return out


def bitmap(values: np.ndarray) -> np.ndarray:
    """A set's hashed bits, in about two to four times as many bits as it has members."""
    width = max(64, 2 << int(len(values)).bit_length())
    bits = np.zeros(width, np.uint8)
    bits[values & np.uint64(width - 1)] = 1
    return np.packbits(bits, bitorder="little").view(np.uint64)


def most_common(a_size: int, b_size: int, a_bits: np.ndarray, b_bits: np.ndarray) -> int:
    """An upper bound of the overlap of two sets. Each bit in which their bitmaps differ stands for a member that only
    one set has; the wider bitmap is folded to the width of the other first."""
    while len(a_bits) > len(b_bits):
        a_bits = a_bits[:len(a_bits) // 2] | a_bits[len(a_bits) // 2:]
    while len(b_bits) > len(a_bits):
        b_bits = b_bits[:len(b_bits) // 2] | b_bits[len(b_bits) // 2:]
    return (a_size + b_size - int(np.bitwise_count(a_bits ^ b_bits).sum())) // 2


def reaches(common: int, a_size: int, b_size: int, percent: int) -> bool:
    return 100 * common >= percent * (a_size + b_size - common)


def _written(frame: DataFrame, name: str) -> DataFrame:
    path = new_output_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def common_shingles(documents: DataFrame, share: int, most: int) -> np.ndarray:
    """Shingles that several documents of a sample hold, one in ``share`` of all; at most the ``most`` most frequent. They
    come last in the order of keys, as a line or passage that many documents share says little. What the sample finds
    only affects speed, never the result."""
    def run(batches):
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(shingle_sets(texts(batch))).view(np.int64))], names=["shingle"])

    sample = documents.filter(F.pmod(F.xxhash64("doc_id"), F.lit(share)) == 0).select("text")
    counts = map_batches(sample, run, "shingle long").groupBy("shingle").count().filter("count > 1")
    found = counts.orderBy(F.desc("count"), "shingle").limit(most).select("shingle").toArrow()["shingle"]
    return np.sort(found.to_numpy().view(np.uint64))


def _signatures(documents: DataFrame, common: np.ndarray, percent: int) -> DataFrame:
    """doc_id, n, set_id, bits and keys: the runs of which similar sets share at least one."""
    def run(batches):
        for batch in slices(batches):
            sets, keys = shingle_sets(texts(batch)), []
            for values in sets:
                late = common[np.minimum(np.searchsorted(common, values), len(common) - 1)] == values if len(common) else np.zeros(len(values), bool)
                need = -(-percent * len(values) // 100)
                keys.append(np.concatenate([values[~late], values[late]])[:len(values) - need + 1 if len(values) else 0].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(v) for v in sets], pa.int64()),
                 pa.array([hashlib.blake2b(v.tobytes(), digest_size=16).digest() for v in sets], pa.binary()),
                 pa.array([bitmap(v).tobytes() for v in sets], pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                names=["doc_id", "n", "set_id", "bits", "keys"])

    return map_batches(documents, run, "doc_id long, n long, set_id binary, bits binary, keys array<long>")


def _sized(frame: DataFrame, most_rows: int) -> DataFrame:
    """A table of a few numbers per row, checkpointed, and marked for broadcast if it has at most ``most_rows``."""
    frame = frame.checkpoint()
    return F.broadcast(frame) if frame.count() <= most_rows else frame


def _possible(pairs: DataFrame, signed: DataFrame, percent: int, broadcast_rows: int) -> DataFrame:
    """The pairs (a, b) whose bitmaps admit the similarity."""
    def run(batches):
        for batch in batches:
            bits = [[np.frombuffer(x, np.uint64) for x in batch.column(c).to_pylist()] for c in ("a_bits", "b_bits")]
            sizes = [batch.column(c).to_pylist() for c in ("a_n", "b_n")]
            keep = [reaches(most_common(n, m, x, y), n, m, percent) for n, m, x, y in zip(*sizes, *bits, strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    pairs = _sized(pairs, broadcast_rows)
    side = lambda s: signed.select(F.col("doc_id").alias(s), F.col("n").alias(f"{s}_n"), F.col("bits").alias(f"{s}_bits")).join(pairs, s)
    return map_batches(side("a").join(side("b"), ["a", "b"]), run, "a long, b long")


def _verified(pairs: DataFrame, documents: DataFrame, percent: int, broadcast_rows: int, tile: int = 64) -> DataFrame:
    """The pairs (a, b) that are similar. Partners of one b meet it in tiles of about ``tile`` texts, so each text is sent
    once and a document with very many partners burdens no single task."""
    def compare(table: pa.Table) -> pa.Table:
        heads = table["head"].to_pylist()
        sets = [v for batch in table.select(["text"]).to_batches() for part in slices([batch]) for v in shingle_sets(texts(part))]
        own = sets[heads.index(True)]
        near = [not head and reaches(len(np.intersect1d(own, v, assume_unique=True)), len(own), len(v), percent)
                for head, v in zip(heads, sets, strict=True)]
        return table.filter(pa.array(near, pa.bool_())).select(["doc_id", "b"]).rename_columns(["a", "b"])

    pairs = pairs.checkpoint()
    tiles = pairs.groupBy("b").agg(F.ceil(F.count("*") / tile).alias("tiles"))
    placed = pairs.join(tiles, "b").select("a", "b", F.pmod(F.xxhash64("a"), "tiles").alias("tile"))
    wanted = placed.select(F.col("a").alias("doc_id"), "b", "tile", F.lit(False).alias("head")).unionAll(
        placed.select(F.col("b").alias("doc_id"), "b", "tile", F.lit(True)).distinct())
    return documents.join(_sized(wanted, broadcast_rows), "doc_id").groupBy("b", "tile").applyInArrow(compare, "a long, b long")


def similar_documents(documents: DataFrame, percent: int = 80, sample_share: int = 32, most_common_keys: int = 4_000_000, broadcast_rows: int = 2_000_000) -> DataFrame:
    """doc_id, n_shingles and component_id of every document: the size of its set, and the smallest doc_id that can be
    reached over links. Two documents link when the overlap of their sets is at least ``percent`` of their union.

    Null, empty and blank texts have no runs and link with nothing. doc_id must be unique; other columns are ignored.
    The result is exact. Equal sets are compared once. Tables of ids and keys are broadcast up to ``broadcast_rows`` (a
    few numbers each) and joined by a shuffle beyond."""
    shared_dir(documents.sparkSession)
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    common = common_shingles(documents, sample_share, most_common_keys)
    signed = _written(_signatures(documents, common, percent), "jaccard-signatures")
    owner = signed.filter("n > 0").groupBy("set_id").agg(F.min("doc_id").alias("first"))
    owner = _written(owner, "jaccard-sets")
    # Each distinct set stands under its keys once, with its size band and the number of members from the key on.
    band = lambda size: F.floor(2 * F.log(size) / F.log(F.lit(100 / percent))).cast("int")
    firsts = signed.join(_sized(owner.select(F.col("first").alias("doc_id")), broadcast_rows), "doc_id")
    entries = firsts.select("doc_id", "n", band(F.col("n")).alias("band"), F.posexplode("keys").alias("place", "key")).withColumn(
        "left", F.col("n") - F.col("place")).drop("place")
    leaders = (firsts.select("doc_id", F.explode("keys").alias("key")).groupBy("key")
               .agg(F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")).filter("leader < last").drop("last"))
    shared = _written(entries.join(_sized(leaders, broadcast_rows), "key"), "jaccard-entries")

    def check(pairs):
        return _verified(_possible(pairs, signed, percent, broadcast_rows), documents, percent, broadcast_rows).checkpoint()

    # First each set meets the document that leads most of its keys, once the smallest and once the largest doc_id under
    # a key. This ties large groups of near copies together, so that their pairs need not be listed.
    open_, links = shared.select("key", "doc_id", "n", "band", "left", F.col("doc_id").alias("tie"), F.col("leader").alias("main"), "leader"), None
    for _ in range(2):
        chosen = (open_.filter("doc_id != leader").groupBy("doc_id", "leader").count().groupBy(F.col("doc_id").alias("a"))
                  .agg(F.max_by("leader", F.struct("count", "leader")).alias("b")))
        links = check(chosen) if links is None else links.unionAll(check(chosen))
        tied = connected_components(links).withColumnRenamed("id", "doc_id")
        placed = shared.join(tied, "doc_id", "left").select("key", "doc_id", "n", "band", "left", F.coalesce("component", "doc_id").alias("tie"))
        heads = placed.groupBy("key").agg(F.min("tie").alias("main"), F.max("tie").alias("other"), F.max("doc_id").alias("leader"))
        open_ = placed.join(_sized(heads.filter("main != other").drop("other"), broadcast_rows), "key").checkpoint()
    # Then all remaining pairs under a key: those of sets that are not tied together yet, in tiles of similar size. Similar
    # sets are found under the first key that both have. Nothing before it is shared, so what is left from there on must
    # reach the overlap; that also bounds the size of a partner.
    sizes = [F.col("n") * (percent / 100 - 1e-6), F.least(F.col("n") * (100 / percent), F.col("left") * (1 + 100 / percent) - F.col("n")) + 1e-6]
    strays = open_.filter("tie != main").select(
        "key", F.col("doc_id").alias("a"), F.col("n").alias("a_n"), F.col("left").alias("a_left"), F.col("tie").alias("a_tie"),
        F.explode(F.sequence(*map(band, sizes))).alias("band"))
    most = F.least("a_left", "left")
    near = ((F.col("a_tie") != F.col("tie")) & ((F.col("tie") == F.col("main")) | (F.col("a") < F.col("doc_id")))
            & (most * 100 >= (F.col("a_n") + F.col("n") - most) * percent))
    rest = (strays.join(open_.drop("leader"), ["key", "band"]).filter(near)
            .select(F.least("a", "doc_id").alias("a"), F.greatest("a", "doc_id").alias("b")).distinct())
    links = links.unionAll(check(rest))
    reached = connected_components(links)
    classes = owner.join(reached.withColumnRenamed("id", "first"), "first", "left").select(
        "set_id", F.coalesce("component", "first").alias("component"))
    return signed.select("doc_id", "n", "set_id").join(classes, "set_id", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))


def document_classes(spark, tables_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents: runs of five words, similarity of 0.8 or more."""
    return similar_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
