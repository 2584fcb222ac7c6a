"""Removal of repeated passages with suffix buckets that are refined through bucket pointers.

A passage is repeated when a string of ``length`` bytes also starts in a document with a smaller doc_id. In every such
string the smallest hashed q-gram is an anchor, the same one wherever the string stands, so only about one byte in
fourteen needs to be compared across documents. Anchors that several texts share lead to the stretches that can repeat.
Their suffixes start in q-gram buckets; each bucket is refined by sorting on the buckets found at later offsets, until
it holds equal strings. This happens within each task first: of strings that a task has seen before, none is sent on.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlens.llm.batches import map_batches, ragged, slices
from txnlens.session import ship_package, shared_dir

GRAM = 24  # long enough that few unrelated texts share one by chance
PLACE = np.uint64((1 << 31) - 1)  # low bits of an anchor's rank hold its place
SPANS = "doc_id long, start long, stop long"
HELD_BYTES = 3 << 22
BLOCK = 1 << 18


def gram_buckets(flat: np.ndarray) -> np.ndarray:
    """The bucket identifier of the q-gram at each byte (zeros follow the end)."""
    padded = np.concatenate([flat, np.zeros(GRAM, np.uint8)])
    buckets = np.empty(len(flat), np.uint64)
    for at in range(0, len(flat), BLOCK):  # work arrays are many times as large as the text
        n = min(BLOCK, len(flat) - at)
        words = np.lib.stride_tricks.as_strided(padded[at:], (n + GRAM - 8, 8), (1, 1)).copy().view(np.uint64).ravel()
        x = words[:n]
        for k in range(8, GRAM, 8):
            x = x * np.uint64(0x9E3779B97F4A7C15) ^ (words[k:k + n] + np.uint64(0x632BE59BD9B4E019))
            x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
        buckets[at:at + n] = x ^ x >> np.uint64(29)
    return buckets


def anchors(buckets: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of the texts that end at ``ends``: their places, and the first and last start of the strings of
    ``length`` bytes that each stands for. Of equal q-grams in a string the leftmost counts."""
    window = length - GRAM + 1
    if len(buckets) < length:
        return (np.zeros(0, np.int64),) * 3
    least, width = buckets & ~PLACE | np.arange(len(buckets), dtype=np.uint64), 1
    while width < window:
        step = min(width, window - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    place = (least & PLACE).astype(np.int64)
    inside = np.ones(len(place), bool)
    for back in range(1, length):  # strings that would run into the next text
        late = ends - back
        inside[late[(late >= 0) & (late < len(place))]] = False
    starts = np.flatnonzero(inside)
    place = place[starts]
    new = np.append(True, (place[1:] != place[:-1]) | (starts[1:] != starts[:-1] + 1))[:len(place)]
    begin = np.flatnonzero(new)
    return place[begin], starts[begin], starts[np.append(begin[1:], len(place)) - 1] if len(begin) else begin


def first_owner(flat: np.ndarray, starts: np.ndarray, owner: np.ndarray, length: int) -> np.ndarray:
    """For each start the smallest owner among all starts of an equal string of ``length`` bytes.

    The starts lie in the buckets of their q-grams. Each pass sorts them on their bucket and the bucket found further
    along the string, which gives finer buckets; a start that is alone in its bucket is done."""
    first = owner.copy()
    buckets = gram_buckets(flat)
    left = np.arange(len(starts), dtype=starts.dtype)
    own = buckets[starts]
    offsets = [*range(GRAM, length - GRAM, GRAM), length - GRAM]
    for k in range(len(offsets) + 1):
        order = np.argsort(own, kind="stable")
        ranked = own[order]
        new = np.append(True, ranked[1:] != ranked[:-1])[:len(ranked)]
        if k == len(offsets):
            if len(order):
                begin = np.flatnonzero(new)
                least = np.minimum.reduceat(owner[left[order]], begin)
                first[left[order]] = np.repeat(least, np.diff(np.append(begin, len(order))))
            return first
        keep = np.sort(order[~(new & np.append(new[1:], True)[:len(new)])])
        left = left[keep]
        own = (own[keep] ^ np.uint64(k + 1)) * np.uint64(0xC2B2AE3D27D4EB4F) + buckets[starts[left] + offsets[k]]
        own ^= own >> np.uint64(31)
    return first


def _runs(doc: np.ndarray, start: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Covered spans (doc, start, stop) of repeated strings, neighbouring ones joined."""
    order = np.lexsort((start, doc))
    doc, start = doc[order], start[order]
    new = np.append(True, (doc[1:] != doc[:-1]) | (start[1:] > start[:-1] + length))[:len(doc)]
    begin = np.flatnonzero(new)
    last = np.append(begin[1:], len(doc)) - 1
    return doc[begin], start[begin], start[last if len(begin) else begin] + length


def _settle(doc: np.ndarray, start: np.ndarray, flat: np.ndarray, at: np.ndarray, size: np.ndarray, length: int) -> tuple[tuple, tuple]:
    """Split fragments into repeated spans and those with strings that no smaller document here has. A fragment is
    ``size`` bytes of ``flat`` from ``at``, which stand at ``start`` in ``doc``."""
    n = np.maximum(size - length + 1, 0)
    # One entry per string: half-width numbers where they suffice, as these arrays are many times as large as the text.
    narrow = np.int32 if len(flat) < 1 << 31 else np.int64
    of = np.repeat(np.arange(len(doc), dtype=narrow), n)
    where = np.arange(len(of), dtype=narrow)
    where += np.repeat((at - np.cumsum(n) + n).astype(narrow), n)
    owner = np.unique(doc, return_inverse=True)[1].astype(narrow)[of]
    again = first_owner(flat, where, owner, length) < owner
    del owner
    position = lambda chosen: start[of[chosen]] + where[chosen] - at[of[chosen]]
    new = np.flatnonzero(~again)
    fragment = of[new]
    begin = np.flatnonzero(np.append(True, fragment[1:] != fragment[:-1])[:len(fragment)])
    left, right = new[begin], new[np.append(begin[1:], len(new))[:len(begin)] - 1]
    return (_runs(doc[of[again]], position(again), length),
            (fragment[begin], position(left), where[left], where[right].astype(np.int64) + length))


def _flat(batch: pa.RecordBatch, column: str) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column, one text after the other, and where each ends."""
    raw = [b"" if x is None else x for x in batch.column(column).cast(pa.binary()).to_pylist()]
    return np.frombuffer(b"".join(raw), np.uint8), np.cumsum(np.fromiter(map(len, raw), np.int64, len(raw)))


def _shared_anchors(texts: DataFrame, length: int, parts: int) -> DataFrame:
    """text_key and gram of the anchors that stand in at least two different texts.

    Anchors travel packed, one row per task and part of the hash space. Of a gram that a task finds in several texts it
    sends one, and reports the others at once, so that no part receives more than one text per task for a gram."""
    def packed(grams: np.ndarray, keys: np.ndarray):
        order = np.lexsort((keys, grams))
        grams, keys = grams[order], keys[order]
        new = np.append(True, grams[1:] != grams[:-1])[:len(grams)]
        fresh = new | np.append(True, keys[1:] != keys[:-1])[:len(grams)]
        grams, keys, new = grams[fresh], keys[fresh], new[fresh]
        several = ~new | np.append(~new[1:], False)[:len(new)]
        part = (grams >> np.uint64(32)) % np.uint64(parts)
        columns = []
        for chosen in (new, several):
            order = np.flatnonzero(chosen)[np.lexsort((keys[chosen], part[chosen]))]  # runs of one key compress well
            edges = np.searchsorted(part[order], np.arange(parts + 1))
            columns += [[values[order[a:b]].tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)] for values in (grams, keys)]
        return pa.RecordBatch.from_arrays([pa.array(range(parts), pa.int32()), *[pa.array(c, pa.binary()) for c in columns]],
                                          names=["part", "grams", "keys", "known_grams", "known_keys"])

    def collect(batches):
        held, size = [], 0
        for batch in slices(batches):
            flat, ends = _flat(batch, "text")
            buckets = gram_buckets(flat)
            place, _, _ = anchors(buckets, ends, length)
            key = batch.column("text_key").to_numpy().view(np.uint64)[np.searchsorted(ends, place, side="right")]
            held.append((buckets[place], key))
            size += len(place)
            if size >= HELD_BYTES // 2:
                yield packed(*map(np.concatenate, zip(*held, strict=True)))
                held, size = [], 0
        if size:
            yield packed(*map(np.concatenate, zip(*held, strict=True)))

    def compare(table: pa.Table) -> pa.Table:
        join = lambda c: np.frombuffer(b"".join(table[c].to_pylist()), np.uint64)
        grams, keys = join("grams"), join("keys")
        order = np.lexsort((keys, grams))
        grams, keys = grams[order], keys[order]
        begin = np.flatnonzero(np.append(True, grams[1:] != grams[:-1])[:len(grams)])
        size = np.diff(np.append(begin, len(grams)))
        several = np.repeat(keys[begin] != keys[begin + size - 1], size) if len(begin) else np.zeros(0, bool)
        # Half of a gram's bits tell it from the other anchors of its text; a mistake only costs some extra comparison.
        shared = (np.concatenate([grams[several], join("known_grams")]) >> np.uint64(32)).astype(np.uint32)
        return pa.table({"text_key": np.concatenate([keys[several], join("known_keys")]).view(np.int64), "gram": shared.view(np.int32)})

    rows = map_batches(texts, collect, "part int, grams binary, keys binary, known_grams binary, known_keys binary")
    return rows.groupBy("part").applyInArrow(compare, "text_key long, gram int")


def repeated_spans(documents: DataFrame, length: int = 50) -> DataFrame:
    """doc_id, spans: the byte ranges (start, stop) of each document's UTF-8 text that are covered by strings of
    ``length`` bytes which also start in a document with a smaller doc_id. Ranges may touch or overlap; documents
    without any are left out. doc_id must be unique; null texts are empty and have none."""
    if length < 2 * GRAM:
        raise ValueError(f"strings need at least {2 * GRAM} bytes")
    spark = documents.sparkSession
    shared_dir(spark)
    ship_package(spark)
    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    # Exact copies are settled by their digest: all but the first are repeated as a whole.
    marks = texts.select("doc_id", F.xxhash64("text").alias("text_key"), F.sha2("text", 256).alias("digest"),
                         F.octet_length("text").cast("long").alias("n")).filter(F.col("n") >= length)
    firsts = marks.groupBy("digest").agg(F.min("doc_id").alias("first"), F.first("text_key").alias("text_key"),
                                         F.count("*").alias("copies"), F.sum("n").alias("size")).checkpoint()
    copies = (marks.join(firsts.filter("copies > 1").select("digest", "first"), "digest").filter("doc_id != first")
              .select("doc_id", F.lit(0).cast("long").alias("start"), F.col("n").alias("stop")))
    size = firsts.agg(F.sum("size")).first()[0] or 0
    parts = max(64, size >> 24)
    shared = (_shared_anchors(texts.select(F.xxhash64("text").alias("text_key"), "text"), length, parts)
              .groupBy("text_key").agg(F.collect_set("gram").alias("grams")))
    wanted = shared.join(firsts.select("text_key", F.col("first").alias("doc_id")), "text_key").select("doc_id", "grams")

    def fragments(batches):
        held, size = [], 0

        def flush():
            doc, start, gram, length_, raw = (np.concatenate(c) for c in zip(*held, strict=True))
            at = np.cumsum(length_) - length_
            (d, a, b), (of, begin, left, right) = _settle(doc, start, raw, at, length_, length)
            content = raw.tobytes()
            pieces = [content[x:y] for x, y in zip(left.tolist(), right.tolist(), strict=True)]
            part = (gram[of] >> np.uint64(32)) % np.uint64(parts * 8)
            none = pa.nulls(len(d), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(d % (parts * 8), pa.int64()), pa.array(d), pa.array(a), pa.array(b), none], names=names)
            yield pa.RecordBatch.from_arrays([pa.array(part.astype(np.int64)), pa.array(doc[of]), pa.array(begin),
                                              pa.nulls(len(of), pa.int64()), pa.array(pieces, pa.binary())], names=names)

        for batch in slices(batches):
            flat, ends = _flat(batch, "text")
            buckets = gram_buckets(flat)
            place, first, last = anchors(buckets, ends, length)
            of = np.searchsorted(ends, place, side="right")
            lists = batch.column("grams")
            told = lists.flatten().to_numpy().view(np.uint32).astype(np.uint64)
            teller = np.repeat(np.arange(batch.num_rows), lists.value_lengths().fill_null(0).to_numpy())
            row = np.uint64(32)
            keep = np.isin(buckets[place] >> row | of.astype(np.uint64) << row, told | teller.astype(np.uint64) << row)
            place, first, last, of = place[keep], first[keep], last[keep], of[keep]
            n = last - first + length
            begins = np.append(0, ends)[of]
            held.append((batch.column("doc_id").to_numpy()[of], first - begins, buckets[place], n, flat[ragged(first, n)]))
            size += int(n.sum())
            if size >= HELD_BYTES:
                yield from flush()
                held, size = [], 0
        if size:
            yield from flush()

    def finish(table: pa.Table) -> pa.Table:
        done = table.filter(table["piece"].is_null())
        rest = table.filter(table["piece"].is_valid())
        raw = rest["piece"].to_pylist()
        size = np.fromiter(map(len, raw), np.int64, len(raw))
        spans, _ = _settle(rest["doc_id"].to_numpy(), rest["start"].to_numpy(), np.frombuffer(b"".join(raw), np.uint8),
                          np.cumsum(size) - size, size, length)
        return pa.table({c: np.concatenate([done[c].to_numpy(), s]) for c, s in zip(("doc_id", "start", "stop"), spans, strict=True)})

    names = ["part", "doc_id", "start", "stop", "piece"]
    # An outer join, so that a caller who joins the result to the same columns in the same way shares this shuffle.
    found = map_batches(documents.select("doc_id", "text").join(wanted, "doc_id", "left"), fragments, "part long, doc_id long, start long, stop long, piece binary")
    spans = found.groupBy("part").applyInArrow(finish, SPANS).unionByName(copies)
    return spans.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans"))


def _cut(text: bytes, spans: list[dict] | None) -> tuple[bytes, int]:
    """What is left of a text without its spans, and the number of separate runs removed."""
    kept, at, runs = [], 0, 0
    end = -1
    for span in spans or ():
        if span["start"] > end:
            runs += 1
            kept.append(text[at:span["start"]])
        end = max(end, span["stop"])
        at = max(at, end)
    return b"".join([*kept, text[at:]]), runs


def remove_repeats(documents: DataFrame, length: int = 50) -> DataFrame:
    """All columns of ``documents`` with the repeated passages cut out of ``text``. A character of which only some bytes
    go is dropped. Null texts stay null; a text that is repeated as a whole becomes empty. ``n_chars``, if present,
    follows the new text."""
    def run(batches):
        for batch in slices(batches):
            raw = batch.column("text").cast(pa.binary()).to_pylist()
            left = [None if t is None else _cut(t, s)[0].decode(errors="ignore") for t, s in zip(raw, batch.column(added).to_pylist(), strict=True)]
            columns = {c: batch.column(c) for c in names} | {"text": pa.array(left, pa.string())}
            if "n_chars" in columns:
                columns["n_chars"] = pa.array([None if t is None else len(t) for t in left], batch.column("n_chars").type)
            yield pa.RecordBatch.from_pydict(columns)

    names = documents.columns
    added = max(names, key=len) + "_spans"  # longer than any name, so it clashes with none
    # Texts are joined just as in the search for spans, so both share one shuffle of them.
    joined = documents.select("doc_id", "text").join(repeated_spans(documents, length).withColumnRenamed("spans", added), "doc_id", "left")
    if len(names) > 2:
        joined = joined.join(documents.drop("text").dropDuplicates(["doc_id"]), "doc_id", "left")
    return map_batches(joined, run, documents.schema)


def repeated_passages(spark, tables_dir: str) -> DataFrame:
    """What the removal of repeated passages of 50 bytes does to every document: bytes and runs removed, and the digest
    of the bytes kept."""
    def run(batches):
        for batch in slices(batches):
            rows = []
            for doc_id, text, spans in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "spans")), strict=True):
                raw = (text or "").encode()
                kept, runs = _cut(raw, spans)
                rows.append((doc_id, len(raw), len(raw) - len(kept), runs, hashlib.sha256(kept).hexdigest()))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names=names)

    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return map_batches(documents.join(repeated_spans(documents), "doc_id", "left"), run,
                       "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
