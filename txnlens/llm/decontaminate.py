"""Benchmark decontamination: find training passages that hold test items.

The test items form a BM25 inverted index with block maxima. Every passage of every document is a query; block-max WAND
skips items that cannot reach the threshold. What it retrieves is confirmed by the overlap of the item's first part
(the question) and last part (the answer) with the passage.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from math import log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlens.llm.batches import map_batches, ragged, slices, texts
from txnlens.session import shared_dir

WORD = re.compile(r"\w+")
RESULT = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"


class Postings:
    """The items that hold a term, in order of their number, with the term's share of each item's full score."""

    BLOCK = 64

    def __init__(self, entries: list[tuple[int, float]]):
        self.items = [i for i, _ in entries]
        self.shares = [s for _, s in entries]
        self.peaks = [max(self.shares[a:a + self.BLOCK]) for a in range(0, len(entries), self.BLOCK)]
        self.peak = max(self.peaks)


class Cursor:
    """A place in a term's postings during one search."""

    def __init__(self, postings: Postings):
        self.postings, self.at, self.item = postings, 0, postings.items[0]

    def seek(self, item: int) -> bool:
        """Move to the first posting at ``item`` or later; false at the end."""
        items = self.postings.items
        while self.at < len(items) and items[self.at] < item:
            block_end = (self.at // Postings.BLOCK + 1) * Postings.BLOCK
            self.at = block_end if block_end <= len(items) and items[block_end - 1] < item else self.at + 1
        self.item = items[self.at] if self.at < len(items) else None
        return self.item is not None

    def block(self, item: int) -> tuple[float, int]:
        """The peak of the block that would hold ``item``, and the last item of that block."""
        items, k = self.postings.items, self.at // Postings.BLOCK
        while (k + 1) * Postings.BLOCK < len(items) and items[(k + 1) * Postings.BLOCK - 1] < item:
            k += 1
        return self.postings.peaks[k], items[min((k + 1) * Postings.BLOCK, len(items)) - 1]


class Totals(NamedTuple):
    """What scores need to know of all items with words, also of those in other indexes."""

    items: int
    mean: float
    held: dict[str, int]  # the number of items that hold a word


def passage_step(n_words: int) -> int:
    """Half the length of the passages in which an item of ``n_words`` words is looked for: the power of two that leaves
    room for a quarter more words than the item has."""
    return 1 << (n_words + n_words // 4 - 1).bit_length()


def totals_of(items: list[tuple[int, str]]) -> Totals:
    words = [found for _, text in items if (found := WORD.findall(text.lower()))]
    return Totals(len(words), sum(map(len, words)) / max(1, len(words)), Counter(w for found in words for w in set(found)))


class ItemIndex:
    """BM25 over test items. A score is the share of what the item's own text would score against it, so that one
    threshold suits short and long items. An index of a part of the items takes the ``totals`` of all. Passages suit the
    longest item, so items of other lengths belong in an index of their own (see ``indexes_by_length``)."""

    def __init__(self, items: list[tuple[int, str]], threshold: float, k1: float = 1.2, b: float = 0.75, totals: Totals | None = None):
        self.threshold = threshold
        self.items = [(i, words) for i, text in items if (words := WORD.findall(text.lower()))]
        self.step = passage_step(max((len(words) for _, words in self.items), default=1))
        count, mean, held = totals or totals_of(items)
        lists, telling, self.rest = defaultdict(list), defaultdict(list), []
        for number, (_, words) in enumerate(self.items):
            part = {w: log(1 + (count - held[w] + 0.5) / (held[w] + 0.5)) * n * (k1 + 1)
                    / (n + k1 * (1 - b + b * len(words) / mean)) for w, n in Counter(words).items()}
            full, rest = sum(part.values()), 0.0
            for w in sorted(part, key=lambda w: (part[w], w)):
                share = part[w] / full
                lists[w].append((number, share))
                if rest + share <= threshold / 2:
                    rest += share
                else:
                    telling[w].append((number, share))
            self.rest.append(rest)
        self.terms = {w: Postings(entries) for w, entries in lists.items()}
        # The terms of each item that say most, as flat postings for possible().
        self.codes = {w: k for k, w in enumerate(telling)}
        self.counts = np.array([len(e) for e in telling.values()], np.int64)
        self.starts = np.cumsum(self.counts) - self.counts
        self.numbers = np.array([n for e in telling.values() for n, _ in e], np.int64)
        self.shares = np.array([x for e in telling.values() for _, x in e])

    def possible(self, documents: list[list[str]]) -> list[tuple[int, int]]:
        """(document, step) of all passages that may reach the threshold for some item. A passage spans two steps
        of at least an item's length, so each possible place of an item lies within one. The terms of an item that say
        least add up to half the threshold at most; a passage needs the other half from terms that say more, and few
        passages have any of these."""
        code = self.codes.get
        found = np.array([code(w, -1) for words in documents for w in words], np.int64)
        sizes = np.array([len(words) for words in documents], np.int64)
        held = np.flatnonzero(found >= 0)
        steps = sizes // self.step + 1
        first = np.cumsum(steps) - steps
        owner = np.repeat(np.arange(len(documents)), sizes)[held]
        step = first[owner] + (held - (np.cumsum(sizes) - sizes)[owner]) // self.step
        term = found[held]
        at, step = ragged(self.starts[term], self.counts[term]), np.repeat(step, self.counts[term])
        width = max(1, len(self.items))
        pair, where = np.unique(np.concatenate([step, step - 1]) * width + np.tile(self.numbers[at], 2), return_inverse=True)
        total = np.bincount(where, np.tile(self.shares[at], 2), len(pair))
        enough = total + np.array(self.rest + [0.0])[pair % width] >= self.threshold - 1e-9
        passages = np.unique(pair[enough] // width)
        passages = passages[passages >= 0]
        owner = np.searchsorted(first, passages, side="right") - 1
        return list(zip(owner.tolist(), (passages - first[owner]).tolist(), strict=True))

    def search(self, words: set[str]) -> dict[int, float]:
        """Numbers and scores of all items that reach the threshold for a passage of these words."""
        cursors = [Cursor(self.terms[w]) for w in words if w in self.terms]
        found: dict[int, float] = {}
        need = self.threshold - 1e-9
        while cursors:
            cursors.sort(key=lambda c: c.item)
            bound, pivot = 0.0, None
            for k, cursor in enumerate(cursors):
                bound += cursor.postings.peak
                if bound >= need:
                    pivot = cursor.item
                    break
            if pivot is None:
                break
            while k + 1 < len(cursors) and cursors[k + 1].item == pivot:
                k += 1
            blocks = [c.block(pivot) for c in cursors[:k + 1]]
            if sum(peak for peak, _ in blocks) < need:
                after = min(last for _, last in blocks) + 1
                if k + 1 < len(cursors):
                    after = min(after, cursors[k + 1].item)
                target = max(after, pivot + 1)
            elif cursors[0].item == pivot:
                score = sum(c.postings.shares[c.at] for c in cursors[:k + 1])
                if score >= need:
                    found[pivot] = score
                target = pivot + 1
            else:
                target = pivot
            cursors = [c for c in cursors if c.item >= target or c.seek(target)]
        return found


def _overlap(part: list[str], passage: set[tuple[str, ...]]) -> float:
    """Share of the word triples of a part of an item that the passage has too (words, if the part is shorter)."""
    n = min(3, len(part))
    runs = [tuple(part[k:k + n]) for k in range(len(part) - n + 1)]
    return sum(r in passage for r in runs) / len(runs)


def indexes_by_length(items: list[tuple[int, str]], threshold: float, totals: Totals | None = None) -> list[ItemIndex]:
    """One index for each passage length, so that an item is looked for in the same passages whatever other items there
    are. There are about as many as the longest item's length has binary digits."""
    totals = totals or totals_of(items)
    groups = defaultdict(list)
    for item, text in items:
        if n := len(WORD.findall(text.lower())):
            groups[passage_step(n)].append((item, text))
    return [ItemIndex(groups[step], threshold, totals=totals) for step in sorted(groups)]


def _matches(batch: list[str], indexes: list[ItemIndex], least_overlap: float) -> Iterator[tuple[int, int, float, float, float]]:
    """Items that the texts hold: place of the text, item_id, best score and the overlaps of question and answer."""
    documents = [WORD.findall(t.lower()) for t in batch]
    for index in indexes:
        found: dict[tuple[int, int], tuple[float, float, float]] = {}
        for k, step in index.possible(documents):
            passage = documents[k][step * index.step:(step + 2) * index.step]
            for number, score in index.search(set(passage)).items():
                item = index.items[number][1]
                runs = {tuple(passage[a:a + n]) for n in (1, 2, 3) for a in range(len(passage) - n + 1)}
                middle = (len(item) + 1) // 2
                overlaps = _overlap(item[:middle], runs), _overlap(item[middle:] or item, runs)
                if min(overlaps) >= least_overlap:
                    found[k, number] = max(found.get((k, number), (0.0,)), (score, *overlaps))
        for (k, number), values in found.items():
            yield k, index.items[number][0], *values


def item_indexes(benchmark: DataFrame, threshold: float, items_per_index: int) -> list[list[ItemIndex]]:
    """Indexes over all items with a text, in blocks of about ``items_per_index`` items, which bounds what a task is sent.
    Scores are the same however many blocks there are."""
    def split(batches):
        for batch in slices(batches):
            words = [WORD.findall(t.lower()) for t in texts(batch)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("item_id"), batch.column("text"), pa.array(map(len, words), pa.int64()),
                 pa.array([sorted(set(w)) for w in words], pa.list_(pa.string()))], names=["item_id", "text", "n", "words"])

    def index(block: DataFrame, totals: Totals | None = None) -> list[ItemIndex]:
        rows = sorted(map(tuple, block.select("item_id", "text").collect()), key=lambda x: (x[0] is None, x))
        return indexes_by_length(rows, threshold, totals)

    items = benchmark.select(F.col("item_id").cast("long"), "text").filter("text is not null")
    blocks = -(-items.count() // items_per_index)
    if blocks <= 1:
        return [index(items)]
    shared_dir(benchmark.sparkSession)
    items = (map_batches(items, split, "item_id long, text string, n long, words array<string>").filter("n > 0")
             .withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)).cast("int")).checkpoint())
    count, mean = items.agg(F.count("*"), F.avg("n")).first()
    held = (items.select("block", F.explode("words").alias("word")).groupBy("word")
            .agg(F.count("*").alias("held"), F.collect_set("block").alias("blocks")).checkpoint())
    return [index(items.filter(F.col("block") == k), Totals(
        count, mean, dict(map(tuple, held.filter(F.array_contains("blocks", k)).select("word", "held").collect()))))
        for k in range(blocks)]


def find_leaks(documents: DataFrame, benchmark: DataFrame, threshold: float = 0.6, least_overlap: float = 0.5,
               items_per_index: int = 20000) -> DataFrame:
    """doc_id, item_id, score, question_overlap, answer_overlap: every test item that a document holds.

    An item counts when a passage reaches ``threshold`` of its full BM25 score and ``least_overlap`` of the word
    triples in each half of the item. Items without words and null or empty texts never match; items or documents that
    repeat are reported each. A benchmark of more than ``items_per_index`` items is searched in blocks. An empty
    benchmark gives an empty result."""
    def search(indexes: list[ItemIndex]):
        def run(batches):
            for batch in slices(batches):
                ids = batch.column("doc_id").to_pylist()
                rows = [(ids[k], *match) for k, *match in _matches(texts(batch), indexes, least_overlap)]
                columns = list(zip(*rows, strict=True)) or [()] * 5
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 2 + [pa.float64()] * 3, strict=True)],
                    names=["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])
        return run

    documents = documents.select(F.col("doc_id").cast("long"), "text")
    return reduce(DataFrame.unionAll, [map_batches(documents, search(indexes), RESULT)
                                       for indexes in item_indexes(benchmark, threshold, items_per_index)])


def without_leaks(documents: DataFrame, benchmark: DataFrame, threshold: float = 0.6, least_overlap: float = 0.5,
                  items_per_index: int = 20000) -> DataFrame:
    """The documents, with all their columns, that hold no test item, by the rules of find_leaks. Null and empty texts hold
    none and stay."""
    def search(indexes: list[ItemIndex]):
        def run(batches):
            for batch in slices(batches):
                keep = np.ones(batch.num_rows, bool)
                keep[[k for k, *_ in _matches(texts(batch), indexes, least_overlap)]] = False
                yield batch.filter(pa.array(keep))
        return run

    for indexes in item_indexes(benchmark, threshold, items_per_index):
        documents = map_batches(documents, search(indexes), documents.schema)
    return documents


def benchmark_leaks(spark, tables_dir: str) -> DataFrame:
    """Every benchmark item found in any document."""
    return find_leaks(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                      spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
