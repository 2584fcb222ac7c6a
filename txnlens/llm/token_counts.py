"""Token counts that survive edits: a text keeps a segment tree over runs of its pre-tokens, and an edit re-encodes
only the runs it touches and their neighbours.

Byte-pair merges never cross a pre-token, and a pre-token never continues from a visible character into a blank.
A text may therefore be cut before any blank that follows a visible character: the counts of the parts add up to
the count of the whole text.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlens.llm.batches import map_batches, slices, texts

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BREAK = re.compile(r"(?<=\S)(?=\s)")


def read_ranks(path: str) -> bytes:
    """The content of a rank file (base64 token and rank per line), to be sent to the tasks."""
    with open(path, "rb") as file:
        return file.read()


def encoder(ranks: bytes) -> tiktoken.Encoding:
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={})


class SumTree:
    """Sums of a fixed number of leaves; changing a leaf updates the sums on its path to the root."""

    def __init__(self, leaves: list[int]):
        self.first = max(1, 1 << (len(leaves) - 1).bit_length()) if leaves else 1
        self.sums = [0] * self.first + leaves + [0] * (self.first - len(leaves))
        for i in range(self.first - 1, 0, -1):
            self.sums[i] = self.sums[2 * i] + self.sums[2 * i + 1]

    def set(self, leaf: int, value: int) -> None:
        i = self.first + leaf
        change = value - self.sums[i]
        while i:
            self.sums[i] += change
            i //= 2

    @property
    def total(self) -> int:
        return self.sums[1]

    def leaf_at(self, offset: int) -> tuple[int, int]:
        """The leaf that holds ``offset`` and the sum of all leaves before it."""
        i, before = 1, 0
        while i < self.first:
            i *= 2
            if offset >= before + self.sums[i]:
                before += self.sums[i]
                i += 1
        return i - self.first, before


def cut_runs(text: str, run_chars: int) -> list[str]:
    """The text in runs of ``run_chars`` characters or a little more, cut where no pre-token can cross. The last run has
    half as many at least, unless it is the only one. A text without blanks stays whole."""
    cuts, at = [0], run_chars
    while at < len(text) and (found := BREAK.search(text, at)) and len(text) - found.start() >= run_chars // 2:
        cuts.append(found.start())
        at = found.start() + run_chars
    return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)], strict=True)]


class CountedText:
    """A text with its token count, kept up to date under edits. ``encoded`` counts the characters encoded so far."""

    def __init__(self, text: str, count: Callable[[str], int], run_chars: int = 1024):
        self.count, self.run_chars = count, run_chars
        self.runs = cut_runs(text, run_chars)
        self.encoded = len(text)
        self._plant([count(r) for r in self.runs])

    def _plant(self, counts: list[int]) -> None:
        self.tokens = SumTree(counts)
        self.lengths = SumTree([len(r) for r in self.runs])

    @property
    def n_tokens(self) -> int:
        return self.tokens.total

    @property
    def text(self) -> str:
        return "".join(self.runs)

    def replace(self, start: int, stop: int, new: str) -> int:
        """Replace the characters [start, stop) and return the new token count. Offsets beyond the text are cut to
        it. The touched runs are joined with the run before and the first run with text after, as the edit may have
        removed the blank between, and the joined text is cut into runs again. These take the places of the old ones;
        places left over become empty. Where there are more runs than places, the trees are planted anew from the counts
        that are known."""
        size = self.lengths.total
        start = min(max(start, 0), size)
        stop = min(max(stop, start), size)
        first, before = self.lengths.leaf_at(min(start, max(size - 1, 0)))
        last, _ = self.lengths.leaf_at(min(stop, max(size - 1, 0)))
        first, last = min(first, len(self.runs) - 1), min(last, len(self.runs) - 1)
        while first > 0:
            first -= 1
            before -= len(self.runs[first])
            if self.runs[first]:
                break
        while last + 1 < len(self.runs):
            last += 1
            if self.runs[last]:
                break
        joined = "".join(self.runs[first:last + 1])
        joined = joined[:start - before] + new + joined[stop - before:]
        runs = cut_runs(joined, self.run_chars)
        counts = [self.count(r) for r in runs]
        spare = last + 1 - first - len(runs)
        if spare < 0:
            known = self.tokens.sums[self.tokens.first:self.tokens.first + len(self.runs)]
            self.runs[first:last + 1] = runs
            self._plant(known[:first] + counts + known[last + 1:])
        else:
            for k, run, n in zip(range(first, last + 1), runs + [""] * spare, counts + [0] * spare, strict=True):
                self.runs[k] = run
                self.lengths.set(k, len(run))
                self.tokens.set(k, n)
        self.encoded += len(joined)
        return self.n_tokens


def count_tokens(documents: DataFrame, ranks: bytes, edits: str | None = None) -> DataFrame:
    """doc_id, n_tokens of every whole text and, after its edits, n_tokens_edited and the characters encoded again.

    ``edits`` names an array column of (start, stop, replacement) structs, applied one after the other with offsets
    in code points of the text as it then is; without it nothing is edited. Null text is empty, null edits are none,
    a null replacement deletes. Repeated rows are counted each, other columns are ignored."""
    def run(batches):
        codec = encoder(ranks)
        count = lambda text: len(codec.encode_ordinary(text))
        for batch in slices(batches):
            out = []
            for doc_id, text, changes in zip(batch.column("doc_id").to_pylist(), texts(batch),
                                             batch.column("edits").to_pylist(), strict=True):
                counted = CountedText(text, count)
                n = counted.n_tokens
                for change in changes or ():
                    counted.replace(change["start"], change["stop"], change["replacement"] or "")
                out.append((doc_id, n, counted.n_tokens, counted.encoded - len(text)))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out, strict=True)], names=names)

    names = ["doc_id", "n_tokens", "n_tokens_edited", "chars_encoded_again"]
    kind = "array<struct<start: int, stop: int, replacement: string>>"
    changes = (F.col(edits) if edits else F.lit(None)).cast(kind)
    return map_batches(documents.select(F.col("doc_id").cast("long"), "text", changes.alias("edits")), run,
                       ", ".join(f"{n} long" for n in names))
