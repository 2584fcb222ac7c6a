"""Byte-level byte-pair encoding by a finite-state transducer, and decoding that follows UTF-8 across tokens.

The merges of a vocabulary are compiled into a machine that reads a pre-token byte by byte. It rests on one property
of byte-pair merges: tokens are the encoding of their bytes exactly when every two neighbours are the encoding of
theirs. So each byte read ends one token, and the machine only keeps the boundaries from which a longer token may still
grow. Once all of them share a first token, that token is emitted. A state is what lies behind that point; states and
moves are made when a text first needs them.
"""

from __future__ import annotations

import base64
import codecs
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlens.llm.batches import list_array, map_batches, slices, texts
from txnlens.llm.token_counts import BREAK, SPLIT_PATTERN, read_ranks

KEPT = 400_000  # states and pairs of tokens
KEPT_PIECES = 150_000
LONG_PIECE = 64
DECODED_TOKENS = 4096
PART_CHARS = 1 << 20


class State:
    """Open bytes after the last token emitted, the token that ends at each of their offsets (first the one emitted), the
    offsets from which a longer token may still grow, and the tokens left if the text ends here."""

    __slots__ = ("pending", "ends", "live", "moves", "rest")

    def __init__(self, pending: bytes, ends: tuple, live: list[int]):
        self.pending, self.ends, self.live = pending, ends, live
        self.moves: dict[int, tuple[tuple, State]] = {}
        self.rest: tuple | None = None


class Transducer:
    """The machine of one vocabulary. ``ranks`` maps each token's bytes to its number; lower numbers merge first."""

    def __init__(self, ranks: dict[bytes, int]):
        if any(bytes([b]) not in ranks for b in range(256)):
            raise ValueError("the vocabulary lacks single bytes")
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.never = max(self.tokens) + 1
        # Every start of a token, with the token's number where it is a whole one.
        self.starts = {token[:n]: None for token in ranks for n in range(1, len(token))} | ranks
        self.neighbours: dict[tuple[int | None, int], bool] = {}
        self._forget()

    def _forget(self) -> None:
        self.neighbours.clear()
        self.states: dict[tuple[int | None, bytes], State] = {}
        self.free, self.strict = State(b"", (None,), [0]), State(b"", (None,), [0])

    def merge(self, text: bytes) -> list[bytes]:
        """The encoding of a few bytes by the definition: join the leftmost of the lowest-ranked neighbours, again and
        again."""
        rank, never = self.ranks.get, self.never
        parts = [text[k:k + 1] for k in range(len(text))]
        pairs = [rank(text[k:k + 2], never) for k in range(len(text) - 1)]
        while pairs and (least := min(pairs)) < never:
            k = pairs.index(least)
            parts[k] = joined = parts[k] + parts.pop(k + 1)
            del pairs[k]
            if k:
                pairs[k - 1] = rank(parts[k - 1] + joined, never)
            if k < len(pairs):
                pairs[k] = rank(joined + parts[k + 1], never)
        return parts

    def _fits(self, before: int | None, token: int) -> bool:
        """Whether ``token`` may follow ``before`` in an encoding (or start one)."""
        known = self.neighbours.get((before, token))
        if known is None:
            pair = [self.tokens[t] for t in (before, token) if t is not None]
            known = self.neighbours[before, token] = self.merge(b"".join(pair)) == pair
        return known

    def _path(self, ends: tuple, stop: int) -> tuple:
        """The tokens up to offset ``stop``."""
        found = []
        while stop:
            found.append(ends[stop])
            stop -= len(self.tokens[ends[stop]])
        return tuple(reversed(found))

    def _move(self, state: State, byte: int, strict: bool) -> tuple[tuple, State]:
        text, ends, live, token = state.pending + bytes((byte,)), state.ends, [], None
        for k in state.live:
            rank = self.starts.get(text[k:], -1)
            if rank == -1:
                continue
            live.append(k)
            if token is None and rank is not None and self._fits(ends[k], rank):
                token = rank
        ends = (*ends, token)
        live.append(len(text))
        done = ()
        if live[0]:  # the first open token can't grow any more: go back to the last boundary that all others share
            heads = set(live)
            while len(heads) > 1:
                far = max(heads)
                heads.remove(far)
                heads.add(far - len(self.tokens[ends[far]]))
            cut = heads.pop()
            done = self._path(ends, cut)
            if cut and not strict:  # start afresh behind the token
                after = self.free
                for open_byte in text[cut:]:
                    more, after = after.moves.get(open_byte) or self._move(after, open_byte, strict)
                    done += more
                state.moves[byte] = done, after
                return done, after
            text, ends, live = text[cut:], ends[cut:], [k - cut for k in live]
        key = ends[0] if strict else -1, text
        after = self.states.get(key)
        if after is None:
            after = self.states[key] = State(text, ends, live)
        state.moves[byte] = done, after
        return done, after

    def _run(self, piece: bytes, strict: bool) -> list[int]:
        state, out = self.strict if strict else self.free, []
        for byte in piece:
            done, state = state.moves.get(byte) or self._move(state, byte, strict)
            if done:
                out += done
        if state.rest is None:
            state.rest = self._path(state.ends, len(state.pending))
        out += state.rest
        return out

    def encode(self, piece: bytes) -> list[int]:
        """The tokens of a pre-token. One that is a token itself stays whole.

        States that forget the token before are few and nearly always right. Where two tokens turn out not to be
        neighbours in any encoding, states that remember it read the pre-token again."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        if len(self.states) + len(self.neighbours) > KEPT:
            self._forget()
        out = self._run(piece, strict=False)
        if all(map(self.neighbours.get, zip(out, out[1:]))) or all(map(self._fits, out, out[1:])):  # most pairs are known
            return out
        return self._run(piece, strict=True)


class Pieces(dict):
    """Encodings of the pre-tokens seen lately. When half of the room is full, these become the older ones, and those that
    are still in use come back from there."""

    def __init__(self, machine: Transducer):
        super().__init__()
        self.machine = machine
        self.older: dict[str, tuple[int, ...]] = {}

    def __missing__(self, piece: str) -> tuple[int, ...]:
        found = self.older.get(piece) or tuple(self.machine.encode(piece.encode()))
        if len(piece) <= LONG_PIECE:
            if len(self) >= KEPT_PIECES // 2:
                self.older = dict(self)
                self.clear()
            self[piece] = found
        return found


def parts(text: str) -> Iterator[str]:
    """A long text in parts that can be split into pre-tokens one by one: cut before blanks that follow visible text."""
    at = 0
    while len(text) - at > PART_CHARS and (found := BREAK.search(text, at + PART_CHARS)):
        yield text[at:found.start()]
        at = found.start()
    yield text[at:] if at else text


class Decoder:
    """Text of tokens as they arrive, some thousand at a time. A character that they leave unfinished is completed by the
    next ones. Bytes that can't be UTF-8 become U+FFFD."""

    def __init__(self, tokens: dict[int, bytes]):
        self.tokens = tokens
        self.utf8 = codecs.getincrementaldecoder("utf-8")("replace")

    def decode(self, ids: list[int]) -> str:
        self.utf8.reset()
        out = [self.utf8.decode(b"".join(map(self.tokens.__getitem__, ids[k:k + DECODED_TOKENS]))) for k in range(0, len(ids), DECODED_TOKENS)]
        return "".join(out) + self.utf8.decode(b"", final=True)


def parse_ranks(ranks: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}


@lru_cache(maxsize=1)
def _encoder(ranks: bytes) -> Pieces:
    """Kept by a Python worker from one task to the next."""
    return Pieces(Transducer(parse_ranks(ranks)))


@lru_cache(maxsize=1)
def _decoder(ranks: bytes) -> Decoder:
    return Decoder({rank: token for token, rank in parse_ranks(ranks).items()})


def encode_documents(documents: DataFrame, ranks: bytes) -> DataFrame:
    """doc_id and token ids of every whole text. ``ranks`` is the content of a rank file. Null and empty texts have no
    ids, repeated rows are encoded each, other columns are ignored."""
    def run(batches):
        split = regex.compile(SPLIT_PATTERN).findall
        known = _encoder(ranks)
        for batch in slices(batches):
            ids = [np.fromiter(chain.from_iterable(map(known.__getitem__, chain.from_iterable(map(split, parts(text))))), np.int32)
                   for text in texts(batch)]
            column = list_array(np.concatenate(ids), np.fromiter(map(len, ids), np.int64, len(ids)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), column], names=["doc_id", "ids"])

    return map_batches(documents.select(F.col("doc_id").cast("long"), "text"), run, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """doc_id, ids and the text that the ids stand for. Null or no ids give an empty text; an id that the vocabulary
    lacks ends the job with a KeyError."""
    def run(batches):
        decoder = _decoder(ranks)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                some = batch.slice(start, 256)
                text = [decoder.decode(ids.values.to_numpy().tolist() if ids.is_valid else []) for ids in some.column("ids")]
                yield pa.RecordBatch.from_arrays([some.column("doc_id"), some.column("ids"), pa.array(text, pa.string())],
                                                 names=["doc_id", "ids", "text"])

    return map_batches(encoded.select("doc_id", "ids"), run, "doc_id long, ids array<int>, text string")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document, decode it again, and return the number of tokens with digests of the ids and of the
    decoded text."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return decode_documents(encode_documents(documents, ranks), ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
