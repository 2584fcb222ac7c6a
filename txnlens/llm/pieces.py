"""SentencePiece encoding and decoding: the best split of a text into vocabulary pieces by log score (unigram Viterbi).

Pieces lie in a double-array trie over bytes. The trie is walked from all byte positions of many words at once, and
the Viterbi steps run over the same flat arrays, so that a task spends its time in array operations. A blank is kept
as a marker inside pieces; characters without a piece become byte pieces. Decoding gives back the exact text.
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlens.llm.batches import list_array, map_batches, ragged, slices, texts

MARKER = "▁"
BLANK = 0xFF  # stands for the whitespace marker in byte arrays; no UTF-8 text holds this byte
WORD = re.compile(" *[^ ]+| +")
BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")


@dataclass(frozen=True)
class Vocabulary:
    """Pieces as bytes with log scores, ids of the 256 byte pieces, and the trie (base, check, piece at node)."""

    flat: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    scores: np.ndarray
    byte_ids: np.ndarray
    base: np.ndarray
    check: np.ndarray
    piece: np.ndarray


def build_trie(pieces: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A double-array trie: the child of node s by byte c is base[s] + c if check there is s."""
    tree: list[dict[int, int]] = [{}]
    ids = [-1]
    for piece, i in pieces.items():
        node = 0
        for c in piece:
            if c not in tree[node]:
                tree[node][c] = len(tree)
                tree.append({})
                ids.append(-1)
            node = tree[node][c]
        ids[node] = i
    # A node with one child takes the next free cell. Larger families are placed ever further to the right, which
    # wastes some cells but never searches a stretch twice.
    size = 8 * len(tree) + 1024
    base, check, piece_at = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
    taken = bytearray(size)
    taken[0] = 1
    free, family, queue = 256, 1, [(0, 0)]
    for node, slot in queue:
        piece_at[slot] = ids[node]
        codes = list(tree[node])
        if not codes:
            continue
        if len(codes) == 1:
            free = taken.index(0, free)
            at = free - codes[0]
        else:
            at = family
            while any(taken[at + c] for c in codes):
                at += 1
            family = at
        base[slot] = at
        for c in codes:
            taken[at + c] = 1
            check[at + c] = slot
            queue.append((tree[node][c], at + c))
    used = len(taken.rstrip(b"\0")) + 256
    base, check, piece_at = base[:used], check[:used], piece_at[:used]
    return base, check, piece_at


def vocabulary(pieces: list[str], scores: list[float]) -> Vocabulary:
    """Pieces in the order of their ids, with natural-log scores. Pieces named <0x00> to <0xFF> carry single bytes;
    all 256 must be there. Other pieces in angle brackets without a score of their own never match a text."""
    byte_ids, table, content = np.zeros(256, np.int32), {}, []
    for i, piece in enumerate(pieces):
        if found := BYTE_PIECE.fullmatch(piece):
            byte_ids[int(found[1], 16)] = i
            content.append(bytes([int(found[1], 16)]))
            continue
        raw = b"\xff".join(part.encode() for part in piece.split(MARKER))
        content.append(raw if scores[i] > -np.inf else b"")
        if scores[i] > -np.inf and raw:
            if re.search(rb"[^\xff]\xff", raw):
                raise ValueError(f"piece {i} crosses from one word into the next")
            table[raw] = i
    lengths = np.fromiter(map(len, content), np.int64)
    return Vocabulary(np.frombuffer(b"".join(content), np.uint8), np.cumsum(lengths) - lengths, lengths,
                      np.array(scores), byte_ids, *build_trie(table))


def read_vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a SentencePiece model file. Scores that are merge ranks (0, -1, -2, ...) are turned into the
    log frequencies that Zipf's law gives for those ranks; log scores are taken as they are."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    score = np.array([model.get_score(i) for i in ids])
    plain = np.array([not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)) for i in ids])
    if np.all(score[plain] == np.round(score[plain])):
        score = -np.log(2.7 - score) - np.log(np.log(len(score)))
    return vocabulary([model.id_to_piece(i) for i in ids], np.where(plain, score, -np.inf).tolist())


def encode_words(words: list[bytes], v: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The piece ids of all words, one word after the other, and the number of pieces of each word."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    flat = np.frombuffer(b"".join(words), np.uint8)
    n = len(flat)
    word_start = np.cumsum(sizes) - sizes
    within = np.arange(n) - np.repeat(word_start, sizes)
    left = np.repeat(sizes, sizes) - within
    from_, length, ids, score = [], [], [], []
    at, node, depth = np.arange(n, dtype=np.int32), np.zeros(n, np.int32), 0
    while len(at):
        slot = v.base[node] + flat[at + depth]
        ok = v.check[slot] == node
        at, node = at[ok], slot[ok]
        depth += 1
        found = v.piece[node]
        hit = found >= 0
        from_.append(at[hit])
        length.append(np.full(int(hit.sum()), depth, np.int16))
        ids.append(found[hit])
        score.append(v.scores[found[hit]].astype(np.float32))
        more = left[at] > depth
        at, node = at[more], node[more]
    # A byte that is no piece can stand alone; the first byte of a character pays more than any piece costs.
    alone = np.ones(n, bool)
    alone[from_[0]] = False
    rest = np.flatnonzero(alone).astype(np.int32)
    unknown = float(v.scores[np.isfinite(v.scores)].min()) - 10
    from_.append(rest)
    length.append(np.ones(len(rest), np.int16))
    ids.append(v.byte_ids[flat[rest]])
    score.append(np.where((flat[rest] & 0xC0) == 0x80, 0.0, unknown).astype(np.float32))
    from_, length, ids, score = map(np.concatenate, (from_, length, ids, score))
    longest = int(sizes.max(initial=0))
    step = within[from_].astype(np.uint16 if longest < 1 << 16 else np.int64)  # short keys are sorted much faster
    order = np.argsort(step, kind="stable")
    from_, length, ids, score = from_[order], length[order], ids[order], score[order]
    steps = np.concatenate([[0], np.cumsum(np.bincount(step, minlength=longest))])
    # best[p] and back[p] belong to the end of a piece: byte p is its last one.
    best, back_id, back_len = np.full(n + 1, -np.inf), np.zeros(n + 1, np.int32), np.ones(n + 1, np.int16)
    for k, (a, b) in enumerate(zip(steps[:-1], steps[1:], strict=True)):
        begin = from_[a:b]
        total = score[a:b] + (best[begin - 1] if k else 0.0)
        end = begin + length[a:b] - 1  # no two pieces of one step end at the same byte
        better = np.flatnonzero(total > best[end])
        end = end[better]
        best[end] = total[better]
        back_id[end] = ids[a:b][better]
        back_len[end] = length[a:b][better]
    chosen = np.zeros(n, bool)
    begin_word, at = word_start[sizes > 0], (word_start + sizes - 1)[sizes > 0]
    while len(at):
        chosen[at] = True
        at = at - back_len[at]
        on = at >= begin_word
        at, begin_word = at[on], begin_word[on]
    counts = np.bincount(np.repeat(np.arange(len(words)), sizes)[chosen], minlength=len(words))
    return back_id[:n][chosen], counts


def encode_texts(batch: list[str], v: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all texts, one after the other, and the number of pieces of each. Each distinct word of the
    batch is split once. An empty text has no pieces; any other gets a blank in front, as the first word of a text
    is to have the same pieces as elsewhere."""
    found = [WORD.findall(" " + t) if t else [] for t in batch]
    codes, distinct = pd.factorize(np.array([w for words in found for w in words], dtype=object))
    ids, counts = encode_words([w.encode().replace(b" ", b"\xff") for w in distinct], v)
    starts = np.cumsum(counts) - counts
    per_word = counts[codes] if len(codes) else np.zeros(0, np.int64)
    out = ids[ragged(starts[codes], per_word)] if len(codes) else np.zeros(0, np.int32)
    owner = np.repeat(np.arange(len(batch)), [len(words) for words in found])
    return out, np.bincount(owner, weights=per_word, minlength=len(batch)).astype(np.int64)


def decode_texts(ids: np.ndarray, counts: np.ndarray, v: Vocabulary) -> list[str]:
    """The texts of consecutive runs of piece ids: pieces joined, byte pieces merged into characters, markers turned
    into blanks, and the blank in front removed."""
    sizes = v.lengths[ids]
    content = v.flat[ragged(v.starts[ids], sizes)]
    content = np.where(content == BLANK, np.uint8(32), content).tobytes()
    ends = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.cumsum(counts)])]
    return [content[a:b].decode(errors="replace")[1:] for a, b in zip(ends[:-1], ends[1:], strict=True)]


def encode_documents(documents: DataFrame, v: Vocabulary) -> DataFrame:
    """doc_id, n_pieces, piece_ids of every whole text, and ``exact``: whether decoding them gives the text back.
    Null and empty texts have no pieces. Repeated rows are encoded each, other columns are ignored."""
    def run(batches):
        for batch in slices(batches):
            source = texts(batch)
            ids, counts = encode_texts(source, v)
            exact = [a == b for a, b in zip(source, decode_texts(ids, counts, v), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts), list_array(ids.astype(np.int32), counts), pa.array(exact)],
                names=["doc_id", "n_pieces", "piece_ids", "exact"])

    return map_batches(documents.select(F.col("doc_id").cast("long"), "text"), run,
                       "doc_id long, n_pieces long, piece_ids array<int>, exact boolean")


def document_pieces(spark, tables_dir: str) -> DataFrame:
    """The pieces of every document, with the vocabulary that TOKENIZER_DIR holds."""
    v = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return encode_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), v)
