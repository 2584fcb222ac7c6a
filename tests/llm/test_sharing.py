"""Hard negatives, byte-pair tokens and the prefix trie against plain versions, on small rows built here."""

from __future__ import annotations

import hashlib
import math
import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from txnlens.llm import byte_pairs, negatives, prefixes, token_counts


# -- hard negatives -------------------------------------------------------------------------------

@pytest.mark.parametrize("shape", [(1, 1, 1), (33, 64, 70), (65, 129, 67), (100, 3, 90)])
@pytest.mark.parametrize("top", [200, 1 << 40])
def test_recursive_product_is_exact(shape, top):
    rng = np.random.default_rng(1)
    a, b = rng.integers(-top, top, shape[:2]), rng.integers(-top, top, shape[1:])
    assert (negatives.multiply(a, b) == a @ b).all()


def plain_negatives(rows: list[tuple]) -> set[tuple]:
    usable = {i: (l, [math.floor(256 * x) for x in v]) for i, l, v, _ in rows
              if None not in (i, l, v) and all(x is not None and math.isfinite(x) for x in v)}
    dot = lambda a, b: sum(x * y for x, y in zip(a, b))
    out = set()
    for a in (i for i in usable if i % 5 == 0):
        ranked = sorted((-dot(usable[a][1], v), i) for i, (_, v) in usable.items() if i != a)
        near = [(i, -s) for s, i in ranked if usable[i][0] == usable[a][0]][:5]
        for p, goal in near:
            fits = [(i, -s) for s, i in ranked if usable[i][0] != usable[a][0] and 50 * goal <= -100 * s <= 95 * goal]
            out |= {(a, p, r, i, goal, s) for r, (i, s) in enumerate(fits[:3], 1)}
    return out


def test_hard_negatives_match_all_pairs(spark, monkeypatch):
    rng = random.Random(4)
    centre = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(3)]
    rows = [(i, i % 3 if i % 4 else (i + 1) % 3, [c + rng.gauss(0, .7) for c in centre[i % 3]], "mine") for i in range(120)]
    rows += [(i, rows[7][1] + i % 2, rows[7][2], "mine") for i in range(120, 135)]  # ties
    rows += [(200, None, rows[0][2], "x"), (205, 1, None, "x"), (210, 1, [1.0, None], "x"), (215, 1, [math.nan, 1.0], "x"),
             (220, 1, [math.inf, 1.0], "x"), (225, 1, [1.5], "x"), (230, 2, [], "x"), (None, 1, [1.0], "x")]
    frame = spark.createDataFrame(rows + rows[:3], "vec_id long, label int, embedding array<double>, across string").repartition(4)
    want = plain_negatives(rows)
    assert len(want) > 50
    for tile in ((4096, 16384), (7, 40)):
        monkeypatch.setattr(negatives, "ANCHORS", tile[0])
        monkeypatch.setattr(negatives, "ROWS", tile[1])
        got = [tuple(r) for r in negatives.hard_negatives(frame, F.col("vec_id") % 5 == 0).collect()]
        assert len(got) == len(set(got)) and set(got) == want
    assert negatives.hard_negatives(frame.limit(0), F.col("vec_id") % 5 == 0).count() == 0


# -- byte-pair tokens -----------------------------------------------------------------------------

@pytest.fixture(scope="module")
def ranks() -> bytes:
    return token_counts.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_transducer_matches_merging(ranks):
    machine = byte_pairs.Transducer(byte_pairs.parse_ranks(ranks))
    rng = random.Random(2)
    for alphabet in ("aab", "theringsand", " -=_.", "éß中🙂a", "0123459"):
        for _ in range(400):
            piece = "".join(rng.choices(alphabet, k=rng.randint(1, 40))).encode()
            assert [machine.tokens[t] for t in machine.encode(piece)] == machine.merge(piece)
    with pytest.raises(ValueError):
        byte_pairs.Transducer({b"a": 0})


def test_a_small_vocabulary_with_repeats():
    tokens = [bytes([b]) for b in range(256)] + [b"aa", b"ab", b"aaa", b"ba", b"aab", b"abab"]
    machine = byte_pairs.Transducer({t: k for k, t in enumerate(tokens)})
    own = tiktoken.Encoding("small", pat_str=r"\S+", mergeable_ranks=machine.ranks, special_tokens={})
    rng = random.Random(3)
    for _ in range(2000):
        text = "".join(rng.choices("aab", k=rng.randint(1, 14)))
        assert list(machine.encode(text.encode())) == own.encode_ordinary(text), text


def test_tokens_of_documents(spark, ranks, monkeypatch):
    monkeypatch.setattr(byte_pairs, "PART_CHARS", 50)
    rng = random.Random(5)
    texts = [None, "", " ", "It's  two   blanks\n\n", "x" * 3000, "中文🙂é " * 40, "<|endoftext|>", "a" * 40 + "  b",
             "".join(rng.choices("the ring's 12 é\n\t中", k=5000))]
    frame = spark.createDataFrame([(k, t, "mine") for k, t in enumerate(texts + texts[-2:])], "doc_id long, text string, ids string")
    codec = token_counts.encoder(ranks)
    got = byte_pairs.decode_documents(byte_pairs.encode_documents(frame.repartition(3), ranks), ranks).collect()
    assert len(got) == len(texts) + 2
    for row in got:
        text = (texts + texts[-2:])[row.doc_id] or ""
        assert row.ids == codec.encode_ordinary(text) and row.text == text
    assert byte_pairs.encode_documents(frame.limit(0), ranks).count() == 0


def test_decoding_follows_characters_across_tokens(ranks):
    tokens = {k: bytes([k]) for k in range(256)}
    decode = byte_pairs.Decoder(tokens).decode
    assert decode(list("é中🙂x".encode())) == "é中🙂x"
    for broken in (b"\xff", b"a\xe4\xb8", b"\xe4\xb8a", b"\xc3\xc3\xa9", b"\xed\xa0\x80", b"\xf0\x9f"):
        assert decode(list(broken)) == broken.decode(errors="replace")


def test_pre_tokens_in_use_are_encoded_once(ranks, monkeypatch):
    monkeypatch.setattr(byte_pairs, "KEPT_PIECES", 20)
    machine, asked = byte_pairs.Transducer(byte_pairs.parse_ranks(ranks)), []
    encode = machine.encode
    monkeypatch.setattr(machine, "encode", lambda piece: asked.append(piece) or encode(piece))
    known = byte_pairs.Pieces(machine)
    for k in range(100):
        assert known[" often"] == tuple(encode(b" often")) and known[f" rare{k}"] == tuple(encode(f" rare{k}".encode()))
    assert asked.count(b" often") == 1 and len(known) <= 20


# -- prefix trie ----------------------------------------------------------------------------------

def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv_id)
    out = set()
    for node, ids in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = lambda n: sum(len(m) == len(n) + 1 and m[:len(n)] == n for m in below)
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(node))
        out.add((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), children(node),
                 sum(not children(n) for n in below), sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n),
                 hashlib.sha256(ends.encode()).hexdigest()))
    return out


def test_prefix_trie_matches_brute_force(spark, monkeypatch):
    # Made-up turns; few different ones, so that many conversations share their start.
    rng = random.Random(6)
    turns = lambda n: [(rng.choice(("user", "assistant")), rng.choice(("", "é", "hello"))) for _ in range(n)]
    conversations = {k: turns(rng.choice((0, 1, 2, 3, 5))) for k in range(90)} | {k: [("user", "hello")] * 3 for k in range(100, 140)}
    conversations[500] = [("user", "é")] * 60
    conversations[501] = [("user", "é")] * 59 + [("user", "x")]
    rows = [(k, [{"role": r, "text": t} for r, t in v] if v or k % 2 else None, "mine") for k, v in conversations.items()]
    frame = spark.createDataFrame(rows, "conv_id long, turns array<struct<role: string, text: string>>, node string")
    digests = frame.withColumn("turns", prefixes.turn_digests(F.col("turns")))
    want = plain_trie(conversations)
    for merged, listed in ((256, 1 << 16), (2, 7)):
        monkeypatch.setattr(prefixes, "MERGED_SLICES", merged)
        monkeypatch.setattr(prefixes, "LISTED_IDS", listed)
        got = [tuple(r) for r in prefixes.with_end_digests(*prefixes.prefix_trie(digests)).collect()]
        assert len(got) == len(want) and set(got) == want
    assert prefixes.with_end_digests(*prefixes.prefix_trie(digests.limit(0))).count() == 0
    one = prefixes.with_end_digests(*prefixes.prefix_trie(digests.filter("conv_id = 500"))).collect()
    assert {tuple(r) for r in one} == plain_trie({500: conversations[500]})


def test_turns_are_ordered_with_null_first(spark):
    rows = [(1, 1, "b", "x"), (1, None, None, None), (1, 0, "a", "y"), (1, 0, "a", "x"), (2, 0, "a", None)]
    got = {r.conv_id: [tuple(t) for t in r.turns] for r in prefixes.ordered_turns(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert got == {1: [("", ""), ("a", "x"), ("a", "y"), ("b", "x")], 2: [("a", "")]}
