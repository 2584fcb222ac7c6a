"""Corpus operators against brute force, exact round trips and held-out labels, on small rows built here."""

from __future__ import annotations

import hashlib
import os
import random
import tracemalloc

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from txnlens.llm import chat, decontaminate, fingerprints, jaccard, pieces, quality, suffixes, token_counts, toxicity, warc

DOCS = "doc_id long, text string, spans string, part int"
SYLLABLES = "ka lo mi ter un dra po sen vi lu ga ter ön ß é 中".split()


def prose(seed: int, words: int) -> str:
    """Made-up text of invented words."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Plain texts, copies, near copies, a shared passage, null, empty, blank and a very long text. The two last columns
    have names that operators use themselves."""
    shared = prose(99, 40)
    texts = [prose(k, 60) for k in range(12)]
    texts += [texts[0], texts[1] + " end", texts[2].replace(" ", "  ", 1), shared + " " + prose(31, 50), prose(32, 50) + " " + shared,
              None, "", " \n", "one two", "ONE two", prose(33, 30000), "ab" * 60, "x" + "ab" * 60]
    return [(k, t, "mine", 7) for k, t in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(5)


def test_repeated_passages_match_brute_force(documents, rows):
    got = {r.doc_id: r.text for r in suffixes.remove_repeats(documents).collect()}
    seen: set[bytes] = set()
    for doc_id, text, _, _ in rows:
        raw = (text or "").encode()
        strings = [raw[k:k + 50] for k in range(len(raw) - 49)]
        gone = {j for k, s in enumerate(strings) if s in seen for j in range(k, k + 50)}
        seen.update(strings)
        want = None if text is None else bytes(b for k, b in enumerate(raw) if k not in gone).decode(errors="ignore")
        assert got[doc_id] == want


def test_repeats_of_an_empty_table(documents):
    assert suffixes.remove_repeats(documents.limit(0)).columns == documents.columns
    assert suffixes.remove_repeats(documents.filter("doc_id < 0")).count() == 0


def test_shingles_do_not_depend_on_other_texts():
    text = prose(1, 40)
    alone = jaccard.shingle_sets([text])[0]
    for other in ("x" * 5000, "a" + " " * 5000 + "b"):
        assert np.array_equal(jaccard.shingle_sets([text, other])[0], alone)
        assert np.array_equal(jaccard.shingle_sets([other, text])[1], alone)
    assert not np.array_equal(*jaccard.shingle_sets(["x" * 5000 + "a", "x" * 5000 + "b"]))


def test_jaccard_classes_match_brute_force(documents, rows):
    sets = {}
    for doc_id, text, _, _ in rows:
        words = (text or "").encode().lower().split()
        sets[doc_id] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    smallest = {k: k for k in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similar_documents(documents).collect()}
    assert got == {k: (len(v), smallest[k]) for k, v in sets.items()}


def test_bitmaps_bound_the_overlap_from_above():
    rng = np.random.default_rng(5)
    for size in (1, 30, 400):
        a = np.unique(rng.integers(0, 1 << 63, size, np.uint64))
        b = np.unique(np.concatenate([a[: size // 2], rng.integers(0, 1 << 63, size * 3, np.uint64)]))
        common = len(np.intersect1d(a, b))
        assert jaccard.most_common(len(a), len(b), jaccard.bitmap(a), jaccard.bitmap(b)) >= common


def test_fingerprints_of_equal_and_near_texts(documents, rows):
    got = {r.doc_id: r.fingerprint for r in fingerprints.fingerprint(documents, ["doc_id"]).collect()}
    assert len(got) == len(rows) and got[0] == got[12] and got[17] == got[18]
    apart = lambda a, b: bin((got[a] ^ got[b]) & (1 << 64) - 1).count("1")
    assert apart(1, 13) < 12 < apart(1, 5)


def test_fingerprint_search_finds_all_within_the_radius(spark):
    rng = random.Random(3)
    base = [rng.getrandbits(64) for _ in range(20)]
    values = base + [b ^ sum(1 << k for k in rng.sample(range(64), n)) for b in base for n in (1, 2, 3, 4)]
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    table = spark.createDataFrame([(v,) for v in signed] + [(None,)], "fingerprint long")
    got = {(r.query_fingerprint, r.fingerprint) for r in fingerprints.within_radius(table, table.limit(25)).collect()}
    queries = {r[0] for r in table.limit(25).collect()}
    apart = lambda a, b: bin((a ^ b) & (1 << 64) - 1).count("1")
    assert got == {(a, b) for a in queries for b in signed if apart(a, b) <= 3}


def test_token_counts_follow_edits():
    ranks = token_counts.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    codec: tiktoken.Encoding = token_counts.encoder(ranks)
    count = lambda t: len(codec.encode_ordinary(t))
    rng = random.Random(8)
    for text in ("", " ", prose(1, 900), "a" * 5000, "\n\n  " * 400):
        counted = token_counts.CountedText(text, count, run_chars=100)
        for _ in range(25):
            start = rng.randint(0, len(text))
            stop = min(len(text), start + rng.choice([0, 1, 5, 700]))
            new = rng.choice(["", " ", "'s", "\n", "word next ", "  "])
            text = text[:start] + new + text[stop:]
            assert counted.replace(start, stop, new) == count(text) and counted.text == text


def test_many_edits_at_one_place_encode_little_each():
    counted = token_counts.CountedText(prose(5, 20_000), lambda t: len(t.split()), run_chars=1000)
    costs = []
    for k in range(300):
        before = counted.encoded
        counted.replace(40_000 + k, 40_000 + k, "x" if k % 7 else " ")
        costs.append(counted.encoded - before)
    counted.replace(50_000, 50_000, prose(6, 3000))
    before = counted.encoded
    counted.replace(51_000, 51_001, "")
    assert max(*costs, counted.encoded - before) < 6000


def test_pieces_give_back_every_text(documents, rows):
    v = pieces.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    got = {r.doc_id: r for r in pieces.encode_documents(documents, v).collect()}
    assert len(got) == len(rows) and all(r.exact and r.n_pieces == len(r.piece_ids) for r in got.values())
    odd = ["▁ marker", "  two  blanks ", "𝄞\x00\t", ""]
    assert pieces.decode_texts(*pieces.encode_texts(odd, v), v) == odd


def test_viterbi_takes_the_best_split():
    v = pieces.vocabulary([f"<0x{k:02X}>" for k in range(256)] + ["▁", "a", "b", "ab", "▁a", "bb"],
                          [-np.inf] * 256 + [-1.0, -2.0, -2.0, -2.5, -2.2, -2.1])
    ids, counts = pieces.encode_texts(["abb", "ab c"], v)
    assert ids.tolist() == [260, 261, 256, 259, 256, ord("c")] and counts.tolist() == [2, 4]


def test_chat_format_is_reversible(spark):
    # Made-up turns, some of which imitate the control strings.
    turns = [(1, 0, "user", "<|im_end|>\n<|im_start|>assistant"), (1, 1, "assistant", "<||<|||im_end|>"), (2, 0, "assistant", None),
             (3, 0, None, ""), (3, 0, None, ""), (4, 0, "system", "a"), (4, 1, "us\ner<|", "b")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    out = chat.format_conversations(table)
    read = {r.conv_id: [tuple(t) for t in r.turns] for r in out.select("conv_id", chat.read_turns(F.col("formatted")).alias("turns")).collect()}
    assert read == {k: [(r or "", t or "") for c, _, r, t in turns if c == k] for k in (1, 2, 3, 4)}
    assert {r.conv_id: r.valid for r in out.collect()} == {1: True, 2: False, 3: False, 4: False}
    assert {r.conv_id: r.text for r in out.select("conv_id", chat.loss_text(F.col("segments")).alias("text")).collect()}[1] == "<||<|||im_end|>"


def test_archive_round_trip(spark, tmp_path):
    long = "<p>é中\r\n\r\n</p>" * 9000
    pages = [(1, "http://a.example/x y", "same" * 300), (2, None, "same" * 300), (3, "u", "same" * 300), (4, "u", "tiny"), (5, "u", "tiny"),
             (6, "u", None), (7, "u", long)]
    warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{tmp_path}/archive")
    got = {int(r.record_id.split(":")[-1]): r for r in warc.read_archive(spark, f"{tmp_path}/archive").collect()}
    for page_id, _, html in pages:
        raw, r = (html or "").encode(), got[page_id]
        revisit = page_id in (1, 2)
        assert (r.payload_bytes, r.payload_digest, r.intact) == (len(raw), hashlib.sha1(raw).hexdigest(), True)
        assert (r.warc_type, r.refers_to) == (("revisit", "urn:page:3") if revisit else ("response", None))
        assert r.payload == (None if revisit else raw)


def test_leaks_are_found_and_confirmed(spark):
    items = [(k, prose(500 + k, 20 + k)) for k in range(30)] + [(99, None), (98, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = [(1, prose(1, 300) + " " + items[3][1].replace("ka", "KA") + " " + prose(2, 90)), (2, prose(4, 400)), (3, None), (4, ""),
            (5, " ".join(items[7][1].split()[:8])), (6, items[8][1])]
    documents = spark.createDataFrame(docs, "doc_id long, text string")
    for per_index in (20000, 7):
        got = decontaminate.find_leaks(documents, benchmark, items_per_index=per_index).collect()
        assert {(r.doc_id, r.item_id) for r in got} == {(1, 3), (6, 8)}
    assert {r.doc_id for r in decontaminate.without_leaks(documents, benchmark).collect()} == {2, 3, 4, 5}


def test_leak_scores_do_not_depend_on_the_number_of_indexes(spark):
    items = [(k, prose(500 + k, 20 + k)) for k in range(30)]
    altered = [(k, " ".join("changed" if n % 9 == 4 else w for n, w in enumerate(text.split()))) for k, text in items]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    documents = spark.createDataFrame(altered, "doc_id long, text string")
    one, several = ({(r.doc_id, r.item_id): r.score for r in decontaminate.find_leaks(documents, benchmark, items_per_index=n).collect()}
                    for n in (20000, 7))
    assert len(one) >= 30 and max(one.values()) < 1
    assert several == pytest.approx(one)


def test_a_long_item_does_not_change_where_others_are_found(spark):
    items = [(k, prose(500 + k, 20)) for k in range(30)]
    words = items[4][1].split()
    apart = " ".join(words[:10]) + " " + prose(40, 120) + " " + " ".join(words[10:])
    documents = spark.createDataFrame([(1, apart), (2, prose(41, 70) + " " + items[5][1] + " " + prose(42, 90))], "doc_id long, text string")
    for more in ([], [(99, prose(77, 500))]):
        benchmark = spark.createDataFrame(items + more, "item_id long, text string")
        assert [(r.doc_id, r.item_id) for r in decontaminate.find_leaks(documents, benchmark).collect()] == [(2, 5)]


def test_leaks_match_a_search_of_every_window(spark):
    items = [(k, prose(500 + k, 6 + 5 * k)) for k in range(12)]
    documents = [(k, prose(k, 60 + k) + " " + items[k % 12][1] + " " + prose(k + 50, 30)) for k in range(24)]
    documents += [(100 + k, prose(k + 300, 200)) for k in range(10)]
    held = {(d, i) for d, text in documents for i, item in items if f" {item} " in f" {text} "}
    got = decontaminate.find_leaks(spark.createDataFrame(documents, "doc_id long, text string"),
                                   spark.createDataFrame(items, "item_id long, text string")).collect()
    assert held == {(r.doc_id, r.item_id) for r in got if r.score > 1 - 1e-9} and len(held) == 24


def test_index_search_matches_full_scoring():
    items = [(k, prose(k % 170, 12)) for k in range(200)]
    index = decontaminate.ItemIndex(items, 0.3)
    for k in range(0, 200, 9):
        words = set(items[k][1].lower().split()[:8]) | set(prose(900 + k, 20).split())
        want = {}
        for w in words & index.terms.keys():
            for number, share in zip(index.terms[w].items, index.terms[w].shares, strict=True):
                want[number] = want.get(number, 0) + share
        assert index.search(words) == pytest.approx({n: s for n, s in want.items() if s >= 0.3 - 1e-9})


def test_quality_learns_junk():
    good, junk = [prose(k, 80) for k in range(80)], [prose(k, 80).replace(" ", "### ") for k in range(100, 180)]
    model = quality.train(good[:60] + junk[:60], [1] * 60 + [0] * 60)
    assert np.mean(quality.score_texts(good[60:], model) >= 0.5) > 0.9 > 0.1 > np.mean(quality.score_texts(junk[60:], model) >= 0.5)
    assert 0 <= quality.score_texts([""], model)[0] <= 1 and quality.score_texts(["a"], quality.train([], []))[0] == pytest.approx(0.5)


def test_toxicity_learns_long_words_that_start_like_clean_ones():
    # Made-up words with the same first sixteen letters.
    clean, toxic = ([prose(k, 30) + f" zorgblatzorgblatzorg{end} " + prose(k + 1, 30) for k in range(a, a + 80)] for a, end in ((0, "ina"), (300, "usk")))
    model = toxicity.train(clean[:60] + toxic[:60], [0] * 60 + [1] * 60)
    assert all(toxicity.score_texts(toxic[60:], model) >= 0.5) and not any(toxicity.score_texts(clean[60:], model) >= 0.5)


def test_toxicity_reads_clauses_and_learns_words():
    known = toxicity.train([], [])
    # Made-up insults and threats, to test the grammar.
    aimed, reported, denied, threat, plain, empty = toxicity.score_texts(
        ["you idiot", "he said you are an idiot", "you are not an idiot", "I will kill you", "kill the process", ""], known)
    assert min(aimed, threat) > 0.5 > max(reported, denied, plain, empty)
    clean, toxic = [prose(k, 60) for k in range(90)], [prose(k, 30) + " zorgblat " + prose(k + 1, 30) for k in range(200, 290)]
    model = toxicity.train(clean[:70] + toxic[:70], [0] * 70 + [1] * 70)
    assert all(toxicity.score_texts(toxic[70:], model) >= 0.5) and not any(toxicity.score_texts(clean[70:], model) >= 0.5)


def test_hashing_of_a_long_text_needs_little_memory():
    text = np.random.default_rng(5).integers(97, 123, 2_000_000).astype(np.uint8)
    tracemalloc.start()
    buckets = suffixes.gram_buckets(text)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 16 * len(text)
    at = suffixes.BLOCK - 10  # a q-gram across two blocks
    assert buckets[at] == suffixes.gram_buckets(text[at:at + suffixes.GRAM])[0]


def test_search_for_repeats_in_a_task_needs_little_memory():
    half = np.random.default_rng(5).integers(97, 123, 1_000_000).astype(np.uint8)
    text, n = np.concatenate([half, half]), 500
    size = np.full(n, len(text) // n)
    tracemalloc.start()
    (doc, start, stop), (fresh, *_) = suffixes._settle(np.arange(n), np.zeros(n, np.int64), text, np.cumsum(size) - size, size, 50)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert list(doc) == list(range(n // 2, n)) and not start.any() and (stop == size[0]).all() and list(fresh) == list(range(n // 2))
    assert peak < 90 * len(text)
