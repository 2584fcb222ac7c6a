"""Toxicity by a weighted pattern grammar: transducers for negation, reported speech, targets, insults and threats run
one after the other over the words of a clause, and the matched clauses are scored, not isolated words.

Insulting words are learned as word beginnings from labelled texts, so that inflected and compound forms match too.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from math import log
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from txnlens.llm.batches import map_batches, slices, texts
from txnlens.llm.samples import fold, labelled_texts

TOKEN = re.compile(r"[^\W_]+|[.!?;\n]")
END, OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT = "EOITYNR"

#: Function words of the grammar in English, German, French and Spanish.
WORDS = {
    TARGET: "you your yours he him she her they them du dich dir ihr euch sie tu toi te vous lui elle eux tú ti usted ustedes él ella ellos",
    NEGATION: "not no never neither isn't aren't nicht kein keine keinen nie ne pas jamais aucun nunca ni tampoco",
    REPORT: "said says say called calls wrote writes quoted claimed sagte sagt schrieb nannte dit disait appelé écrit dijo dice llamó escribió",
    THREAT: "kill hurt destroy murder strangle stab töte töten umbringen verprügeln tuer tuerai frapper matar mataré golpear",
}
#: Insults known without any labels, with the weight of a certain one.
SEEDS = "idiot moron stupid scum loser worthless pathetic dummkopf arschloch connard imbécile estúpido imbécil"

# What the grammar finds in a clause: an insult, the same aimed at somebody, a threat at somebody, and insults or
# threats that are denied or that somebody else is said to have uttered.
KINDS = "insult", "aimed insult", "threat", "denied", "reported"


class Transducer:
    """A finite-state transducer over symbols: rules[state][symbol] is (next state, output). A symbol without a rule
    takes the state's rule for "*", whose output None repeats the symbol; without that rule nothing changes."""

    def __init__(self, start: str, rules: dict[str, dict[str, tuple[str, str | None]]]):
        self.start, self.rules = start, rules

    def step(self, state: str, symbol: str) -> tuple[str, str]:
        to, out = self.rules[state].get(symbol) or self.rules[state].get("*") or (state, None)
        return to, symbol if out is None else out


class Composition:
    """Transducers one after the other as a single machine; its transitions are worked out once and kept."""

    def __init__(self, *parts: Transducer):
        self.parts, self.start = parts, tuple(p.start for p in parts)
        self.known: dict[tuple, tuple] = {}

    def step(self, state: tuple, symbol: str) -> tuple[tuple, str]:
        if (found := self.known.get((state, symbol))) is None:
            after, out = [], symbol
            for part, s in zip(self.parts, state, strict=True):
                s, out = part.step(s, out)
                after.append(s)
            found = self.known[state, symbol] = (tuple(after), out)
        return found


def _within(name: str, opener: str, reach: int, changes: dict[str, str]) -> Transducer:
    """After ``opener``, symbols change for the next ``reach`` words; the end of a clause stops it."""
    rules = {"idle": {opener: (f"{name}{reach}", None)}}
    for k in range(reach, 0, -1):
        after = f"{name}{k - 1}" if k > 1 else "idle"
        rules[f"{name}{k}"] = {opener: (f"{name}{reach}", None), END: ("idle", None), "*": (after, None),
                               **{s: (after, out) for s, out in changes.items()}}
    return Transducer("idle", rules)


def grammar() -> Composition:
    """Negation reaches three words, a target four, reported speech the rest of its clause. A threat counts only
    with a target before or after it."""
    denied = _within("not", NEGATION, 3, {INSULT: "denied", THREAT: "denied"})
    reported = Transducer("own", {
        "own": {REPORT: ("other", None)},
        "other": {END: ("own", None), INSULT: ("other", "reported"), THREAT: ("other", "reported")}})
    aimed = _within("at", TARGET, 4, {INSULT: "aimed insult", THREAT: "threat"})
    threat = _within("to", THREAT, 3, {TARGET: "threat"})
    return Composition(denied, reported, aimed, threat)


@dataclass(frozen=True)
class ToxicityModel:
    """Insulting word beginnings with weights up to 1, the score of each kind of match, and the bias."""

    stems: dict[str, float]
    kinds: tuple[float, ...]
    bias: float


FUNCTION_WORDS = {word: symbol for symbol, words in WORDS.items() for word in words.split()}


def _symbol(word: str, stems: dict[str, float]) -> tuple[str, float]:
    """The grammar's symbol for a word, and its weight."""
    if len(word) == 1 and not word.isalnum():
        return END, 1.0
    if word in FUNCTION_WORDS:
        return FUNCTION_WORDS[word], 1.0
    weight = max((stems.get(word[:k], 0.0) for k in range(3, len(word) + 1)), default=0.0)
    return (INSULT, weight) if weight else (OTHER, 1.0)


def match_clauses(batch: list[str], stems: dict[str, float]) -> np.ndarray:
    """Summed weights of what the grammar finds in each text, one column for each of KINDS. Only stretches between
    clause ends that hold an insult or a threat are run through it."""
    found = [TOKEN.findall(t.lower()) for t in batch]
    codes, distinct = pd.factorize(np.array([w for words in found for w in words], dtype=object))
    known = [_symbol(w, stems) for w in distinct]
    out = np.zeros((len(batch), len(KINDS)))
    if not len(codes):
        return out
    loaded = np.array([s in (INSULT, THREAT) for s, _ in known])[codes]
    ends = np.array([s == END for s, _ in known])[codes]
    owner = np.repeat(np.arange(len(batch)), list(map(len, found)))
    clause = np.cumsum(ends | np.append(True, owner[1:] != owner[:-1]))
    machine, column = grammar(), {kind: k for k, kind in enumerate(KINDS)} | {INSULT: 0}
    for c in np.unique(clause[loaded]):
        a, b = np.searchsorted(clause, [c, c + 1])
        state = machine.start
        for code in codes[a:b]:
            symbol, weight = known[code]
            state, result = machine.step(state, symbol)
            if result in column:
                out[owner[a], column[result]] += weight
    return out


def without_copies(sample: list[str], sketches: int = 4) -> list[int]:
    """Numbers of the texts to learn words from, near copies of earlier ones left out: those that share one of a few
    smallest hashes over runs of five words. Else every rare word of a much copied text would look like a sign of its
    class."""
    known: set[tuple[int, int]] = set()
    own = []
    for i, text in enumerate(sample):
        words, least = text.lower().split(), {}
        for k in range(max(1, len(words) - 4)):
            h = crc32(" ".join(words[k:k + 5]).encode())
            least[h % sketches] = min(h, least.get(h % sketches, h))
        if known.isdisjoint(least.items()):
            own.append(i)
        known.update(least.items())
    return own


def learn_stems(sample: list[str], labels: list[int]) -> dict[str, float]:
    """Word beginnings of three to sixteen letters, and whole words, that are far more common in toxic texts than in others. With this many
    candidates some look toxic by chance, so a likelihood-ratio test with a level divided by their number decides. Of
    beginnings found in much the same texts the longest stands for all."""
    seen = [Counter(), Counter()]
    for text, label in zip(sample, labels, strict=True):
        words = set(TOKEN.findall(text.lower()))
        stems = {w[:k] for w in words for k in range(3, min(len(w), 16) + 1)}
        seen[label].update(stems | {w for w in words if len(w) > 16})
    n = labels.count(0), labels.count(1)
    if not all(n):
        return {}
    share, least = n[1] / sum(n), log(len(seen[1]) + 1) + 3
    good = {}
    for s, c in seen[1].items():
        other = seen[0][s]
        gain = c * log(c / ((c + other) * share)) + (other * log(other / ((c + other) * (1 - share))) if other else 0)
        if gain > least and c / n[1] > 10 * other / n[0]:
            good[s] = c / (c + other * n[1] / n[0] + 1)
    longer = defaultdict(int)
    for s in good:
        longer[s[:-1]] = max(longer[s[:-1]], seen[1][s])
    return {s: w for s, w in good.items() if longer[s] < 0.8 * seen[1][s]}


def train(sample: list[str], labels: list[int], steps: int = 300, rate: float = 0.5) -> ToxicityModel:
    """Learn insults, then the score of each kind of match by logistic regression. Known insults are always part of
    the grammar; without texts of both classes the scores are fixed: insults and threats count, denied and reported
    ones hardly."""
    own = without_copies(sample)
    stems = dict.fromkeys(SEEDS.split(), 1.0) | learn_stems([sample[i] for i in own], [labels[i] for i in own])
    weights, bias = np.array([3.0, 4.0, 4.0, 0.5, 0.5]), -2.0
    if 0 < sum(labels) < len(labels):
        x, y = np.log1p(match_clauses(sample, stems)), np.array(labels, float)
        # Each class counts half, and kinds that are rare in the sample stay near their fixed scores.
        share = np.where(y == 1, 0.5 / y.sum(), 0.5 / (len(y) - y.sum()))
        prior = weights.copy()
        for _ in range(steps):
            error = share * (1 / (1 + np.exp(-(x @ weights + bias))) - y)
            weights -= rate * (x.T @ error + 1e-3 * (weights - prior))
            bias -= rate * error.sum()
    return ToxicityModel(stems, tuple(weights), float(bias))


def score_texts(batch: list[str], model: ToxicityModel) -> np.ndarray:
    """Probability that each text is toxic."""
    return 1 / (1 + np.exp(-(np.log1p(match_clauses(batch, model.stems)) @ np.array(model.kinds) + model.bias)))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """All columns of ``documents`` with ``toxicity`` (0 to 1) of each whole text; a column of that name is replaced.
    Null and empty texts have no clauses and get the lowest score. Repeated rows are scored each."""
    def run(batches):
        for batch in slices(batches):
            yield batch.append_column("toxicity", pa.array(score_texts(texts(batch), model)))

    rest = documents.drop("toxicity")
    schema = StructType([*rest.schema.fields, StructField("toxicity", DoubleType())])
    return map_batches(rest, run, schema)


def without_toxic(documents: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The documents, with all their columns, whose toxicity is below ``threshold``."""
    def run(batches):
        for batch in slices(batches):
            yield batch.filter(pa.array(score_texts(texts(batch), model) < threshold))

    return map_batches(documents, run, documents.schema)


def fit_toxicity(documents: DataFrame, labels: DataFrame, usable: Column, per_class: int = 2500) -> ToxicityModel:
    """Train on up to ``per_class`` texts of each class among the labelled rows that ``usable`` admits."""
    return train(*labelled_texts(documents, labels, "toxic", usable, per_class))


def document_toxicity(spark, tables_dir: str) -> DataFrame:
    """Toxicity of every document. One fold of five is held out from training, to measure accuracy on it."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    held_out = fold(5) == 0
    model = fit_toxicity(documents, spark.read.parquet(f"{tables_dir}/labels.parquet"), ~held_out)
    return score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
