"""Toxicity scores from a lexicon that also catches misspelled terms.

The lexicon holds what labelled texts teach, words and beginnings of words that
toxic texts use far more often than others, and any terms the caller adds. A
Levenshtein automaton runs over its trie, so that a word one edit away from a
term still counts, unless harmless texts use that word too. Each match is weighed in a window of words around it:
quotation marks and verbs of reporting speak for a quotation, words of address
for abuse. A logistic model turns the sums into a score from 0 to 1.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .corpus import as_text, read_corpus, slices

REPORTING = frozenset("said says called calls wrote writes quoted quote quotes word term phrase according".split())
ADDRESS = frozenset("you your youre yourself u ur are such shut".split())
QUOTES = frozenset("\"“”„«»")
#: Words on each side of a match that tell quotation from abuse.
CONTEXT = 6
#: Labelled texts that the lexicon and the model are fitted on, about.
LABELLED = 4000
#: A text is toxic from this score on.
THRESHOLD = 0.3
#: Harmless words that a Python worker remembers.
HARMLESS_KEPT = 500_000
_TOKEN = re.compile(r"\w+|[\"“”„«»]")
_WORD = re.compile(r"\w+")
#: The model before it sees labels, and how firmly it is held.
_PRIOR, _PRIOR_WEIGHT = np.array([-5.0, 2.0, 1.0, 0.5]), 0.05


@dataclass
class Lexicon:
    """Weights of whole words and of beginnings of words, and the words that
    are no misspelling of one."""

    words: dict[str, float]
    stems: dict[str, float] = field(default_factory=dict)
    plain: frozenset[str] = frozenset()

    def __post_init__(self) -> None:
        self.children: list[dict[str, int]] = [{}]
        self.whole: list[float] = [0.0]
        self.begun: list[float] = [0.0]
        self.long: list[bool] = [False]
        for entries, ends in ((self.words, self.whole), (self.stems, self.begun)):
            for text, weight in entries.items():
                node = 0
                for letter in text:
                    if letter not in self.children[node]:
                        self.children[node][letter] = len(self.children)
                        self.children.append({})
                        self.whole.append(0.0), self.begun.append(0.0), self.long.append(False)
                    node = self.children[node][letter]
                ends[node], self.long[node] = weight, len(text) >= 5
        self.states: dict[frozenset, int] = {}
        self.members: list[frozenset] = []
        self.steps: list[dict[str, int]] = []
        self.first = self._state({(0, 0)})

    def _state(self, places: set[tuple[int, int]]) -> int:
        """The automaton's state for places (trie node, edits so far), with the
        places that a missing letter leads to."""
        reached = places | {(child, 1) for node, edits in places if not edits for child in self.children[node].values()}
        key = frozenset(p for p in reached if p[1] == 0 or (p[0], 0) not in reached)
        if key not in self.states:
            self.states[key] = len(self.members)
            self.members.append(key)
            self.steps.append({})
        return self.states[key]

    def _step(self, state: int, letter: str) -> int:
        places = set()
        for node, edits in self.members[state]:
            if letter in self.children[node]:
                places.add((self.children[node][letter], edits))
            if not edits:  # another letter instead, or one too many
                places |= {(child, 1) for child in self.children[node].values()} | {(node, 1)}
        found = self._state(places) if places else -1
        self.steps[state][letter] = found
        return found

    def weight(self, word: str) -> float:
        """The weight of the entry that a word matches, 0 if none. Beginnings
        match exactly, whole words of five letters or more with one edit."""
        state, best = self.first, 0.0
        for letter in word:
            found = self.steps[state].get(letter)
            state = self._step(state, letter) if found is None else found
            if state < 0:
                return best
            if self.stems:
                best = max(best, self.begun_in(state))
        for node, edits in self.members[state]:
            if self.whole[node] and (not edits or self.long[node] and word not in self.plain):
                best = max(best, self.whole[node] * (0.7 if edits else 1.0))
        return best

    def begun_in(self, state: int) -> float:
        steps = self.steps[state]
        if "" not in steps:
            steps[""] = max((self.begun[node] for node, edits in self.members[state] if not edits), default=0.0)
        return steps[""]


def learn_lexicon(texts: Sequence[str], toxic: Sequence[bool], terms: Sequence[str] = ()) -> Lexicon:
    """The words and beginnings of words that are at least eight times as
    frequent in toxic texts and stand in at least three of them and one in
    fifty, and the given terms. A word counts once for each text."""
    counts = {True: Counter(), False: Counter()}
    support: Counter = Counter()
    for text, label in zip(texts, toxic):
        words = set(_WORD.findall(text.lower()))
        counts[bool(label)].update(words)
        if label:
            support.update({w[:n] for w in words for n in range(3, min(len(w), 12) + 1)})
    begins = {label: defaultdict(int) for label in counts}
    candidates = {p for p, n in support.items() if n >= max(3, 0.02 * sum(map(bool, toxic)))}
    for label, words in counts.items():
        for word, n in words.items():
            for length in range(3, min(len(word), 12) + 1):
                if word[:length] not in candidates:  # nor is any longer one
                    break
                begins[label][word[:length]] += n
    totals = {label: sum(words.values()) + 1 for label, words in counts.items()}
    found = []
    for start, n in begins[True].items():
        ratio = math.log((n + 0.5) / totals[True] / ((begins[False][start] + 0.5) / totals[False]))
        if ratio > math.log(8):
            found.append((n * ratio, len(start), start, min(ratio, 6.0)))
    stems: dict[str, float] = {}
    taken: set[str] = set()
    for _, _, start, ratio in sorted(found, reverse=True):
        own = {start[:n] for n in range(3, len(start) + 1)}
        if start not in taken and not own & stems.keys():
            stems[start] = ratio
            taken |= own
    words = {start: ratio for _, _, start, ratio in found if start in counts[True]
             and counts[True][start] >= max(3, 0.5 * begins[True][start])}
    return Lexicon(words | dict.fromkeys(terms, 5.0), stems, frozenset(counts[False]))


@dataclass
class Model:
    """A lexicon and the weights of the logistic model."""

    lexicon: Lexicon
    weights: np.ndarray = field(default_factory=_PRIOR.copy)
    harmless: set[str] = field(default_factory=set)
    harmful: dict[str, float] = field(default_factory=dict)

    def features(self, text: str) -> tuple[float, float, float, float]:
        """1, the logarithm of the abuse in the text, the abuse for its length
        and the most in one window."""
        lowered = text.lower()
        words = set(_WORD.findall(lowered))
        if len(self.harmless) > HARMLESS_KEPT:
            self.harmless.clear()
        for word in words.difference(self.harmless, self.harmful):
            weight = self.lexicon.weight(word)
            if weight:
                self.harmful[word] = weight
            else:
                self.harmless.add(word)
        if words.isdisjoint(self.harmful):
            return 1.0, 0.0, 0.0, 0.0
        tokens = _TOKEN.findall(lowered)
        places = [i for i, x in enumerate(tokens) if x in self.harmful]
        abuse = []
        for i in places:
            around = tokens[max(0, i - CONTEXT):i + CONTEXT + 1]
            quoted = 2 * (not QUOTES.isdisjoint(around)) + (not REPORTING.isdisjoint(around))
            addressed = not ADDRESS.isdisjoint(around)
            abuse.append(self.harmful[tokens[i]] * (1.2 if addressed else 1.0) * (1.0, 0.8, 0.6, 0.3)[quoted])
        most = max(sum(a for a, j in zip(abuse[k:k + CONTEXT], places[k:]) if j - i <= CONTEXT) for k, i in enumerate(places))
        total = sum(abuse)
        return 1.0, math.log1p(total), min(5.0, total / math.sqrt(len(tokens))), math.log1p(most)

    def score(self, text: str) -> float:
        return float(1 / (1 + np.exp(-np.clip(np.dot(self.weights, self.features(text)), -30, 30))))


def fit(texts: Sequence[str], toxic: Sequence[bool], terms: Sequence[str] = ()) -> Model:
    """Lexicon and model from labelled texts; without any, the terms alone.
    Half of the texts teach the lexicon that the model's weights are found
    with, so that the weights do not trust words known from the same texts."""
    half = Model(learn_lexicon(texts[::2], toxic[::2], terms))
    rest = texts[1::2]
    if len(rest):
        x, y = np.array([half.features(t) for t in rest]), np.array(toxic[1::2], float)
        for _ in range(50):  # Newton steps on the penalised likelihood
            p = 1 / (1 + np.exp(-np.clip(x @ half.weights, -30, 30)))
            slope = x.T @ (y - p) - _PRIOR_WEIGHT * len(y) ** 0.5 * (half.weights - _PRIOR)
            bend = (x * (p * (1 - p))[:, None]).T @ x + (_PRIOR_WEIGHT * len(y) ** 0.5 + 1e-6) * np.eye(x.shape[1])
            step = np.linalg.solve(bend, slope)
            half.weights = half.weights + step / max(1.0, np.abs(step).max())
            if np.abs(step).max() < 1e-6:
                break
    return Model(learn_lexicon(texts, toxic, terms), half.weights)


def fit_on(labelled: DataFrame, text_column: str = "text", label_column: str = "toxic", sample: int = LABELLED,
           id_column: str = "doc_id") -> Model:
    """:func:`fit` on about ``sample`` of the labelled rows, chosen by a hash
    of the id, so that reruns choose the same and copies of a text are chosen
    apart."""
    rows = labelled.select(id_column, text_column, label_column).where(F.col(label_column).isNotNull())
    share = min(1.0, sample / max(1, rows.count()))
    chosen = rows.where(F.pmod(F.xxhash64(id_column), F.lit(1 << 20)) < share * (1 << 20)).select(text_column, label_column)
    chosen = sorted((r[0] or "", bool(r[1])) for r in chosen.collect())
    return fit([t for t, _ in chosen], [y for _, y in chosen])


def score_toxicity(docs: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` for every row of ``docs``. Null and empty texts
    get the score of a text without any match. Other columns are ignored."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([shared.value.score(t) for t in as_text(batch.column(1))], pa.float64())],
                ["doc_id", "score"])

    id_type = docs.select(id_column).schema[0].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(score, f"doc_id {id_type}, score double")


def without_toxic(docs: DataFrame, model: Model, text_column: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs``, with all columns, whose text scores below the
    threshold."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    place = docs.columns.index(text_column)

    def harmless(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield batch.filter(pa.array([shared.value.score(t) < threshold for t in as_text(batch.column(place))], pa.bool_()))

    return docs.mapInArrow(harmless, docs.schema)


def is_held_out(id_column: str = "doc_id"):
    """Whether a document's label is kept for testing: a quarter of the ids."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 4 == 2


def labelled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Texts and labels that a model may learn from."""
    labels = read_corpus(spark, folder, "labels").where(~is_held_out()).select("doc_id", "toxic")
    return read_corpus(spark, folder).select("doc_id", "text").join(labels, "doc_id")


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score and verdict for every document."""
    scores = score_toxicity(read_corpus(spark, folder), fit_on(labelled_documents(spark, folder)))
    return scores.select("doc_id", F.coalesce(is_held_out(), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
