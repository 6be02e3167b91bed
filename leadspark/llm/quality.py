"""Quality rules as a short-circuit cascade.

Every text gets a few base counts and the base verdict on them. Texts that
pass go through the rules one after the other until a rule rejects them. The
order comes from a sample: a rule's cost is the time it took there, its
selectivity the share of texts that it rejects, and the rules with the most
rejections for their cost go first. The order changes the time needed and
which rule is named as the first to reject a text, never the verdict.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .corpus import as_bytes, read_corpus, slices
from .words import WHITE, windows, word_hashes

#: Texts, about, on which costs and rejections are estimated.
SAMPLE = 2000
SYMBOLS = b"#*$%&|<>"
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_LETTERS = _CAPITALS + _CAPITALS.lower()
_CONTINUATION = bytes(range(0x80, 0xC0))


@dataclass(frozen=True)
class Counts:
    """What the base verdict and the cheapest rules are judged on."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int

    @property
    def base_failed(self) -> bool:
        return self.n_words < 50 or 100 * self.n_repeat_words > 50 * self.n_words


def count(text: bytes) -> Counts:
    """The base counts of a text."""
    words = word_hashes(text)
    triples = windows(words, 3)
    order = np.argsort(triples, kind="stable")
    same = triples[order][1:] == triples[order][:-1]
    starts = np.concatenate((order[1:][same], order[:-1][same]))
    repeated = np.zeros(len(words), bool)
    for k in range(3):
        repeated[starts + k] = True
    lines = [x for x in text.split(b"\n") if x.strip(WHITE)]
    return Counts(len(words), len(text.translate(None, WHITE + _CONTINUATION)),
                  len(text) - len(text.translate(None, SYMBOLS)), len(lines) - len(set(lines)), int(repeated.sum()))


@dataclass(frozen=True)
class Rule:
    """``rejects`` says whether a text with these counts is junk."""

    name: str
    rejects: Callable[[bytes, Counts], bool]


def _many_symbols(text: bytes, c: Counts) -> bool:
    return 5 * c.n_symbols > c.n_words


def _odd_word_length(text: bytes, c: Counts) -> bool:
    return not 2 * c.n_words <= c.word_chars <= 20 * c.n_words


def _same_lines(text: bytes, c: Counts) -> bool:
    return 2 * c.n_dup_lines > text.count(b"\n") + 1


def _shouting(text: bytes, c: Counts) -> bool:
    small = len(text) - len(text.translate(None, _CAPITALS))
    return 2 * small > len(text) - len(text.translate(None, _LETTERS))


def _exclaiming(text: bytes, c: Counts) -> bool:
    return 3 * text.count(b"!") > c.n_words


def _one_word(text: bytes, c: Counts) -> bool:
    return 3 * Counter(text.split()).most_common(1)[0][1] > c.n_words


#: Loose limits that ordinary prose in any language keeps.
RULES = (
    Rule("many_symbols", _many_symbols),
    Rule("odd_word_length", _odd_word_length),
    Rule("same_lines", _same_lines),
    Rule("shouting", _shouting),
    Rule("exclaiming", _exclaiming),
    Rule("one_word", _one_word),
)


def rule_statistics(docs: DataFrame, text_column: str, rules: Sequence[Rule] = RULES, sample: int = SAMPLE) -> DataFrame:
    """Seconds and rejections of each rule over a sample of about ``sample``
    texts that pass the base verdict."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seconds, rejected = np.zeros(len(rules)), np.zeros(len(rules), np.int64)
        for batch in slices(batches):
            for text in as_bytes(batch.column(0)):
                counts = count(text)
                if counts.base_failed:
                    continue
                for i, rule in enumerate(rules):
                    began = time.thread_time()
                    rejected[i] += rule.rejects(text, counts)
                    seconds[i] += time.thread_time() - began
        yield pa.RecordBatch.from_arrays([pa.array([x.name for x in rules]), pa.array(seconds), pa.array(rejected)],
                                         ["rule", "seconds", "rejected"])

    share = min(1.0, sample / max(1, docs.count()))
    return (docs.select(text_column).sample(fraction=share, seed=1)
            .mapInArrow(measure, "rule string, seconds double, rejected long")
            .groupBy("rule").agg(F.sum("seconds").alias("seconds"), F.sum("rejected").alias("rejected")))


def ordered(rules: Sequence[Rule], statistics: DataFrame) -> list[Rule]:
    """The rules by rejections for their cost, the most first. Rules that
    reject nothing in the sample follow, the cheapest first."""
    of = {r.rule: (r.rejected / (r.seconds + 1e-9), -r.seconds) for r in statistics.collect()}
    return sorted(rules, key=lambda x: of.get(x.name, (0.0, 0.0)), reverse=True)


def judge_quality(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  rules: Sequence[Rule] = RULES, sample: int = SAMPLE) -> DataFrame:
    """Counts and verdict for every row of ``docs``.

    Columns: ``doc_id``, the base counts, ``base_failed``, ``kept`` and
    ``rejected_by``, the first rule to reject a text that passed the base
    verdict. Null and empty texts have no words and fail. Other columns are
    ignored; repeated rows are judged alike.
    """
    cascade = ordered(rules, rule_statistics(docs, text_column, rules, sample))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for text in as_bytes(batch.column(1)):
                c = count(text)
                by = None if c.base_failed else next((r.name for r in cascade if r.rejects(text, c)), None)
                rows.append((c.n_words, c.word_chars, c.n_symbols, c.n_dup_lines, c.n_repeat_words,
                             c.base_failed, not c.base_failed and by is None, by))
            columns = [pa.array(x, kind) for x, kind in zip(zip(*rows), [pa.int64()] * 5 + [pa.bool_()] * 2 + [pa.string()])]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names)

    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
             "base_failed", "kept", "rejected_by"]
    id_type = docs.select(id_column).schema[0].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(
        judge, f"doc_id {id_type}, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
               "n_repeat_words long, base_failed boolean, kept boolean, rejected_by string")


def quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for every document. Which rule rejected a text is
    left out, as it follows the measured costs."""
    return judge_quality(read_corpus(spark, folder)).drop("rejected_by")
