"""Texts in the tokens of two tokenizers, aligned by their bytes.

The first is byte-level BPE (a ``tokenizers`` file), the second pieces with byte
fallback (a ``sentencepiece`` model). Both cover the same bytes, a space and the
text, so their tokens are two ascending lists of byte offsets where tokens end.

*Galloping intersection.* The shorter list is looked up in the longer one. Each
search starts where the proportions of the document put it, widens by doubling
until the value is enclosed, and then halves. The common ends cut both lists into groups that
cover the same bytes. The difference of the ranks of a token's two ends gives
the range of tokens of the other side that it overlaps.

*Counts over the corpus.* How often two ids are linked is summed over all texts.
A task passes on the number of each pair in a block of some million links, and
gets the sums of just those pairs back. No table of all pairs is ever in one place.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .corpus import as_text, kept, read_corpus, slices
from .vectors import lists

BYTE_LEVEL_FILE, PIECES_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: How byte-level BPE cuts a text before it merges bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: No token of either kind reaches over such a space, so what stands between two
#: of them can be encoded alone.
_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
#: Words whose tokens a task remembers, and their greatest length.
WORDS_KEPT, LONGEST_KEPT = 200_000, 40
#: Links whose pairs a task counts before it passes them on.
LINKS_IN_BLOCK = 1 << 22


def _byte_level_characters() -> dict[str, int]:
    """The byte for each character of a byte-level vocabulary: printable Latin-1
    characters stand for themselves, the others for the code points from 256."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Tokens(dict):
    """Ids of both tokenizers for each word, packed as 32-bit integers, and
    whether the bytes of both are those of a space and the word."""

    def __init__(self, byte_level: str, pieces: str):
        import sentencepiece
        import tiktoken
        with open(byte_level, encoding="utf-8") as file:
            content = json.load(file)
        special = {t["id"] for t in content["added_tokens"]}
        byte = _byte_level_characters()
        ranks = {bytes(byte[c] for c in entry): i for entry, i in content["model"]["vocab"].items() if i not in special}
        self.a_coder = tiktoken.Encoding("byte level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.b_coder = sentencepiece.SentencePieceProcessor(model_file=pieces)
        names = self.b_coder.id_to_piece(list(range(self.b_coder.get_piece_size())))
        self.b_bytes = [bytes([int(x[3:5], 16)]) if self.b_coder.is_byte(i) else x.replace("▁", " ").encode() for i, x in enumerate(names)]
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for entry, i in ranks.items():
            self.a_bytes[i] = entry
        self.whole = any("▁" in x.lstrip("▁") for x in names)
        self.a_lengths, self.b_lengths = (np.array([len(x) for x in t], np.int64) for t in (self.a_bytes, self.b_bytes))

    def __missing__(self, word: str) -> tuple[bytes, bytes, bool]:
        a, b = self.a_coder.encode_ordinary(" " + word), self.b_coder.encode(word)
        expected = (" " + word).encode()
        same = all(b"".join([names[i] for i in ids]) == expected for names, ids in ((self.a_bytes, a), (self.b_bytes, b)))
        found = array("i", a).tobytes(), array("i", b).tobytes(), same
        if len(word) <= LONGEST_KEPT:
            if len(self) >= WORDS_KEPT:
                self.clear()
            self[word] = found
        return found

    def of(self, text: str) -> tuple[bytes, bytes]:
        """Packed ids of a text; none if its bytes are not kept."""
        if not text:
            return b"", b""
        found = [self[w] for w in ([text] if self.whole else _BETWEEN_WORDS.split(text))]
        a, b = b"".join([x[0] for x in found]), b"".join([x[1] for x in found])
        if not all([x[2] for x in found]):
            expected = (" " + text).encode()
            for names, ids in ((self.a_bytes, a), (self.b_bytes, b)):
                if b"".join([names[i] for i in np.frombuffer(ids, np.int32)]) != expected:
                    return b"", b""
        return a, b


def gallop(values: np.ndarray, among: np.ndarray, start: np.ndarray) -> np.ndarray:
    """For each of the ascending ``values`` how many of ``among``, ascending too
    and ending with a value as large, are smaller; searched from ``start``."""
    last = len(among) - 1
    low, high = start.copy(), start.copy()
    open_, step = np.arange(len(values)), 1
    while len(open_):
        near, wanted = start[open_], values[open_]
        down, up = np.maximum(near - step, 0), np.minimum(near + step, last)
        low[open_], high[open_] = down, up
        open_ = open_[((among[down] >= wanted) & (down > 0)) | (among[up] < wanted)]
        step *= 2
    while (high > low).any():
        middle = (low + high) >> 1
        less = among[middle] < values
        low, high = np.where(less, middle + 1, low), np.where(less, high, middle)
    return low


@dataclass
class Alignment:
    """Tokens of some texts, one after the other. ``a_counts`` and ``b_counts``
    have the number in each text. Token ``i`` of the first tokenizer overlaps
    those of the second from ``first[i]`` to ``last[i]``. Groups end after the
    tokens ``a_ends`` and ``b_ends``."""

    a: np.ndarray
    b: np.ndarray
    a_counts: np.ndarray
    b_counts: np.ndarray
    first: np.ndarray
    last: np.ndarray
    a_ends: np.ndarray
    b_ends: np.ndarray


def _starts(counts: np.ndarray) -> np.ndarray:
    return np.cumsum(counts) - counts


def align(texts: list[str], tokens: Tokens) -> Alignment:
    """Both kinds of tokens of ``texts`` and how they overlap."""
    packed = [tokens.of(t) for t in texts]
    a, b = (np.frombuffer(b"".join([p[k] for p in packed]), np.int32) for k in (0, 1))
    a_counts, b_counts = (np.array([len(p[k]) // 4 for p in packed], np.int64) for k in (0, 1))
    # Both kinds cover the same bytes of each text, so that offsets can run on from one to the next.
    a_offsets, b_offsets = np.cumsum(tokens.a_lengths[a]), np.cumsum(tokens.b_lengths[b])
    if not len(a):
        none = np.zeros(0, np.int64)
        return Alignment(a, b, a_counts, b_counts, none, none, none, none)

    def ranks(values, own, among, other):
        place = np.arange(len(values)) - np.repeat(_starts(own), own)
        start = np.repeat(_starts(other), own) + place * np.repeat(other, own) // np.repeat(own, own)
        return gallop(values, among, start)

    if len(a) <= len(b):
        last = ranks(a_offsets, a_counts, b_offsets, b_counts)
        common = b_offsets[last] == a_offsets
    else:
        found = ranks(b_offsets, b_counts, a_offsets, a_counts)
        ends = np.bincount(found[a_offsets[found] == b_offsets], minlength=len(a))
        last, common = np.cumsum(np.bincount(found, minlength=len(a))) - ends, ends > 0
    first = np.concatenate(([0], (last + common)[:-1]))
    return Alignment(a, b, a_counts, b_counts, first, last, np.flatnonzero(common), last[common])


class Written(list):
    """Decimal ids with what follows them where groups are written out:
    ``a1,a2|b1;a3|b2,b3``."""

    def __init__(self, n_a: int, n_b: int):
        super().__init__(b"%d%s" % (i, mark) for n, marks in ((n_a, (b",", b"|")), (n_b, (b",", b";", b""))) for mark in marks for i in range(n))
        self.n_a, self.n_b = n_a, n_b

    def digests(self, found: Alignment) -> list[str]:
        """SHA-256 of each text's groups, empty without tokens."""
        size_a, size_b = np.diff(found.a_ends, prepend=-1), np.diff(found.b_ends, prepend=-1)
        a = found.a + np.int64(0)
        a[found.a_ends] += self.n_a
        b = found.b + np.int64(2 * self.n_a)
        b[found.b_ends] += self.n_b
        b[(np.cumsum(found.b_counts) - 1)[found.b_counts > 0]] += self.n_b
        order = np.zeros(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + np.repeat(_starts(size_b), size_a)] = a
        order[np.arange(len(b)) + np.repeat(np.cumsum(size_a), size_b)] = b
        counts = found.a_counts + found.b_counts
        return [hashlib.sha256(b"".join([self[k] for k in order[s:s + n].tolist()])).hexdigest() if n else ""
                for s, n in zip(_starts(counts).tolist(), counts.tolist())]


_Batches = Iterator[pa.RecordBatch]


def token_groups(docs: DataFrame, byte_level: str, pieces: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The aligned tokens of every row: ``a_ids`` and ``b_ids``, the places
    ``a_ends`` and ``b_ends`` of the last token of each group, and ``first`` and
    ``last``, the places in ``b_ids`` that each token of ``a_ids`` overlaps.

    Null and empty texts have no tokens, nor has a text whose bytes a tokenizer
    does not keep. Rows without an id or with a repeated one are treated as any
    others. Other columns are ignored."""
    def groups(batches: _Batches) -> _Batches:
        tokens = Tokens(byte_level, pieces)
        for batch in slices(batches, 64):
            rows = []
            for text in as_text(batch.column(1)):
                x = align([text], tokens)
                rows.append([v.tolist() for v in (x.a, x.b, x.a_ends, x.b_ends, x.first, x.last)])
            columns = [pa.array([r[k] for r in rows], pa.list_(pa.int32())) for k in range(6)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "a_ids", "b_ids", "a_ends", "b_ends", "first", "last"])

    return docs.select(F.col(id_column).cast("long").alias("doc_id"), text_column).mapInArrow(
        groups, "doc_id long, " + ", ".join(f"{x} array<int>" for x in ("a_ids", "b_ids", "a_ends", "b_ends", "first", "last")))


_BLOCKS = "block long, doc_id array<long>, counts array<long>, digests array<string>, links binary, n_links long, pairs array<long>, times array<long>"
#: Stands for a missing id inside blocks.
_NO_ID = -(1 << 63)
_RESULT = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


def _blocks(byte_level: str, pieces: str) -> Callable[[_Batches], _Batches]:
    """Blocks of aligned texts. ``links`` has, for every link, the place of its
    pair of ids in ``pairs``; ``times`` says how many links have that pair."""
    def blocks(batches: _Batches) -> _Batches:
        tokens = Tokens(byte_level, pieces)
        written = Written(len(tokens.a_bytes), len(tokens.b_bytes))
        block = TaskContext.get().partitionId() << 32
        ids, counts, digests, links, gathered = [], [], [], [], 0

        def packed() -> pa.RecordBatch:
            which, pairs = pd.factorize(np.concatenate(links))
            blob = pa.compress(which.astype(np.uint32).tobytes(), "zstd", asbytes=True)
            return pa.RecordBatch.from_arrays(
                [pa.array([block]), pa.array([np.concatenate(ids)], pa.list_(pa.int64())), lists(np.concatenate(counts).reshape(1, -1)),
                 pa.array([digests], pa.list_(pa.string())), pa.array([blob], pa.binary()), pa.array([len(which)]),
                 lists(pairs.reshape(1, -1)), lists(np.bincount(which, minlength=len(pairs)).reshape(1, -1))],
                [x.split()[0] for x in _BLOCKS.split(", ")])

        for batch in slices(batches, 128):
            found = align(as_text(batch.column(1)), tokens)
            overlaps = found.last - found.first + 1
            other = np.arange(overlaps.sum()) - np.repeat(_starts(overlaps) - found.first, overlaps)
            links.append((np.repeat(found.a, overlaps).astype(np.int64) << 32) | found.b[other])
            edges = np.concatenate(([0], np.cumsum(found.a_counts)))
            so_far = np.concatenate(([0], np.cumsum(overlaps)))
            counts.append(np.stack((found.a_counts, found.b_counts, np.diff(np.searchsorted(found.a_ends, edges)), np.diff(so_far[edges])), axis=1))
            ids.append(batch.column(0).to_numpy())
            digests += written.digests(found)
            gathered += len(other)
            if gathered >= LINKS_IN_BLOCK:
                yield packed()
                block += 1
                ids, counts, digests, links, gathered = [], [], [], [], 0
        if ids:
            yield packed()

    return blocks


def _summed(batches: _Batches) -> _Batches:
    """One row for each text of a block, from the counts of the block's pairs."""
    for batch in batches:
        for row in batch.to_pylist():
            total, best = np.zeros(len(row["places"] or []), np.int64), np.zeros(len(row["places"] or []), np.int64)
            if row["places"]:
                total[row["places"]], best[row["places"]] = row["totals"], row["best"]
            which = np.frombuffer(pa.decompress(row["links"], 4 * row["n_links"], "zstd", asbytes=True), np.uint32) if row["n_links"] else np.zeros(0, np.uint32)
            counts = np.array(row["counts"], np.int64).reshape(-1, 4)
            edges = np.concatenate(([0], np.cumsum(counts[:, 3])))
            sums = [np.diff(np.concatenate(([0], np.cumsum(x[which])))[edges]) for x in (best, total)]
            doc_ids = [None if i == _NO_ID else i for i in row["doc_id"]]
            yield pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), *(pa.array(x) for x in (*counts.T, *sums)), pa.array(row["digests"])], _RESULT)


def alignment_counts(docs: DataFrame, byte_level: str, pieces: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Numbers of tokens, groups and links for every row, and how common its
    links are: ``n_best`` links are the commonest of their second id in the whole
    corpus (ties included), ``count_sum`` adds up how often each occurs there.
    ``groups_sha256`` digests the groups of ids, written ``a1,a2|b1;a3|b2,b3``.

    Rows without tokens (see ``token_groups``) have zeros and an empty digest.
    Repeated rows count as often as they come.
    """
    rows = docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(_NO_ID)).alias("doc_id"), text_column)
    blocks = kept(rows.mapInArrow(_blocks(byte_level, pieces), _BLOCKS))
    entries = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "times")).alias("place", "x")).select("block", "place", "x.pairs", "x.times")
    totals = entries.groupBy("pairs").agg(F.sum("times").alias("total")).withColumn("b", F.expr("pairs & 4294967295"))
    most = totals.groupBy("b").agg(F.max("total").alias("most"))
    judged = totals.join(most, "b").select("pairs", "total", (F.col("total") == F.col("most")).cast("long").alias("best"))
    back = (entries.select("block", "place", "pairs").join(judged, "pairs").groupBy("block")
            .agg(F.collect_list(F.struct("place", "total", "best")).alias("x"))
            .select("block", F.col("x.place").alias("places"), F.col("x.total").alias("totals"), F.col("x.best").alias("best")))
    return (blocks.select("block", "doc_id", "counts", "digests", "links", "n_links").join(back, "block", "left")
            .mapInArrow(_summed, ", ".join(f"{x} {'string' if x == 'groups_sha256' else 'long'}" for x in _RESULT)))


def alignment_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers align in every document. The tokenizer
    files are in the folder that ``TOKENIZER_DIR`` names."""
    files = os.environ["TOKENIZER_DIR"]
    return alignment_counts(read_corpus(spark, folder), os.path.join(files, BYTE_LEVEL_FILE), os.path.join(files, PIECES_FILE))
