"""Encoding and decoding with a public tokenizer file, reusing chunks.

Texts are cut into chunks where a rolling hash of the preceding bytes says so,
so that a passage which many documents share is cut alike in all of them. A
task encodes a chunk once and takes its ids from a table when it comes again.
New chunks are put together from words in the same way, as most words of a
chunk have been encoded before. Cuts fall on white space only.

Pieces that were encoded apart can differ from the text encoded whole where
they meet. Every join of chunks is therefore encoded once more over a window
that grows until the ids on both of its sides agree with those of the pieces;
what differs between is replaced.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from .corpus import as_bytes, read_corpus, remembered, slices
from .words import rolling_hashes

#: Bytes that the rolling hash sees, and the mean bytes of a chunk.
WINDOW, MEAN_CHUNK = 16, 4096
#: Words and chunks that a Python worker remembers, in two generations each.
WORDS_KEPT, CHUNKS_KEPT, JOINS_KEPT = 200_000, 8_000, 50_000
#: Words that the tokenizer gets at once; its answers are many times their size.
WORDS_AT_ONCE = 2_000
TOKENIZER_FILE = "word_bpe_49k.json"
_FIRST_WORD = re.compile(rb"[^ \n]*[ \n]?")


def _packed(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


class Recent:
    """A table that forgets the entries not asked for since it was last full."""

    def __init__(self, size: int):
        self.size, self.now, self.before = size, {}, {}

    def unknown(self, keys: Iterable) -> list:
        """The keys without an entry. The others are in ``now`` afterwards."""
        now, before, missing = self.now, self.before, []
        for key in keys:
            if key not in now:
                if key in before:
                    now[key] = before[key]
                else:
                    missing.append(key)
        return missing

    def make_room(self) -> None:
        if len(self.now) > self.size:
            self.before, self.now = self.now, {}


def chunks(text: bytes) -> list[bytes]:
    """The text cut behind white space that follows a place chosen by the
    rolling hash. Joined, the chunks are the text."""
    if len(text) <= MEAN_CHUNK // 4:
        return [text]
    places = np.flatnonzero(rolling_hashes(text, WINDOW) % np.uint64(MEAN_CHUNK) == 0) + WINDOW
    found, start = [], 0
    for place in places.tolist():
        if place > start:
            line, space = text.find(b"\n", place), text.find(b" ", place)
            end = min(x for x in (line, space, len(text)) if x >= 0) + 1
            found.append(text[start:end])
            start = end
    return [*found, text[start:]] if start < len(text) else found


class Coder:
    """Encodes and decodes texts with one tokenizer, remembering pieces."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        vocabulary = {i: x for x, i in self.tokenizer.get_vocab(with_added_tokens=True).items()}
        self.tokens = [vocabulary.get(i, "") for i in range(max(vocabulary) + 1)]
        self.words, self.chunks, self.joins = Recent(WORDS_KEPT), Recent(CHUNKS_KEPT), Recent(JOINS_KEPT)
        probes = ["a", "it's", "don't", "x1", "12", "...", "Été", "ß-", "<|"]
        #: Whether words can be encoded apart from their neighbours at all.
        self.by_word = all(self._ids(f"{x}{gap}{y}") == self._ids(x) + self._ids(y)
                           for x in probes for y in probes for gap in (" ", "\n", "  "))

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _learn(self, texts: list[bytes]) -> None:
        words = {b""}
        for text in texts:
            words.update(text.replace(b"\n", b" ").split(b" "))
        new = self.words.unknown(words)
        for start in range(0, len(new), WORDS_AT_ONCE):
            some = new[start:start + WORDS_AT_ONCE]
            found = self.tokenizer.encode_batch_fast([x.decode() for x in some], add_special_tokens=False)
            self.words.now.update((word, _packed(x.ids)) for word, x in zip(some, found))

    def _piece(self, piece: bytes) -> bytes:
        """Ids of a chunk."""
        key = hashlib.blake2b(piece, digest_size=16).digest()
        if self.chunks.unknown([key]):
            if self.by_word:
                ids = b"".join(map(self.words.now.__getitem__, piece.replace(b"\n", b" ").split(b" ")))
            else:
                ids = _packed(self._ids(piece.decode()))
            self.chunks.now[key] = ids
        return self.chunks.now[key]

    def _agree(self, left: bytes, right: bytes) -> bool:
        """Whether the words on both sides of a join, encoded as one text, have
        the ids that they have apart."""
        a = left[max(left.rfind(b" ", 0, len(left) - 1), left.rfind(b"\n", 0, len(left) - 1)) + 1:]
        b = _FIRST_WORD.match(right)[0]
        if self.joins.unknown([(a, b)]):
            x, y = a.decode(), b.decode()
            self.joins.now[a, b] = self._ids(x + y) == self._ids(x) + self._ids(y)
        return self.joins.now[a, b]

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Ids of each text, as little-endian 32-bit integers."""
        for table in (self.words, self.chunks, self.joins):
            table.make_room()
        if self.by_word:
            self._learn(texts)
        found = []
        for text in texts:
            parts: list[bytes] = []
            for piece in chunks(text):
                while parts and not self._agree(parts[-1], piece):
                    piece = parts.pop() + piece
                parts.append(piece)
            found.append(b"".join(map(self._piece, parts)))
        return found

    def decode(self, ids: bytes) -> str:
        """The text of ids as :meth:`encode` returns them."""
        numbers = np.frombuffer(ids, "<u4").tolist()
        if self.tokenizer.decoder is None:  # tokens with a space between them
            return " ".join(map(self.tokens.__getitem__, numbers))
        return self.tokenizer.decode(numbers, skip_special_tokens=False)


def _coder(definition: str) -> Coder:
    """This Python worker's coder for a tokenizer, kept from task to task."""
    key = hashlib.sha256(definition.encode()).digest()
    if key not in remembered:
        remembered[key] = Coder(definition)
    return remembered[key]


def encode_texts(docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``ids`` (array of int) and ``decoded`` for every row of ``docs``.

    The ids are those of the tokenizers library without added special tokens,
    truncation or padding. Null counts as empty text and has no ids. Other
    columns are ignored. The file is read once where the job starts.
    """
    return _encoded(docs, tokenizer_file, id_column, text_column, "ids array<int>, decoded string", lambda ids, text: (
        np.frombuffer(ids, "<i4"), text))


def token_digests(docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``n_tokens`` and the SHA-256 of the ids (as little-endian
    32-bit integers) and of the decoded text, for every row of ``docs``: what a
    round trip needs without moving the ids."""
    return _encoded(docs, tokenizer_file, id_column, text_column,
                    "n_tokens long, ids_sha256 string, decoded_sha256 string", lambda ids, text: (
                        len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(text.encode()).hexdigest()))


def _encoded(docs: DataFrame, tokenizer_file: str, id_column: str, text_column: str, columns: str,
             describe: Callable[[bytes, str], tuple]) -> DataFrame:
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(definition.value)
        for batch in slices(batches, remember=True):
            rows = [describe(ids, coder.decode(ids)) for ids in coder.encode(as_bytes(batch.column(1)))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(x) for x in zip(*rows))], names)

    names = ["doc_id", *(x.split()[0] for x in columns.split(", "))]
    id_type = docs.select(id_column).schema[0].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(encode, f"doc_id {id_type}, {columns}")


def token_digests_job(spark: SparkSession, folder: str) -> DataFrame:
    """The round trip of every document through the tokenizer file that
    ``TOKENIZER_DIR`` holds."""
    return token_digests(read_corpus(spark, folder), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
