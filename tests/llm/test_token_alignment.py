"""Aligned tokens against the plain libraries and loops. All texts are made up here."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from leadspark.llm import token_alignment
from leadspark.llm.corpus import library_on_workers


@pytest.fixture(scope="module")
def paths():
    folder = os.environ["TOKENIZER_DIR"]
    return [os.path.join(folder, x) for x in (token_alignment.BYTE_LEVEL_FILE, token_alignment.PIECES_FILE)]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    words = "the of tokenizer überraschend größer naïve 日本語 🙂 don't 12345 --- x1 <|endoftext|> <s> <0x41> a\nb c\x1cd e\xa0f".split(" ")
    made = [" ".join(rng.choice(words) for _ in range(n)) for n in (1, 2, 5, 40, 400, 400)]
    odd = [None, "", " ", "  a", "a  ", "a \n b", "\n\n", "a\t b", "x▁y", "  ▁", "á b", "\x00a", "z" * 5000, " ".join("ab" * 3 for _ in range(9000))]
    return made + odd + [made[3]]


def encoded(text, paths):
    """Ids and token bytes of both kinds, straight from the libraries."""
    import sentencepiece
    from tokenizers import Tokenizer
    first = Tokenizer.from_file(paths[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=paths[1])
    a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
    characters = token_alignment._byte_level_characters()
    a_bytes = [bytes(characters[c] for c in first.id_to_token(i)) for i in a]
    b_bytes = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
    whole = (" " + text).encode()
    return (a, b, a_bytes, b_bytes) if text and b"".join(a_bytes) == whole == b"".join(b_bytes) else ([], [], [], [])


def spans(tokens):
    ends = np.cumsum([len(x) for x in tokens]).tolist()
    return list(zip([0, *ends], ends))


def test_alignment_equals_plain_loops(spark, texts, paths, monkeypatch):
    library_on_workers(spark)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(None, texts[2], 1)], "doc_id long, text string, block int").repartition(3)
    expected, pairs = {}, Counter()
    for i, text in enumerate(texts):
        a, b, a_bytes, b_bytes = encoded(text or "", paths)
        a_spans, b_spans = spans(a_bytes), spans(b_bytes)
        links, low = [], 0
        for x, (s, e) in zip(a, a_spans):
            while b_spans[low][1] <= s:
                low += 1
            k = low
            while k < len(b) and b_spans[k][0] < e:
                links.append((x, b[k]))
                k += 1
        common = sorted({e for _, e in a_spans} & {e for _, e in b_spans})
        groups = [[",".join(str(x) for x, (_, e) in zip(ids, of) if s < e <= end) for ids, of in ((a, a_spans), (b, b_spans))]
                  for s, end in zip([0, *common], common)] if len(common) < 1000 else None
        expected[i] = (a, b, links, len(common), groups)
        pairs.update(links)
    pairs.update(expected[2][2])  # the row without an id
    most = {}
    for (_, b), n in pairs.items():
        most[b] = max(most.get(b, 0), n)
    found = token_alignment.alignment_counts(docs, *paths).collect()
    assert len(found) == len(texts) + 1
    for r in found:
        a, b, links, n_groups, groups = expected[2 if r.doc_id is None else r.doc_id]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (len(a), len(b), n_groups, len(links))
        assert (r.n_best, r.count_sum) == (sum(pairs[x] == most[x[1]] for x in links), sum(pairs[x] for x in links))
        if groups is not None:
            text = ";".join("|".join(g) for g in groups)
            assert r.groups_sha256 == (hashlib.sha256(text.encode()).hexdigest() if a else "")
    for r in token_alignment.token_groups(docs, *paths).where("doc_id < 12").collect():
        a, b, links, n_groups, _ = expected[r.doc_id]
        assert (r.a_ids, r.b_ids, len(r.a_ends)) == (a, b, n_groups)
        assert [(x, b[k]) for x, s, e in zip(a, r.first, r.last) for k in range(s, e + 1)] == links


def test_no_documents(spark, paths):
    assert token_alignment.alignment_counts(spark.createDataFrame([], "doc_id long, text string"), *paths).count() == 0


def test_galloping_finds_ranks_from_any_start():
    rng = np.random.default_rng(1)
    among = np.unique(rng.integers(0, 10_000, 900))
    values = np.unique(rng.integers(0, among[-1] + 1, 300))
    start = rng.integers(0, len(among), len(values))
    assert (token_alignment.gallop(values, among, start) == np.searchsorted(among, values)).all()
