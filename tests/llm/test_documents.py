"""Operators on documents against plain Python. All texts are made up here."""

from __future__ import annotations

import hashlib
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from leadspark.llm import (bpe, line_dedup, mixing, near_duplicates, quality, sharding,
                           simhash, toxicity)
from leadspark.llm.corpus import library_on_workers
from leadspark.llm.words import shingles, word_hashes

SCHEMA = "doc_id long, text string, source string, node string, hash long"


def prose(rng, n):
    return [rng.choice("ab cd efg the of Zu éa ßo k1 long-word".split()) + rng.choice("abcdefghij") for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    texts = [" ".join(prose(rng, n)) for n in (3, 60, 80, 80, 120, 200, 400)]
    for base in texts[2:6]:  # near copies at several distances
        for share in (0.01, 0.03, 0.05, 0.1, 0.3):
            words = base.split()
            texts.append(" ".join(rng.choice(words) if rng.random() < share else w for w in words))
    texts += [texts[4].upper(), texts[4], texts[4], None, "", " \n\t ", "one", "One", "\n".join([texts[1], texts[2], texts[1]]),
              "x" * 50_000, " ".join(prose(rng, 20_000))]
    table = [(i, t, f"s{i % 3}" if i % 7 else None, "clash", 1) for i, t in enumerate(texts)]
    return [*table, table[4], (None, texts[4], "s1", "clash", 1)]  # a repeated row and one without an id


@pytest.fixture(scope="module")
def docs(spark, rows):
    library_on_workers(spark)
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_word_hashes_follow_words(rows):
    for _, text, *_ in rows:
        found, expected = word_hashes((text or "").encode()).tolist(), words(text)
        assert len(found) == len(expected) and len(set(found)) == len(set(expected))


def shingle_set(text):
    low = [w.encode().lower() for w in words(text)]
    return {tuple(low[i:i + 5]) for i in range(len(low) - 4)} if len(low) >= 5 else ({tuple(low)} if low else set())


@pytest.mark.parametrize("small,cell,closest", [(8, 2048, 64), (2, 3, 1)])
def test_near_duplicates_equal_all_pairs(docs, rows, monkeypatch, small, cell, closest):
    for name, value in (("SMALL", small), ("CELL", cell), ("CLOSEST", closest), ("MORE", 2)):
        monkeypatch.setattr(near_duplicates, name, value)
    sets = {i: shingle_set(t) for i, t, *_ in rows if i is not None}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    found = near_duplicates.near_duplicates(docs).collect()
    assert len(found) == len(rows)
    for r in found:
        if r.doc_id is not None:
            assert (r.n_shingles, r.component_id) == (len(sets[r.doc_id]), group[r.doc_id])
    assert all(len(shingles((t or "").encode())) == len(shingle_set(t)) for _, t, *_ in rows)


def test_near_copies_that_share_many_regions_are_compared_once(spark, monkeypatch):
    rng = random.Random(3)
    base = [f"w{i}" for i in range(300)]
    texts = []
    for _ in range(40):  # made-up edits: every text is about as far from the others as a link may be
        texts.append(" ".join(f"x{rng.random()}" if rng.random() < 0.015 else w for w in base))
    counts, measured = [], near_duplicates._measured

    def counted(pairs, *others):
        if "more" in pairs.columns:
            counts.append((pairs.count(), pairs.select(F.least("a", "b"), F.greatest("a", "b")).distinct().count()))
        return measured(pairs, *others)

    monkeypatch.setattr(near_duplicates, "_measured", counted)
    library_on_workers(spark)
    near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert counts and all(rows == pairs for rows, pairs in counts), counts


def test_quality_counts_and_junk(spark, docs, rows):
    for _, text, *_ in rows:
        w = words(text)
        triples = [tuple(w[i:i + 3]) for i in range(len(w) - 2)]
        again = {i + k for i, t in enumerate(triples) if triples.count(t) > 1 for k in range(3)} if len(w) < 500 else None
        c = quality.count((text or "").encode())
        assert (c.n_words, c.word_chars) == (len(w), sum(map(len, w)))
        assert again is None or c.n_repeat_words == len(again)
    rng = random.Random(1)
    clean = " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(90))
    junk = [clean.upper(), clean.replace(" ", "### "), clean.replace(" ", "! ")]
    found = quality.judge_quality(spark.createDataFrame(list(enumerate([clean, *junk])), "doc_id long, text string")).collect()
    assert [r.kept for r in sorted(found)] == [True, False, False, False]
    assert quality.judge_quality(docs).count() == len(rows)


def test_tokens_equal_the_library(docs, rows):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE)
    plain = Tokenizer.from_file(path)
    texts = {i: t or "" for i, t, *_ in rows if i is not None}
    for r in bpe.encode_texts(docs, path).where("doc_id is not null").collect():
        ids = plain.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert r.ids == ids and r.decoded == plain.decode(ids, skip_special_tokens=False)
    with open(path, encoding="utf-8") as file:
        coder = bpe.Coder(file.read())
    odd = ["it's é <|endoftext|>x", "Á ́b\r\n\x1cc", "1 234 '", "don't'll " * 3000]
    assert [bpe._packed(plain.encode(t, add_special_tokens=False).ids) for t in odd] == coder.encode([t.encode() for t in odd])


def test_repeated_lines_go_except_in_the_first_document(docs, rows):
    key = lambda line: line.encode().strip(b" \t\n\x0b\x0c\r").lower()
    texts = {i: t or "" for i, t, *_ in rows if i is not None}
    first = {}
    for i in sorted(texts, reverse=True):
        first |= {key(x): i for x in texts[i].split("\n")}
    for r in line_dedup.line_digests(docs).where("doc_id is not null").collect():
        lines = texts[r.doc_id].split("\n")
        kept = [x for x in lines if len(key(x).decode()) < 10 or first[key(x)] == r.doc_id]
        assert (r.n_lines, r.n_dropped) == (len(lines), len(lines) - len(kept))
        assert r.kept_sha256 == hashlib.sha256("\n".join(kept).encode()).hexdigest()


def test_mix_comes_near_its_targets(docs, rows):
    found = mixing.mix(docs).collect()
    assert len(found) == len(rows) and all(0 <= r.taken <= 2 * r.size for r in found)
    for target in {r.target for r in found}:
        assert sum(r.taken for r in found if r.target == target) == pytest.approx(target, rel=0.03)
    assert sorted(found, key=str) == sorted(mixing.mix(docs.repartition(5)).collect(), key=str)
    assert mixing.targets([10, 100], [3, 1]) == [20.0, 145.0]


def test_mix_gives_small_sources_of_a_large_corpus_their_target(spark):
    # 80 million words in one source: 8,000 documents of 10,000 words; 300 sources of 100 words.
    large = spark.range(8000).selectExpr("id as doc_id", "repeat('a ', 10000) as text", "'large' as source")
    small = spark.range(3000).selectExpr("id + 8000 as doc_id", "repeat('b ', 10) as text", "concat('s', id % 300) as source")
    found = mixing.mix(large.union(small), keep=["source"]).groupBy("source").agg({"taken": "sum", "target": "max"}).collect()
    assert len(found) == 301 and all(abs(r["sum(taken)"] - r["max(target)"]) <= 0.5 for r in found)


def test_every_stretch_of_the_mix_holds_the_sources_in_their_shares(spark):
    # 4,800 documents of 1,000 words in three sources; the mix has 7.2 million words.
    docs = spark.range(4800).selectExpr("id as doc_id", "repeat('a ', 1000) as text", "concat('s', id % 3) as source")
    found = mixing.mix(docs, keep=["source"]).selectExpr("source", "target", "size", "taken", "explode(slots) as slot").collect()
    blocks = sorted({(r.slot, r.source) for r in found})
    targets = {r.source: r.target for r in found}
    assert len(blocks) == len({slot for slot, _ in blocks}) == sum(-(-t // mixing.BLOCK_WORDS) for t in targets.values())
    so_far = dict.fromkeys(targets, 0)
    for n, (_, source) in enumerate(blocks, 1):
        so_far[source] += 1
        assert all(abs(so_far[s] - n * targets[s] / sum(targets.values())) < 6 for s in targets)
    assert len(found) == sum(-(-r.taken // r.size) for r in mixing.mix(docs).collect())


def test_mix_takes_any_number_of_sources(spark):
    many = spark.range(100_001).selectExpr("id as doc_id", "'a b' as text", "cast(id as string) as source")
    found = mixing.mix(many).selectExpr("count(*)", "min(target)", "max(target)").first()
    assert found[0] == 100_001 and 0 < found[1] < found[2] <= 4


def test_shards_are_even_and_few_slots_move(spark, docs, rows, tmp_path):
    found = sharding.shard(docs, str(tmp_path / "map"), 4).collect()
    assert len(found) == len(rows)
    for n in range(4):
        own = sorted(r.slot for r in found if r.shard == n)
        assert own == list(range(len(own)))
    sizes = {slot: 90 + slot % 20 for slot in range(1000)}
    old = sharding.balanced(sizes, 4)
    new = sharding.balanced(sizes, 5, old)
    loads = [sum(sizes[s] for s in new if new[s] == n) for n in range(5)]
    assert max(loads) <= (1 + sharding.TOLERANCE) * sum(loads) / 5 and sum(old[s] != new[s] for s in sizes) < 230


def test_fingerprints_find_edited_texts(spark, docs, rows):
    prints = simhash.fingerprints(docs).collect()
    assert len(prints) == len(rows)
    same = {tuple(r.fingerprint) for r in prints if r.doc_id in (None, 4, 28, 29)}
    assert len(same) == 1
    flipped = [[v ^ m, w] for v, w in [(12345, -99)] for m in (0, 1, 7, 15)]
    table = spark.createDataFrame([(x,) for x in flipped], "fingerprint array<long>")
    near = {tuple(sorted((r.a[0] ^ 12345, r.b[0] ^ 12345))) for r in simhash.similar_fingerprints(table, 3).collect()}
    assert near == {(0, 1), (0, 7), (1, 7), (1, 15), (7, 15)}


def test_toxicity_learns_and_forgives_misspelling(docs, rows):
    rng = random.Random(2)
    made_up = [(" ".join(prose(rng, 60) + ["grobnar" + rng.choice(["en", "ik"])] * (i % 4 == 0)), i % 4 == 0) for i in range(400)]
    model = toxicity.fit([t for t, _ in made_up], [y for _, y in made_up], terms=["idiot"])
    clean = " ".join(prose(rng, 60))
    assert model.score(clean + " grobnarum") > toxicity.THRESHOLD > model.score(clean)
    assert model.score(clean + " you idiiot") > model.score(f'{clean} they wrote "idiiot" as a quote') > model.score(clean)
    assert toxicity.score_toxicity(docs, model).where("score between 0 and 1").count() == len(rows)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE)
    for result in (near_duplicates.near_duplicates(empty), quality.judge_quality(empty), bpe.token_digests(empty, path),
                   line_dedup.line_digests(empty), mixing.mix(empty), simhash.fingerprints(empty),
                   toxicity.score_toxicity(empty, toxicity.fit([], []))):
        assert result.count() == 0
