"""The stages of a training corpus. All texts are made up here."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline


def test_rows_without_or_with_repeated_ids_pass_all_stages(spark, tmp_path):
    def text(name):
        return " ".join(f"{name}{i}" for i in range(40))

    rows = [(None, text("a"), "s"), (None, text("b"), "s"), (None, text("c"), "s"), (3, text("c"), "s"), (1, text("d"), "s"),
            *[(5, text("e"), "s")] * 3, (7, text("f"), "s"), (7, text("g"), "s"), *[(8, "", "s")] * 2]
    folder = str(tmp_path)
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for name in ("file_path", "row_key", "times", "again", "component"):
        table = table.withColumn(name, F.lit("clash"))
    table.repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, 0), (3, 0)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    docs, found = spark.read.parquet(f"{folder}/documents.parquet"), {}
    mixed = Counter(r.text[:1] for r in corpus_pipeline.mix_sources(spark, docs, folder).collect())
    assert set(mixed) == set("abcdefg") and all(mixed[x] <= 2 * n for x, n in Counter(t[:1] for _, t, _ in rows if t).items())
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        found[name] = docs.collect()
    ids = sorted((r.doc_id or 0, r.text[:1]) for r in found["near duplicates"])
    assert ids == [(0, "a"), (0, "b"), (1, "d"), (3, "c"), (5, "e"), (7, "f"), (7, "g"), (8, "")]
    times = Counter((r.doc_id or 0, r.text[:1]) for r in found["source mix"])
    assert set(times) == {x for x in ids if x[1]} and max(times.values()) <= 2
    assert Counter(r.doc_id for r in found["tokens"]) == Counter(r.doc_id for r in found["source mix"])
