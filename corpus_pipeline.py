"""From raw documents to tokens: the stages of a training corpus.

``run`` applies the stages one after the other. Each gets the rows that the one
before it kept, as a written table, and returns the columns of ``documents``;
the last returns token counts and digests.

Decisions about rows are carried by a row's place in the written table, not by
its id. Rows without an id are therefore treated as any others, and of rows that
are repeated with their id one stays.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadspark.llm import bpe, line_dedup, mixing, near_duplicates, toxicity
from leadspark.llm.corpus import library_on_workers
from leadspark.session import output_dir


def with_row_keys(docs: DataFrame) -> DataFrame:
    """``docs``, which must be read from files, as one column ``doc``, and ``row_key``:
    a 64-bit name for each row that is the same in every job, from its file and
    its place in it. Whatever columns ``docs`` has, none meets those of a stage."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                       F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("row_key"))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    library_on_workers(spark)
    model = toxicity.fit_on(toxicity.labelled_documents(spark, folder))
    return toxicity.without_toxic(docs, model)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that an earlier one has."""
    library_on_workers(spark)
    return line_dedup.with_lines_dropped(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row, that with the smallest id, of each group of near copies; one
    without an id only if no row of the group has any. Texts without words are
    copies if they have the same id."""
    library_on_workers(spark)
    rows = with_row_keys(docs)
    groups = near_duplicates.near_duplicates(rows.select("row_key", "doc.text"), id_column="row_key").toDF("row_key", "n_shingles", "component")
    first = (groups.join(rows.select("row_key", "doc.doc_id"), "row_key")
             .withColumn("by_id", F.expr("n_shingles = 0 and doc_id is not null"))
             .groupBy("by_id", F.expr("if(by_id, doc_id, component)").alias("copies"))
             .agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")).alias("first")))
    return rows.join(first.select("first.row_key"), "row_key").select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them: not at all, once or
    twice. The nearest whole number stands for parts of a document."""
    library_on_workers(spark)
    rows = with_row_keys(docs)
    taken = (mixing.mix(rows.select("row_key", "doc.doc_id", "doc.text", "doc.source"), keep=["row_key"]).where("taken > 0")
             .select("row_key", F.round(F.col("taken") / F.col("size")).cast("int").alias("times")))
    return (rows.join(taken, "row_key").where("times > 0")
            .select("doc", F.explode(F.expr("sequence(1, times)"))).select("doc.*"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokens of each document, counted and digested."""
    library_on_workers(spark)
    return bpe.token_digests(docs, os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The result of the last stage, every stage's rows having been written to
    the shared output folder."""
    library_on_workers(spark)
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    root = output_dir(spark, "corpus_pipeline", uuid.uuid4().hex)
    for i, (name, stage) in enumerate(STAGES):
        path = f"{root}/{i}-{name.replace(' ', '-')}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
