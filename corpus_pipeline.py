"""From raw documents to token ids for language-model training.

Each stage takes what the one before it kept. The result of every stage is
written to shared storage and read back, so a lost executor never costs more
than the stage at work. The first stage numbers the rows it keeps, so later
ones tell rows apart whose doc_id is null or repeated. Other columns of the
documents pass through unchanged, whatever their names.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from editwars.llm import bpe, credentials, mixing, quality, shingles
from editwars.llm.queries import VOCABULARY
from editwars.llm.rows import ROW_ID, numbered


def set_aside(docs: DataFrame) -> tuple[DataFrame, list[Column]]:
    """``docs`` with all columns but text and doc_id in one, so that none clashes with what an operator adds, and how to get them back."""
    others = [F.col(c) for c in docs.columns if c != "text"]
    return (docs.select("doc_id", "text", F.struct(*others).alias("_row")),
            [F.col("text") if c == "text" else F.col("_row")[c].alias(c) for c in docs.columns])


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    rows, columns = set_aside(docs)
    return quality.classify(rows).where("keep").select(*columns, F.monotonically_increasing_id().alias(ROW_ID))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the first document of every group whose five-word shingles agree to 80 per cent.

    The first is the one with the smallest doc_id, null last. Documents without
    words are in no group; of those that are equal in all columns one is kept.
    """
    columns = [c for c in docs.columns if c != ROW_ID]
    rows = numbered(docs)
    groups = (shingles.near_duplicate_groups(rows.select(F.col(ROW_ID).alias("doc_id"), "text"), words=5, percent=80)
              .select(F.col("doc_id").alias(ROW_ID), F.when(F.col("n_shingles") > 0, F.col("component_id")).alias("_group")))
    wordless = ~F.coalesce(F.col("text").rlike(mixing.WORD), F.lit(False))
    ids = rows.select(ROW_ID, "doc_id", F.when(wordless, F.struct(*columns)).alias("_equal"))
    first = (ids.join(groups, ROW_ID).groupBy("_group", "_equal")
             .agg(F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", ROW_ID)).alias("first")))
    return rows.join(first.select(f"first.{ROW_ID}"), ROW_ID, "left_semi").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces credentials in the text, and brings ``n_chars`` up to date if there is such a column; no document goes."""
    rows, columns = set_aside(docs)
    found = credentials.scan(rows).withColumn("text", credentials.redact(F.col("text"), F.col("secrets")))
    redacted = found.select(*columns, (F.size("secrets") > 0).alias("_changed"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        redacted = redacted.withColumn("n_chars", F.when(F.col("_changed"), length).otherwise(F.col("n_chars")))
    return redacted.select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats or leaves out documents so that the sources meet their target weights."""
    return mixing.repeat_documents(docs)


def encode_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document. The rank file lies in the folder that TOKENIZER_DIR names."""
    tokens = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    encoded = docs.select("doc_id", "lang", "source", bpe.encoded(F.col("text"), tokens).alias("ids"))
    return encoded.withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("quality classifier", keep_good_text),
    ("near duplicates", keep_one_of_each_group),
    ("secret scan", redact_secrets),
    ("source mix", mix_sources),
    ("token ids", encode_text),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of a corpus folder; results go to a new folder under the checkpoint folder."""
    root = f"{spark.sparkContext.getCheckpointDir() or spark.conf.get('spark.checkpoint.dir')}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
