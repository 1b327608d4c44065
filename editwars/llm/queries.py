"""The corpus operators applied to the tables of a corpus folder.

Every function takes the Spark session and the folder that holds the tables
``documents``, ``embeddings``, ``pages`` and ``benchmark`` as Parquet. Unless it
says otherwise it returns one row per row of its table.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from editwars.llm import (bpe, credentials, embeddings, htmltext, mixing, passages, phrases, quality, search, sharding, shingles,
                          tokenfiles, whitening)
from editwars.warehouse import shared_dir

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
TOKENIZER = "byte_bpe_50k.json"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in a seeded shuffle over 16 shards."""
    return sharding.shard_documents(table(spark, folder, "documents"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials found in every document."""
    return credentials.secret_report(table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources by weight takes of every document, and the shards they are dealt to."""
    return mixing.mix(table(spark, folder, "documents")).drop("source")


def phrase_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Phrase fingerprint of every document, compared with an edited copy and the next document."""
    return phrases.fingerprint_documents(table(spark, folder, "documents"))


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return htmltext.extract_pages(table(spark, folder, "pages"))


def token_ids(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Digest of the token ids of every document, and of the bytes they decode to.

    ``tokenizers`` is the folder of the rank file, by default the one named by
    the environment variable TOKENIZER_DIR.
    """
    tokens = bpe.read_ranks(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY))
    docs = table(spark, folder, "documents").select("doc_id", bpe.encoded(F.col("text"), tokens).alias("ids"))
    return docs.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                       F.sha2(bpe.decoded(F.col("ids"), tokens), 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document and whether it is worth keeping."""
    return quality.classify(table(spark, folder, "documents")).select("doc_id", "quality", "keep")


def vector_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate links and component of every embedding."""
    return embeddings.near_duplicates(table(spark, folder, "embeddings"))


def shingle_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document by its word shingles."""
    return shingles.near_duplicate_groups(table(spark, folder, "documents"))


def unrepeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """Digest of every document without its repeated passages."""
    kept = passages.remove_repeats(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Up to 16 whitened components of every embedding, one row for each."""
    return whitening.whiten(table(spark, folder, "embeddings"))


def token_file_contents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Writes the token ids of all documents to token files and reads back where each document begins.

    ``tokenizers`` is the folder of the tokenizer file, by default the one
    named by the environment variable TOKENIZER_DIR. The files go to a new
    folder in the cluster's shared one.
    """
    path = f"{shared_dir(spark)}/token-files-{uuid.uuid4().hex}"
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        tokenfiles.write_token_files(table(spark, folder, "documents"), path, file.read())
    return tokenfiles.read_token_files(spark, path, digest_only=True)


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best, up to ten rows per item."""
    return search.search(search.build_index(table(spark, folder, "documents")), table(spark, folder, "benchmark"))
