"""Read the raw input tables of a dump folder with their fixed schemas."""

import os

from pyspark.sql import DataFrame, SparkSession

from editwars.schemas import RAW_TABLES


def table_path(source_dir: str, name: str) -> str:
    return os.path.join(source_dir, f"{name}.parquet")


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` of ``source_dir`` with its declared schema."""
    return spark.read.schema(RAW_TABLES[name]).parquet(table_path(source_dir, name))


def history_stubs(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "history_stubs")


def article_xml(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "article_xml")


def dump_files(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "dump_files")


def host_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "host_groups")


def stopword_list(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "stopword_list")
