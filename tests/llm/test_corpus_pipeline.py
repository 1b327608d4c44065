"""Stages of the corpus pipeline on made-up rows with missing and repeated ids."""

import os
from collections import Counter

import corpus_pipeline
from editwars.llm import bpe, mixing, quality

SCHEMA = "doc_id long, text string, source string"


def test_rows_without_or_with_repeated_ids(spark):
    texts = [" ".join(f"{name}{k}" for k in range(40)) for name in ("tree", "river", "stone", "cloud")]
    rows = [(None, texts[0], "a"), (None, texts[1], "a"), (7, texts[2], "b"), (7, texts[2], "b"), (9, texts[3], "b"), (8, texts[3], "b"),
            (None, "", "a"), (None, "", "a"), (5, None, "a"), (6, None, "a")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert Counter(map(tuple, kept.collect())) == Counter(set(rows) - {(9, texts[3], "b")})


def test_columns_of_the_input_are_never_overwritten(spark):
    prose = "The river runs to the sea and the town lies by it. People of the town go to the river with their boats. " * 4
    rows = [(i, f"{prose} It was the year {i}. secret=Zk3xQ9vT7mLp2{i:03d}", "mine", [i], 0.5, "yes") for i in range(40)]  # made-up keys
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality string, secrets array<int>, keep double, n_chars string")
    kept = corpus_pipeline.keep_good_text(spark, docs, "")
    assert Counter(tuple(r)[:-1] for r in kept.select(*docs.columns, "_row_id").withColumn("secrets", kept.secrets.cast("string")).collect()) \
        == Counter((i, t, q, f"[{i}]", k, n) for i, t, q, (i,), k, n in rows)
    safe = corpus_pipeline.redact_secrets(spark, docs, "").collect()
    assert [(r.doc_id, r.quality, r.secrets, r.keep) for r in safe] == [(r[0], "mine", r[3], 0.5) for r in rows]
    assert all("Zk3x" not in r.text and r.n_chars == str(len(r.text)) for r in safe)
    assert corpus_pipeline.redact_secrets(spark, docs.drop("n_chars"), "").columns == docs.columns[:-1]


def test_whole_pipeline(spark, data_dir):
    source = os.path.join(data_dir, "sf0.001")
    rows = corpus_pipeline.run(spark, source).collect()
    documents = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{source}/documents.parquet").collect()}
    tokens = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    assert len(rows) > 20
    for r in rows:
        text = b"".join(tokens[i] for i in r["ids"]).decode()
        assert r["n_tokens"] == len(r["ids"]) and (text == documents[r["doc_id"]] or "[SECRET]" in text)


def test_other_scripts_get_no_bad_votes():
    russian = "Река течёт к морю, и город стоит на её берегу. Люди ходят к реке каждый день и ловят рыбу. " * 3
    chinese = "这条河流向大海，城市就在河边。人们每天都去河边钓鱼。" * 5
    assert quality.BAD not in quality.votes(russian) + quality.votes(chinese)


def test_mix_repeats_rows_at_most_twice(spark):
    rows = [(None, "one two three", "a"), (None, "four five six", "a"), (7, "seven eight", "b"), (7, "seven eight", "b")]
    mixed = Counter(map(tuple, mixing.repeat_documents(spark.createDataFrame(rows, SCHEMA)).collect()))
    assert set(mixed) == set(rows) and all(n <= 2 * rows.count(row) for row, n in mixed.items())
