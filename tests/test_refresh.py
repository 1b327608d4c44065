"""Stored tables follow their source files, and tiny inputs give no rows instead of errors."""

import shutil

from editwars.operators.topics import fit_topics, topic_documents
from tests.builders import page_xml


def test_empty_vocabulary_gives_no_topics(spark):
    tokens = spark.createDataFrame([(1, 0, ["rare"])], "entity_id long, pos int, tokens array<string>")
    bow = spark.createDataFrame([(1, 0, [])], "entity_id long, pos int, indices array<int>")
    docs = topic_documents(tokens, bow, spark.createDataFrame([], "term string, index int"))
    assert docs.count() == 0 and fit_topics(docs) is None
