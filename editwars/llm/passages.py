"""Removing passages that occur more than once anywhere in a corpus.

Seen as a suffix tree over all words, a repeated passage is an inner node at
least ``window`` words deep. Suffixes are sorted into groups small enough for
a task by a sequence of words near their beginning, so all suffixes below one
deep node lie in one group; there the nodes at that depth are told apart by
the fingerprint of the path to them, and those with two or more suffixes below
them are the repeats. Groups around very common phrases are divided further by
longer paths.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from editwars.llm.words import contains, frequent_tokens, scramble, stretches, word_hashes
from editwars.operators.skew import shuffle_partitions

WINDOW = 35
ANCHOR = 8
PARTS = np.uint64(4096)


def suffix_groups(text: str | None, window: int, anchor: int = ANCHOR) -> tuple[np.ndarray, np.ndarray]:
    """Group and fingerprint of every suffix with at least ``window`` words.

    The group is the ``anchor``-word sequence with the smallest hash among the
    first ``window`` words, so equal beginnings always share it, and a dozen
    neighbouring suffixes usually do.
    """
    w = word_hashes(text or "")
    n = len(w) - window + 1
    if n < 1:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    anchor = min(anchor, window)
    at = np.arange(len(w) - anchor + 1)
    lowest, width, full = stretches(w, at, at + anchor), 1, window - anchor + 1
    while width < full:
        step = min(width, full - width)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        width += step
    return lowest, stretches(w, at[:n], at[:n] + window)


def suffix_rows(docs: DataFrame, window: int, common: np.ndarray) -> DataFrame:
    """Neighbouring suffixes of one group as one row: group, doc_id, first position, and fingerprints."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, texts in ((batch.column(0)[i:i + 500], batch.column(1)[i:i + 500]) for i in range(0, batch.num_rows, 500)):
                found = [suffix_groups(t.as_py(), window) for t in texts]
                sizes = np.array([len(g) for g, _ in found])
                group, path = (np.concatenate([f[k] for f in found]) for k in (0, 1))
                if not len(group):
                    continue
                starts = np.repeat(np.cumsum(sizes) - sizes, sizes)
                crowded = contains(common, group)
                group = np.where(crowded, scramble(group ^ (path % PARTS + np.uint64(1))), group)
                place = np.arange(len(group))
                first = np.flatnonzero(np.r_[True, (group[1:] != group[:-1])] | (place == starts))
                doc = np.repeat(ids.to_numpy(zero_copy_only=False), sizes)[first]
                # All 64 bits: one long document can put millions of different paths into one group.
                paths = pa.ListArray.from_arrays(pa.array(np.r_[first, len(group)].astype(np.int32)), pa.array(path.view(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(group[first].view(np.int64)), pa.array(doc),
                                                  pa.array((first - starts[first]).astype(np.int32)), paths],
                                                 ["group", "doc_id", "first", "paths"])

    return docs.select("doc_id", "text").mapInArrow(rows, "group long, doc_id long, first int, paths array<long>")


def repeated_spans(suffixes: DataFrame, window: int) -> DataFrame:
    """Stretches of words (doc_id, start, end) covered by suffixes that share a deep node with another."""

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Of the group that the last batch ended in: one suffix per node, and whether it has been reported.
        open_group, seen = None, [np.zeros(0, t) for t in (np.uint64, np.int64, np.int64, bool)]
        for batch in batches:
            if not batch.num_rows:
                continue
            group, ids, first, paths = batch.columns
            group, sizes = group.to_numpy(), paths.value_lengths().to_numpy()
            if group[0] != open_group:
                seen = [column[:0] for column in seen]
            path = paths.flatten().to_numpy().view(np.uint64)
            place = np.arange(len(path)) + np.repeat(first.to_numpy() - np.cumsum(sizes) + sizes, sizes)
            node, doc, place, told = map(np.concatenate, zip(seen, (
                scramble(np.repeat(group, sizes).view(np.uint64)) ^ path, np.repeat(ids.to_numpy(), sizes), place,
                np.zeros(len(path), bool))))
            order = np.argsort(node, kind="stable")
            same = node[order][1:] == node[order][:-1]
            repeated = np.zeros(len(node), bool)
            repeated[order] = np.r_[False, same] | np.r_[same, False]
            hit = np.flatnonzero(repeated & ~told)
            if len(hit):
                new = np.r_[True, (doc[hit][1:] != doc[hit][:-1]) | (place[hit][1:] != place[hit][:-1] + 1)]
                yield pa.RecordBatch.from_arrays([pa.array(doc[hit][new]), pa.array(place[hit][new].astype(np.int32)),
                                                  pa.array((place[hit][np.r_[new[1:], True]] + window).astype(np.int32))],
                                                 ["doc_id", "start", "end"])
            last = np.r_[np.full(len(seen[0]), group[0] == group[-1]), np.repeat(group == group[-1], sizes)]
            firsts = order[np.r_[True, ~same]]
            firsts = firsts[last[firsts]]
            open_group, seen = group[-1], [node[firsts], doc[firsts], place[firsts], (repeated | told)[firsts]]

    return (suffixes.repartition(shuffle_partitions(suffixes), "group").sortWithinPartitions("group")
            .mapInArrow(spans, "doc_id long, start int, end int"))


def without_spans(text: Column, spans: Column) -> Column:
    """Number of words, number of removed words, and the kept words joined by single spaces."""

    @F.arrow_udf("struct<n_words:long,n_removed:long,text:string>")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, covered in zip(texts, spans.to_pylist()):
            words = (text.as_py() or "").encode().split()
            keep = np.ones(len(words), bool)
            for span in covered or ():
                keep[span["start"]:span["end"]] = False
            out.append((len(words), int(len(words) - keep.sum()), b" ".join(compress(words, keep.tolist())).decode()))
        columns = list(zip(*out)) or [(), (), ()]
        return pa.StructArray.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                                           pa.array(columns[2], pa.string())], ["n_words", "n_removed", "text"])

    return cut(text, spans)


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Documents (doc_id, text) without the passages that occur more than once.

    A word goes if it lies in ``window`` consecutive words that also start
    anywhere else in the input, in the same document or another; every copy
    goes. Returns doc_id, ``n_words``, ``n_removed`` and the remaining
    ``text``, its words joined by single spaces. Null texts have no words;
    texts shorter than the window lose nothing. Ids may be null, repeated or
    of any type: passages find their way back by a 64-bit hash of id and text,
    which only equal rows share (among a billion documents, two others do with
    a chance of 3 %, and would lose each other's stretches).
    """
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("_row"))
    common = frequent_tokens(docs, lambda text: np.unique(suffix_groups(text, window)[0]))
    spans = repeated_spans(suffix_rows(docs.select(F.col("_row").alias("doc_id"), "text"), window, common), window)
    per_doc = spans.groupBy(F.col("doc_id").alias("_row")).agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    cut = (docs.join(per_doc, "_row", "left")
           .select("doc_id", without_spans(F.col("text"), F.col("spans")).alias("cut")))
    return cut.select("doc_id", "cut.n_words", "cut.n_removed", "cut.text")
