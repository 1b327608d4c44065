"""Ranked word search over a corpus: a block-compressed index and Block-Max MaxScore.

Documents are indexed in segments of bounded size. A segment holds, for every
term, the documents it occurs in, packed in blocks of 128, and for every block
the largest count and the shortest document, which bound what the block can add
to a score. A query reads the lists that matter most first. Once the documents
that occur only in the other lists cannot reach the best scores any more, those
lists serve only to complete the candidates found, and a block is unpacked only
if its bound lets one of its candidates into the ranking.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from editwars.llm import simple8b
from editwars.llm.pieces import contents, gathered, portions, stretches
from editwars.warehouse import shared_dir

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
IN_TERM = np.zeros(256, bool)
IN_TERM[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

BLOCK = 128
SEGMENT = 24 << 20
BATCH = 500  # queries that one task answers on a segment

# A segment's row without a term describes its documents; ``df`` then counts those that have terms.
INDEX = ("segment long, term string, df long, occurrences long, last array<int>, most array<int>, shortest array<int>, "
         "offsets array<int>, words binary, doc_ids array<long>, lengths array<int>")
ARROW_INDEX = pa.schema([
    ("segment", pa.int64()), ("term", pa.string()), ("df", pa.int64()), ("occurrences", pa.int64()),
    *((c, pa.list_(pa.int32())) for c in ("last", "most", "shortest", "offsets")), ("words", pa.binary()),
    ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int32()))])


def term_occurrences(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct terms, and for every occurrence the number of its term and of its text."""
    raw, at = contents(texts)
    raw = LOWER[raw]
    inside = IN_TERM[raw]
    cut = np.ones(len(raw) + 1, bool)
    cut[1:-1] = inside[1:] != inside[:-1]
    cut[at] = True
    cuts = np.flatnonzero(cut)
    parts, which = stretches(raw, cuts)
    text = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(cuts, at)))
    is_term = inside[cuts[:-1]]
    return parts, which[is_term], text[is_term]


def segment_rows(segment: int, doc_ids: pa.Array, texts: pa.Array) -> Iterator[pa.RecordBatch]:
    """Index of some documents: one row for the documents and one for every term."""
    parts, term, text = term_occurrences(texts)
    lengths = np.bincount(text, minlength=len(texts))
    summary = [segment, None, int((lengths > 0).sum()), len(text), None, None, None, None, None, doc_ids.to_pylist(), lengths]
    yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(summary, ARROW_INDEX)], schema=ARROW_INDEX)
    if not len(text):
        return
    keys, count = np.unique(term * len(texts) + text, return_counts=True)
    term, text = np.divmod(keys, len(texts))
    lists = np.flatnonzero(np.r_[True, term[1:] != term[:-1]])
    ends = np.r_[lists[1:], len(term)]
    n_blocks = -(-(ends - lists) // BLOCK)
    first_block = np.r_[0, np.cumsum(n_blocks)]
    place = np.arange(first_block[-1]) - np.repeat(first_block[:-1], n_blocks)
    starts = np.repeat(lists, n_blocks) + BLOCK * place
    sizes = np.diff(np.r_[starts, len(term)])
    gaps = np.diff(text, prepend=0)
    gaps[lists] = text[lists]
    # A block's numbers are the steps between its documents, then their counts less one.
    at = np.arange(len(term)) + np.repeat(starts, sizes)
    numbers = np.empty(2 * len(term), np.uint64)
    numbers[at], numbers[at + np.repeat(sizes, sizes)] = gaps, count - 1
    words, offsets, _ = simple8b.pack(numbers, 2 * starts)
    first_word = offsets[first_block[:-1]]
    word_ends = np.r_[first_word, len(words)]

    def per_block(values: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(first_block, pa.int32()), pa.array(values, pa.int32()))

    blobs = pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer((8 * word_ends).astype(np.int32)), pa.py_buffer(words)])
    nothing = [pa.nulls(len(lists), ARROW_INDEX.field(c).type) for c in ("doc_ids", "lengths")]
    rows = pa.RecordBatch.from_arrays([
        pa.array(np.full(len(lists), segment)), parts.take(pa.array(term[lists])).cast(pa.binary()).cast(pa.string()),
        pa.array(ends - lists), pa.array(np.add.reduceat(count, lists)), per_block(text[starts + sizes - 1]),
        per_block(np.maximum.reduceat(count, starts)), per_block(np.minimum.reduceat(lengths[text], starts)),
        per_block(offsets - np.repeat(first_word, n_blocks)), blobs, *nothing], schema=ARROW_INDEX)
    for start in range(0, len(lists), 20_000):
        yield rows.slice(start, 20_000)


def build_index(docs: DataFrame, segment_bytes: int = SEGMENT) -> DataFrame:
    """Index of all documents (doc_id, text), stored in the cluster's shared folder. A null text has no terms.

    A segment holds about ``segment_bytes`` of text, or one longer document.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, segment = [], 0, TaskContext.get().partitionId() << 32
        for batch in portions(batches, segment_bytes // 3 + 1):
            held.append(batch)
            size += batch.column("text").nbytes
            if size >= segment_bytes:
                yield from segment_rows(segment, *map(pa.concat_arrays, zip(*(b.columns for b in held))))
                held, size, segment = [], 0, segment + 1
        if held:
            yield from segment_rows(segment, *map(pa.concat_arrays, zip(*(b.columns for b in held))))

    path = f"{shared_dir(docs.sparkSession)}/search-index-{uuid.uuid4().hex}"
    docs.select("doc_id", "text").mapInArrow(index, INDEX).write.parquet(path)
    return docs.sparkSession.read.schema(INDEX).parquet(path)


class Postings:
    """The packed list of one term in one segment, and what its blocks can add to a score at most."""

    def __init__(self, row: dict, weight: int, norm: np.ndarray, norm_of: dict[int, int]):
        self.weight, self.norm, self.df = weight, norm, row["df"]
        self.last, self.offsets = np.array(row["last"]), np.array(row["offsets"])
        self.words = np.frombuffer(row["words"], np.uint64)
        self.bounds = weight * impact(np.array(row["most"]), np.array([norm_of[n] for n in row["shortest"]]))
        self.bound = int(self.bounds.max())

    def read(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents of some blocks, and what the term adds to the score of each."""
        words, ends = gathered(self.words, np.r_[self.offsets, len(self.words)], blocks)
        sizes = np.where(blocks == len(self.last) - 1, self.df - BLOCK * (len(self.last) - 1), BLOCK)
        numbers = simple8b.unpack(words, 2 * sizes, ends[:-1], words).astype(np.int64)
        begins = np.cumsum(sizes) - sizes
        at = np.arange(sizes.sum()) + np.repeat(begins, sizes)
        sums = np.cumsum(numbers[at])
        before = np.where(blocks > 0, self.last[blocks - 1], 0) - np.r_[0, sums[begins[1:] - 1]]
        docs = sums + np.repeat(before, sizes)
        return docs, self.weight * impact(numbers[at + np.repeat(sizes, sizes)] + 1, self.norm[docs])


def impact(count: np.ndarray, norm: np.ndarray) -> np.ndarray:
    """How much a term's count matters in a document of the given relative length; grows with the first, falls with the second."""
    count = count.astype(np.int64)
    return 1_000_000_000 * count // (1000 * count + 8 * norm)


def best_documents(lists: list[Postings], n_docs: int, doc_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` documents with the highest scores above 0, equal ones by ascending id, and their scores."""
    lists = sorted(lists, key=lambda p: p.bound)
    reach = np.cumsum([p.bound for p in lists])  # what a document can get from a list and all weaker ones
    scores = np.zeros(n_docs, np.int64)

    def bar() -> int:
        return max(1, int(np.partition(scores, n_docs - k)[n_docs - k])) if n_docs > k else 1

    threshold, i = 1, len(lists) - 1
    while i >= 0 and reach[i] >= threshold:
        docs, added = lists[i].read(np.arange(len(lists[i].last)))
        scores[docs] += added
        threshold, i = bar(), i - 1
    candidates = np.flatnonzero(scores)
    for i in range(i, -1, -1):
        weaker = reach[i - 1] if i else 0
        candidates = candidates[scores[candidates] + reach[i] >= threshold]
        block = np.searchsorted(lists[i].last, candidates)
        present = block < len(lists[i].last)
        most = np.where(present, lists[i].bounds[np.minimum(block, len(lists[i].last) - 1)], 0)
        hopeful = scores[candidates] + most + weaker >= threshold
        candidates, block = candidates[hopeful], block[hopeful & present]
        if len(block):
            docs, added = lists[i].read(np.unique(block))
            wanted = np.isin(docs, candidates, assume_unique=True)
            scores[docs[wanted]] += added[wanted]
            threshold = bar()
    candidates = candidates[scores[candidates] >= threshold]
    order = np.lexsort((doc_ids[candidates], -scores[candidates]))[:k]
    return candidates[order], scores[candidates[order]]


def search(index: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents of the whole index for every query (item_id, text).

    Returns item_id, rank, doc_id and score, for documents with a score above
    0. The terms of all rows with one item_id make one query; one without terms
    finds nothing. Documents without doc_id come last among equal scores, and
    each row of the corpus is a document of its own, whatever its doc_id.

    A task answers some hundred queries on one segment and passes on the best
    ``k`` of each; these are merged.
    """
    documents = index.where("term is null")
    total = documents.agg(F.sum("df"), F.sum("occurrences")).first()
    n_docs, n_terms = total[0] or 0, total[1] or 1
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    asked = queries.select("item_id", F.explode(F.regexp_extract_all(lowered, F.lit(TERM), 0)).alias("term")).distinct()
    batches = 1 + asked.select("item_id").distinct().count() // BATCH
    counted = (index.join(asked.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.sum("df").alias("total")))
    weight = F.floor(1000 * F.log((2 * F.lit(n_docs) + 2) / (2 * F.col("total") + 1)))
    wanted = (asked.join(counted, "term").withColumn("batch", F.pmod(F.xxhash64("item_id"), F.lit(batches)).cast("int"))
              .groupBy("batch", "term", weight.alias("weight")).agg(F.collect_list(F.struct("item_id")).alias("items")))
    lists = index.join(wanted, "term").select("batch", "weight", "items", *index.columns)
    every = documents.select(F.explode(F.sequence(F.lit(0), F.lit(batches - 1))).alias("batch"), F.lit(None).cast("long").alias("weight"),
                             F.lit(None).cast("array<struct<item_id:long>>").alias("items"), *index.columns)

    def answer(rows: pa.Table) -> pa.Table:
        found: dict[str, list] = {"item_id": [], "doc_id": [], "score": []}
        rows = rows.to_pylist()
        about = next(r for r in rows if r["term"] is None)
        shown = about["doc_ids"]
        doc_ids = np.array([np.iinfo(np.int64).max if d is None else d for d in shown], np.int64)
        norm_of = {n: 10 + 90 * n * n_docs // n_terms for n in set(about["lengths"])}
        norm = np.array([norm_of[n] for n in about["lengths"]], np.int64)
        asked: dict[int | None, list[Postings]] = {}
        for row in rows:
            if row["term"] is not None and row["weight"]:
                postings = Postings(row, row["weight"], norm, norm_of)
                for item in row["items"]:
                    asked.setdefault(item["item_id"], []).append(postings)
        for item, lists in asked.items():
            docs, scores = best_documents(lists, len(shown), doc_ids, k)
            found["item_id"] += [item] * len(docs)
            found["doc_id"] += [shown[d] for d in docs]
            found["score"] += scores.tolist()
        return pa.table(found, pa.schema([(c, pa.int64()) for c in found]))

    best = lists.unionByName(every).groupBy("segment", "batch").applyInArrow(answer, "item_id long, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))
