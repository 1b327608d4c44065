"""Fingerprints of documents from their Lempel-Ziv phrases.

A text is parsed into dictionary phrases: each is the longest phrase met
before plus one character. Texts that would help compress each other share
many phrases. The phrases are hashed and the smallest hashes kept, so the
share of common phrases of two texts can be estimated from their fingerprints.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from editwars.llm.words import POWERS
from editwars.operators.skew import shuffle_partitions

SIZE = 128
NODE = 1 << 21  # a node's number times this, plus a code point, is a step from it


def parse(codes: np.ndarray, start: int = 0, steps: dict[int, int] | None = None) -> dict[int, int]:
    """Dictionary phrases of a text given as code points, in order.

    The dictionary is a trie of numbered nodes, and each phrase adds the step
    from the longest known phrase to its last character; a step takes constant
    time whatever the length of the phrase. A phrase cut off by the end of the
    text is left out: it has occurred before. ``steps`` holds the phrases of
    the text up to ``start``, if they are known; new ones are added to it.
    """
    steps = {} if steps is None else steps
    known, node, new = steps.get, 0, len(steps) * NODE
    for code in codes[start:].tolist():
        if not (node := known(step := node | code, 0)):
            steps[step] = new = new + NODE
    return steps


def phrase_ends(steps: dict[int, int]) -> np.ndarray:
    """End positions of the phrases. A phrase is one longer than the one it extends, so lengths follow from the steps."""
    shorter = np.zeros(len(steps) + 1, np.int64)
    shorter[1:] = np.fromiter(steps, np.int64, len(steps)) // NODE
    length = np.ones(len(shorter), np.int64)
    length[0] = 0
    while shorter.any():
        length += length[shorter]
        shorter = shorter[shorter]
    return np.cumsum(length)[1:]


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def signature(codes: np.ndarray, ends: np.ndarray, size: int = SIZE) -> np.ndarray:
    """The ``size`` smallest 32-bit hashes of the text's phrases, ascending.

    Phrase hashes come from running sums of a polynomial over the whole text:
    the difference of two sums, divided by the power at the phrase's start.
    """
    if not len(ends):
        return np.zeros(0, np.uint32)
    starts = np.concatenate([[0], ends[:-1]])
    up, down = POWERS.upto(len(codes))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((codes + np.uint64(1)) * up[:len(codes)])])
    hashes = (sums[ends] - sums[starts]) * down[starts]
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes = (hashes ^ (hashes >> np.uint64(shift))) * np.uint64(factor)
    return np.unique((hashes >> np.uint64(32)).astype(np.uint32))[:size]


def likeness(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> float:
    """Estimated share of common phrases, 0 to 1; two texts without phrases are alike."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    smallest = np.union1d(a, b)[:size]
    return float(np.isin(smallest, np.intersect1d(a, b, assume_unique=True), assume_unique=True).mean())


def spelled(sig: np.ndarray) -> str:
    return base64.b64encode(sig.astype("<u4").tobytes()).decode()


def fingerprint(text: str | None, size: int = SIZE) -> str:
    """Fingerprint of one text as base64; empty for a null or empty text."""
    codes = code_points(text or "")
    return spelled(signature(codes, phrase_ends(parse(codes)), size))


def neighbours(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) in blocks of falling doc_id, each followed by its successor.

    Returns doc_id, text, ``block`` and ``lent``. Blocks are ranges of doc_id
    with about equally many rows, one per partition. The first row of the
    next lower block is lent to each block as its last row, and the very first
    to the lowest, so every task sees the successor of each of its documents
    and the texts are shuffled once.
    """
    n = shuffle_partitions(docs)
    ids = docs.select("doc_id").where("doc_id is not null")
    cuts = np.unique(np.array(ids.approxQuantile("doc_id", [i / n for i in range(1, n)], 0.1 / n), dtype=np.int64))

    @F.arrow_udf("int")
    def block_of(ids: pa.Array) -> pa.Array:
        known = ids.fill_null(np.iinfo(np.int64).min).to_numpy(zero_copy_only=False)
        return pa.array(np.searchsorted(cuts, known), pa.int32())

    # One row per block: at most as many as there are partitions.
    heads = sorted(map(tuple, docs.select("doc_id", block_of("doc_id").alias("block"))
                       .groupBy("block").agg(F.max("doc_id")).collect()))
    lenders = [(heads[i][1], heads[(i + 1) % len(heads)][0]) for i in range(len(heads))]
    lent_to = docs.sparkSession.createDataFrame(lenders, "head long, borrower int")
    own = docs.select("doc_id", "text", block_of("doc_id").alias("_own"))
    targets = F.when(F.col("borrower").isNull(), F.array("_own")).otherwise(F.array("_own", "borrower"))
    return (own.join(F.broadcast(lent_to), F.col("doc_id").eqNullSafe(F.col("head")), "left")
            .select("doc_id", "text", F.posexplode(targets).alias("lent", "block"))
            .repartitionById(n, "block")
            .sortWithinPartitions("block", "lent", F.desc("doc_id"), F.xxhash64("text")))


def edited(text: str, following: str) -> str:
    """The text with its second half replaced by as much of the beginning of the following text."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def reparsed(codes: np.ndarray, steps: dict[int, int], ends: np.ndarray, common: int) -> np.ndarray:
    """Phrase ends of a text that begins with the same ``common`` characters as a parsed one, whose phrases beyond them are undone."""
    kept = int(np.searchsorted(ends, common, "right"))
    while len(steps) > kept:
        steps.popitem()
    return phrase_ends(parse(codes, int(ends[kept - 1]) if kept else 0, steps))


def fingerprint_documents(docs: DataFrame, size: int = SIZE) -> DataFrame:
    """Fingerprints of all documents and of their edited texts, and how alike they are.

    Documents follow each other by falling doc_id, the first after the last.
    ``near_edited`` compares a document with its own text after its second
    half was replaced by the beginning of the next document, ``near_next``
    with that next document. Null texts count as empty; equal texts have equal
    fingerprints; a single document follows itself.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
                        ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()),
                        ("near_edited", pa.float64()), ("near_next", pa.float64())])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            out = []
            for doc_id, text, lent, block in zip(*map(pa.Array.to_pylist, batch.columns)):
                text = text or ""
                if before and before[2]:  # only the first lent row of a block is needed
                    if before[3] == block:
                        continue
                    before = None
                codes = code_points(text)
                steps = parse(codes)
                ends = phrase_ends(steps)
                sig = signature(codes, ends, size)
                if before:
                    other = edited(before[1], text)
                    codes = code_points(other)
                    changed = signature(codes, reparsed(codes, *before[5:], len(before[1]) - len(before[1]) // 2), size)
                    out.append((before[0], len(before[1]), hashlib.sha256(other.encode()).hexdigest(),
                                spelled(before[4]), spelled(changed),
                                likeness(before[4], changed, size), likeness(before[4], sig, size)))
                before = (doc_id, text, lent, block, sig, steps, ends)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)] if out
                                             else [pa.array([], f.type) for f in schema], schema=schema)

    return neighbours(docs).mapInArrow(
        compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                 "near_edited double, near_next double")
