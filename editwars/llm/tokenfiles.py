"""Token ids of a corpus in compact binary files.

A table of token files is a folder of Parquet files. Each row is a run of whole
documents: their ids, packed by Simple-8b, and where each document begins.
``shard`` and ``start`` place a run in the order of the whole corpus: its first
id is number ``start`` of its shard, and shards follow each other. The ids of a
run are cut into blocks of 256 that begin a new word each, at the places in
``offsets``, so a reader decodes all blocks at once, or any one alone.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from tokenizers import Tokenizer

from editwars.llm import simple8b
from editwars.llm.pieces import encoded_pieces, encoded_texts, gathered, portions

RUN = 1 << 18  # ids in a row, to the end of their last document
REMEMBERED = 16 << 20  # bytes of pieces and their ids that an encoder keeps
NOTHING = pa.array([], pa.large_binary()), np.zeros(0, np.int32), np.zeros(1, np.int64)  # pieces, their ids, where those of each end
FORMAT = ("shard int, start long, n_ids long, doc_ids array<long>, begins array<long>, "
          "words binary, offsets binary, escapes binary")
ARROW_FORMAT = pa.schema([
    ("shard", pa.int32()), ("start", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("begins", pa.list_(pa.int64())), ("words", pa.binary()), ("offsets", pa.binary()), ("escapes", pa.binary())])


class PieceEncoder:
    """Encodes arrays of distinct pieces with a byte-level tokenizer file of the ``tokenizers`` library.

    Words return from text to text, so pieces are remembered with their ids
    and only new ones go through the library. When they take more than
    ``remembered`` bytes, those of the latest array alone are kept.
    """

    def __init__(self, tokenizer: str, remembered: int = REMEMBERED):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        vocabulary = self.tokenizer.get_vocab()
        self.size = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.size[list(vocabulary.values())] = list(map(len, vocabulary))  # one character for each byte
        self.remembered = remembered
        self.known = NOTHING

    def __call__(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        known, ids, ends = self.known
        which = pc.index_in(pieces, value_set=known).fill_null(-1).to_numpy().astype(np.int64)
        new = pieces.filter(pa.array(which < 0))
        which[which < 0] = len(known) + np.arange(len(new))
        new_ids, new_ends = encoded_pieces(new, self.encode, self.size)
        every = pa.concat_arrays([known, new]), np.r_[ids, new_ids], np.r_[ends, ends[-1] + new_ends[1:]]
        found = gathered(*every[1:], which)
        fitting = (k for k in (every, (pieces, *found)) if sum(part.nbytes for part in k) <= self.remembered)
        self.known = next(fitting, NOTHING)
        return found

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.int32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


@lru_cache(1)
def piece_encoder(tokenizer: str) -> PieceEncoder:
    """The encoder of a tokenizer file's content, kept for the next task of the same worker."""
    return PieceEncoder(tokenizer)


def with_end(ids: np.ndarray, ends: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same lists with ``end_id`` after each."""
    out = np.full(len(ids) + len(ends) - 1, end_id, np.uint64)
    sizes = np.diff(ends)
    out[np.arange(len(ids)) + np.repeat(np.arange(len(sizes)), sizes)] = ids
    return out, ends + np.arange(len(ends))


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Encode all texts (doc_id, text) and write their ids to ``path``, ordered by doc_id.

    ``tokenizer`` is the content of a byte-level tokenizer file. Every document
    ends in ``end_id``; null and empty texts have that id alone. Documents
    without doc_id come first, those that share one in the order of their text.
    Spark cuts the range of doc_ids into shards; a task holds a few megabytes
    of text at a time, or one longer document.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, shard, start = piece_encoder(tokenizer), TaskContext.get().partitionId(), 0
        for batch in portions(batches):
            every, begins = with_end(*encoded_texts(batch.column("text"), pieces), end_id)
            cuts = np.unique(np.r_[0, np.searchsorted(begins, np.arange(RUN, len(every), RUN)), batch.num_rows])
            for first, last in zip(cuts, cuts[1:]):
                ids = every[begins[first]:begins[last]]
                words, offsets, escapes = simple8b.pack(ids, simple8b.block_starts(len(ids)))
                row = [shard, start, len(ids), batch.column("doc_id")[first:last].to_pylist(), begins[first:last] - begins[first],
                       words.tobytes(), offsets.tobytes(), escapes.tobytes()]
                yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, ARROW_FORMAT)], schema=ARROW_FORMAT)
                start += len(ids)

    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(encode, FORMAT).write.parquet(path))


def ids_of(row: dict) -> np.ndarray:
    """All token ids of one run of documents."""
    words, offsets, escapes = (np.frombuffer(row[c], t) for c, t in (("words", np.uint64), ("offsets", np.int64), ("escapes", np.uint64)))
    return simple8b.unpack(words, np.diff(np.r_[simple8b.block_starts(row["n_ids"]), row["n_ids"]]), offsets, escapes)


def read_token_files(spark: SparkSession, path: str, digest_only: bool = False) -> DataFrame:
    """Documents of token files: doc_id, ``start`` (ids of all documents before it), n_tokens, ids_crc32 and ids.

    The checksum is that of the ids as little-endian 32-bit numbers.
    ``digest_only`` leaves out the ids themselves.
    """
    runs = spark.read.schema(FORMAT).parquet(path)
    # One row per shard, so the running total is over as many rows as there are files.
    before = F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    shards = runs.groupBy("shard").agg(F.sum("n_ids").alias("n")).select("shard", F.coalesce(before, F.lit(0)).alias("_before"))
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())]
                       + [("ids", pa.list_(pa.int64()))] * (not digest_only))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                ids, begins = ids_of(row), np.array(row["begins"], np.int64)
                sizes, raw = np.diff(np.r_[begins, len(ids)]), memoryview(ids.astype("<u4").tobytes())
                sums = [zlib.crc32(raw[4 * b:4 * (b + n)]) for b, n in zip(begins.tolist(), sizes.tolist())]
                columns = [pa.array(row["doc_ids"], pa.int64()), pa.array(begins + row["start"] + row["_before"]), pa.array(sizes), pa.array(sums, pa.int64())]
                if not digest_only:
                    columns.append(pa.ListArray.from_arrays(pa.array(np.r_[begins, len(ids)], pa.int32()), pa.array(ids.astype(np.int64))))
                yield pa.RecordBatch.from_arrays(columns, schema=schema)

    return runs.join(F.broadcast(shards), "shard").mapInArrow(
        decode, "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<long>" * (not digest_only))
