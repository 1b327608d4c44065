"""Byte-level BPE encoding and decoding with a published rank vocabulary.

The vocabulary becomes a sentencepiece BPE model: every token's bytes are
written as characters of the same number, and its score is its negative rank,
so sentencepiece merges in exactly the order of the ranks. The model does no
normalisation. Text is split into pre-tokens first, each encoded on its own.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import Column, functions as F
from sentencepiece import sentencepiece_model_pb2

from editwars.llm.pieces import encoded_pieces, encoded_texts, portions

# The split pattern published with the rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> list[bytes]:
    """Tokens of a rank file (base64 token, rank), in the order of their ranks from 0."""
    with open(path, "rb") as lines:
        ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, lines) if token)
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError(f"ranks in {path} are not 0, 1, 2, ...")
    return [token for _, token in ranked]


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose piece ids are the ranks."""
    model = sentencepiece_model_pb2.ModelProto()
    for rank, token in enumerate(tokens):
        model.pieces.add(piece=as_characters(token), score=-rank)
    # The format wants an unknown piece. Every single byte is a token, so it never occurs.
    model.pieces.add(piece="<unknown>", score=0, type=sentencepiece_model_pb2.ModelProto.SentencePiece.UNKNOWN)
    model.trainer_spec.model_type = sentencepiece_model_pb2.TrainerSpec.BPE
    model.trainer_spec.vocab_size = len(model.pieces)
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    return model.SerializeToString()


def as_characters(raw: bytes) -> str:
    """Bytes as the characters of the same numbers; the null character, which a piece may not hold, as the next free one."""
    return raw.decode("latin-1").replace("\0", "\u0100")


def packed(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()


class Encoder:
    """Encodes texts, remembering the ids of the pre-tokens of the texts before."""

    def __init__(self, tokens: list[bytes], model: bytes):
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.split = regex.compile(SPLIT).findall
        # A pre-token that is itself a token is never split further.
        self.whole = {token: packed([rank]) for rank, token in enumerate(tokens)}
        self.known: dict[str, bytes] = {}
        self.size = np.array(list(map(len, tokens)))

    def __call__(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return encoded_pieces(pieces, self.encode, self.size)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of every text."""
        split = list(map(self.split, texts))
        words = set(chain.from_iterable(split))
        new = list(words.difference(self.known))
        raw = [word.encode() for word in new]
        ids = [self.whole.get(word) for word in raw]
        unknown = [i for i, found in enumerate(ids) if found is None]
        for i, found in zip(unknown, self.pieces.encode([as_characters(raw[i]) for i in unknown], num_threads=1)):
            ids[i] = packed(found)
        self.known = {word: self.known[word] for word in words.intersection(self.known)} | dict(zip(new, ids))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, s)), np.int32) for s in split]


def encoded(text: Column, tokens: list[bytes]) -> Column:
    """Token ids of a text, as array<int>; a null text gives no ids.

    Works in Arrow batches, a few megabytes of text at a time, and encodes
    every distinct word of those once.
    """
    model = sentencepiece_model(tokens)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(tokens, model)
        for texts in batches:
            parts = [encoded_texts(part.column("text"), encoder)
                     for part in portions(iter([pa.RecordBatch.from_arrays([texts], ["text"])]))]
            sizes = np.concatenate([np.zeros(1, np.int64), *(np.diff(ends) for _, ends in parts)])
            ids = np.concatenate([np.zeros(0, np.int32), *(ids for ids, _ in parts)])
            yield pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), pa.array(ids, pa.int32()))

    return encode(text)


def decoded(ids: Column, tokens: list[bytes]) -> Column:
    """Bytes that the token ids stand for; null ids give null."""

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = pa.array(tokens, pa.binary())

        def texts(lists: pa.Array) -> pa.Array:
            # The bytes of all pieces lie one after another, so a text is a range of them.
            joined = pieces.take(lists.flatten())
            ends = np.cumsum([0, *lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)])
            at = np.r_[0, np.cumsum(pc.binary_length(joined).to_numpy(zero_copy_only=False))][ends].astype(np.int32)
            raw = pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(at), joined.buffers()[2]])
            return pc.if_else(lists.is_valid(), raw, None)

        for lists in batches:
            yield pa.concat_arrays([pa.array([], pa.binary()), *(texts(lists[at:at + 500]) for at in range(0, len(lists), 500))])

    return decode(ids)
