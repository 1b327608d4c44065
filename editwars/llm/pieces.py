"""Cutting the texts of an Arrow array into words without a loop over texts or words.

All texts of an array lie one after another in one buffer. Cut positions are
found in that buffer, and Arrow encodes the stretches between them as a
dictionary, so work that depends on a word alone is done once per distinct
word of the array.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = 0x20
TOGETHER = 10_000  # pieces that are encoded as one text
# Bytes that may end a white-space character in UTF-8, control characters included.
MAY_END_SPACE = np.zeros(256, bool)
MAY_END_SPACE[[*range(0x21), 0x7F, *range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]] = True

WORD, PUNCTUATION = np.zeros(256, bool), np.zeros(256, bool)
WORD[[*b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"]] = True
PUNCTUATION[[*b"""!"'(),-./:;?"""]] = True


def contents(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and where each text begins and the last one ends. Null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, ends, data = texts.buffers()
    at = np.frombuffer(ends, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def stretches(raw: np.ndarray, cuts: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Distinct byte strings between neighbouring cuts, and for every stretch the number of its string."""
    if len(cuts) < 2:
        return pa.array([], pa.large_binary()), np.zeros(0, np.int64)
    parts = pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1,
                                  [None, pa.py_buffer(np.ascontiguousarray(cuts, np.int64)), pa.py_buffer(raw)])
    coded = parts.dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy().astype(np.int64)


def gathered(values: np.ndarray, ends: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lists number ``which`` one after another, and where each ends. List k is ``values[ends[k]:ends[k + 1]]``."""
    sizes = np.diff(ends)[which]
    out = np.r_[0, np.cumsum(sizes)]
    return values[np.arange(out[-1]) + np.repeat(ends[which] - out[:-1], sizes)], out


def encoded_texts(texts: pa.Array, encode: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts one after another, and where the ids of each text begin and the last ones end.

    A text is cut before every run of spaces that follows something visible,
    and between a word and punctuation after it. Tokenizers of the byte-level
    kind never join characters across such places, so every distinct piece is
    encoded once: ``encode`` gives the ids of an array of pieces in the same
    form.
    """
    raw, at = contents(texts)
    before, after = raw[:-1], raw[1:]
    cut = np.zeros(len(raw) + 1, bool)
    cut[1:-1] = (after == SPACE) & ~MAY_END_SPACE[before] | PUNCTUATION[after] & WORD[before]
    cut[at] = True
    cuts = np.flatnonzero(cut)
    pieces, which = stretches(raw, cuts)
    if not len(which):
        return np.zeros(0, np.int32), np.zeros(len(at), np.int64)
    ids, ends = gathered(*encode(pieces), which)
    return ids, ends[np.searchsorted(cuts, at)]


def encoded_pieces(pieces: pa.Array, encode: Callable[[list[str]], list[np.ndarray]], size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of distinct pieces one after another, and where those of each begin and the last ones end.

    ``encode`` gives the ids of whole texts, ``size`` how many bytes each id
    stands for. Pieces that begin with a space are encoded together, some
    thousand at a time, and the bytes seen so far show which id ends which piece.
    """
    spaced = pc.starts_with(pieces, b" ").to_numpy(zero_copy_only=False)
    alone = encode(pieces.filter(pa.array(~spaced)).cast(pa.large_string()).to_pylist())
    together, lengths = contents(pieces.filter(pa.array(spaced)).cast(pa.large_string()))
    cuts = np.unique(np.r_[np.arange(0, len(lengths) - 1, TOGETHER), len(lengths) - 1])
    joined = np.concatenate([np.zeros(0, np.int32), *(encode([together[a:b].tobytes().decode()])[0] for a, b in zip(lengths[cuts], lengths[cuts[1:]]))])
    ends = np.searchsorted(np.cumsum(size[joined]), lengths[1:]) + 1
    sizes = np.r_[np.array(list(map(len, alone)), np.int64), np.diff(ends, prepend=0)]
    back = np.argsort(np.r_[np.flatnonzero(~spaced), np.flatnonzero(spaced)])
    return gathered(np.concatenate([*alone, joined]), np.r_[0, np.cumsum(sizes)], back)


def portions(texts: Iterator[pa.RecordBatch], size: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Record batches with a ``text`` column, cut so that each holds about ``size`` bytes of text, or one longer text."""
    for batch in texts:
        ends = np.cumsum(pc.binary_length(batch.column("text")).fill_null(0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(start, end - start)
            start = end
