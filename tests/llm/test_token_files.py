"""Token files against the tokenizers library itself, on made-up texts."""

import os
import random
import uuid
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from editwars.llm import pieces, tokenfiles

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = [None, "", " ", "  a  b", "a \n b <|endoftext|> x", "x" * 5000, " x  y　 z   q", "é ñ 你好 世界 🙂 a", "\tq  ", "don't  won't 's",
       " lead", "trail \n\n ", "a\x00 b\x1c c", "same text", "same text"]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    letters = ["a", "Z", " ", " ", "  ", "\n", "\t", "'s", ".", "7", "é", " ", "世", "🙂", "the", "of "]
    return ODD + ["".join(draw.choice(letters) for _ in range(draw.choice([5, 60, 900]))) for _ in range(150)]


def test_files_hold_every_document_in_order(spark, texts, tmp_path_factory):
    docs = [(3 * i if i % 50 else None, t) for i, t in enumerate(texts)] + [(3, "again")]
    with open(FILE, encoding="utf-8") as file:
        tokenizer = file.read()
    path = str(tmp_path_factory.mktemp("tokens") / uuid.uuid4().hex)
    tokenfiles.write_token_files(spark.createDataFrame(docs, "doc_id long, text string").repartition(4), path, tokenizer)
    library = Tokenizer.from_str(tokenizer)
    library.encode_special_tokens = True
    start = 0
    rows = sorted(tokenfiles.read_token_files(spark, path).collect(), key=lambda r: r["start"])
    wanted = sorted(docs, key=lambda d: (d[0] is not None, d[0] or 0, d[1] is not None, (d[1] or "").encode()))
    assert len(rows) == len(docs)
    for row, (doc_id, text) in zip(rows, wanted):
        ids = library.encode(text or "", add_special_tokens=False).ids + [0]
        assert (row["doc_id"], row["start"], row["n_tokens"], row["ids"]) == (doc_id, start, len(ids), ids)
        assert row["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_empty_corpus(spark, tmp_path):
    with open(FILE, encoding="utf-8") as file:
        tokenfiles.write_token_files(spark.createDataFrame([], "doc_id long, text string"), str(tmp_path / "t"), file.read())
    assert tokenfiles.read_token_files(spark, str(tmp_path / "t")).collect() == []


@pytest.mark.parametrize("remembered", [0, 2_000, 1 << 20])
def test_known_pieces_are_not_encoded_again(texts, remembered):
    with open(FILE, encoding="utf-8") as file:
        encoder = tokenfiles.PieceEncoder(file.read(), remembered)
    plain, seen = encoder.encode, []
    encoder.encode = lambda some: seen.extend(some) or plain(some)
    library = encoder.tokenizer
    for some in (texts[:40], texts[30:], texts[:40], texts):
        seen.clear()
        ids, ends = pieces.encoded_texts(pa.array(some), encoder)
        assert [ids[a:b].tolist() for a, b in zip(ends, ends[1:])] == [library.encode(t or "", add_special_tokens=False).ids for t in some]
        assert sum(part.nbytes for part in encoder.known) <= max(remembered, 8)
    assert (not "".join(seen)) == (remembered == 1 << 20)


def test_portions_keep_whole_texts():
    batch = pa.RecordBatch.from_pydict({"text": ["a" * 10, None, "b" * 95, "c", "", "d" * 300, "e"]})
    parts = list(pieces.portions(iter([batch]), 100))
    assert [p.column("text").to_pylist() for p in parts] == [["a" * 10, None], ["b" * 95, "c", ""], ["d" * 300], ["e"]]
