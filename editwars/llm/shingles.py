"""Groups of near-duplicate documents by the Jaccard similarity of their word shingles.

Two sets as similar as asked must share one of their first few tokens under
any common order of all tokens. Documents are indexed under one order; pairs
that meet there must also share a first token under two further orders, and
counters of their tokens bound how much the sets can differ. Shingles that very many
documents share come last in every order. Pairs that pass all
filters form clusters. Full sketches, whose size follows the text's, split the
clusters further, and within what is left the sets are compared exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from editwars.llm.components import components
from editwars.llm.embeddings import smallest_reachable
from editwars.llm.rows import stored
from editwars.llm.words import contains, frequent_tokens, scramble, word_hashes
from editwars.operators.ordering import sum_before
from editwars.operators.skew import shuffle_partitions

WORDS = 3
PERCENT = 90
ORDERS = tuple(map(np.uint64, (0x2545F4914F6CDD1D, 0xD1342543DE82EF95, 0xAF251AF3B0F025B5)))
SKETCH = 4  # 64-bit numbers, of 16 counters each, in the smallest sketch
LATE = np.uint64(1 << 63)
CROWD = 4096  # documents of one token that are compared with each other while candidates are sought
TILE = 2_000_000  # tokens of the documents that are compared as one tile
SKETCHES_PER_TEXT = 8  # tiles of sketches hold as many times more documents than tiles of texts
OVERLAP = 0.05  # share of a tile that is also compared with the tile before
SENT_ROWS = 200_000  # a list of documents to compare is sent to all tasks up to this length
ROW_COST = 500  # what a document adds to its tile besides its tokens


def shingle_set(text: str | None, words: int = WORDS) -> np.ndarray:
    """Distinct hashed shingles of a text, ascending; a shorter text is one shingle, an empty one has none."""
    w = word_hashes(text or "", lower=True)
    n = max(1, len(w) - words + 1) if len(w) else 0
    shingles = np.full(n, np.uint64(min(len(w), words)))
    for k in range(min(len(w), words)):
        shingles = scramble(shingles * np.uint64(3) + w[k:k + n])
    return np.unique(shingles)


def needed(total: np.ndarray, percent: int) -> np.ndarray:
    """Smallest common count of two sets with ``total`` tokens together that reaches the similarity."""
    return -(-percent * total // (100 + percent))


def most_apart(total: np.ndarray, percent: int) -> np.ndarray:
    """By how many tokens two sets with ``total`` tokens together may differ."""
    return total - 2 * needed(total, percent)


def counters(tokens: np.ndarray, width: int) -> np.ndarray:
    """Tokens per bucket, modulo 16, packed into ``width`` 64-bit numbers. Each token by which two sets differ moves one by 1."""
    counts = np.bincount((tokens % np.uint64(16 * width)).astype(np.int64), minlength=16 * width) & 15
    return (counts[::2] | counts[1::2] << 4).astype(np.uint8).view(np.uint64)


def least_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """By how many tokens two sets differ at least, from their counters."""
    x, y = a.view(np.uint8), b.view(np.uint8)
    low, high = (x - y) & 15, ((x >> 4) - (y >> 4)) & 15
    return (np.minimum(low, 16 - low) + np.minimum(high, 16 - high)).sum(1, dtype=np.int64)


def profiles(docs: DataFrame, words: int, percent: int, frequent: np.ndarray) -> DataFrame:
    """Per document: size and digest of its set, index tokens, sketch with first tokens under the further orders, and full sketch."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("digest", pa.binary()),
                            ("first", pa.list_(pa.int64())), ("sketch", pa.list_(pa.int64())), ("full", pa.binary())])
        for batch in batches:
            out: list[tuple] = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                s = shingle_set(text.as_py(), words)
                n = len(s)
                if not n:
                    out.append((doc_id, 0, None, [], [], None))
                    continue
                late = LATE * contains(frequent, s)
                length = n - -(-percent * n // 100) + 1
                first, *others = (np.partition(scramble(s * order) >> np.uint64(1) | late, length - 1)[:length]
                                  for order in ORDERS)
                masks = [np.bitwise_or.reduce(np.uint64(1) << (o & np.uint64(63))) for o in others]
                out.append((doc_id, n, hashlib.blake2b(s.tobytes(), digest_size=16).digest(), first.view(np.int64),
                            np.r_[counters(s, index_width(percent)), np.array(masks, np.uint64)].view(np.int64),
                            counters(s, sketch_width(n)).tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)] if out
                                             else [pa.array([], f.type) for f in schema], schema=schema)

    return docs.select("doc_id", "text").mapInArrow(
        rows, "doc_id long, n long, digest binary, first array<long>, sketch array<long>, full binary")


def linked(token: np.ndarray, n: np.ndarray, percent: int, near: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """Smallest position every row reaches over links between rows of one token.

    Rows are sorted by token and size. They are compared with the one after
    them, then the second after, and so on; a row drops out once the other is
    of another token or too large. ``near`` says which pairs link, and is only
    asked about rows not connected yet, so a large group of copies costs
    little and no list of pairs is ever held.
    """
    every = root = row = np.arange(len(n))
    lag = 1
    while len(row := row[row + lag < len(n)]):
        row = row[(token[row] == token[row + lag]) & (percent * n[row + lag] <= 100 * n[row])]
        apart = row[root[row] != root[row + lag]]
        if len(apart) and len(apart := apart[near(apart, apart + lag)]):
            root = smallest_reachable(len(n), np.r_[every, apart], np.r_[root, apart + lag])
        lag += 1
    return root


def index_width(percent: int) -> int:
    """Numbers in the sketch that travels with the index.

    The distance of unrelated sets grows with the root of the counters, so
    these grow with the square of the distance that the similarity allows.
    """
    return SKETCH * min(16, max(1, (100 - percent) // 10) ** 2)


def sketch_width(n: int) -> int:
    """Numbers in the full sketch of ``n`` tokens: a power of two, so that sketches can be folded to the same width.

    With a counter for every two to four tokens, unrelated sets differ by more
    than twice what an 80 per cent similarity allows.
    """
    return max(SKETCH, 1 << (max(1, n - 1) // 64).bit_length())


def folded(sketch: np.ndarray, width: int) -> np.ndarray:
    """Counters given as bytes, added up to ``width`` bytes."""
    while len(sketch) > width:
        x, y = np.split(sketch, 2)
        sketch = (x + y & 15) | ((x >> 4) + (y >> 4) & 15) << 4
    return sketch


def distances(sketches: list[np.ndarray]) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """``least_apart`` for positions in a list of sketches of different widths."""
    width = np.array([len(s) for s in sketches])
    tables = {w: (np.cumsum(width >= w) - 1, np.stack([folded(s, w) for s in sketches if len(s) >= w])) for w in set(width.tolist())}

    def apart(i: np.ndarray, j: np.ndarray) -> np.ndarray:
        common, out = np.minimum(width[i], width[j]), np.zeros(len(i), np.int64)
        for w in np.unique(common).tolist():
            at, (place, table) = common == w, tables[w]
            out[at] = least_apart(table[place[i[at]]], table[place[j[at]]])
        return out

    return apart


def shared_tokens(index: DataFrame) -> DataFrame:
    """Rows (token, doc_id) whose token occurs in more than one document. Most do not, and link nothing."""

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A row is kept if the one before or after it has its token; the last one waits for the next batch.
        waiting = np.array([[-1, 0]])
        for batch in batches:
            rows = np.concatenate([waiting, np.stack([c.to_numpy() for c in batch.columns], 1)])
            same = rows[1:, 0] == rows[:-1, 0]
            kept, waiting = rows[1:-1][same[:-1] | same[1:]], rows[-2:]
            yield pa.RecordBatch.from_arrays([pa.array(kept[:, 0]), pa.array(kept[:, 1])], ["token", "doc_id"])
        last = waiting[1:] if waiting[0, 0] == waiting[-1, 0] else waiting[:0]
        yield pa.RecordBatch.from_arrays([pa.array(last[:, 0]), pa.array(last[:, 1])], ["token", "doc_id"])

    return (index.repartition(shuffle_partitions(index), "token").sortWithinPartitions("token")
            .mapInArrow(shared, "token long, doc_id long"))


def candidate_links(firsts: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join all documents whose pairs pass the filters.

    ``firsts`` has one row per document with its index tokens. Documents with a
    frequent token, which only those have that consist of little else, are all
    linked to the first of them. For the others, rows stream through a task by
    token and size; it keeps those that later rows can still match, and gives
    at most one link per row, not every pair. Once more than CROWD documents of
    a token are held, the rest of them are linked without a test. Such clusters
    are compared in tiles later.
    """

    width = index_width(percent)

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, crowded = np.zeros((0, 3 + width + 2), np.int64), -1
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.concatenate([kept, np.stack([c.to_numpy() for c in batch.columns], 1)])
            token, n, ids, marks = rows[:, 0], rows[:, 1], rows[:, 2], rows[:, 3:].view(np.uint64)
            shared = token[1:] == token[:-1]
            multiple = np.flatnonzero(np.r_[False, shared] | np.r_[shared, False])
            size, sketch, masks = n[multiple], marks[multiple, :width], marks[multiple, width:]
            _, group, members = np.unique(token[multiple], return_inverse=True, return_counts=True)
            crowd = (members[group] > CROWD) | (token[multiple] == crowded)

            def near(i: np.ndarray, j: np.ndarray) -> np.ndarray:
                return crowd[i] | ((least_apart(sketch[i], sketch[j]) <= most_apart(size[i] + size[j], percent))
                                   & (masks[i] & masks[j]).all(1))

            root = linked(token[multiple], size, percent, near)
            below = np.flatnonzero(root != np.arange(len(multiple)))
            yield pa.RecordBatch.from_arrays([pa.array(ids[multiple[below]]), pa.array(ids[multiple[root[below]]])], ["a", "b"])
            kept = rows[(token == token[-1]) & (100 * n >= percent * n[-1])]
            crowded = token[-1] if len(multiple) and multiple[-1] == len(rows) - 1 and crowd[-1] else -1
            if crowded >= 0:
                kept = kept[-1:]

    parts = shuffle_partitions(firsts)
    index = firsts.select(F.explode("first").alias("token"), "doc_id")
    frequent = index.where("token < 0")
    hubs = frequent.groupBy("token").agg(F.min("doc_id").alias("b"))
    marks = firsts.select("doc_id", "n", *[F.col("sketch")[k].alias(f"s{k}") for k in range(width + 2)])
    rare = shared_tokens(index.where("token >= 0")).join(marks, "doc_id").select("token", "n", "doc_id", *marks.columns[2:])
    return (rare.repartition(parts, "token").sortWithinPartitions("token", "n", "doc_id").mapInArrow(links, "a long, b long")
            .union(frequent.join(hubs, "token").select(F.col("doc_id").alias("a"), "b")).distinct())


def tile_links(percent: int, words: int | None):
    """Links between the documents of one tile, or of two tiles with each other.

    Compares the texts' sets exactly, or only their full sketches when ``words`` is None.
    """

    def links(rows: pa.Table) -> pa.Table:
        rows = rows.take(pa.array(np.lexsort((rows["doc_id"].to_numpy(), rows["n"].to_numpy()))))
        ids, n, side = (rows[c].to_numpy() for c in ("doc_id", "n", "side"))
        if words is None:
            sketches = [np.frombuffer(s.as_py(), np.uint8) for s in rows["content"]]
        else:
            sets = [shingle_set(t.as_py(), words) for t in rows["content"]]
            sketches = [counters(s, sketch_width(len(s))).view(np.uint8) for s in sets]
        apart, two = distances(sketches), side.min() != side.max()

        def near(i: np.ndarray, j: np.ndarray) -> np.ndarray:
            total = n[i] + n[j]
            close = apart(i, j) <= most_apart(total, percent)
            if two:
                close &= side[i] != side[j]
            if words is not None:
                for k in np.flatnonzero(close):
                    common = len(np.intersect1d(sets[i[k]], sets[j[k]], assume_unique=True))
                    close[k] = 100 * common >= percent * (total[k] - common)
            return close

        root = linked(np.zeros(len(n)), n, percent, near)
        below = np.flatnonzero(root != np.arange(len(n)))
        return pa.table({"a": ids[below], "b": ids[root[below]]})

    return links


def split_clusters(clusters: DataFrame, contents: DataFrame, percent: int, words: int | None = None) -> DataFrame:
    """Components (node, component) inside clusters, compared tile by tile.

    ``clusters`` has cluster, doc_id and n, ``contents`` doc_id and content: a
    sketch, or with ``words`` a text. All clusters in a row are cut into tiles of
    equal size, a cluster's documents along n, so the number of tiles follows
    the amount of data and not the number of tasks. First each tile is compared with itself and the beginning of
    the next one. That joins a large group of copies, so later only tiles that
    still hold different components meet, two to a task.
    """
    order = ["cluster", "n", "doc_id"]
    size = TILE if words else TILE * SKETCHES_PER_TEXT
    placed = sum_before(clusters.withColumn("weight", F.col("n") + ROW_COST), order, "weight", "before")
    filled = F.col("before") / size
    tiled = placed.select(*order, F.floor(filled).alias("tile"), (filled - F.floor(filled) < OVERLAP).alias("head")).checkpoint()

    def compare(sides: DataFrame) -> DataFrame:
        # A short list goes to the texts, so that no other texts move; a long one would fill the driver.
        met = stored(tiled.join(sides, ["cluster", "tile"]).where("head or not only_head").select("cluster", "one", "two", "side", "n", "doc_id"))
        sent = met.hint("broadcast" if met.count() <= SENT_ROWS else "merge")
        return (sent.join(contents, "doc_id").select(*met.columns, "content").groupBy("cluster", "one", "two")
                .applyInArrow(tile_links(percent, words), "a long, b long").checkpoint())

    ranges = (tiled.groupBy("cluster", "tile").agg(F.min("n").alias("low"), F.max("n").alias("high"))
              .withColumn("next", F.lead("tile").over(Window.partitionBy("cluster").orderBy("tile"))))
    alone = ranges.select("cluster", F.col("tile").alias("one"), F.col("tile").alias("two"), F.lit(0).alias("side"),
                          F.posexplode(F.array_compact(F.array("tile", "next"))).alias("only_head", "tile"))
    links = compare(alone.withColumn("only_head", F.col("only_head") == 1))
    found = components(links)
    a = ranges.select("cluster", F.col("tile").alias("one"), "high")
    b = ranges.select("cluster", F.col("tile").alias("two"), "low")
    later = (a.join(b, "cluster").where((F.col("one") < F.col("two")) & (percent * F.col("low") <= 100 * F.col("high")))
             .select("cluster", "one", "two").checkpoint())
    if later.isEmpty():
        return found
    held = (tiled.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .withColumn("component", F.coalesce("component", "doc_id")).groupBy("cluster", "tile")
            .agg(F.min("component").alias("least"), F.max("component").alias("most")))
    one = held.select("cluster", F.col("tile").alias("one"), F.col("least").alias("l1"), F.col("most").alias("m1"))
    two = held.select("cluster", F.col("tile").alias("two"), F.col("least").alias("l2"), F.col("most").alias("m2"))
    still_apart = (later.join(one, ["cluster", "one"]).join(two, ["cluster", "two"])
                   .where(F.least("l1", "l2") != F.greatest("m1", "m2")).select("cluster", "one", "two").checkpoint())
    if still_apart.isEmpty():
        return found
    pairs = still_apart.select("cluster", "one", "two", F.posexplode(F.array("one", "two")).alias("side", "tile"), F.lit(False).alias("only_head"))
    return components(links.union(compare(pairs)))


def near_duplicate_groups(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Size of every document's shingle set and the group it belongs to (doc_id, text).

    Documents link when their sets' intersection is at least ``percent`` per
    cent of the union. Returns doc_id, ``n_shingles`` and ``component_id``, the
    smallest doc_id reachable by links. Null and empty texts have no shingles
    and link with nothing. Equal sets are compared once. Texts are shuffled
    only to compare the documents of a cluster, in tiles of bounded size.
    """
    found = profiles(docs, words, percent, frequent_tokens(docs, lambda text: shingle_set(text, words))).checkpoint()
    classes = found.where("n > 0").groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    firsts = found.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    sizes = firsts.select(F.col("doc_id").alias("node"), "n")

    def clustered(groups: DataFrame) -> DataFrame:
        return groups.join(sizes, "node").select(F.col("component").alias("cluster"), F.col("node").alias("doc_id"), "n")

    likely = split_clusters(clustered(components(candidate_links(firsts, percent))),
                            found.select("doc_id", F.col("full").alias("content")), percent)
    split = (split_clusters(clustered(likely), docs.select("doc_id", F.col("text").alias("content")), percent, words)
             .withColumnRenamed("node", "first_id"))
    named = classes.join(split, "first_id", "left").select("digest", F.coalesce("component", "first_id").alias("component_id"))
    return (found.select("doc_id", F.col("n").alias("n_shingles"), "digest").join(named, "digest", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
