"""Revisions of raw XML dump files, read stream by stream.

A dump file is given as rows of its compressed streams. Streams are unpacked in
parallel, a few megabytes at a time, and cut at the end of every ``<revision>``,
so neither a file nor a page with millions of revisions is ever held whole.
Each revision travels with the header of its page (title, namespace, id). What
lies across the border of two streams, a revision or only its page's header, is
put together afterwards: there is at most one such piece for each border.
"""

from __future__ import annotations

import bz2
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from editwars.functions.wikitext import strip_space
from editwars.schemas import PAGE_XML
from editwars.sources.page_xml import XML_OPTIONS

HISTORY, ARTICLES = "history", "articles"
KINDS = {HISTORY: "stub-meta-history", ARTICLES: "pages-articles-multistream"}

PAGE, OPEN, CLOSE = b"<page>", b"<revision>", b"</revision>"
CHUNK = 4 << 20

# A piece is a revision with its page's header, one whose header stands in an earlier stream, or a fragment:
# the end of a stream, or its beginning, which ``closes`` what earlier streams left open.
PIECES = "file_name string, stream_offset long, number long, header string, revision string, fragment binary, closes boolean"
ARROW_PIECES = pa.schema([("file_name", pa.string()), ("stream_offset", pa.int64()), ("number", pa.int64()), ("header", pa.string()),
                          ("revision", pa.string()), ("fragment", pa.binary()), ("closes", pa.bool_())])

COLUMNS = ["kind", "file_name", "entity_id", "entity_title", "ns", "is_redirect", "rev_id", "time_stamp", "username", "comment", "text"]


def unpacked(name: str, content: bytes) -> Iterator[bytes]:
    """Content of a stream in chunks; the file's name tells how it is packed."""
    if not name.endswith((".gz", ".bz2")):
        yield content
        return
    while content:
        if name.endswith(".gz"):
            member = zlib.decompressobj(wbits=31)
            while not member.eof:
                if not (chunk := member.decompress(content, CHUNK)) and not member.eof:
                    raise EOFError(f"a stream of {name} ends too early")
                yield chunk
                content = member.unconsumed_tail
        else:
            member = bz2.BZ2Decompressor()
            while not member.eof:
                if not (chunk := member.decompress(content, CHUNK)) and member.needs_input:
                    raise EOFError(f"a stream of {name} ends too early")
                yield chunk
                content = b""
        content = member.unused_data


def pieces_of(chunks: Iterator[bytes]) -> Iterator[tuple[bytes | None, bytes | None, bytes | None, bool]]:
    """Pieces (header, revision, fragment, closes) of a text that may begin and end anywhere."""
    rest, header, first = b"", None, True
    for chunk in chunks:
        searched = max(0, len(rest) - len(CLOSE))
        rest, start = rest + chunk, 0
        while (end := rest.find(CLOSE, max(start, searched))) >= 0:
            part, start = rest[start:end + len(CLOSE)], end + len(CLOSE)
            page = part.rfind(PAGE)
            opening = part.find(OPEN, max(page, 0))
            if page >= 0 and opening >= 0:
                header = part[page:opening]
            if first:
                first = False
                yield None, None, part[:page] if page >= 0 and opening >= 0 else part, True
                if page < 0 or opening < 0:
                    continue
            yield header, part[opening:], None, False
        rest = rest[start:]
    yield None, None, rest, False


def cut_streams(streams: DataFrame) -> DataFrame:
    """All pieces of the streams (file_name, stream_offset, content), numbered within each stream."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                name, offset, content = (column[i].as_py() for column in batch.columns)
                rows, size = [], 0
                for number, (header, revision, fragment, closes) in enumerate(pieces_of(unpacked(name, content))):
                    rows.append((name, offset, number, header, revision, fragment, closes))
                    size += len(revision or b"")
                    if size > CHUNK:
                        yield batch_of(rows)
                        rows, size = [], 0
                yield batch_of(rows)

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), ARROW_PIECES)] if rows
                                          else [pa.array([], f.type) for f in ARROW_PIECES], schema=ARROW_PIECES)

    return streams.select("file_name", "stream_offset", "content").mapInArrow(cut, PIECES)


def across_borders(pieces: DataFrame) -> DataFrame:
    """Complete revisions from those pieces that do not stand alone (``complete`` is false).

    Fragments up to the next closing one make one text, which is cut again.
    Revisions then take the last header before them in their file.
    """
    in_file = Window.partitionBy("file_name").orderBy("stream_offset", "number")
    fragments = (pieces.where("not complete and fragment is not null")
                 .withColumn("border", F.coalesce(F.sum(F.col("closes").cast("long")).over(in_file.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))))
    parts = F.sort_array(F.collect_list(F.struct("stream_offset", "number", "fragment")))
    joined = fragments.groupBy("file_name", "border").agg(
        F.max("stream_offset").alias("stream_offset"), F.aggregate(parts, F.lit(b""), lambda text, p: F.concat(text, p["fragment"])).alias("content"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, offset, content in zip(*map(pa.Array.to_pylist, batch.columns)):
                # A border lies before all that its last stream holds, so its pieces have negative numbers.
                found = list(pieces_of(iter([content])))
                whole = [(h, r) for h, r, _, _ in found if r is not None]
                start = found[0][2] if found[0][3] else b""
                if start.endswith(CLOSE) and OPEN in start:
                    whole.insert(0, (None, start[start.find(OPEN):]))
                rows = [(name, offset, i - len(whole), h, r, None, False) for i, (h, r) in enumerate(whole)]
                yield pa.RecordBatch.from_arrays([pa.array([row[c] for row in rows], f.type) for c, f in enumerate(ARROW_PIECES)], schema=ARROW_PIECES)

    mended = joined.select("file_name", "stream_offset", "content").mapInArrow(cut, PIECES)
    waiting = pieces.where("not complete and revision is not null").select(*mended.columns)
    # The last header of each stream is all that later streams need to know of it.
    known = (pieces.where("complete").groupBy("file_name", "stream_offset")
             .agg(F.max("number").alias("number"), F.max_by("header", "number").alias("header"))
             .select("file_name", "stream_offset", "number", "header", F.lit(None).cast("string").alias("revision"),
                     F.lit(None).cast("binary").alias("fragment"), F.lit(False).alias("closes")))
    return (mended.union(waiting).union(known).withColumn("header", F.last("header", ignorenulls=True).over(in_file))
            .where("revision is not null and header is not null"))


def parsed(pieces: DataFrame) -> DataFrame:
    """Adds the typed columns of complete revisions to pieces; they are null for others."""
    kind = F.when(F.col("file_name").contains(KINDS[HISTORY]), HISTORY).otherwise(ARTICLES)
    # Under a one-element explode the parse cannot be repeated by filters on its result.
    page = F.explode(F.array(F.from_xml(F.concat("header", "revision", F.lit("</page>")), PAGE_XML, XML_OPTIONS))).alias("page")
    rows = pieces.select("*", page).withColumn("rev", F.try_element_at("page.revision", F.lit(1)))

    def said(text: Column) -> Column:
        return F.when(strip_space(text) != "", text)

    values = {"kind": kind, "entity_id": F.col("page.id").try_cast("bigint"), "entity_title": F.col("page.title"),
              "ns": F.col("page.ns").try_cast("int"), "is_redirect": F.col("header").rlike(r"<redirect[\s/>]"),
              "rev_id": F.col("rev.id").try_cast("bigint"), "time_stamp": F.col("rev.timestamp").try_cast("timestamp"),
              "username": F.col("rev.contributor.username"), "comment": said(F.col("rev.comment._VALUE")),
              "text": F.when(kind == ARTICLES, said(F.col("rev.text._VALUE")))}
    return rows.select(*pieces.columns, *[v.alias(n) for n, v in values.items()])


def store_revisions(streams: DataFrame, path: str) -> DataFrame:
    """Unpack and parse all streams once, keep the result at ``path``, and return every revision with its place."""
    complete = F.col("header").isNotNull() & F.col("revision").isNotNull()
    pieces = parsed(cut_streams(streams)).withColumn("complete", complete)
    # The XML of a complete revision is not needed any more.
    pieces = pieces.withColumn("revision", F.when(~complete, F.col("revision")))
    pieces.write.partitionBy("complete").parquet(path)
    stored = streams.sparkSession.read.schema(pieces.schema).parquet(path)
    columns = [*COLUMNS, "stream_offset", "number"]
    return stored.where("complete").select(*columns).union(parsed(across_borders(stored)).select(*columns))


def without_repeats(rows: DataFrame) -> DataFrame:
    """Revisions that differ in a column other than their place; the first of equal ones stays.

    Only digests are compared, so texts are not shuffled. The list of rows that
    occur more than once is short in a dump, and joined as Spark sees fit.
    """
    marked = (rows.withColumn("digest", F.struct(F.xxhash64(*COLUMNS).alias("a"), F.xxhash64(F.lit(1), *COLUMNS).alias("b")))
              .withColumn("place", F.struct("file_name", "stream_offset", "number")))
    repeated = marked.groupBy("digest").agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("first")).where("n > 1")
    return (marked.join(repeated, "digest", "left").where(F.col("first").isNull() | (F.col("place") == F.col("first")))
            .select(*COLUMNS))


def of_kind(streams: DataFrame, kind: str) -> DataFrame:
    """Streams of all files of one kind, by their names."""
    return streams.where(F.col("file_name").contains(KINDS[kind]))
