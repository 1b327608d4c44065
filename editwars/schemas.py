"""Fixed schemas of the raw inputs and of parsed dump pages.

Reading with one declared schema (instead of inferring one per file) keeps
every shard's columns identical and lets Parquet prune and push filters.
"""

from pyspark.sql import types as T

CONTRIBUTOR = T.StructType([
    T.StructField("username", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("ip", T.StringType()),
    T.StructField("_deleted", T.StringType()),
])

COMMENT = T.StructType([
    T.StructField("_VALUE", T.StringType()),
    T.StructField("_deleted", T.StringType()),
])

# One row per exported revision of the history stubs.
HISTORY_STUBS = T.StructType([
    T.StructField("rev_id", T.LongType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("page_title", T.StringType()),
    T.StructField("page_ns", T.IntegerType()),
    T.StructField("redirect_title", T.StringType()),
    T.StructField("parent_id", T.LongType()),
    T.StructField("rev_timestamp", T.TimestampType()),
    T.StructField("contributor", CONTRIBUTOR),
    T.StructField("minor", T.BooleanType()),
    T.StructField("comment", COMMENT),
    T.StructField("text_bytes", T.LongType()),
    T.StructField("file_name", T.StringType()),
])

# One row per <page> element of an article dump file.
ARTICLE_XML = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("stream_offset", T.LongType()),
    T.StructField("page_xml", T.StringType()),
])

DUMP_FILES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("dump_date", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("modified_at", T.TimestampType()),
])

HOST_GROUPS = T.StructType([
    T.StructField("group_name", T.StringType()),
    T.StructField("host", T.StringType()),
])

STOPWORD_LIST = T.StructType([T.StructField("word", T.StringType())])

# One row per compressed stream of a raw dump file.
DUMP_STREAMS = T.StructType([
    T.StructField("stream_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("stream_offset", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

RAW_TABLES = {
    "history_stubs": HISTORY_STUBS,
    "article_xml": ARTICLE_XML,
    "dump_files": DUMP_FILES,
    "host_groups": HOST_GROUPS,
    "stopword_list": STOPWORD_LIST,
    "dump_streams": DUMP_STREAMS,
}

# The <page> element of both dumps. Every leaf is read as a string and cast
# afterwards, so that a badly typed value (an id that is not a number) does
# not make the parser reject an otherwise well-formed page. A leading "_"
# marks an XML attribute and "_VALUE" is an element's own text.
PAGE_XML = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("ns", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("redirect", T.StructType([T.StructField("_title", T.StringType())])),
    T.StructField("revision", T.ArrayType(T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("parentid", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("contributor", T.StructType([
            T.StructField("username", T.StringType()),
            T.StructField("id", T.StringType()),
            T.StructField("ip", T.StringType()),
            T.StructField("_deleted", T.StringType()),
        ])),
        T.StructField("minor", T.StringType()),
        T.StructField("comment", COMMENT),
        T.StructField("text", T.StructType([
            T.StructField("_VALUE", T.StringType()),
            T.StructField("_bytes", T.StringType()),
            T.StructField("_deleted", T.StringType()),
        ])),
    ]))),
    T.StructField("_corrupt_record", T.StringType()),
])
