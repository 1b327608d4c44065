"""Tokenizing rules for citation titles."""

from pyspark.sql import Column, functions as F

# Maximal runs of Unicode letters and decimal digits.
TOKEN_RUN = r"[\p{L}\p{Nd}]+"
# Host words: runs of letters, digits, underscores and apostrophes.
HOST_WORD_RUN = r"[\p{L}\p{Nd}_']+"
# Placeholder words that are always removed.
PLACEHOLDER_WORDS = ("xx", "xxxx")


def title_tokens(title: Column) -> Column:
    """Lower-cased word tokens: letter-led runs of two or more characters."""
    runs = F.regexp_extract_all(F.lower(title), F.lit(TOKEN_RUN), 0)
    return F.filter(runs, lambda t: (F.length(t) >= 2) & t.rlike(r"^\p{L}"))


def host_words(host: Column) -> Column:
    """Lower-cased words of a host name; an empty array for a null host."""
    words = F.regexp_extract_all(F.lower(host), F.lit(HOST_WORD_RUN), 0)
    return F.coalesce(words, F.array().cast("array<string>"))


def adjacent_pairs(tokens: Column) -> Column:
    """Array of (first, second) structs for each pair of adjacent tokens."""
    n = F.size(tokens)
    return F.when(n >= 2, F.arrays_zip(F.slice(tokens, 1, n - 1).alias("first"),
                                       F.slice(tokens, 2, n - 1).alias("second"))) \
        .otherwise(F.array().cast("array<struct<first:string,second:string>>"))
