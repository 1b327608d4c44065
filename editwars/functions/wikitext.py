"""Rules that pull facts out of raw wikitext and edit metadata.

All patterns are Java regular expressions evaluated by Spark's built-in
``regexp_*`` functions, so extraction stays in whole-stage code generation.
"""

from pyspark.sql import Column, functions as F

# Category tags: case-sensitive "[[Category:", a first character that is not a
# line break, then everything up to the next "]". Sort keys ("A|key") stay part
# of the value, and tags inside comments count because the raw text is used.
CATEGORY_PATTERN = r"\[\[Category:([^\r\n][^\]]*)"

# Infobox names: lower-case "{{infobox", exactly one white-space character, then
# the first run of Unicode word characters. "{{Infobox x" does not match.
INFOBOX_PATTERN = r"(?U)\{\{infobox\s(\w+)"

# Single-line HTML comments; comments that span lines are left in place.
COMMENT_PATTERN = r"<!--[^\n]*?-->"

# A template citation: a <ref ...> opening tag that does not end in "/>",
# directly followed by "{{", a body without "<", then "}}</ref".
CITATION_PATTERN = r"<ref[^>]*(?<!/)>\{\{([^<]*)\}\}</ref"

# Surrounding Unicode white space, including line breaks and tabs.
_EDGE_SPACE = r"(?U)^\s+|\s+\z"

REVERT_PATTERN = "(?i)revert"
BOT_PATTERN = "(?i)bot"


def strip_space(c: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def article_length(text: Column) -> Column:
    """Characters (Unicode code points) of the raw wikitext, comments included."""
    return F.length(text).cast("long")


# Comments of any length, including those spanning lines.
MULTILINE_COMMENT_PATTERN = r"(?s)<!--.*?-->"


def extract_categories(text: Column, ignore_case: bool = False, strip_sort_key: bool = False) -> Column:
    """All category tags of the raw text, in order, repeats kept.

    By default the tag name is case-sensitive and a sort key ("A|key") stays
    part of the value. ``ignore_case`` also accepts "[[category:" and
    ``strip_sort_key`` drops everything from the first "|"; both suit real
    dumps better.
    """
    pattern = ("(?i)" if ignore_case else "") + CATEGORY_PATTERN
    tags = F.regexp_extract_all(text, F.lit(pattern), 1)
    return F.transform(tags, lambda t: F.substring_index(t, "|", 1)) if strip_sort_key else tags


def extract_infoboxes(text: Column, ignore_case: bool = False) -> Column:
    """First word of every infobox template of the raw text.

    By default only lower-case "{{infobox" matches; ``ignore_case`` also
    accepts "{{Infobox" (the usual spelling in real dumps).
    """
    pattern = INFOBOX_PATTERN.replace("(?U)", "(?U)(?i)") if ignore_case else INFOBOX_PATTERN
    return F.regexp_extract_all(text, F.lit(pattern), 1)


def strip_comments(text: Column, multiline: bool = False) -> Column:
    """Delete single-line HTML comments (all comments with ``multiline``)."""
    return F.regexp_replace(text, MULTILINE_COMMENT_PATTERN if multiline else COMMENT_PATTERN, "")


def citation_bodies(text: Column, multiline_comments: bool = False) -> Column:
    """Template bodies of the citations in comment-stripped text, in order."""
    return F.regexp_extract_all(strip_comments(text, multiline_comments), F.lit(CITATION_PATTERN), 1)


def _named_params(body: Column) -> Column:
    pieces = F.split(body, r"\|", -1)
    rest = F.slice(pieces, 2, F.size(pieces) - 1)
    return F.filter(rest, lambda p: p.contains("="))


def _param_value(params: Column, key: str) -> Column:
    """Value of the last parameter named ``key`` (case-sensitive), or null."""
    same_key = F.filter(params, lambda p: strip_space(F.substring_index(p, "=", 1)) == F.lit(key))
    last = F.try_element_at(same_key, F.lit(-1))
    return strip_space(F.regexp_replace(last, r"^[^=]*=", ""))


def template_original(body: Column) -> Column:
    """Template name as written, without surrounding white space."""
    return strip_space(F.split(body, r"\|", -1).getItem(0))


def citation_url(body: Column) -> Column:
    """The ``url`` parameter of a citation template, '' when absent."""
    return F.coalesce(_param_value(_named_params(body), "url"), F.lit(""))


def citation_title(body: Column) -> Column:
    """The ``title`` parameter of a citation template, null when absent."""
    return _param_value(_named_params(body), "title")


def url_host(url: Column) -> Column:
    """Text after the last '://' up to the next '/', case and port kept.

    The last '://' is used so that an archive link yields the archived site.
    A url without '://' has no host (null).
    """
    return F.when(url.contains("://"), F.substring_index(F.substring_index(url, "://", -1), "/", 1))


def has_host(host: Column) -> Column:
    """True for a host that is neither null nor empty."""
    return host.isNotNull() & (host != F.lit(""))


def pattern_count(text: Column, pattern: str) -> Column:
    """Non-overlapping matches of ``pattern``; null text counts 0."""
    return F.coalesce(F.regexp_count(text, F.lit(pattern)), F.lit(0)).cast("long")


def revert_count(comment: Column, pattern: str = REVERT_PATTERN) -> Column:
    """Occurrences of 'revert' in an edit summary, ignoring case."""
    return pattern_count(comment, pattern)


def bot_count(username: Column, pattern: str = BOT_PATTERN) -> Column:
    """Occurrences of 'bot' in a user name, ignoring case."""
    return pattern_count(username, pattern)
