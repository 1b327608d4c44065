"""Finding credentials in text with built-in expressions only.

Three patterns find named assignments, cloud access keys and long hexadecimal
strings. Strings that no pattern knows are judged by their randomness: a
window slides over each candidate, the counts of its characters are updated
by the one that enters and the one that leaves, and a window whose Shannon
entropy passes the limit of its character class marks the string.
"""

from __future__ import annotations

from math import log2

from pyspark.sql import Column, DataFrame, functions as F

ASSIGN = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
KINDS = ("assign", "access", "hex", "entropy")

CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"
WINDOW = 20
# Character class of a candidate, and the entropy in bits from which a window looks random.
CLASS_LIMITS = ((r"^[0-9a-f]+$|^[0-9A-F]+$", 3.0), (r"^[0-9a-z]+$|^[0-9A-Z]+$", 3.6), (r"", 3.8))
# Strings that look random but are no secrets: ids, dates and numbers, placeholders, alphabets.
# Patterns that begin with ^ are about a whole candidate, the others about its random part.
ALLOWED = (r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$", r"^[0-9_/+-]+$",
           r"(?i)example|sample|dummy|placeholder|changeme|xxxx", r"(?i)abcdefgh|12345678")


def spans_of(text: Column, pattern: str, kind: int, keep=None) -> Column:
    """Code-point spans of all matches, as an array of (start, kind, end).

    The text between the matches and the matches themselves alternate, so the
    running sum of their lengths gives every position. ``keep`` filters the
    matches afterwards.
    """
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), 0).alias("hit"))
    span = "struct<start:int,kind:int,end:int>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{span}>").alias("found"))

    def step(state: Column, piece: Column) -> Column:
        begin = state["at"] + F.length(piece["gap"])
        end = begin + F.coalesce(F.length(piece["hit"]), F.lit(0))
        kept = piece["hit"].isNotNull() & (keep(piece["hit"]) if keep else F.lit(True))
        found = F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"),
                        F.when(kept, F.concat(state["found"], F.array(found))).otherwise(state["found"]).alias("found"))

    none = F.array().cast(f"array<{span}>")
    return F.when(text.rlike(pattern), F.aggregate(pieces, start, step, lambda s: s["found"])).otherwise(none)


def random_part(string: Column, limit: Column, window: int = WINDOW) -> Column:
    """From the first to the last ``window`` characters in a row with a Shannon entropy of ``limit`` bits; null if none has."""
    weigh = F.array(*[F.lit(c * log2(c) if c else 0.0) for c in range(window + 1)])
    state = F.struct(F.array_repeat(F.lit(0), len(ALPHABET) + 1).alias("counts"), F.lit(0.0).alias("sum"), limit.alias("limit"),
                     F.lit(0).alias("at"), F.lit(0).alias("first"), F.lit(0).alias("last"))
    # Each step gets the letter that enters the window and the one that leaves it, so none searches the string.
    letters = F.transform(F.split(string, ""), lambda c: F.instr(F.lit(ALPHABET), c))
    moves = F.zip_with(letters, F.slice(F.concat(F.array_repeat(F.lit(-1), window), letters), F.lit(1), F.length(string)),
                       lambda enters, leaves: F.struct(enters.alias("enters"), leaves.alias("leaves")))

    def count(counts: Column, letter: Column) -> Column:
        return F.element_at(counts, letter + 1)

    def step(s: Column, move: Column) -> Column:
        enters, leaves, i = move["enters"], move["leaves"], s["at"] + 1
        before = F.when(leaves >= 0, count(s["counts"], F.greatest(leaves, F.lit(0)))).otherwise(F.lit(0))
        without = s["sum"] - F.when(leaves >= 0, F.get(weigh, before) - F.get(weigh, before - 1)).otherwise(F.lit(0.0))
        held = count(s["counts"], enters) - F.when(leaves == enters, 1).otherwise(0)
        total = without + F.get(weigh, held + 1) - F.get(weigh, held)
        counts = F.transform(s["counts"], lambda c, at: c + F.when(at == enters, 1).otherwise(0)
                             - F.when(at == leaves, 1).otherwise(0))
        high = (i >= window) & (F.lit(log2(window)) - total / window >= s["limit"])
        return F.struct(counts.alias("counts"), total.alias("sum"), s["limit"].alias("limit"), i.alias("at"),
                        F.when(high & (s["first"] == 0), i - window + 1).otherwise(s["first"]).alias("first"),
                        F.when(high, i).otherwise(s["last"]).alias("last"))

    return F.aggregate(moves, state, step, lambda s: F.when(
        s["last"] > 0, F.substring(string, s["first"], s["last"] - s["first"] + 1)))


def looks_random(string: Column, allowed: tuple[str, ...] = ALLOWED) -> Column:
    """Whether a candidate is random enough for its character class and not allow-listed.

    A candidate can be a path with a key in it. So an allow-listed word counts
    only within the random part, and not for a piece between separators that
    is random by itself.
    """
    whole = [p for p in allowed if p.startswith("^")]
    word = "|".join(f"(?:{p})" for p in allowed if not p.startswith("^")) or "(?!)"

    def mixed(string: Column) -> Column:
        return string.rlike("[0-9]") & string.rlike("[A-Za-z]")

    def unlisted(string: Column) -> Column:
        limit = F.lit(CLASS_LIMITS[-1][1])
        for pattern, bits in reversed(CLASS_LIMITS[:-1]):
            limit = F.when(string.rlike(pattern), F.lit(bits)).otherwise(limit)
        return F.coalesce(~random_part(string, limit).rlike(word), F.lit(False))

    plain = mixed(string)
    for pattern in whole:
        plain = plain & ~string.rlike(pattern)
    piece = F.exists(F.split(string, "[/_+-]"), lambda p: (F.length(p) >= WINDOW) & mixed(p) & ~p.rlike(word) & unlisted(p))
    return F.when(plain, unlisted(string) | string.rlike(word) & piece).otherwise(F.lit(False))


def scan(docs: DataFrame, allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """Add ``secrets`` to ``docs``: sorted spans (start, kind, end) in code points.

    ``kind`` indexes KINDS. Pattern spans are never suppressed; a random
    string is added only where no pattern span overlaps it. A null text is
    taken as empty and has no spans. One pass over the rows, no shuffle.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    value_long = lambda hit: F.length(F.regexp_extract(hit, ASSIGN, 2)) >= 8
    base = F.concat(spans_of(text, ASSIGN, 0, value_long), spans_of(text, ACCESS, 1), spans_of(text, HEX, 2))
    random = spans_of(text, CANDIDATE, 3, lambda hit: looks_random(hit, allowed))
    with_base = docs.withColumn("_base", base).withColumn("_random", random)
    alone = F.filter("_random", lambda r: ~F.exists("_base", lambda b: (b["start"] < r["end"]) & (r["start"] < b["end"])))
    return with_base.withColumn("secrets", F.array_sort(F.concat("_base", alone))).drop("_base", "_random")


def spelled(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """The text with every span replaced by ``mark``; overlapping spans become one."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, span: Column) -> Column:
        fresh = span["start"] >= state["at"]
        before = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(fresh, F.concat(state["out"], before, F.lit(mark))).otherwise(state["out"]).alias("out"))

    rest = lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, rest)).otherwise(text)


def secret_report(docs: DataFrame) -> DataFrame:
    """Counts per pattern and all spans of every document."""
    found = scan(docs.select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("secrets", lambda s: s["kind"] < 3)
    return found.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                        F.sha2(spelled(base), 256).alias("base_sha256"), spelled(F.col("secrets")).alias("spans"))
