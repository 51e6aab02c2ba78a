"""Find secrets in texts: by the way they are written, and by how random they look.

Passwords next to their names, access keys and long hexadecimal numbers have
patterns of their own. Other keys are only long strings drawn at random. Each
long string gets the smallest encoding that has all its characters, and tests
of what random characters of that encoding would do:

* chi-squared: every character of the alphabet is equally likely;
* runs: characters of the lower and upper half of the alphabet change places
  as often as chance has it;
* serial correlation: a character says nothing about the next one.

Short strings pass such tests easily, so a string must also be unlikely to be
a written one, such as a name or a path. The chance of that falls with its
length, and the Benjamini-Hochberg procedure keeps the share of false findings
among all findings of a text below ``FALSE_SHARE``.

All of it is one projection of SQL functions: no row leaves its task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wideml.llm.native import let

_NAMES = "[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY]"
_ASSIGNED = rf"""({_NAMES})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Kinds in the order in which findings at the same place are listed.
PATTERNS = {"assign": _ASSIGNED, "access": "AKIA[A-Z0-9]{16,}", "hex": "[0-9a-f]{24,}"}
RANDOM = "random"
MIN_VALUE = 6

_LONG_STRING = "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
# Encodings from the smallest alphabet on, and how likely each character of a written name is to fit one of the first two.
ENCODINGS = {
    "hex": ("^([0-9a-f]+|[0-9A-F]+)$", "0123456789abcdef"),
    "base32": ("^[A-Z2-7]+$", "abcdefghijklmnopqrstuvwxyz234567"),
    "base64": ("", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
}
WRITTEN_IN_HEX = 0.4
# In written names, at most this share of neighbours differ in kind (small letter, capital, digit, sign).
WRITTEN_CHANGES = 0.25
# Standard deviations from which a randomness test rejects (about 1 in 1,000).
REJECT = 3.3
FALSE_SHARE = 0.01

_SPANS = "array<struct<start: int, end: int, text: string>>"


def spans(text: Column, pattern: str) -> Column:
    """Start, end and text of every match, leftmost first, in characters; null without any.

    The gaps between the matches give their places.
    """
    found = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                       lambda gap, match: F.struct(F.length(gap).alias("gap"), match.alias("match")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))

    def add(state: Column, each: Column) -> Column:
        begin = state["at"] + each["gap"]
        end = begin + F.length(each["match"])
        one = F.struct(begin.alias("start"), end.alias("end"), each["match"].alias("text"))
        return F.struct(end.alias("at"), F.array_append(state["spans"], one).alias("spans"))

    matched = F.filter(found, lambda each: each["match"].isNotNull())
    return F.when(text.rlike(pattern), F.aggregate(matched, start, add, lambda state: state["spans"]))


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + x)


def looks_random(string: Column, alphabet: str) -> Column:
    """Whether none of the three tests rejects that ``string`` was drawn from ``alphabet`` at random."""
    k, n = float(len(alphabet)), F.length(string).cast("double")
    squares = _total(F.transform(F.array_distinct(F.split(string, "")), lambda c: F.pow(n - F.length(F.replace(string, c, F.lit(""))), F.lit(2.0))))
    # The cube root of chi-squared over its degrees of freedom is close to normal.
    spread = 2 / (9 * (k - 1))
    uniform = (F.pow((squares * k / n - n) / (k - 1), F.lit(1 / 3)) - (1 - spread)) / spread**0.5

    def order_tests(codes: Column) -> Column:
        follow = F.slice(codes, 2, F.size(codes))
        upper = _total(F.transform(codes, lambda x: (x >= k / 2).cast("double")))
        changes = _total(F.zip_with(codes, follow, lambda a, b: F.coalesce(((a >= k / 2) != (b >= k / 2)).cast("double"), F.lit(0.0))))
        expected = 2 * upper * (n - upper) / n
        runs = (changes - expected) / F.sqrt(F.greatest(expected * (expected - 1) / (n - 1), F.lit(1e-9)))
        mean = (k - 1) / 2
        product = _total(F.zip_with(codes, follow, lambda a, b: F.coalesce((a - mean) * (b - mean), F.lit(0.0))))
        serial = product / ((k * k - 1) / 12) / F.sqrt(n - 1)
        return (F.abs(runs) < REJECT) & (F.abs(serial) < REJECT)

    codes = F.transform(F.split(string, ""), lambda c: (F.instr(F.lit(alphabet), c) - 1).cast("double"))
    return (uniform < REJECT) & let(codes, order_tests)


def chance_written(string: Column) -> Column:
    """An upper bound of the chance that a written name of this length looks like ``string``."""
    n = F.length(string).cast("double")
    kinds = F.translate(string, "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-", "A" * 26 + "a" * 26 + "0" * 10 + "++++")
    same = F.length(F.regexp_replace(kinds, r"(.)(?=\1)", ""))  # one character for each stretch of a kind
    excess = F.greatest((same - 1) / (n - 1) - WRITTEN_CHANGES, F.lit(0.0))
    in_hex = string.rlike(ENCODINGS["hex"][0]) & string.rlike("[A-Fa-f]") & string.rlike("[0-9]")
    return F.when(in_hex, F.pow(F.lit(WRITTEN_IN_HEX), n)).otherwise(F.exp(-2 * (n - 1) * excess * excess))


def _random_strings(strings: Column) -> Column:
    """Those of the long strings of one text that are random and hardly written, under a bounded share of false ones."""
    def random(s: Column) -> Column:
        hexadecimal, base32 = (ENCODINGS[name] for name in ("hex", "base32"))
        standard = F.translate(s, "-_", "+/")
        return F.when(s.rlike(hexadecimal[0]), looks_random(F.lower(s), hexadecimal[1])).when(
            s.rlike(base32[0]), looks_random(F.lower(s), base32[1])).otherwise(looks_random(standard, ENCODINGS["base64"][1]))

    def chosen(judged: Column) -> Column:
        chances = F.array_sort(F.transform(judged, lambda s: s["chance"]))
        passed = F.filter(chances, lambda p, i: p <= FALSE_SHARE * (i + 1) / F.size(judged))
        return let(F.coalesce(F.array_max(passed), F.lit(-1.0)), lambda limit: F.filter(judged, lambda s: s["chance"] <= limit))

    judged = F.transform(strings, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["text"].alias("text"),
                                                     chance_written(s["text"]).alias("chance")))
    return F.filter(let(judged, chosen), lambda s: random(s["text"]))


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Secrets in each row of ``docs``.

    Returns ``doc_id`` and ``secrets``, an array of ``start``, ``kind`` and
    ``end`` (in characters, the end exclusive) in this order of places, then of
    :data:`PATTERNS`. Matches of one kind don't overlap; those of different kinds
    may. Kind ``random`` is left out where another kind has found something. An
    assigned value counts from ``MIN_VALUE`` characters on. A null text is empty
    and has no secrets. Each row is judged on its own, so null and repeated ids
    change nothing. Other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    none = F.array().cast(_SPANS)
    found = docs.select("doc_id", *(F.coalesce(spans(text, p), none).alias(kind) for kind, p in PATTERNS.items()),
                        spans(text, _LONG_STRING).alias("strings"))
    valued = F.filter("assign", lambda s: F.length(F.regexp_extract(s["text"], _ASSIGNED, 2)) >= MIN_VALUE)
    found = found.withColumn("assign", valued)
    known = F.concat(*PATTERNS)
    free = F.filter("strings", lambda s: ~F.exists(known, lambda o: (o["start"] < s["end"]) & (s["start"] < o["end"])))
    found = found.withColumn(RANDOM, F.coalesce(F.when(F.size("strings") > 0, _random_strings(free)).cast(
        "array<struct<start: int, end: int, text: string, chance: double>>"), F.array()))
    kinds = [*PATTERNS, RANDOM]

    def listed(kind: str) -> Column:
        order = F.lit(kinds.index(kind)).alias("order")
        return F.transform(kind, lambda s: F.struct(s["start"].alias("start"), order, s["end"].alias("end")))

    names = F.array(*map(F.lit, kinds))
    ordered = F.transform(F.array_sort(F.concat(*map(listed, kinds))), lambda s: F.struct(s["start"], F.get(names, s["order"]).alias("kind"), s["end"]))
    return found.select("doc_id", ordered.alias("secrets"))
