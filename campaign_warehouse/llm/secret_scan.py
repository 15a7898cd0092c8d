"""Finds credentials in documents, and links the parts of a credential that stand apart.

Three kinds are reported wherever they stand: assignments to names such as ``password`` or
``api_key`` (``assign``), access key identifiers (``access``) and long hexadecimal strings
(``hex``). Secret keys and service endpoints look like ordinary text, so they are weak
candidates: they count only when they stand in the same block as an access key identifier,
which they complete (``secret``, ``endpoint``), or within ``SCOPE`` characters of one. A block
is a paragraph, or a configuration block with its empty lines. The join of identifiers and
candidates needs no pairs: running maxima in each direction carry the last identifier along.

Everything is built from DataFrame functions and runs row by row without a shuffle, so a
source with a third of all documents costs no more than its rows.

Defined results: a null text is empty and has no spans; repeated rows are scanned one by
one; other columns are passed on unchanged, and the columns added here replace input
columns of the same name. Positions count code points from 0, and ends are exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCOPE = 200

# Kind: pattern, capture group whose length counts, least length of that group.
BASE_KINDS = {
    "assign": (r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
# Weak candidates: a 40-character key with lower case, upper case and digits; a host name.
WEAK_KINDS = {
    "secret": r"(?<![A-Za-z0-9/+=])(?=[a-z0-9/+]*[A-Z])(?=[A-Z0-9/+]*[a-z])(?=[A-Za-z/+]*[0-9])[A-Za-z0-9/+]{40}(?![A-Za-z0-9/+=])",
    "endpoint": r"https?://[A-Za-z0-9.-]+(?::[0-9]+)?|(?<![a-z0-9])(?<![a-z0-9][.-])[a-z0-9][a-z0-9.-]*\.amazonaws\.com",
}
ORDER = [*BASE_KINDS, *WEAK_KINDS]
# An empty line ends a block, unless an assignment follows it, perhaps below some comments. What
# the group holds tells which: an assignment, a newline (the next empty line decides) or nothing.
EMPTY_LINE = r"""(?<=\S)[\x20\t\r]*+\n[\x20\t\r]*+\n\s*+(?=(?:(?:#|;|//)[^\n]*+\n[\x20\t\r]*+)*+((?:export\s)?["']?[\w.-]+["']?\x20*[:=](?!//)|\n)?)"""
SPAN = "array<struct<start:int,kind:int,end:int>>"
# Texts are masked in pieces of this many characters.
PIECE = 1024


def _running(values: Column, combine: Callable[[Column, Column], Column], neutral: Column) -> Column:
    """Each value combined with all before it.

    Every step combines values twice as far apart as the one before, so an array of n values
    takes about n log n operations; appending to an array value by value would take n squared.
    """
    def step(done: Column, distance: Column) -> Column:
        moved = F.slice(F.concat(F.array_repeat(neutral, distance), done), F.lit(1), F.size(done))
        return F.zip_with(done, moved, lambda late, early: combine(early, late))

    # As many distances as the last position has binary digits. Counted outside any lambda, which
    # would work out the values anew for each distance.
    steps = F.length(F.bin(F.greatest(F.size(values), F.lit(1)) - 1))
    return F.aggregate(F.slice(F.array(*[F.lit(1 << i) for i in range(31)]), F.lit(1), steps), values, step)


def _matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Non-overlapping matches as (start, end, value), where value is the length of a group.

    The text between matches gives the positions: each match ends where the lengths of all
    pieces and matches up to it end.
    """
    sizes = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda x: F.length(x))
    gaps = F.slice(F.transform(F.split(text, pattern, -1), lambda x: F.length(x)), F.lit(1), F.size(sizes))
    ends = _running(F.zip_with(gaps, sizes, lambda gap, size: gap + size), lambda a, b: a + b, F.lit(0))
    values = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), lambda x: F.length(x))
    return F.transform(F.arrays_zip(ends.alias("end"), sizes.alias("size"), values.alias("value")),
                       lambda x: F.struct((x["end"] - x["size"]).alias("start"), x["end"].alias("end"), x["value"].alias("value")))


def _spans(text: Column, pattern: str, kind: str, group: int = 0, least: int = 1) -> Column:
    """Non-overlapping matches as (start, kind, end); those with a short group are dropped."""
    long = F.filter(_matches(text, pattern, group), lambda x: x["value"] >= least)
    spans = F.transform(long, lambda x: F.struct(x["start"].alias("start"), F.lit(ORDER.index(kind)).alias("kind"), x["end"].alias("end")))
    return F.when(text.rlike(pattern), spans).otherwise(F.array()).cast(SPAN)


def _hex_spans(text: Column) -> Column:
    """As ``_spans``; short runs of digits and letters are everywhere, so they aren't listed."""
    return _spans(text, r"(?<![0-9a-f])[0-9a-f]{24,}", "hex")


def _breaks(text: Column) -> Column:
    """The empty lines that end a block, as (start, kind, end) with a kind behind all others."""
    lines = _matches(text, EMPTY_LINE, 1)
    # From the last line to the first, so that open ones take over what the next one decides.
    decided = F.reverse(_running(
        F.reverse(F.transform(lines, lambda x: F.when(x["value"] != 1, x["value"] == 0))),
        lambda early, late: F.coalesce(late, early), F.lit(None).cast("boolean")))
    ends = F.filter(F.arrays_zip(lines.alias("line"), decided.alias("ends")), lambda x: F.coalesce(x["ends"], F.lit(True)))
    return F.transform(ends, lambda x: F.struct(
        x["line"]["start"].alias("start"), F.lit(len(ORDER)).alias("kind"), x["line"]["end"].alias("end"))).cast(SPAN)


def _before(places: Column, start: str, end: str, sign: int) -> Column:
    """For each place, whether an identifier before it reaches it; behind it, with sign -1."""
    far = F.lit(-2**40)
    last = _running(
        F.transform(places, lambda x: F.struct(
            F.when(x["kind"] == ORDER.index("access"), sign * x[end]).otherwise(far).alias("access"),
            F.when(x["kind"] == len(ORDER), sign * x[end]).otherwise(far).alias("break"))),
        lambda a, b: F.struct(F.greatest(a["access"], b["access"]).alias("access"), F.greatest(a["break"], b["break"]).alias("break")),
        F.struct(far.alias("access"), far.alias("break")))
    return F.zip_with(places, last, lambda x, seen: (seen["access"] > seen["break"]) | (sign * x[start] - seen["access"] <= SCOPE))


def _linked(places: Column) -> Column:
    """Weak candidates in the block of an access key identifier, or near one."""
    reached = F.zip_with(_before(places, "start", "end", 1), F.reverse(_before(F.reverse(places), "end", "start", -1)), lambda a, b: a | b)
    weak = [ORDER.index(kind) for kind in WEAK_KINDS]
    return F.transform(F.filter(F.arrays_zip(places.alias("place"), reached.alias("reached")),
                                lambda x: x["reached"] & x["place"]["kind"].isin(weak)), lambda x: x["place"]).cast(SPAN)


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``base_spans`` and ``spans``: arrays of (start, kind, end), sorted by start, then
    kind, where kind counts through ``ORDER``. ``spans`` also has the linked weak parts."""
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("base_spans", "spans")]
    body = F.col("_text")
    pattern, group, least = BASE_KINDS["assign"]
    found = docs.select(*kept, F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("_text")).select(
        *kept, "_text", _spans(body, pattern, "assign", group, least).alias("_assign"),
        _spans(body, BASE_KINDS["access"][0], "access", 0, BASE_KINDS["access"][2]).alias("_access"),
        _hex_spans(body).alias("_hex"))
    weak = [_spans(body, pattern, kind) for kind, pattern in WEAK_KINDS.items()]
    placed = found.withColumn("_places", F.when(F.size("_access") > 0, F.sort_array(F.concat("_access", _breaks(body), *weak))))
    linked = F.when(F.size("_access") > 0, _linked(F.col("_places"))).otherwise(F.array().cast(SPAN))
    return placed.select(
        *kept, F.sort_array(F.concat("_assign", "_access", "_hex")).alias("base_spans"),
        F.sort_array(F.concat("_assign", "_access", "_hex", linked)).alias("spans"))


def describe(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, ORDER))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def _stars(spans: Column, size: Column) -> Column:
    """A text of the given length with ``*`` wherever a span lies, and ``-`` elsewhere."""
    ends = _running(F.transform(spans, lambda s: s["end"]), lambda a, b: F.greatest(a, b), F.lit(0))
    parts = F.zip_with(spans, F.concat(F.array(F.lit(0)), ends), lambda s, done: F.concat(
        F.repeat(F.lit("-"), s["start"] - done), F.repeat(F.lit("*"), s["end"] - F.greatest(s["start"], done))))
    return F.rpad(F.array_join(F.slice(parts, F.lit(1), F.size(spans)), ""), size, "-")


def mask(docs: DataFrame, text: str = "text") -> DataFrame:
    """Documents with every character of a secret replaced by ``*``; lengths stay the same.

    Text and stars are laid over each other piece by piece, so the time grows with the text
    and not with the number of its secrets.
    """
    def cut(whole: Column) -> Column:
        return F.regexp_extract_all(whole, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))

    def lay(piece: Column, stars: Column) -> Column:
        hidden = F.zip_with(F.split(piece, ""), F.split(stars, ""), lambda c, s: F.when(s == "*", s).otherwise(c))
        return F.when(stars.contains("*"), F.array_join(hidden, "")).otherwise(piece)

    # Under names of their own, columns can't be replaced by those of the search.
    plain = docs.toDF(*[f"_column_{i}" for i in range(len(docs.columns))])
    column = plain.columns[docs.columns.index(text)]
    body = F.col(column)
    masked = F.array_join(F.zip_with(cut(body), cut(_stars(F.col("spans"), F.length(body))), lay), "")
    return find_secrets(plain, column).withColumn(column, F.when(F.size("spans") > 0, masked).otherwise(body)) \
        .select(*plain.columns).toDF(*docs.columns)
