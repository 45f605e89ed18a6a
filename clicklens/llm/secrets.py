"""Secrets in text: known forms, and strings too random to be text.

Known forms are assignments to names such as ``token``, access keys and long
hexadecimal strings. Every other long run of encoding characters goes through
a battery of randomness tests: chi-squared uniformity over the alphabet of its
inferred encoding, runs of one character class, and serial correlation. How
random a string must look depends on its length class: the false-discovery
rate is controlled within each, over the candidates of all documents.

All of it is built from Spark's own functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.session import stored


#: Kind, pattern, group to measure and its least length.
FORMS = [
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
]
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
#: Pattern of each encoding's strings, size of its alphabet, and how likely two characters of a plain string in it are equal.
ENCODINGS = [("hex", "^([0-9a-f]+|[0-9A-F]+)$", 16, 0.10), ("base32", "^[A-Z2-7]+=*$", 32, 0.07), ("base64", ".", 64, 0.055)]
#: How often the character class changes from one character to the next in plain names and paths.
CLASS_CHANGES = 0.3
SERIAL_LIMIT = 4.0
FALSE_DISCOVERIES = 0.001
_SPANS = "array<struct<start:bigint,stop:bigint,token:string>>"


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def located(text: Column, pattern: str, group: int = 0) -> Column:
    """Start, end and ``group`` of every match, in code points.

    The matches and the pieces of text between them alternate, so their
    lengths add up to the positions.
    """
    def add(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["gap"])
        stop = start + F.length(x["found"])
        span = F.struct(start.alias("start"), stop.alias("stop"), x["token"].alias("token"))
        return F.when(x["found"].isNull(), state).otherwise(
            F.struct(stop.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans")))

    everything = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.arrays_zip(everything.alias("found"), F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("token"))
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(_SPANS).alias("spans"))
    return F.when(text.rlike(pattern), F.aggregate(parts, start, add, lambda s: s["spans"])).otherwise(F.array().cast(_SPANS))


def randomness(token: Column) -> Column:
    """How many standard deviations the string is more random than plain text; null if neighbours correlate."""
    n = F.length(token).cast("double")
    squares = F.aggregate(F.array_distinct(F.split(token, "")), F.lit(0.0),
                          lambda total, c: total + F.pow(n - F.length(F.replace(token, c, F.lit(""))), F.lit(2.0)))
    size = plain = None
    for _, pattern, alphabet, equal in reversed(ENCODINGS):
        size = F.lit(float(alphabet)) if size is None else F.when(token.rlike(pattern), float(alphabet)).otherwise(size)
        plain = F.lit(equal) if plain is None else F.when(token.rlike(pattern), equal).otherwise(plain)
    chi_squared = squares * size / n - n
    expected = (n - 1) * (plain * size - 1) + size - 1  # of a plain string; each equal pair adds 2 * size / n
    uniformity = (expected - chi_squared) / (2 * size / n * F.sqrt(plain * n * (n - 1) / 2))
    classes = token
    for pattern, mark in (("[a-z]+", "a"), ("[A-Z]+", "A"), ("[0-9]+", "0"), ("[+/_=-]+", "-")):
        classes = F.regexp_replace(classes, pattern, mark)
    runs = (F.length(classes) - 1 - CLASS_CHANGES * (n - 1)) / F.sqrt((n - 1) * CLASS_CHANGES * (1 - CLASS_CHANGES))
    codes = F.transform(F.split(token, ""), lambda c: F.ascii(c).cast("double"))

    def correlation(v: Column) -> Column:
        mean = F.aggregate(v, F.lit(0.0), lambda a, x: a + x) / n
        centred = F.transform(v, lambda x: x - mean)
        return bound(centred, lambda c: F.aggregate(F.zip_with(c, F.slice(c, F.lit(2), F.size(c)), lambda x, y: x * F.coalesce(y, F.lit(0.0))),
                                                    F.lit(0.0), lambda a, x: a + x)
                     / F.greatest(F.aggregate(c, F.lit(0.0), lambda a, x: a + x * x), F.lit(1e-9)))

    serial = F.abs(bound(codes, correlation)) * F.sqrt(n)
    return F.when(serial <= SERIAL_LIMIT, (uniformity + runs) / math.sqrt(2))


def length_class(n: Column) -> Column:
    """0 for 20 to 31 characters, then one class for every doubling."""
    return F.greatest(F.floor(F.log2(n.cast("double"))) - 4, F.lit(0)).cast("int")


def thresholds(candidates: DataFrame) -> dict[int, float]:
    """Least randomness that counts as a secret, by length class (Benjamini-Hochberg over tenths of a deviation).

    ``candidates`` has (size_class, deviation); what is collected is one row
    per class and tenth.
    """
    tenths = F.floor(F.least(F.greatest(F.coalesce("deviation", F.lit(0.0)), F.lit(0.0)), F.lit(40.0)) * 10).alias("tenths")
    counts: dict[int, dict[int, int]] = {}
    for r in candidates.groupBy("size_class", tenths).count().collect():
        counts.setdefault(r[0], {})[r[1]] = r[2]
    out = {}
    for size_class, table in counts.items():
        total, above, out[size_class] = sum(table.values()), 0, math.inf
        for t in sorted(table, reverse=True):
            above += table[t]
            if math.erfc(t / 10 / math.sqrt(2)) / 2 <= FALSE_DISCOVERIES * above / total:
                out[size_class] = t / 10
    return out


def long_enough(least: int) -> Callable[[Column], Column]:
    return lambda span: F.length(span["token"]) >= least


def numbered(order: int, kind: str) -> Callable[[Column], Column]:
    """Span as (start, order, ``kind:start:end``), which sorts by start and kind."""
    return lambda span: F.struct(span["start"].alias("start"), F.lit(order).alias("kind"),
                                 F.concat_ws(":", F.lit(kind), span["start"], span["stop"]).alias("text"))


def find_secrets(docs: DataFrame) -> DataFrame:
    """Find secrets in every whole text.

    Returns doc_id; n_assign, n_access, n_hex (spans of each known form);
    base_sha256 (digest of these spans, written ``kind:start:end``, by start
    and kind, joined by commas); spans (written likewise, with those that the
    tests add as kind ``random``). Offsets count code points. A null or empty
    text has no spans. Repeated rows are treated alike; an empty table gives
    no rows.
    """
    text = F.coalesce("text", F.lit(""))
    found = docs.select(F.col("doc_id").cast("long"), text.alias("text")).select("doc_id", *[
        F.filter(located(F.col("text"), pattern, group), long_enough(least)).alias(kind)
        for kind, pattern, group, least in FORMS], located(F.col("text"), CANDIDATE).alias("others"))

    def apart(x: Column) -> Column:
        touching = [F.exists(kind, lambda s: (s["start"] < x["stop"]) & (x["start"] < s["stop"])) for kind, *_ in FORMS]
        return ~(touching[0] | touching[1] | touching[2])

    tested = F.transform(F.filter("others", apart), lambda s: F.struct(
        s["start"].alias("start"), s["stop"].alias("stop"), length_class(s["stop"] - s["start"]).alias("size_class"),
        bound(s["token"], randomness).alias("deviation")))
    plain = [F.transform(kind, lambda s: F.struct(s["start"].alias("start"), s["stop"].alias("stop"))).alias(kind) for kind, *_ in FORMS]
    table = stored(found.select("doc_id", *plain, tested.alias("others")), "secrets")

    limits = thresholds(table.select(F.explode("others").alias("o")).select("o.size_class", "o.deviation"))
    random = F.filter("others", lambda s: F.coalesce(
        s["deviation"] >= F.coalesce(*[F.when(s["size_class"] == c, v) for c, v in limits.items()], F.lit(math.inf)), F.lit(False)))

    def written(kinds: list[tuple[str, Column]]) -> Column:
        spans = F.concat(*[F.transform(column, numbered(i, kind)) for i, (kind, column) in enumerate(kinds)])
        return F.array_join(F.transform(F.array_sort(spans), lambda s: s["text"]), ",")

    base = [(kind, F.col(kind)) for kind, *_ in FORMS]
    return table.select("doc_id", *[F.size(kind).cast("long").alias(f"n_{kind}") for kind, *_ in FORMS],
                        F.sha2(written(base), 256).alias("base_sha256"), written([*base, ("random", random)]).alias("spans"))
