"""Detection of passwords, access keys and other secrets in texts.

Three patterns find secrets that give themselves away: values assigned to a
telling name, access keys with a known start, and long hexadecimal runs.
Keys without such a mark are found by how random they look.  Each long token
gets the smallest encoding that has all its characters, and a battery of tests
(letter frequencies, runs, serial correlation) tells how well it agrees with
random draws from that encoding.

Random keys spread evenly over the p-values of the battery, and words and
identifiers crowd near 0.  So the corpus itself shows how many tokens above a
limit are no keys.  That share is kept small separately for each encoding and
length, because short tokens say less.

Everything is a native expression over the row's own text.  Only a table of
counts, whose size is fixed by the encodings, lengths and p-value steps,
reaches Spark's driver.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from discreet.session import job_dir
from discreet.sources.tables import write_table

#: Kind, pattern, and the group and least length of the part that is the secret.
MARKED = (
    (
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
#: Whole tokens of 20 characters or more that some encoding could have made.
TOKEN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_-]{20,}"

_DIGITS, _LOWER, _UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Encodings from the smallest alphabet to the largest.
ENCODINGS = {
    "hex": _DIGITS + "abcdef",
    "upper_hex": _DIGITS + "ABCDEF",
    "base32": _UPPER + "234567",
    "base36": _DIGITS + _LOWER,
    "base62": _DIGITS + _UPPER + _LOWER,
    "base64": _UPPER + _LOWER + _DIGITS + "+/",
    "base64_url": _UPPER + _LOWER + _DIGITS + "-_",
}

_SPAN = "array<struct<start:int,end:int,secret:string>>"
_BINS = 100  # steps of the p-value


def running_totals(steps: Column, block: int = 512) -> Column:
    """Sums of an array up to and including each element.

    Works on blocks of the array, because appending to an array copies it.
    """
    after = lambda xs, base: F.aggregate(
        xs, F.array(base), lambda seen, x: F.concat(seen, F.array(F.element_at(seen, -1) + x))
    )
    last = F.floor((F.size(steps) - 1) / block).cast("int")
    blocks = F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(steps, i * block + 1, block))
    sums = F.transform(blocks, lambda b: F.aggregate(b, F.lit(0), lambda x, y: x + y))
    totals = F.zip_with(
        blocks, F.slice(after(sums, F.lit(0)), 1, F.size(sums)), lambda b, base: F.slice(after(b, base), 2, F.size(b))
    )
    return F.when(F.size(steps) > 0, F.flatten(totals)).otherwise(F.array().cast("array<int>"))


def find_all(text: Column, pattern: str, group: int = 0) -> Column:
    """Leftmost matches that don't overlap: start, end (exclusive) and one group of each.

    Spark tells what matched but not where, so places come from the lengths of
    the matches and of the text between them, in code points.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    sizes = F.transform(found, F.length)
    between = F.transform(F.slice(F.split(text, pattern), 1, F.size(found)), F.length)
    ends = running_totals(F.zip_with(between, sizes, lambda a, b: a + b))
    parts = found if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    spans = F.transform(
        F.arrays_zip(ends.alias("end"), sizes.alias("size"), parts.alias("secret")),
        lambda m: F.struct((m["end"] - m["size"]).alias("start"), m["end"].alias("end"), m["secret"].alias("secret")),
    )
    return F.when(text.rlike(pattern), spans).otherwise(F.array()).cast(_SPAN)


def _tail(x: Column) -> Column:
    """Share of a chi-squared variable with three degrees of freedom beyond ``x``."""
    root = F.sqrt(x / 2)
    t = 1 / (1 + 0.3275911 * root)
    # Rational approximation of the complementary error function, within 2e-7.
    weights = (0.254829592, -0.284496736, 1.421413741, -1.453152027, 1.061405429)
    erfc = reduce(lambda done, w: (done + w) * t, reversed(weights), F.lit(0.0)) * F.exp(-x / 2)
    return erfc + F.sqrt(2 * x / math.pi) * F.exp(-x / 2)


def agreement_with_chance(token: Column, alphabet: Column) -> Column:
    """The p-value of a token under "every character is a fair draw from the alphabet".

    Sums the squares of three scores that are standard normal for such tokens:
    evenness of the characters' frequencies (only too uneven counts), number
    of runs in the lower or upper half of the alphabet, and correlation of
    neighbouring characters.
    """
    size, n = F.length(alphabet), F.length(token)
    letters = lambda text: F.filter(F.split(text, ""), lambda c: c != "")
    total = lambda numbers: F.aggregate(numbers, F.lit(0.0), lambda done, x: done + x)
    squares = total(F.transform(letters(alphabet), lambda c: F.pow(n - F.length(F.replace(token, c, F.lit(""))), F.lit(2))))
    uneven = (squares * size / n - n - (size - 1)) / F.sqrt(2 * (size - 1) * (n - 1) / n)

    places = F.transform(letters(token), lambda c: F.instr(alphabet, c) - (size + 1) / 2)
    neighbours = F.zip_with(F.slice(places, 1, n - 1), F.slice(places, 2, n - 1), lambda a, b: a * b)
    changes = total(F.transform(neighbours, lambda x: (x < 0).cast("double")))
    runs = (changes - (n - 1) / 2) / F.sqrt((n - 1) / 4)
    correlation = total(neighbours) / ((size * size - 1) / 12) / F.sqrt(n - 1)
    return _tail(F.pow(F.greatest(uneven, F.lit(0.0)), 2) + F.pow(runs, 2) + F.pow(correlation, 2))


def encoding_of(token: Column) -> Column:
    """Name and alphabet of the smallest encoding with all characters of a token, or NULL.

    A token of letters or digits only is a word or a number in any encoding.
    """
    mixed = token.rlike("[0-9]") & token.rlike("[A-Za-z]")
    strange = lambda letters: F.translate(token, letters, "") != ""
    return F.coalesce(
        *(
            F.when(mixed & ~strange(letters), F.struct(F.lit(name).alias("name"), F.lit(letters).alias("letters")))
            for name, letters in ENCODINGS.items()
        )
    )


def rate_tokens(spans: Column) -> Column:
    """Place, kind (encoding and length class) and p-value step of every token with an encoding."""
    known = F.transform(spans, lambda s: F.struct(s.alias("at"), encoding_of(s["secret"]).alias("encoding")))

    def rated(t: Column) -> Column:
        token = t["at"]["secret"]
        length_class = F.floor(F.log2(F.length(token).cast("double")))
        chance = F.least(agreement_with_chance(token, t["encoding"]["letters"]), F.lit(0.999))
        return F.struct(
            t["at"]["start"].alias("start"),
            t["at"]["end"].alias("end"),
            F.concat_ws(":", t["encoding"]["name"], length_class.cast("string")).alias("kind"),
            F.floor(chance * _BINS).cast("int").alias("bin"),
        )

    return F.transform(F.filter(known, lambda t: t["encoding"].isNotNull()), rated)


def least_bins(counts: list[Row], max_false: float) -> dict[str, int]:
    """For each kind of token the least p-value step from which at most ``max_false`` are no keys.

    Tokens in the upper half of the p-values are taken for random ones, which
    tells how many random ones to expect in every other step.
    """
    by_kind: dict[str, list[int]] = {}
    for row in counts:
        by_kind.setdefault(row["kind"], [0] * _BINS)[row["bin"]] += row["n"]
    limits = {}
    for kind, seen in by_kind.items():
        a_step = (sum(seen[_BINS // 2 :]) + 1) / (_BINS // 2)
        # One step at least: a random key fails the battery that rarely.
        limits[kind] = next(
            (b for b in range(1, _BINS // 2) if sum(seen[b:]) - a_step * (_BINS - b) <= max_false * sum(seen[b:])),
            _BINS // 2,
        )
    return limits


def find_secrets(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_false: float = 0.1
) -> DataFrame:
    """Places of secrets in every text.

    Returns ``id_col`` and an array for each kind, ``assign``, ``access``,
    ``hex`` and ``random``, with the ``start`` and ``end`` (exclusive, in code
    points) of every secret, in order.  ``random`` holds the tokens that only
    the randomness tests give away; at most about ``max_false`` of them are no
    keys.

    A null or empty text has no secrets.  Every row is searched by itself, so
    repeated rows and ids are no special case, but each counts when the limits
    are set.  An empty table gives an empty result.  Other columns of ``docs``
    are not read, so their names cannot clash.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    long_enough = lambda spans, least: F.filter(spans, lambda s: F.length(s["secret"]) >= least)
    marked = rows.select(
        "id",
        *(long_enough(find_all(F.col("text"), pattern, group), least).alias(kind) for kind, pattern, group, least in MARKED),
        find_all(F.col("text"), TOKEN).alias("tokens"),
    )
    kinds = [kind for kind, *_ in MARKED]
    known = F.concat(*kinds)
    free = F.filter("tokens", lambda t: ~F.exists(known, lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])))
    places = lambda spans: F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))
    tested = write_table(
        marked.select("id", *(places(kind).alias(kind) for kind in kinds), rate_tokens(free).alias("tokens")),
        job_dir(spark, "secret-scan"),
    )
    counts = tested.select(F.inline("tokens")).groupBy("kind", "bin").agg(F.count("*").alias("n")).collect()
    limits = least_bins(counts, max_false)
    least = F.create_map(*(F.lit(x) for pair in limits.items() for x in pair)) if limits else None
    keys = F.filter("tokens", lambda t: t["bin"] >= least[t["kind"]]) if limits else F.col("tokens")
    return tested.select(F.col("id").alias(id_col), *kinds, places(keys).alias("random"))
