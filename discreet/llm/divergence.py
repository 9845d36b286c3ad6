"""How the sources of each language differ in the words they use.

Only terms that stand in enough documents of a language are compared.  They
are found by refining byte prefixes: each level counts the documents behind
longer prefixes, and words below a prefix that too few documents have are not
looked at again.  The first prefixes hold most words whole; rare long words and
runs of text without spaces are never gathered.

Each source then gets a smoothed share for every kept term, and two sources
differ by the sum over terms of ``(p - q) ** 2 / (p + q)``.  All arithmetic is
on whole numbers, so results don't depend on how the data is dealt out.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from discreet.llm import kernels as k
from discreet.session import job_dir
from discreet.sources.tables import write_table

#: Bytes of terms: letters and everything beyond ASCII.
_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True
#: Masks that keep the first 0 .. 8 bytes of eight.
_FIRST = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)

#: Bits of the filter that tells tasks which prefixes go on; 2 MB, whatever the corpus.
_BITS = 1 << 24
_PAGE = 4096  # bytes of each bitmap that Spark builds


def _numbers(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each range of bytes, taken eight bytes at a time."""
    eights = np.ndarray(len(data), "<u8", np.r_[data, np.zeros(8, np.uint8)], strides=(1,))
    out, rest = k.mix(size.astype(np.uint64) + np.uint64(1)), np.flatnonzero(size)
    for done in range(0, int(size.max(initial=0)), 8):
        rest = rest[size[rest] > done]
        out[rest] = k.mix(out[rest] ^ (eights[start[rest] + done] & _FIRST[np.minimum(size[rest] - done, 8)]))
    return out


def _column_numbers(column: pa.Array) -> np.ndarray:
    """A hash of each text of a column."""
    data, at = k.text_bytes(column)
    return _numbers(data, at[:-1], np.diff(at))


def count_prefixes(
    batches: Iterable[pa.RecordBatch], low: int, high: int, alive: np.ndarray | None
) -> Iterator[pa.RecordBatch]:
    """Documents and occurrences of each prefix of ``high`` bytes, or of the whole term if it is shorter.

    Looks only at terms of over ``low`` bytes whose first ``low`` bytes are
    ``alive``.  Counts are within a block of texts, per language for prefixes,
    and per language and source for whole terms.
    """
    for rows, data, at in k.blocks(batches, "text", 1 << 23, 1 << 14):
        start, end, doc = k.runs(_LETTER[data], at)
        data, size, langs = k.FOLD[data], end - start, _column_numbers(rows.column("lang"))
        if low:
            longer = size > low
            start, size, doc = start[longer], size[longer], doc[longer]
        if alive is not None:
            at_bit = (_numbers(data, start, np.full(len(start), low)) ^ langs[doc]) % np.uint64(_BITS)
            goes_on = (alive[at_bit >> np.uint64(3)] >> (at_bit & np.uint64(7)).astype(np.uint8)) & 1 == 1
            start, size, doc = start[goes_on], size[goes_on], doc[goes_on]
        whole = size <= high
        size = np.minimum(size, high)
        sites = k.mix(_column_numbers(rows.column("source")) ^ langs)
        keys = _numbers(data, start, size) ^ whole.astype(np.uint64) ^ np.where(whole, sites[doc], langs[doc])
        coded = pa.array(keys).dictionary_encode()
        term, kinds = coded.indices.to_numpy().astype(np.int64), len(coded.dictionary)
        n = np.bincount(term, minlength=kinds)
        one = np.zeros(kinds, np.int64)  # a place where each term stands
        one[term] = np.arange(len(term))
        in_doc = np.sort(term << 32 | doc)
        docs = np.bincount(in_doc[np.r_[True, in_doc[1:] != in_doc[:-1]][: len(in_doc)]] >> 32, minlength=kinds)
        start, size, doc, whole = start[one], size[one], doc[one], whole[one]
        ends = np.r_[0, np.cumsum(size)]
        places = np.arange(ends[-1]) + np.repeat(start - ends[:-1], size)
        terms = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), kinds, [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data[places])]
        )
        of = pa.array(doc)
        sources = pc.if_else(pa.array(whole), rows.column("source").take(of), pa.scalar(None, pa.string()))
        yield pa.RecordBatch.from_arrays(
            [
                rows.column("lang").take(of), sources, terms.cast(pa.binary()),
                pa.array(whole), pa.array(docs.astype(np.int64)), pa.array(n.astype(np.int64)),
            ],
            ["lang", "source", "term", "whole", "docs", "n"],
        )


def _bits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The filter's bit of each prefix."""
    for rows in batches:
        bits = (_column_numbers(rows.column("term")) ^ _column_numbers(rows.column("lang"))) % np.uint64(_BITS)
        yield pa.RecordBatch.from_arrays([pa.array(bits.astype(np.int64))], ["bit"])


def prefix_filter(prefixes: DataFrame) -> np.ndarray | None:
    """A bitmap of the prefixes that go on, or None if there are none.

    Two prefixes may share a bit, so a few others pass; the next count tells
    them apart.
    """
    bits = prefixes.select("lang", "term").mapInArrow(_bits, "bit long")
    page, place = F.floor(F.col("bit") / (8 * _PAGE)), F.col("bit") % (8 * _PAGE)
    pages = bits.groupBy(page.alias("page")).agg(F.bitmap_construct_agg(place).alias("bits")).collect()
    if not pages:
        return None
    alive = np.zeros(_BITS // 8, np.uint8)
    for row in pages:
        alive[row["page"] * _PAGE : (row["page"] + 1) * _PAGE] = np.frombuffer(row["bits"], np.uint8)
    return alive


def frequent_terms(docs: DataFrame, min_docs: int, first: int = 12) -> DataFrame:
    """Terms that stand in at least ``min_docs`` documents of a language.

    ``docs`` has ``lang``, ``source`` and ``text``.  Returns ``lang``, ``term``
    and ``counts``, the occurrences in each source that has any.  Prefixes
    have ``first`` bytes at first and grow fourfold with every level, so the number
    of levels grows with the logarithm of the longest frequent term.

    Most words are counted at the first level.  Texts of one source share many
    of them, so there they are brought together and their counts added up
    before terms are shuffled.  Their places in the table spread the texts of
    a large source over many tasks.
    """
    together = docs.withColumn("place", F.monotonically_increasing_id()).repartitionByRange("lang", "source", "place")
    schema = "lang string, source string, term binary, whole boolean, docs long, n long"
    levels, low, high, alive = [], 0, first, None
    while True:
        found = (
            (docs if low else together).mapInArrow(partial(count_prefixes, low=low, high=high, alive=alive), schema)
            .repartition("lang", "term", "whole")  # serves both aggregations; blocks are added up already
            .groupBy("lang", "term", "whole", "source")
            .agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"))
            .groupBy("lang", "term", "whole")
            .agg(F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("counts"))
            .where(F.col("docs") >= min_docs)
        )
        found = write_table(found, job_dir(docs.sparkSession, "frequent-prefixes"))
        levels.append(found.where("whole").select("lang", F.col("term").cast("string").alias("term"), "counts"))
        alive = prefix_filter(found.where("not whole"))
        if alive is None:
            return reduce(DataFrame.unionAll, levels)
        low, high = high, 4 * high


def shares(n: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Smoothed shares in billionths, plus one: ``10 ** 9 * (n + 2) // totals + 1``.

    Three steps of long division, so that no product overflows.
    """
    rest, out = n + 2, np.zeros_like(n)
    for _ in range(3):
        rest = rest * 1000
        out = out * 1000 + rest // totals
        rest = rest % totals
    return out + 1


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def score_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distances between sources, added up over terms, and the terms that a source uses more than its language.

    Rows come with ``lang``, ``term``, ``counts`` (place of a source and its
    occurrences) and ``totals`` of all sources and of the language.  Sources
    are known by their places.  A mark has a term and no second source.
    """
    sums: dict[str, np.ndarray] = {}

    def batch(lang: str, a: np.ndarray, b: np.ndarray | None, terms: pa.Array | None, values: np.ndarray) -> pa.RecordBatch:
        columns = [
            pa.array([lang] * len(a), pa.string()), pa.array(a, pa.int32()),
            pa.nulls(len(a), pa.int32()) if b is None else pa.array(b, pa.int32()),
            pa.nulls(len(a), pa.string()) if terms is None else terms, pa.array(values),
        ]
        return pa.RecordBatch.from_arrays(columns, ["lang", "a", "b", "term", "value"])

    for rows in batches:
        for lang in rows.column("lang").unique().to_pylist():
            own = rows.filter(pc.equal(rows.column("lang"), lang))
            totals = own.column("totals")[0].values.to_numpy()
            counts, term = own.column("counts").flatten(), pc.list_parent_indices(own.column("counts")).to_numpy()
            n = np.zeros((own.num_rows, len(totals)), np.int64)
            n[term, counts.field("a").to_numpy()] = counts.field("n").to_numpy()
            n[:, -1] = n.sum(axis=1)
            p = shares(n, totals)
            p, q = p[:, :-1], p[:, -1:]
            at, source = np.nonzero((n[:, :-1] > 0) & (p > q))
            yield batch(lang, source, None, own.column("term").take(pa.array(at)), distance(p, q)[at, source])
            total = sums.setdefault(lang, np.zeros((p.shape[1],) * 2, np.int64))
            for i in range(p.shape[1]):
                total[i] += distance(p, p[:, i : i + 1]).sum(axis=0)
    for lang, total in sums.items():
        a, b = np.nonzero(total)
        yield batch(lang, a, b, None, total[a, b])


def compare_sources(
    docs: DataFrame,
    lang_col: str = "lang",
    source_col: str = "source",
    text_col: str = "text",
    min_docs: int = 10,
    top: int = 10,
) -> DataFrame:
    """Distances between the sources of every language, and the terms that mark each source.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.
    Part "pair" has every other source of the language with its distance,
    farthest first.  Part "term" has up to ``top`` terms that the source uses
    more than its language as a whole does.  Equal values go by item.

    A null language, source or text counts as empty text, and an empty
    language or source is one like any other.  Every row is a document, so
    repeated rows count each time.  Without frequent terms all distances are
    0; an empty table gives an empty result.  Other columns of ``docs`` are
    not read, so their names cannot clash.
    """
    spark = docs.sparkSession
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    rows = docs.select(text(lang_col).alias("lang"), text(source_col).alias("source"), text(text_col).alias("text"))
    terms = write_table(frequent_terms(rows, min_docs), job_dir(spark, "frequent-terms"))
    counts = terms.select("lang", "term", F.inline("counts"))
    kinds = terms.groupBy("lang").agg(F.count("*").alias("kinds"))
    found = (
        rows.select("lang", "source").distinct()
        .join(counts.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
        .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", F.coalesce("total", F.lit(0)).alias("total")))).alias("all"))
        .join(kinds, "lang", "left")
    )
    found = write_table(found, job_dir(spark, "corpus-sources"))
    sources = found.select("lang", "all", F.posexplode("all").alias("a", "one")).select("lang", "all", "a", F.col("one.source").alias("source"))
    names = sources.select("lang", "a", "source")

    whole = F.aggregate("all", F.lit(0).cast("long"), lambda done, s: done + s["total"])
    totals = F.transform(F.concat(F.col("all.total"), F.array(whole)), lambda total: total + 2 * F.col("kinds"))
    scores = (
        counts.join(names, ["lang", "source"]).groupBy("lang", "term").agg(F.collect_list(F.struct("a", "n")).alias("counts"))
        .join(found.select("lang", totals.alias("totals")), "lang")
        .select("lang", "term", "counts", "totals")
        .mapInArrow(score_terms, "lang string, a int, b int, term string, value long")
    )
    scores = write_table(scores, job_dir(spark, "source-scores"))
    marks = scores.where("term is not null").join(names, ["lang", "a"]).select("lang", "source", F.col("term").alias("item"), "value")
    distances = scores.where("term is null").groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    both = sources.select("lang", "a", "source", F.posexplode("all.source").alias("b", "item")).where("a != b")
    pairs = both.join(distances, ["lang", "a", "b"], "left").select(
        "lang", "source", "item", F.coalesce("value", F.lit(0).cast("long")).alias("value")
    )
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    ranked = lambda part, found: found.select("lang", "source", F.lit(part).alias("part"), "item", "value", rank.alias("rank"))
    return ranked("pair", pairs).unionAll(ranked("term", marks).where(F.col("rank") <= top))
