"""Passages that stand earlier in the corpus, found exactly and removed.

A window is ``length`` consecutive symbols (bytes or words) of one text.
Every symbol covered by a window that also starts earlier is removed:
earlier means a smaller document id, or an earlier start in the same text.

Windows are brought together by content.  Each one is assigned the short gram
inside it whose hash is least, so equal windows always have the same gram, and
neighbouring windows mostly share one.  Their stretch of text, a snippet, goes
to the shard of that gram if the gram occurs again anywhere.  Each shard
indexes its snippets and finds their equal windows exactly.

Copies are reduced before each shuffle: of equal snippets in one task only the
first travels, the others are known repeats.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from discreet.llm import fm_index, suffix_array
from discreet.llm import kernels as k

#: Bytes of snippets that a shard indexes at a time.
SHARD = 1 << 21
#: Ends a snippet; the byte stands in no UTF-8 text, so no window matches across it.
_END = b" \xff"


@dataclass(frozen=True)
class Unit:
    """``bytes`` or ``words``: what a symbol is, the window, the gram, and the index of a shard."""

    words: bool
    length: int
    gram: int

    @property
    def spread(self) -> int:
        return self.length - self.gram + 1

    def cut(self, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Symbols, their first and end bytes, and the offsets of the texts in symbols."""
        if self.words:
            symbol, start, end, doc = k.words(data, at)
            return symbol, start, end, np.r_[0, np.cumsum(k.counts(doc, len(at) - 1))]
        place = np.arange(len(data))
        return k.codes(data), place, place + 1, at


def snippets(unit: Unit, sums: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of windows with the same gram: first window, number of windows, gram position, gram hash."""
    n = len(sums) - 1
    if n < unit.length:
        none = np.zeros(0, np.int64)
        return none, none, none, none.astype(np.uint64)
    grams = np.arange(n - unit.gram + 1)
    value = k.ranges(sums, grams, grams + unit.gram)
    bits = np.uint64(max(24, n.bit_length()))  # position in the low bits: the leftmost of equal grams wins
    least = (value >> bits << bits) | grams.astype(np.uint64)
    size = 1
    while size * 2 <= unit.spread:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    if size < unit.spread:
        rest = unit.spread - size
        least = np.minimum(least[:-rest], least[rest:])
    gram = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    room = np.repeat(at[1:], np.diff(at))[: len(gram)] - np.arange(len(gram)) >= unit.length
    window = np.flatnonzero(room)
    gram = gram[window]
    new = np.flatnonzero(np.r_[True, (gram[1:] != gram[:-1]) | (np.diff(window) > 1)]) if len(window) else window
    return window[new], np.diff(np.r_[new, len(window)]), gram[new], value[gram[new]]


def _first_of_equals(*keys: np.ndarray) -> np.ndarray:
    """Whether each row is the first, by the later keys, of those that share the first key."""
    order = np.lexsort(keys[::-1])
    new = np.r_[True, keys[0][order][1:] != keys[0][order][:-1]] if len(order) else np.zeros(0, bool)
    out = np.zeros(len(order), bool)
    out[order[new]] = True
    return out


def _propose(unit: Unit):
    def propose(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every snippet's place; a gram that a task meets again is known to be shared."""
        for part, data, at in k.blocks(batches, "text", 2 << 20, 4000):
            symbol, _, _, at = unit.cut(data, at)
            first, size, gram, value = snippets(unit, k.prefix(symbol), at)
            text = np.searchsorted(at, first, "right") - 1
            ids = part.column("doc").to_numpy(zero_copy_only=False)[text]
            head = _first_of_equals(value, np.arange(len(value)))
            again = np.isin(value, value[~head])
            # Known repeats need no meeting: they are dealt out evenly, by small numbers that pack well.
            route = np.where(head, value, np.arange(len(value), dtype=np.uint64) & np.uint64(1023))
            place = (first - at[text]) << 22 | size << 11 | (gram - first) << 1 | again
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(route.view(np.int64)),
                    pa.array(ids.astype(np.int64)),
                    pa.array(place),
                ],
                ["route", "doc", "place"],
            )

    return propose


def _shared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The places of grams that occur again, from one shuffle partition of all places.

    A place packs the first window, the number of windows, the distance of the
    gram, and whether its task has met the gram twice.
    """
    if not (held := list(batches)):
        return
    table = pa.Table.from_batches(held)
    route = table.column("route").to_numpy()
    ordered = np.sort(route)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    hit = (table.column("place").to_numpy() & 1 == 1) | np.isin(route, twice)
    yield from table.select(["doc", "place"]).filter(pa.array(hit)).combine_chunks().to_batches()


def _excerpt(unit: Unit):
    def excerpt(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The text of shared snippets; of equal ones only the first has text, the others are repeats."""
        for part, data, at in k.blocks(batches, "text", 2 << 20, 4000):
            symbol, start, end, at = unit.cut(data, at)
            sums = k.prefix(symbol)
            lists = part.column("places")
            text = np.repeat(np.arange(part.num_rows), np.diff(lists.offsets.to_numpy()))
            place = lists.flatten()
            if not len(place):
                continue
            place = place.to_numpy()
            first = (place >> 22) + at[text]
            size, gram = place >> 11 & 2047, first + (place >> 1 & 1023)
            last = first + size - 1 + unit.length
            key = k.ranges(sums, gram, gram + unit.gram)
            ids = pc.fill_null(part.column("doc"), 0).to_numpy()[text]
            head = _first_of_equals(k.ranges(sums, first, last), ids, first)
            key = np.where(head, key, k.mix(key + first.astype(np.uint64)))
            raw = data.tobytes()
            body = [raw[a:b] + _END if h else None for a, b, h in zip(start[first], end[last - 1], head, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(key.view(np.int64)),
                    pa.array(ids),
                    pa.array((first - at[text]).astype(np.int32)),
                    pa.array(size.astype(np.int32)),
                    pa.array(body, pa.binary()),
                ],
                ["key", "doc", "first", "size", "body"],
            )

    return excerpt


def _marks(doc: np.ndarray, first: np.ndarray, size: np.ndarray, length: int) -> pa.RecordBatch:
    ends = first + size - 1 + length
    return pa.RecordBatch.from_arrays(
        [pa.array(doc.astype(np.int64)), pa.array(first.astype(np.int32)), pa.array(ends.astype(np.int32))],
        ["doc", "start", "end"],
    )


def _resolve(unit: Unit):
    find: Callable = fm_index.equal_windows if unit.words else suffix_array.equal_windows

    def shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
        """Sorted rows in tables of about ``SHARD`` bytes of snippets."""
        held, size = [], 0
        for batch in batches:
            for part, data, _ in k.blocks([batch], "body", SHARD, 1 << 30):
                if held and size + len(data) > SHARD:
                    yield pa.Table.from_batches(held)
                    held, size = [], 0
                held.append(part)
                size += len(data)
        if held:
            yield pa.Table.from_batches(held)

    def resolve(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Mark every window of a shuffle partition that has an equal one earlier."""
        carried, last = np.zeros(0, np.uint64), None
        for table in shards(batches):
            doc, first, size, key = (table.column(c).to_numpy().astype(np.int64) for c in ("doc", "first", "size", "key"))
            # Copies from other tasks are known repeats too: only one of equal snippets is indexed.
            data, at = k.text_bytes(table.column("body"))
            new = (at[1:] > at[:-1]) & _first_of_equals(k.ranges(k.prefix(k.codes(data)), at[:-1], at[1:]), doc, first)
            yield _marks(doc[~new], first[~new], size[~new], unit.length)
            if not new.any():
                continue
            doc, first, size, key = doc[new], first[new], size[new], key[new]
            data, at = k.text_bytes(table.column("body").filter(pa.array(new)))
            symbol, _, _, at = unit.cut(data, at)
            place, group = find(symbol if unit.words else data, at[:-1], size, unit.length)
            row = np.searchsorted(at, place, "right") - 1
            where = first[row] + place - at[row]
            early = _first_of_equals(group, doc[row], where)
            # A gram with more snippets than a shard holds goes on in the next one.  Rows come in the
            # order of documents, so its windows are looked up among the sorted ones of earlier shards.
            prints = k.ranges(k.prefix(symbol), place, place + unit.length)
            if key[0] != last:
                carried = carried[:0]
            if len(carried):
                early &= carried[np.minimum(np.searchsorted(carried, prints), len(carried) - 1)] != prints
            last = key[-1]
            carried = np.union1d(carried if key[0] == last else carried[:0], prints[key[row] == last])
            yield _marks(doc[row][~early], where[~early], np.ones((~early).sum(), np.int64), unit.length)

    def joined(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Marks of neighbouring windows as one stretch."""
        for marks in resolve(batches):
            doc, start, end = (marks.column(c).to_numpy().astype(np.int64) for c in ("doc", "start", "end"))
            order = np.lexsort((start, doc))
            doc, start, end = doc[order], start[order], end[order]
            if len(doc):
                new = np.flatnonzero(np.r_[True, (doc[1:] != doc[:-1]) | (start[1:] > end[:-1])])
                stop = np.maximum.reduceat(end, new)
                yield _marks(doc[new], start[new], stop - start[new] + 1 - unit.length, unit.length)

    return joined


def _strip(unit: Unit):
    def strip(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Take the marked stretches out of every text."""
        for part, data, at in k.blocks(batches, "text", 2 << 20, 4000):
            n = part.num_rows
            _, begin, end, to = unit.cut(data, at)
            lists = part.column("marks")
            spans = np.diff(lists.offsets.to_numpy())
            text, mark = np.repeat(np.arange(n), spans), lists.flatten()
            edge = np.zeros(to[-1] + 1, np.int64)
            # Rows that share an id may differ in length: marks end with the text.
            for field, by in (("start", 1), ("end", -1)):
                np.add.at(edge, np.minimum(mark.field(field).to_numpy() + to[text], to[text + 1]), by)
            gone = np.cumsum(edge[:-1]) > 0
            _, _, doc = k.runs(gone, to)
            left = np.flatnonzero(~gone)
            if unit.words:
                # Kept words with one space after each but the last of a text.
                owner = np.searchsorted(to, left, "right") - 1
                inner = left[:-1][owner[1:] == owner[:-1]]
                data = data.copy()
                data[end[inner]] = 32
                stop = end[left]
                stop[:-1] += owner[1:] == owner[:-1]
                flips = np.zeros(len(data) + 1, np.int64)
                flips[begin[left]] += 1
                np.add.at(flips, stop, -1)
                stays = np.cumsum(flips[:-1]) > 0
            else:
                stays = ~gone
            offsets = np.r_[0, np.cumsum(stays)][at]
            kept = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), n, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[stays])]
            )
            total = np.r_[0, np.cumsum(gone)]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc"),
                    pa.array(np.diff(to)),
                    pa.array(total[to[1:]] - total[to[:-1]]),
                    pa.array(k.counts(doc, n)),
                    kept.cast(pa.binary()),
                ],
                ["doc", "n_symbols", "n_removed", "n_spans", "kept"],
            )

    return strip


def remove_repeats(docs: DataFrame, unit: Unit, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text without the symbols covered by windows that start earlier.

    Returns ``id_col`` (an integer), ``n_symbols``, ``n_removed``, ``n_spans``
    (removed stretches) and ``kept``, the UTF-8 bytes that stay; words are
    joined by one space.  Windows are judged on the input, never across texts.

    A null text counts as empty, and a text shorter than a window stays whole.
    Rows that repeat an id count as one document: they lose the stretches found
    in any of them.  A row without an id keeps its text and is no source of
    repeats.  An empty table gives an empty result; other columns are not read.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("string").alias("text"))
    named = rows.where(F.col("doc").isNotNull())
    spread = max(1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    places = named.mapInArrow(_propose(unit), "route long, doc long, place long")
    shared = places.repartition(spread, "route").mapInArrow(_shared, "doc long, place long")
    listed = shared.groupBy("doc").agg(F.collect_list("place").alias("places"))
    # Both joins bring the texts together by document in the same way, so Spark moves them once.
    none = F.expr("cast(array() as array<long>)")
    found = rows.join(listed, "doc", "left").withColumn("places", F.coalesce("places", none))
    bodies = found.mapInArrow(_excerpt(unit), "key long, doc long, first int, size int, body binary")
    marks = (
        bodies.repartition(spread, "key")
        .sortWithinPartitions("key", "doc", "first")
        .mapInArrow(_resolve(unit), "doc long, start int, end int")
    )
    marked = marks.groupBy("doc").agg(F.collect_list(F.struct("start", "end")).alias("marks"))
    none = F.expr("cast(array() as array<struct<start: int, end: int>>)")
    return (
        rows.join(marked, "doc", "left")
        .withColumn("marks", F.coalesce("marks", none))
        .mapInArrow(_strip(unit), "doc long, n_symbols long, n_removed long, n_spans long, kept binary")
        .withColumnRenamed("doc", id_col)
    )


def remove_repeated_bytes(docs: DataFrame, length: int = 100, **columns: str) -> DataFrame:
    """Remove repeats of ``length`` bytes, found with suffix arrays; see ``remove_repeats``."""
    return remove_repeats(docs, Unit(False, length, max(1, length // 5)), **columns)


def remove_repeated_words(docs: DataFrame, length: int = 20, **columns: str) -> DataFrame:
    """Remove repeats of ``length`` words, found with full-text indexes; see ``remove_repeats``."""
    return remove_repeats(docs, Unit(True, length, max(1, length // 4)), **columns)
