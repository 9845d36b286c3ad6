"""Benchmark decontamination with a positional inverted index.

The index stores where each benchmark term stands in the training documents.
Every benchmark window is then looked up from its two rarest terms: their
posting lists are intersected after each position is moved back by the term's
place in the item, which leaves the few places where the item may stand.
There the whole phrase is compared, word by word.

All steps are DataFrame expressions.  The index holds only benchmark terms
and grows with the documents; it is written to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from discreet.session import job_dir
from discreet.sources.tables import write_table

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def terms(text: Column) -> Column:
    """The words of a text: runs of digits, A-Z (lower-cased) and all characters beyond ASCII."""
    split = F.split(F.translate(text, _UPPER, _LOWER), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.coalesce(F.array_remove(split, ""), F.array().cast("array<string>"))


def build_index(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Postings ``term_id, doc, pos`` of the vocabulary's terms in all documents."""
    postings = docs.select("doc", F.posexplode(terms(F.col("text"))).alias("pos", "term"))
    return postings.join(vocabulary, "term").select("term_id", "doc", "pos")


def find_places(index: DataFrame, windows: DataFrame, slop: int) -> DataFrame:
    """Places where the two rarest terms of a window stand together.

    Returns ``doc``, ``item`` and ``shift``, the position that the item's
    first word would have; ``exact`` tells whether both terms agree on it, or
    the second only stands within ``slop`` words of its place.

    Positions are compared within stretches of ``2 * slop + 1`` words, so the
    work grows with the length of a text, also where a word fills all of it.
    """
    seen = index.groupBy("term_id").agg(F.count("*").alias("df"))
    ranked = (
        windows.join(seen, "term_id", "left")
        .groupBy("item", "window")
        .agg(F.sort_array(F.collect_list(F.struct(F.coalesce("df", F.lit(0)).alias("df"), "term_id", "at"))).alias("t"))
        .where(F.col("t")[0]["df"] > 0)  # a window with a term that no document has stands nowhere
        .select("item", F.col("t")[0].alias("a"), F.coalesce(F.get("t", F.lit(1)), F.col("t")[0]).alias("b"))
    )
    pairs = ranked.selectExpr("item", "a.term_id term_a", "a.at at_a", "b.term_id term_b", "b.at at_b").distinct()
    pairs = write_table(pairs, job_dir(index.sparkSession, "benchmark-pairs"))
    # Stored, the short list of rare terms has a known size, so Spark can send it to the index.
    rare = pairs.select(F.col("term_a").alias("term_id")).union(pairs.select("term_b")).distinct()
    postings = index.join(write_table(rare, job_dir(index.sparkSession, "benchmark-rare")), "term_id")
    first = postings.join(pairs, postings.term_id == pairs.term_a).select(
        "doc", "item", "term_b", "at_b", (F.col("pos") - F.col("at_a")).alias("shift")
    )
    stretch = lambda pos: F.floor(pos / (2 * slop + 1))
    due = F.col("shift") + F.col("at_b")
    first = first.withColumn("stretch", F.explode(F.array_distinct(F.array(stretch(due - slop), stretch(due + slop)))))
    second = postings.select(
        "doc", F.col("term_id").alias("term_b"), F.col("pos").alias("pos_b"), stretch(F.col("pos")).alias("stretch")
    )
    near = F.abs(F.col("pos_b") - F.col("at_b") - F.col("shift"))
    return (
        first.join(second, ["doc", "term_b", "stretch"])
        .where(near <= slop)
        .groupBy("doc", "item", "shift")
        .agg(F.max(near == 0).alias("exact"))
    )


def find_benchmark(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 10,
    slop: int = 3,
    close: float = 0.8,
) -> DataFrame:
    """Benchmark passages in every document.

    A passage is ``window`` consecutive words of an item, or a whole shorter
    item.  Returns ``id_col``, ``words`` (all words of the document), ``hits``
    (sorted positions, from 0, of the words inside an exact match), ``items``
    (sorted ids, as strings, of items with an exact match) and ``near_items``
    (items without an exact match of which a passage is found changed: its
    rarest word is there, and at least a share ``close`` of its words, the
    second rarest one included, stand within ``slop`` words of their places).

    Null texts and items have no words.  Items repeated or sharing text are all
    reported; an item without an id counts as the id "".  Rows that repeat an
    id are searched each by itself for the places found for that id.  With an
    empty benchmark nothing is hit; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("doc"), F.col(text_col).cast("string").alias("text"))
    items = (
        benchmark.select(
            F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("item_id"),
            terms(F.col(item_text_col).cast("string")).alias("item_words"),
        )
        .where(F.size("item_words") > 0)
        .distinct()
        .withColumn("item", F.xxhash64("item_id", "item_words"))
        .withColumn("span", F.least(F.size("item_words"), F.lit(window)))
    )
    items = write_table(items, job_dir(spark, "benchmark-items"))
    vocabulary = items.select(F.explode("item_words").alias("term")).distinct().withColumn("term_id", F.xxhash64("term"))
    index = write_table(build_index(rows, vocabulary), job_dir(spark, "benchmark-index"))
    placed = items.select("item", "span", F.size("item_words").alias("n"), F.posexplode("item_words").alias("at", "term"))
    starts = F.sequence(F.greatest(F.lit(0), F.col("at") - F.col("span") + 1), F.least("at", F.col("n") - F.col("span")))
    windows = placed.select("item", F.xxhash64("term").alias("term_id"), "at", F.explode(starts).alias("window"))
    places = find_places(index, windows, slop).join(items, "item")
    found = places.groupBy("doc").agg(
        F.collect_list(F.struct("item_id", "item_words", "span", "shift", "exact")).alias("places")
    )

    def starts_of(place: Column) -> Column:
        """Positions of the document at which a whole window of the item stands."""
        n, span, shift = F.size(place["item_words"]), place["span"], place["shift"]
        low = F.greatest(F.lit(0), -shift)
        high = F.least(n, F.size("words") - shift) - span
        tries = F.when(high >= low, F.sequence(low, high)).otherwise(F.array().cast("array<int>"))
        same = lambda i: F.slice("words", shift + i + 1, span) == F.slice(place["item_words"], i + 1, span)
        return F.transform(F.filter(tries, same), lambda i: i + shift)

    none = F.array().cast("array<int>")
    checked = F.transform(
        F.filter("places", lambda p: p["exact"]),
        lambda p: F.struct(p["item_id"].alias("item_id"), starts_of(p).alias("starts"), p["span"].alias("span")),
    )
    real = F.filter("checked", lambda c: F.size(c["starts"]) > 0)

    def word_is_near(place: Column) -> Column:
        """For each word of an item, whether the document has it within ``slop`` words of its place."""

        def found(word: Column, i: Column) -> Column:
            low = F.greatest(F.lit(0), place["shift"] + i - slop)
            size = F.least(F.size("words") - 1, place["shift"] + i + slop) - low + 1
            return F.array_contains(F.slice("words", low + 1, F.greatest(size, F.lit(0))), word)

        return F.transform(place["item_words"], found)

    def passage_is_near(item: Column) -> Column:
        """Whether most words of some passage of the item are near their places."""
        near = lambda start: F.size(F.filter(F.slice(item["near"], start + 1, item["span"]), lambda n: n))
        return F.exists(F.sequence(F.lit(0), F.size(item["near"]) - item["span"]), lambda i: near(i) >= close * item["span"])

    others = F.filter("places", lambda p: ~F.array_contains("real.item_id", p["item_id"]))
    judged = F.transform(
        others, lambda p: F.struct(p["item_id"].alias("item_id"), word_is_near(p).alias("near"), p["span"].alias("span"))
    )
    covered = F.flatten(
        F.transform("real", lambda c: F.flatten(F.transform(c["starts"], lambda s: F.sequence(s, s + c["span"] - 1))))
    )
    return (
        rows.join(found, "doc", "left")
        .select("doc", "places", terms(F.col("text")).alias("words"))
        .withColumn("checked", F.when(F.col("places").isNotNull(), checked))
        .withColumn("real", F.when(F.col("places").isNotNull(), real))
        .withColumn("judged", F.when(F.col("places").isNotNull(), judged))
        .select(
            F.col("doc").alias(id_col),
            "words",
            F.coalesce(F.array_sort(F.array_distinct(covered)), none).alias("hits"),
            F.coalesce(F.array_sort(F.array_distinct("real.item_id")), F.array().cast("array<string>")).alias("items"),
            F.coalesce(
                F.array_sort(F.array_distinct(F.filter("judged", passage_is_near)["item_id"])), F.array().cast("array<string>")
            ).alias("near_items"),
        )
    )
