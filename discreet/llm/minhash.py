"""Near-duplicate documents by min-max hashing.

Each permutation of the word shingles gives two signature values, the least
and the greatest hash, so half the hash evaluations fill the signature.
Bands of four values bring similar documents together; candidates are then
confirmed on their full shingle sets, and linked documents form components.

A bucket of a band may hold a third of the corpus, so its pairs are never
listed.  Its least member is compared with all others; most of them are then
connected.  Members that are still in different components, such as pages
that share one long passage but little else, are told apart by their rarest
shingles: two similar sets must share one of those, and few others do.  Parity
sketches then rule out pairs that differ in too many shingles, before any pair
is written; they never rule out a link.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from discreet.llm import kernels as k
from discreet.llm.components import connected
from discreet.session import job_dir
from discreet.sources.tables import write_table

#: Permutations, each giving a minimum and a maximum; two of them make a band.
#: 32 bands of four values miss a pair of similarity 0.8 once in 20 million.
PERMUTATIONS = 64
_FACTORS = np.random.default_rng(11).integers(0, 2**31, (PERMUTATIONS, 2), dtype=np.uint32) * np.uint32(2) + np.uint32(1)

#: 64-bit words of a parity sketch.
SKETCH = 16


def shingle_sets(data: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of up to 1024 texts, as sorted keys, and the text of each.

    A key holds the text number in its upper 10 bits and a 54-bit hash below.
    A text with fewer than ``size`` words has its whole sequence as one shingle.
    """
    word, _, _, doc = k.words(data, at, fold=True)
    n = k.counts(doc, len(at) - 1)
    short = (n > 0) & (n < size)
    first = np.r_[0, np.cumsum(n)][:-1]
    inner = np.flatnonzero(doc[size - 1 :] == doc[: max(len(doc) - size + 1, 0)])
    start = np.concatenate([inner, first[short]])
    end = np.concatenate([inner + size, (first + n)[short]])
    key = (doc[start].astype(np.uint64) << np.uint64(54)) | (k.ranges(k.prefix(word), start, end) >> np.uint64(10))
    key = np.unique(key)
    return key, (key >> np.uint64(54)).astype(np.int64)


def signatures(key: np.ndarray, doc: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts that have shingles, a fingerprint of each one's set, and its band hashes."""
    have = np.flatnonzero(np.bincount(doc, minlength=n))
    starts = np.searchsorted(doc, have)
    if not len(have):
        return have, np.zeros(0, np.uint64), np.zeros((0, PERMUTATIONS // 2), np.uint64)
    value = k.mix(key & np.uint64(2**54 - 1))
    print_ = np.add.reduceat(value, starts)
    small = (value >> np.uint64(32)).astype(np.uint32)
    bands = np.zeros((len(have), PERMUTATIONS // 2), np.uint64)
    for i, (a, b) in enumerate(_FACTORS):
        y = small * a
        y ^= y >> np.uint32(15)
        y *= b
        low = np.minimum.reduceat(y, starts).astype(np.uint64)
        high = np.maximum.reduceat(y, starts).astype(np.uint64)
        bands[:, i // 2] = k.mix(bands[:, i // 2] + (low << np.uint64(32) | high) + np.uint64(i + 1))
    return have, print_, bands


def parity_sketches(key: np.ndarray, doc: np.ndarray, n: int) -> np.ndarray:
    """One row of ``SKETCH`` words per text: every shingle flips one of its bits.

    Two sketches differ in no more bits than their sets differ in shingles.
    """
    bits = 64 * SKETCH
    place = (k.mix(key & np.uint64(2**54 - 1)) % np.uint64(bits)).astype(np.int64)
    odd = (np.bincount(doc * bits + place, minlength=n * bits) & 1).astype(np.uint8)
    return np.packbits(odd).view(np.int64).reshape(n, SKETCH)


def _sign(size: int):
    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, at in k.blocks(batches, "text"):
            key, doc = shingle_sets(data, at, size)
            n = part.num_rows
            have, print_, bands = signatures(key, doc, n)
            fingerprint = np.zeros(n, np.uint64)
            fingerprint[have] = print_
            offsets = np.r_[0, np.cumsum(np.isin(np.arange(n), have))] * bands.shape[1]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("id"),
                    pa.array(k.counts(doc, n)),
                    pa.array(fingerprint.view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(bands.ravel().view(np.int64))),
                    pa.ListArray.from_arrays(
                        pa.array(np.arange(n + 1, dtype=np.int32) * SKETCH), pa.array(parity_sketches(key, doc, n).ravel())
                    ),
                ],
                ["id", "n", "fingerprint", "bands", "sketch"],
            )

    return sign


def _sets(size: int):
    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, at in k.blocks(batches, "text"):
            key, doc = shingle_sets(data, at, size)
            at = np.r_[0, np.cumsum(np.bincount(doc, minlength=part.num_rows))].astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(at), pa.array((key & np.uint64(2**54 - 1)).view(np.int64)))
            yield pa.RecordBatch.from_arrays([part.column("id"), lists], ["id", "shingles"])

    return sets


def _confirm(size: int, percent: int):
    def confirm(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Keep the pairs whose full shingle sets are similar enough."""
        for part, data, at in k.blocks(batches, "text_a"):
            data_b, at_b = k.text_bytes(part.column("text_b"))
            (a, doc), (b, _) = shingle_sets(data, at, size), shingle_sets(data_b, at_b, size)
            both = np.intersect1d(a, b, assume_unique=True)
            n = part.num_rows
            shared = np.bincount((both >> np.uint64(54)).astype(np.int64), minlength=n)
            union = np.bincount(doc, minlength=n) + np.bincount((b >> np.uint64(54)).astype(np.int64), minlength=n) - shared
            yield part.select(["a", "b"]).filter(pa.array((shared > 0) & (100 * shared >= percent * union)))

    return confirm


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5, percent: int = 80
) -> DataFrame:
    """The component of near-duplicates of every document.

    Words are runs without white space, A-Z lower-cased.  Two documents are
    linked if their sets of ``shingle``-word shingles share at least
    ``percent`` of their union.  Returns ``id_col`` (an integer),
    ``n_shingles``, ``component_id`` (the least id reachable) and ``kept``
    (true for that least id).

    A null text or one without words has no shingles and links with nothing.
    Rows that repeat an id form one component.  A row without an id is linked
    with nothing, has no component and is kept.  An empty table gives an empty
    result; other columns are not read.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    signed = write_table(
        rows.mapInArrow(_sign(shingle), "id long, n long, fingerprint long, bands array<long>, sketch array<long>"),
        job_dir(spark, "minhash-signatures"),
    )
    # Documents with equal sets are one node, named by the least of their ids.
    full = signed.where(F.col("id").isNotNull() & (F.col("n") > 0))
    nodes = full.groupBy("fingerprint", "n").agg(F.min("id").alias("node"), F.any_value("bands").alias("bands"))
    sketches = full.groupBy(F.col("id").alias("node")).agg(F.any_value("sketch").alias("sketch"))
    in_band = nodes.select("node", "n", F.explode("bands").alias("band"))
    shared = in_band.groupBy("band").agg(F.min("node").alias("rep"), F.count("*").alias("size")).where("size > 1")
    members = write_table(in_band.join(shared.drop("size"), "band"), job_dir(spark, "minhash-buckets"))
    texts = write_table(
        rows.join(members.select(F.col("node").alias("id")).distinct(), "id").groupBy("id").agg(F.min("text").alias("text")),
        job_dir(spark, "minhash-candidates"),
    )

    def confirmed(pairs: DataFrame) -> DataFrame:
        pairs = pairs.where(f"100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b)").select("a", "b").distinct()
        both = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
        return write_table(both.mapInArrow(_confirm(shingle, percent), "a long, b long"), job_dir(spark, "minhash-links"))

    reps = members.where("node = rep").select("band", F.col("n").alias("n_a"))
    first = members.where("node != rep").join(reps, "band").selectExpr("rep a", "node b", "n_a", "n n_b")
    component = connected(confirmed(first))
    buckets, turn = _rare_buckets(members, component, texts, shingle, percent), 0
    while (left := _unfinished(buckets, component, sketches, percent, last=turn >= 3)) is not None:
        buckets, pairs = left
        # A component's stars stand for all of its earlier links.
        component, turn = connected(component.union(confirmed(pairs))), turn + 1

    least = nodes.join(component, "node", "left").select(
        "fingerprint", "n", F.coalesce("component", "node").alias("component")
    )
    # Equal sets may be a large group: it is small here, one row against many, and is split when skewed.
    return (
        signed.join(least, ["fingerprint", "n"], "left")
        .withColumn("component", F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("id")))
        .select(
            F.col("id").alias(id_col),
            F.col("n").alias("n_shingles"),
            F.when(F.col("id").isNotNull(), F.col("component")).alias("component_id"),
            F.coalesce(F.col("id") == F.col("component"), F.lit(True)).alias("kept"),
        )
    )


def _rare_buckets(members: DataFrame, component: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """New buckets, by rare shingles, for documents that shared a band but not a component.

    With its shingles in one common order, here the rarest first, a set must
    meet any similar set within its first ``100 - percent`` percent (and one
    more).  ``left`` counts the shingles from this one to the end of the set:
    two sets that first meet here share no more than the lesser of their two
    counts, so sets that only have a common core are not compared for its sake.
    """
    now = members.where("node != rep").join(component, "node", "left")
    mixed = now.groupBy("band").agg(F.min(own := F.coalesce("component", "node")).alias("low"), F.max(own).alias("high"))
    nodes = now.join(mixed.where("low != high"), "band").select(F.col("node").alias("id")).distinct()
    sets = texts.join(nodes, "id").mapInArrow(_sets(shingle), "id long, shingles array<long>")
    each = write_table(
        sets.select(F.col("id").alias("node"), F.size("shingles").alias("n"), F.explode("shingles").alias("band")),
        job_dir(members.sparkSession, "minhash-rare"),
    )
    known = each.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    # Shingles of one document only come first of all and lead nowhere: count them, but keep no rows.
    common = each.join(known, "band").groupBy("node", "n").agg(F.sort_array(F.collect_list(F.struct("size", "band"))).alias("known"))
    alone = F.col("n") - F.size("known")
    reach = F.col("n") - F.ceil(F.col("n") * (percent / 100) - 1e-9) + 1 - alone
    first = F.slice("known", 1, F.greatest(reach, F.lit(0)).cast("int"))
    rare = common.select("node", F.col("n").cast("long").alias("n"), F.size("known").alias("known"), F.posexplode(first))
    rare = rare.select("node", "n", F.col("col.band").alias("band"), (F.col("known") - F.col("pos")).alias("left"))
    return rare.withColumn("reps", F.expr("cast(array() as array<long>)"))


def _unfinished(
    members: DataFrame, component: DataFrame, sketches: DataFrame, percent: int, last: bool
) -> tuple[DataFrame, DataFrame] | None:
    """Buckets whose members are in several components, and the pairs to compare next.

    Members outside a bucket's main component are compared with all members of
    other components if they are few (or in the last turn); else only the least
    of them is, and the bucket comes again.  If that finds nothing to compare,
    the buckets that would come again are compared in full at once.  Members
    that were compared with their whole bucket (``reps``) are left out.  None if
    nothing is left.
    """
    spark = members.sparkSession
    now = members.join(component, "node", "left")
    now = now.withColumn("component", F.coalesce("component", "node"))
    sizes = now.groupBy("band", "component").agg(F.count("*").alias("size"))
    main = sizes.groupBy("band").agg(F.max_by("component", F.struct("size", "component")).alias("main"), F.count("*").alias("parts"))
    mixed = now.join(main.where("parts > 1").drop("parts"), "band").where(~F.array_contains("reps", F.col("node")))
    mixed = write_table(mixed, job_dir(spark, "minhash-open"))
    outside = mixed.where("component != main")
    per = outside.groupBy("band").agg(F.count("*").alias("outside"), F.min("node").alias("next"))
    asks = outside.join(per, "band").where(F.lit(last) | (F.col("outside") <= 16) | (F.col("node") == F.col("next")))
    side = lambda rows, x: rows.join(sketches, "node").select(
        "band", *(F.col(c).alias(f"{c}_{x}") for c in ("node", "n", "component", "left", "sketch"))
    )
    differing = " + ".join(f"bit_count(sketch_a[{i}] ^ sketch_b[{i}])" for i in range(SKETCH))
    pairs = write_table(
        side(asks, "a")
        .join(side(mixed, "b"), "band")
        .where("component_a != component_b")
        .where(f"{100 + percent} * least(left_a, left_b) >= {percent} * (n_a + n_b)")
        .where(f"{100 + percent} * ({differing}) <= {100 - percent} * (n_a + n_b)")
        .selectExpr("node_a a", "node_b b", "n_a", "n_b"),
        job_dir(spark, "minhash-pairs"),
    )
    still_open = per.where(F.lit(not last) & (F.col("outside") > 16))
    again = mixed.join(still_open, "band").withColumn("reps", F.array_append("reps", F.col("next"))).select(*members.columns)
    if not pairs.isEmpty():
        return again, pairs
    return None if last or still_open.isEmpty() else _unfinished(again, component, sketches, percent, last=True)
