"""Language-model scores from a Brown class-based bigram model.

Exchange clustering sorts words into classes so that the class of a word says
as much as possible about the next one.  The model is then

    P(word | previous) = P(class | previous class) * P(word | class)

with additive smoothing of both factors.  All counts cover the whole training
corpus; they are summed in Spark, and only tables whose size is fixed by the
parameters (frequent words, classes) reach the driver.  The dictionary only
keeps texts short: words outside it get their classes by the same rule, but
their classes and counts stay distributed and are joined.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from discreet.llm import kernels as k
from discreet.session import job_dir
from discreet.sources.tables import write_table

#: The token that ends every text, as a word hash.
END = np.uint64(1)


def _tokens(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts in order, each text closed by ``END``, and the texts' token numbers."""
    word, _, _, doc = k.words(data, at, fold=True)
    n = k.counts(doc, len(at) - 1)
    return np.insert(word, np.cumsum(n), END), n + 1


def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words of each stretch of texts with their counts."""
    for _, data, at in k.blocks(batches, "text", 8 << 20, 20_000):
        word, n = np.unique(_tokens(data, at)[0], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], ["word", "n"])


def frequent_words(counted: DataFrame, limit: int) -> list[tuple[int, int]]:
    """The ``limit`` most frequent words with their counts, equal counts by word.

    Only these reach the driver, however many tasks hold the counts: words are
    first cut off on a coarse scale of counts, and the rest is ranked in Spark.
    """
    step = F.floor(8 * F.log2("n"))
    room, least = limit, 0
    for r in sorted(counted.groupBy(step.alias("step")).agg(F.count("*").alias("words")).collect(), reverse=True):
        room, least = room - r["words"], r["step"]
        if room <= 0:
            break
    ranked = counted.where(step >= least).orderBy(F.desc("n"), "word").limit(limit)
    top = write_table(ranked.select("word", "n"), job_dir(counted.sparkSession, "frequent-words")).collect()
    return sorted(((r["word"], r["n"]) for r in top), key=lambda w: (-w[1], w[0]))


def _encode(dictionary: np.ndarray, number: np.ndarray):
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Texts as 16-bit word numbers; 0 stands for words outside the dictionary, listed apart."""
        for part, data, at in k.blocks(batches, "text"):
            word, n = _tokens(data, at)
            place = np.minimum(np.searchsorted(dictionary, word), len(dictionary) - 1)
            ids = np.where(dictionary[place] == word, number[place], 0).astype("<u2")
            stop = np.cumsum(n)
            rare = np.r_[0, np.cumsum(ids == 0)][np.r_[0, stop]]
            raw = ids.tobytes()
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("id"),
                    part.column("trains"),
                    pa.array([raw[2 * (b - c) : 2 * b] for b, c in zip(stop.tolist(), n.tolist(), strict=True)]),
                    pa.ListArray.from_arrays(pa.array(rare.astype(np.int32)), pa.array(word[ids == 0].view(np.int64))),
                ],
                ["id", "trains", "ids", "rare"],
            )

    return encode


def _sum_cells(coded: DataFrame, cells: Callable[[np.ndarray, np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """Count cells over all neighbouring tokens ``(previous, next)`` of the training texts.

    Every task sends the cells that it saw, in slices that are summed in
    parallel; the driver gets the one sum.
    """
    slices = max(1, min(32, size // 4096))
    width = -(-size // slices)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            stream = np.frombuffer(b"".join(batch.column("ids").to_pylist()), "<u2").astype(np.int64)
            if len(stream):
                total += np.bincount(cells(np.r_[1, stream[:-1]], stream), minlength=size)
        seen = np.flatnonzero(total)
        cuts = np.split(np.stack([seen % width, total[seen]]), np.searchsorted(seen, np.arange(1, slices) * width), axis=1)
        parts = [i for i, cut in enumerate(cuts) if cut.size]
        yield pa.RecordBatch.from_arrays(
            [pa.array(parts, pa.int64()), pa.array([cuts[i].tobytes() for i in parts], pa.binary())], ["part", "body"]
        )

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, body in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                cell, n = np.frombuffer(body, np.int64).reshape(2, -1)
                total.setdefault(part, np.zeros(width, np.int64))[cell] += n
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(total), pa.int64()), pa.array([v.tobytes() for v in total.values()], pa.binary())],
            ["part", "body"],
        )

    shape = "part long, body binary"
    sums = coded.where("trains").select("ids").mapInArrow(count, shape).repartition(slices, "part").mapInArrow(add, shape)
    table = np.zeros(slices * width, np.int64)
    for r in sums.collect():
        table[r["part"] * width : (r["part"] + 1) * width] = np.frombuffer(r["body"], np.int64)
    return table[:size]


def exchange(pairs: np.ndarray, classes: int, sweeps: int = 12) -> np.ndarray:
    """Exchange clustering: move one word at a time to the class that adds most mutual information.

    ``pairs[v, w]`` counts word w after word v.  Returns the class of each word.
    """
    h = lambda x: x * np.log(np.maximum(x, 1e-12))
    n = len(pairs)
    of = np.arange(n) % classes
    member = np.eye(classes)[of]
    table = member.T @ pairs @ member
    for _ in range(sweeps):
        moved = 0
        for w in range(n):
            after, before, own = pairs[w] @ member, pairs[:, w] @ member, pairs[w, w]
            old = of[w]
            after[old] -= own
            before[old] -= own
            table[old] -= after
            table[:, old] -= before
            table[old, old] -= own
            both = np.diag(table) + after + before + own
            row, column = h(table + after) - h(table), h(table.T + before) - h(table.T)
            gain = row.sum(1) - np.diag(row) + column.sum(1) - np.diag(column) + h(both) - h(np.diag(table))
            for margin, more in ((table.sum(1), after.sum() + own), (table.sum(0), before.sum() + own)):
                gain -= h(margin + more) - h(margin)
            new = int(gain.argmax())
            table[new] += after
            table[:, new] += before
            table[new, new] += own
            member[w, old], member[w, new], of[w] = 0, 1, new
            moved += new != old
        if not moved:
            break
    return of


def _best_class(near: np.ndarray, tie: np.ndarray) -> np.ndarray:
    """The class that fits the neighbours of each word best.

    ``near[w]`` counts the classes before and after word w.  Sums are rounded, so
    that their order does not decide between equal classes.
    """
    near = near[:, :, 2:].astype(float)
    return (near[:, 0] @ tie + near[:, 1] @ tie.T).round(6).argmax(axis=1) + 2


def _class_rare_words(coded: DataFrame, known: np.ndarray, tie: np.ndarray, width: int) -> DataFrame:
    """``word``, ``class`` and count ``n`` of every training word outside the dictionary."""

    def around(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each such word with the classes before and after it in one number, counted over the batch."""
        for batch in batches:
            stream = np.frombuffer(b"".join(batch.column("ids").to_pylist()), "<u2").astype(np.int64)
            at, word = np.flatnonzero(stream == 0), batch.column("rare").flatten().to_numpy()
            near = known[np.r_[1, stream[:-1]][at]] * width + known[stream[at + 1]]
            order = np.lexsort((near, word))
            word, near, new = word[order], near[order], np.ones(len(order), bool)
            new[1:] = (word[1:] != word[:-1]) | (near[1:] != near[:-1])
            n = np.diff(np.r_[np.flatnonzero(new), len(new)])
            yield pa.RecordBatch.from_arrays([pa.array(word[new]), pa.array(near[new]), pa.array(n)], ["word", "near", "n"])

    def choose(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, size = batch.num_rows, 2 * width
            row = np.repeat(np.arange(rows), np.diff(batch.column("near").offsets.to_numpy()))
            (before, after), n = np.divmod(batch.column("near").flatten().to_numpy(), width), batch.column("n").flatten().to_numpy()
            place = np.concatenate([row * size + before, row * size + width + after])
            near = np.bincount(place, np.r_[n, n], rows * size).reshape(rows, 2, width)
            yield pa.RecordBatch.from_arrays(
                [batch.column("word"), pa.array(_best_class(near, tie)), pa.array(near[:, 0].sum(axis=1).astype(np.int64))],
                ["word", "class", "n"],
            )

    near = coded.where("trains").select("ids", "rare").mapInArrow(around, "word long, near long, n long")
    # Dealt by word once, for both aggregations.
    near = near.repartition("word").groupBy("word", "near").agg(F.sum("n").alias("n")).groupBy("word").agg(F.collect_list(F.struct("near", "n")).alias("x"))
    return near.select("word", "x.near", "x.n").mapInArrow(choose, "word long, class long, n long")


def score_texts(
    docs: DataFrame,
    trains: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    dictionary_size: int = 65_535,
    core: int = 1024,
    classes: int = 32,
) -> DataFrame:
    """Log10 probability of every text under the class model and under word frequencies.

    ``trains`` tells which rows the model learns from.  The ``core`` most
    frequent words are clustered by exchange; all other words then join the
    class that fits their neighbours best.  ``dictionary_size`` (65,535 at most)
    does not change the scores.  Returns ``id_col``,
    ``trains``, ``n_tokens`` (words and the end), ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` and ``score``.

    A null text counts as empty: its end is its only token.  Repeated rows are
    scored alike and count in training as often as they stand.  With no
    training row all words are unseen; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.col(id_col).alias("id"), F.coalesce(trains, F.lit(False)).alias("trains"), F.col(text_col).cast("string").alias("text")
    )
    kind = rows.schema["id"].dataType.simpleString()
    counted = write_table(
        rows.where("trains").select("text").mapInArrow(count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")),
        job_dir(spark, "word-counts"),
    )
    total, distinct = counted.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = frequent_words(counted.where(F.col("word") != int(END)), dictionary_size - 1)
    ends = counted.where(F.col("word") == int(END)).agg(F.coalesce(F.max("n"), F.lit(0))).first()[0]
    # Number 1 is the end of a text, then words by frequency; 0 is every word outside the dictionary.
    word = np.array([int(END), *(w for w, _ in top)], np.int64).view(np.uint64)
    count = np.array([0, ends, *(n for _, n in top)], np.int64)
    order = np.argsort(word)
    # Rows that repeat an id are told apart by a number given once, before the table is written.
    coded = write_table(
        rows.mapInArrow(
            _encode(word[order], order + 1), f"id {kind}, trains boolean, ids binary, rare array<long>"
        ).withColumn("row", F.monotonically_increasing_id()),
        job_dir(spark, "coded-texts"),
    )

    # Class 0 is for words never seen in training, class 1 the end of a text; the clusters follow.
    size, core, width = len(count), min(core, max(len(count) - 2, 0)), classes + 2
    of = np.zeros(size, np.int64)
    of[1] = 1

    def inner(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        use = (a >= 2) & (b >= 2) & (a < core + 2) & (b < core + 2)
        return (a[use] - 2) * core + b[use] - 2

    pairs = _sum_cells(coded, inner, core * core).reshape(core, core).astype(float)
    of[2 : core + 2] = exchange(pairs, classes) + 2
    known = of.copy()

    def around(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.concatenate([b * 2 * width + known[a], a * 2 * width + width + known[b]])

    near = _sum_cells(coded, around, size * 2 * width).reshape(size, 2, width)
    member = np.eye(classes)[of[2 : core + 2] - 2]
    table = member.T @ pairs @ member + 0.5
    tie = np.log(table * table.sum() / table.sum(1, keepdims=True) / table.sum(0))
    of[core + 2 :] = _best_class(near[core + 2 :], tie)
    rare = write_table(_class_rare_words(coded, known, tie, width), job_dir(spark, "rare-word-classes"))

    # The words outside the dictionary meet their classes and counts.  A place and the
    # class there go into one number, so that sorting gives the classes in the order of the text.
    place = F.col("pos").cast("long") * 65_536 + F.coalesce("class", F.lit(0))
    met = (
        coded.select("row", F.posexplode("rare").alias("pos", "word"))
        .join(rare, "word", "left")
        .groupBy("row")
        .agg(
            F.sort_array(F.collect_list(place)).alias("places"),
            F.count("n").alias("rare_known"),
            F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.1)).alias("rare_log"),
        )
    )
    shared = spark.sparkContext.broadcast((of, count))

    def classify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Texts as 16-bit class numbers, with what the dictionary's words themselves add to the scores."""
        of, count = shared.value
        for batch in batches:
            texts = batch.column("ids").to_pylist()
            if not texts:
                continue
            n = np.array([len(t) // 2 for t in texts])
            stream = np.frombuffer(b"".join(texts), "<u2").astype(np.int64)
            stop = np.cumsum(n)
            group, seen, inside = of[stream], count[stream], stream > 0
            group[~inside] = batch.column("places").flatten().to_numpy() % 65_536
            raw = group.astype("<u2").tobytes()
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"), batch.column("trains"), pa.array(n),
                    pa.array([raw[2 * (b - c) : 2 * b] for b, c in zip(stop.tolist(), n.tolist(), strict=True)]),
                    batch.column("rare_known"), batch.column("rare_log"),
                    pa.array(np.add.reduceat((seen > 0).astype(np.int64), stop - n)),
                    pa.array(np.add.reduceat(np.log10(seen + 0.1) * inside, stop - n)),
                ],
                ["id", "trains", "n_tokens", "ids", "rare_known", "rare_log", "n_known", "base"],
            )

    classed = write_table(
        coded.drop("rare").join(met, "row", "left").fillna(0, ["rare_known", "rare_log"]).drop("row").mapInArrow(
            classify,
            f"id {kind}, trains boolean, n_tokens long, ids binary, rare_known long, rare_log double, n_known long, base double",
        ).withColumns({"n_known": F.col("n_known") + F.col("rare_known"), "base": F.col("base") + F.col("rare_log")})
        .drop("rare_known", "rare_log"),
        job_dir(spark, "classed-texts"),
    )
    steps = _sum_cells(classed, lambda a, b: a * width + b, width * width).reshape(width, width)
    step = np.log10((steps + 0.1) / (steps.sum(axis=1, keepdims=True) + 0.1 * width))
    mass, kinds = np.bincount(of, count, width), np.bincount(of, minlength=width)
    for r in rare.groupBy("class").agg(F.sum("n").alias("mass"), F.count("*").alias("kinds")).collect():
        mass[r["class"]] += r["mass"]
        kinds[r["class"]] += r["kinds"]
    share = np.log10(mass + 0.1 * kinds)
    base_share = float(np.log10(total + 0.1 * (distinct + 1)))

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            group = np.frombuffer(b"".join(batch.column("ids").to_pylist()), "<u2").astype(np.int64)
            n = batch.column("n_tokens").to_numpy()
            model = np.add.reduceat(step[np.r_[1, group[:-1]], group] - share[group], np.cumsum(n) - n)
            rest = batch.select(["id", "trains", "n_tokens", "n_known", "base"])
            yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(model)], [*rest.schema.names, "model"])

    weighed = classed.mapInArrow(weigh, f"id {kind}, trains boolean, n_tokens long, n_known long, base double, model double")
    return weighed.select(
        F.col("id").alias(id_col),
        "trains",
        "n_tokens",
        "n_known",
        F.lit(int(total)).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * base_share).alias("base_score"),
        (F.col("model") + F.col("base")).alias("score"),
    )
