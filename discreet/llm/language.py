"""Language identification by hierarchical discrimination.

A text first gets its language family, then one-versus-one linear support
vector machines separate the related languages inside that family.  All
models read the same features, hashed byte trigrams and tetragrams of the
lower-cased text, as relative frequencies over the whole text.  A model is
one column of a weight table, so scoring looks up and sums weights per byte.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from discreet.llm import kernels as k

#: Family of each ISO 639-1 language code; a language not named is a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "uralic": "et fi hu",
    "turkic": "az kk ky tr tt uz",
    "semitic": "am ar he mt",
    "indic": "as bn gu hi mr ne or pa si ur",
}

#: Hash buckets of the features.
BUCKETS = 1 << 12


def family_of(lang: str) -> str:
    return next((f for f, langs in FAMILIES.items() if lang in langs.split()), lang)


def features(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature buckets of each byte position: one for its trigram, one for its tetragram.

    Positions whose gram would cross a text's end fall in bucket 0.
    """
    low = k.FOLD[data].astype(np.uint32)
    low[k.SPACE[data]] = 32
    out = []
    for size in (3, 4):
        gram = np.zeros(len(low), np.uint32)
        for i in range(size):
            gram[: max(len(low) - i, 0)] += low[i:] * np.uint32(pow(0x01000193, i + 1, 2**32))
        gram ^= gram >> np.uint32(15)
        gram *= np.uint32(0x85EBCA6B + 2 * size)
        bucket = (gram >> np.uint32(20)).astype(np.int64)
        left = at[1:][np.searchsorted(at, np.arange(len(low)), "right") - 1] - np.arange(len(low))
        bucket[left < size] = 0
        out.append(bucket)
    return out[0], out[1]


def profile(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Relative feature frequencies of each text, one row per text."""
    rows = np.zeros((len(at) - 1, BUCKETS), np.float32)
    for i, (start, end) in enumerate(zip(at[:-1], at[1:], strict=True)):
        for f in features(data[start:end], np.array([0, end - start])):
            rows[i] += np.bincount(f, minlength=BUCKETS) / max(end - start, 1)
    return rows


def fit_svm(x: np.ndarray, y: np.ndarray, steps: int = 300, penalty: float = 1e-5) -> tuple[np.ndarray, float]:
    """Linear support vector machine with squared hinge loss; ``y`` holds -1 and 1.

    Classes weigh the same whatever their size.
    """
    scale = np.float32(1 / max(float(np.sqrt((x * x).sum(axis=1).mean())), 1e-9))
    x = x * scale
    share = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1)).astype(np.float32)
    w, bias = np.zeros(x.shape[1], np.float32), 0.0
    m, v = np.zeros(len(w) + 1), np.zeros(len(w) + 1)
    for step in range(1, steps + 1):
        slack = np.maximum(0, 1 - y * (x @ w + bias))
        pull = (-2 * share * y * slack).astype(np.float32)
        g = np.append(x.T @ pull + 2 * penalty * w, pull.sum())
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        move = 0.05 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        w, bias = w - move[:-1].astype(np.float32), bias - move[-1]
    return w * scale, float(bias)


@dataclass(frozen=True)
class Model:
    """``weights`` has a column for each machine: families one against one, then languages."""

    families: list[str]
    languages: dict[str, list[str]]
    duels: list[tuple[str, str]]
    weights: np.ndarray
    biases: np.ndarray


def fit(texts: list[str], langs: list[str]) -> Model:
    """Fit the machines on labelled texts, each also cut into short pieces.

    The pieces teach the machines what texts of a few words look like.
    """
    pieces, names = [], []
    for text, lang in zip(texts, langs, strict=True):
        raw = text.encode()
        for piece in (raw, raw[:40], raw[len(raw) // 2 :][:120]):
            if piece:
                pieces.append(piece)
                names.append(lang)
    at = np.r_[0, np.cumsum([len(p) for p in pieces])].astype(np.int64)
    x = profile(np.frombuffer(b"".join(pieces), np.uint8), at)
    lang, fam = np.array(names), np.array([family_of(n) for n in names])
    families = sorted(set(fam))
    languages = {f: sorted(set(lang[fam == f])) for f in families}
    machines = [(a, b, fam) for a, b in combinations(families, 2)]
    machines += [(a, b, lang) for f in families for a, b in combinations(languages[f], 2)]
    columns, biases = [], []
    for a, b, of in machines:
        rows = (of == a) | (of == b)
        w, bias = fit_svm(x[rows], np.where(of[rows] == a, 1.0, -1.0).astype(np.float32))
        columns.append(w)
        biases.append(bias)
    return Model(
        families,
        languages,
        [(a, b) for a, b, _ in machines],
        np.stack(columns, axis=1) if columns else np.zeros((BUCKETS, 0), np.float32),
        np.array(biases),
    )


def _winner(names: list[str], duels: list[tuple[str, str]], margin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The name that wins most duels, by summed confidence, and its mean confidence."""
    n = len(margin)
    if len(names) == 1:
        return np.zeros(n, np.int64), np.ones(n)
    total = np.zeros((n, len(names)))
    for a, b in combinations(names, 2):
        p = 1 / (1 + np.exp(-4 * np.clip(margin[:, duels.index((a, b))], -20, 20)))
        total[:, names.index(a)] += p
        total[:, names.index(b)] += 1 - p
    best = total.argmax(axis=1)
    return best, total[np.arange(n), best] / (len(names) - 1)


def predict(model: Model, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Language and confidence (0 to 1) of each text."""
    n, full = len(at) - 1, np.flatnonzero(at[1:] > at[:-1])
    margin = np.tile(model.biases, (n, 1))
    if len(full):
        tri, tetra = features(data, at)
        for j in range(len(model.duels)):
            w = np.ascontiguousarray(model.weights[:, j])
            margin[full, j] += np.add.reduceat(w[tri] + w[tetra], at[:-1][full], dtype=np.float64) / np.diff(at)[full]
    fam, sure = _winner(model.families, model.duels, margin)
    lang, score = np.full(n, "und", object), np.zeros(n)
    for i, f in enumerate(model.families):
        rows = np.flatnonzero(fam == i)
        best, conf = _winner(model.languages[f], model.duels, margin[rows])
        lang[rows] = np.array(model.languages[f], object)[best]
        score[rows] = sure[rows] * conf
    return lang, score


def train(labelled: DataFrame, per_language: int = 300, text_col: str = "text", lang_col: str = "lang") -> Model:
    """Fit on a bounded sample of labelled rows: about ``per_language`` texts of each language.

    The sample keeps a text when its hash falls below the share that its
    language needs.  Rows without text, letter or language are no examples.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    rows = rows.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    totals = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not totals:
        return Model([], {}, [], np.zeros((BUCKETS, 0), np.float32), np.zeros(0))
    share: Column = F.lit(0.0)
    for lang, n in totals.items():
        share = F.when(F.col("lang") == lang, min(1.0, per_language / n)).otherwise(share)
    point = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    sample = rows.where(point < share).collect()
    for lang in sorted(set(totals) - {r["lang"] for r in sample}):  # all its few texts missed the draw
        sample += rows.where(F.col("lang") == lang).limit(5).collect()
    return fit([r["text"] for r in sample], [r["lang"] for r in sample])


def identify(
    docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text", whole_rows: bool = False
) -> DataFrame:
    """``id_col``, ``lang_pred`` and ``score`` (0 to 1) for every text.

    With ``whole_rows`` the column ``row`` holds each input row as a struct.

    Reads whole texts.  A text that is null or has no letter, and every text
    if the model knows no language, is ``und`` with score 0.  Repeated rows
    are judged each by itself; an empty table gives an empty result.
    """
    row = [F.struct(*(docs[c] for c in docs.columns)).alias("row")] if whole_rows else []
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), *row)
    rows = rows.withColumn("letters", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    kind = rows.schema["id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machines = Model(**shared.value)
        for part, data, at in k.blocks(batches, "text"):
            lang, score = np.full(part.num_rows, "und", object), np.zeros(part.num_rows)
            if machines.families:
                lang, score = predict(machines, data, at)
            blank = ~part.column("letters").to_numpy(zero_copy_only=False)
            lang[blank], score[blank] = "und", 0.0
            values = [part.column("id"), pa.array(lang, pa.string()), pa.array(score)]
            values += [part.column("row")] if whole_rows else []
            yield pa.RecordBatch.from_arrays(values, ["id", "lang_pred", "score", "row"][: len(values)])

    more = f", row {rows.schema['row'].dataType.simpleString()}" if whole_rows else ""
    found = rows.mapInArrow(judge, f"id {kind}, lang_pred string, score double" + more)
    return found.withColumnRenamed("id", id_col)
