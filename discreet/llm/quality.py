"""Quality filtering by weak supervision.

Heuristic rules read counts of a text and vote "good" (1), "bad" (-1) or
abstain (0).  No rule decides alone and none needs labels: expectation
maximisation estimates how often each rule casts each vote on good and on
bad texts, from the agreement of the rules over the whole corpus, and turns
a text's votes into a posterior probability of good quality.

The model is fitted on the table of vote patterns (at most 3 ** rules rows,
whatever the size of the corpus), the only thing that reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from discreet.llm import kernels as k
from discreet.session import job_dir
from discreet.sources.tables import write_table

_COUNTS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_letters", "n_capitals", "n_marks", "n_bare", "n_loud",
)

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_CAPITAL = np.zeros(256, bool)
_CAPITAL[65:91] = True
_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True
_MARK = ~(_LETTER | _DIGIT | k.SPACE)


def text_counts(batches: Iterable[pa.RecordBatch], id_col: str) -> Iterator[pa.RecordBatch]:
    """The counts that the rules read, for every text of the batches."""
    for rows, data, at in k.blocks(batches, "text"):
        n = rows.num_rows
        word, start, end, doc = k.words(data, at)
        n_words = k.counts(doc, n)
        heads = np.r_[0, np.cumsum((data & 0xC0) != 0x80)]
        letters = np.r_[0, np.cumsum(_LETTER[data])]
        # Three-word windows found again in the same text mark all their words.
        three = np.flatnonzero(doc[2:] == doc[:-2]) if len(doc) > 2 else np.zeros(0, np.int64)
        again, before = k.repeats(doc[three], k.ranges(k.prefix(word), three, three + 3))
        hit, marked = three[again | before], np.zeros(len(doc), bool)
        for i in range(3):
            marked[hit + i] = True
        # Lines: runs between line feeds that hold a word.
        l_start, l_end, l_doc = k.runs(data != 10, at)
        full = np.searchsorted(start, l_end) > np.searchsorted(start, l_start)
        l_start, l_end, l_doc = l_start[full], l_end[full], l_doc[full]
        _, old = k.repeats(l_doc, k.ranges(k.prefix(k.codes(data)), l_start, l_end))
        total = lambda flags: np.diff(np.r_[0, np.cumsum(flags)][at])
        last = data[end - 1] if len(end) else np.zeros(0, np.uint8)
        values = (
            n_words,
            k.counts(doc, n, heads[end] - heads[start]),
            total(_SYMBOL[data]),
            k.counts(l_doc[old], n),
            k.counts(doc[marked], n),
            k.counts(l_doc, n),
            total(_LETTER[data]),
            total(_CAPITAL[data]),
            total(_MARK[data]),
            k.counts(doc[letters[end] == letters[start]], n),
            k.counts(doc[_MARK[last] & (last != ord(".")) & (last != ord(","))], n),
        )
        yield pa.RecordBatch.from_arrays(
            [rows.column(id_col), *(pa.array(v.astype(np.int64)) for v in values)], [id_col, *_COUNTS]
        )


def _vote(value: Column, good_to: float, bad_from: float) -> Column:
    """1 up to ``good_to``, -1 from ``bad_from``, 0 (abstain) between and without a value."""
    return F.when(value >= bad_from, -1).when(value <= good_to, 1).otherwise(0)


def rules() -> dict[str, Column]:
    """The votes, as expressions over the counts."""
    share = lambda a, b: F.try_divide(F.col(a), F.col(b))
    size = share("word_chars", "n_words")
    return {
        "symbols": _vote(share("n_symbols", "n_words"), 0.02, 0.2),
        "marks": _vote(share("n_marks", "word_chars"), 0.08, 0.15),
        "bare_words": _vote(share("n_bare", "n_words"), 0.02, 0.2),
        "loud_words": _vote(share("n_loud", "n_words"), 0.05, 0.3),
        "capitals": _vote(share("n_capitals", "n_letters"), 0.1, 0.4),
        "repeated_lines": _vote(share("n_dup_lines", "n_lines"), 0.05, 0.3),
        "repeated_words": _vote(share("n_repeat_words", "n_words"), 0.1, 0.35),
        "word_length": F.when(size.between(3, 11), 1).when(size.isNotNull(), -1).otherwise(0),
    }


def fit_votes(votes: np.ndarray, weight: np.ndarray, steps: int = 100) -> tuple[float, np.ndarray]:
    """Expectation maximisation over distinct vote patterns.

    ``votes`` has a row of -1, 0, 1 for each pattern and ``weight`` its number
    of texts.  Returns the log odds of good before any vote, and for each rule
    the log ratio that its votes -1, 0, 1 add.  Starts from "bad where any
    rule objects", which also fixes which of the two classes is the good one.
    """
    one_hot = np.stack([votes == v for v in (-1, 0, 1)], axis=2).astype(float)
    good = np.where((votes < 0).any(axis=1), 0.1, 0.9)
    prior, ratio = 0.0, np.zeros((votes.shape[1], 3))
    for _ in range(steps):
        by_class = []
        for p in (good, 1 - good):
            seen = np.einsum("p,prv->rv", p * weight, one_hot) + 1.0
            by_class.append(np.log(seen / seen.sum(axis=1, keepdims=True)))
        prior = float(np.log((good @ weight + 1) / ((1 - good) @ weight + 1)))
        ratio = by_class[0] - by_class[1]
        # A vote is never evidence for the other side.
        ratio[:, 0], ratio[:, 2] = np.minimum(ratio[:, 0], 0), np.maximum(ratio[:, 2], 0)
        odds = prior + np.einsum("prv,rv->p", one_hot, ratio)
        new = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
        if np.abs(new - good).max(initial=0) < 1e-6:
            break
        good = new
    return prior, ratio


def score_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts, votes and posterior quality of every text.

    Returns ``id_col``, the counts, one vote per rule (``vote_*``) and
    ``p_good``.  A null text counts as empty; without words the rules abstain
    and ``p_good`` is the corpus' prior.  Repeated rows are scored each by
    itself; an empty table gives an empty result.  Other columns of ``docs``
    are not read, so their names cannot clash.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, " + ", ".join(f"{c} long" for c in _COUNTS)
    counted = rows.mapInArrow(lambda batches: text_counts(batches, "id"), schema)
    voted = write_table(
        counted.select("*", *(v.cast("byte").alias(f"vote_{r}") for r, v in rules().items())),
        job_dir(spark, "quality-votes"),
    )
    names = [f"vote_{r}" for r in rules()]
    patterns = voted.groupBy(*names).count().collect()  # at most 3 ** len(names) rows
    table = np.array([tuple(r) for r in patterns], dtype=np.int64).reshape(-1, len(names) + 1)
    prior, ratio = fit_votes(table[:, :-1], table[:, -1].astype(float))
    odds = reduce(
        lambda a, b: a + b,
        (
            F.when(F.col(c) < 0, float(r[0])).when(F.col(c) > 0, float(r[2])).otherwise(float(r[1]))
            for c, r in zip(names, ratio, strict=True)
        ),
    )
    return voted.withColumn("p_good", 1 / (1 + F.exp(-(odds + prior)))).withColumnRenamed("id", id_col)
