"""Counts and scores of texts against plain Python versions, on texts made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from discreet.llm import brown, lines, quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts() -> list[tuple[int, str | None]]:
    """Repeated rows, empty and null texts, repeated lines and symbols among random words."""
    rng = random.Random(3)
    words = ["Ab", "ab", "é#", "dog", "$$", "x", "Zoë", "<p>", "a,b", "5"] + [f"w{i}" for i in range(30)]
    say = lambda n: "".join(rng.choice(words) + rng.choice([" ", " ", "\n", "\t ", " "]) for _ in range(n))
    rows = [(i, say(rng.randint(0, 90))) for i in range(60)]
    rows += [(60, None), (61, ""), (62, " \n\n"), (63, "one line\none line\n\none line"), (64, "a b c a b c"), (64, "a b c a b c")]
    return rows


def test_frequency_scores_equal_their_formula(spark, texts):
    trains = lambda i: i % 4 != 1
    tokens = {i: [w.translate({c: c + 32 for c in range(65, 91)}) for w in WORD.findall(t or "")] + ["\n"] for i, t in texts}
    count = Counter(w for i, _ in texts if trains(i) for w in tokens[i])
    total = sum(count.values())
    docs = spark.createDataFrame(texts, "doc_id int, text string").repartition(5)
    got = brown.score_texts(docs, F.col("doc_id") % 4 != 1, core=10, classes=3).collect()
    assert sorted(r["doc_id"] for r in got) == sorted(i for i, _ in texts)
    for r in got:
        own = tokens[r["doc_id"]]
        base = sum(math.log10((count[w] + 0.1) / (total + 0.1 * (len(count) + 1))) for w in own)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(w in count for w in own), total)
        assert r["base_score"] == pytest.approx(base)


@pytest.mark.parametrize("tasks", [1, 40])
def test_frequent_words_do_not_depend_on_the_number_of_tasks(spark, tasks):
    rng = random.Random(4)
    rows = [(w, rng.choice([1, 1, 1, 2, 3, 50, 51, 900])) for w in range(-300, 300)]
    counted = spark.createDataFrame(rows, "word long, n long").repartition(tasks)
    ranked = sorted(rows, key=lambda r: (-r[1], r[0]))
    for limit in (1, 100, 450, 1000):
        assert brown.frequent_words(counted, limit) == ranked[:limit]


def test_quality_counts_equal_plain_python(spark, texts):
    got = {r["doc_id"]: r for r in quality.score_quality(spark.createDataFrame(texts, "doc_id int, text string")).collect()}
    for i, text in texts:
        words, seen, repeated = WORD.findall(text or ""), set(), 0
        for line in (text or "").split("\n"):
            repeated += bool(WORD.search(line)) and line in seen
            seen.add(line)
        windows = Counter(zip(words, words[1:], words[2:]))
        marked = {j + d for j in range(len(words) - 2) if windows[tuple(words[j : j + 3])] > 1 for d in range(3)}
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), repeated, len(marked))
        assert tuple(got[i][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == want


def test_boilerplate_equals_plain_python(spark, texts):
    rng = random.Random(5)
    menu = [f"menu {i}" for i in range(12)]
    rows = [(i, "\n".join(rng.choices(menu, k=4) + [t or ""]), rng.choice(["big", "big", "big", "small", None])) for i, t in texts]
    rows += [(100, None, "big"), (101, "\n \n", "big"), (102, "menu 1\nmenu 1", "alone")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string")
    cleaned = Counter((r["doc_id"], r["text"], r["n_dropped"]) for r in lines.drop_boilerplate(docs, max_ratio=0.3).collect())
    pages = Counter(site for *_, site in rows)
    holders: dict[tuple, list[int]] = {}
    for i, text, site in rows:
        for line in set((text or "").split("\n")):
            holders.setdefault((site, line), []).append(i)

    def stays(i: int, site: str | None, line: str) -> bool:
        held = holders[site, line]
        return site is None or not line.strip(" ") or len(held) < 2 or len(held) <= 0.3 * pages[site] or i == min(held)

    want = Counter()
    for i, text, site in rows:
        kept = None if text is None else [line for line in text.split("\n") if stays(i, site, line)]
        want[i, None if text is None else "\n".join(kept), 0 if text is None else text.count("\n") + 1 - len(kept)] += 1
    assert cleaned == want
