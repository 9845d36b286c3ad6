"""Source divergence against whole-number arithmetic in Python, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa

from discreet.llm import divergence

WORD = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def expected(docs: list[tuple], min_docs: int, top: int) -> Counter:
    spread, said = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in docs:
        words = [w.translate(LOWER) for w in WORD.findall(text or "")]
        spread[lang or ""].update(set(words))
        said[lang or "", source or ""].update(words)
    distance, out = lambda a, b: (a - b) ** 2 // (a + b), Counter()
    for lang, words in spread.items():
        kept = [w for w, n in words.items() if n >= min_docs]

        def shares(counts: Counter, kept=kept) -> dict[str, int]:
            total = sum(counts[w] for w in kept)
            return {w: 1 + 10**9 * (counts[w] + 2) // (total + 2 * len(kept)) for w in kept}

        own = {source: shares(counts) for (of, source), counts in said.items() if of == lang}
        whole = shares(sum((counts for (of, _), counts in said.items() if of == lang), Counter()))
        for source, p in own.items():
            pairs = [(-sum(distance(p[w], q[w]) for w in kept), other) for other, q in own.items() if other != source]
            marks = [(-distance(p[w], whole[w]), w) for w in kept if said[lang, source][w] and p[w] > whole[w]]
            for part, found, last in (("pair", pairs, None), ("term", marks, top)):
                ranked = sorted(found, key=lambda x: (x[0], x[1].encode()))[:last]
                out.update((lang, source, part, item, -value, i + 1) for i, (value, item) in enumerate(ranked))
    return out


def test_sources_differ_by_exact_sums(spark):
    rng = random.Random(6)
    syllables = "ka lo mi né pu ß 語".split()
    words = ["".join(rng.choices(syllables, k=rng.choice([1, 2, 3, 9]))) for _ in range(60)] + ["Ka", "x" * 70, "x" * 70 + "y"]
    docs = [
        (rng.choice(["en", "de"]), f"s{rng.randrange(4)}", ", ".join(rng.choices(words[rng.randrange(20) :], k=rng.randrange(1, 60))))
        for _ in range(300)
    ]
    docs += [(None, None, "only here"), ("fr", "s1", None), ("fr", "s2", "12 !"), ("en", None, "KA ka"), *docs[:5]]
    table = spark.createDataFrame([(*d, 1, "t") for d in docs], "lang string, source string, text string, n int, term string")
    got = Counter(tuple(r) for r in divergence.compare_sources(table.repartition(4), min_docs=10, top=5).collect())
    assert got == expected(docs, 10, 5)
    assert divergence.compare_sources(table.limit(0)).count() == 0


def test_words_that_a_source_repeats_are_added_up_before_the_shuffle():
    said = ["lorem ipsum dolor " * 20, "dolor sit"] * 8000  # made up for this test; about 3 MB
    batch = pa.RecordBatch.from_pydict({"lang": ["la"] * 16000, "source": ["s"] * 16000, "text": said})
    found = [row for rows in divergence.count_prefixes([batch], 0, 12, None) for row in rows.to_pylist()]
    assert sorted((r["term"], r["docs"], r["n"]) for r in found) == [
        (b"dolor", 16000, 168000), (b"ipsum", 8000, 160000), (b"lorem", 8000, 160000), (b"sit", 8000, 8000),
    ]
