"""Benchmark passages against a search at every place; all texts are made up."""

from __future__ import annotations

import random
import re

from discreet.llm import decontaminate

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {i: i + 32 for i in range(65, 91)}
words = lambda text: WORD.findall((text or "").translate(LOWER))


def test_exact_passages_equal_brute_force(spark):
    rng = random.Random(9)
    say = lambda n: " ".join(rng.choices(["a", "B", "c-d", "é1", "f.", "g"], k=n))
    items = {f"i{i}": say(rng.choice([1, 3, 9, 10, 12, 30])) for i in range(12)} | {"none": None, "blank": "?", "one": "a a a a a a a a a a a a"}
    texts = [say(rng.randrange(60)) for _ in range(60)] + [f"{say(9)} {t} {say(5)}" for t in items.values()]
    texts += [None, "", "!", "a " * 3000, texts[0]]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, words string")
    table = spark.createDataFrame(list(items.items()), "item_id string, text string")
    got = {r["doc_id"]: r for r in decontaminate.find_benchmark(docs, table).collect()}
    assert set(got) == set(range(len(texts)))
    for i, text in enumerate(texts):
        doc, hits, found = words(text), set(), set()
        for name, item in items.items():
            item = words(item)
            size = min(len(item), 10)
            for window in {tuple(item[j : j + size]) for j in range(len(item) - size + 1)} if item else ():
                at = [j for j in range(len(doc) - size + 1) if tuple(doc[j : j + size]) == window]
                hits.update(j + n for j in at for n in range(size))
                found.update([name] * bool(at))
        assert (got[i]["words"], got[i]["hits"], got[i]["items"]) == (doc, sorted(hits), sorted(found))


def test_changed_passages_are_near(spark):
    item = "red fox runs over the cold hill at early dawn today"
    texts = {
        0: f"so {item} again",  # as it is
        1: item.replace("cold", "very cold").replace("early", "late"),  # a word more, a word changed
        2: "red fox some other words that say nothing at all here",  # two of its words in place
        3: "the hill is early, early, early",
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id int, text string")
    got = {r["doc_id"]: r for r in decontaminate.find_benchmark(docs, spark.createDataFrame([("q", item)], "item_id string, text string")).collect()}
    assert [got[i]["items"] for i in range(4)] == [["q"], [], [], []]
    assert [got[i]["near_items"] for i in range(4)] == [[], ["q"], [], []]
