"""Corpus operators against brute force on small made-up texts."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from discreet.llm import bpe, brown, decontaminate, extract, fm_index, language, lines, minhash, passages, quality, suffix_array
from discreet.llm.components import connected

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, id string, row int"


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made-up texts: copies, near copies, shared passages, and odd ones."""
    rng = random.Random(1)
    words = [a + b for a in "ka lo mi ne pu ré".split() for b in "ta so di fe gu".split()]
    say = lambda n: " ".join(rng.choice(words) for _ in range(n))
    shared, long = say(60), say(300)
    out: dict[int, str | None] = {i: say(rng.randint(5, 200)) for i in range(40)}
    out |= {40 + i: f"{say(20)} {shared}\n{say(20)}" for i in range(8)}
    out |= {50 + i: long.replace(" ", "\n" if i == 2 else " ", 3) + f" {i // 2}" for i in range(6)}
    return out | {60: None, 61: "", 62: " \n\t", 63: "x", 64: "x", 65: "a" * 5000, 66: "12 + 3"}


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en" if i % 2 else "de", f"s{i % 2}", None, 1) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_repeats_are_removed_exactly(docs, texts):
    for cut, size, join, remove in (
        (lambda t: WORD.findall(t), 20, " ", passages.remove_repeated_words),
        (lambda t: [bytes([b]) for b in t.encode()], 100, b"", passages.remove_repeated_bytes),
    ):
        got, seen = {r["doc_id"]: r for r in remove(docs).collect()}, set()
        for i, text in texts.items():
            symbols = cut(text or "")
            gone = [False] * len(symbols)
            for at in range(len(symbols) - size + 1):
                window = tuple(symbols[at : at + size])
                if window in seen:
                    gone[at : at + size] = [True] * size
                seen.add(window)
            kept = join.join(s for s, g in zip(symbols, gone, strict=True) if not g)
            assert bytes(got[i]["kept"]) == (kept.encode() if isinstance(kept, str) else kept)
            assert (got[i]["n_symbols"], got[i]["n_removed"]) == (len(symbols), sum(gone))


def test_indexes_group_equal_windows():
    rng = np.random.default_rng(0)
    for _ in range(50):
        raw, starts, sizes = b"", [], []
        for _ in range(rng.integers(1, 6)):
            starts.append(len(raw))
            sizes.append(int(rng.integers(1, 8)))
            raw += bytes(rng.integers(97, 99, sizes[-1] + 4).astype(np.uint8)) + b" \xff"
        for index in (suffix_array, fm_index):
            at, group = index.equal_windows(np.frombuffer(raw, np.uint8), np.array(starts), np.array(sizes), 5)
            pairs = {(g, raw[a : a + 5]) for a, g in zip(at.tolist(), group.tolist(), strict=True)}
            windows = [raw[a : a + 5] for a in at]
            twice = {(g, w) for g, w in pairs if windows.count(w) > 1}
            assert len({w for _, w in twice}) == len(twice) and len({g for g, _ in pairs}) == len(pairs)


def test_near_duplicates_equal_all_pairs(docs, texts):
    sets = {i: {tuple(w[j : j + 2]) for j in range(max(1, len(w) - 1))} if (w := WORD.findall(t or "")) else set() for i, t in texts.items()}
    root = {i: i for i in texts}
    for a in texts:
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {i: new if r == old else r for i, r in root.items()}
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in minhash.near_duplicates(docs, shingle=2).collect()}
    assert got == {i: (len(sets[i]), root[i], root[i] == i) for i in texts}


def test_near_duplicates_in_a_family_of_shared_words(spark):
    """Two similar texts are found although all they share also stands in many texts unlike them."""
    rng, sets = random.Random(0), []
    while len(sets) < 250:
        new = set(rng.sample(range(32), 20))
        if all(len(new & old) <= 16 for old in sets):
            sets.append(new)
    # In each band that text 210 shares with its near copy, an earlier text stands too.
    sets.append(sets[210] - {3} | {99})
    rows = [(i, " ".join(f"w{w}" for w in sorted(s))) for i, s in enumerate(sets)]
    got = minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle=1)
    assert [(r["doc_id"], r["component_id"]) for r in got.where("not kept").collect()] == [(250, 210)]


def test_benchmark_phrases(spark, docs, texts):
    leak = " ".join(WORD.findall(texts[5] + " " + texts[6])[:14])
    items = spark.createDataFrame([("a", leak), ("b", "X!"), ("c", None), ("d", "not there")], "item_id string, text string")
    got = {r["doc_id"]: r for r in decontaminate.find_benchmark(docs, items).collect()}
    assert got[63]["items"] == got[64]["items"] == ["b"] and got[63]["hits"] == [0]
    assert len(got) == len(texts) and got[60]["words"] == []
    assert "a" in got[5]["items"] or len(WORD.findall(texts[5])) < 10


def test_tokens_equal_the_reference_tokenizer(docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    reference = Tokenizer.from_file(path)
    for r in bpe.encode_texts(docs, path).collect():
        ids = reference.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids
        assert r["ids"] == ids and r["decoded"] == reference.decode(ids, skip_special_tokens=False)
    with open(path, encoding="utf-8") as f:
        codec = bpe.Codec(f.read())
    for text in ("a<|endoftext|> b", "  x\n\n y", "é🙂" * 40, "abcab" * 60):
        ids = np.frombuffer(codec.encode(text), "<u4").tolist()
        assert ids == reference.encode(text, add_special_tokens=False).ids and codec.decode(codec.encode(text)) == text


def test_boilerplate_stays_once_per_site(spark):
    rows = [(i, f"menu\nown {i}", f"s{i % 2}") for i in range(20)] + [(20, None, "s0"), (21, "menu", None)]
    got = {r["doc_id"]: r for r in lines.drop_boilerplate(spark.createDataFrame(rows, "doc_id int, text string, source string")).collect()}
    assert [i for i in range(20) if "menu" in got[i]["text"]] == [0, 1]
    assert got[20]["text"] is None and got[21]["text"] == "menu"


def test_quality_counts_and_votes(spark):
    good = "The plain text says one thing after another and then it ends with a stop."
    rows = [(i, f"{good} Number {i} is here.") for i in range(30)] + [(30 + i, "BUY!! ### $$$ NOW!! *** " * 9) for i in range(9)] + [(50, None)]
    got = {r["doc_id"]: r for r in quality.score_quality(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert all(got[i]["p_good"] > 0.5 for i in range(30)) and all(got[30 + i]["p_good"] < 0.5 for i in range(9))
    assert (got[30]["n_words"], got[30]["n_symbols"], got[30]["n_repeat_words"], got[50]["n_words"]) == (45, 81, 45, 0)


def test_language_held_out_and_undetermined(spark):
    said = {"de": "der die und nicht ich schon werden", "fr": "le la vous être déjà avec pour", "en": "the and with that this have been"}
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choices(said[lang].split(), k=12)), lang) for i, lang in enumerate(list(said) * 30)]
    df = spark.createDataFrame(rows + [(900, None, "de"), (901, "12 !", "de")], "doc_id int, text string, lang string")
    got = language.identify(df, language.train(df.where("doc_id % 3 != 5 and doc_id < 60")), whole_rows=True)
    assert got.where("doc_id >= 60 and doc_id < 900 and lang_pred != row.lang").count() == 0
    assert {r["lang_pred"] for r in got.where("doc_id >= 900").collect()} == {"und"}


def test_class_model_scores(docs, texts):
    got = {r["doc_id"]: r for r in brown.score_texts(docs, F.col("doc_id") % 5 != 0, core=20, classes=4).collect()}
    assert got[60]["n_tokens"] == got[61]["n_tokens"] == 1 and got[63]["score"] == got[64]["score"]
    assert all(r["score"] < 0 and r["n_known"] <= r["n_tokens"] for r in got.values())


def test_class_model_leaves_no_word_out_by_rank(docs):
    """A dictionary that holds a third of the words gives the scores of one that holds them all."""
    few, all_ = (
        {r["doc_id"]: r for r in brown.score_texts(docs, F.col("doc_id") % 5 != 0, core=10, classes=4, **size).collect()}
        for size in ({"dictionary_size": 12}, {})
    )
    for i, r in all_.items():
        assert few[i]["n_known"] == r["n_known"]
        assert (few[i]["score"], few[i]["base_score"]) == pytest.approx((r["score"], r["base_score"]))


def test_pages_lose_everything_but_the_article(spark):
    page = "<body><nav><a href=x>Menu {0}</a></nav><article><h1>Title {0}</h1><p>Fish &amp; chips\n no. {0}<p>End</article><footer>Foot</footer>"
    rows = [(i, "u", page.format(i)) for i in range(40)] + [(40, "u", None), (41, None, "")]
    got = {r["page_id"]: r["text"] for r in extract.extract_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert got == {i: f"Title {i} Fish & chips no. {i} End" for i in range(40)} | {40: "", 41: ""}


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    results = [
        minhash.near_duplicates(none), passages.remove_repeated_words(none), quality.score_quality(none), lines.drop_boilerplate(none),
        language.identify(none, language.train(none)), brown.score_texts(none, F.lit(True)), extract.extract_text(none, "doc_id", "id", "text"),
        decontaminate.find_benchmark(none, none.select(F.col("id").alias("item_id"), "text")),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_components_equal_union_find(spark):
    rng = random.Random(5)
    chain = [(i, i + 1) for i in range(60)]
    links = chain + [(rng.randrange(100, 200), rng.randrange(100, 200)) for _ in range(70)] + [(300, 300), (0, 1)]
    parent = {x: x for pair in links for x in pair}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    found = connected(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(found) == len({row.node for row in found})
    assert {row.node: row.component for row in found} == {x: root(x) for x in parent if root(x) != x}
