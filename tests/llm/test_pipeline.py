"""The corpus pipeline from end to end, on made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline


def test_every_stage_takes_effect(spark, tmp_path):
    rng = random.Random(12)
    said = {"en": "the and with that this have been from they were", "de": "der die und nicht ich schon werden auch sein hatte"}
    say = lambda lang, n: " ".join(rng.choice(said[lang].split()) + str(rng.randrange(900)) * (rng.random() < 0.4) for _ in range(n))
    menu, exam = "Home News Shop Contact", say("en", 14)
    rows = [(i, f"{menu}\n{say(lang, 80)}", lang, f"s{i % 2}") for i, lang in enumerate(["en", "de"] * 15)]
    rows += [
        (30, rows[4][1], "en", "s0"),  # a copy
        (31, rows[5][1] + " noch", None, "s1"),  # nearly one, without its language
        (32, f"{say('en', 30)} {exam} {say('en', 30)}", "en", "s0"),  # holds the benchmark item
        (33, "12 + 3", "en", "s0"), (34, None, "de", "s1"),  # no language
        (35, say("de", 60), None, None),  # language and source missing
    ]
    docs = spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("q", exam)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = {r["doc_id"]: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(got) == {*range(30), 35}
    assert [i for i in got if menu in got[i]["decoded"]] == [0, 1]
    assert got[35]["lang"] == "de" and got[35]["source"] is None
    assert all(r["n_tokens"] == len(r["ids"]) > 0 for r in got.values())
