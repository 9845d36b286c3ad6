"""Blocks and texts of unusual pages, all made up for the tests."""

from __future__ import annotations

import pytest

from discreet.llm import extract

END = "<p>The end of it"


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        (f"<body><button-group>Old</button-group><title-card>New</title-card>{END}", ["Old", "New"]),
        (f"<head><title>T</title><meta charset=utf8><p>Early{END}", ["Early"]),
        (f"<script>var x = '<body class=y>'; go()</script><p>Early{END}", ["Early"]),
        (f"<style>p {{}}</style><p>One <button>press</button>and <svg><path d=1 /><text>no</text></svg>two{END}", ["One and two"]),
        (f"<div>A <select><option>B<option>C</div>{END}", ["A"]),
        (f"<div><p>A <button>B</p></div>{END}", ["A"]),
        (f"</button>A<template><p>B</template>{END}", ["A"]),
        (f"<!-- <p>no --><textarea><p>no</textarea>yes{END}", ["yes"]),
    ],
)
def test_blocks_lose_no_text(page, texts):
    assert [text for _, text, _ in extract.leaf_blocks(page)] == [*texts, "The end of it"]


def test_pages_without_marked_articles(spark):
    """Menus and footers go even if no page of the corpus marks its article."""
    story = "The river rose all night and by the morning it stood in the market. " * 2
    page = (
        "<body><div class=header><h1>Paper</h1></div><ul class=nav><li><a href=a>Home</a><li><a href=b>City</a></ul>"
        f"<div class=content><h1>High water in town</h1><p>{{0}} {story}</p><p>{story}</p><p>{story}</p></div>"
        "<div class=comments><p>Nice one</p></div><div class=footer><p>All rights</p></div>"
    )
    rows = spark.createDataFrame([(i, "u", page.format(i)) for i in range(30)], "page_id int, url string, html string")
    for r in extract.extract_text(rows).collect():
        assert r["text"].count("river") == 6 and not {"Home", "Nice", "rights"} & set(r["text"].split())


@pytest.mark.parametrize("parts", [1, 40])
def test_sample_does_not_grow_with_partitions(spark, parts, monkeypatch):
    """Few more rows than the sample may reach the sort that sends rows of every task to the driver."""
    seen = []
    monkeypatch.setattr(extract, "train_labeller", lambda pages: seen.append(sorted(pages)) or [])
    rows = spark.range(4000).selectExpr("id page_id", "'u' url", "concat('<p>', id) html").repartition(parts)
    extract.extract_text(rows, sample=20)
    assert len(seen[0]) == 20
    monkeypatch.undo()
    first = sorted(rows.orderBy("page_id").collect(), key=lambda r: r["page_id"])
    draw = {r["html"]: r["d"] for r in rows.selectExpr("html", "xxhash64(url, page_id) d").collect()}
    assert seen[0] == sorted(sorted((r["html"] for r in first), key=draw.get)[:20])
