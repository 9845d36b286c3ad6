"""Readers and writers: delimited files, hierarchies and data dictionaries."""

from __future__ import annotations

import tempfile

from discreet.sources.delimited import NA_TOKENS, scan_delimited, write_delimited
from discreet.sources.hierarchy import (
    build_star_hierarchy,
    load_hierarchy,
    read_hierarchy,
    read_star_hierarchy_folder,
    uncovered_values,
    write_hierarchy,
    write_hierarchy_lines,
)


def test_delimited_na_tokens_and_types(spark):
    folder = tempfile.mkdtemp(prefix="tsv-")
    path = f"{folder}/survey.tsv"
    lines = [" id \tage\tscore\tnote"]
    for i, token in enumerate(NA_TOKENS):
        lines.append(f"{i}\t{token}\t{i}.5\tx{i}")
    lines.append("99\t42\t1e3\tNA")
    open(path, "w").write("\n".join(lines) + "\n")
    df = scan_delimited(spark, path)
    types = dict(df.dtypes)
    assert types[" id "] == "int" and types["age"] == "int" and types["score"] == "double"
    rows = df.collect()
    assert sum(r["age"] is None for r in rows) == len(NA_TOKENS)
    assert rows[-1]["note"] is None


def test_delimited_free_text_round_trip(spark, tmp_path):
    said = ['a "quoted" word', 'ends with "', "a\ttab", "two\nlines", "back\\slash", 'both \\" of them']
    write_delimited(spark.createDataFrame(list(enumerate(said)), "i int, said string"), f"{tmp_path}/said.tsv")
    assert dict(scan_delimited(spark, f"{tmp_path}/said.tsv", multi_line=True).collect()) == dict(enumerate(said))


def test_hierarchy_round_trip(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (1, "b")], "age int, sex string")
    h = build_star_hierarchy(df, ["age", "sex"])
    folder = tempfile.mkdtemp(prefix="hier-") + "/h"
    write_hierarchy(h, folder)
    back = read_star_hierarchy_folder(spark, folder)
    got = {(r["attribute"], r["value"], r["level"], r["label"]) for r in back.collect()}
    assert ("age", "1", 1, "*") in got and ("sex", None, 1, "*") in got and ("sex", "a", 0, "a") in got
    assert len([g for g in got if g[2] == 1]) == 5


def test_hierarchy_files_keep_labels_with_commas(spark, tmp_path):
    lines = [("AGE", "7", ["5, 6 or 7", 'a "child"', "*"]), ("AGE", "7", ["5, 6 or 7", 'a "child"', "*"]), ("SEX", "1", ["*"])]
    schema = "attribute string, value string, levels array<string>"
    write_hierarchy_lines(spark.createDataFrame(lines, schema), f"{tmp_path}/h")
    read = read_hierarchy(spark, {c: f"{tmp_path}/h/attribute={c}" for c in ("AGE", "SEX")})
    assert sorted(map(tuple, read.collect())) == sorted(map(tuple, load_hierarchy(spark.createDataFrame(lines, schema)).collect()))
    people = spark.createDataFrame([(7,), (7,), (8,), (None,)], "AGE int")
    gaps = {tuple(r) for r in uncovered_values(people, read, ["AGE"]).collect()}
    assert gaps == {("AGE", "8", 1, 25.0), ("AGE", None, 1, 25.0)}
