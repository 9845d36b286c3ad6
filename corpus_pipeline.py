"""From raw documents to token ids: the corpus pipeline.

``run(spark, data_dir)`` applies the stages in order to the table
``documents``.  Every stage is a function ``(spark, docs, data_dir) ->
DataFrame`` over all that the stage before it kept; its result is written as
Parquet in the shared folder and read again, so a lost executor never sends
the job back further than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from discreet.llm import bpe, decontaminate, language, lines, minhash
from discreet.session import job_dir
from discreet.sources.tables import read_table, write_table


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without any recognisable language; name the language where it is missing.

    A null text, or one without letters, has no language.  Repeated rows are judged alike.
    """
    found = language.identify(docs, language.train(docs), whole_rows=True).where("lang_pred != 'und'")
    columns = {c: F.col("row")[c] for c in docs.columns}
    columns["lang"] = F.coalesce(columns["lang"], F.col("lang_pred"))
    return found.select(*(value.alias(c) for c, value in columns.items()))


def without_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the lines that a source repeats on over a tenth of its documents.

    Documents that had nothing else go too: menus alone, and copies that fill a
    tenth of a source.  Documents without a source, and null or empty texts,
    stay as they are.
    """
    cleaned = lines.drop_boilerplate(docs).where((F.col("n_dropped") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates.

    Documents without words are no duplicates and stay.
    """
    copies = minhash.near_duplicates(docs).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item, or a whole shorter item.

    Documents without words stay.
    """
    found = decontaminate.find_benchmark(docs, read_table(spark, data_dir, "benchmark"))
    leaks = found.where(F.size("hits") > 0).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def as_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document with the text that they decode to, its language and its source.

    A null text counts as empty and has no tokens.
    """
    return bpe.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), keep=["lang", "source"])


STAGES = [
    ("language identification", known_language),
    ("line deduplication", without_boilerplate),
    ("near-duplicate removal", without_near_duplicates),
    ("benchmark decontamination", without_benchmarks),
    ("tokenization", as_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, data_dir), job_dir(spark, name.replace(" ", "-")))
    return docs
