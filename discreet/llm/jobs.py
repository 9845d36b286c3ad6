"""Corpus-preparation jobs over the tables of a data folder.

Each job is a function ``(spark, data_dir) -> DataFrame`` that applies one
operator to its whole table and returns one row per input row.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from discreet.llm import bpe, brown, credentials, decontaminate, divergence, extract, language, lines, minhash, passages, quality
from discreet.sources.tables import read_table


def fold(parts: int) -> Column:
    """The fold 0 .. parts - 1 of a document, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep or reject every document by the posterior of its rule votes, after a hard minimum."""
    scored = quality.score_quality(read_table(spark, data_dir, "documents"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return scored.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (F.col("p_good") >= 0.5)).alias("kept"), "p_good",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language; a quarter of the documents is held out of training."""
    docs = read_table(spark, data_dir, "documents")
    model = language.train(docs.where(fold(4) != 2))
    found = language.identify(docs, model)
    return found.select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score")


def site_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that its source repeats on over a tenth of its documents."""
    cleaned = lines.drop_boilerplate(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "source", "text", "n_lines", "n_dropped")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text decoded from them."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return bpe.encode_texts(read_table(spark, data_dir, "documents"), vocabulary, digests=True)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose word pairs overlap by 80 % or more; the first of each group is kept."""
    return minhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle=2)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which words of every document repeat ten words of a benchmark item, and which items those are."""
    found = decontaminate.find_benchmark(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    )
    return found.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the bytes of 100-byte strings that stand earlier in the corpus."""
    left = passages.remove_repeated_bytes(read_table(spark, data_dir, "documents"))
    return left.select(
        "doc_id", F.col("n_symbols").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the words of 20-word passages that stand earlier in the corpus."""
    left = passages.remove_repeated_words(read_table(spark, data_dir, "documents"))
    return left.select(
        "doc_id", F.col("n_symbols").alias("n_words"), "n_removed", F.sha2("kept", 256).alias("kept_sha256"), "n_spans"
    )


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document; a tenth of the documents is held out of training."""
    scored = brown.score_texts(read_table(spark, data_dir, "documents"), fold(10) != 0)
    return scored.select(
        "doc_id", (~F.col("trains")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every web page."""
    found = extract.extract_text(read_table(spark, data_dir, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def secret_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of the marked kinds, and all places as kind:start:end."""
    found = credentials.find_secrets(read_table(spark, data_dir, "documents"))
    kinds = ("assign", "access", "hex", "random")

    def joined(kinds: tuple[str, ...]) -> Column:
        """All places of some kinds, by start and then by kind as listed."""
        order = {kind: F.lit(i) for i, kind in enumerate(kinds)}
        ordered = lambda kind: F.transform(kind, lambda s: F.struct(s["start"], order[kind].alias("kind"), s["end"]))
        name = lambda i: F.element_at(F.array(*map(F.lit, kinds)), i + 1)
        spans = F.sort_array(F.concat(*map(ordered, kinds)))
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name(s["kind"]), s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in kinds[:3]),
        F.sha2(joined(kinds[:3]), 256).alias("base_sha256"),
        joined(kinds).alias("spans"),
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language lie apart in their words, and which words mark each source."""
    return divergence.compare_sources(read_table(spark, data_dir, "documents"))
