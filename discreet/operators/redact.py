"""Redaction of free text by how many people use each word.

A word that few people wrote (a name, a rare medicine, a place) can identify
them; words that many people share can't.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from discreet.operators.dedup import KEY
from discreet.session import job_dir
from discreet.sources.tables import write_table

#: Characters of a word: letters, combining marks and decimal digits.
WORD = r"\p{L}\p{M}\p{Nd}"


def redact_rare_words(answers: DataFrame, k: int, key: str = KEY) -> DataFrame:
    """Blank every word that fewer than ``k`` people used in answers to the same question.

    ``answers`` has ``key``, ``question`` and ``text`` (not NULL).  Words
    compare in lower case.  Returns a row for each row, with each rare word
    replaced by one ``*`` and their number as ``hidden``; the rest of the text
    stays as it is.  Answers without ``key`` are redacted too, but count for
    nobody.

    Only texts that hold a rare word are listed and joined back, and few
    people share such a text, so a frequent answer is no hot key there.
    """
    # A text counts once, however many people gave it.
    texts = answers.select("question", "text").distinct()
    found = F.array_distinct(F.transform(F.regexp_extract_all("text", F.lit(f"([{WORD}]+)")), F.lower))
    words = lambda df: df.select("*", F.explode(found).alias("word"))
    users = words(answers.where(F.col(key).isNotNull())).groupBy("question", "word").agg(F.count_distinct(key).alias("users"))
    common = write_table(users.where(F.col("users") >= k).select("question", "word"), job_dir(answers.sparkSession, "common-words"))
    rare = words(texts).join(common, ["question", "word"], "left_anti").groupBy("question", "text").agg(F.collect_set("word").alias("rare"))
    parts = F.regexp_extract_all("text", F.lit(f"([{WORD}]+|[^{WORD}]+)"))
    is_rare = lambda part: F.array_contains("rare", F.lower(part))
    redacted = F.array_join(F.transform(parts, lambda p: F.when(is_rare(p), "*").otherwise(p)), "")
    return answers.join(rare, ["question", "text"], "left").select(
        key,
        "question",
        F.when(F.col("rare").isNull(), F.col("text")).otherwise(redacted).alias("text"),
        F.when(F.col("rare").isNull(), 0).otherwise(F.size(F.filter(parts, is_rare))).alias("hidden"),
    )
