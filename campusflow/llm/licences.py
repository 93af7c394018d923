"""Licences in documents, looked up by the digest of their canonical text.

Case, punctuation, line breaks, copyright lines and equivalent spellings do
not count. The digests of a document's whole text, of its paragraphs and of
its lines are joined with those of known licence texts and notices. Longer
texts are also found inside others, however their lines and paragraphs are
broken: where a document has the opening words of one, as much text as that
one has is digested and compared. All steps are Spark's own functions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from campusflow.llm.licence_texts import known_texts
from campusflow.llm.stored import read_columns

#: Known texts of so many words are found anywhere in a document, shorter ones
#: only as a whole line, paragraph or text.
PASSAGE_WORDS = 20
#: Words by which the begin of a passage is known.
OPENING_WORDS = 6

#: Spellings that count as the second one.
EQUIVALENTS = {
    "licence": "license", "sub license": "sublicense", "non infringement": "noninfringement", "merchantibility": "merchantability",
    "favour": "favor", "behaviour": "behavior", "organisation": "organization", "authorised": "authorized",
    "non commercial": "noncommercial", "share alike": "sharealike", "no derivatives": "noderivatives", "copyright owner": "copyright holder",
}


#: A line of canonical text that names who holds the copyright, or reserves all
#: rights: the mark with a (c), a year or a placeholder. Lines of a licence that
#: only begin with the word are none.
COPYRIGHT_LINE = (r"(?m)^(?:(?:portions )?(?:copyright|©)(?: (?:c|©|yyyy|year)(?![^ \n])| ?(?:19|20)\d\d|(?! treaty)[^\n]* (?:19|20)\d\d(?![^ \n]))"
                  r"|c (?:(?:19|20)\d\d|yyyy|year)(?![^ \n])|all rights reserved$)[^\n]*$")


def canonical(text: Column) -> Column:
    """Lower-case words with single spaces. Lines stay apart."""
    text = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\n©]+", " ")
    text = F.replace(F.replace(text, F.lit(" \n"), F.lit("\n")), F.lit("\n "), F.lit("\n"))
    for other, usual in EQUIVALENTS.items():
        text = F.replace(text, F.lit(other), F.lit(usual))
        if " " in other:
            text = F.replace(text, F.lit(other.replace(" ", "\n")), F.lit(f"{usual}\n"))
    return text


def _joined(lines: Column) -> Column:
    return F.array_join(F.filter(F.transform(lines, lambda line: F.trim(line)), lambda line: line != ""), " ")


def digests(text: Column) -> Column:
    """``(part, digest, passage)`` of the whole text, its paragraphs and its
    lines, without copyright lines and without a passage."""
    text = F.regexp_replace(F.ltrim(text), COPYRIGHT_LINE, "")
    lines = F.split(text, "\n")
    paragraphs = F.transform(F.split(text, r"\n[ \n]*\n"), lambda p: _joined(F.split(p, "\n")))

    def of(part: str, texts: Column) -> Column:
        return F.transform(texts, lambda t: F.struct(F.lit(part).alias("part"), F.sha2(t, 256).alias("digest"), t.alias("words")))
    every = F.concat(of("text", F.array(_joined(lines))), of("paragraph", paragraphs), of("line", F.transform(lines, lambda line: F.trim(line))))
    return F.transform(F.filter(every, lambda x: x.words != ""), lambda x: F.struct(x.part.alias("part"), x.digest.alias("digest"), F.lit(None).cast("string").alias("passage")))


def passages(text: Column, known: list[str]) -> Column:
    """``(part, digest, passage)`` of all places that begin like one of the
    ``known`` canonical texts: the digest of the opening words, and the text
    from there on, as long as the longest known one."""
    begins = r"(?<![^ ])(?=(?:" + "|".join(sorted({_opening(words) for words in known})) + ") )"
    # A known text can hold openings itself, so it may lie in several pieces.
    most = max(len(re.findall(begins, f"{words} ")) for words in known)
    longest = max(map(len, known)) + 1
    pieces = F.split(F.concat(F.lit(" "), _joined(F.split(text, "\n")), F.lit(" ")), begins)
    after = F.transform(F.sequence(F.lit(2), F.size(pieces)), lambda k: F.substring(F.array_join(F.slice(pieces, k, F.lit(most)), ""), 1, longest))
    found = F.transform(after, lambda p: F.struct(F.lit("passage").alias("part"), F.sha2(F.substring_index(p, " ", OPENING_WORDS), 256).alias("digest"), p.alias("passage")))
    return F.when(F.size(pieces) > 1, found).otherwise(F.array().cast("array<struct<part:string,digest:string,passage:string>>"))


def _opening(words: str) -> str:
    return " ".join(words.split(" ")[:OPENING_WORDS])


def find_licences(docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, whole_text, licences)``, one row per id of ``docs``: the licence
    that the whole text is, if any, and all that the text holds, sorted.

    ``known`` has columns ``licence`` and ``text`` and is small enough for
    every task to hold. Null and empty texts hold none. Rows that repeat an id
    give one row with what any of them holds, and so do all rows without an
    id. A known text without words is ignored.
    """
    text = F.ltrim(canonical(F.col("text")))
    given = known.where("licence IS NOT NULL AND text IS NOT NULL")
    given = given.select("licence", F.explode(F.array(text, F.regexp_replace(text, COPYRIGHT_LINE, ""))).alias("text")).select("licence", _joined(F.split("text", "\n")).alias("words"))
    listed = [tuple(r) for r in given.where("words != ''").distinct().collect()]
    long = [(licence, text) for licence, text in listed if len(text.split(" ")) >= PASSAGE_WORDS]
    rows = [(licence, text, None) for licence, text in listed] + [(licence, _opening(text), f"{text} ") for licence, text in long]
    table = docs.sparkSession.createDataFrame(rows, "licence string, key string, whole string")
    table = table.select("licence", F.sha2("key", 256).alias("digest"), F.length("whole").alias("length"), F.sha2("whole", 256).alias("whole"))

    own = docs.select(F.col(id_col).alias("id"), canonical(F.col(text_col).cast("string")).alias("text"))
    parts = digests(F.col("text"))
    if long:
        parts = F.concat(parts, passages(F.col("text"), [text for _, text in long]))
    parts = own.select("id", F.explode(parts).alias("p")).select("id", "p.part", "p.digest", "p.passage")
    same = F.when(F.col("passage").isNull(), F.col("whole").isNull()).otherwise(F.sha2(F.expr("substring(passage, 1, length)"), 256) == F.col("whole"))
    found = parts.join(F.broadcast(table), "digest").where(same)
    found = found.groupBy("id").agg(F.min(F.when(F.col("part") == "text", F.col("licence"))).alias("whole_text"), F.sort_array(F.collect_set("licence")).alias("licences"))
    ids = docs.select(F.col(id_col).alias("id")).distinct()
    out = ids.join(found.withColumnRenamed("id", "with"), F.col("id").eqNullSafe(F.col("with")), "left")
    return out.select("id", "whole_text", F.coalesce("licences", F.array().cast("array<string>")).alias("licences"))


def document_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licences that every document is or holds."""
    known = spark.createDataFrame(known_texts(), "licence string, text string")
    return find_licences(read_columns(spark, sf_dir, "documents", "doc_id", "text"), known).withColumnRenamed("id", "doc_id")
