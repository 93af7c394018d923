"""Removal of lines that many documents share, such as menus and notices.

Every line becomes a 128-bit hash. The hashes are range-partitioned and sorted
by document and position, which leaves a line found in a third of all documents
spread over many tasks. Each task streams the first occurrence of a line in a
document, and only counts go on from there. The result is not text but, for
every document, a compressed bitmap of the lines to drop; ``keep_lines``
applies it. All of it is built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from campusflow.llm.stored import read_columns, stored

#: Documents that must hold a line before it goes, and its least code points.
DOCUMENTS, LEAST = 10, 1
_SPACE = " \t\n\v\f\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _line_key(line: Column) -> Column:
    """The line without white space at its ends, A-Z in lower case."""
    ascii_only = F.length(line) == F.octet_length(line)
    return F.btrim(F.when(ascii_only, F.lower(line)).otherwise(F.translate(line, _UPPER, _LOWER)), F.lit(_SPACE))


def shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *,
                 documents: int = DOCUMENTS, least: int = LEAST) -> DataFrame:
    """The lines that at least ``documents`` documents hold:
    ``(id, digest, n_dropped, dropped)``, one row per document with such a line.

    ``dropped`` is a bitmap in pieces of 64 lines, ``(at, bits)``: bit b of
    piece ``at`` stands for line ``64 * at + b``, counted from 0. Pieces without
    a dropped line are left out. Lines are compared without the white space at
    their ends and without the case of A-Z; those of fewer than ``least`` code
    points never go.

    A document is a distinct pair of id and text, ``digest`` being the text's
    hash: rows repeated whole count once, and rows that share an id but not the
    text are documents of their own. Null ids are fine. Null and empty texts
    have one empty line. Other columns are ignored.
    """
    text = F.col(text_col).cast("string")
    own = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("digest"), F.posexplode(_lines(text)).alias("line", "content"))
    keyed = own.withColumn("content", _line_key(F.col("content"))).where(F.length("content") >= max(least, 1))
    hashes = keyed.select(F.xxhash64("content").alias("a"), F.xxhash64(F.lit(1), "content").alias("b"), "id", "digest", "line")
    hashes = stored(hashes, "line-hashes")  # finding the ranges reads them twice
    document = ["a", "b", "id", "digest"]
    ordered = hashes.repartitionByRange(*document).sortWithinPartitions(*document, "line")
    nth = F.row_number().over(Window.partitionBy(*document).orderBy("line"))
    ordered = stored(ordered.select("*", (nth == 1).cast("int").alias("first"), F.spark_partition_id().alias("part")), "lines")

    # A line in many documents has a row for each part that holds it, so no join meets all its lines at once.
    held = ordered.groupBy("part", "a", "b").agg(F.sum("first").alias("n"))
    shared = held.withColumn("n", F.sum("n").over(Window.partitionBy("a", "b"))).where(F.col("n") >= documents)
    dropped = ordered.join(shared.select("part", "a", "b"), ["part", "a", "b"], "left_semi").dropDuplicates(["id", "digest", "line"])
    bit = F.expr("shiftleft(1L, line % 64)")
    pieces = dropped.groupBy("id", "digest", F.expr("line div 64").cast("int").alias("at")).agg(F.bit_or(bit).alias("bits"))
    return pieces.groupBy("id", "digest").agg(F.sum(F.bit_count("bits")).alias("n_dropped"), F.sort_array(F.collect_list(F.struct("at", "bits"))).alias("dropped"))


def _filled(pieces: Column) -> Column:
    """The bitmap with the pieces that were left out, up to the last one given."""
    def from_last(piece: Column, k: Column) -> Column:
        last = F.when(k == 0, F.lit(-1)).otherwise(F.get(pieces, k - 1)["at"])
        return F.concat(F.array_repeat(F.lit(0).cast("long"), piece["at"] - last - 1), F.array(piece["bits"]))
    return F.flatten(F.transform(pieces, from_last))


def drop_lines(docs: DataFrame, shared: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Apply the bitmaps of ``shared_lines``: ``(id, n_lines, n_dropped, kept)``,
    one row per row of ``docs``. ``kept`` holds the other lines, joined by line
    feeds; it is empty if none is left, and for null texts."""
    own = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"), F.xxhash64(F.col(text_col).cast("string")).alias("digest"))
    bits = shared.select(F.col("id").alias("of"), F.col("digest").alias("text_digest"), "n_dropped", _filled(F.col("dropped")).alias("bits"))
    both = own.join(bits, F.col("id").eqNullSafe(F.col("of")) & (F.col("digest") == F.col("text_digest")), "left")
    kept = F.filter(_lines(F.col("text")), lambda line, k: F.coalesce(F.getbit(F.get("bits", (k / 64).cast("int")), k % 64), F.lit(0)) == 0)
    return both.select("id", F.size(_lines(F.col("text"))).cast("long").alias("n_lines"), F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
                       F.when(F.col("bits").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("kept"))


def documents_without_shared_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many lines of every document ten or more documents hold, and a
    digest of the others."""
    docs = read_columns(spark, sf_dir, "documents", "doc_id", "text")
    out = drop_lines(docs, shared_lines(docs))
    return out.select(F.col("id").alias("doc_id"), "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
