"""A training mix of sources in given proportions.

Every source's words form one stream, cut into blocks of fixed length. The
mix is a row of shards. Each shard draws how many blocks it takes of every
source, numbers them through, and finds each one by a pseudorandom order of
the source's blocks, so that all are used before any is used again.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.window import Window

from campusflow.llm.permutation import permute
from campusflow.llm.stored import read_columns, stored
from campusflow.llm.words import chunks, word_spans

#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: Words of the mix for each word of the documents, and how often one may come.
SCALE, MOST_USES = 1.5, 2
#: Words of a block, and blocks of a shard.
BLOCK_WORDS, SHARD_BLOCKS = 64, 16_384
#: Words of the parts, on average, that documents are dealt into to number their words.
PART_WORDS = 1 << 20


def targets(sizes: dict[str | None, int], weights: tuple[int, ...] = WEIGHTS, scale: float = SCALE, most_uses: int = MOST_USES) -> dict[str | None, float]:
    """How many words each source gives: shares by weight of ``scale`` times
    all words. A source stops at ``most_uses`` times its size, and what it
    can't give goes to the others by weight."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {name: weights[k % len(weights)] for k, name in enumerate(names)}
    left, open_, out = scale * sum(sizes.values()), list(names), {}
    while open_:
        total = sum(weight[s] for s in open_)
        full = [s for s in open_ if left * weight[s] / total > most_uses * sizes[s]]
        if not full:
            return out | {s: left * weight[s] / total for s in open_}
        out |= {s: float(most_uses * sizes[s]) for s in full}
        left -= sum(out[s] for s in full)
        open_ = [s for s in open_ if s not in full]
    return out


def draw_count(draw: np.random.Generator, own: int, rest: int, taken: int) -> int:
    """How many of ``own`` things are among ``taken`` drawn from them and
    ``rest`` others. From a billion things on, where NumPy's draw without
    replacement ends, a binomial draw within the same bounds takes its place;
    it varies somewhat more."""
    if max(own, rest) < 10**9:
        return int(draw.hypergeometric(own, rest, taken))
    return min(max(int(draw.binomial(own, taken / (own + rest))), taken - rest), own, taken)


def shard_counts(quotas: np.ndarray, shards: int, shard: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """How many blocks of each source lie before a shard, and in it.

    The blocks are halved again and again down to the shard, each half
    drawing its sources at random from what there is: a multinomial draw for
    every shard whose sums still meet the quotas. Any shard finds its counts
    alone, in a few steps."""
    before, here = np.zeros_like(quotas), quotas.copy()
    low, high = 0, shards
    while high - low > 1:
        middle = (low + high) // 2
        draw = np.random.default_rng([seed, low, high])
        take, left, rest = np.zeros_like(here), int(here.sum()) * (middle - low) // (high - low), int(here.sum())
        for k, own in enumerate(here.tolist()):
            rest -= own
            take[k] = draw_count(draw, own, rest, left) if left and own else 0
            left -= take[k]
        if shard < middle:
            here, high = take, middle
        else:
            before, here, low = before + take, here - take, middle
    return before, here


def draw_blocks(spark: SparkSession, blocks: np.ndarray, quotas: np.ndarray, seed: int = 0) -> DataFrame:
    """The mix as ``(shard, place, source, block)``: source ``k`` gives
    ``quotas[k]`` of its ``blocks[k]`` blocks."""
    shards = max(1, -(-int(quotas.sum()) // SHARD_BLOCKS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.column(0).to_pylist():
                before, here = shard_counts(quotas, shards, shard, seed)
                source = np.repeat(np.arange(len(here)), here)
                block = np.concatenate([np.zeros(0, np.int64), *(permute((b + np.arange(n)) % size, size, seed + k) for k, (b, n, size) in enumerate(zip(before, here, blocks)) if n)])
                place = permute(np.arange(len(source)), len(source), seed + shard)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(source), shard)), pa.array(place), pa.array(source.astype(np.int32)), pa.array(block)], ["shard", "place", "source", "block"])

    return spark.range(0, shards, 1, max(1, min(shards, 4000))).mapInArrow(run, "shard long, place long, source int, block long")


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = [word_spans(data, offsets)[2] for _, _, data, offsets in chunks(batch.column(2))]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(np.concatenate([np.zeros(0, np.int64), *sizes]), pa.int64()), batch.column(3)], ["id", "source", "size", "row"])


def plan_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", *, seed: int = 0, row_col: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The documents of a mix and the parts of them that it takes.

    The first table has ``(id, size, source_size, target, row)`` for every
    row of ``docs``; the second ``(row, first, words, uses)``: so many words
    from word ``first`` on, taken so often. A null source is a source of its
    own, the last one. Null texts and texts without words have size 0 and
    give nothing. Rows that repeat an id are documents of their own.
    Sources meet their targets to about a block. ``row_col`` numbers the rows;
    without it they get numbers that hold for these two tables only.
    """
    spark = docs.sparkSession
    id_type = docs.schema[id_col].dataType.simpleString()
    counted = docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"), F.col(text_col).cast("string").alias("text"), (F.col(row_col) if row_col else F.monotonically_increasing_id()).alias("row"))
    rows = stored(counted.mapInArrow(_count_words, f"id {id_type}, source string, size long, row long"), "sizes")
    sizes = {r["source"]: r["size"] for r in rows.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    goals, names = targets(sizes), sorted(sizes, key=lambda s: (s is None, s))
    blocks = np.array([-(-sizes[s] // BLOCK_WORDS) for s in names], dtype=np.int64)
    # A source's last block is short, so a whole pass gives its size, not its blocks' room.
    quotas = np.array([round(goals[s] * b / max(1, sizes[s])) for s, b in zip(names, blocks)], dtype=np.int64)
    listed = spark.createDataFrame([(s, k, sizes[s], goals[s]) for k, s in enumerate(names)], "name string, number int, source_size long, target double")
    rows = rows.join(listed, F.col("source").eqNullSafe(F.col("name")))

    part = F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1 + sum(sizes.values()) // PART_WORDS))
    placed = rows.where("size > 0").select("row", "id", "number", "size", part.alias("part"))
    parts = placed.groupBy("number", "part").agg(F.sum("size").alias("all"))
    parts = parts.withColumn("before", F.sum("all").over(Window.partitionBy("number").orderBy("part")) - F.col("all")).drop("all")
    running = Window.partitionBy("number", "part").orderBy(F.xxhash64("id", F.lit(seed + 1)), "id", "size", "row").rowsBetween(Window.unboundedPreceding, 0)
    placed = placed.withColumn("end", F.sum("size").over(running)).join(parts, ["number", "part"]).withColumn("begin", F.col("before") + F.col("end") - F.col("size"))
    cut = placed.select("row", "number", "begin", "size", F.explode(F.sequence(F.floor(F.col("begin") / BLOCK_WORDS), F.floor((F.col("begin") + F.col("size") - 1) / BLOCK_WORDS))).alias("block"))
    first = F.greatest(F.col("block") * BLOCK_WORDS - F.col("begin"), F.lit(0))
    cut = cut.select("row", "number", "block", first.alias("first"), (F.least((F.col("block") + 1) * BLOCK_WORDS - F.col("begin"), F.col("size")) - first).alias("words"))
    uses = draw_blocks(spark, blocks, quotas, seed).groupBy(F.col("source").alias("number"), "block").agg(F.count("*").alias("uses"))
    # Both tables grow with the corpus, so neither may be broadcast.
    return rows.select("id", "size", "source_size", "target", "row"), cut.join(uses.hint("merge"), ["number", "block"]).select("row", "first", "words", "uses")


def _taken(text: str, parts: list[dict]) -> list[str]:
    """What each pass over a text takes of it; all of it unchanged."""
    data = text.encode("utf-8", "replace")
    starts, ends, _ = word_spans(np.frombuffer(data, dtype=np.uint8), np.array([0, len(data)]))
    out = []
    for turn in range(max((p["uses"] for p in parts), default=0)):
        runs: list[list[int]] = []
        for first, last in sorted((p["first"], p["first"] + p["words"]) for p in parts if p["uses"] > turn):
            if runs and runs[-1][1] == first:
                runs[-1][1] = last
            else:
                runs.append([first, last])
        whole = runs == [[0, len(starts)]]
        out.append(text if whole else "\n".join(data[starts[a]:ends[b - 1]].decode("utf-8", "replace") for a, b in runs))
    return out


def _numbered(docs: DataFrame, row: str, file: str) -> DataFrame:
    """``docs`` with a column ``row`` that numbers the rows by their file and
    place in it, so the same each time they are read, however the files are
    split. ``file`` is a name that no column has."""
    paths = sorted(r[0] for r in docs.select("_metadata.file_path").distinct().collect())
    files = docs.sparkSession.createDataFrame([(path, k) for k, path in enumerate(paths)], "path string, number long").select(F.struct("path", "number").alias(file))
    own = docs.withColumn(row, F.struct(F.col("_metadata.file_path").alias("path"), F.col("_metadata.row_index").alias("place")))
    own = own.join(F.broadcast(files), F.col(f"{row}.path") == F.col(f"{file}.path"))
    return own.withColumn(row, F.shiftleft(F.col(f"{file}.number"), 40) + F.col(f"{row}.place")).drop(file)


def mix_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", *, seed: int = 0) -> DataFrame:
    """The mix as documents with all columns of ``docs``, their texts cut to
    what it takes. What is used twice comes in two rows; documents that give
    nothing are gone.

    ``docs`` must come straight from Parquet files, whose rows are known by
    their places."""
    names = (name for k in count() if (name := f"row_{k}") not in docs.columns)
    row = next(names)
    numbered = _numbered(docs, row, next(names))
    _, parts = plan_mix(numbered, id_col, text_col, source_col, seed=seed, row_col=row)
    parts = parts.groupBy(F.col("row").alias(row)).agg(F.collect_list(F.struct("first", "words", "uses")).alias("parts"))

    @F.arrow_udf("array<string>")
    def taken(texts: pa.Array, parts: pa.Array) -> pa.Array:
        return pa.array([_taken(t.as_py() or "", p.as_py()) for t, p in zip(texts, parts)], pa.list_(pa.string()))

    own = numbered.alias("own").join(parts.alias("with"), row)
    text = F.explode(taken(F.col(f"own.{text_col}"), F.col("with.parts"))).alias(text_col)
    return own.select(*(text if name == text_col else F.col(f"own.`{name}`") for name in docs.columns))


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document the default mix takes."""
    rows, parts = plan_mix(read_columns(spark, sf_dir, "documents", "doc_id", "text", "source"))
    taken = parts.groupBy("row").agg(F.sum(F.col("words") * F.col("uses")).alias("taken"))
    out = rows.join(taken, "row", "left")
    return out.select(F.col("id").alias("doc_id"), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
