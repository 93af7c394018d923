"""Removal of long passages that occur more than once in a corpus.

A string of ``LENGTH`` bytes counts as repeated if it starts anywhere else,
in the same text or another. Repeats are found by sorting suffixes, but only
of sampled places, and inducing the rest:

1. In every window of that length the least hash of a shorter string marks
   an anchor. Equal windows have equal anchors at the same place, so only
   windows around equal anchors need comparing. Consecutive windows with one
   anchor make a segment, and equal segments are compared once.
2. Spark's external sort, which spills to disk and merges, puts the segments
   of each anchor in the order of the text that follows it. Neighbours in
   that order share the longest common prefixes.
3. Going left from the anchor byte by byte, the order for each start is
   induced from the one before, by a stable sort on the byte added. Common
   prefixes are carried along as minima over the first order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from campusflow.llm.stored import read_columns, stored
from campusflow.llm.words import _PLACED, chunks, mix, seeds

LENGTH = 400
#: Segments whose suffixes a task sorts at once, and the most that one anchor
#: may have there; windows of anchors with more are compared one by one.
BATCH, CROWD = 40_000, 40_000
#: Bytes of one text that are searched for anchors at once.
PIECE = 2_000_000

_STEP = int(seeds(1, 5)[0])
_POWERS: dict[str, np.ndarray] = {}


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse."""
    if len(_POWERS.get("up", ())) < size:
        for name, base in (("up", _STEP), ("down", pow(_STEP, -1, 1 << 64))):
            steps = np.full(size, base % (1 << 64), dtype=np.uint64)
            steps[0] = 1
            _POWERS[name] = np.multiply.accumulate(steps)
    return _POWERS["up"][:size], _POWERS["down"][:size]


def _sums(data: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(_PLACED[data] * _powers(len(data) + 1)[0][:-1])])


def _hashes(sums: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of each string ``data[begin:end]``."""
    return mix((sums[ends] - sums[begins]) * _powers(len(sums))[1][begins])


def segments(data: np.ndarray, offsets: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: (text, first byte in ``data``, size,
    place of the anchor, anchor's hash, segment's hash)."""
    gram, span = length // 2, length - length // 2 + 1
    if len(data) < length:
        return tuple(np.zeros(0, t) for t in (int, int, int, int, np.uint64, np.uint64))
    sums = _sums(data)
    at = np.arange(len(data) - gram + 1)
    grams = _hashes(sums, at, at + gram)
    room = np.uint64(int(len(grams)).bit_length())
    ranked = ((grams >> room) << room) | at.astype(np.uint64)  # of equal hashes the first
    table = np.concatenate([ranked, np.full(-len(ranked) % span, np.iinfo(np.uint64).max, np.uint64)]).reshape(-1, span)
    forth = np.minimum.accumulate(table, axis=1).ravel()
    back = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    windows = len(data) - length + 1
    anchors = (np.minimum(back[:windows], forth[span - 1:span - 1 + windows]) & ((np.uint64(1) << room) - np.uint64(1))).astype(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    inside = text[:windows] == text[length - 1:]
    new = np.ones(windows, dtype=bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | ~inside[:-1]
    begins = np.flatnonzero(new & inside)
    stop = np.append(~inside[1:] | new[1:], True)
    ends = np.flatnonzero(inside & stop) + length
    anchors = anchors[begins]
    return text[begins], begins, ends - begins, anchors - begins, grams[anchors], _hashes(sums, begins, ends)


def _list_segments(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in chunks(batch.column(1)):
                for at in range(0, max(1, len(data) - length + 1), PIECE):  # more than one only for a very long text
                    part = data[at:at + PIECE + length - 1] if end - first == 1 else data
                    text, begin, size, place, anchor, whole = segments(part, offsets if end - first > 1 else np.array([0, len(part)]), length)
                    # Monotonous text gives the same segment again and again, a few bytes on: one row with how far.
                    new = np.append(True, (text[1:] != text[:-1]) | (anchor[1:] != anchor[:-1]) | (whole[1:] != whole[:-1]))[:len(text)]
                    heads = np.flatnonzero(new)
                    times = np.diff(np.append(heads, len(text)))
                    reach = begin[heads + times - 1] - begin[heads]
                    text, begin, size, place, anchor, whole = (values[heads] for values in (text, begin, size, place, anchor, whole))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(first + text)), pa.array(anchor.view(np.int64)), pa.array(whole.view(np.int64)), pa.array(begin - offsets[text] + at, pa.int64()),
                         pa.array(size, pa.int32()), pa.array(place, pa.int32()), pa.array(times, pa.int32()), pa.array(reach, pa.int32())],
                        ["row", "anchor", "whole", "begin", "size", "place", "times", "reach"])
                    if end - first > 1:
                        break
    return run


class RangeMinimum:
    """The least value of any range of an array, from minima over powers of two."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while 2 ** len(self.levels) <= len(values):
            last, half = self.levels[-1], 2 ** (len(self.levels) - 1)
            self.levels.append(np.minimum(last[:-half], last[half:]))

    def __call__(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Minima of ``values[low:high]``, none of them empty."""
        level = np.frexp(high - low)[1] - 1
        out = np.empty(len(low), dtype=self.levels[0].dtype)
        for k in np.unique(level):
            own = level == k
            out[own] = np.minimum(self.levels[k][low[own]], self.levels[k][high[own] - 2 ** int(k)])
        return out


def induce(anchors: np.ndarray, texts: list[bytes], places: np.ndarray, counts: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """The part of each segment that repeated windows cover, as (begin, end);
    (0, 0) if none.

    Segments come in the order of their anchor and of the text from it on;
    ``counts`` tells how often each occurs."""
    size = len(texts)
    sizes = np.array([len(t) for t in texts])
    after = np.zeros((size, length), dtype=np.uint8)
    before = np.zeros((size, int(places.max(initial=0)) + 1), dtype=np.uint8)
    for k, (text, place) in enumerate(zip(texts, places.tolist())):
        tail = np.frombuffer(text, dtype=np.uint8)
        after[k, :len(text) - place] = tail[place:place + length]
        before[k, 1:place + 1] = tail[:place][::-1]
    # Common prefixes of neighbours, from the anchor on; none with another anchor's.
    differ = after[1:] != after[:-1]
    common = np.where(differ.any(axis=1), differ.argmax(axis=1), length)
    common = np.minimum(common, np.minimum((sizes - places)[1:], (sizes - places)[:-1]))
    common[anchors[1:] != anchors[:-1]] = 0
    least = RangeMinimum(np.concatenate([[0], common]).astype(np.int32))

    nearest, farthest = places + length - sizes, places  # starts of the segment's windows, left of the anchor
    low, high = np.full(size, -1), np.full(size, -1)
    many = counts > 1
    low[many], high[many] = nearest[many], farthest[many]
    order, group = np.arange(size), np.cumsum(np.concatenate([[0], anchors[1:] != anchors[:-1]]))[:size]
    for step in range(before.shape[1]):
        if step:
            own = farthest[order] >= step
            order, group = order[own], group[own]
            added = before[order, step]
            by = np.argsort(added, kind="stable")
            order, group, added = order[by], group[by], added[by]
            group = np.cumsum(np.concatenate([[0], (added[1:] != added[:-1]) | (group[1:] != group[:-1])]))[:len(order)]
        same = np.flatnonzero(group[1:] == group[:-1])
        if not len(same):
            break
        shared = same[least(order[same] + 1, order[same + 1] + 1) >= length - step]
        hit = order[np.concatenate([shared, shared + 1])]
        hit = hit[nearest[hit] <= step]
        low[hit[low[hit] < 0]] = step
        high[hit] = np.maximum(high[hit], step)
        paired = np.zeros(len(order), dtype=bool)  # a start that differs from all others stays different
        paired[same] = paired[same + 1] = True
        order, group = order[paired], group[paired]
    found = low >= 0
    return np.where(found, places - high, 0), np.where(found, places - low + length, 0)


def _induce_all(length: int):
    """Sort batches of whole anchors as they come from the external sort."""
    def solve(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows).combine_chunks()
        anchors, places, counts = (np.asarray(table[c]) for c in ("anchor", "place", "n"))
        begin, end = induce(anchors, table["text"].to_pylist(), places.astype(np.int64), counts, length)
        found = np.flatnonzero(end)
        return pa.RecordBatch.from_arrays([pa.array(anchors[found]), table["whole"].chunk(0).take(pa.array(found)), pa.array(begin[found], pa.int32()), pa.array(end[found], pa.int32())], ["anchor", "whole", "low", "high"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            anchors = np.asarray(batch.column(0))
            cut = int(np.searchsorted(anchors, anchors[-1]))  # the last anchor may go on
            if sum(b.num_rows for b in held) + cut >= BATCH and (cut or held[-1].column(0)[-1].as_py() != anchors[0]):
                yield solve([*held, batch.slice(0, cut)])
                held, batch = [], batch.slice(cut)
            held.append(batch)
        if held:
            yield solve(held)
    return run


def _list_windows(length: int):
    """The hash of every window of a segment, for anchors with many segments."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, text in enumerate(batch.column(3).to_pylist()):
                sums, at = _sums(np.frombuffer(text, dtype=np.uint8)), np.arange(len(text) - length + 1)
                own = pa.array(np.full(len(at), k))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(own), batch.column(1).take(own), batch.column(2).take(own), pa.array(_hashes(sums, at, at + length).view(np.int64)), pa.array(at, pa.int32())], ["anchor", "whole", "n", "window", "at"])
    return run


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for text, spans in zip(batch.column(1), batch.column(2)):
            data, runs = (text.as_py() or "").encode("utf-8", "replace"), []
            for span in sorted((s["low"], s["high"]) for s in spans.as_py() or []):
                if runs and span[0] <= runs[-1][1]:
                    runs[-1][1] = max(runs[-1][1], span[1])
                else:
                    runs.append(list(span))
            ends = [0, *(x for run in runs for x in run), len(data)]
            kept = b"".join(data[a:b] for a, b in zip(ends[::2], ends[1::2]))
            out.append((len(data), len(data) - len(kept), len(runs), hashlib.sha256(kept).hexdigest(), kept))
        columns = list(zip(*out)) or [()] * 5
        yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())))], ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, length: int = LENGTH) -> DataFrame:
    """Cut from every text each byte that a repeated string of ``length``
    bytes covers: ``(id, n_bytes, n_removed, n_spans, kept_sha256, kept)``,
    one row per row; ``kept`` holds the UTF-8 bytes left.

    All occurrences go, the first one too, judged on the texts as they come.
    Null texts are empty; texts under ``length`` bytes stay whole. Rows
    repeated whole are repeats of each other. Other columns are ignored.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    own = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).withColumn("row", F.xxhash64("id", "text"))
    parts = stored(own.select("row", "text").mapInArrow(_list_segments(length), "row long, anchor long, whole long, begin long, size int, place int, times int, reach int"), "segments")
    kinds = parts.groupBy("anchor", "whole").agg(F.sum("times").alias("n"), F.min(F.struct("row", "begin", "size", "place")).alias("one"))
    common = parts.groupBy("anchor").agg(F.sum("times").alias("all")).where("all > 1").select("anchor")
    kinds = stored(kinds.join(common, "anchor").select("anchor", "whole", "n", "one.*"), "kinds")
    crowded = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where(F.col("kinds") > CROWD).select("anchor")
    texts = own.select(F.col("row").alias("of"), F.encode("text", "UTF-8").alias("bytes"))
    cut = kinds.join(texts, F.col("row") == F.col("of")).select("anchor", "whole", "n", "place", F.substring("bytes", F.col("begin").cast("int") + 1, F.col("size")).alias("text"))

    schema = "anchor long, whole long, low int, high int"
    if crowded.isEmpty():
        few, covered = cut, None
    else:
        few = cut.join(crowded, "anchor", "left_anti")
        windows = cut.join(crowded, "anchor").select("anchor", "whole", "n", "text").mapInArrow(_list_windows(length), "anchor long, whole long, n long, window long, at int")
        twice = windows.groupBy("window").agg(F.sum("n").alias("times")).where("times > 1").select("window")
        covered = windows.join(twice, "window").groupBy("anchor", "whole").agg(F.min("at").alias("low"), (F.max("at") + length).cast("int").alias("high"))
    ordered = few.repartition("anchor").sortWithinPartitions("anchor", F.substring("text", F.col("place") + 1, F.lit(length)))
    induced = ordered.mapInArrow(_induce_all(length), schema)
    covered = stored(induced if covered is None else induced.union(covered), "covered")

    spans = parts.join(covered, ["anchor", "whole"]).select("row", F.struct((F.col("begin") + F.col("low")).alias("low"), (F.col("begin") + F.col("reach") + F.col("high")).alias("high")).alias("span"))
    spans = spans.groupBy("row").agg(F.collect_list("span").alias("spans"))  # of one text
    return own.join(spans, "row", "left").select("id", "text", "spans").mapInArrow(
        _remove, f"id {id_type}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document repeats in the corpus, and a digest of the rest."""
    out = remove_repeats(read_columns(spark, sf_dir, "documents", "doc_id", "text"))
    return out.drop("kept").withColumnRenamed("id", "doc_id")
