"""Near-duplicate documents by SuperMinHash signatures.

Documents are linked when the Jaccard similarity of their word-shingle sets
reaches a threshold. SuperMinHash signatures are cut into bands; documents
that share a band are compared on their full sets, and union-find turns the
confirmed links into groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from campusflow.llm.components import connected_components
from campusflow.llm.stored import read_columns, stored
from campusflow.llm.words import chunks, mix, seeds, shingle_sets

SHINGLE_WORDS = 5
MIN_PERCENT = 75
#: 50 bands of 6 values: a pair at the threshold shares none with a chance of
#: 0.00006, and a pair of half that similarity shares one with 0.13.
BANDS, BAND_ROWS = 50, 6
#: Elements whose permutations are held at once.
BLOCK = 100_000


def superminhash(elements: np.ndarray, sizes: np.ndarray, length: int) -> np.ndarray:
    """One SuperMinHash signature of ``length`` values per set; ``elements``
    holds the hashed sets one after the other.

    Every element draws a random permutation of the slots and offers its
    j-th slot a value in [j, j+1), so its values over the slots are
    correlated and spread evenly. A set stops at the first j below which all
    its slots are filled, which for long texts is after a step or two. The
    signature of an empty set is infinite.
    """
    signature = np.full((len(sizes), length), np.inf)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    flat = signature.reshape(-1)
    kind = np.uint8 if length <= 256 else np.int32
    for at in range(0, len(elements), BLOCK):
        items, docs = elements[at:at + BLOCK], owner[at:at + BLOCK]
        slots = None
        for step in range(length):
            if step:
                active = signature.max(axis=1)[docs] >= step
                if not active.any():
                    break
                if slots is None:  # the first step swapped slot 0 with the one drawn
                    items, docs, drawn = items[active], docs[active], slot[active]
                    slots = np.tile(np.arange(length, dtype=kind), (len(items), 1))
                    slots[np.arange(len(items)), drawn] = 0
                    slots[:, 0] = drawn
                elif active.mean() < 0.7:
                    items, docs, slots = items[active], docs[active], slots[active]
            draw = mix(items + np.uint64((step + 1) * 0x9E3779B97F4A7C15 % 2 ** 64))
            value = step + (draw >> np.uint64(11)) * 2.0 ** -53
            slot = (step + mix(draw) % np.uint64(length - step)).astype(np.int64)
            if slots is not None:
                rows = np.arange(len(items))
                picked = slots[rows, slot]
                slots[rows, slot] = slots[:, step]
                slots[:, step] = picked
                np.minimum.at(flat, docs * length + picked, value)
            else:
                np.minimum.at(flat, docs * length + slot, value)
    return signature


def band_keys(signature: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit key per band; equal keys of two sets mean equal values."""
    values = signature.view(np.uint64).reshape(-1, bands, rows)
    return mix((mix(values) * seeds(rows, 1)).sum(axis=2) + seeds(bands, 2)).view(np.int64)


def _signatures(width: int, bands: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in chunks(batch.column(1)):
                sets, sizes = shingle_sets(data, offsets, width)
                filled = np.flatnonzero(sizes > 0)
                print_of = np.zeros((2, len(sizes)), dtype=np.uint64)
                keys = np.zeros((0, bands), dtype=np.int64)
                if len(filled):
                    at = (np.cumsum(sizes) - sizes)[filled]
                    print_of[0, filled] = np.add.reduceat(mix(sets), at)
                    print_of[1, filled] = np.bitwise_xor.reduceat(mix(sets + np.uint64(1)), at)
                    keys = band_keys(superminhash(sets, sizes[filled], bands * rows), bands, rows)
                lengths = np.where(sizes > 0, bands, 0)
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), pa.array(keys.reshape(-1)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first), pa.array(sizes), pa.array(print_of[0].view(np.int64)),
                     pa.array(print_of[1].view(np.int64)), lists], ["id", "n_shingles", "print_a", "print_b", "keys"])
    return run


def _pair_sets(batch: pa.RecordBatch, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Row and both shingle sets of pairs ``(a, b, text of a, text of b)``."""
    for first, end, data, offsets in chunks(batch.column(2)):
        left, left_sizes = shingle_sets(data, offsets, width)
        # A hub's text repeats over its pairs, which come together: hash it once.
        texts = batch.column(3).slice(first, end - first)
        repeated = pc.equal(texts.slice(1), texts.slice(0, end - first - 1)).fill_null(False)
        fresh = np.flatnonzero(np.concatenate([[True], ~np.asarray(repeated)]))
        which = np.repeat(np.arange(len(fresh)), np.diff(np.append(fresh, end - first)))
        right = []
        for _, _, data, offsets in chunks(texts.take(pa.array(fresh))):
            one, sizes = shingle_sets(data, offsets, width)
            right += np.split(one, np.cumsum(sizes)[:-1])
        for k, own in enumerate(np.split(left, np.cumsum(left_sizes)[:-1])):
            yield first + k, own, right[which[k]]


def _confirm(width: int, min_percent: int):
    """Keep the pairs whose full shingle sets are similar enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for row, own, other in _pair_sets(batch, width):
                if 100 * min(len(own), len(other)) >= min_percent * max(len(own), len(other)) > 0:
                    both = np.concatenate([own, other])
                    both.sort()
                    shared = int((both[1:] == both[:-1]).sum())
                    if 100 * shared >= min_percent * (len(both) - shared):
                        keep.append(row)
            yield batch.select([0, 1]).take(pa.array(keep, pa.int64()))
    return run


def _differences(width: int, min_percent: int):
    """How each document ``a`` differs from its hub ``b``.

    With ``lost`` shingles that only the hub has and ``new`` ones that only
    the document has, ``weight = 100 * lost + min_percent * new``, and
    ``slack = (100 - min_percent) * size of the hub``. Counting shows that two
    documents of one hub are linked exactly if their differences have at least
    ``(weight + weight' - slack) / (100 + min_percent)`` shingles in common,
    and that a document is linked with the hub itself if ``weight <= slack``.

    ``parts`` are the first differences in an order that all documents of the
    hub share, new shingles before lost ones. They are as many as it takes for
    a linked pair to meet in one, if at least one of the two isn't linked with
    the hub. Each is hashed with the hub's set.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers, parts = [], []
            for row, own, hub in _pair_sets(batch, width):
                new, lost = np.setdiff1d(own, hub, True), np.setdiff1d(hub, own, True)
                count = len(new) + len(lost)
                weight, slack = 100 * len(lost) + min_percent * len(new), (100 - min_percent) * len(hub)
                if weight > slack:
                    count_shared = -((slack - weight) // (100 + min_percent))
                else:
                    count_shared = weight // (100 + min_percent) + 1
                first = np.concatenate([new, lost])[:max(count - count_shared + 1, 0)]
                numbers.append((row, weight, slack, count))
                parts.append(mix(first + mix(hub).sum()).view(np.int64))
            row, weight, slack, count = np.array(numbers, dtype=np.int64).reshape(-1, 4).T
            ends = np.cumsum([0, *map(len, parts)])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int64), *parts])))
            yield pa.RecordBatch.from_arrays([*(batch.column(k).take(pa.array(row)) for k in (0, 1, 4)), *map(pa.array, (weight, slack, count)), lists],
                                             ["a", "b", "label", "weight", "slack", "count", "parts"])
    return run


def _central_hubs(members: DataFrame) -> DataFrame:
    """``(a, b, label)``: every member with the hub of each of its bands,
    the member that shares bands with most others. Texts with few changes of
    their own are such, and so the others differ from them in little."""
    crowds = members.groupBy("key").agg(F.count("*").alias("crowd"))
    central = members.join(crowds, "key").groupBy("id").agg(F.sum("crowd").alias("met"))
    hubs = members.join(central, "id").groupBy("key").agg(F.max(F.struct("met", "id")).alias("hub"))
    return members.join(hubs, "key").where("id <> hub.id").select(F.col("id").alias("a"), F.col("hub.id").alias("b"), "label").distinct()


def _meetings(apart: DataFrame, min_percent: int) -> DataFrame:
    """Pairs ``(a, b)`` of different groups that may be linked by what
    :func:`_differences` says of them."""
    each = apart.select("a", "label", "weight", "slack", "count", F.posexplode("parts").alias("at", "part"))
    far = each.where("weight > slack").toDF("far", "far_label", "far_weight", "far_slack", "far_count", "far_at", "far_part")
    # What two documents share from their first common part on can't exceed what is left of either.
    enough = F.least(F.col("count") - F.col("at"), F.col("far_count") - F.col("far_at")) * (100 + min_percent) >= F.col("weight") + F.col("far_weight") - F.col("slack")
    met = far.join(each, (F.col("part") == F.col("far_part")) & (F.col("label") != F.col("far_label")) & enough & F.expr("weight <= slack OR a < far"))
    return met.select(F.least("a", "far").alias("b"), F.greatest("a", "far").alias("a")).distinct()


def _buckets(keys: DataFrame, labels: DataFrame | None) -> DataFrame:
    """Band members ``(key, id, size, label)`` of the bands that still hold
    more than one group."""
    if labels is None:
        keys = keys.withColumn("label", F.col("id"))
    else:
        keys = keys.join(labels, keys.id == labels.node, "left").select("key", "id", "size", F.coalesce("component", "id").alias("label"))
    shared = keys.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    return keys.join(shared.select("key"), "key")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, shingle_words: int = SHINGLE_WORDS,
                    min_percent: int = MIN_PERCENT, bands: int = BANDS, band_rows: int = BAND_ROWS) -> DataFrame:
    """Group near-duplicate documents: ``id``, ``n_shingles``,
    ``component_id`` (the least id of the group) and ``kept`` (this row's id
    is that least id), one row per row of ``docs``.

    Two documents are linked when ``100 * shared >= min_percent * united``
    over their distinct shingles, and a group is everything that links
    connect. Documents with equal sets are one node of the graph, whatever
    their number. In each band the other members are compared with one hub,
    first the least id, then random ones. In bands that still hold several
    groups, members of different groups are then compared if their
    differences from a common hub allow a link, so that no link between
    groups is missed and a large group isn't compared pair by pair.

    Null texts and texts without words have no shingles and link with
    nothing. Rows that repeat an id count as one document with several
    texts. A row without an id links with nothing and is kept. Other columns
    of ``docs`` are ignored.
    """
    schema = "id long, n_shingles long, print_a long, print_b long, keys array<long>"
    own = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    signed = stored(own.mapInArrow(_signatures(shingle_words, bands, band_rows), schema), "signatures")
    same = ["n_shingles", "print_a", "print_b"]
    linkable = signed.where("n_shingles > 0 AND id IS NOT NULL")
    classes = stored(linkable.groupBy(*same).agg(F.min("id").alias("id")), "classes")
    firsts = linkable.join(classes, [*same, "id"], "left_semi")
    keys = firsts.select("id", F.col("n_shingles").alias("size"), F.explode("keys").alias("key")).distinct()
    crowded = keys.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").select("key")
    keys = stored(keys.join(crowded, "key").withColumn("label", F.col("id")), "bands")
    texts = own.where("id IS NOT NULL")

    def with_texts(pairs: DataFrame) -> DataFrame:
        others = [x for x in pairs.columns if x not in ("a", "b")]
        pairs = pairs.join(texts, pairs.a == texts.id).select("a", "b", F.col("text").alias("text_a"), *others)
        return pairs.join(texts, pairs.b == texts.id).select("a", "b", "text_a", "text", *others)

    def confirmed(pairs: DataFrame) -> DataFrame:
        return stored(with_texts(pairs).mapInArrow(_confirm(shingle_words, min_percent), "a long, b long"), "confirmed")

    links, tested, labels, members = None, None, None, keys
    for turn in range(4):
        if turn:
            members = stored(_buckets(members.drop("label"), labels), "bands")
            if members.isEmpty():
                break
        if turn < 3:
            order = F.col("id") if not turn else F.xxhash64("id", "key", F.lit(turn))
            hubs = members.groupBy("key").agg(F.min(F.struct(order.alias("o"), "id", "size", "label")).alias("hub"))
            found = members.join(hubs, "key").where("label <> hub.label").select(F.col("id").alias("a"), F.col("hub.id").alias("b"), F.col("size").alias("n"), F.col("hub.size").alias("m"))
            found = found.where(F.least("n", "m") * 100 >= F.greatest("n", "m") * min_percent).select(F.least("a", "b").alias("b"), F.greatest("a", "b").alias("a")).distinct()
        else:
            shape = "a long, b long, label long, weight long, slack long, count long, parts array<long>"
            apart = stored(with_texts(_central_hubs(members)).mapInArrow(_differences(shingle_words, min_percent), shape), "differences")
            near = apart.where("weight <= slack").select("a", "b")
            links = near if links is None else links.union(near)
            labels = connected_components(links)
            found = _meetings(apart, min_percent)
        found = stored(found if tested is None else found.join(tested, ["a", "b"], "left_anti").select("b", "a"), "pairs")
        if found.isEmpty():
            continue
        tested = found if tested is None else tested.union(found)
        new = confirmed(found.select("a", "b"))
        links = new if links is None else links.union(new)
        labels = connected_components(links)

    grouped = classes
    if labels is not None:
        grouped = classes.join(labels, classes.id == labels.node, "left").drop("node")
    else:
        grouped = classes.withColumn("component", F.lit(None).cast("long"))
    grouped = grouped.select(*same, F.coalesce("component", "id").alias("component_id"))
    # Rows that repeat an id may have several sets: their sets share a node only through the id.
    out = signed.where("id IS NOT NULL").drop("keys").join(grouped, same, "left")
    rest = signed.where("id IS NULL").select("id", "n_shingles", F.lit(None).cast("long").alias("component_id"), F.lit(True).alias("kept"))
    component = F.coalesce("component_id", "id")
    return out.select("id", "n_shingles", component.alias("component_id"), (component == F.col("id")).alias("kept")).union(rest)


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of every document in ``documents``, and whether it stays."""
    docs = read_columns(spark, sf_dir, "documents", "doc_id", "text")
    return near_duplicates(docs).withColumnRenamed("id", "doc_id")
