"""Token ids of a corpus on disk, in training order.

The tokens of all documents form one stream, with an end mark after each
document, cut into sequences of fixed length. A keyed permutation gives
every sequence its slot in the training order. Each range of slots becomes
one file of records of one size, so a reader finds any slot by its number,
reads on from there, and can resume.
"""

from __future__ import annotations

import base64
import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from campusflow.llm.permutation import permute
from campusflow.llm.stored import stored
from campusflow.session import scratch_path

SEQUENCE_TOKENS = 2048
#: Sequences of a file: 32 MB.
SHARD_SEQUENCES = 8192
#: Distinct words whose tokens a worker remembers.
MEMORY = 700_000
#: How byte-level BPE vocabularies part a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Empty texts, and those with other white space than single blanks and line breaks inside.
_ODD_SPACE = r"[\s\v\p{Z}]{2}|[\t\v\f\r\x00\x1c-\x1f\x{85}]|[^\P{Z} ]|^[\s\p{Z}]|[\s\p{Z}]$|^$"
#: Bytes of text encoded at once, and those of a text that is encoded in one piece.
CHUNK, LONG = 8_000_000, 16_000_000
#: How the tokens of all texts are stored until they are dealt out: to half their size.
PACKED = {"compression": "zstd", "parquet.compression.codec.zstd.level": "5", "parquet.page.size": str(8 << 20)}


@dataclass(frozen=True)
class TokenVocabulary:
    """The ranks of a byte-level BPE vocabulary of at most 65,535 tokens; the
    id after the last one marks the end of a document."""

    ranks: dict[bytes, int]

    @property
    def end(self) -> int:
        return len(self.ranks)


def read_ranks(path: str) -> TokenVocabulary:
    """Read a ``.tiktoken`` file: a token in base64 and its rank on each line."""
    with open(path, "rb") as lines:
        return TokenVocabulary({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


class Encoder(dict):
    """Texts to token ids as two bytes each; as a mapping, single words.

    With single spaces and line breaks only, no token goes over the place
    before one. So the different words of many texts are listed, encoded unless
    they are remembered, and put back in their places. A first word is marked
    by NUL: it has no space before it."""

    def __init__(self, vocabulary: TokenVocabulary):
        super().__init__()
        self.encoding, self.end = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={}), vocabulary.end
        self.spaced = np.zeros(vocabulary.end, dtype=bool)
        self.spaced[[rank for token, rank in vocabulary.ranks.items() if token[:1] == b" "]] = True

    def whole(self, text: str) -> bytes:
        return np.array(self.encoding.encode_ordinary(text), dtype="<u2").tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= MEMORY:
            self.clear()
        self[word] = tokens = self.whole(word[1:] if word[:1] == "\0" else word if word[:1] == "\n" else " " + word)
        return tokens

    def learn(self, words: list[str]) -> None:
        """Encode words that aren't remembered in one go. Only the first token
        of each begins with a space."""
        new = [word for word in words if word not in self]
        if len(self) + len(new) > MEMORY:
            self.clear()
            new = words
        new = [word for word in new if word[:1] not in "\0\n"]
        if new:
            tokens = np.array(self.encoding.encode_ordinary(" " + " ".join(new)), dtype="<u2")
            begins = np.append(np.flatnonzero(self.spaced[tokens]), len(tokens))
            data, ends = tokens.tobytes(), (2 * begins).tolist()
            self.update(zip(new, map(data.__getitem__, map(slice, ends[:-1], ends[1:])), strict=True))

    def encode(self, text: str) -> bytes:
        return self.encode_all(pa.array([text]))[0][:-1].tobytes()

    def encode_all(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all texts, the end mark after each, and their counts without it."""
        texts = texts.fill_null("")
        odd = pc.or_(pc.match_substring_regex(texts, _ODD_SPACE), pc.greater(pc.binary_length(texts), LONG)).to_numpy(zero_copy_only=False)
        plain = pc.binary_join_element_wise("\0", texts.filter(pa.array(~odd)), "")
        plain = pc.split_pattern(pc.replace_substring(plain, "\n", " \n"), " ")
        words = plain.flatten().dictionary_encode()
        different = words.dictionary.to_pylist()
        self.learn(different)
        known = [self[word] for word in different]
        kinds, lengths = np.asarray(words.indices), np.array([len(tokens) // 2 for tokens in known], dtype=np.int64)
        ends = np.append(0, np.cumsum(lengths[kinds]))
        places = np.repeat((np.cumsum(lengths) - lengths)[kinds] - ends[:-1], lengths[kinds]) + np.arange(ends[-1])

        others = [self.whole(text) for text in texts.filter(pa.array(odd)).to_pylist()]
        sizes = np.empty(len(texts), dtype=np.int64)
        sizes[~odd], sizes[odd] = np.diff(ends[np.asarray(plain.offsets)]), [len(tokens) // 2 for tokens in others]
        out = np.full(int(sizes.sum()) + len(texts), self.end, dtype="<u2")
        source = np.repeat(odd.astype(np.int8), sizes + 1)
        source[np.cumsum(sizes + 1) - 1] = 2  # end marks
        out[source == 0] = np.frombuffer(b"".join(known), dtype="<u2")[places]
        out[source == 1] = np.frombuffer(b"".join(others), dtype="<u2")
        return out, sizes


@lru_cache(maxsize=1)
def _encoder(key: str, shared: Broadcast[TokenVocabulary]) -> Encoder:
    return Encoder(shared.value)


def write_training_order(docs: DataFrame, vocabulary: TokenVocabulary, path: str, id_col: str = "doc_id", text_col: str = "text", *,
                         sequence_tokens: int = SEQUENCE_TOKENS, shard_sequences: int = SHARD_SEQUENCES, seed: int = 0) -> DataFrame:
    """Write the shards under ``path`` and return where each document lies:
    ``(id, n_tokens, sequence, slot, position, shard)``, one row per row.

    Each text is tokenized once. The tokens are stored in the order of the
    stream, that of Spark's partitions and their rows, and permuted from there.
    A document begins in ``slot`` at token ``position`` and goes on in the next
    ``sequence``. Null and empty texts have no tokens, only their end mark.
    Repeated rows are written as often. Without documents nothing is written.

    File ``shard=k`` holds the slots from ``k * shard_sequences`` on. A record
    is ``sequence_tokens`` little-endian 16-bit ids and a line feed; the last
    sequence is filled up with end marks.
    """
    session = docs.sparkSession
    shared, key = session.sparkContext.broadcast(vocabulary), uuid.uuid4().hex
    id_type, end = docs.schema[id_col].dataType.simpleString(), vocabulary.end
    mark = np.array([end], dtype="<u2").tobytes()
    own = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, at = _encoder(key, shared), TaskContext.get().partitionId(), 0
        for batch in batches:
            bytes_before = np.cumsum(np.asarray(pc.binary_length(batch.column(1)).fill_null(0), dtype=np.int64))
            cuts = np.flatnonzero(np.diff(bytes_before // CHUNK, prepend=0)).tolist()
            for first, last in zip([0, *cuts], [*cuts, batch.num_rows]):
                if first == last:
                    continue
                tokens, sizes = encoder.encode_all(batch.column(1).slice(first, last - first))
                ends = np.cumsum(sizes + 1)
                held = pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(np.append(0, 2 * ends)), pa.py_buffer(tokens)])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first), pa.array(sizes), pa.array(at + ends - sizes - 1), pa.array(np.full(len(sizes), part, np.int32)), held.cast(pa.binary())], ["id", "n_tokens", "begin", "part", "tokens"])
                at += int(ends[-1])

    index = stored(own.mapInArrow(tokenize, f"id {id_type}, n_tokens long, begin long, part int, tokens binary"), "tokens", **PACKED)
    parts = index.groupBy("part").agg(F.max(F.col("begin") + F.col("n_tokens") + 1).alias("size")).orderBy("part").collect()  # one for each task
    before = dict(zip((p["part"] for p in parts), np.cumsum([0, *(p["size"] for p in parts)]).tolist()))
    total = sum(p["size"] for p in parts)
    sequences = -(-total // sequence_tokens)
    offsets = session.sparkContext.broadcast(before)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pieces of sequences: whole ones, but for those at the ends of what a task reads."""
        held, size, at, codec = [], 0, 0, pa.Codec("zstd", 3)  # tokens from place ``at`` of the stream on

        def pieces(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal held, size, at
            data, places, done = b"".join(held), [], 0
            while len(data) > done and (last or len(data) - done >= 2 * (sequence_tokens - at % sequence_tokens)):
                taken = min(2 * (sequence_tokens - at % sequence_tokens), len(data) - done)
                places.append((at // sequence_tokens, at % sequence_tokens, taken, codec.compress(data[done:done + taken], asbytes=True)))
                done, at = done + taken, at + taken // 2
            held, size = [data[done:]], len(data) - done
            if places:
                number, position, taken, piece = zip(*places)
                yield pa.RecordBatch.from_arrays([pa.array(permute(np.array(number), sequences, seed)), pa.array(position, pa.int32()), pa.array(taken, pa.int32()), pa.array(piece, pa.binary())], ["slot", "position", "size", "tokens"])

        for batch in batches:
            if not batch.num_rows:
                continue
            begins = np.array([offsets.value[part] for part in batch.column(0).to_pylist()]) + np.asarray(batch.column(1))
            column = batch.column(2).cast(pa.large_binary())
            ends = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
            new = np.flatnonzero(np.append(True, begins[1:] != (begins + np.diff(ends) // 2)[:-1]))
            for first, last in zip(new.tolist(), [*new[1:].tolist(), len(begins)]):
                if begins[first] != at + size // 2:
                    yield from pieces(True)
                    held, size, at = [], 0, int(begins[first])
                held.append(column.buffers()[2].slice(int(ends[first]), int(ends[last] - ends[first])).to_pybytes())
                size += len(held[-1])
                if size > 1000 * sequence_tokens:
                    yield from pieces(False)
        yield from pieces(True)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Whole records from the sorted pieces."""
        slot, held, filled, codec = None, [], 0, pa.Codec("zstd")

        def record() -> bytes:
            return b"".join(held) + mark * (sequence_tokens - filled // 2)

        def records(rows: list[tuple[bytes, int]]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([r for r, _ in rows], pa.binary()), pa.array([s for _, s in rows], pa.int64())], ["record", "shard"])

        for batch in batches:
            done = []
            for own, size, piece in zip(*(batch.column(c).to_pylist() for c in (0, 2, 3))):
                if own != slot:
                    if held:
                        done.append((record(), slot // shard_sequences))
                    slot, held, filled = own, [], 0
                held.append(codec.decompress(piece, size, asbytes=True))
                filled += size
            yield records(done)
        if held:
            yield records([(record(), slot // shard_sequences)])

    if sequences:
        shards = -(-sequences // shard_sequences)
        ranged = index.select("part", "begin", "tokens").mapInArrow(cut, "slot long, position int, size int, tokens binary").repartitionById(shards, F.floor(F.col("slot") / shard_sequences).cast("int"))
        records = ranged.sortWithinPartitions("slot", "position").mapInArrow(join, "record binary, shard long")
        records.select(F.col("record").cast("string"), "shard").write.partitionBy("shard").option("compression", "none").text(path)

    placed = index.join(session.createDataFrame([(part, before[part]) for part, _ in parts], "part int, before long"), "part")
    place = F.arrow_udf(lambda s: pa.array(permute(np.asarray(s), sequences, seed)), "long")
    begin = F.col("before") + F.col("begin")
    placed = placed.select("id", "n_tokens", F.floor(begin / sequence_tokens).alias("sequence"), (begin % sequence_tokens).cast("int").alias("position")).withColumn("slot", place("sequence"))
    return placed.select("id", "n_tokens", "sequence", "slot", "position", F.floor(F.col("slot") / shard_sequences).alias("shard"))


def document_token_shards(spark: SparkSession, sf_dir: str, output_dir: str | None = None, vocabulary: str | None = None) -> DataFrame:
    """Write all documents in training order, by default with the vocabulary
    of ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names, to a
    new folder of the shared one; ``path`` tells each document's file."""
    path = output_dir or scratch_path(spark, "token-shards")
    ranks = read_ranks(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    placed = write_training_order(spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet"), ranks, path)
    return placed.withColumnRenamed("id", "doc_id").withColumn("path", F.concat(F.lit(f"{path}/shard="), F.col("shard")))
