"""Token counts under a unigram tokenizer, without building the tokens.

An Aho-Corasick automaton lists the vocabulary pieces that end at each
character. Dynamic programming over them carries only the best score and the
number of pieces on the best path. Ties follow the tokenizer: of equal
scores the path found first stays, which is the one whose last piece is
longest.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, functions as F

from campusflow.llm.stored import read_columns

SPACE = "▁"
#: Taken off the least score of the vocabulary for a character it lacks.
UNKNOWN_PENALTY = 10.0
#: Distinct words whose counts a worker remembers.
MEMORY = 500_000
_RUN = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+$")


@dataclass(frozen=True)
class Vocabulary:
    """Pieces with their scores. With ``byte_fallback`` a character that no
    piece holds counts as its UTF-8 bytes, else a run of them as one token."""

    pieces: dict[str, float]
    byte_fallback: bool


def read_vocabulary(path: str) -> Vocabulary:
    """The ordinary pieces and scores of a SentencePiece model file."""
    from sentencepiece import SentencePieceProcessor
    model = SentencePieceProcessor(path)
    kept = [k for k in range(model.get_piece_size()) if not (model.is_control(k) or model.is_unknown(k) or model.is_byte(k))]
    return Vocabulary({model.id_to_piece(k): model.get_score(k) for k in kept}, any(map(model.is_byte, range(model.get_piece_size()))))


class PieceCounter(dict):
    """Counts tokens of texts; as a mapping, of single words with their space."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.fallback = vocabulary.byte_fallback
        self.missing_score = min(vocabulary.pieces.values(), default=0.0) - UNKNOWN_PENALTY
        self.single = {p for p in vocabulary.pieces if len(p) == 1}
        self.apart = not any(SPACE in p.lstrip(SPACE) for p in vocabulary.pieces)
        self.lines = self.fallback and not any("\n" in p for p in vocabulary.pieces)
        self.matches = ahocorasick.Automaton()
        for piece, score in vocabulary.pieces.items():
            self.matches.add_word(piece, (len(piece), score))
        self.matches.make_automaton()

    def best_path(self, text: str) -> int:
        """The number of tokens on the best path through ``text``."""
        scores, counts, unknown = [0.0], [0], [False]
        found = self.matches.iter(text) if len(self.matches) else iter(())
        end, match = next(found, (len(text), None))
        for at, letter in enumerate(text):
            best = None
            while end == at:  # longest piece first
                score = scores[at + 1 - match[0]]
                if score is not None and (best is None or score + match[1] > best):
                    best, count = score + match[1], counts[at + 1 - match[0]] + 1
                end, match = next(found, (len(text), None))
            missing = False
            if letter not in self.single and (best is None or scores[at] + self.missing_score > best):
                best, missing = scores[at] + self.missing_score, True
                count = counts[at] + (len(letter.encode("utf-8", "replace")) if self.fallback else not unknown[at])
            scores.append(best)
            counts.append(count)
            unknown.append(missing)
        return counts[-1]

    def __missing__(self, word: str) -> int:
        if len(self) >= MEMORY:
            self.clear()
        self[word] = count = self.best_path(word if self.lines and word[:1] == "\n" else SPACE + word)
        return count

    def count(self, text: str) -> int:
        """Tokens of a text with a space before it, as the tokenizer adds one.

        No piece goes on after a word's end, so the best path is that of the
        words one by one; where a vocabulary has such pieces, or unknown
        characters merge over words, the whole text is one path.
        """
        if not text:
            return 0
        if not self.apart or not (self.fallback or SPACE in self.single):
            return self.best_path(SPACE + text.replace(" ", SPACE))
        if "  " in text or " \n" in text or SPACE in text or text[0] in " \n" or text[-1] == " ":
            return sum(map(self.best_path, _RUN.findall(SPACE + text.replace(" ", SPACE))))
        if self.lines:  # a line break is in no piece, so paths part there too
            text = text.replace("\n", " \n")
        return sum(map(self.__getitem__, text.split(" ")))


@lru_cache(maxsize=1)
def _counter(key: str, shared: Broadcast[Vocabulary]) -> PieceCounter:
    """One counter for all tasks of a worker, so that it keeps what it knows."""
    return PieceCounter(shared.value)


def token_counts(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``n_tokens`` of every row: the tokens of its whole text.

    Null and empty texts have 0. Repeated rows and rows without an id are
    counted like others; other columns are ignored.
    """
    shared, key = docs.sparkSession.sparkContext.broadcast(vocabulary), uuid.uuid4().hex

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(key, shared)
        for batch in batches:
            counts = [counter.count(text.as_py() or "") for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64())], ["id", "n_tokens"])

    own = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return own.mapInArrow(run, f"id {own.schema['id'].dataType.simpleString()}, n_tokens long")


def document_token_counts(spark: SparkSession, sf_dir: str, model: str | None = None) -> DataFrame:
    """Tokens of every document, by default with the vocabulary of
    ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names."""
    vocabulary = read_vocabulary(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = read_columns(spark, sf_dir, "documents", "doc_id", "text")
    return token_counts(docs, vocabulary).withColumnRenamed("id", "doc_id")
