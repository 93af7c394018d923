"""Language identification with error-correcting output codes.

Every language has a codeword. One binary classifier per bit, over letter
trigrams, predicts that bit for a text; the text gets the language whose
codeword lies nearest, each bit counting by how well it tells that language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from campusflow.llm.stored import read_columns
from campusflow.llm.words import chunks

UNDETERMINED = "und"
#: Labelled texts that a language is learned from, about; fewer are all used.
SAMPLE_PER_LANGUAGE = 2000
#: Hashed trigrams, and the index of the places that have none.
FEATURES = 1 << 15
#: Below this score two languages are close and a text counts as ambiguous.
CLEAR_SCORE = 0.6

_LETTERS = np.where((np.arange(256) >= 128) | ((np.arange(256) >= 97) & (np.arange(256) <= 122)), np.arange(256), 32).astype(np.uint32)
_LETTERS[65:91] = np.arange(97, 123)


def codewords(languages: int) -> np.ndarray:
    """One row of +1 and -1 per language.

    Up to five languages get every split into two groups; more get the
    best-separated of fifty random codes of about ten bits a doubling.
    """
    if languages <= 1:
        return np.ones((languages, 1), dtype=np.int8)
    if languages <= 5:
        splits = np.arange(1, 2 ** (languages - 1))
        rest = (splits[None, :] >> np.arange(languages - 1)[:, None]) & 1
        return np.vstack([np.zeros_like(splits), rest]).astype(np.int8) * -2 + 1
    draw, best = np.random.default_rng(languages), (-1, None)
    for _ in range(50):
        code = draw.choice(np.array([-1, 1], dtype=np.int8), size=(languages, int(np.ceil(10 * np.log2(languages)))))
        apart = code.shape[1] - (code.astype(int) @ code.T.astype(int))[~np.eye(languages, dtype=bool)].max()
        if apart > best[0] and (abs(code.sum(axis=0)) < languages).all():
            best = apart, code
    return best[1]


def trigrams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The hashed trigram that begins at each byte; the last two of a text have none."""
    letters = _LETTERS[data]
    out = np.full(len(data), FEATURES, dtype=np.int64)
    if len(data) > 2:
        code = (letters[:-2] << 16) | (letters[1:-1] << 8) | letters[2:]
        out[:-2] = (code * np.uint32(0x9E3779B1)) >> np.uint32(17)
        out[:-2][code == 0x202020] = FEATURES
    for back in (1, 2):
        last = offsets[1:] - back
        out[last[last >= offsets[:-1]]] = FEATURES
    return out


@dataclass(frozen=True)
class LanguageModel:
    """What ``fit`` learns: ``weights[trigram, bit]`` and ``trust[language, bit]``."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def margins(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """How strongly each text favours a set bit, per text and bit."""
        out = np.zeros((len(offsets) - 1, self.code.shape[1]))
        full = np.flatnonzero(np.diff(offsets))
        if len(full):
            found = trigrams(data, offsets)
            used = np.add.reduceat(found < FEATURES, offsets[:-1][full], dtype=np.int64)
            out[full] = np.add.reduceat(self.weights[found], offsets[:-1][full]) / np.sqrt(used + 1)[:, None]
        return out

    def decode(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The language of the least weighted logistic loss, and its share of certainty."""
        loss = np.stack([(np.logaddexp(0, -code * margins) * trust).sum(axis=1) for code, trust in zip(self.code, self.trust)], axis=1)
        share = np.exp(loss.min(axis=1, keepdims=True) - loss)
        return loss.argmin(axis=1), 1 / share.sum(axis=1)

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """``lang``, ``score`` and ``ambiguous`` of every text."""
        names, scores = [], []
        for first, end, data, offsets in chunks(texts, max(100_000, 16_000_000 // self.code.shape[1])):
            best, share = self.decode(self.margins(data, offsets)) if self.languages else (None, None)
            plain = np.concatenate([[0], np.cumsum((_LETTERS[data] > 96) & (data < 128))])
            plain = plain[offsets[1:]] > plain[offsets[:-1]]
            for k in range(end - first):
                known = self.languages and (plain[k] or any(map(str.isalpha, texts[first + k].as_py() or "")))
                names.append(self.languages[best[k]] if known else UNDETERMINED)
                scores.append(float(share[k]) if known else 0.0)
        scores = np.array(scores, dtype=np.float64)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores), pa.array(scores < CLEAR_SCORE)], ["lang", "score", "ambiguous"])

    def column(self, text: Column | str) -> Column:
        """The prediction for a text column, as one struct column.

        Null texts and texts without a letter, and every text when nothing
        was learned, get ``und`` with score 0, flagged as ambiguous.
        """
        @F.arrow_udf("lang string, score double, ambiguous boolean")
        def language(texts: pa.Array) -> pa.Array:
            return self.predict(texts)
        return language(text)


def _count_trigrams(languages: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(languages * (FEATURES + 1), dtype=np.int64)
        for batch in batches:
            own = np.asarray(batch.column(0))
            for first, end, data, offsets in chunks(batch.column(1)):
                total += np.bincount(np.repeat(own[first:end], np.diff(offsets)) * (FEATURES + 1) + trigrams(data, offsets), minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["feature", "n"])
    return run


def _count_right_bits(model: LanguageModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        right = np.zeros((len(model.languages), model.code.shape[1] + 1), dtype=np.int64)
        for batch in batches:
            own = np.asarray(batch.column(0))
            for first, end, data, offsets in chunks(batch.column(1)):
                hit = model.margins(data, offsets) * model.code[own[first:end]] > 0
                np.add.at(right, own[first:end], np.column_stack([hit, np.ones(end - first, dtype=bool)]))
        at = np.flatnonzero(right)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(right.ravel()[at])], ["feature", "n"])
    return run


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", *, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn the languages of the rows that have a text and a language.

    About ``per_language`` texts of each language, picked by a hash of the
    text, are read whole; their trigram counts are summed on the executors.
    Without such rows the model knows no language. The data reaching this
    process grows with the number of languages, not of texts.
    """
    rows = labelled.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text")).where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    code = codewords(len(languages))
    if not languages:
        return LanguageModel([], code, np.zeros((FEATURES + 1, 1), np.float32), np.zeros((0, 1)))
    known = rows.sparkSession.createDataFrame([(x, k, min(1.0, per_language / sizes[x])) for k, x in enumerate(languages)], "lang string, own int, rate double")
    picked = rows.join(F.broadcast(known), "lang").where((F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < F.col("rate") * (1 << 20))).select("own", "text")

    def summed(counter, shape: tuple[int, int]) -> np.ndarray:
        found = picked.mapInArrow(counter, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n")).toPandas()
        out = np.zeros(shape[0] * shape[1])
        out[found["feature"].to_numpy(np.int64)] = found["n"]
        return out.reshape(shape)

    counts = summed(_count_trigrams(len(languages)), (len(languages), FEATURES + 1))[:, :FEATURES] + 0.1
    rates = counts / counts.sum(axis=1, keepdims=True)
    sides = [np.stack([rates[side].mean(axis=0) if side.any() else np.full(FEATURES, 1 / FEATURES) for side in (code == sign).T]) for sign in (1, -1)]
    weights = np.vstack([(np.log(sides[0]) - np.log(sides[1])).T, np.zeros((1, code.shape[1]))]).astype(np.float32)
    even = LanguageModel(languages, code, weights, np.ones(code.shape))
    right = summed(_count_right_bits(even), (len(languages), code.shape[1] + 1))
    trust = (right[:, :-1] + 1) / (right[:, -1:] + 2)
    return LanguageModel(languages, code, weights, trust / trust.sum(axis=1, keepdims=True) * code.shape[1])


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The predicted language of every document, learned from the known
    languages of three quarters of them; the others are held out to measure it."""
    docs = read_columns(spark, sf_dir, "documents", "doc_id", "text", "lang")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    model = fit(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), model.column("text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.ambiguous")
