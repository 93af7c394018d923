"""Documents that hold benchmark questions, also with other numbers and names.

Texts are reduced to templates: numbers, units and names become typed
placeholders. Windows of a question's template are looked up in every
document's, and the values behind the placeholders must correspond one to
one, so that a question counts as leaked when its words are there and its
slots were filled anew, but not when only its phrases are. Questions too
short for windows, or with too few plain words, are looked up word for word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.pandas.types import to_arrow_type

from campusflow.llm.stored import read_columns
from campusflow.llm.words import chunks, seeds, word_hashes, word_spans

#: Words of a template window, and how many of them must be no placeholders.
WINDOW, LEAST_PLAIN = 8, 5
#: Share of a question's words that its windows in a document must cover.
MIN_COVER = 0.5
#: Words that may be inserted or missing where a document repeats a question.
SHIFT = 8
#: Questions held by a task at once; more are looked up in several passes.
BLOCK = 20_000

UNITS = "mm cm m km g kg t ml l s min h hours minutes seconds days weeks years miles feet inches pounds euros dollars % € $ £".split()

_SPLIT = np.arange(256, dtype=np.uint8)
_SPLIT[[ord(c) for c in ".,;:!?()[]{}\"<>|*&#_=+/\\~^`-"]] = 32
_ENDS = np.isin(np.arange(256), [ord(c) for c in ".!?:\n"])
_DIGIT = (np.arange(256) >= 48) & (np.arange(256) < 58)
_PLAIN, _NUMBER, _UNIT, _NAME = range(4)
_PLACEHOLDERS = np.concatenate([[0], seeds(3, 7)]).astype(np.uint64)


def _one_text(text: str) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)
    return data, np.array([0, len(data)])


_UNIT_HASHES = word_hashes(*_one_text(" ".join(UNITS)))[0]


def template_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash and kind (plain, number, unit, name) of every word, without
    punctuation, and each text's word count. A word with a digit is a number;
    a known unit after a number is a unit; a capitalised word is a name,
    unless it begins a sentence."""
    split = _SPLIT[data]
    starts, ends, counts = word_spans(split, offsets)
    words, _ = word_hashes(split, offsets)
    kinds = np.zeros(len(words), dtype=np.int8)
    if len(words):
        digits = np.concatenate([[0], np.cumsum(_DIGIT[data])])
        number = digits[ends] > digits[starts]
        first = np.zeros(len(words), dtype=bool)
        first[(np.cumsum(counts) - counts)[counts > 0]] = True
        stops = np.concatenate([[0], np.cumsum(_ENDS[data])])
        first[1:] |= stops[starts[1:]] > stops[ends[:-1]]
        kinds[(data[starts] >= 65) & (data[starts] <= 90) & ~first] = _NAME
        kinds[1:][number[:-1] & np.isin(words[1:], _UNIT_HASHES)] = _UNIT
        kinds[number] = _NUMBER
    return words, kinds, counts


def template_windows(words: np.ndarray, kinds: np.ndarray, counts: np.ndarray, width: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """The hash of the template window that begins at each word, and whether
    it lies in one text and has enough plain words to tell anything."""
    tokens = np.where(kinds == _PLAIN, words, _PLACEHOLDERS[kinds])
    size = max(0, len(words) - width + 1)
    hashes = sum((tokens[k:k + size] * f for k, f in enumerate(seeds(width, 3))), np.zeros(size, np.uint64))
    plain = np.concatenate([[0], np.cumsum(kinds == _PLAIN)])
    text = np.repeat(np.arange(len(counts)), counts)
    return hashes, (text[:size] == text[width - 1:]) & (plain[width:] - plain[:size] >= LEAST_PLAIN)


def _share(size: int, begins: Iterable[int]) -> float:
    """The share of ``size`` words that windows from ``begins`` on cover."""
    covered = np.zeros(size, dtype=bool)
    for begin in begins:
        covered[begin:begin + WINDOW] = True
    return float(covered.mean())


def _runs(words: np.ndarray, width: int) -> np.ndarray:
    """The hash of the ``width`` words from each word on."""
    size = max(0, len(words) - width + 1)
    return sum((words[k:k + size] * f for k, f in enumerate(seeds(width, 11))), np.zeros(size, np.uint64))


@dataclass(frozen=True)
class Questions:
    """Template windows of a block of questions, sorted by hash, with the
    question and word that each begins at. ``exact`` has the questions that
    windows cannot cover, by how many of their first words, at most a
    window's, are hashed, and by that hash."""

    ids: list
    words: list[np.ndarray]
    kinds: list[np.ndarray]
    hashes: np.ndarray
    places: np.ndarray
    exact: dict[int, dict[int, list[int]]]

    @classmethod
    def of(cls, ids: list, texts: list[str]) -> Questions:
        words, kinds, hashes, places = [], [], [np.zeros(0, np.uint64)], [np.zeros((0, 2), np.int64)]
        exact: dict[int, dict[int, list[int]]] = defaultdict(lambda: defaultdict(list))
        for k, text in enumerate(texts):
            own, kind, count = template_words(*_one_text(text))
            found, usable = template_windows(own, kind, count)
            at = np.flatnonzero(usable)
            words.append(own)
            kinds.append(kind)
            if len(own) and _share(len(own), at) < MIN_COVER:
                width = min(len(own), WINDOW)
                exact[width][int(_runs(own[:width], width)[0])].append(k)
                continue
            hashes.append(found[at])
            places.append(np.column_stack([np.full(len(at), k), at]))
        hashes, places = np.concatenate(hashes), np.concatenate(places)
        order = np.argsort(hashes, kind="stable")
        return cls(ids, words, kinds, hashes[order], places[order], {width: dict(found) for width, found in exact.items()})

    def copies(self, words: np.ndarray, counts: np.ndarray) -> Iterator[tuple[int, int]]:
        """``(text, question)`` for questions of ``exact`` whose words the
        texts hold in a row."""
        ends = np.cumsum(counts)
        for width, questions in self.exact.items():
            runs, known = _runs(words, width), np.sort(np.array(list(questions), dtype=np.uint64))
            hits = np.flatnonzero(known[np.minimum(np.searchsorted(known, runs), len(known) - 1)] == runs)
            texts = np.searchsorted(ends, hits, side="right")
            inside = hits + width <= ends[texts]
            hits, texts = hits[inside], texts[inside]
            if width < WINDOW:
                _, first = np.unique(np.column_stack([texts.astype(np.uint64), runs[hits]]), axis=0, return_index=True)
                hits, texts = hits[first], texts[first]
            found = {(text, question) for at, text in zip(hits.tolist(), texts.tolist()) for question in questions[int(runs[at])]
                     if at + len(self.words[question]) <= ends[text] and np.array_equal(words[at:at + len(self.words[question])], self.words[question])}
            yield from sorted(found)

    def leaks(self, words: np.ndarray, kinds: np.ndarray, places: np.ndarray) -> Iterator[tuple[int, float, int]]:
        """Questions found in one text whose windows at ``places`` are known:
        (question, share of its words covered, slots filled anew)."""
        by_question = defaultdict(list)
        hashes, _ = template_windows(words, kinds, np.array([len(words)]))
        for at in places:
            low, high = np.searchsorted(self.hashes, hashes[at], side="left"), np.searchsorted(self.hashes, hashes[at], side="right")
            for question, begin in self.places[low:high]:
                by_question[int(question)].append((int(begin), int(at)))
        for question, found in by_question.items():
            cover, new = self._best(question, found, words)
            if cover >= MIN_COVER:
                yield question, cover, new

    def _best(self, question: int, found: list[tuple[int, int]], words: np.ndarray) -> tuple[float, int]:
        """The largest share of a question that windows with one mapping of
        slots cover, and how many slots it fills anew.

        Every place where the text may repeat the question has a mapping of
        its own. The best one then takes what fits it from elsewhere."""
        own, slots = self.words[question], self.kinds[question]
        most = _share(len(own), {begin for begin, _ in found})
        if most < MIN_COVER:
            return 0.0, 0
        pairs = {(begin, at): {(int(own[begin + k]), int(words[at + k])) for k in range(WINDOW) if slots[begin + k] != _PLAIN} for begin, at in found}

        def fill(order: list[tuple[int, int]]) -> tuple[float, int]:
            begins, forth, back = set(), {}, {}
            for hit in order:
                new = pairs[hit]
                if all(forth.get(a, b) == b and back.get(b, a) == a for a, b in new) and len(new) == len({a for a, _ in new}) == len({b for _, b in new}):
                    forth.update(new)
                    back.update((b, a) for a, b in new)
                    begins.add(hit[0])
            return _share(len(own), begins), -sum(a != b for a, b in forth.items())

        by_place = sorted(found, key=lambda hit: (hit[1] - hit[0], hit[0]))
        places = np.array([at - begin for begin, at in by_place])
        best, best_place = fill(sorted(found)), None
        near = (0.0, 0)
        for place in np.unique(places).tolist():
            if best[0] == most and best[1] == 0 or near[0] == most and near[1] == 0:
                break
            low, high = np.searchsorted(places, [place - SHIFT, place + SHIFT + 1])
            here = fill(sorted(by_place[low:high], key=lambda hit: abs(hit[1] - hit[0] - place)))
            if here > near:
                near, best_place = here, place
        if best_place is not None:
            best = max(best, near, fill(sorted(by_place, key=lambda hit: abs(hit[1] - hit[0] - best_place))))
        return best[0], -best[1]


def find_leaks(docs: DataFrame, questions: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               question_id_col: str = "item_id", question_col: str = "text") -> DataFrame:
    """``(id, question_id, cover, new_values)``: every question that a document
    holds, the share of its words found there, and how many numbers, units
    and names differ from the original.

    Questions are looked up in blocks of ``BLOCK``, so a task's memory does
    not grow with the benchmark; every block meets every document. Questions
    that windows cannot cover by ``MIN_COVER``, as short ones and lists of
    numbers or names, are found only as exact copies, with a cover of 1. A
    question without words is never found, nor is anything in a document
    without text. Repeated rows give repeated results.
    """
    session = docs.sparkSession
    own = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    asked = questions.select(F.col(question_id_col).alias("id"), F.col(question_col).cast("string").alias("text")).where("text IS NOT NULL")
    kinds = own.schema["id"].dataType, asked.schema["id"].dataType
    schema = f"id {kinds[0].simpleString()}, question_id {kinds[1].simpleString()}, cover double, new_values int"
    question_type = to_arrow_type(kinds[1])

    def look_up(block: list):
        shared = session.sparkContext.broadcast(Questions.of([r["id"] for r in block], [r["text"] for r in block]))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known, found = shared.value, []
            for batch in batches:
                for first, _, data, offsets in chunks(batch.column(1)):
                    words, kinds, counts = template_words(data, offsets)
                    hashes, usable = template_windows(words, kinds, counts)
                    at = np.minimum(np.searchsorted(known.hashes, hashes), max(0, len(known.hashes) - 1))
                    hits = np.flatnonzero(usable & (known.hashes[at] == hashes)) if len(known.hashes) else np.zeros(0, np.int64)
                    ends = np.cumsum(counts)
                    texts = np.searchsorted(ends, hits, side="right")
                    for text in np.unique(texts):
                        begin = ends[text] - counts[text]
                        for question, cover, new in known.leaks(words[begin:ends[text]], kinds[begin:ends[text]], hits[texts == text] - begin):
                            found.append((batch.column(0)[first + int(text)].as_py(), known.ids[question], cover, new))
                    found += ((batch.column(0)[first + text].as_py(), known.ids[question], 1.0, 0) for text, question in known.copies(words, counts))
                if found:
                    columns = list(zip(*found))
                    yield pa.RecordBatch.from_arrays([pa.array(columns[0], batch.column(0).type), pa.array(columns[1], question_type), pa.array(columns[2]), pa.array(columns[3], pa.int32())], ["id", "question_id", "cover", "new_values"])
                    found = []
        return own.mapInArrow(run, schema)

    rows, out = asked.toLocalIterator(), None
    while block := list(islice(rows, BLOCK)):
        out = look_up(block) if out is None else out.unionByName(look_up(block))
    return session.createDataFrame([], schema) if out is None else out


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents that hold questions of the benchmark, with the questions."""
    docs = read_columns(spark, sf_dir, "documents", "doc_id", "text")
    leaks = find_leaks(docs, read_columns(spark, sf_dir, "benchmark", "item_id", "text"))
    return leaks.withColumnsRenamed({"id": "doc_id", "question_id": "item_id"})
