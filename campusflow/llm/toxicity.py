"""Toxicity by a weighted grammar of finite-state patterns.

Terms of insult are learned from labelled texts as word beginnings with a
weight; threats are forms of a few verbs. Five small transducers read each
clause that holds such a term: insult, threat, target, negation and reported
speech. Their product tells who is insulted, whether the speaker threatens
someone, and whether that is denied or quoted. A text is as toxic as its worst
clause.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import product

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from campusflow.llm.stored import read_columns, stored

#: Labelled texts that the terms are learned from, about; fewer are all used.
SAMPLE = 20_000
#: Letters of the word beginnings that are tried as terms.
STEMS = (4, 5, 6)
#: Taken off a term's log-odds, which are best on the texts that chose it.
CAUTION = 1.0

#: Words that give a clause its sense, in English, German, French and Spanish.
NEGATIONS = "not never no isn't aren't don't won't nicht kein keine nie pas jamais aucun nunca ningún ninguna".split()
REPORTS = "said says wrote called quoted sagte schrieb nannte dit écrit appelé dijo escribió llamó".split()
#: The speaker, also where only the verb's form tells.
SPEAKERS = "i i'll i'm i'd we we'll we're ich wir werde je nous vais yo nosotros voy vamos".split()
#: People spoken to or about, by forms that may be the subject, and by those that are not.
TARGETS = "you your you're you'll he she they du ihr er sie tu il elle tú usted ustedes él ella".split()
OBJECTS = "him her them dich dir euch ihn ihnen te toi vous lui leur os".split()
SELVES = "yourself yourselves".split()
#: Verbs of harm: their stems, and the endings that each language gives them.
HARM = (("kill hurt shoot stab burn beat", " s ed ing"),
        ("töt schlag erschieß verbrenn umbring", "e en est et st t"),
        ("tu frapp brûl", "er erai erons ons"),
        ("mat golpe quem", "ar aré aremos amos"))
THREATS = {stem + ending for stems, endings in HARM for stem in stems.split() for ending in endings.split(" ")}

CLAUSE_ENDS = ".!?;\n"
_CLAUSE_END = re.compile(f"[{CLAUSE_ENDS}]")
_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")


CLASSES = {word: name for name, words in (("threat", THREATS), ("self", SELVES), ("object", OBJECTS), ("target", TARGETS), ("speaker", SPEAKERS),
                                          ("report", REPORTS), ("negation", NEGATIONS)) for word in words}
PEOPLE = ("target", "object", "self")


@dataclass(frozen=True)
class Transducer:
    """Reads word classes. ``arcs[state, class]`` is the next state; where
    there is none, ``rest[state]`` is. ``reads`` tells in which states what it
    looks for holds."""

    arcs: Mapping[tuple[int, str], int]
    rest: tuple[int, ...]
    reads: tuple[bool, ...]


#: A negation holds for the three words after it, reported speech to the end of the clause.
NEGATION = Transducer({(s, "negation"): 3 for s in range(4)}, (0, 0, 1, 2), (False, True, True, True))
REPORT = Transducer({(0, "report"): 1}, (0, 1), (False, True))
#: An insult (2) and a person (1), in either order: someone is insulted (3).
INSULT = Transducer({(0, "insult"): 2, (1, "insult"): 3, **{(0, c): 1 for c in PEOPLE}, **{(2, c): 3 for c in PEOPLE}}, (0, 1, 2, 3), (False, False, False, True))
#: The speaker (1) does harm (3), unless another subject comes between them:
#: "I know you kill". Harm without the speaker (2) is a threat if told to do to oneself.
THREAT = Transducer({(0, "speaker"): 1, (1, "target"): 0, (0, "threat"): 2, (1, "threat"): 3, (2, "speaker"): 1, (2, "self"): 3}, (0, 1, 2, 3), (False, False, False, True))
#: Harm (1) is done to someone (2), who is named after it or by an object's form.
TARGET = Transducer({(0, "threat"): 1, (1, "target"): 2, **{(s, c): 2 for s in (0, 1) for c in ("object", "self")}}, (0, 1, 2), (False, False, True))


def compose(*machines: Transducer) -> dict[tuple[tuple[int, ...], str], tuple[int, ...]]:
    """The product of machines that read the same words, as one arc table."""
    classes = {c for m in machines for _, c in m.arcs} | {"other"}
    return {(states, c): tuple(m.arcs.get((s, c), m.rest[s]) for m, s in zip(machines, states))
            for states in product(*(range(len(m.rest)) for m in machines)) for c in classes}


MACHINES = (NEGATION, REPORT, INSULT, THREAT, TARGET)
GRAMMAR = compose(*MACHINES)


#: Chance that a text is toxic whose only term stands in such a context
#: (kind, negated, reported, aimed at someone), before labels are seen, and
#: how many labelled texts that opinion is worth.
PRIOR = {(kind, negated, reported, aimed): (0.9 if kind == "insult" else 0.3 + 0.4 * aimed) * (0.3 if negated else 1) * (0.5 if reported else 1)
         for kind, negated, reported, aimed in product(("insult", "threat"), *[(False, True)] * 3)}
PRIOR_TEXTS = 4
CONTEXTS = [None, *PRIOR]

#: Log-odds from which a term's own weight doesn't blur what its context does.
SURE = 2.0

Context = tuple[str, bool, bool, bool]


@dataclass(frozen=True)
class ToxicityModel:
    """``terms`` maps word beginnings to log-odds of a toxic text, and
    ``contexts`` where they stand; ``base`` holds for texts without a term."""

    terms: dict[str, float]
    contexts: dict[Context, float]
    base: float

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        """Finds the terms, so that only their clauses are read word by word."""
        found = ahocorasick.Automaton()
        for term in (*self.terms, *THREATS):
            found.add_word(term, len(term))
        found.make_automaton()
        return found

    def evidence(self, text: str) -> Iterator[tuple[Context, float]]:
        """The context and weight of every term in a text."""
        text, read = text.lower(), 0
        for last, length in self.automaton.iter(text):
            start = last + 1 - length
            if start >= read and not (start and text[start - 1].isalpha()):
                begin = max(read, *(text.rfind(mark, read, start) + 1 for mark in CLAUSE_ENDS))
                end = _CLAUSE_END.search(text, start)
                read = end.end() if end else len(text)
                yield from self.read_clause(text[begin:read])

    def read_clause(self, clause: str) -> Iterator[tuple[Context, float]]:
        """Run the grammar over a clause. Negation and report count where they
        stand before a term, who insults or threatens whom by the whole clause."""
        terms, states = [], (0,) * len(MACHINES)
        for word in _WORD.findall(clause):
            weight = next((self.terms[word[:n]] for n in reversed(STEMS) if word[:n] in self.terms), None)
            name = CLASSES.get(word, "other") if weight is None else "insult"
            if name in ("insult", "threat"):
                terms.append((name, math.inf if weight is None else weight, states))
            states = GRAMMAR[states, name]
        _, _, insulted, threatens, someone = (machine.reads[state] for machine, state in zip(MACHINES, states))
        for name, weight, (negation, report, *_) in terms:
            aimed = insulted if name == "insult" else threatens and someone
            yield (name, NEGATION.reads[negation], REPORT.reads[report], aimed), weight

    def score(self, text: str) -> float:
        """A term weighs as much as the weaker of itself and its context, a
        text as much as its heaviest term."""
        odds = max((min(weight, self.contexts[context]) for context, weight in self.evidence(text)), default=self.base)
        return 1 / (1 + math.exp(-max(odds, self.base)))

    def column(self, text: Column | str) -> Column:
        """The score of a text column, from 0 to 1. Null texts count as empty."""
        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            return pa.array([self.score(text.as_py() or "") for text in texts], pa.float64())
        return toxicity(text)


def learn_terms(labelled: DataFrame) -> dict[str, float]:
    """Word beginnings that mark toxic texts, with their log-odds, from rows
    ``(text, toxic)``.

    A beginning counts once for each text and each word that it follows,
    whichever are fewer, so that neither copies of a text nor repeats within
    one weigh more. It is kept if toxic texts hold it so much
    more often that chance would bring up none of all that were tried.
    """
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), F.lit(1))
    before = F.concat(F.array(F.lit("")), words)
    pairs = F.zip_with(before, words, lambda a, b: F.struct(a.alias("before"), b.alias("word")))
    rows = labelled.select("toxic", F.xxhash64("text").alias("doc"), F.explode(pairs).alias("p")).where("p.word IS NOT NULL")
    stems = F.array_distinct(F.array(*(F.substring("p.word", 1, n) for n in STEMS)))
    seen = rows.select("toxic", "doc", "p.before", F.explode(stems).alias("term"))
    held = seen.groupBy("term", "toxic").agg(F.least(F.countDistinct("before"), F.countDistinct("doc")).cast("double").alias("n"))
    counts = stored(held.groupBy("term").agg(F.sum(F.col("n") * F.col("toxic")).alias("yes"), F.sum(F.col("n") * (1 - F.col("toxic"))).alias("no")), "terms")
    tried, yes, no = counts.agg(F.count("*"), F.sum("yes"), F.sum("no")).first()
    if not yes or not no:
        return {}
    share = yes / (yes + no)

    def gain(yes: Column, no: Column) -> Column:
        both = yes + no
        return yes * F.log(yes / both / share) + F.when(no > 0, no * F.log(no / both / (1 - share))).otherwise(0)

    likelier = F.col("yes") * (1 - share) > F.col("no") * share
    strong = counts.where(likelier & (gain(F.col("yes"), F.col("no")) > math.log(tried) + 2))
    left = {r["term"]: [r["yes"], r["no"]] for r in strong.collect()}  # bounded by the labelled texts
    terms = {}
    for term in sorted(left, key=len, reverse=True):  # a shorter one gets what no longer one explains
        own = left[term]
        odds = math.log((own[0] + 0.5) / (own[1] + 0.5)) - CAUTION
        if own[0] >= 3 and odds > math.log(share / (1 - share)):
            terms[term] = odds
            for n in range(1, len(term)):
                if term[:n] in left:
                    left[term[:n]] = [max(0, a - b) for a, b in zip(left[term[:n]], own)]
    return terms


def fit(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Learn terms and contexts from labelled texts (1: toxic, 0: not).

    Rows without a text or label are left out. The caller bounds the rows;
    this process gets the terms and sixteen context counts. If one of the
    labels is missing, only threats are known, by their prior weights.
    """
    rows = labelled.select(F.col(text_col).cast("string").alias("text"), F.col(label_col).cast("int").alias("toxic")).where("text IS NOT NULL AND toxic IN (0, 1)")
    model = ToxicityModel(learn_terms(rows), {}, -3.0)

    def count_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for text, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
                for context in {c for c, weight in model.evidence(text.as_py()) if weight >= SURE} or {None}:
                    seen[context, toxic] += 1
        keys = list(seen)
        yield pa.RecordBatch.from_arrays([pa.array([CONTEXTS.index(c) for c, _ in keys], pa.int32()), pa.array([t for _, t in keys], pa.int32()), pa.array([seen[k] for k in keys], pa.int64())], ["context", "toxic", "n"])

    found = rows.mapInArrow(count_contexts, "context int, toxic int, n long").groupBy("context", "toxic").agg(F.sum("n")).collect()
    seen = {(CONTEXTS[context], toxic): n for context, toxic, n in found}

    def log_odds(context: Context | None, prior: float) -> float:
        return math.log((seen.get((context, 1), 0) + PRIOR_TEXTS * prior) / (seen.get((context, 0), 0) + PRIOR_TEXTS * (1 - prior)))

    return ToxicityModel(model.terms, {context: log_odds(context, prior) for context, prior in PRIOR.items()}, min(-0.1, log_odds(None, 0.05)))


def document_toxicity(spark: SparkSession, sf_dir: str, sample: int = SAMPLE) -> DataFrame:
    """The toxicity of every document, learned from the labels of four fifths
    of them; the others are held out to measure it.

    About ``sample`` labelled documents, picked by a hash of their id, are
    learned from."""
    docs = read_columns(spark, sf_dir, "documents", "doc_id", "text")
    labels = read_columns(spark, sf_dir, "labels", "doc_id", "toxic").where("toxic IS NOT NULL")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    labels = labels.where(~held_out)
    rate = min(1.0, sample / max(1, labels.count()))
    picked = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < rate * (1 << 20))
    model = fit(docs.join(F.broadcast(picked), "doc_id"))  # bounded by the sample size
    scored = docs.select("doc_id", held_out.alias("held_out"), model.column("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
