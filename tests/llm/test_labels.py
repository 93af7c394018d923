"""Languages, toxicity, licences and benchmark questions."""

from __future__ import annotations

import os
import textwrap

from campusflow.llm import language_id, toxicity
from campusflow.llm.decontamination import find_leaks
from campusflow.llm.language_id import codewords, fit
from campusflow.llm.licence_texts import MIT, TERMS, TEXTS, known_texts, published
from campusflow.llm.licences import find_licences
from tests.conftest import scale_dir

LANGUAGES = {"en": "the house and the garden are where they were", "de": "das Haus und der Garten sind nicht verschwunden",
             "fr": "la maison et le jardin sont toujours à leur place"}


def test_codewords_are_apart():
    for languages in (2, 4, 5, 9, 40):
        code = codewords(languages).astype(int)
        apart = [(a != b).sum() for k, a in enumerate(code) for b in code[:k]]
        assert min(apart) >= max(1, code.shape[1] // 4)


def test_languages_of_odd_texts(docs):
    model = fit(docs([(k, f"{text} {k}", lang) for lang, text in LANGUAGES.items() for k in range(20)] + [(99, None, "xx"), (98, "text", None)]))
    assert model.languages == ["de", "en", "fr"]
    rows = [(1, "The garden and the house"), (2, "der Garten und das Haus"), (3, None), (4, ""), (5, "12 %% 34"), (6, "日本"), (7, "the garden " * 50_000)]
    got = {r.doc_id: r.p.lang for r in docs(rows).select("doc_id", model.column("text").alias("p")).collect()}
    assert (got[1], got[2], got[3], got[4], got[5], got[7]) == ("en", "de", "und", "und", "und", "en") and got[6] in model.languages


def test_nothing_is_learned_from_no_labels(docs):
    model = fit(docs([(1, "some text")]))
    assert [r.p.lang for r in docs([(1, "some text")]).select(model.column("text").alias("p")).collect()] == ["und"]


def test_held_out_languages_are_right(spark):
    known = spark.read.parquet(os.path.join(scale_dir("sf0.01"), "documents.parquet")).select("doc_id", "lang")
    rows = language_id.document_languages(spark, scale_dir("sf0.01")).where("held_out").join(known, "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.98 * len(rows) > 0


def test_held_out_toxicity(spark):
    known = spark.read.parquet(os.path.join(scale_dir("sf0.1"), "labels.parquet")).select("doc_id", "toxic")
    rows = toxicity.document_toxicity(spark, scale_dir("sf0.1")).where("held_out").join(known, "doc_id").where("toxic IS NOT NULL").collect()
    assert sum(r.toxic == r.predicted for r in rows) >= 0.93 * len(rows) > 0
    clean = [r for r in rows if r.toxic == 0]
    assert sum(r.predicted for r in clean) <= 0.02 * len(clean)


def test_context_of_a_term():
    model = toxicity.ToxicityModel({"stup": 4.0}, {c: (1.0 if not (c[1] or c[2]) else -1.0) for c in toxicity.PRIOR}, -3.0)
    contexts = {text: [c for c, _ in model.evidence(text)] for text in ("You are stupid.", "He is not stupid", "She said you were stupid!", "stupid. Not here", "Unstupid, fine", "")}
    assert list(contexts.values()) == [[("insult", False, False, True)], [("insult", True, False, True)], [("insult", False, True, True)], [("insult", False, False, False)], [], []]
    assert model.score("You are stupid.") > 0.5 > model.score("He is not stupid") > model.score("")


def test_who_threatens_whom():
    """Clauses made up for the test."""
    model = toxicity.ToxicityModel({}, {}, -3.0)

    def aimed(text):
        return [c[3] for c, _ in model.evidence(text)]
    threats = ("I will kill you", "We'll burn them", "ich werde dich töten", "Je vais te frapper", "te voy a matar", "Kill yourself", "I'm killing him")
    others = ("You will kill me", "He killed the lights", "I know you kill time", "They burn wood", "er wird töten", "I beat the eggs")
    assert [aimed(text) for text in threats] == [[True]] * len(threats)
    assert [aimed(text) for text in others] == [[False]] * len(others)
    assert [c[:3] for c, _ in model.evidence("I won't hurt you. He said I will hurt you")] == [("threat", True, False), ("threat", False, True)]


def test_toxicity_without_labels(docs):
    model = toxicity.fit(docs([]).selectExpr("text", "1 AS toxic"))
    assert all(0 <= r.s < 0.5 for r in docs([(1, None), (2, ""), (3, "fine")]).select(model.column("text").alias("s")).collect())


def test_licences(spark, docs):
    known = spark.createDataFrame(known_texts(), "licence string, text string")
    rows = [(1, "MIT Licence\n\nCopyright (c) 2020 Somebody\n" + MIT.upper()), (2, "Intro.\n\n" + MIT.replace("\n\n", "\n") + "\n\nMore."),
            (3, "Text.\nreleased under the  MIT-license\nLicensed under CC BY-NC 4.0!"), (4, "The MIT License is short."), (5, None), (6, "")]
    got = {r.id: (r.whole_text, r.licences) for r in find_licences(docs(rows), known).collect()}
    assert got == {1: ("MIT", ["MIT"]), 2: (None, ["MIT"]), 3: (None, ["CC-BY-NC-4.0", "MIT"]), 4: (None, []), 5: (None, []), 6: (None, [])}
    assert find_licences(docs([]), known).count() == 0


def test_licences_inside_longer_texts(spark, docs):
    known = spark.createDataFrame(known_texts(), "licence string, text string")
    rows = [(k, f"/* Tool.\n{text} */\n\nint main() {{}}\n\n{MIT}\nMore.") for k, text in enumerate(TEXTS.values())]
    got = {r.id: (r.whole_text, r.licences) for r in find_licences(docs([*rows, (99, MIT[:-30])]), known).collect()}
    assert got == {k: (None, sorted({name, "MIT"})) for k, name in enumerate(TEXTS)} | {99: (None, [])}


def test_licences_in_any_line_width(spark, docs):
    known = spark.createDataFrame(known_texts(), "licence string, text string")
    texts = {**TEXTS, **{name: published(name)[1] for name in TERMS}}
    head = "Copyright (c) 2020, Somebody\nAll rights reserved.\n\n"
    rows = [((k, width), head + "\n\n".join(textwrap.fill(p, width) for p in text.split("\n\n"))) for k, text in enumerate(texts.values()) for width in range(70, 81)]
    got = {r.id: (r.whole_text, r.licences) for r in find_licences(docs([(100 * k + width, text) for (k, width), text in rows]), known).collect()}
    assert got == {100 * k + width: (name, [name]) for k, name in enumerate(texts) for width in range(70, 81)}


def test_published_licences_and_file_headers(spark, docs):
    known = spark.createDataFrame(known_texts(), "licence string, text string")
    apache = """# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
import os"""
    gnu = """ * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version."""
    whole = {k: published(name)[0] for k, name in enumerate(TERMS)}
    inside = {100 + k: f"Read me.\n\n{published(name)[1]}\n\nMore." for k, name in enumerate(TERMS)}
    rows = [*whole.items(), *inside.items(), (200, apache), (201, gnu), (202, gnu.replace("General", "Affero General")),
            (203, gnu.replace("General", "Lesser General").replace("either version 3", "version 2.1"))]
    got = {r.id: (r.whole_text, r.licences) for r in find_licences(docs(rows), known).collect()}
    for k, name in enumerate(TERMS):
        assert got[k][0] == name and name in got[k][1] and got[100 + k] == (None, [name])
    assert [got[k][1] for k in (200, 201, 202, 203)] == [["Apache-2.0"], ["GPL-3.0"], ["AGPL-3.0"], ["LGPL-2.1"]]


def test_questions_with_other_values_are_leaks(spark, docs):
    question = "A train leaves for the coast with Anna and carries 12 kg of apples. How many apples does Anna sell if 12 are bad?"
    questions = spark.createDataFrame([(1, question), (2, None), (3, "short one"), (4, "")], "item_id int, text string")
    other = question.replace("Anna", "Boris").replace("12", "30")
    rows = [(1, f"Before. {question} After."), (2, f"x {other}"), (3, other.replace("30 are", "7 are").replace("Boris sell", "Clara sell")),
            (4, "A train leaves for the coast with nobody."), (5, None), (6, "")]
    got = {(r.id, r.question_id): (r.cover, r.new_values) for r in find_leaks(docs(rows), questions).collect()}
    assert got[1, 1][1] == 0 and got[2, 1][1] == 2 and got[1, 1][0] > 0.9
    assert {k for k, _ in got} <= {1, 2, 3} and got.get((3, 1), (0, 0))[0] < got[2, 1][0]
    assert find_leaks(docs(rows), questions.where("false")).count() == 0


def test_a_question_after_its_opening_with_other_values(spark, docs):
    question = "every day Alice walks to the market and leaves with 5 apples for Carol who bakes them while Alice waits and Carol sings"
    questions = spark.createDataFrame([(1, question)], "item_id int, text string")
    opening = "every day Bob walks to the market and leaves"
    rows = [(1, f"so {opening}. So {question}"), (2, f"so {question}. So {opening}"), (3, f"so {opening}"), (4, f"so {opening} " * 50 + question)]
    got = {r.id: (r.cover, r.new_values) for r in find_leaks(docs(rows), questions).collect()}
    assert got.keys() == {1, 2, 4} and set(got.values()) == {(1.0, 0)}


def test_short_questions_and_lists_are_found_word_for_word(spark, docs):
    asked = {1: "What is 17 + 25?", 2: "Sort 9 4 7 1 8 3 2 6 5 0 11 12", 3: "Why?", 4: "What is 17 + 25?", 5: "?!", 6: "Add Anna Boris Clara Dora Emil Fritz Gerda and Hans"}
    questions = spark.createDataFrame(list(asked.items()), "item_id int, text string")
    rows = [(1, f"Say: {asked[1]} Or say: {asked[1]}"), (2, f"{asked[2]}"), (3, asked[2][:-2] + "13"), (4, "What is 17"), (5, "+ 25? Why? ?!"), (6, f"Now {asked[6]}"), (7, None), (8, "Sort 9 4 7 1 8 3 2 6 5 0 11")]
    got = sorted((r.id, r.question_id, r.cover, r.new_values) for r in find_leaks(docs(rows).coalesce(1), questions).collect())
    assert got == [(1, 1, 1.0, 0), (1, 4, 1.0, 0), (2, 2, 1.0, 0), (5, 3, 1.0, 0), (6, 6, 1.0, 0)]
