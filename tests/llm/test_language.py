"""Language identification on unseen text. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

from tempolake.llm.language import languages, predict_languages, train_languages

SYLLABLES = {"aa": "lo ka mi tu ra", "bb": "schu ver ung zeit ich", "cc": "ção nh ões ma que"}


def prose(lang, rng, words):
    parts = SYLLABLES[lang].split()
    return " ".join("".join(rng.choice(parts) for _ in range(rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    return [(i, prose(lang, rng, rng.randint(15, 200)), lang) for i, lang in enumerate(rng.choices(list(SYLLABLES), [6, 2, 2], k=300))]


def test_held_out_texts(spark, rows):
    odd = [(300, None, "aa"), (301, "", "aa"), (302, "12 + 7 = 19!", "bb"), (303, "漢", None), (304, rows[0][1] * 2000, None), (None, rows[0][1], None)]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows + odd], "doc_id long, text string, lang string, score int, _text string")
    got = {r.doc_id: r for r in languages(docs).collect()}
    assert len(got) == 306
    tested = [i for i, r in got.items() if r.held_out and i is not None and i < 300]
    assert len(tested) > 50 and sum(got[i].lang_pred == rows[i][2] for i in tested) >= 0.97 * len(tested)
    assert [got[i].lang_pred for i in (300, 301, 302)] == ["und"] * 3 and got[303].lang_pred in SYLLABLES
    assert got[304].lang_pred == got[None].lang_pred == rows[0][2]
    assert all(0 <= r.score <= 1 for r in got.values())


def test_narrow_margins_are_not_accepted(spark, rows):
    model = train_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    rng = random.Random(9)
    mixed = " ".join(prose(x, rng, 60) for x in ("aa", "bb", "cc"))
    docs = spark.createDataFrame([(1, prose("bb", rng, 80)), (2, mixed), (3, "q")], "doc_id long, text string")
    assert {r.doc_id: r.accepted for r in predict_languages(docs, model, min_margin=0.2).collect()} == {1: True, 2: False, 3: False}


def test_nothing_learned_and_nothing_asked(spark):
    docs = spark.createDataFrame([(1, "some text", None), (1, "some text", None)], "doc_id long, text string, lang string")
    assert [r.lang_pred for r in languages(docs).collect()] == ["und", "und"]
    assert languages(docs.limit(0)).count() == 0
