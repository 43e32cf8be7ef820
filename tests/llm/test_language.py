"""Language identification on texts that the test makes up from a few words of each language."""

from __future__ import annotations

import random

import numpy as np

from claimwise.llm import language

WORDS = {
    "en": "the house and their garden with which this thing should never have been while over there".split(),
    "de": "das haus und der garten mit welchem dieses ding niemals hätte gewesen sein während über dort".split(),
    "fr": "la maison et leur jardin avec lequel cette chose ne devrait jamais être où déjà après".split(),
}


def corpus(count):
    rng = random.Random(7)
    for i in range(count):
        lang = rng.choice(sorted(WORDS))
        yield i, " ".join(rng.choice(WORDS[lang]) for _ in range(rng.randint(4, 60))), lang


def test_held_out_accuracy_and_odd_rows(spark):
    odd = [(1000, None, "en"), (1001, " 12 !\n", "en"), (1002, "", None), (None, "the house", None), (1003, "le jardin " * 200_000, None)]
    rows = [(i, text, lang, 0.5) for i, text, lang in [*corpus(600), *odd]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")
    got = {r["doc_id"]: r for r in language.identify(docs).collect()}
    assert len(got) == len(rows)
    held = [(got[i]["lang_pred"], lang) for i, _, lang in corpus(600) if got[i]["held_out"]]
    assert len(held) > 80 and np.mean([a == b for a, b in held]) >= 0.97
    assert all(0 <= r["score"] <= 1 for r in got.values())
    assert {i: got[i]["lang_pred"] for i in (1000, 1001, 1002, None, 1003)} == {
        1000: "und",
        1001: "und",
        1002: "und",
        None: "en",
        1003: "fr",
    }
    assert not got[1000]["accepted"]


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some words", None)], "doc_id long, text string, lang string")
    assert language.identify(docs).first()[2:] == ("und", 0.0, False)
    assert language.identify(docs.limit(0)).count() == 0


def test_calibration_finds_scale_and_threshold():
    rng = np.random.default_rng(1)
    labels = rng.integers(0, 2, 4000)
    clear = rng.random(4000) < 0.7
    side = np.where(clear, 2 * labels - 1, rng.choice([-1, 1], 4000)) * np.where(clear, 3.0, 0.5)
    scale, threshold = language.calibrate(np.stack([-side, side], axis=1), labels, precision=0.99)
    chance = 1 / (1 + np.exp(-2 * scale * np.abs(side)))
    accepted = chance >= threshold
    assert 0.6 < accepted.mean() < 0.8
    assert ((side > 0) == labels)[accepted].mean() >= 0.99
