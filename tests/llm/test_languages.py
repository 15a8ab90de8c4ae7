"""Language identification on made-up languages that share letters but not syllables."""

from __future__ import annotations

import numpy as np

from reelrank.llm import languages

SYLLABLES = {"aa": ["ka", "lo", "mi", "ran", "ést"], "bb": ["ko", "la", "mur", "nir", "öst"], "cc": ["ке", "ла", "мир", "но"]}
SCHEMA = "doc_id long, text string, lang string, lang_pred string, score string"


def text(draw, lang: str, words: int) -> str:
    return " ".join("".join(draw.choice(SYLLABLES[lang], int(draw.integers(1, 5)))) for _ in range(words))


def test_unseen_texts_get_their_language(spark):
    draw = np.random.default_rng(4)
    known = [(i, text(draw, lang, 40), lang, "x", "y") for i, lang in enumerate(["aa"] * 200 + ["bb"] * 60 + ["cc"] * 8)]
    odd = [(500, None, "aa", "", ""), (501, "letters of no language", None, "", ""), (502, "", "bb", "", "")]
    model = languages.fit_languages(spark.createDataFrame(known + odd, SCHEMA))
    assert model.languages == ["aa", "bb", "cc"]
    new = [(i, text(draw, lang, 6).upper(), lang) for i, lang in enumerate(["aa", "bb", "cc"] * 40)]
    odd = [(1000, None), (1001, ""), (1002, "12 + 3 = 15 €!"), (1003, "漢字"), (1004, ("ka" * 50 + " ") * 30_000), (1005, "ést" * 400_000)]
    table = spark.createDataFrame([(i, t) for i, t, _ in new] + odd, "doc_id long, text string")
    told = {r.doc_id: (r.lang_pred, r.score) for r in languages.tell_languages(table, model).collect()}
    assert len(told) == len(new) + len(odd) and all(0 <= score <= 1 for _, score in told.values())
    assert sum(told[i][0] == lang for i, _, lang in new) >= 118
    assert [told[i] for i in (1000, 1001, 1002)] == [("und", 0.0)] * 3
    assert told[1003][0] in model.languages and told[1004][0] == told[1005][0] == "aa"


def test_unseen_words_fall_back_to_shorter_ngrams():
    places = [{"kalo": 0}, {"m": 3}, {"lo": 2}, {" ka": 1}, {}, {}]
    assert languages.backoff("kami", places) == [1]
    assert languages.backoff("milo", places) == [2]
    assert languages.backoff("mm", places) == [3, 3]
    assert languages.backoff("x", places) == []


def test_nothing_learned_gives_no_language(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    model = languages.fit_languages(nothing)
    table = spark.createDataFrame([(1, "words")], "doc_id long, text string")
    assert [tuple(r) for r in languages.tell_languages(table, model).collect()] == [(1, "und", 0.0)]
    assert languages.tell_languages(nothing, languages.Model(["aa"], [{}] * 6, np.zeros((0, 1), np.float32))).count() == 0
