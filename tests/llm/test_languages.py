"""Language mixtures on made-up languages: held-out accuracy, shares, and odd rows."""

import random

from marquee.llm.languages import identify_languages

SYLLABLES = {"aa": ["the", "ing", "er", "wh"], "bb": ["sch", "ung", "ein", "ü"], "cc": ["eau", "oi", "que", "é"]}


def say(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


def test_single_and_mixed_texts(spark):
    rng = random.Random(1)
    rows = [(i, say(rng, lang, 60), lang) for i, lang in enumerate(list(SYLLABLES) * 30)]
    labelled = spark.createDataFrame([*rows, (1, None, "aa"), (2, "text", None)], "doc_id long, text string, lang string")
    texts = [(i, say(rng, lang, 12), lang) for i, lang in enumerate(list(SYLLABLES) * 20)]
    odd = [(100, None, "aa"), (101, "", "aa"), (102, "12 ... !", "aa"), (None, say(rng, "bb", 9), "aa"), (103, say(rng, "aa", 100) + " " + say(rng, "bb", 60), None)]
    got = identify_languages(spark.createDataFrame(texts + odd, "doc_id long, text string, lang_pred string"), labelled).collect()
    by = {r.doc_id: r for r in got}
    assert len(got) == len(texts) + len(odd)
    assert all(by[i].lang_pred == lang for i, _, lang in texts)
    assert [by[i].lang_pred for i in (100, 101, 102, None)] == ["und", "und", "und", "bb"]
    assert [x.lang for x in by[103].languages] == ["aa", "bb"] and 0.5 < by[103].score < 0.75


def test_nothing_learned(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    assert identify_languages(docs, none).first().lang_pred == "und"
    assert identify_languages(none, none).count() == 0
