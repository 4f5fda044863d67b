"""Language profiles on sentences of known languages that were not learned from."""

import random
from collections import Counter

import numpy as np

from ledgerlens.llm import languages

WORDS = {
    "en": "the of and to in that was with for his they this have from which would there their about people".split(),
    "de": "der die und nicht eine ist auch werden sich für über zwischen können schon Straße müssen wieder".split(),
    "fr": "le les des une dans pour qui était avec être plus après même où français toujours leur".split(),
}


def test_held_out_accuracy_and_odd_texts(spark):
    rng = random.Random(2)
    made = lambda lang, n: " ".join(rng.choices(WORDS[lang], k=n))
    known = [(made(lang, 60), lang) for lang in WORDS for _ in range(30)] + [(None, "en"), ("x", None)]
    profiles = languages.learn(spark.createDataFrame(known, "text string, lang string"))
    asked = [(i, made(lang, 12), lang) for i, lang in enumerate(list(WORDS) * 40)]
    odd = [(900, None, ""), (901, "", ""), (902, "12 + 3 = 15 !", ""), (903, "中文", ""), (904, "the " * 100_000, "")]
    got = {r.doc_id: r for r in languages.predict(spark.createDataFrame(asked + odd, "doc_id long, text string, lang_pred string"), profiles).collect()}
    assert sum(got[i].lang_pred == lang for i, _, lang in asked) >= 0.97 * len(asked)
    assert [got[i].lang_pred for i in (900, 901, 902, 904)] == ["und", "und", "und", "en"] and got[903].lang_pred in WORDS
    assert all(0 <= r.score <= 1 for r in got.values())
    none = languages.learn(spark.createDataFrame([], "text string, lang string"))
    assert languages.Judge(none).predict("the end") == ("und", 0.0)


def test_counts_equal_a_plain_count():
    letters, text = languages.letter_codes(), "Öl, ab ÖL\n\nx-y"
    want = Counter()
    for word in "öl ab öl x y".split():
        want.update(word)
        edged = f"\x01{word}\x01"
        want.update(edged[i : i + k] for k in (2, 3) for i in range(len(edged) - k + 1))
    grams, counts = languages.count_grams(text, letters)

    def name(code):
        out = ""
        while code:
            out, code = chr(code % languages.CODES) + out, code // languages.CODES
        return out

    got = {name(g): n for g, n in zip(grams.tolist(), counts.tolist())}
    assert {g: n for g, n in got.items() if "\x01" not in g[1:-1]} == dict(want)


def test_long_texts_are_counted_like_short_ones(monkeypatch):
    letters, text = languages.letter_codes(), "Zwölf  Boxkämpfer jagen -- Viktor, quer über den großen... Sylter Deich! 1 a 2 "
    whole = [x.tolist() for x in languages.count_grams(text, letters)]
    for piece in (1, 2, 3, 5, 16, len(text)):
        monkeypatch.setattr(languages, "PIECE", piece)
        assert [x.tolist() for x in languages.count_grams(text, letters)] == whole


def test_the_least_out_of_place_profile_wins():
    rng, letters = random.Random(9), languages.letter_codes()
    ranked = lambda text, most: [g for g, _ in sorted(zip(*map(list, languages.count_grams(text, letters))), key=lambda x: (-x[1], x[0]))][:most]
    profiles = {lang: ranked(" ".join(rng.choices(words, k=200)), languages.PROFILE) for lang, words in WORDS.items()}
    judge = languages.Judge({lang: np.array(grams) for lang, grams in profiles.items()})
    for _ in range(60):
        text = " ".join(rng.choices(sum(WORDS.values(), []), k=rng.randrange(1, 40)))
        own = ranked(text, languages.OWN)
        apart = {lang: sum(abs(p.index(g) - i) if g in p else languages.PROFILE for i, g in enumerate(own)) for lang, p in profiles.items()}
        best = min(sorted(apart), key=apart.get)
        assert judge.predict(text) == (best, 1 - apart[best] / (languages.PROFILE * len(own)))
