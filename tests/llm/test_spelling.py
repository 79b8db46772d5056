"""Spelling variants against comparing all words with each other. All words are made up for these tests."""

import collections
import random
import re

import pytest

from orchard.llm import spelling
from orchard.llm.spelling import near_pairs, variant_forms

SCHEMA = "doc_id long, text string, word string, n string"


def is_near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    if len(a) > len(b):
        a, b = b, a
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_forms(texts, least_letters=6, least_count=5, ratio=5):
    count = collections.Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    count = {w: n for w, n in count.items() if len(w) >= least_letters and n >= least_count}
    form, near = {}, {}
    for w, n in count.items():
        near[w] = [v for v in count if is_near(w, v)]
        best = min(near[w], key=lambda v: (-count[v], v), default=None)
        form[w] = best if best and count[best] >= ratio * n else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), count[form[w]] if form[w] else None) for w, n in count.items()}


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(2)
    words = ["".join(draw.choices("aé", k=draw.randint(5, 8))) for _ in range(60)] + ["Àéîöüß", "z" * 300, "aaaaaaa", "aaaaaaaa"]
    counts = [draw.choice([1, 5, 6, 30, 170, 900]) for _ in words]
    words, counts = words + ["chaiaa", "chaiab", "chaibb", "chabbb"], counts + [5, 30, 160, 900]
    many = [w if draw.random() < 0.8 else w.title() for w, n in zip(words, counts, strict=True) for _ in range(n)]
    draw.shuffle(many)
    return ["-".join(many[k : k + 40]) for k in range(0, len(many), 40)] + [None, "", "12 ", "abab́abab"]


def test_forms_match_comparing_all_words(spark, texts):
    docs = spark.createDataFrame([(k, t, "clash", "clash") for k, t in enumerate(texts)], SCHEMA)
    got = variant_forms(docs).collect()
    assert {tuple(r) for r in got} == plain_forms(texts) and len(got) == len({r.word for r in got})
    assert any(r.root != r.form for r in got if r.form) and max(r.n_near for r in got) > 3
    short = {tuple(r) for r in variant_forms(docs, least_letters=2, least_count=1, ratio=2).collect()}
    assert short == plain_forms(texts, 2, 1, 2)


def test_groups_larger_than_an_index(spark, monkeypatch):
    monkeypatch.setattr(spelling, "INDEX_WORDS", 50)
    draw = random.Random(4)
    words = sorted({"abc" + "".join(draw.choices("ab", k=draw.randint(3, 7))) + draw.choice(["xyz", "ing"]) for _ in range(400)})
    got = near_pairs(spark.createDataFrame([(w, 1) for w in words], "word string, n long")).collect()
    assert {(r.word, r.other) for r in got} == {(a, b) for a in words for b in words if is_near(a, b)}


def test_no_words(spark):
    assert variant_forms(spark.createDataFrame([(1, None, None, None)], SCHEMA)).count() == 0
    assert variant_forms(spark.createDataFrame([], SCHEMA)).count() == 0
