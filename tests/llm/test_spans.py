"""Personal data and secrets against plain patterns over random texts; long texts with very many matches."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from orchard.llm import personal_data, secrets
from orchard.llm.spans import running

# pieces of made-up addresses, numbers and credentials, put together at random
PARTS = ["a.b", "@", "c-d", ".org", "1", "22", "255", "256", ".", "-", " ", "\n", "+", "(0)", "4111111111111111", "5500 0000 0000 0004", "é", "😀", "call",
         "password", "Token", "api_key", '"', "'", ":", "=", "AKIA", "ABCD2345EFGH67", "0123456789abcdef", "abcdef", "xyz/12+_", "0"]


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m[0])) <= 19 and luhn(digits(m[0]))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m[0])) <= 15),
}
SECRET = {
    "assign": (r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 12),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 18),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 16),
}


def plain_spans(text: str | None, kinds: dict) -> list[tuple[int, int, int, str]]:
    return sorted((m.start(), place, m.end(), kind) for place, (kind, (pattern, holds)) in enumerate(kinds.items()) for m in re.finditer(pattern, text or "") if holds(m))


@pytest.mark.parametrize(("query", "kinds"), [(personal_data.document_personal_data, PERSONAL), (secrets.document_secrets, SECRET)])
def test_plain_kinds_match_brute_force(spark, scratch, query, kinds):
    draw = random.Random(11)
    texts = ["".join(draw.choices(PARTS, k=draw.choice([3, 12, 60]))) for _ in range(1500)] + [None, "", "".join(draw.choices(PARTS, k=9000))]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    found = {r.doc_id: r for r in query(spark, scratch).collect()}
    assert len(found) == len(texts)
    for k, text in enumerate(texts):
        spans = plain_spans(text, kinds)
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in spans)
        assert found[k].base_sha256 == hashlib.sha256(listed.encode()).hexdigest(), text
        assert [found[k][f"n_{kind}"] for kind in kinds] == [sum(s[3] == kind for s in spans) for kind in kinds]
        assert set(filter(None, listed.split(","))) <= set(found[k].spans.split(","))


def test_running_values_over_several_stretches(spark):
    for n in (0, 1, 127, 128, 129, 1000):
        numbers = [(7 * k) % 31 for k in range(n)]
        row = spark.createDataFrame([(numbers,)], "n array<int>").select(running(F.col("n"), lambda a, b: a + b)).first()
        assert row[0] == [sum(numbers[:k]) for k in range(n)]


def test_many_matches_in_one_text(spark):
    n = 20000
    text = "é".join(f"user{k}@mail.org token=abcdefabcdef{k:08d} " for k in range(n))
    docs = spark.createDataFrame([(text,)], "text string").selectExpr("1 as doc_id", "text")
    spans = personal_data.find_personal_data(docs).first().spans
    assert [text[s.start : s.end] for s in spans] == [f"user{k}@mail.org" for k in range(n)]
    assert secrets.redact_secrets(docs).first().text == "é".join(f"user{k}@mail.org [secret] " for k in range(n))


def test_words_on_both_sides_count(spark):
    texts = ["call (212) 555-1234, (212) 555-1235 or (212) 555-1236", "(212) 555-1234 is my phone", "(212) 555-1234 units"]
    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"))
    assert {r.doc_id: len(r.spans) for r in found.collect()} == {0: 3, 1: 1, 2: 0}
