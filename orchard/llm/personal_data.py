"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust the score.

Everything is a DataFrame function. Patterns start only where a run of their first characters
starts or the match before ended, and repeat without going back, so long runs cost no more
than others; the matches are the same as without that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.llm.spans import count_kind, find_spans, in_order, listed

#: Always reported once their check holds.
PLAIN_KINDS = ("email", "ip", "card", "phone")
#: Reported if their score, with nearby words, is at least LEAST_SCORE.
SCORED_KINDS = ("iban", "ssn", "local_phone")
LEAST_SCORE = 0.5

PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?:(?<![0-9])|\G)[0-9](?:[\x20-]?[0-9]){11,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?:\x20[A-Z0-9]{4}){2,7}(?:\x20[A-Z0-9]{1,3})?)(?![A-Za-z0-9])",
    "ssn": r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
    "local_phone": r"(?<![0-9+])(?<!\+[0-9]{1,3}\x20)(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
}
#: Score of a confirmed match, and words around it that raise the score by CONTEXT.
SCORES = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.8, "ssn": 0.3, "local_phone": 0.3}
NEARBY = {
    "email": "mail|contact|write",
    "ip": "ip|address|host|server",
    "card": "card|visa|credit|debit|payment",
    "phone": "phone|tel|call|mobile|cell|fax",
    "iban": "iban|account|bank|transfer",
    "ssn": "ssn|social security|tax",
    "local_phone": "phone|tel|call|mobile|cell|fax",
}
CONTEXT, CONTEXT_CHARS = 0.3, 40


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _mod_97(iban: Column) -> Column:
    """The number that an IBAN stands for, modulo 97: its first four places go last, letters count from 10."""
    plain = F.replace(iban, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.substring(plain, 1, 4))

    def step(rest: Column, char: Column) -> Column:
        letter = rest * 100 + F.ascii(char) - 55
        return F.when(char.between("0", "9"), rest * 10 + F.ascii(char) - 48).otherwise(letter) % 97

    return F.aggregate(F.regexp_extract_all(turned, F.lit("."), F.lit(0)), F.lit(0), step)


CHECKS = {
    "ip": lambda s: s.rlike(r"^(?:0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:\.|$)){4}$"),
    "card": lambda s: F.length(_digits(s)).between(12, 19) & F.call_function("luhn_check", _digits(s)),
    "phone": lambda s: F.length(_digits(s)).between(9, 15),
    "iban": lambda s: _mod_97(s) == 1,
}


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in each whole text: (doc_id, spans), with kind, start, end, text, near and score.

    ``docs`` has doc_id and text; other columns are not read. A null or empty text has no
    spans. Email addresses, IP addresses, payment cards (Luhn) and international phone numbers
    are always reported. Bank accounts (mod 97), social security numbers and local phone
    numbers are reported if checksum and nearby words make them likely enough.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))

    def scored(span: Column, kind: str) -> Column:
        near = F.lower(span["near"]).rlike(rf"\b(?:{NEARBY[kind]})")
        return span.withField("score", F.least(span["score"] + F.when(near, CONTEXT).otherwise(0.0), F.lit(1.0)))

    def spans(kind: str) -> Column:
        confirmed = F.filter(F.col(kind), lambda s: CHECKS[kind](s["text"])) if kind in CHECKS else F.col(kind)
        return F.transform(confirmed, lambda s: scored(s, kind))

    rows = docs.select("doc_id", text.alias("text"), text.rlike("[0-9]").alias("digits"))
    needs = {"email": F.contains("text", F.lit("@")), "phone": F.col("digits") & F.contains("text", F.lit("+"))}
    proposed = rows.select("doc_id", *(find_spans(F.col("text"), PATTERNS[k], k, needs.get(k, F.col("digits")), SCORES[k], CONTEXT_CHARS).alias(k) for k in PATTERNS))
    likely = F.filter(F.concat(*map(spans, SCORED_KINDS)), lambda s: s["score"] >= LEAST_SCORE)
    return proposed.select("doc_id", in_order(F.concat(*map(spans, PLAIN_KINDS), likely), PLAIN_KINDS + SCORED_KINDS).alias("spans"))


def document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in all documents: counts, and the places as text and as a digest."""
    found = find_personal_data(spark.read.parquet(f"{tables}/documents.parquet"))
    plain = F.filter("spans", lambda s: s["kind"].isin(*PLAIN_KINDS))
    counts = [count_kind(F.col("spans"), k).alias(f"n_{k}") for k in PLAIN_KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
