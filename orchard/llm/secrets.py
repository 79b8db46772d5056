"""Secrets in texts: known forms of credentials, and strings that pass a battery of randomness tests.

A long string is read in the narrowest encoding that fits it. If its symbols were drawn at
random they would be even (chi-squared test), change sides of the alphabet as often as not
(runs test) and be independent of their neighbours (serial correlation). Ordinary text is less
even, and the longer it is the clearer that gets. For a string that passes, the chance that
ordinary text of its length would be at least as even is the p-value of a false-discovery
control (Benjamini-Hochberg) over the strings of a text, so a short string needs few others
beside it to be reported. Everything is a DataFrame function.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.llm.spans import apart, count_kind, find_spans, in_order, listed, redact

#: Forms that are always reported: assignments to names of secrets, access keys, hexadecimal strings.
PLAIN_KINDS = ("assign", "access", "hex")
ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]++)"""
LEAST_SECRET = 12
ACCESS_KEY = r"AKIA[A-Z0-9]{14,}+"
HEXADECIMAL = r"[0-9a-f]{16,}+"

#: Strings to be tested, and the encodings they may be in: alphabet, and how uneven ordinary
#: text is in it (alphabet size times the chance that two letters of a text are equal).
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}+"
ENCODINGS = {
    "hexadecimal": ("0123456789abcdef", 2.4),
    "upper hexadecimal": ("0123456789ABCDEF", 2.4),
    "base 32": ("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 2.1),
    "base 64": ("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", 4.2),
    "base 64 for URLs": ("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_", 4.2),
}
#: A string counts as random if no test rejects that at LEVEL; DISCOVERY_RATE bounds the share of ordinary text among reports.
LEVEL = 0.01
DISCOVERY_RATE = 0.05


def _tail(z: Column) -> Column:
    """Chance that a standard normal value exceeds z (logistic approximation, off by less than 0.0002)."""
    return 1 / (1 + F.exp(F.lit(1.5976) * z + F.lit(0.07056) * z * z * z))


def _chi_squared(token: Column, alphabet: str) -> Column:
    """How uneven the symbols of ``token`` are; for random ones about the size of the alphabet less 1."""
    n = F.length(token).cast("double")
    counts = F.transform(F.lit(list(alphabet)), lambda c: n - F.length(F.replace(token, c, F.lit(""))))
    return F.aggregate(counts, F.lit(0.0), lambda total, c: total + c * c) * len(alphabet) / n - n


def _battery(token: Column, alphabet: str) -> Column:
    """Whether evenness, runs and serial correlation agree with random symbols of ``alphabet``."""
    n, k = F.length(token).cast("double"), len(alphabet)
    uneven = (_chi_squared(token, alphabet) - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n)

    sides = F.translate(token, alphabet, "0" * (k // 2) + "1" * (k - k // 2))
    high = F.length(F.replace(sides, F.lit("0"), F.lit(""))).cast("double")
    changes = sum((F.length(sides) - F.length(F.replace(sides, F.lit(x), F.lit("")))) / 2 for x in ("01", "10"))
    both = 2 * high * (n - high)
    runs = F.when(both > n, F.abs(changes - both / n) / F.sqrt(both * (both - n) / (n * n * (n - 1)))).otherwise(F.lit(9.0))

    codes = F.transform(F.regexp_extract_all(token, F.lit("."), F.lit(0)), lambda c: F.instr(F.lit(alphabet), c) - F.lit((k + 1) / 2))
    products = F.aggregate(F.zip_with(codes, F.slice(codes, F.lit(2), F.length(token)), lambda a, b: a * F.coalesce(b, F.lit(0.0))), F.lit(0.0), lambda total, x: total + x)
    serial = F.abs(products) / ((k * k - 1) / 12.0) / F.sqrt(n - 1)
    return (_tail(uneven) * 3 >= LEVEL) & (_tail(runs) * 6 >= LEVEL) & (_tail(serial) * 6 >= LEVEL)


def _chance_of_text(token: Column) -> Column:
    """Chance that ordinary text as long as ``token`` would be at least as even; 1 if ``token`` doesn't pass for random.

    The unevenness of text follows a gamma distribution closely, and its cube root a normal one.
    """
    chance = F.lit(1.0)
    for alphabet, unevenness in reversed(ENCODINGS.values()):
        n, k = F.length(token), len(alphabet)
        excess = n * (unevenness - 1)
        mean = k - 1 + excess
        spread = (2 * (k - 1) + 4 * excess) / (9 * mean * mean)
        as_even = _tail((1 - spread - F.cbrt(_chi_squared(token, alphabet) / mean)) / F.sqrt(spread))
        fits = F.translate(token, alphabet, "") == ""
        chance = F.when(fits, F.when(_battery(token, alphabet), as_even).otherwise(1.0)).otherwise(chance)
    return F.when(token.rlike("[0-9]") & token.rlike("[A-Za-z]"), chance).otherwise(1.0)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Secrets in each whole text: the columns of ``docs`` and secret_spans.

    ``docs`` has text. A null or empty text has no spans. Random strings (kind ``random``)
    are reported where no plain kind is; their score is 1 less the chance of ordinary text.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    digits, signs = text.rlike("[0-9]"), F.contains(text, F.lit("=")) | F.contains(text, F.lit(":"))
    assigned = F.filter(find_spans(text, ASSIGNMENT, "assign", signs), lambda s: F.length(F.regexp_extract(s["text"], ASSIGNMENT, 2)) >= LEAST_SECRET)
    plain = F.concat(assigned, find_spans(text, ACCESS_KEY, "access", F.contains(text, F.lit("AKIA"))), find_spans(text, HEXADECIMAL, "hex", F.lit(True)))
    tested = F.transform(find_spans(text, CANDIDATE, "random", digits), lambda s: s.withField("score", 1 - _chance_of_text(s["text"])))
    rows = docs.withColumns({"secret_plain": plain, "secret_tested": tested})

    chances = F.array_sort(F.transform("secret_tested", lambda s: 1 - s["score"]))
    allowed = F.filter(F.transform(chances, lambda p, i: F.when(p <= (i + 1) * DISCOVERY_RATE / F.size("secret_tested"), p)), lambda p: p.isNotNull())
    rows = rows.withColumn("secret_limit", F.coalesce(F.array_max(allowed), F.lit(-1.0)))
    found = apart(F.filter("secret_tested", lambda s: 1 - s["score"] <= F.col("secret_limit")), F.col("secret_plain"))
    spans = in_order(F.concat("secret_plain", found), (*PLAIN_KINDS, "random"))
    return rows.withColumn("secret_spans", spans).drop("secret_plain", "secret_tested", "secret_limit")


def redact_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in text replaced by ``mark``; all other text stays as it is."""
    return find_secrets(docs).withColumn("text", redact(F.col("text"), F.col("secret_spans"), mark)).select(*docs.columns)


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in all documents: counts, and the places as text and as a digest."""
    found = find_secrets(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text"))
    spans = F.col("secret_spans")
    plain = F.filter(spans, lambda s: s["kind"].isin(*PLAIN_KINDS))
    counts = [count_kind(spans, k).alias(f"n_{k}") for k in PLAIN_KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(plain), 256).alias("base_sha256"), listed(spans).alias("spans"))
