"""Operators on small invented texts, against plain Python versions and with odd rows.

All texts, names, numbers and credentials below are made up for these tests.
"""

import collections
import hashlib
import itertools
import math
import os
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from orchard.llm import bpe, fingerprints, jaccard, language, passages, personal_data, scoring, secrets
from orchard.llm.components import connected_components
from orchard.llm.words import pieces, split_words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, keys string, score string"
LETTERS = {"aa": "abcde", "bb": "vwxyz"}


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def folded(text):
    return [re.sub("[A-Z]+", lambda m: m[0].lower(), w) for w in words_of(text)]


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(3)
    prose = lambda lang, n: " ".join("".join(draw.choices(LETTERS[lang], k=draw.randint(2, 6))) for _ in range(n))
    out = [[i, prose(("aa", "bb")[i % 2], draw.randint(1, 90)), ("aa", "bb")[i % 2], f"s{i % 4}"] for i in range(60)]
    shared = prose("aa", 20)
    for i in range(60, 75):  # near copies of one text, and a passage in several
        base = out[i % 3 + 4][1].split(" ")
        base[draw.randrange(len(base))] = "changed"
        out.append([i, " ".join(base), out[i % 3 + 4][2], "s0"])
        out[i - 50][1] += "\n" + shared + "\t" + prose("aa", 5)
    odd = [None, "", "  \t\n ", "Ähm é😀 　 x", "a", "1234 !!", shared * 300, out[5][1], out[5][1], "b " * 50]
    return out + [[100 + k, t, None, None] for k, t in enumerate(odd)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*r, None, "clash", "clash", "clash") for r in rows], SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_passages_match_brute_force(docs, empty, rows):
    n, least = 13, {}
    for i, text, *_ in rows:
        w = words_of(text)
        for k in range(len(w) - n + 1):
            least[tuple(w[k : k + n])] = min(i, least.get(tuple(w[k : k + n]), i))
    want = {}
    for i, text, *_ in rows:
        w = words_of(text)
        gone = {k + j for k in range(len(w) - n + 1) if least[tuple(w[k : k + n])] < i for j in range(n)}
        want[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in passages.drop_repeated_passages(docs).collect()}
    assert found == want and sum(x[1] for x in want.values()) > 100
    assert passages.drop_repeated_passages(empty).count() == 0


@pytest.mark.parametrize(("n", "percent"), [(4, 85), (5, 80), (1, 50)])
def test_similar_documents_match_brute_force(docs, rows, n, percent):
    sets = {}
    for i, text, *_ in rows:
        w = folded(text)
        sets[i] = {tuple(w[k : k + n]) for k in range(max(1, len(w) - n + 1))} if w else set()
    root = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    root[i] = min(root[i], root[j])
        if all(root[root[i]] == root[i] for i in root) and _ > 3:
            break
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similar_documents(docs, n, percent).collect()}
    assert found == {i: (len(s), root[i]) for i, s in sets.items()}


def test_large_families_are_compared_in_blocks(docs, rows, monkeypatch):
    whole = sorted(map(tuple, jaccard.similar_documents(docs, 4, 85).collect()))
    monkeypatch.setattr(jaccard, "BLOCK_DOCS", 2)
    assert sorted(map(tuple, jaccard.similar_documents(docs, 4, 85).collect())) == whole


def test_ngram_sets_take_little_longer_than_splitting_words():
    texts = pa.array([" ".join(map(str, np.random.default_rng(k).integers(0, 10**6, 1000))) for k in range(500)])

    def seconds(work):
        start = time.thread_time()
        work()
        return time.thread_time() - start

    split = min(seconds(lambda: split_words(texts, fold_case=True)) for _ in range(5))
    assert min(seconds(lambda: jaccard._sets(texts, 4)) for _ in range(5)) < 4 * split


def test_components_of_a_long_chain(spark):
    edges = spark.range(40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r.component for r in connected_components(edges).collect()} == {0}


def test_languages_are_told_apart(docs, empty, rows):
    net = language.learn_languages(docs.where("doc_id % 3 = 0 and instr(text, '\n') = 0"))
    found = {r.doc_id: (r.lang_pred, r.score) for r in language.identify_languages(docs, net).select("doc_id", "lang_pred", "score").collect()}
    tested = [r for r in rows if r[2] and r[0] % 3 and len(r[1]) > 20 and "\n" not in r[1]]  # those with a line break hold both languages
    assert np.mean([found[r[0]][0] == r[2] for r in tested]) > 0.95
    assert {found[i] for i in (100, 101, 102, 105)} == {("und", 0.0)}
    assert language.learn_languages(empty) is None
    assert language.identify_languages(docs, None).where("lang_pred = 'und'").count() == len(rows)


def test_fingerprints_add_up():
    one, two, both, turned = fingerprints.written(*fingerprints.fingerprint_vectors(["a b c\n", "d e\nf", "a b c\nd e\nf", "f\na b c\n\nd e"]))
    assert both == turned == fingerprints.combined(one, two) and one == fingerprints.combined(both, two, remove=True)
    assert len({one, two, both}) == 3


def test_likeness_of_long_repetitive_texts():
    for n in (3000, 60000, 300000):
        text, other = "one two three " * (n // 3), "four five " * (n // 6)
        pair = [fingerprints.fingerprint_vectors([t]) for t in (text, text[: len(text) * 2 // 3] + other)]
        assert 0.75 < fingerprints.likeness(*pair)[0] < 0.95


def test_each_document_meets_the_next(spark, docs, rows, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    order = sorted(((i, t or "") for i, t, *_ in rows), reverse=True)
    found = {r.doc_id: r for r in fingerprints.document_fingerprints(spark, str(tmp_path)).collect()}
    for k, (i, text) in enumerate(order):
        third = len(text) // 3
        edited = text[: len(text) - third] + order[(k + 1) % len(order)][1][:third]
        assert (found[i].n_chars, found[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
    assert found[107].fingerprint == found[108].fingerprint == found[5].fingerprint


def luhn(digits):
    return sum(int(c) if k % 2 == 0 else sum(divmod(2 * int(c), 10)) for k, c in enumerate(reversed(digits))) % 10 == 0


def test_personal_data(spark):
    texts = ["a@b.c_d@e.f 1.2.3.4.5.6.7.8 999.1.1.1", "é😀 4111 1111 1111 1111, 4111111111111112", "+1 (017) 555-7713", "DE89370400440532013000 DE89370400440532013001", "call (212) 555-1234 or not (212) 555-1234", None, "", "9" * 4000, "a" * 5000 + "@b.c"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in personal_data.find_personal_data(docs).collect()}
    assert found == {
        0: [("email", 0, 5), ("email", 5, 11), ("ip", 12, 19), ("ip", 20, 27)],
        1: [("card", 3, 22)],
        2: [("phone", 0, 17)],
        3: [("iban", 0, 22)],
        4: [("local_phone", 5, 19), ("local_phone", 27, 41)],
        5: [], 6: [], 7: [], 8: [("email", 0, 5004)],
    }
    assert luhn("4111111111111111") and not luhn("4111111111111112")


def test_secrets(spark):
    random_text = "x7Kd9fQ2mZpL0vRtYw3uBn8sHj5cGe1A"
    texts = ["é Token = 'abcdefghijkl' password=short", "AKIAABCDEFGHIJ1234 AKIAABC", "0123456789abcdef", f"see {random_text}.", "zzzzzzzzzzzzzzzzzzzzzzzzzzzzzzzz1 /usr/share/lib/python3/dist-packages/module", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secret_spans] for r in secrets.find_secrets(docs).collect()}
    assert found == {0: [("assign", 2, 23)], 1: [("access", 0, 18)], 2: [("hex", 0, 16)], 3: [("random", 4, 36)], 4: [], 5: [], 6: []}
    clean = {r.doc_id: r.text for r in secrets.redact_secrets(docs).collect()}
    assert clean[3] == "see [secret]." and clean[0] == "é [secret]' password=short" and clean[4] == texts[4] and clean[5] is None


def test_random_keys_of_each_encoding_are_found(spark):
    draw = random.Random(5)  # all keys are drawn here and open nothing
    least = {("upper hexadecimal", 20): 0.9, ("upper hexadecimal", 24): 0.9, ("base 32", 20): 0.5, ("base 32", 24): 0.7, ("base 32", 32): 0.85, ("base 32", 40): 0.9, ("base 64", 32): 0.9, ("base 64 for URLs", 32): 0.9}
    others = " ".join(f"/usr/share/{draw.choice(['doc', 'lib', 'include'])}/package{k}/module{k % 7}" for k in range(100))
    long_ones = {("upper hexadecimal", 40), ("base 32", 64), ("base 64", 32), ("base 64 for URLs", 32)}
    texts = []
    for kind, n in [*least, *long_ones]:
        for _ in range(60):
            key = "".join(draw.choices(secrets.ENCODINGS[kind][0], k=n))
            texts += [(kind, n, False, f"see {key} there", key)] * ((kind, n) in least) + [(kind, n, True, f"{others} {key} there", key)] * ((kind, n) in long_ones)
    docs = spark.createDataFrame(texts, "kind string, n int, among_many boolean, text string, key string")
    found = collections.defaultdict(list)
    for r in secrets.find_secrets(docs).collect():
        found[r.kind, r.n, r.among_many].append([s.text for s in r.secret_spans] == [r.key])
    share = {k: float(np.mean(x)) for k, x in found.items()}
    assert all(share[kind, n, many] >= (0.85 if many else least[kind, n]) for kind, n, many in share), share


def test_word_scores_are_exact_and_the_model_beats_them(docs, empty, rows):
    training = [r for r in rows if r[0] % 5]
    count = collections.Counter(w for r in training for w in [*folded(r[1]), None])
    whole = sum(count.values()) + 0.5 * (len(count) + 1)
    found = {r.doc_id: r for r in scoring.score_texts(docs, docs.where("doc_id % 5 != 0")).collect()}
    for i, text, *_ in rows:
        tokens = [*folded(text), None]
        assert (found[i].n_tokens, found[i].n_known) == (len(tokens), sum(count[w] > 0 for w in tokens))
        assert math.isclose(found[i].base_score, sum(math.log10((count[w] + 0.5) / whole) for w in tokens), rel_tol=1e-9)
    assert sum(r.score for r in found.values()) > sum(r.base_score for r in found.values())
    assert scoring.score_texts(docs, empty).where("n_known > 0").count() == 0


@pytest.mark.parametrize("n_groups", [1, 7])
def test_the_model_knows_every_word_and_pair(docs, rows, monkeypatch, n_groups):
    monkeypatch.setattr(scoring, "groups", lambda docs: n_groups)
    words, pairs = collections.Counter(), collections.Counter()
    for i, text, *_ in rows:
        if i % 5:
            tokens = [None, *folded(text), None]
            words.update(tokens[1:])
            pairs.update(itertools.pairwise(tokens))
    whole = sum(words.values()) + 0.5 * (len(words) + 1)
    mean = lambda n: n if n < 2 else 0.75 * 2 ** n.bit_length() - 0.5

    def chance(before, word):
        context, seen = mean(words[before]), mean(words[word])
        weight = 0.1 if context else 0
        return math.log10(weight * min(mean(pairs[before, word]), context, seen) / max(context, 1) + (1 - weight) * (seen + 0.5) / whole)

    found = {r.doc_id: r.score for r in scoring.score_texts(docs, docs.where("doc_id % 5 != 0")).collect()}
    close = [math.isclose(found[i], sum(itertools.starmap(chance, itertools.pairwise([None, *folded(text), None]))), rel_tol=0.01) for i, text, *_ in rows]
    assert np.mean(close) > 0.9  # a filter takes a few unseen n-grams for seen ones


def test_bpe_agrees_with_the_library(docs, rows):
    texts = [r[1] or "" for r in rows] + ["a" * 99, "<|endoftext|>  <|endoftext|>x \n\n y", "don't  'll 12३ ", "aaaa aaaaa \r\n"]
    other = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = [e.ids for e in other.encode_batch(texts, add_special_tokens=False)]
    own = bpe.ByteBpe(bpe.load_model())
    assert [x.tolist() for x in own.encode(texts)] == want
    assert [own.decode(np.array(x, int)) for x in want] == [other.decode(x, skip_special_tokens=False) for x in want]
    assert {r.doc_id: r.ids for r in bpe.encode_documents(docs, bpe.load_model()).collect()} == {r[0]: x for r, x in zip(rows, want, strict=False)}


def test_only_likely_documents_send_all_their_ngrams(spark):
    draw = random.Random(5)
    texts = [" ".join(str(draw.random()) for _ in range(80)) for _ in range(40)]
    texts += [t + " more" for t in texts[:5]] + texts[5:10]  # near and exact copies
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    lowest = jaccard._shared_grams(docs, 4, 1, percent=85)
    assert {r.doc_id for r in lowest.collect()} == {*range(10), *range(40, 50)}
    marked = jaccard._marked(docs, lowest.where("doc_id < 5"), 10000)
    assert {r.doc_id for r in marked.collect()} >= set(range(5)) and marked.count() < 10
    found = {r.doc_id: r.component_id for r in jaccard.similar_documents(docs, 4, 85).collect()}
    assert found == {i: i if i < 40 else i - 40 for i in range(50)}


def test_one_pass_over_the_text_gives_sizes_and_lowest_ngrams(docs):
    """Also for null and empty texts, and for ids that come twice."""
    twice = docs.select("doc_id", "text").union(docs.select("doc_id", F.upper("text")).where("doc_id < 9"))
    measured = jaccard._set_sizes(twice, 4, 85)
    for r in measured.collect():
        assert len(r.lowest) == min(r.size, r.size - math.ceil(85 * r.size / 100) + r.size // 20 + 1)
        assert r.lowest == sorted(set(r.lowest))
    by_id = lambda found: sorted((r.doc_id, r.grams) for r in found.collect())
    assert by_id(jaccard._shared_grams(measured, 4, 3, percent=85)) == by_id(jaccard._shared_grams(twice, 4, 3, percent=85)) != []


def test_pieces_of_lists_hold_every_row_once():
    lists = [[1, 2, 3], [], [4], [5, 6, 7, 8, 9], [], [10]]
    batch = pa.record_batch([pa.array(lists, pa.list_(pa.int64()))], ["numbers"])
    found = [p.column("numbers").to_pylist() for p in pieces(iter([batch, batch.slice(2)]), "numbers", 32)]
    assert found == [[[1, 2, 3], [], [4]], [[5, 6, 7, 8, 9]], [[], [10]], [[4]], [[5, 6, 7, 8, 9]], [[], [10]]]


def test_one_of_equal_documents_stays(spark):
    text = "one two three four five six seven"
    rows = [(7, text)] * 3 + [(None, text)] * 3 + [(None, "other words")] * 3 + [(8, "more words"), (8, "more words"), (8, "and others")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_similar(spark, docs, "").collect()
    assert collections.Counter(map(tuple, kept)) == collections.Counter({(7, text), (None, "other words"), (8, "more words"), (8, "and others")})


def test_positions_restore_the_stored_order(spark, scratch):
    rows = spark.range(300).select(F.col("id").alias("doc_id"), F.expr("repeat('word ', int(1 + id * id % 997))").alias("text"))
    rows.repartitionByRange(6, "doc_id").sortWithinPartitions("doc_id").write.option("maxRecordsPerFile", 20).parquet(f"{scratch}/mix")
    encoded = corpus_pipeline.encode(spark, spark.read.parquet(f"{scratch}/mix"), "")
    assert [r.doc_id for r in encoded.orderBy("position").collect()] == list(range(300))
    assert encoded.select("position").distinct().count() == 300


def test_pipeline_stages(spark, docs, empty, rows):
    for table in (docs, empty):
        kept = table
        for name, stage in corpus_pipeline.STAGES:
            before, kept = kept, stage(spark, kept, "").cache()
            assert name == "encode" or kept.columns == before.columns
        assert (kept.count() > 0) == (table is docs)
