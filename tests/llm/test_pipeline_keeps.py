"""What the corpus pipeline must keep. All texts are made up for these tests."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, found_lang string, text_id string, use string"


def prose(seed, n=60):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=draw.randint(2, 7))) for _ in range(n))


def table(spark, rows):
    return spark.createDataFrame([(i, text, lang, source, None, "clash", "clash", "clash") for i, text, lang, source in rows], SCHEMA)


def test_unlabelled_texts_stay(spark):
    docs = table(spark, [(k, prose(k), None, "s") for k in range(9)] + [(20, "123 !", None, "s"), (21, None, None, "s"), (22, "", None, "s")])
    assert sorted(r.doc_id for r in corpus_pipeline.keep_identified(spark, docs, "").collect()) == list(range(9))


def test_texts_that_share_an_id_are_judged_apart(spark):
    near = prose(1) + " changed"
    docs = table(spark, [(1, prose(1), "a", "s"), (5, near, "a", "s"), (5, prose(2), "a", "s"), (5, prose(2), "a", "s"), (None, prose(3), "a", "s"), (None, near, "a", "s"), (7, prose(4), "a", "s")])
    kept = corpus_pipeline.keep_one_of_similar(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted([(1, prose(1)), (5, prose(2)), (None, prose(3)), (7, prose(4))], key=str)


def test_texts_in_the_mix_are_whole(spark):
    docs = table(spark, [(k, prose(k, 10 + k), "a", f"s{k % 3}") for k in range(40)])
    whole = {r.doc_id: r.text for r in docs.collect()}
    mixed = corpus_pipeline.order_for_training(spark, docs, "").collect()
    assert mixed and all(r.text == whole[r.doc_id] for r in mixed)
