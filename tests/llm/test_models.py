"""Held-out accuracy of the trained models, and their results for odd rows."""

import os

from pyspark.sql import functions as F

from tradeflow.llm import language, toxicity


def test_languages_of_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = language.document_languages(spark, folder).filter("held_out").join(truth, "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.97


def test_language_labels_switch_within_a_text():
    rows = [("the house and the garden are over there with them " * 4, "en"), ("das haus und der garten sind dort mit ihnen " * 4, "de")] * 30
    labels, weights, moves = language.train(language.pa.array([text for text, _ in rows]), [lang for _, lang in rows])
    data, offsets = language.th.texts(language.pa.array(["the house and the garden das haus und der garten"]))
    own, grams, at, _ = language._features(data, offsets)
    scores = language._scores(weights, own, grams, at)[None]
    probable, _ = language.forward_backward(scores, language.np.ones(scores.shape[:2], bool), moves)
    assert [labels[k] for k in probable[0].argmax(axis=1)] == ["en"] * 5 + ["de"] * 5


def test_rare_languages_and_short_texts_are_learned(spark):
    """Made-up languages: each has its own letters; one has thousands of rows, the others three, and all texts are short."""
    def text(k, n):
        return " ".join("".join(chr(97 + (5 * k + (n * j + i) % 5) % 26) for i in range(4)) for j in range(3 + n % 4))
    rows = [(text(0, n), "l0") for n in range(3000)] + [(text(k, n), f"l{k}") for k in range(1, 5) for n in range(3)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    got = language.identify(docs, docs).filter("lang = lang_pred").groupBy("lang").count().collect()
    assert {r.lang: r["count"] for r in got} == {"l0": 3000, "l1": 3, "l2": 3, "l3": 3, "l4": 3}


def test_languages_of_odd_rows(odd_docs, no_docs):
    docs = odd_docs.withColumn("score", F.lit("clash"))
    got = language.identify(docs, odd_docs).collect()
    assert len(got) == odd_docs.count() and all(0 <= r.score <= 1 for r in got)
    assert {r.lang_pred for r in got if not (r.text or "").strip()} == {"und"}
    assert {r.lang_pred for r in language.identify(odd_docs, no_docs).collect()} == {"und"}
    assert language.identify(no_docs, odd_docs).count() == 0


def test_toxicity_of_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    rows = toxicity.document_toxicity(spark, folder).filter("held_out").join(labels, "doc_id").filter("toxic is not null").collect()
    toxic, clean = [[r.predicted for r in rows if r.toxic == label] for label in (1, 0)]
    assert sum(toxic) / len(toxic) > 0.75 and sum(clean) / len(clean) < 0.02


def test_toxicity_tolerates_gaps_and_odd_rows(spark, odd_docs, no_docs):
    nice = [(f"this garden number {k} is lovely and calm", 0) for k in range(60)]
    rude = [(f"you are a blockhead number {k}", 1) for k in range(60)]
    labelled = spark.createDataFrame(nice + rude, "text string, toxic int")
    docs = spark.createDataFrame([(1, "what a b.l.o.c.k.h.e.a.d"), (2, "what a b l o c k h e a d !"), (3, "what a bloxckhead"), (4, "what a garden")],
                                 "doc_id long, text string")
    got = {r.doc_id: r.score for r in toxicity.toxicity(docs, labelled).collect()}
    assert min(got[1], got[2], got[3]) > got[4]
    assert toxicity.toxicity(odd_docs, labelled).count() == odd_docs.count()
    assert {r.predicted for r in toxicity.toxicity(odd_docs, labelled.limit(0)).collect()} == {0}
    assert toxicity.toxicity(no_docs, labelled).count() == 0


def test_toxicity_learns_from_the_end_of_long_texts(spark):
    """Texts made up for the test: the only telling word stands behind 8000 characters of ordinary ones."""
    prose = ["".join(f"{a}{b} " for a in "garden summer window".split() for b in "abcdefghij") * 40 + f"n{k}" for k in range(40)]
    labelled = spark.createDataFrame([(f"{p} {k} {end}", toxic) for k, p in enumerate(prose) for end, toxic in (("a blockhead", 1), ("a neighbour", 0))],
                                     "text string, toxic int")
    docs = spark.createDataFrame([(1, "what a blockhead"), (2, "what a neighbour"), (3, prose[0])], "doc_id long, text string")
    got = {r.doc_id: r.predicted for r in toxicity.toxicity(docs, labelled).collect()}
    assert got == {1: 1, 2: 0, 3: 0}
