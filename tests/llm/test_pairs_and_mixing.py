"""Near duplicates, decontamination and mixing against plain versions on small rows."""

import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tradeflow.llm import decontamination, mixing, near_duplicates
from tradeflow.functions.components import connected

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_components(rows, percent):
    """Every pair is compared; rows with the same id count as one document."""
    sets = []
    for _, text in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    label = {d: d for d, _ in rows if d is not None}
    changed = True
    while changed:
        changed = False
        for (a, _), x in zip(rows, sets, strict=True):
            for (b, _), y in zip(rows, sets, strict=True):
                if None not in (a, b) and x and y and 100 * len(x & y) >= percent * len(x | y) and label[a] != label[b]:
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    return Counter((d, len(s), label.get(d)) for (d, _), s in zip(rows, sets, strict=True))


def found(df):
    return Counter((r.doc_id, r.n_shingles, r.component_id) for r in df.collect())


def test_components_equal_those_of_all_pairs(spark, odd_docs, no_docs):
    words = [f"w{k}" for k in range(60)]
    chains = [(100 + k, " ".join(words[k:k + 50])) for k in range(8)]          # neighbours are alike, the ends are not
    rows = [(r.doc_id, r.text) for r in odd_docs.select("doc_id", "text").collect()] + chains
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("component_id", F.lit("clash"))
    assert found(near_duplicates.near_duplicates(docs)) == plain_components(rows, 85)
    assert near_duplicates.near_duplicates(no_docs).count() == 0


def test_components_of_a_long_chain_and_a_hub(spark):
    edges = [(k, k + 1) for k in range(100, 140)] + [(1, k) for k in range(2, 60)] + [(7, 7)]
    got = {r.id: r.component for r in connected(spark.createDataFrame(edges, "u long, v long")).collect()}
    assert got == {k: 100 for k in range(101, 141)} | {k: 1 for k in range(2, 60)}


QUESTION = "On Monday the baker Tom sold 12 loaves for 3 dollars each and later he sold 12 more, so how much did he earn"


def test_reparameterised_questions_are_found_and_accidents_are_not(spark, no_docs, odd_docs):
    items = spark.createDataFrame([(1, QUESTION), (2, "too short"), (3, None), (None, QUESTION)], "item_id long, text string")
    other = QUESTION.replace("12", "40").replace("3 dollars", "7 euros").replace("Tom", "Ann")
    broken = QUESTION.replace("12 more", "99 more")
    docs = spark.createDataFrame([(1, "Before it. " + QUESTION + " and after"), (2, "Well, " + other), (3, broken),
                                  (4, "nothing of the kind is asked in this text about bread"), (5, None), (2, "Well, " + other)],
                                 "doc_id long, text string")
    got = {(r.doc_id, r.item_id, r.reparameterised) for r in decontamination.contaminated(docs, items).collect()}
    assert got == {(1, 1, False), (2, 1, True)}
    assert decontamination.contaminated(no_docs, items).count() == 0
    assert decontamination.contaminated(odd_docs, items.limit(0)).count() == 0


def test_values_may_change_their_number_of_words(spark):
    """Questions made up for the test."""
    long = ("Tom has 3 boxes of apples in the cellar of his old house. Every box holds 40 apples and weighs 12 kg when it is full. Tom sells "
            "two boxes to Ann for 5 dollars and takes the rest to the market on Friday. How many apples does he take there")
    short = "A pump fills the tank in 1 hour and the smaller pump fills it in 5 hours, so how long do both pumps need when they work at once"
    items = spark.createDataFrame([(1, long), (2, short)], "item_id long, text string")
    other = (long.replace("Tom", "Mary Ann").replace(" Ann for", " Lee Brown for").replace("40", "1,250").replace("3 boxes", "2.5 boxes")
             .replace("12 kg", "300 pounds").replace("two boxes", "one and a half boxes"))
    figures = "Ann 5 Tom 6 km 7 hours Lee 8 " * 200
    docs = spark.createDataFrame([(1, "So. " + other + "? Yes"), (2, short.replace("1 hour", "3 hours").replace("5 hours", "1 hour")),
                                  (3, figures), (4, short.replace("A pump", "The pump"))], "doc_id long, text string")
    got = {(r.doc_id, r.item_id, r.reparameterised) for r in decontamination.contaminated(docs, items).collect()}
    assert got == {(1, 1, True), (2, 2, True), (4, 2, False)}


def test_extra_columns_and_a_very_long_text_do_no_harm(spark):
    items = spark.createDataFrame([(1, QUESTION)], "item_id long, text string").withColumn("doc_id", F.lit("clash"))
    text = "some other words 1 2 3 " * 40_000
    docs = spark.createDataFrame([(1, text + QUESTION + " " + text), (2, text), (3, "")], "doc_id long, text string")
    docs = docs.select("*", *(F.lit("clash").alias(c) for c in ("item_id", "hash", "template", "runs", "shift")))
    assert [r.doc_id for r in decontamination.contaminated(docs, items).collect()] == [1]


def test_mix_meets_its_targets(spark, small, odd_docs, no_docs):
    got = mixing.mix(spark.read.parquet(f"{small}/../sf0.01/documents.parquet")).collect()
    taken, target = defaultdict(int), {}
    for r in got:
        assert r.taken == r.copies * r.size and 0 <= r.copies <= 2
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert r.target <= 2 * r.source_size
    assert abs(sum(taken.values()) / sum(target.values()) - 1) < 0.03
    assert all(abs(taken[s] / target[s] - 1) < 0.25 for s in target)
    rows = mixing.mix(odd_docs)
    assert rows.count() == odd_docs.count() and rows.exceptAll(mixing.mix(odd_docs)).count() == 0
    assert mixing.mix(no_docs).count() == 0


def test_targets_reshare_what_exceeds_the_limit(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), (None, 1000)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes, (3, 1, 2), 1.5, 2.0).collect()}
    assert got["a"] == 20 and abs(got["b"] - (3015 - 20) / 3) < 1e-6 and abs(got[None] - 2 * (3015 - 20) / 3) < 1e-6
