"""Vector codes, the dataset manifest and quality rules against plain versions. All rows are made up for the tests."""

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tradeflow.llm import manifest, quality_rules, vector_codes
from tradeflow.llm.storage import with_group_total


@pytest.mark.parametrize("n, width, high", [(1, 3, 9), (47, 0, 9), (49, 1, 3), (700, 5, 2), (3000, 16, 400), (500, 16, 10**8)])
def test_nearest_entries_equal_those_of_all_pairs(n, width, high):
    random = np.random.default_rng(n)
    points = random.integers(-high, high, (n, width))
    entries = np.concatenate((points[:60], points[:3]))            # equal entries: the first one counts
    best, sums, counts = vector_codes.nearest(points, vector_codes.halved(points, vector_codes.LEAF), entries)
    want = ((points[:, None] - entries[None]) ** 2).sum(axis=2).argmin(axis=1)
    added = np.zeros_like(entries)
    np.add.at(added, want, points)
    assert (best == want).all() and (sums == added).all() and (counts == np.bincount(want, minlength=len(entries))).all()


def test_close_groups_are_assigned_as_a_whole():
    """No point of a far group is compared alone: leaves with one entry left are never looked into."""
    points = np.repeat(np.array([[0, 0], [10**6, 0], [0, 10**6]]), 200, axis=0) + np.arange(600)[:, None] % 7
    best, _, counts = vector_codes.nearest(points, vector_codes.halved(points, vector_codes.LEAF), points[[0, 200, 400]])
    assert best.tolist() == [0] * 200 + [1] * 200 + [2] * 200 and counts.tolist() == [200] * 3


def plain_codes(vectors):
    whole = np.floor(np.array(vectors, float) * 1024).astype(int)
    codes, error, books = [], 0, []
    for part in np.split(whole, 4, axis=1):
        book = part[:256].copy()
        for turn in range(5):
            distance = ((part[:, None] - book[None]) ** 2).sum(axis=2)
            best = distance.argmin(axis=1)
            for k in set(best.tolist()) if turn < 4 else ():
                book[k] = part[best == k].sum(axis=0) // (best == k).sum()
        codes.append(best)
        error = error + distance.min(axis=1)
        books += book.ravel().tolist()
    return ["".join(f"{x:02x}" for x in row) for row in np.stack(codes, axis=1)], error.tolist(), ",".join(map(str, books))


def test_codes_equal_plain_rounds(spark):
    vectors = np.random.default_rng(1).normal(size=(600, 8)).round(2).tolist()
    rows = [(k, v, k % 3 or None, "x") for k, v in enumerate(vectors)]
    rows += [(900, None, 1, "x"), (901, [1.0] * 7 + [None], 1, "x"), (902, [1.0] * 7 + [float("nan")], 1, "x"),
             (903, [float("inf")] * 8, 1, "x"), (904, [1.0], 1, "x")]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, code string").repartition(5)
    got = {r.vec_id: r for r in vector_codes.encoded(df).collect()}
    codes, errors, books = plain_codes(np.array(vectors, np.float32))
    assert sorted(got) == [*range(600), 904] and got[904].code is None and got[904].error is None
    assert [got[k].code for k in range(600)] == codes and [got[k].error for k in range(600)] == errors
    assert got[0].codebooks_sha256 == hashlib.sha256(books.encode()).hexdigest()


def test_codes_of_empty_and_tiny_tables(spark):
    schema = "vec_id long, embedding array<float>, label int"
    assert vector_codes.encoded(spark.createDataFrame([], schema)).count() == 0
    huge = spark.createDataFrame([(1, [1e30] * 4, None), (1, [1e30] * 4, None), (2, [-1e30] * 4, 5)], schema)
    assert [r.error for r in vector_codes.encoded(huge).collect()] == [0, 0, 0]


def test_group_totals_of_large_and_small_groups(spark):
    rows = [(None, 1)] * 1500 + [(k, k) for k in range(2000)] + [(7, 3)]
    df = spark.createDataFrame(rows, "k long, v long")
    want = Counter()
    for k, v in rows:
        want[k] += v
    got = with_group_total(df, "k", "v", "total").collect()
    assert len(got) == len(rows) and all(r.total == want[r.k] for r in got)


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def grown(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][k:k + 2]) for k in range(0, len(levels[-1]), 2)])
    return levels


def siblings(levels, k):
    for level in levels[:-1]:
        yield (k % 2, level[k ^ 1]) if k ^ 1 < len(level) else None
        k //= 2


@pytest.mark.parametrize("levels", [1, 3, 12])
def test_manifest_equals_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    monkeypatch.setattr(manifest, "RUN", 1 << levels)
    rows = [(k, lang, digest("row", str(k)), digest("changed" if k % 5 == 0 else "row", str(k)), 0)
            for lang, ids in ((None, range(3)), ("", range(10, 11)), ("de", range(20, 53)), ("é", range(60, 68))) for k in ids]
    got = manifest.checked(spark.createDataFrame(rows, "doc_id long, lang string, leaf string, found string, place int").repartition(3))
    langs = [None, "", "de", "é"]
    trees = {lang: grown([r[2] for r in rows if r[1] == lang]) for lang in langs}
    top = grown([trees[lang][-1][0] for lang in langs])
    got = {r.doc_id: r for r in got.collect()}
    assert len(got) == len(rows)
    for doc_id, lang, leaf, found, _ in rows:
        k = [r[0] for r in rows if r[1] == lang].index(doc_id)
        path, folded = [*siblings(trees[lang], k), *siblings(top, langs.index(lang))], found
        for x in path:
            folded = digest(folded) if x is None else digest(x[1], folded) if x[0] else digest(folded, x[1])
        want = (doc_id, leaf, trees[lang][-1][0], top[-1][0], digest(*(x[1] for x in path if x)), folded, doc_id % 5 != 0)
        assert tuple(got[doc_id]) == want


def test_manifest_of_odd_rows(spark, odd_docs, no_docs):
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    for docs in (odd_docs, no_docs):
        leaves = docs.withColumn("leaf", manifest.leaf(*fields)).withColumn("found", F.col("leaf"))
        got = manifest.checked(leaves).collect()
        assert len(got) == docs.count() and all(r.verified for r in got) and len({r.root for r in got}) <= 1


def test_leaf_digests_tell_nulls_and_borders_apart(spark):
    rows = [("a", "bc"), ("ab", "c"), (None, "abc"), ("-", "abc"), ("", "abc"), ("é", None)]
    got = [r[0] for r in spark.createDataFrame(rows, "a string, b string").select(manifest.leaf(F.col("a"), F.col("b"))).collect()]
    assert len(set(got)) == len(rows) and got[0] == digest("1:a2:bc") and got[5] == digest("2:é-")


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
    seen = Counter(windows)
    repeated = len({k + j for k, w in enumerate(windows) if seen[w] > 1 for j in range(5)})
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeated,
            len(words) < 10 or 100 * repeated > 20 * len(words))


def test_measures_equal_plain_counts(spark, odd_docs, no_docs):
    texts = ["a b c d e f a b c d e g h i j a b c d e", "x " * 40, " \x0b a\x0cb c d \r\n\n a\n a\n\ta", "one two three four five six # * <b>",
             "r s t u v r s t u v r s t u v w", "Ü\U0001f600 " * 4 + "\n" * 5]
    docs = odd_docs.select("doc_id", "text").unionByName(
        spark.createDataFrame(list(enumerate(texts, 100)), "doc_id long, text string")).withColumn("kept", F.lit("clash"))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    got = quality_rules.judged(docs).collect()
    assert len(got) == docs.count() and all(tuple(r[n] for n in names) == plain_measures(r.text) for r in got)
    assert not any(r.kept for r in got if r.base_failed) and quality_rules.judged(no_docs).count() == 0


def test_rules_reject_bad_texts_in_any_order(spark):
    prose = [" ".join("".join(chr(97 + int(c, 16)) for c in digest(str((k, j)))[:6]) for j in range(40)) + "." for k in range(7)]
    bad = [" ".join(w + "###" for w in prose[0].split()), prose[1].upper(), "\n".join("- " + w for w in prose[2].split())]
    docs = spark.createDataFrame([*enumerate(prose), *enumerate(bad, 50)], "doc_id long, text string")
    kept = {r.doc_id for r in quality_rules.judged(docs).filter("kept").collect()}
    assert kept == set(range(7))


def test_rules_that_reject_more_for_less_come_first(spark):
    docs = spark.range(20_000).withColumn("text", F.repeat(F.lit("a b "), 200))
    slow = F.size(F.regexp_extract_all("text", F.lit("(a|b)+?"), F.lit(0))) > 0
    order = quality_rules.by_yield(docs, {"none": F.col("id") < 0, "slow": slow & (F.col("id") < 10), "cheap": F.col("id") > 10})
    assert order[0] == "cheap"
