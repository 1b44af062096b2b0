"""Quality rules for documents, applied as a cascade that stops at the first rule a document breaks.

Too few words, or too many that repeat, reject a document at once. All other rules are timed on a sample of the
documents: those that reject most per second come first, so most bad documents never meet an expensive rule. The order
changes what the work costs, never which documents are kept.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm.storage import materialised

BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
LEAST_WORDS, MOST_REPEATED = 10, 20
WINDOW = 5
#: Documents on which the rules are timed.
SAMPLE = 2000


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def _lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")


def _share(lines: Column, condition: Callable[[Column], Column]) -> Column:
    return F.size(F.filter(lines, condition)) / F.greatest(F.size(lines), F.lit(1))


def words(text: Column) -> Column:
    """The runs of other characters than BLANKS."""
    return F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def repeated_words(words: Column) -> Column:
    """Number of words that lie in a window of WINDOW words which the text holds more than once."""
    def covered(windows: Column) -> Column:
        def places(ordered: Column) -> Column:
            def same(k: Column, w: Column) -> Column:
                return F.coalesce(F.get(ordered, k)["window"] == w["window"], F.lit(False))
            twice = F.filter(ordered, lambda w, k: same(k - 1, w) | same(k + 1, w))
            return F.sort_array(F.transform(twice, lambda w: w["place"]))
        ordered = F.sort_array(F.transform(windows, lambda w, k: F.struct(w.alias("window"), k.alias("place"))))
        start = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n"))
        return F.aggregate(_with(ordered, places), start, lambda seen, k: F.struct(
            k.alias("last"), (seen["n"] + F.least(F.lit(WINDOW), k - seen["last"])).alias("n")), lambda seen: seen["n"])
    windows = F.transform(F.sequence(F.lit(0), F.size(words) - WINDOW),
                          lambda k: F.xxhash64(*[F.get(words, k + j) for j in range(WINDOW)]))
    count = _with(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(covered(w)))
    return F.when(F.size(words) < WINDOW, 0).otherwise(count).cast("long")


def _measures(text: Column) -> Column:
    """Counts of one text that every document gets."""
    def of(words: Column) -> Column:
        return F.struct(F.size(words).cast("long").alias("n_words"), F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
                        repeated_words(words).alias("n_repeat_words"))
    lines = _with(_lines(text), lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long"))
    return F.struct(_with(words(text), of).alias("w"), _matches(text, f"[{SYMBOLS}]").alias("n_symbols"), lines.alias("n_dup_lines"))


def default_rules() -> dict[str, Column]:
    """Conditions that reject a document, over its text and measures.

    The limits follow published filters for web text. Scripts without blanks or capitals break none by their nature.
    """
    text, n = F.col("text"), F.col("n_words")
    unbroken = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"
    return {
        "symbols": F.col("n_symbols") * 10 > n,
        "repeated lines": _with(_lines(text), lambda x: F.col("n_dup_lines") * 10 > F.size(x) * 3),
        "word length": ((F.col("word_chars") < 2 * n) | (F.col("word_chars") > 15 * n)) & ~text.rlike(unbroken),
        "capitals": _matches(text, r"\p{Lu}") * 2 > F.col("word_chars"),
        "words without a letter": _matches(text, r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D\p{L}]++(?![^\x20\x09-\x0D])") * 10 > n * 3,
        "list items": _with(_lines(text), lambda x: _share(x, lambda line: F.ltrim(line).substr(1, 1).isin("-", "*", "•")) > 0.9),
        "cut lines": _with(_lines(text), lambda x: _share(x, lambda line: F.rtrim(line).rlike(r"(\.\.\.|…)$")) > 0.3),
    }


def by_yield(docs: DataFrame, rules: dict[str, Column]) -> list[str]:
    """Names of ``rules`` by the share of ``docs`` that each rejects per second, the highest first."""
    def seconds(count: Column) -> tuple[float, int]:
        job, took = docs.agg(count), []
        for _ in range(2):
            start = time.perf_counter()
            found = job.first()[0]
            took.append(time.perf_counter() - start)
        return min(took), found
    idle, _ = seconds(F.count("*"))
    timed = {name: seconds(F.count_if(rule)) for name, rule in rules.items()}
    return sorted(rules, key=lambda name: -timed[name][1] / max(timed[name][0] - idle, 1e-3))


def judged(docs: DataFrame, rules: dict[str, Column] | None = None) -> DataFrame:
    """Adds n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed and kept to ``docs``.

    ``rules`` are conditions over the text and these measures that reject a document; without any, ``default_rules``. A null
    text has no words, so it fails like every text with fewer than LEAST_WORDS words. A rule that gives null rejects nothing.
    Columns of ``docs`` with the names of the new ones are replaced. Repeated rows are judged alike, no rows give no rows.
    """
    rules = default_rules() if rules is None else rules
    new = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    own = [c for c in docs.columns if c not in new]
    text = F.coalesce("text", F.lit(""))
    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MOST_REPEATED)

    def measured(rows: DataFrame) -> DataFrame:
        rows = rows.select(*own, _measures(text).alias("_m"))
        return rows.select(*own, "_m.w.n_words", "_m.w.word_chars", "_m.n_symbols", "_m.n_dup_lines", "_m.w.n_repeat_words").withColumn(
            "base_failed", failed)
    share = SAMPLE / max(1, docs.count())
    some = docs.filter(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < 2 * share * (1 << 20) + 1).limit(SAMPLE)
    order = by_yield(materialised(measured(some).filter("not base_failed")), rules)
    verdict = F.when(F.col("base_failed"), False)
    for name in order:
        verdict = verdict.when(rules[name], False)
    return measured(docs).withColumn("kept", verdict.otherwise(True))


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of all documents of a folder."""
    return judged(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")).drop("text")
