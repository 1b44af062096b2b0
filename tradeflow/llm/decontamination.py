"""Benchmark decontamination by canonical templates.

Numbers, names and units become typed placeholders, so a question with other figures or names has the
same template. A number counts with its separators, and neighbouring names count as one, so that values may change
their number of words. Windows of eight template words of the documents are hash-joined with those of the benchmark
items. Where an item aligns with a document, the replaced values are compared: each value of the item must
stand for one and the same value in the document everywhere, or the likeness is an accident.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm.membership import keep_possible
from tradeflow.llm.storage import materialised

WINDOW = 8
#: Share of an item's words that must align with a document.
SHARE = 0.5
#: By how many words an item may shift against a document between its first and last window.
DRIFT = 8
#: A window of an item needs this many words that are no placeholders; otherwise any table of figures would match it.
PLAIN_WORDS = 2
#: Units that are interchangeable between versions of a question.
UNITS = ("mm", "cm", "m", "km", "metre", "meter", "kilometre", "kilometer", "inch", "foot", "yard", "mile",
         "mg", "g", "kg", "gram", "kilogram", "tonne", "ton", "ounce", "pound", "ml", "l", "litre", "liter", "gallon",
         "second", "minute", "hour", "day", "week", "month", "year", "dollar", "euro", "cent", "percent", "degree")
PLURALS = {f"{unit}s": unit for unit in UNITS if len(unit) > 2} | {"inches": "inch", "feet": "foot"}
NUMBER_WORDS = ("two", "three", "four", "five", "six", "seven", "eight", "nine", "ten", "eleven", "twelve", "fifteen",
                "twenty", "thirty", "forty", "fifty", "sixty", "seventy", "eighty", "ninety")
NUMBER, NAME, UNIT = "0", "0n", "0u"
#: Neighbouring capitalised words, figures with all that divides them, or a word.
_TOKEN = (r"\p{Lu}\p{Ll}[\p{L}\p{M}]*+(?: \p{Lu}\p{Ll}[\p{L}\p{M}]*+)*+|[0-9]++(?:[^\p{L}\p{N}]++[0-9]++)*+"
          r"|[\p{L}\p{N}][\p{L}\p{M}\p{N}]*+")


def tokens(text: Column) -> Column:
    """Numbers, names and words of a text as they are written."""
    return F.regexp_extract_all(text, F.lit(_TOKEN), F.lit(0))


def values(found: Column) -> Column:
    """Tokens as they are compared in slots: in lower case, units in the singular."""
    singular = F.create_map(*[F.lit(x) for pair in PLURALS.items() for x in pair])
    return F.transform(found, lambda token: F.coalesce(F.try_element_at(singular, F.lower(token)), F.lower(token)))


def template(found: Column) -> Column:
    """Tokens in lower case with typed placeholders."""
    def canonical(token: Column) -> Column:
        word = F.lower(token)
        return (F.when(token < ":", NUMBER).when((word != token) & token.rlike(r"^\p{Lu}\p{Ll}"), NAME)
                .when(word.isin(*UNITS, *PLURALS), UNIT).when(word.isin(*NUMBER_WORDS), NUMBER).otherwise(word))
    return F.transform(found, canonical)


def _is_slot(word: Column) -> Column:
    return word.isin(NUMBER, NAME, UNIT)


def _windows(usable=None) -> Column:
    """Hashes of all windows of the column ``template`` by position; null for those that are not ``usable``."""
    def hashed(i: Column) -> Column:
        window = F.slice("template", i, WINDOW)
        return F.xxhash64(window) if usable is None else F.when(usable(window), F.xxhash64(window))
    last = F.size("template") - WINDOW
    return F.when(last >= 0, F.transform(F.sequence(F.lit(1), F.greatest(last, F.lit(0)) + 1), hashed))


def contaminated(docs: DataFrame, items: DataFrame, share: float = SHARE) -> DataFrame:
    """Pairs of documents and benchmark items that they contain, word for word or with other values.

    ``docs`` has doc_id and text, ``items`` item_id and text; other columns are ignored. Returns doc_id,
    item_id, matched_share (share of the item's words found in line), n_slots and reparameterised (a value
    differs), one row per pair; documents without a match have no row. Rows without an id or text match
    nothing, nor do items of fewer than eight words, a number or a run of names being one. Rows that share a doc_id are judged one by one and
    reported together.
    """
    docs = docs.select("doc_id", "text").filter("doc_id is not null and text is not null")
    found = tokens(F.col("text"))
    telling = _windows(lambda window: F.size(F.filter(window, lambda word: ~_is_slot(word))) >= PLAIN_WORDS)
    items = materialised(items.select("item_id", "text").filter("item_id is not null and text is not null").distinct()
                         .select("item_id", F.xxhash64("text").alias("version"), values(found).alias("item_words"),
                                 template(found).alias("template")).withColumn("windows", telling))
    wanted = items.select("item_id", "version", F.posexplode("windows").alias("item_at", "hash")).filter("hash is not null")
    seen = docs.select("doc_id", template(found).alias("template")).select("doc_id", F.posexplode(_windows()).alias("at", "hash"))
    shifts = (keep_possible(seen, F.col("hash"), wanted, F.col("hash")).join(wanted, "hash")
              .groupBy("doc_id", "item_id", "version", (F.col("at") - F.col("item_at")).alias("shift"))
              .agg(F.count("*").alias("n"), F.min("item_at").alias("first"), F.max("item_at").alias("last")))
    # Bands overlap by half, so shifts that differ by up to DRIFT share one.
    bands = F.array(F.floor(F.col("shift") / (2 * DRIFT)) * 2, F.floor((F.col("shift") + DRIFT) / (2 * DRIFT)) * 2 + 1)
    lines = (shifts.withColumn("band", F.explode(bands)).groupBy("doc_id", "item_id", "version", "band")
             .agg(F.sum("n").alias("n"), F.array_sort(F.collect_list(F.struct("n", "first", "last", "shift"))).alias("runs")))
    enough = F.size(F.filter("windows", lambda window: window.isNotNull())) * F.lit(share) * 0.5
    lines = materialised(lines.join(items.withColumn("enough", enough).withColumnRenamed("template", "item_template").drop("windows"),
                                    ["item_id", "version"])
                         .filter("n >= enough").select("doc_id", "item_id", "runs", "item_words", "item_template").distinct())

    def aligned(j: Column) -> Column:
        """A word of the item and its place in the document, by the longest run of windows around it."""
        run = F.array_max(F.transform("runs", lambda run: F.struct(j.between(run["first"], run["last"] + WINDOW - 1).alias("around"),
                                                                   run["n"].alias("n"), run["shift"].alias("shift"))))
        return F.struct(j.alias("item_at"), (j + run["shift"]).alias("doc_at"))

    def pair(at: Column) -> Column:
        word = F.get("item_template", at["item_at"])
        same = (at["doc_at"] >= 0) & (word == F.get("doc_template", F.greatest(at["doc_at"], F.lit(0))))
        return F.struct(F.coalesce(same, F.lit(False)).alias("same"), word.alias("word"), F.get("item_words", at["item_at"]).alias("item"),
                        F.get("doc_words", F.greatest(at["doc_at"], F.lit(0))).alias("doc"))

    # A word that also stands in lower case is capitalised as the first of a sentence, not as a name.
    slots = F.filter("same", lambda x: _is_slot(x.word) & ~F.array_contains("item_template", x.item))
    judged = (keep_possible(docs, F.xxhash64("doc_id"), lines, F.xxhash64("doc_id"))
              .select("doc_id", values(found).alias("doc_words"), template(found).alias("doc_template"))
              .join(lines, "doc_id")
              .withColumn("places", F.transform(F.sequence(F.lit(0), F.size("item_template") - 1), aligned))
              .withColumn("same", F.filter(F.transform("places", pair), lambda x: x.same))
              .withColumn("slots", F.transform(slots, lambda x: F.struct(x.item.alias("item"), x.doc.alias("doc"))))
              .select("doc_id", "item_id", (F.size("same") / F.size("item_template")).alias("matched_share"),
                      F.size("slots").alias("n_slots"),
                      F.exists("slots", lambda x: x.item != x.doc).alias("reparameterised"),
                      (F.size(F.array_distinct("slots")) == F.size(F.array_distinct(F.col("slots.item"))))
                      .alias("consistent")))
    best = F.max(F.struct("matched_share", (~F.col("reparameterised")).alias("verbatim"), "n_slots")).alias("best")
    return (judged.filter(F.col("consistent") & (F.col("matched_share") >= share)).groupBy("doc_id", "item_id").agg(best)
            .select("doc_id", "item_id", "best.matched_share", "best.n_slots",
                    (~F.col("best.verbatim")).alias("reparameterised")))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of a folder that contain items of its benchmark table."""
    return contaminated(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
