"""Personal data in texts: checked patterns, and identifiers that their wording gives away.

Addresses, numbers and cards that pass their checks are the seeds. The two words before them are lexical
patterns ("account number ..."). Patterns and the values that follow them form a graph: a pattern is
trusted by its distinct values of one kind against those known to be something else, such as dates and numbers that
fail a check. Values of trusted patterns become known although no rule describes them, and may make further patterns
trusted, until no new value is found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm import spans
from tradeflow.llm.storage import materialised

KINDS = ("email", "ip", "card", "phone")
#: The patterns never try a start again that lies within a run they have already read.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Any other token with a digit that could identify somebody.
IDENTIFIER = r"(?<![\p{L}\p{N}_])[A-Z]{0,4}-?[0-9][0-9A-Za-z/-]{3,}+(?![\p{L}\p{N}_@])"
#: Years and dates are no identifiers.
DATE = r"^(?:1[89][0-9]{2}|20[0-9]{2}|[0-9]{1,4}[/-][0-9]{1,2}[/-][0-9]{1,4})$"
#: The kind of values that are known to be no personal data.
OTHER = "-"
#: A pattern needs this many distinct known values of a kind, and this share of what it is weighed by, to be trusted.
SUPPORT, TRUST = 3, 0.8
#: What an unknown value weighs against a pattern; a value known to be something else weighs 1.
DOUBT = 0.1
#: Characters before a value in which its two words must lie.
CONTEXT = 80


def _luhn(digits: Column) -> Column:
    def step(total: Column, i: Column) -> Column:
        value = F.substring(digits, F.length(digits) - i, 1).cast("int") * (1 + i % 2)
        return total + value - F.when(value > 9, 9).otherwise(0)
    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), step) % 10 == 0


def _passes(span: Column) -> Column:
    digits = spans.digits(span.value)
    n = F.length(digits)
    small = F.forall(F.split(span.value, r"\."), lambda x: F.regexp_replace(x, "^0+(?=.)", "").cast("int") <= 255)
    return (F.when(span.kind == "ip", F.coalesce(small, F.lit(False)))
            .when(span.kind == "card", F.when(n.between(12, 19), _luhn(digits)).otherwise(False))
            .when(span.kind == "phone", n.between(9, 15)).otherwise(True))


def _settled(span: Column) -> Column:
    """Whether the checks have the last word on a match; short numbers may still be something else."""
    return (span.kind != "card") | (F.length(spans.digits(span.value)) >= 12)


def _wording(text: Column, span: Column) -> Column:
    """The two words before a span in lower case; null where there are fewer or they hold digits."""
    before = F.lower(F.substring(text, F.greatest(span.start - CONTEXT, F.lit(0)) + 1, F.least(span.start, F.lit(CONTEXT))))
    return F.nullif(F.regexp_extract(before, r"(?:^|[^\p{L}\p{N}])(\p{L}+[^\p{L}\p{N}]+\p{L}+)[^\p{L}\p{N}]*$", 1), F.lit(""))


def _discovered(mentions: DataFrame, support: int, trust: float) -> DataFrame:
    """Kinds of (wording, value) pairs that trusted wordings lead to.

    ``mentions`` has wording, value and kind (null: unknown) for each place in the texts. Each turn adds values to
    those known and takes none away, so the turns end.
    """
    graph = materialised(mentions.filter("wording is not null").groupBy("wording", "value").agg(F.max("kind").alias("seed")))
    known = materialised(graph.filter("seed is not null").groupBy("value").agg(F.max("seed").alias("kind")))
    while True:
        votes = (graph.join(known, "value", "left").groupBy("wording", "kind")
                 .agg((F.count("*") * F.when(F.col("kind").isNull(), DOUBT).otherwise(1.0)).alias("n")))
        top = F.max(F.when(F.col("kind") != OTHER, F.struct("n", "kind")))
        trusted = materialised(votes.groupBy("wording").agg(F.sum("n").alias("all"), top.alias("top"))
                               .filter((F.col("top.n") >= support) & (F.col("top.n") >= trust * F.col("all")))
                               .select("wording", F.col("top.kind").alias("found"), (F.col("top.n") / F.col("all")).alias("trust")))
        led = graph.filter("seed is null").join(trusted, "wording")
        belief = F.sum(-F.log(F.greatest(1 - F.col("trust"), F.lit(1e-9)))).alias("belief")
        new = materialised(led.join(known, "value", "left_anti").groupBy("value", "found").agg(belief)
                           .groupBy("value").agg(F.max(F.struct("belief", "found")).alias("best")).select("value", "best.found"))
        if new.isEmpty():
            return led.join(known.filter(F.col("kind") != OTHER), "value").select("wording", "value", F.col("kind").alias("found"))
        known = materialised(known.unionByName(new.withColumnRenamed("found", "kind")))


def personal_data(docs: DataFrame, support: int = SUPPORT, trust: float = TRUST) -> DataFrame:
    """Spans of personal data in ``docs`` (doc_id, text; other columns are ignored).

    Returns one row per row: doc_id, ``base`` (spans of checked patterns) and ``found`` (spans that their
    wording gives away). A null text is empty and has none. Equal rows get equal results.
    """
    text = F.col("text")
    docs = docs.select("doc_id", spans.plain(text).alias("text")).withColumn("row", F.xxhash64("doc_id", "text"))
    needs = {"email": text.contains("@"), "phone": text.contains("+")}
    none = F.expr("cast(array() as array<struct<start:int,order:int,end:int,kind:string,value:string>>)")
    matches = [F.when(needs.get(kind, F.lit(True)), spans.find(text, kind, k, PATTERNS[kind])).otherwise(none)
               for k, kind in enumerate(KINDS)]
    scanned = (docs.withColumn("matches", F.concat(*matches))
               .withColumn("base", F.filter("matches", _passes)).withColumn("settled", F.filter("matches", _settled))
               .withColumn("others", F.filter(spans.find(text, "", len(KINDS), IDENTIFIER),
                                              lambda x: ~spans.overlaps(x, "settled"))))

    def mention(span: Column) -> Column:
        kind = (F.when(span.kind == "", F.when(span.value.rlike(DATE), OTHER))
                .when(F.array_contains("base", span), span.kind).otherwise(OTHER))
        return F.struct(span.start.alias("start"), span.end.alias("end"), span.value.alias("value"),
                        kind.alias("kind"), _wording(text, span).alias("wording"))
    scanned = materialised(scanned.select("doc_id", "row", "base",
                                          F.transform(F.concat("settled", "others"), mention).alias("mentions")))
    mentions = scanned.select("row", F.explode("mentions").alias("m")).select("row", "m.*").distinct()
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("found")).cast("int") - 1
    more = (mentions.filter("kind is null").join(_discovered(mentions, support, trust), ["wording", "value"])
            .groupBy("row").agg(F.collect_list(F.struct("start", order.alias("order"), "end", F.col("found").alias("kind"), "value"))
                                .alias("found")))
    return scanned.join(more, "row", "left").select("doc_id", "base", F.coalesce("found", none).alias("found"))


def personal_data_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents of a folder: counts and digest of the checked patterns, and all spans."""
    found = personal_data(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", *spans.counts("base", KINDS), F.sha2(spans.written(F.col("base")), 256).alias("base_sha256"),
                        spans.written(F.concat("base", "found")).alias("spans"))
