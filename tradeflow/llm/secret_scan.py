"""Secrets in texts: known forms, and strings that pass a battery of randomness tests.

Long unbroken strings are tested as draws from the alphabet of their encoding. Chi-squared tells how evenly
the symbols are used; its value is compared with what ordinary text of the same length would give. So is
the mix of digits and cases, which tells short keys from names and paths. The share of false finds is held
below a limit among strings of similar length. What is left must also show no order: the runs test and the
serial correlation of neighbouring symbols must look random.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeflow.llm import spans
from tradeflow.llm.storage import materialised

KINDS = ("assign", "access", "hex")
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = {"assign": ASSIGN, "access": r"AKIA[A-Z0-9]{12,}+", "hex": r"(?<![0-9a-f])[0-9a-f]{32,}+"}
STRING = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+={0,2}"
#: Encodings: name, form, symbols in order, and the sum of squared symbol shares in ordinary text of that form.
ENCODINGS = (
    ("decimal", "^[0-9]+$", "0123456789", 0.2),
    ("hex", "^[0-9a-f]+$", "0123456789abcdef", 0.12),
    ("upper hex", "^[0-9A-F]+$", "0123456789ABCDEF", 0.12),
    ("lower case", "^[a-z]+$", "abcdefghijklmnopqrstuvwxyz", 0.068),
    ("base32", "^[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 0.068),
    ("base64", "", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_", 0.06),
)
#: Where digits meet letters or a capital follows a small letter, and the share of such places in ordinary strings.
TURN, TURNS = "(?<=[0-9])(?=[A-Za-z])|(?<=[A-Za-z])(?=[0-9])|(?<=[a-z])(?=[A-Z])", 0.12
#: Highest share of false finds, and lowest probability of the order tests.
FALSE_SHARE, ORDER = 0.01, 0.001


def _tail(z: Column) -> Column:
    """Probability of a standard normal value above z, to a few percent."""
    upper = 0.5 * F.exp(-0.717 * F.abs(z) - 0.416 * z * z)
    return F.when(z >= 0, upper).otherwise(1 - upper)


def _mixed(value: Column) -> Column:
    """How likely an ordinary string mixes digits and cases so much, at most (Chernoff's bound)."""
    places = F.greatest(F.length(value) - 1, F.lit(1))
    share = F.least((F.size(F.split(value, TURN)) - 1) / places, F.lit(1 - 1e-9))
    distance = share * F.log(share / TURNS) + (1 - share) * F.log((1 - share) / (1 - TURNS))
    return F.when(share > TURNS, F.exp(-places * distance)).otherwise(1.0)


def randomness(strings: DataFrame) -> DataFrame:
    """Adds to rows with ``value``: ``p_text``, how likely text of that length uses its symbols so evenly, or so evenly
    and so mixed, and ``p_runs`` and ``p_serial``, how likely random symbols are ordered like these."""
    value = F.regexp_replace("value", "=+$", "")

    def choose(k: int) -> Column:
        out = F.lit(ENCODINGS[-1][k])
        for encoding in reversed(ENCODINGS[:-1]):
            out = F.when(F.col("_v").rlike(encoding[1]), F.lit(encoding[k])).otherwise(out)
        return out
    rows = (strings.withColumn("_v", value).withColumn("_symbols", choose(2)).withColumn("_text", choose(3))
            .withColumn("_n", F.length("_v").cast("double")).withColumn("_a", F.length("_symbols").cast("double"))
            .withColumn("_chars", F.split("_v", "(?!$)")))
    squares = F.aggregate(F.array_distinct("_chars"), F.lit(0.0),
                          lambda s, c: s + F.pow(F.col("_n") - F.length(F.replace(F.col("_v"), c, F.lit(""))), F.lit(2.0)))
    middle = (F.col("_a") - 1) / 2
    first = F.struct(F.lit(None).cast("double").alias("last"), F.lit(1.0).alias("runs"), F.lit(0.0).alias("high"),
                     F.lit(0.0).alias("product"), F.lit(0.0).alias("square"))

    def step(s: Column, c: Column) -> Column:
        x = F.instr(F.col("_symbols"), c) - 1 - middle
        new_run = F.coalesce(((x > 0) != (s.last > 0)).cast("double"), F.lit(0.0))
        return F.struct(x.alias("last"), (s.runs + new_run).alias("runs"), (s.high + (x > 0).cast("double")).alias("high"),
                        (s.product + F.coalesce(x * s.last, F.lit(0.0))).alias("product"), (s.square + x * x).alias("square"))
    rows = rows.withColumn("_chi", squares * F.col("_a") / F.col("_n") - F.col("_n")).withColumn(
        "_o", F.aggregate("_chars", first, step))
    excess = (F.col("_n") - 1) * (F.col("_a") * F.col("_text") - 1)
    z_text = (F.col("_a") - 1 + excess - F.col("_chi")) / F.sqrt(2 * (F.col("_a") - 1) + 4 * excess)
    high, low = F.col("_o.high"), F.col("_n") - F.col("_o.high")
    expected = 2 * high * low / F.col("_n") + 1
    spread = F.sqrt(F.greatest((expected - 1) * (expected - 2) / (F.col("_n") - 1), F.lit(1e-9)))
    serial = F.col("_o.product") / F.greatest(F.col("_o.square"), F.lit(1e-9)) * F.sqrt("_n")
    even = _tail(z_text)
    # Two tests pass a limit together with its square as probability; trying both ways doubles the smaller one.
    both = F.least(2 * F.least(even, F.pow(F.greatest(even, _mixed(F.col("_v"))), F.lit(2.0))), F.lit(1.0))
    p_text = F.when(F.col("_v").rlike("^([0-9]+|[a-z]+)$"), even).otherwise(both)
    return (rows.withColumn("p_text", p_text).withColumn("p_runs", 2 * _tail(F.abs((F.col("_o.runs") - expected) / spread)))
            .withColumn("p_serial", 2 * _tail(F.abs(serial)))
            .drop("_v", "_symbols", "_text", "_n", "_a", "_chars", "_chi", "_o"))


def unlikely_text(tested: DataFrame, false_share: float, order: float) -> DataFrame:
    """The strings that are random, with at most ``false_share`` of false finds expected in each length class.

    The Benjamini-Hochberg limit is read from counts per step of p_text, so no list is sorted as a whole.
    """
    tested = tested.withColumn("length_class", F.floor(F.log2(F.length("value")))).withColumn(
        "step", F.least(F.floor(-F.log2("p_text") * 8), F.lit(2000)))
    steps = tested.groupBy("length_class", "step").agg(F.count("*").alias("n"))
    by_class = Window.partitionBy("length_class")
    limits = (steps.withColumn("rank", F.sum("n").over(by_class.orderBy(F.desc("step"))))
              .withColumn("all", F.sum("n").over(by_class))
              .filter(F.pow(F.lit(2.0), -F.col("step") / 8) <= false_share * F.col("rank") / F.col("all"))
              .groupBy("length_class").agg(F.min("step").alias("limit")))
    return (tested.join(limits, "length_class").filter((F.col("step") >= F.col("limit")) & (F.col("p_runs") >= order)
                                                       & (F.col("p_serial") >= order)).drop("length_class", "step", "limit"))


def secrets(docs: DataFrame, false_share: float = FALSE_SHARE, order: float = ORDER) -> DataFrame:
    """Spans of secrets in ``docs`` (doc_id, text; other columns are ignored).

    Returns one row per row: doc_id, ``row`` (hash of doc_id and text), ``base`` (spans of known forms) and
    ``found`` (spans of random strings elsewhere). A null text is empty and has none. Equal rows get equal
    results.
    """
    text = F.col("text")
    docs = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), spans.plain(text).alias("text"))
    assigned = F.filter(spans.find(text, "assign", 0, ASSIGN),
                        lambda x: F.length(F.regexp_extract(x.value, ASSIGN, 2)) >= 8)
    base = F.concat(assigned, *[spans.find(text, kind, k, PATTERNS[kind]) for k, kind in enumerate(KINDS) if k])
    scanned = materialised(docs.withColumn("base", base).withColumn(
        "strings", F.filter(spans.find(text, "random", len(KINDS), STRING), lambda x: ~spans.overlaps(x, "base")))
        .drop("text"))
    tested = randomness(scanned.select("row", F.explode("strings").alias("span")).distinct().select("row", "span", "span.value"))
    found = (unlikely_text(materialised(tested), false_share, order).groupBy("row")
             .agg(F.collect_list("span").alias("found")))
    none = F.expr("cast(array() as array<struct<start:int,order:int,end:int,kind:string,value:string>>)")
    return scanned.join(found, "row", "left").select("doc_id", "row", "base", F.coalesce("found", none).alias("found"))


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents of a folder: counts and digest of the known forms, and all spans."""
    found = secrets(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", *spans.counts("base", KINDS), F.sha2(spans.written(F.col("base")), 256).alias("base_sha256"),
                        spans.written(F.concat("base", "found")).alias("spans"))
