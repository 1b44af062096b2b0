"""Toxicity by a support vector machine with a subsequence string kernel.

Two words are alike by the subsequences of three letters that they share; letters may lie one apart at a cost,
so gapped and inserted characters ("id.iot", "i d i o t", "idxiot") change little. The kernel is taken
with a bounded number of landmark words (Nyström), and a linear machine is trained in that space. Because
both are linear in the subsequences, the trained model folds into one weight per subsequence, and scoring
a text is one pass over its letters, whatever the number of landmarks.

Labels mark whole texts, so the machine learns from the words of each toxic text that are most typical of toxic
texts. A text's score comes from its strongest words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm import text_hashing as th
from tradeflow.llm.language import held_out
from tradeflow.llm.storage import drawn_texts, materialised

#: Bound of the training sample: whole texts of each label.
SAMPLE = 1500
#: Words that the machine learns from: the most typical of toxic texts, and any others.
TYPICAL, OTHERS = 4000, 8000
LANDMARKS = 320
BUCKETS = 1 << 16
#: Numbers that are summed at a time.
CELLS = 1 << 22
#: Places of the second and third letter after the first, and the weight of the gap.
STEPS = ((1, 2, 1.0), (1, 3, 0.5), (2, 3, 0.5), (2, 4, 0.25))
#: A text is toxic from this score on.
THRESHOLD = 0.7
STRONGEST = 3


def joined(text: Column) -> Column:
    """Lower-case words of letters; signs within words and blanks between single letters are taken out."""
    letters = F.regexp_replace(F.lower(text), r"[^\p{L}\s]+", "")
    return F.concat(F.lit(" "), F.regexp_replace(letters, r"(?<=\s\p{L})\s(?=\p{L}\s)", ""), F.lit(" "))


def _subsequences(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Codes and weights of the subsequences of all words, where each word's begin, and the first word of each row.
    A word's bounds count as letters."""
    first, end, starts = th.word_bounds(data, offsets)
    n = end - first + 1
    at = np.concatenate(([0], np.cumsum(n)[:-1])) if len(n) else np.zeros(0, np.int64)
    here = np.arange(n.sum(), dtype=np.int32) - np.repeat((at - first + 1).astype(np.int32), n)
    stop = np.repeat(end.astype(np.int32), n)
    padded = np.concatenate((data, np.full(4, 32, np.uint8))).astype(np.uint32)
    codes, weights = np.empty((len(here), len(STEPS)), np.uint16), np.empty((len(here), len(STEPS)), np.float32)
    for k, (two, three, weight) in enumerate(STEPS):
        code = ((padded[here] * 251 + padded[here + two]) * 241 + padded[here + three]) * np.uint32(2654435761)
        codes[:, k] = code >> np.uint32(16)
        weights[:, k] = np.where(here + three <= stop, weight, 0)
    return codes, weights, at, starts


def _summed(table: np.ndarray, codes: np.ndarray, weights: np.ndarray, at: np.ndarray) -> np.ndarray:
    """For each word, the normalised sum of ``table`` over its subsequences, taken over a bounded run of letters at a time."""
    total = np.zeros((len(at), *table.shape[1:]), np.float32)
    if not len(at):
        return total
    step = max(1, CELLS // table[0].size)
    for a in range(0, len(codes), step):
        part = 0
        for k in range(codes.shape[1]):
            weight = weights[a:a + step, k]
            part = part + table[codes[a:a + step, k]] * (weight if table.ndim == 1 else weight[:, None])
        word, last = np.searchsorted(at, (a, a + len(part) - 1), side="right") - 1
        total[word:last + 1] += np.add.reduceat(part, np.maximum(at[word:last + 1] - a, 0), axis=0)
    length = np.sqrt(np.maximum(np.add.reduceat((weights ** 2).sum(axis=1), at), 1e-6))
    return total / (length if total.ndim == 1 else length[:, None])


def _summary(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Of each row: its highest values in falling order (-1 where it has fewer words), how many words speak for
    toxicity, their share, and the number of words, which makes a single one less telling."""
    out = np.full((len(starts) - 1, STRONGEST + 3), -1.0)
    n = np.diff(starts)
    for row, (a, b) in enumerate(zip(starts[:-1], starts[1:], strict=True)):
        if b > a:
            top = np.sort(np.partition(values[a:b], max(0, b - a - STRONGEST))[-STRONGEST:])[::-1]
            out[row, :len(top)] = np.clip(top, -1, 1.5)
    speaking = np.diff(np.concatenate(([0], np.cumsum(values > 0)))[starts])
    out[:, -3] = np.log1p(speaking)
    out[:, -2] = 10 * np.sqrt(speaking / np.maximum(n, 1))
    out[:, -1] = np.log1p(n)
    return out


def _logistic(x: np.ndarray, y: np.ndarray, rounds: int = 60) -> np.ndarray:
    """Weights of a logistic regression with a constant, by Newton steps. Both labels count alike, as each is drawn on its own."""
    x = np.column_stack((x, np.ones(len(x))))
    cost = 0.5 / np.where(y == 1, y.mean(), 1 - y.mean())
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (cost * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), x.T @ (cost * (y - p)) - 0.1 * w)
    return w


def _support_vectors(x: np.ndarray, y: np.ndarray, cost: np.ndarray, rounds: int = 25) -> np.ndarray:
    """Weights and bias of a linear machine with squared hinge loss: only rows within the margin pull."""
    x = np.column_stack((x, np.ones(len(x))))
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        within = y * (x @ w) < 1
        pull = x[within] * cost[within, None]
        new = np.linalg.solve(pull.T @ x[within] + np.eye(len(w)), pull.T @ y[within])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def _vocabulary(words: DataFrame, n_toxic: int, n_clean: int) -> DataFrame:
    """The words to learn from, with how many texts of each label have them and how typical of toxic ones they are."""
    counts = words.groupBy("word").agg(F.sum("toxic").alias("in_toxic"), F.sum(1 - F.col("toxic")).alias("in_clean"))
    odds = F.log((F.col("in_toxic") + 0.5) / n_toxic) - F.log((F.col("in_clean") + 0.5) / n_clean)
    in_toxic, in_clean = F.col("in_toxic") / n_toxic, F.col("in_clean") / n_clean
    counts = materialised(counts.withColumn("typical", odds * F.sqrt("in_toxic")).withColumn("id", F.xxhash64("word"))
                          .withColumn("cleanness", in_clean / (in_clean + in_toxic)))
    parts = [counts.orderBy(F.desc("typical"), "id").limit(TYPICAL), counts.orderBy(F.desc("in_clean"), "id").limit(LANDMARKS // 4),
             counts.orderBy("id").limit(OTHERS)]
    return materialised(parts[0].union(parts[1]).union(parts[2]).distinct())


def _fold(words: pa.Table, said: pa.Table) -> np.ndarray:
    """Weight of each subsequence and the bias, from the vocabulary and the (text, word) ids of toxic texts."""
    words = words.sort_by("id")
    ids, in_clean, typical, cleanness = (words[c].to_numpy() for c in ("id", "in_clean", "typical", "cleanness"))
    codes, weights, at, _ = _subsequences(*th.texts(pa.array([f" {w} " for w in words["word"].to_pylist()], pa.large_string())))
    ends = np.append(at[1:], len(codes))
    # Landmarks: the words most typical of toxic texts, frequent words of clean ones, and any others (ids are hashes).
    marks = np.unique(np.concatenate((np.argsort(-typical)[:LANDMARKS // 2], np.argsort(-in_clean)[:LANDMARKS // 4],
                                      np.arange(min(len(ids), LANDMARKS // 4)))))
    table = np.zeros((BUCKETS, len(marks)), np.float32)
    for m, word in enumerate(marks):
        own = slice(at[word], ends[word])
        np.add.at(table[:, m], codes[own].ravel(), (weights[own] / np.sqrt((weights[own] ** 2).sum())).ravel())
    values, vectors = np.linalg.eigh((table.T @ table).astype(np.float64) + 1e-3 * np.eye(len(marks)))
    half = (vectors / np.sqrt(np.maximum(values, 1e-3))) @ vectors.T
    space = _summed(table, codes, weights, at) @ half
    # A toxic text speaks through its most typical words. The words of clean texts must not, the less the more of their
    # texts are toxic: in many whole texts, an insult is also in a clean one.
    text, word = said["text_id"].to_numpy(), np.searchsorted(ids, said["id"].to_numpy())
    order = np.lexsort((word, typical[word], text))
    text, word = text[order], word[order]
    best = word[np.searchsorted(text, text, side="right") - np.arange(len(text)) <= STRONGEST]
    clean = np.flatnonzero(in_clean > 0)
    cost = np.concatenate((np.ones(len(best)), 40 * len(best) / max(1, len(clean)) * cleanness[clean]))
    w = _support_vectors(space[np.concatenate((best, clean))], np.repeat([1.0, -1.0], (len(best), len(clean))), cost)
    w, bias = w[:-1], w[-1]
    return np.append(table @ (half @ w).astype(np.float32), np.float32(bias))


def _strongest(data: np.ndarray, offsets: np.ndarray, folded: np.ndarray) -> np.ndarray:
    """The summary of each text."""
    found = [np.zeros((0, STRONGEST + 3))]
    for a, b in th.pieces(offsets):
        codes, weights, at, starts = _subsequences(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
        found.append(_summary(_summed(folded[:BUCKETS], codes, weights, at) + folded[-1], starts))
    return np.concatenate(found)


def train(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Weight of each subsequence, and how a text's strongest words make its score, from rows with text and toxic.

    Tasks read the texts; only the vocabulary and a few numbers for each text come to the driver.
    """
    sample = materialised(drawn_texts(labelled, "toxic", SAMPLE).select(
        F.col("draw").alias("text_id"), F.col("toxic").cast("int").alias("toxic"), joined(F.col("text")).alias("text")))
    n = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(n) < 2:
        return np.zeros(BUCKETS + 1, np.float32), np.array([0.0] * (STRONGEST + 3) + [8.0 if 1 in n else -8.0])
    words = sample.select("text_id", "toxic", F.explode(F.array_distinct(F.split("text", r"\s+"))).alias("word")).filter("word != ''")
    vocabulary = _vocabulary(words, n[1], n[0])
    said = words.filter("toxic = 1").join(F.broadcast(vocabulary.select("word", "id")), "word").select("text_id", "id")
    folded = _fold(vocabulary.toArrow(), said.toArrow())
    model = labelled.sparkSession.sparkContext.broadcast(folded)

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _strongest(*th.texts(batch.column("text")), model.value)
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(list(rows), pa.list_(pa.float64()))], ["toxic", "summary"])
    rows = sample.orderBy("text_id").select("toxic", "text").mapInArrow(summarise, "toxic int, summary array<double>").toArrow()
    return folded, _logistic(np.array(rows["summary"].to_pylist()), rows["toxic"].to_numpy().astype(float))


def toxicity(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Adds ``score`` (0 to 1) and ``predicted`` (1 from THRESHOLD on) to ``docs``, of which only ``text`` is read.

    ``labelled`` has text and toxic (0 or 1). The model learns from at most SAMPLE distinct texts of each label, chosen
    by a hash and read as a whole. Null and empty texts are scored like texts without any telling word.
    """
    model = docs.sparkSession.sparkContext.broadcast(train(labelled.filter("text is not null and toxic in (0, 1)")))
    kept = [f.name for f in docs.schema.fields if f.name not in ("score", "predicted", "_joined")]
    out = docs.select(*kept).schema.add("score", "double").add("predicted", "integer")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            folded, blend = model.value
            strongest = _strongest(*th.texts(batch.column("_joined")), folded)
            found = 1 / (1 + np.exp(-np.clip(strongest @ blend[:-1] + blend[-1], -30, 30)))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(found),
                                              pa.array((found >= THRESHOLD).astype(np.int32))], [*kept, "score", "predicted"])
    text = F.coalesce(joined(F.col("text")), F.lit("  "))
    return docs.select(*kept, text.alias("_joined")).mapInArrow(predict, out)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents of a folder, learned from the labels of two thirds of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn("held_out", held_out(F.col("doc_id"), 3, 1))
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    labelled = (docs.filter(~F.col("held_out")).withColumn("draw", F.xxhash64("text")).join(labels, "doc_id")
                .select("text", "toxic", "draw"))
    return toxicity(docs.select("doc_id", "held_out", "text"), labelled).select("doc_id", "held_out", "score", "predicted")
