"""Language identification by a linear-chain conditional random field over words.

Every word gets a label. Its features are its affixes, its letter n-grams and the word itself; learned
transitions between neighbours keep single borrowed words from breaking a run, and let text that
switches its language switch labels. Probabilities come from the forward-backward algorithm. A document has the
language with the highest mean probability over its words.

Training needs no labelled words: chains are cut from documents with a known language, and half of them
continue in a document of another one, so switches are seen and have their price.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm import text_hashing as th
from tradeflow.llm.storage import drawn_texts

UNKNOWN = "und"
#: Most documents of each language that the model learns from.
SAMPLE = 500
#: Words of a chain. Longer texts are labelled chain by chain.
CHAIN = 64
#: Most words of a training run; a training chain is made of two runs.
HALF = 16
BUCKETS = 1 << 18
AFFIXES, NGRAM = (2, 3, 4), 3
_BETWEEN = np.ones(256, dtype=bool)
_BETWEEN[97:123] = False
_BETWEEN[128:] = False


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of lower-case texts: features of each word (affixes and itself), n-grams of all words, where the n-grams
    of each word start, and the first word of each row."""
    first, end, starts = th.word_bounds(data, offsets, _BETWEEN)
    if not len(first):
        return np.zeros((0, 7), np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64), starts
    spans = [(first, end)]
    for n in AFFIXES:
        spans += [(first, np.minimum(first + n, end)), (np.maximum(end - n, first), end)]
    kinds = np.arange(1, len(spans) + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    own = np.stack([th.mixed(th.span_hashes(data, a, b) ^ kind) for (a, b), kind in zip(spans, kinds, strict=True)], axis=1)
    n_grams = np.maximum(end - first - NGRAM + 1, 1)
    at = np.concatenate(([0], np.cumsum(n_grams)[:-1]))
    here = np.arange(n_grams.sum()) - np.repeat(at - first, n_grams)
    padded = np.concatenate((data, np.zeros(NGRAM, np.uint8))).astype(np.uint64)
    code = (padded[here] << np.uint64(16)) | (padded[here + 1] << np.uint64(8)) | padded[here + 2]
    mask = np.uint64(BUCKETS - 1)
    return (own & mask).astype(np.int64), (th.mixed(code) & mask).astype(np.int64), at, starts


def _scores(weights: np.ndarray, own: np.ndarray, grams: np.ndarray, at: np.ndarray) -> np.ndarray:
    scores = np.zeros((len(own), weights.shape[1]), np.float32)
    if len(own):
        for k in range(own.shape[1]):
            scores += weights[own[:, k]]
        scores += np.add.reduceat(weights[grams], at, axis=0)
    return scores


def forward_backward(scores: np.ndarray, used: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities of chains and expected moves between labels.

    ``scores`` is chains x words x labels, ``used`` tells which words exist (each chain's first ones), ``moves``
    holds the transition scores.
    """
    chains, length, labels = scores.shape
    local = np.where(used[:, :, None], np.exp(scores - scores.max(axis=2, keepdims=True)), 1).astype(np.float64)
    step = np.exp(moves - moves.max())
    forward, backward = np.empty_like(local), np.ones_like(local)
    forward[:, 0] = local[:, 0] / local[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, length):
        a = (forward[:, t - 1] @ step) * local[:, t]
        forward[:, t] = a / a.sum(axis=1, keepdims=True)
    expected = np.zeros((labels, labels))
    for t in range(length - 1, 0, -1):
        later = local[:, t] * backward[:, t]
        b = np.where(used[:, t, None], later @ step.T, 1)
        backward[:, t - 1] = b / b.sum(axis=1, keepdims=True)
        pair = forward[:, t - 1, :, None] * step * later[:, None, :]
        expected += (pair / pair.sum(axis=(1, 2), keepdims=True))[used[:, t]].sum(axis=0)
    both = forward * backward
    return both / both.sum(axis=2, keepdims=True), expected


def train(texts: pa.Array, langs: list[str], epochs: int = 2, seed: int = 3) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Labels, feature weights and transition scores from texts in lower case and their languages.

    Every text is cut into runs of up to HALF words, and every run begins a chain. A language with few runs repeats them, so
    that it is learned as well as one with many.
    """
    labels = sorted(set(langs))
    random = np.random.default_rng(seed)
    data, offsets = th.texts(texts)
    own, grams, at, starts = _features(data, offsets)
    ends = np.concatenate((at[1:], [len(grams)]))
    spoken = np.array([labels.index(lang) for lang in langs])
    weights, moves = np.zeros((BUCKETS, len(labels)), np.float32), np.zeros((len(labels), len(labels)))
    seen, seen_moves = np.full_like(weights, 1e-6), np.full_like(moves, 1e-6)
    n_runs = -(-np.diff(starts) // HALF)
    text = np.repeat(np.arange(len(langs)), n_runs)
    first = starts[text] + HALF * (np.arange(len(text)) - np.repeat(np.cumsum(n_runs) - n_runs, n_runs))
    runs = np.stack((first, np.minimum(HALF, starts[text + 1] - first), spoken[text]), axis=1)
    of_label = [np.flatnonzero(runs[:, 2] == k) for k in range(len(labels))]
    for _ in range(epochs if len(runs) else 0):
        one = random.permutation(np.concatenate([np.resize(random.permutation(x), max(len(x), len(runs) // len(labels))) for x in of_label if len(x)]))
        two = np.where(random.random(len(one)) < 0.5, np.minimum(one + 1, len(runs) - 1), random.permutation(one))
        for batch in np.array_split(np.arange(len(one)), max(1, len(one) // 256)):
            (a, n_a, lang_a), (b, n_b, lang_b) = runs[one[batch]].T[:, :, None], runs[two[batch]].T[:, :, None]
            place = np.arange(2 * HALF)
            used, words = place < n_a + n_b, np.where(place < n_a, a + place, b + place - n_a)
            truth = np.where(place < n_a, lang_a, lang_b)
            flat = words[used]
            n = ends[flat] - at[flat]
            start = np.concatenate(([0], np.cumsum(n)[:-1]))
            its = grams[np.arange(n.sum()) - np.repeat(start - at[flat], n)]
            scores = np.zeros((*words.shape, len(labels)), np.float32)
            scores[used] = _scores(weights, own[flat], its, start)
            probable, expected = forward_backward(scores, used, moves)
            error = (np.eye(len(labels))[truth] - probable)[used].astype(np.float32)
            index = np.concatenate((own[flat].ravel(), its))
            change = np.concatenate((np.repeat(error, own.shape[1], axis=0), np.repeat(error, n, axis=0)))
            cells, inverse = np.unique(index, return_inverse=True)
            slope = np.stack([np.bincount(inverse, change[:, k]) for k in range(len(labels))], axis=1) / len(batch)
            seen[cells] += slope ** 2
            weights[cells] += 0.1 * slope / np.sqrt(seen[cells])
            counted = np.zeros_like(moves)
            np.add.at(counted, (truth[:, :-1][used[:, 1:]], truth[:, 1:][used[:, 1:]]), 1)
            slope = (counted - expected) / len(batch)
            seen_moves += slope ** 2
            moves = moves + 0.1 * slope / np.sqrt(seen_moves)
    return labels, weights, moves


def _learned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The model, from the rows of the sample."""
    batches = [b for b in batches if b.num_rows]
    if batches:
        sample = pa.Table.from_batches(batches).sort_by([("draw", "ascending"), ("lang", "ascending")])
        labels, weights, moves = train(sample.column("text").combine_chunks(), sample.column("lang").to_pylist())
        yield pa.RecordBatch.from_arrays([pa.array([labels]), pa.array([weights.tobytes()], pa.binary()), pa.array([moves.tobytes()], pa.binary())],
                                         ["labels", "weights", "moves"])


def _label(weights: np.ndarray, moves: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Mean label probabilities of each row."""
    own, grams, at, starts = _features(data, offsets)
    scores, n = _scores(weights, own, grams, at), np.diff(starts)
    chains = -(-n // CHAIN)
    row = np.repeat(np.arange(len(n)), chains)
    part = np.arange(len(row)) - np.repeat(np.cumsum(chains) - chains, chains)
    words = (starts[row] + part * CHAIN)[:, None] + np.arange(CHAIN)
    used = words < starts[row + 1][:, None]
    total = np.zeros((len(n), weights.shape[1]))
    if len(row):
        probable, _ = forward_backward(scores[np.minimum(words, len(scores) - 1)], used, moves)
        np.add.at(total, row, (probable * used[:, :, None]).sum(axis=1))
    return total / np.maximum(n, 1)[:, None]


def identify(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Adds ``lang_pred`` and ``score`` (mean probability of that language, 0 to 1) to ``docs``.

    Only ``text`` is read. ``labelled`` has text and lang; the model learns from at most SAMPLE distinct whole texts of each
    language, chosen by their hashes, in one task. Texts that are null or without a letter are ``und`` with a score of 0, and so is every
    text if nothing is labelled. Of equally probable languages the first by name counts.
    """
    sample = drawn_texts(labelled.filter("text is not null and lang is not null"), "lang", SAMPLE)
    row = (sample.select(F.lower("text").alias("text"), "lang", "draw").repartition(1)
           .mapInArrow(_learned, "labels array<string>, weights binary, moves binary").first())
    if row is None:
        return docs.withColumn("lang_pred", F.lit(UNKNOWN)).withColumn("score", F.lit(0.0))
    labels = row.labels
    weights, moves = np.frombuffer(row.weights, np.float32).reshape(BUCKETS, -1), np.frombuffer(row.moves).reshape(len(labels), -1)
    model = docs.sparkSession.sparkContext.broadcast((labels, weights, moves))
    kept = [f.name for f in docs.schema.fields if f.name not in ("lang_pred", "score", "_lower")]
    out = docs.select(*kept).schema.add("lang_pred", "string").add("score", "double")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels, weights, moves = model.value
        for batch in batches:
            data, offsets = th.texts(batch.column("_lower"))
            found = [_label(weights, moves, data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                     for a, b in th.pieces(offsets)]
            found = np.concatenate(found) if found else np.zeros((0, len(labels)))
            best, sure = found.argmax(axis=1), found.max(axis=1)
            names = [labels[k] if s > 0 else UNKNOWN for k, s in zip(best, sure, strict=True)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(names, pa.string()),
                                              pa.array(np.clip(sure, 0, 1))], [*kept, "lang_pred", "score"])
    lower = F.when(F.col("text").rlike(r"\p{L}"), F.lower("text"))
    return docs.select(*kept, lower.alias("_lower")).mapInArrow(predict, out)


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of all documents of a folder, learned from four fifths of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn("held_out", held_out(F.col("doc_id"), 5, 0))
    labelled = docs.filter(~F.col("held_out")).select("text", "lang")
    return (identify(docs.select("doc_id", "held_out", "text"), labelled).select("doc_id", "held_out", "lang_pred", "score"))
