"""Short codes for vectors: each part of a vector is replaced by the number of the nearest entry of its codebook.

Codebooks are learned by Lloyd's rounds over all vectors, in integers, so results do not depend on how rows are dealt
out. Each task keeps a tree over the parts of its vectors and one over the entries. Pairs of nodes are refined
together: bounds on the distances between two boxes rule out entries that are nearest to no part of a node. A node with
one entry left is assigned as a whole by its cached sum; only the leaves that stay uncertain compare single parts.
Per round, one row of sums per task and entry is shuffled, and the driver holds the codebooks alone.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm.storage import materialised, with_group_total

PARTS, ENTRIES, ROUNDS, SCALE = 4, 256, 4, 1024
#: Most parts in a leaf of a task's tree.
LEAF = 48
#: Whole numbers below this are exact as floating-point numbers, which multiply faster.
EXACT = 1 << 52


def depth_of(points: int, leaf: int) -> int:
    """Levels below the root of a balanced tree over ``points`` with at most ``leaf`` of them in a leaf."""
    return max(0, math.ceil(math.log2(max(1, points / leaf))))


def halved(points: np.ndarray, leaf: int) -> np.ndarray:
    """Order of ``points`` in which every node of a balanced binary tree is a run.

    Each node is halved across its widest side. The last point is repeated until all leaves have the same size.
    """
    depth = depth_of(len(points), leaf)
    order = np.minimum(np.arange(-(-len(points) >> depth) << depth), len(points) - 1)
    for level in range(depth if points.shape[1] else 0):
        nodes = order.reshape(1 << level, -1)
        inside = points[nodes]
        widest = np.ptp(inside, axis=1).argmax(axis=1)
        along = np.take_along_axis(inside, widest[:, None, None], axis=2)[:, :, 0]
        order = np.take_along_axis(nodes, along.argsort(axis=1, kind="stable"), axis=1).ravel()
    return order


def _boxes(points: np.ndarray, depth: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Lowest and highest corner of the nodes of each level, from the root to the leaves."""
    return [(runs.min(axis=1), runs.max(axis=1))
            for runs in (points.reshape(1 << k, len(points) >> k, points.shape[1]) for k in range(depth + 1))]


def nearest(points: np.ndarray, order: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest entry of each point (the first of equally near ones), and the sum and number of the points of each entry.

    ``order`` is the tree over ``points`` with LEAF of them in a leaf, as ``halved`` gives it.
    """
    depth, entry_depth, entry_order = depth_of(len(points), LEAF), depth_of(len(entries), 1), halved(entries, 1)
    boxes, entry_boxes = _boxes(points[order], depth), _boxes(entries[entry_order], entry_depth)
    own = np.ones(len(order), bool)
    own[np.flatnonzero(order == len(points) - 1)[1:]] = False       # the repeated last point counts once
    weighted = points[order] * own[:, None]
    found = np.full(len(order), -1)
    sums, counts = np.zeros_like(entries), np.zeros(len(entries), np.int64)
    node, entry = np.zeros(1, np.int64), np.zeros(1, np.int64)
    for step in range(max(depth, entry_depth) + 1):
        level, entry_level = min(step, depth), min(step, entry_depth)
        if step and step <= depth:
            node, entry = np.repeat(node * 2, 2) + np.tile([0, 1], len(node)), np.repeat(entry, 2)
        if step and step <= entry_depth:
            node, entry = np.repeat(node, 2), np.repeat(entry * 2, 2) + np.tile([0, 1], len(entry))
        (low, high), (entry_low, entry_high) = boxes[level], entry_boxes[entry_level]
        below, above = entry_low[entry] - high[node], low[node] - entry_high[entry]
        least = (np.maximum(np.maximum(below, above), 0) ** 2).sum(axis=1)
        most = (np.minimum(below, above) ** 2).sum(axis=1)
        reach = np.full(1 << level, np.iinfo(np.int64).max)
        np.minimum.at(reach, node, most)
        possible = least <= reach[node]
        node, entry = node[possible], entry[possible]
        if entry_level == entry_depth:
            alone = np.bincount(node, minlength=1 << level)[node] == 1
            whole, to = node[alone], entry_order[entry[alone]]
            runs = len(order) >> level
            found.reshape(-1, runs)[whole] = to[:, None]
            np.add.at(sums, to, weighted.reshape(1 << level, runs, points.shape[1])[whole].sum(axis=1))
            np.add.at(counts, to, own.reshape(-1, runs)[whole].sum(axis=1))
            node, entry = node[~alone], entry[~alone]
    if len(node):
        sort = np.lexsort((entry_order[entry], node))
        node, entry = node[sort], entry_order[entry[sort]]
        exact = 8 * points.shape[1] * int(max(abs(points).max(initial=1), abs(entries).max(initial=1))) ** 2 < EXACT
        kind = np.float64 if exact else np.int64
        left, right, half = points[order].astype(kind), entries.astype(kind).T, (entries.astype(kind) ** 2).sum(axis=1)
        size, cuts = len(order) >> depth, np.flatnonzero(np.diff(node)) + 1
        for at, to in zip(np.concatenate(([0], cuts)), np.concatenate((cuts, [len(node)])), strict=True):
            run, its = slice(node[at] * size, (node[at] + 1) * size), entry[at:to]
            found[run] = its[(half[its] - 2 * (left[run] @ right[:, its])).argmin(axis=1)]
        single = np.flatnonzero(np.isin(np.arange(len(order)) // size, node) & own)
        np.add.at(sums, found[single], weighted[single])
        np.add.at(counts, found[single], 1)
    out = np.empty(len(points), np.int64)
    out[order] = found
    return out, sums, counts


def _bounds(width: int) -> list[tuple[int, int]]:
    cuts = np.cumsum([0, *(len(x) for x in np.array_split(np.arange(width), PARTS))]).tolist()
    return list(zip(cuts[:-1], cuts[1:], strict=True))


def _integers(values: np.ndarray, width: int) -> np.ndarray:
    """Components as whole numbers of 1/SCALE, held within bounds that keep every error a 64-bit number."""
    most = math.isqrt((1 << 62) // max(width, 1)) // 2
    return np.clip(np.floor(values.astype(np.float64) * SCALE), -most, most).astype(np.int64)


def _blocks(width: int):
    """Rows of whole Arrow batches: ids, labels, components and the tree of each part."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = _integers(batch.column("embedding").flatten().to_numpy(zero_copy_only=False), width).reshape(-1, width)
                trees = [halved(values[:, a:b], LEAF).astype(np.int32).tobytes() for a, b in _bounds(width)]
                lists = [pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column(c)) for c in ("vec_id", "label")]
                yield pa.RecordBatch.from_arrays([*lists, pa.array([values.tobytes()]), pa.array([trees], pa.list_(pa.binary()))],
                                                 ["vec_id", "label", "components", "trees"])
    return build


def _unpacked(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, int, list]]:
    for batch in batches:
        for k in range(batch.num_rows):
            n = len(batch.column("vec_id")[k])
            values = np.frombuffer(batch.column("components")[k].as_py(), np.int64).reshape(n, width)
            orders = [np.frombuffer(x, np.int32) for x in batch.column("trees")[k].as_py()]
            yield batch, k, [(values[:, a:b], order) for (a, b), order in zip(_bounds(width), orders, strict=True)]


def _sums(width: int, books: list[np.ndarray]):
    """Sum and number of the parts nearest to each entry, over all blocks of a task."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = [np.zeros_like(b) for b in books], [np.zeros(len(b), np.int64) for b in books]
        for _, _, parts in _unpacked(batches, width):
            for k, (points, order) in enumerate(parts):
                _, s, n = nearest(points, order, books[k])
                sums[k] += s
                counts[k] += n
        for k, n in enumerate(counts):
            used = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(used), k), pa.int32()), pa.array(used, pa.int32()), pa.array(n[used]),
                 pa.array(list(sums[k][used]), pa.list_(pa.int64()))], ["part", "entry", "n", "sums"])
    return add


def _coded(width: int, books: list[np.ndarray]):
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, row, parts in _unpacked(batches, width):
            codes, error = [], 0
            for (points, order), book in zip(parts, books, strict=True):
                best = nearest(points, order, book)[0]
                codes.append(best.astype(np.uint8))
                error = error + ((points - book[best]) ** 2).sum(axis=1)
            text = np.stack(codes, axis=1).tobytes().hex()
            texts = [text[k:k + 2 * PARTS] for k in range(0, len(text), 2 * PARTS)]
            ids, labels = (batch.column(c).slice(row, 1).flatten() for c in ("vec_id", "label"))
            yield pa.RecordBatch.from_arrays([ids, labels, pa.array(texts, pa.string()), pa.array(error, pa.int64())],
                                             ["vec_id", "label", "code", "error"])
    return code


def _learned(blocks: DataFrame, width: int, books: list[np.ndarray]) -> list[np.ndarray]:
    """The codebooks after one round; entries without a part stay."""
    widest = max(b - a for a, b in _bounds(width))
    totals = [F.sum(F.get("sums", F.lit(k)).cast("decimal(38,0)")).alias(f"s{k}") for k in range(widest)]
    rows = (blocks.mapInArrow(_sums(width, books), "part int, entry int, n long, sums array<long>")
            .groupBy("part", "entry").agg(F.sum("n").alias("n"), *totals).collect())
    books = [b.copy() for b in books]
    for row in rows:
        books[row.part][row.entry] = [int(row[f"s{k}"]) // row.n for k in range(books[row.part].shape[1])]
    return books


def encoded(vectors: DataFrame) -> DataFrame:
    """Codes of ``vectors`` (vec_id, embedding, label): vec_id, label, code, error and codebooks_sha256.

    A code has two hexadecimal digits for each of PARTS parts; ``error`` is the squared distance between a vector and
    its entries in units of 1/SCALE. Codebooks start from the vectors with the ENTRIES smallest ids (rows that share an
    id in the order of their components) and are learned in ROUNDS rounds over all rows.

    Rows whose vector is null or has a null or non-finite component are left out. Lengths that PARTS does not
    divide give longer first parts. A vector of another length than that with the smallest id has no code and no error.
    Components beyond what a 64-bit error can hold count as the largest that it can. Other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"), "label")
    rows = rows.filter(F.col("embedding").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf)))
    first = rows.orderBy("vec_id", "embedding").select("embedding").first()
    width = len(first.embedding) if first else 0
    usable = rows.filter(F.size("embedding") == width)
    start = usable.orderBy("vec_id", "embedding").select("embedding").limit(ENTRIES).collect()
    start = _integers(np.array([r.embedding for r in start], np.float64).reshape(len(start), width), width)
    label = vectors.schema["label"].dataType.simpleString()
    blocks = materialised(usable.mapInArrow(
        _blocks(width), f"vec_id array<long>, label array<{label}>, components binary, trees array<binary>"))
    books = [start[:, a:b] for a, b in _bounds(width)]
    for _ in range(ROUNDS if len(start) else 0):
        books = _learned(blocks, width, books)
    digest = hashlib.sha256(",".join(str(x) for b in books for x in b.ravel().tolist()).encode()).hexdigest()
    codes = blocks.mapInArrow(_coded(width, books), f"vec_id long, label {label}, code string, error long")
    others = rows.filter(F.size("embedding") != width).select(
        "vec_id", "label", F.lit(None).cast("string").alias("code"), F.lit(None).cast("long").alias("error"))
    return codes.unionByName(others).withColumn("codebooks_sha256", F.lit(digest))


def encode_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all embeddings of a folder, with the summed error of all vectors that share a label."""
    codes = encoded(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return with_group_total(codes, "label", "error", "label_error").select(
        "vec_id", "code", "error", "label_error", "codebooks_sha256")
