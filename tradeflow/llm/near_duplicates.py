"""Near duplicates by an inverted join on MinHash signature coordinates.

1. Each document becomes the set of its distinct five-word shingles. Documents with equal sets are one
   class; only classes are compared.
2. A class has a signature of 20 MinHash coordinates. It is posted under each of its first 13 pairs of
   coordinate and value: two signatures that agree in 8 of 20 coordinates agree in one of any 13.
   Where postings meet, equal coordinates are counted, and classes with 8 or more are joined. Members
   that are joined already are skipped, so a group gives one link per member, not one per pair.
3. The sets of classes that are joined this way are compared in full within their candidate group,
   again skipping members that are linked already.

A pair with a similarity of 0.85 misses step 2 with a probability of 5e-7, and only if no chain of other
classes joins it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm import text_hashing as th
from tradeflow.functions.components import connected
from tradeflow.llm.membership import keep_possible
from tradeflow.llm.storage import materialised

SHINGLE_WORDS = 5
COORDINATES, MATCHES = 20, 8
POSTED = COORDINATES - MATCHES + 1
#: Shingles of one candidate group that a task compares at a time; larger groups are dealt out in blocks.
GROUP_SHINGLES = 8_000_000
_FACTORS = np.random.default_rng(5).integers(0, 1 << 62, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FEATURES = "doc_id long, n_shingles long, set_a long, set_b long, posts array<long>, signature binary"


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set size, two hashes of the whole set, posting keys and signature of each text."""
    salts = np.arange(1, POSTED + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for batch in batches:
        data, offsets = th.texts(batch.column("text"))
        n, sums, posts, signatures = [], [], [], []
        for at, to in th.pieces(offsets):
            part = offsets[at:to + 1]
            for found in th.shingles(data[part[0]:part[-1]], part - part[0], SHINGLE_WORDS):
                n.append(len(found))
                sums.append((found.sum(dtype=np.uint64), th.mixed(found).sum(dtype=np.uint64)))
                if len(found):
                    least = np.array([(found * f).min() for f in _FACTORS])
                    posts.append(th.mixed(least[:POSTED] + salts).view(np.int64))
                    signatures.append((th.mixed(least) >> np.uint64(48)).astype(np.uint16).tobytes())
                else:
                    posts.append(np.zeros(0, np.int64))
                    signatures.append(b"")
        sums = np.array(sums, dtype=np.uint64).reshape(-1, 2).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").cast(pa.int64()), pa.array(n, pa.int64()), pa.array(sums[:, 0]), pa.array(sums[:, 1]),
             pa.array(posts, pa.list_(pa.int64())), pa.array(signatures, pa.binary())],
            ["doc_id", "n_shingles", "set_a", "set_b", "posts", "signature"])


def _groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole groups from rows sorted by ``key``, with the bounds of the groups."""
    kept: list[pa.RecordBatch] = []

    def ready(rows: pa.Table) -> tuple[pa.Table, np.ndarray]:
        keys = rows.column(key).to_numpy()
        return rows, np.concatenate(([0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]))

    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        last = int(np.searchsorted(keys, keys[-1]))
        if last or kept and kept[-1].column(key)[-1].as_py() != keys[0]:
            yield ready(pa.Table.from_batches([*kept, batch.slice(0, last)]))
            kept = []
        kept.append(batch.slice(last))
    if kept:
        yield ready(pa.Table.from_batches(kept))


def _spanning(n: int, alike: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links (first member, member) of the components of n members.

    ``alike(x, others)`` tells which of the others x is linked with. Members that are in a component
    already are never compared again, other than with those that are in none.
    """
    links, left = [], np.arange(n)
    while len(left) > 1:
        first, left = int(left[0]), left[1:]
        open_ = [first]
        while open_ and len(left):
            linked = alike(open_.pop(), left)
            if linked.any():
                new, left = left[linked], left[~linked]
                links += [(first, int(x)) for x in new]
                open_ += new.tolist()
    return links


def _links(pairs: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    u, v = (np.concatenate([p[k] for p in pairs]) if pairs else np.zeros(0, np.int64) for k in (0, 1))
    return pa.RecordBatch.from_arrays([pa.array(u, pa.int64()), pa.array(v, pa.int64())], ["u", "v"])


def _collisions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links members of each posting whose signatures agree in enough coordinates."""
    for rows, bounds in _groups(batches, "post"):
        ids = rows.column("id").to_numpy()
        signatures = np.frombuffer(b"".join(rows.column("signature").to_pylist()), np.uint16).reshape(-1, COORDINATES)
        found = []
        for at, to in zip(bounds[:-1], bounds[1:], strict=True):
            if to - at > 1:
                own, group = ids[at:to], signatures[at:to]
                links = _spanning(to - at, lambda x, others, g=group: (g[others] == g[x]).sum(axis=1) >= MATCHES)
                if links:
                    a, b = np.array(links).T
                    found.append((own[a], own[b]))
        yield _links(found)


def _confirmed(percent: int):
    """Links members of each candidate group whose full sets are similar enough."""
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, bounds in _groups(batches, "part"):
            ids, sets = rows.column("id").to_numpy(), rows.column("shingles").combine_chunks()
            sets = sets.chunk(0) if isinstance(sets, pa.ChunkedArray) else sets
            offsets, values = sets.offsets.to_numpy(), sets.values.to_numpy()
            found = []
            for at, to in zip(bounds[:-1], bounds[1:], strict=True):
                if to - at < 2:
                    continue
                own = offsets[at:to + 1]
                codes = np.unique(values[own[0]:own[-1]], return_inverse=True)[1]
                own = own - own[0]
                sizes, here = np.diff(own), np.zeros(codes.max() + 1, dtype=np.int64)
                state = {"left": np.zeros(0, int)}

                def alike(x, others, own=own, codes=codes, sizes=sizes, here=here, state=state):
                    if len(state["left"]) != len(others):
                        state["left"] = others
                        state["codes"] = np.concatenate([codes[own[k]:own[k + 1]] for k in others])
                        state["at"] = np.concatenate(([0], np.cumsum(sizes[others])[:-1]))
                    mine = codes[own[x]:own[x + 1]]
                    here[mine] = 1
                    common = np.add.reduceat(here[state["codes"]], state["at"])
                    here[mine] = 0
                    return 100 * common >= percent * (sizes[x] + sizes[others] - common)

                if links := _spanning(to - at, alike):
                    a, b = np.array(links).T
                    found.append((ids[at:to][a], ids[at:to][b]))
            yield _links(found)
    return confirm


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = th.texts(batch.column("text"))
        sets = []
        for at, to in th.pieces(offsets):
            part = offsets[at:to + 1]
            sets += [x.view(np.int64) for x in th.shingles(data[part[0]:part[-1]], part - part[0], SHINGLE_WORDS)]
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("part"), pa.array(sets, pa.list_(pa.int64()))],
                                         ["id", "part", "shingles"])


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Components of documents linked by 100 * intersection >= ``percent`` * union of their shingle sets.

    ``docs`` has doc_id and text; other columns are ignored. Returns one row per row: doc_id,
    n_shingles, component_id (smallest doc_id that can be reached) and kept (doc_id = component_id). A
    document without words is linked with nothing. Rows that share a doc_id count as one document
    with respect to links. Rows without a doc_id are linked with nothing, have no component_id and are kept.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = materialised(docs.mapInArrow(_features, _FEATURES))
    classes = materialised(rows.filter("n_shingles > 0 and doc_id is not null").groupBy("set_a", "set_b", "n_shingles")
                           .agg(F.min("doc_id").alias("id"), F.any_value("posts").alias("posts"),
                                F.any_value("signature").alias("signature")))

    posted = classes.select(F.explode("posts").alias("post"), "id", "signature")
    met = posted.repartition("post").sortWithinPartitions("post").mapInArrow(_collisions, "u long, v long")
    groups = connected(met)

    members = groups.select("id", F.col("component").alias("candidates")).unionByName(
        groups.select(F.col("component").alias("id"), F.col("component").alias("candidates")).distinct())
    members = members.join(classes.select("id", "n_shingles"), "id")
    blocks = members.groupBy("candidates").agg(F.ceil(F.sum("n_shingles") / F.lit(GROUP_SHINGLES)).alias("blocks"))
    dealt = materialised(members.join(blocks, "candidates").select("id", "candidates", "blocks").distinct())
    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                        lambda x: F.xxhash64("candidates", F.least(x, own), F.greatest(x, own)))
    texts = (keep_possible(docs, F.xxhash64("doc_id"), dealt, F.xxhash64("id"))
             .select(F.col("doc_id").alias("id"), "text").join(dealt, "id")
             .select("id", "text", F.explode(pairs).alias("part")))
    sets = texts.mapInArrow(_shingle_sets, "id long, part long, shingles array<long>")
    links = (sets.filter("size(shingles) > 0").repartition("part").sortWithinPartitions("part")
             .mapInArrow(_confirmed(percent), "u long, v long"))
    labels = connected(links).select("id", "component")

    found = classes.select("set_a", "set_b", "n_shingles", "id").join(labels, "id", "left").select(
        "set_a", "set_b", "n_shingles", F.coalesce("component", "id").alias("component_id"))
    own_id = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return (rows.select("doc_id", "n_shingles", "set_a", "set_b")
            .join(materialised(found), ["set_a", "set_b", "n_shingles"], "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), own_id).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of all documents of a folder, at a similarity of 0.85."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
