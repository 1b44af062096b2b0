"""A hash tree over a dataset, to tell cheaply whether documents are still as they were recorded.

The documents of a language are the leaves of one tree in the order of their ids, and the roots of these trees are the
leaves of another. A parent hashes its children in turn and keeps a copy of the hash state before each of them. To
check one document, the state before its slot is resumed with the digest found now and the siblings to its right alone;
so a check costs a few hashes, whatever the size of the dataset.

Trees are built in runs of RUN neighbours, one task group each, whose tops are the leaves of the next level of runs.
What a run needs from above is the path of its top, a few digests. Hence no task holds more than a run, however many documents a
language has.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.llm.storage import materialised

LEVELS = 12
RUN = 1 << LEVELS
_PATH = "tree string, place long, siblings array<string>, subroot string, root string"
_CHECK = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"


def leaf(*values: Column) -> Column:
    """Digest of a row: its values with their byte counts, so that no two rows are written alike; ``-`` is a null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def placed(rows: DataFrame, *order: str) -> DataFrame:
    """Adds ``place``, the position of each row in its ``tree`` by ``order`` from 0, and ``total``, the rows of the tree.

    The rows are sorted and written once; only counts per partition and tree are gathered.
    """
    rows = materialised(materialised(rows).orderBy("tree", *order).withColumn("_id", F.monotonically_increasing_id()))
    rows = rows.withColumn("_part", F.shiftright("_id", 33))
    counts = rows.groupBy("tree", "_part").agg(F.min("_id").alias("_first"), F.count("*").alias("_n"))
    before = Window.partitionBy("tree").orderBy("_part")
    counts = counts.select("tree", "_part", (F.sum("_n").over(before) - F.col("_n") - F.col("_first")).alias("_shift"),
                           F.sum("_n").over(Window.partitionBy("tree")).alias("total"))
    return (rows.join(counts, ["tree", "_part"]).withColumn("place", F.col("_id") + F.col("_shift"))
            .drop("_id", "_part", "_first", "_shift"))


class _Run:
    """The tree over a run of neighbouring nodes, with the hash state of each parent before each child."""

    def __init__(self, nodes: pa.Table) -> None:
        nodes = nodes.sort_by("place")
        total = nodes.column("total")[0].as_py()
        self.nodes, self.digests, self.states = nodes, [[x.encode() for x in nodes.column("leaf").to_pylist()]], []
        for _ in range(LEVELS if total > RUN else (total - 1).bit_length()):
            below, parents, before = self.digests[-1], [], []
            for k in range(0, len(below), 2):
                state = hashlib.sha256()
                for child in below[k:k + 2]:
                    before.append(state.copy())
                    state.update(child)
                parents.append(state.hexdigest().encode())
            self.digests.append(parents)
            self.states.append(before)
        self.top = self.digests[-1][0]

    def siblings(self, k: int) -> list[bytes]:
        """The other child of each parent of node ``k``, marked with its side; empty if there is none."""
        out = []
        for level in self.digests[:-1]:
            out.append(b"<" + level[k - 1] if k % 2 else b">" + level[k + 1] if k + 1 < len(level) else b"")
            k //= 2
        return out

    def folded(self, k: int, digest: bytes) -> bytes:
        """The top of the run with another digest for node ``k``."""
        for level, before in zip(self.digests, self.states, strict=False):
            state = before[k].copy()
            state.update(digest)
            if k % 2 == 0 and k + 1 < len(level):
                state.update(level[k + 1])
            digest, k = state.hexdigest().encode(), k // 2
        return digest


def _top(nodes: pa.Table) -> pa.Table:
    first = nodes.slice(0, 1)
    return pa.table({"tree": first.column("tree"), "place": [first.column("place")[0].as_py() // RUN],
                     "total": [-(-first.column("total")[0].as_py() // RUN)], "leaf": [_Run(nodes).top.decode()]})


def _paths(nodes: pa.Table, above: pa.Table) -> pa.Table:
    run, up = _Run(nodes), above.to_pylist()[0]
    n = nodes.num_rows
    siblings = [[x.decode() for x in run.siblings(k)] + up["siblings"] for k in range(n)]
    return pa.table({"tree": run.nodes.column("tree"), "place": run.nodes.column("place"),
                     "siblings": pa.array(siblings, pa.list_(pa.string())), "subroot": [up["subroot"]] * n, "root": [up["root"]] * n})


def _checked(nodes: pa.Table, above: pa.Table) -> pa.Table:
    run, up = _Run(nodes), above.to_pylist()[0]
    higher = [x.encode() for x in up["siblings"]]
    states = [(hashlib.sha256(x[1:] if x[:1] == b"<" else b""), x[1:] if x[:1] == b">" else b"") for x in higher]
    beyond, folded, proofs = b"".join(x[1:] for x in higher), [], []
    for k, digest in enumerate(run.nodes.column("found").to_pylist()):
        digest = run.folded(k, digest.encode())
        for before, right in states:
            state = before.copy()
            state.update(digest)
            state.update(right)
            digest = state.hexdigest().encode()
        folded.append(digest.decode())
        proofs.append(hashlib.sha256(b"".join(x[1:] for x in run.siblings(k)) + beyond).hexdigest())
    n = nodes.num_rows
    return pa.table({"doc_id": run.nodes.column("doc_id"), "leaf": run.nodes.column("leaf"), "subroot": [up["subroot"]] * n,
                     "root": [up["root"]] * n, "proof_sha256": proofs, "folded_root": folded,
                     "verified": [x == up["root"] for x in folded]})


def _climbed(nodes: DataFrame, beyond: Callable[[DataFrame], DataFrame], step: Callable, schema: str) -> DataFrame:
    """Applies ``step`` to every run of ``nodes`` and the path of its top; ``beyond`` gives the paths of whole trees' tops."""
    most = nodes.agg(F.max("total")).first()[0] or 0
    run = F.expr(f"place div {RUN}").alias("run")
    tops = materialised(nodes.select("tree", "place", "total", "leaf").groupBy("tree", run).applyInArrow(
        _top, "tree string, place long, total long, leaf string"))
    above = _climbed(tops, beyond, _paths, _PATH) if most > RUN else beyond(tops)
    return nodes.groupBy("tree", run).cogroup(above.groupBy("tree", F.col("place").alias("run"))).applyInArrow(step, schema)


def _joined(subroots: DataFrame) -> DataFrame:
    """Paths of the roots of all trees to the common root, by the order of their names."""
    nodes = placed(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "leaf"), "name")
    paths = _climbed(nodes, lambda top: top.select("tree", "place", F.expr("cast(array() as array<string>)").alias("siblings"),
                                                   F.col("leaf").alias("subroot"), F.col("leaf").alias("root")), _paths, _PATH)
    return nodes.select("place", "name", "leaf").join(paths.select("place", "siblings", "root"), "place").select(
        F.col("name").alias("tree"), F.lit(0).cast("long").alias("place"), "siblings", F.col("leaf").alias("subroot"), "root")


def checked(rows: DataFrame) -> DataFrame:
    """Tells for each document whether the digest found now still leads to the root of the recorded ones.

    ``rows`` has doc_id, lang, ``leaf`` (the recorded digest) and ``found`` (the present one; see ``leaf``); other columns
    are ignored. Returns one row per row: doc_id, leaf, subroot (of the language), root, proof_sha256 (digest of the siblings from the
    leaf to the root), folded_root and verified. Rows without a language have a tree of their own, which comes
    first. Rows that share a doc_id are ordered by their digests, those without one come first. No rows give no rows.
    """
    tree = F.when(F.col("lang").isNull(), "").otherwise(F.concat(F.lit("="), F.col("lang")))
    leaves = rows.select(tree.alias("tree"), F.col("doc_id").cast("long").alias("doc_id"), "leaf", "found")
    return _climbed(placed(leaves, "doc_id", "leaf", "found"), _joined, _checked, _CHECK)
