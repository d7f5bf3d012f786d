"""A manifest of a dataset: one root hash over all documents, and for each document the proof that it belongs.

Every document is a leaf, the documents of a source form a tree in the order
of their ids, and the roots of all sources form a last tree. A node is the
hash of up to ``FANOUT`` nodes below it.

Leaves are appended one by one, in aligned blocks that are spread over the
cluster. As soon as a run of nodes is complete, its subtree closes and everything
below gets the run's other nodes: a partial witness, which grows with each closed
subtree further up. The root of a block is then one more node to append, to a
tree of blocks, and so on, until each tree has a single root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwise.llm.staging import staged, with_places

#: Nodes that are hashed into one.
FANOUT = 16
#: Levels of a block, which one task builds.
LEVELS = 3
BLOCK = FANOUT**LEVELS
#: What describes a document, in the order in which it is hashed.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
STEPS = "array<struct<at:int,siblings:array<string>>>"


def leaf_digest(**values: Column) -> Column:
    """Hash of a document: lower-case hex SHA-256 over its fields, each as length in bytes, colon and value, or ``-`` for NULL.

    Fields are columns of the same name unless ``values`` gives another."""
    parts = []
    for name in FIELDS:
        value = values.get(name, F.col(name)).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def parent(digests: list[str]) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


class OpenSubtrees:
    """The unfinished runs of a growing block, one for each level."""

    def __init__(self) -> None:
        self.levels: list[list] = [[] for _ in range(LEVELS + 1)]
        self.runs: list[dict] = []

    def append(self, digest: str, below, level: int = 0) -> None:
        """Add a node: a leaf with its row, or a closed subtree with the runs of leaves in it."""
        self.levels[level].append((digest, below))
        if len(self.levels[level]) == FANOUT:
            self.close(level)

    def close(self, level: int) -> None:
        """Hash a run into its parent and extend the witnesses below by the siblings."""
        nodes, self.levels[level] = self.levels[level], []
        digests = [digest for digest, _ in nodes]
        if level == 0:
            runs = [self._run(nodes, hashed=True)]
        else:
            for at, (_, below) in enumerate(nodes):
                step = {"at": at, "siblings": digests[:at] + digests[at + 1 :]}
                for run in below:
                    run["steps"].append(step)
            runs = [run for _, below in nodes for run in below]
        self.append(parent(digests), runs, level + 1)

    def _run(self, nodes: list, hashed: bool) -> dict:
        run = {"members": [{"digest": digest, "row": row} for digest, row in nodes], "hashed": hashed, "steps": []}
        self.runs.append(run)
        return run

    def finish(self, whole_tree: bool) -> str:
        """Close what is open and return the root. A block that is the whole tree ends where
        one node is left; a block of a larger tree always has all its levels."""
        for level, nodes in enumerate(self.levels):
            alone = len(nodes) == 1 and not any(self.levels[level + 1 :])
            if level == LEVELS or (whole_tree and alone):
                if level == 0:
                    self._run(nodes, hashed=False)
                return nodes[0][0]
            if nodes:
                self.close(level)
        raise ValueError("a tree without leaves has no root")


def _grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Append the nodes of one block after another; one row for each run of leaves."""
    key, block, kinds = None, None, None

    def finished() -> pa.RecordBatch:
        root = block.finish(whole_tree=key[2] <= BLOCK)
        n = len(block.runs)
        return pa.RecordBatch.from_arrays(
            [
                pa.array([key[0]] * n, kinds["tree"]),
                pa.array([key[1]] * n, pa.int64()),
                pa.array(range(n), pa.int32()),
                pa.array([key[2]] * n, pa.int64()),
                pa.array([root] * n, pa.string()),
                pa.array([r["hashed"] for r in block.runs], pa.bool_()),
                pa.array([r["members"] for r in block.runs], pa.list_(pa.struct([("digest", pa.string()), ("row", kinds["row"])]))),
                pa.array([r["steps"] for r in block.runs], pa.list_(pa.struct([("at", pa.int32()), ("siblings", pa.list_(pa.string()))]))),
            ],
            ["tree", "block", "run", "group_rows", "root", "hashed", "members", "steps"],
        )

    for batch in batches:
        kinds = {name: batch.schema.field(name).type for name in ("tree", "row")}
        columns = (batch.column(name).to_pylist() for name in ("tree", "block", "group_rows", "digest", "row"))
        for *where, digest, row in zip(*columns):
            if where != key:
                if block:
                    yield finished()
                key, block = where, OpenSubtrees()
            block.append(digest, row)
    if block:
        yield finished()


def _with_witnesses(nodes: DataFrame, above_roots=None) -> DataFrame:
    """(tree, row, digest, witness, root) for nodes given as (tree, place, group_rows, digest, row).

    ``above_roots`` may extend the witnesses of blocks beyond their tree's root."""
    kinds = {name: nodes.schema[name].dataType.simpleString() for name in ("tree", "row")}
    blocks = nodes.withColumn("block", F.floor(F.col("place") / BLOCK)).repartition("tree", "block")
    runs = staged(
        blocks.sortWithinPartitions("tree", "block", "place").select("tree", "block", "group_rows", "digest", "row").mapInArrow(
            _grow,
            f"tree {kinds['tree']}, block bigint, run int, group_rows bigint, root string, hashed boolean, "
            f"members array<struct<digest:string,row:{kinds['row']}>>, steps {STEPS}",
        )
    )
    tops = runs.filter("run = 0").select(
        "tree", F.col("block").alias("place"), F.ceil(F.col("group_rows") / BLOCK).alias("group_rows"),
        F.col("root").alias("digest"), F.struct("block").alias("row"),
    )
    if (tops.agg(F.max("group_rows")).first()[0] or 1) > 1:
        above = _with_witnesses(tops).select("tree", F.col("row.block").alias("block"), "witness", "root")
    else:
        above = tops.select("tree", F.col("place").alias("block"), F.array().cast(STEPS).alias("witness"), F.col("digest").alias("root"))
    if above_roots:
        above = above_roots(above)
    siblings = F.filter("members.digest", lambda _, i: i != F.col("at"))
    first = F.when(F.col("hashed"), F.array(F.struct("at", siblings.alias("siblings")))).otherwise(F.array())
    rest = [c for c in above.columns if c not in ("tree", "block", "witness")]
    return (
        runs.drop("root").join(above, ["tree", "block"])
        .select("*", F.posexplode("members").alias("at", "member"))
        .select("tree", "member.row", "member.digest", F.concat(first.cast(STEPS), "steps", "witness").alias("witness"), *rest)
    )


def build_manifest(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Every document's leaf, witness and roots: (doc, leaf, witness, subroot, root).

    ``docs`` has the columns in ``FIELDS``; any may be NULL. ``doc`` holds doc_id, source and the columns
    named in ``keep``. ``witness`` lists, from the leaf up, each level's sibling hashes and how many
    of them stand to the left; see ``folded_root``. ``subroot`` is the root of the source, ``root`` that of
    all sources, NULL first. Documents that share an id are ordered by their hash, and repeated rows
    are leaves of their own. An empty table has no root and gives no rows. Texts are read once.
    """
    columns = list(dict.fromkeys(["doc_id", "source", *(keep or [])]))
    leaves = docs.select(
        F.struct("source").alias("tree"), "doc_id", leaf_digest().alias("digest"), F.struct(*(docs[f"`{c}`"] for c in columns)).alias("row")
    )

    def with_last_tree(above: DataFrame) -> DataFrame:
        above = staged(above)
        subroots = above.filter("block = 0").select(F.col("tree").alias("row"), F.col("root").alias("digest"))
        nodes = with_places(subroots, [], ["row"]).withColumn("tree", F.lit(0))
        last = _with_witnesses(nodes).select(F.col("row").alias("tree"), F.col("witness").alias("_more"), F.col("root").alias("_last"))
        return above.join(last, "tree").select(
            "tree", "block", F.concat("witness", "_more").alias("witness"), F.col("root").alias("subroot"), F.col("_last").alias("root")
        )

    placed = with_places(leaves, ["tree"], ["doc_id", "digest"])
    return _with_witnesses(placed, with_last_tree).select(
        F.col("row").alias("doc"), F.col("digest").alias("leaf"), "witness", "subroot", "root"
    )


def folded_root(leaf: Column, witness: Column) -> Column:
    """The root that a leaf's hash leads to; it equals the manifest's root only if the document is unchanged."""

    def up(digest: Column, step: Column) -> Column:
        left = F.slice(step["siblings"], F.lit(1), step["at"])
        right = F.slice(step["siblings"], step["at"] + 1, F.lit(FANOUT))
        return F.sha2(F.concat(F.array_join(left, ""), digest, F.array_join(right, "")), 256)

    return F.aggregate(witness, leaf, up)


def proof_digest(witness: Column) -> Column:
    """One hash over all siblings of a witness, from the leaf up and left to right."""
    return F.sha2(F.array_join(F.flatten(F.transform(witness, lambda step: step["siblings"])), ""), 256)


def verify(claimed: str, manifest: DataFrame) -> DataFrame:
    """Check the leaf hashes in the manifest's kept column ``claimed`` against its root.

    Returns (doc_id, leaf, subroot, root, proof_sha256, folded_root, verified)."""
    folded = folded_root(F.col(f"doc.{claimed}"), F.col("witness"))
    return manifest.select(
        "doc.doc_id", "leaf", "subroot", "root", proof_digest(F.col("witness")).alias("proof_sha256"), folded.alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
