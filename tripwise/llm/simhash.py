"""SimHash fingerprints and near-duplicate groups of documents.

Two documents are linked if their 64-bit fingerprints differ in few bits, and
linked documents form groups. Candidates come from the pigeonring principle:
with the bits cut into 3k + 1 segments laid out as a ring, any two fingerprints
within k bits have a segment from which every chain of consecutive segments
keeps its differences within its proportional share of k. So the first three
segments of the chain are equal (they are the join key) and the longer chains
prune the pairs before the last one, which is the full Hamming distance.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.llm.staging import staged
from tripwise.operators.graph import component_roots
from tripwise.sources.tables import read_table

#: Words in a shingle and bits in which linked fingerprints may differ.
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
BITS = 64
#: Fingerprints with an equal key that are compared pair by pair; more go
#: through shared neighbours instead, which is exact too.
PAIRED_BUCKET = 48
#: Shingles whose bits are counted at once.
CHUNK = 1 << 16


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text as a signed 64-bit number.

    A-Z is lower-cased and the text split at ASCII white space; a bit is set if it is set in over half the hashes of
    all shingles, repeats included. Fewer words than a shingle are hashed as
    one; without words the fingerprint is zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    n = min(shingle_words, len(words))
    ones = np.zeros(BITS, dtype=np.int64)
    count = len(words) - n + 1
    for at in range(0, count, CHUNK):
        part = words[at : at + CHUNK + n - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(n))))
        hashes = np.array([xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count).view(">i8")[0])


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fp) for every row; a NULL text counts as empty."""

    def batches(parts):
        for part in parts:
            texts = part.column("text").cast(pa.binary())
            fps = pa.array([fingerprint(t.as_py() or b"", shingle_words) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), fps], ["doc_id", "fp"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(batches, f"doc_id {kind}, fp bigint")


def _signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def _chain_masks(max_distance: int) -> list[list[int]]:
    """For each first segment, the bits of its chains of 1, 2, ... segments."""
    parts = 3 * max_distance + 1
    edges = [BITS * i // parts for i in range(parts + 1)]
    segment = [(1 << edges[i + 1]) - (1 << edges[i]) for i in range(parts)]
    return [[sum(segment[(first + j) % parts] for j in range(n + 1)) for n in range(parts)] for first in range(parts)]


def _within_budgets(diff: Column, first: Column, max_distance: int) -> Column:
    """Whether every chain from segment ``first`` keeps within its share of the distance."""
    parts = 3 * max_distance + 1
    fits = F.lit(False)
    for i, chains in enumerate(_chain_masks(max_distance)):
        kept = F.lit(True)
        for n, mask in enumerate(chains, 1):
            kept = kept & (F.bit_count(diff.bitwiseAND(F.lit(_signed(mask)))) <= n * max_distance // parts)
        fits = F.when(first == i, kept).otherwise(fits)
    return fits


def _meeting_points(fp: Column, max_distance: int) -> Column:
    """(cover, value) structs of which two fingerprints share one if, and only if, they
    lie within the distance (up to 3): each side may flip one of two differing bits, and an
    odd one is covered."""
    bits = [_signed(1 << i) for i in range(BITS)]
    covers = F.array(*(F.lit(c) for c in (bits if max_distance % 2 else [0])))
    flips = F.array(*(F.lit(f) for f in ([0, *bits] if max_distance > 1 else [0])))
    return F.flatten(
        F.transform(
            covers,
            lambda cover: F.transform(
                flips, lambda flip: F.struct(cover.alias("cover"), fp.bitwiseOR(cover).bitwiseXOR(flip).alias("value"))
            ),
        )
    )


def similar_fingerprints(fps: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) that connect distinct fingerprints exactly as all pairs within the distance do.

    Where few fingerprints share a key, these are the pairs themselves. The
    dense rest would give pairs with the square of its size; there, each
    fingerprint names all values within half the distance, and those that
    name the same value, which all lie within the distance, are linked to the
    smallest of them. Every such set is small, however many documents are alike.
    """
    if not 0 <= max_distance <= 3:
        raise ValueError("max_distance must be 0 to 3")
    if max_distance == 0:
        return fps.select(F.col("fp").alias("a"), F.col("fp").alias("b")).limit(0)
    # A chain of three segments has less than one whole bit as its share: it must be equal.
    masks = [chains[2] for chains in _chain_masks(max_distance)]
    keys = F.array(
        *(F.struct(F.lit(i).alias("first"), F.col("fp").bitwiseAND(F.lit(_signed(m))).alias("bits")) for i, m in enumerate(masks))
    )
    keyed = fps.select("fp", F.explode(keys).alias("k")).select("fp", "k.first", "k.bits")
    buckets = keyed.groupBy("first", "bits").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    shared = staged(keyed.join(buckets, ["first", "bits"]))
    few = shared.filter(F.col("n") <= PAIRED_BUCKET)
    pairs = (
        few.select("first", "bits", F.col("fp").alias("a"))
        .join(few.select("first", "bits", F.col("fp").alias("b")), ["first", "bits"])
        .filter((F.col("a") < F.col("b")) & _within_budgets(F.col("a").bitwiseXOR(F.col("b")), F.col("first"), max_distance))
        .select("a", "b")
    )
    met = (
        shared.filter(F.col("n") > PAIRED_BUCKET).select("fp").distinct()
        .select("fp", F.explode(_meeting_points(F.col("fp"), max_distance)).alias("p"))
        .groupBy("p").agg(F.collect_list("fp").alias("fps"))
        .filter(F.size("fps") > 1)
        .select(F.array_min("fps").alias("a"), F.explode("fps").alias("b"))
        .filter(F.col("a") != F.col("b"))
    )
    return pairs.unionByName(met).distinct()


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Group documents by chains of similar fingerprints: (doc_id, fp, component_id).

    ``docs`` has doc_id and text. component_id is the smallest doc_id of the
    group, also for a document alone (NULL if no member has an id). One row per
    input row. Texts are read once; after that only fingerprints travel, and
    equal ones are linked as one.
    """
    prints = staged(with_fingerprints(docs, shingle_words))
    smallest = staged(prints.groupBy("fp").agg(F.min("doc_id").alias("doc_id")))
    roots = staged(component_roots(similar_fingerprints(smallest.select("fp"), max_distance)))
    linked = smallest.join(roots.withColumnRenamed("node", "fp"), "fp")
    groups = linked.groupBy("root").agg(F.min("doc_id").alias("grouped_id"))
    # Stored, so that the join below may split a fingerprint that very many documents have.
    named = staged(
        smallest.join(roots.join(groups, "root").select(F.col("node").alias("fp"), "grouped_id"), "fp", "left").select(
            "fp", F.coalesce("grouped_id", "doc_id").alias("component_id")
        )
    )
    return prints.join(named, "fp").select("doc_id", "fp", "component_id")


def near_duplicates_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return near_duplicate_groups(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_per_group(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Documents with all their columns, one of each near-duplicate group: the one with the smallest doc_id.

    Rows that repeat its doc_id stay with it; a group whose ids are all NULL stays whole.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    gone = staged(groups.filter(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct())
    return docs.join(gone, "doc_id", "left_anti").select(*(docs[f"`{c}`"] for c in docs.columns))
