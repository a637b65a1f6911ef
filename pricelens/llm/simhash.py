"""Near-duplicate detection with SimHash fingerprints, sharded BK-trees and connected components."""

import itertools
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pricelens.llm.bktree import BKTree, build_tree, search_tree
from pricelens.llm.columns import attach, map_texts, temp_column_name
from pricelens.llm.components import connected_components, spanning_links
from pricelens.llm.salting import salted_join
from pricelens.operators.joins import broadcast_if_small
from pricelens.operators.sizing import repartition_for_parallelism
from pricelens.runtime import materialize

HASH_SEED = 42
SHINGLE_WORDS = 3
RADIUS = 2
TREE_SIZE = 4096


def simhash(shingle_size: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash fingerprint of the ``text`` column as a signed long.

    ASCII letters are lowercased, and words are split on ASCII whitespace. A bit is set if it is
    set in more than half of the XXH64 hashes of the space-joined shingles, including duplicates.
    A text shorter than ``shingle_size`` words is a single shingle; one with no words hashes to 0.
    """
    if shingle_size < 1:
        raise ValueError("a shingle has at least one word")

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [_fingerprint(text, shingle_size) for text in encoded], pa.int64()
        )

    return map_texts(fingerprint_batch, "long")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    tree_size: int = TREE_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints within Hamming distance ``radius`` are connected, and ``component_id`` is the
    smallest id in the connected component. The search has no false negatives. Texts are hashed in
    full; null and empty texts have fingerprint 0 and are matched like any other. Grouping depends
    only on the text, even with duplicate or null ids; ``component_id`` is null if every id in the
    group is null. Other columns are ignored. Empty input gives an empty result.
    """
    hashed = _compute_fingerprints(docs, shingle_size)
    members = materialize(_component_members(hashed, radius, tree_size))
    labels = salted_join(
        members, _component_representatives(members), "root", spread_by="fingerprint"
    ).select("fingerprint", F.col("key.doc_id").alias("component_id"))
    labelled = salted_join(hashed, labels, "fingerprint", spread_by="key")
    return labelled.select("key.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    tree_size: int = TREE_SIZE,
) -> DataFrame:
    """Deduplicate to exactly one row per ``near_duplicate_groups`` group, with columns unchanged.

    Keeps the smallest id, with nulls last. Ties are broken deterministically by a row hash.
    """
    representatives = _component_representatives(
        _component_members(_compute_fingerprints(docs, shingle_size), radius, tree_size)
    )
    index_col = temp_column_name()
    matched = attach(
        docs, _row_key(), representatives, lambda _, dup_index: {index_col: dup_index}
    )
    return matched.filter(F.col(index_col) == 0).drop(index_col)


def link_fingerprints(
    fingerprints: DataFrame, radius: int = RADIUS, tree_size: int = TREE_SIZE
) -> DataFrame:
    """Return edges (``node``, ``other``) that connect all distinct fingerprints within the radius.

    Executors build BK-trees of up to about ``tree_size`` fingerprints: one per shard, or several
    for an oversized shard. The trees are broadcast to the shard's fingerprints if their on-disk
    size is within the broadcast limit, and shuffled otherwise. Each search emits at most one edge
    per fingerprint, regardless of how many pairs it finds.
    """

    def build_tree_row(piece: pa.Table) -> pa.Table:
        tree = build_tree(piece["fingerprint"].to_numpy())
        metadata = {name: piece[name][:1] for name in ("shard", "piece", "pieces")}
        return pa.table({**metadata, "nodes": [tree.nodes], "edges": [tree.edges]})

    pieces = _shard_fingerprints(fingerprints, radius, tree_size).groupBy(
        "shard", "piece"
    )
    schema = "shard long, piece long, pieces long, nodes array<long>, edges array<long>"
    trees = materialize(pieces.applyInArrow(build_tree_row, schema))
    # Edges are undirected, so each piece only probes its own tree and later trees in the shard.
    probes = trees.selectExpr(
        "shard", "explode(sequence(piece, pieces - 1)) piece", "nodes probes"
    )
    searches = repartition_for_parallelism(probes, "shard", "piece").join(
        broadcast_if_small(trees), ["shard", "piece"]
    )
    return searches.select("probes", "nodes", "edges").mapInArrow(
        partial(_search_batches, radius=radius), "node long, other long"
    )


def _fingerprint(text: bytes, shingle_size: int) -> int:
    words = text.lower().split()
    shingles = zip(*(words[offset:] for offset in range(min(shingle_size, len(words)))))
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), itertools.repeat(HASH_SEED))
    bits = np.unpackbits(np.fromiter(hashes, np.uint64).view(np.uint8)).reshape(-1, 64)
    majority = 2 * bits.sum(axis=0, dtype=np.uint32) > len(bits)
    return int(np.packbits(majority).view(np.int64)[0])


def _row_key() -> Column:
    is_null_id = F.isnull("doc_id").alias("no_id")
    return F.struct(is_null_id, "doc_id", F.xxhash64("text").alias("text_hash"))


def _compute_fingerprints(docs: DataFrame, shingle_size: int) -> DataFrame:
    fingerprint = simhash(shingle_size).alias("fingerprint")
    return materialize(docs.select(_row_key().alias("key"), fingerprint))


def _component_members(hashed: DataFrame, radius: int, tree_size: int) -> DataFrame:
    """Return each distinct fingerprint with its ``first`` row key and its component ``root``."""
    distinct = materialize(
        hashed.groupBy("fingerprint").agg(F.min("key").alias("first"))
    )
    roots = connected_components(link_fingerprints(distinct, radius, tree_size))
    members = distinct.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return members.withColumn("root", F.coalesce("root", "fingerprint"))


def _component_representatives(members: DataFrame) -> DataFrame:
    return members.groupBy("root").agg(F.min("first").alias("key"))


def _bucket_masks(radius: int) -> list[int]:
    """Return bit masks such that any two fingerprints within the radius match under at least one.

    The bits are split into ``radius + 2`` disjoint bands, so at least two bands must be identical.
    """
    if not 0 <= radius <= 62:
        raise ValueError("the radius must be from 0 to 62")
    bands = [
        sum(1 << bit for bit in range(start, 64, radius + 2))
        for start in range(radius + 2)
    ]
    masks = [left | right for left, right in itertools.combinations(bands, 2)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _shard_fingerprints(
    fingerprints: DataFrame, radius: int, tree_size: int
) -> DataFrame:
    """Shard fingerprints so that any two within the radius share at least one shard.

    Oversized shards are split into pieces, one per tree. Singleton buckets contain no candidate
    pairs, so they are not indexed.
    """
    buckets = [
        F.xxhash64(F.lit(mask_index), F.col("fingerprint").bitwiseAND(mask))
        for mask_index, mask in enumerate(_bucket_masks(radius))
    ]
    bucketed = fingerprints.select(
        "fingerprint", F.explode(F.array(*buckets)).alias("bucket")
    )
    collisions = bucketed.groupBy("bucket").count().filter("count > 1")
    candidates = materialize(
        salted_join(bucketed, collisions, "bucket", "fingerprint", "left_semi")
    )

    n_shards = max(1, math.ceil(2 * candidates.count() / tree_size))
    sharded = candidates.select(
        "fingerprint", F.pmod("bucket", F.lit(n_shards)).alias("shard")
    )
    piece_counts = sharded.groupBy("shard").agg(
        F.ceil(F.count("*") / tree_size).alias("pieces")
    )
    with_counts = salted_join(sharded, piece_counts, "shard", spread_by="fingerprint")
    return with_counts.withColumn("piece", F.pmod(F.hash("fingerprint"), "pieces"))


def _search_batches(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in zip(*batch.columns):
            probes, nodes, edges = (cell.values.to_numpy() for cell in row)
            src, dst = spanning_links(
                *search_tree(BKTree(nodes, edges), probes, radius)
            )
            yield pa.record_batch({"node": src, "other": dst})
