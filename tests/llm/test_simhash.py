"""Test SimHash grouping, BK-trees and connected components against brute-force pairwise comparison."""

import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from pricelens.llm import bktree, queries
from pricelens.llm.components import connected_components
from pricelens.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from tests.builders import make_df
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    make_documents,
    extra_columns_preserved,
    generate_text,
    split_words,
)


def fingerprint(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    starts = range(max(len(words) - 2, 1) if words else 0)
    shingles = (" ".join(words[start : start + 3]).encode() for start in starts)
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    bit_counts = (
        int((hashes >> np.uint64(bit) & np.uint64(1)).sum()) for bit in range(64)
    )
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes)
    )


def find_connected_components(nodes, has_edge):
    component_ids = {}
    for start in sorted(nodes):
        queue = [] if start in component_ids else [start]
        component_ids.setdefault(start, start)
        for node in queue:
            neighbours = [
                other
                for other in nodes
                if other not in component_ids and has_edge(node, other)
            ]
            component_ids |= dict.fromkeys(neighbours, start)
            queue += neighbours
    return component_ids


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def make_clustered_fingerprints():
    """Generate fingerprints by random walks from a few centres, plus a dense cluster sharing most bits."""
    rng = random.Random(1)
    fingerprints = [0, -1, -(2**63)]
    for _ in range(30):
        fingerprints.append(rng.getrandbits(64) - 2**63)
        for _ in range(rng.randrange(25)):
            flipped_bits = rng.sample(range(63), rng.randint(1, 3))
            fingerprints.append(
                fingerprints[-1] ^ sum(1 << bit for bit in flipped_bits)
            )
    return sorted(
        {*fingerprints, *(rng.getrandbits(16) << 20 | 77 for _ in range(500))}
    )


@pytest.mark.parametrize("radius", [0, 2, 7, 64])
def test_bktree_search_matches_brute_force(radius):
    fingerprints = np.array(make_clustered_fingerprints())
    nodes = fingerprints[::2]
    probes = fingerprints[::3]
    actual = zip(*bktree.search_tree(bktree.build_tree(nodes), probes, radius))
    expected = [
        (p, n)
        for p in probes.tolist()
        for n in nodes.tolist()
        if hamming_distance(p, n) <= radius
    ]
    assert sorted(actual) == expected


def test_bktree_indexes_children_by_distance_and_prunes_most_nodes(monkeypatch):
    fingerprints = np.random.default_rng(1).integers(-(2**63), 2**63 - 1, 4000)
    tree = bktree.build_tree(fingerprints)
    hamming = bktree.hamming
    parents, distances = np.divmod(tree.edges, bktree.NUM_DISTANCES)
    assert (hamming(tree.nodes[parents], tree.nodes[1:]) == distances).all()

    comparison_counts = []
    monkeypatch.setattr(
        bktree,
        "hamming",
        lambda a, b: comparison_counts.append(len(a)) or hamming(a, b),
    )
    bktree.search_tree(tree, fingerprints[:100], 2)
    assert sum(comparison_counts) < 100 * 4000 / 10


@pytest.mark.parametrize(
    "radius, tree_size, shuffled", [(2, 4096, False), (3, 16, True)]
)
def test_sharded_bktrees_preserve_connected_components(
    request, spark, many_tasks, radius, tree_size, shuffled
):
    if shuffled:
        request.getfixturevalue("no_broadcasts")
    fingerprints = make_clustered_fingerprints()
    fingerprints_df = make_df(spark, "fingerprint long", list(zip(fingerprints)))
    edges_df = link_fingerprints(fingerprints_df, radius, tree_size)
    roots = dict(connected_components(edges_df).collect())
    expected = find_connected_components(
        fingerprints, lambda a, b: hamming_distance(a, b) <= radius
    )
    assert {value: roots.get(value, value) for value in fingerprints} == expected


def test_long_chain_forms_single_component(spark):
    edges_df = spark.range(60).selectExpr(
        "id * 37 % 61 AS node", "(id + 1) * 37 % 61 AS other"
    )
    assert collect_sorted_rows(connected_components(edges_df)) == [
        (node, 0) for node in range(1, 61)
    ]


def test_near_duplicates_query_matches_brute_force(spark, data_dir, given):
    fingerprints = {doc.doc_id: fingerprint(doc.text) for doc in given}
    component_ids = find_connected_components(
        fingerprints,
        lambda a, b: hamming_distance(fingerprints[a], fingerprints[b]) <= 2,
    )
    expected = [
        (doc_id, f"{value:016x}", component_ids[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert collect_sorted_rows(queries.near_duplicates(spark, data_dir)) == expected
    assert len(set(component_ids.values())) < len(component_ids)


def test_keeps_one_document_per_near_duplicate_group(spark):
    text = generate_text(1, 3000)
    texts = [
        generate_text(2),
        text.upper(),
        text,
        f"{text} Coda.",
        " ".join(text.split()),
        "É a",
        "é a",
    ]
    deduplicated_df = drop_near_duplicates(make_documents(spark, texts))
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [(0,), (1,), (5,), (6,)]


def test_handles_edge_cases_and_empty_input(odd, empty):
    rows = near_duplicate_groups(odd).collect()
    expected = {fingerprint(row.text) for row in odd.collect()}
    assert {row.fingerprint % 2**64 for row in rows} == expected
    assert sorted(row.doc_id for row in rows if row.component_id == 1) == [1, 2, 3]
    assert len(rows) == odd.count()

    deduplicated_df = drop_near_duplicates(odd)
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [
        (None,),
        (None,),
        (-6,),
        (1,),
        (4,),
        (5,),
        (5,),
        (7,),
    ]
    assert deduplicated_df.columns == odd.columns and extra_columns_preserved(
        deduplicated_df
    )
    assert near_duplicate_groups(empty).isEmpty()
