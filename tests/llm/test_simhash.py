"""Test SimHash groups against an all-pairs comparison, and connected components against union-find."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from farelake.llm import queries
from farelake.llm.components import connected_components
from farelake.llm.simhash import (
    SimHash,
    drop_near_duplicates,
    fingerprint,
    link_fingerprints,
    near_duplicate_groups,
)
from farelake.sources.readers import records_to_dataframe
from tests.compare import values
from tests.llm.corpus import EDGE_CASE_TEXTS, run_corpus_sql, documents, random_text


def reference_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(s).encode(), 42):064b}" for s in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)), 2
    )


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def find_connected_components(nodes, edges):
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find, edge))
        parent[max_root] = min_root
    return {node: find(node) for node in nodes}


@pytest.mark.parametrize(
    "text",
    [*EDGE_CASE_TEXTS, "a b c d", "a b c d e", "x " * 70_000],
    ids=lambda text: ascii(text)[:9],
)
def test_fingerprint_matches_reference_for_edge_case_texts(text):
    assert fingerprint((text or "").encode(), 4) % 2**64 == reference_fingerprint(text)


def test_groups_match_all_pairs_comparison(spark, source_dir):
    texts = values(run_corpus_sql("SELECT doc_id, text FROM documents", source_dir))
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in texts}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 4
    ]
    expected = [
        (n, f"{fingerprints[n]:016x}", root)
        for n, root in find_connected_components(fingerprints, edges).items()
    ]
    assert values(queries.simhash_groups(spark, source_dir)) == expected


@pytest.mark.parametrize(
    "method",
    [
        SimHash(),
        SimHash(bucket_variants=60_000),
        SimHash(max_distance=3),
        SimHash(max_distance=0),
    ],
    ids=["usual", "crowded", "odd radius", "no radius"],
)
def test_edges_yield_same_components_as_all_pairs_within_max_distance(spark, method):
    rng = random.Random(7)

    def flip_random_bits(center):
        flipped = center ^ sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, 5))
        )
        return flipped - (flipped >> 63 << 64)

    centers = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(150))]
    fingerprints = {
        flip_random_bits(center) for center in centers * 3 + centers[2:3] * 250
    }
    edges = [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= method.max_distance
    ]
    df = records_to_dataframe(
        spark, [{"fingerprint": value} for value in fingerprints], "fingerprint long"
    )
    assert find_connected_components(
        fingerprints, values(link_fingerprints(df, method))
    ) == find_connected_components(fingerprints, edges)


@pytest.mark.usefixtures("both_plans")
def test_connected_components_handles_chain_star_and_duplicate_edges(spark):
    chain = random.Random(1).sample(range(-12, 12), 24)
    edges = [
        *zip(chain, chain[1:]),
        *((150, n) for n in range(100, 200)),
        (70, 71),
        (71, 70),
    ]
    edges_df = records_to_dataframe(
        spark, [{"a": a, "b": b} for a, b in edges], "a long, b long"
    )
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert dict(values(connected_components(edges_df))) == {
        n: r for n, r in expected.items() if n != r
    }


@pytest.mark.usefixtures("both_plans")
def test_deduplication_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    text_a = random_text(1, 3000)
    text_b = random_text(2, 300)
    text_c = random_text(3, 300)
    rows = [
        *((doc_id, text_a) for doc_id in range(50, 90)),
        (40, text_a.upper() + " edited"),
        (40, text_a.upper() + " edited"),
        (None, text_a),
        (50, text_b),
        (None, text_c),
        (8, None),
        (7, " "),
    ]
    ids, texts = map(list, zip(*rows))
    corpus_df = documents(spark, texts, ids)
    group_sizes = values(
        near_duplicate_groups(corpus_df).groupBy("component_id").count()
    )
    assert group_sizes == [(7, 2), (40, 43), (50, 1), (None, 1)]
    deduplicated = values(drop_near_duplicates(corpus_df), "doc_id", "text")
    assert deduplicated == [(7, " "), rows[40], (50, text_b), (None, text_c)]
