"""Tests for text and vector near-deduplication, connected components and tiling against brute-force results."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import combinations, pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cartload.llm.components import connected_components
from cartload.llm.embedding_dedup import HashTables, find_similar_vectors
from cartload.llm.minhash_dedup import (
    SimilarityConfig,
    _compute_signatures,
    find_near_duplicates,
)
from cartload.llm.tiles import group_into_tiles, iter_tiles
from tests.llm.corpus import (
    make_text_batch,
    make_docs_df,
    find_connected_components,
    collect_in_input_order,
    min_id,
    lowered,
    make_random_text,
    with_edge_case_rows,
    split_words,
)


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def test_connected_components_converge_across_many_edge_groups(spark):
    chain = random.Random(1).sample(range(60), 60)
    edges = [
        *pairwise(chain),
        *((199, node) for node in range(100, 199)),
        (70, 71),
        (71, 70),
        (80, 80),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), links_per_group=45
    )
    expected = {
        node: min(component)
        for node, component in enumerate(find_connected_components(200, edges))
        if node != min(component)
    }
    assert sorted(components_df.collect()) == sorted(expected.items())


def test_tiles_are_bounded_and_cover_each_cross_family_pair_once(spark):
    df = spark.range(700).selectExpr(
        "id AS node", "int(id < 690) AS kind", "IF(id < 600, 7, NULL) AS family"
    )
    members = F.collect_list(F.struct("node", "kind", "low", "high", "block"))
    bundles = (
        group_into_tiles(df, "kind", F.lit(1), capacity=30, bundles=2)
        .agg(members)
        .toArrow()[1]
        .to_pylist()
    )
    pair_counts = Counter(
        tuple(sorted((bundle[a]["node"], bundle[b]["node"])))
        for bundle in bundles
        for left, right, is_same_block in iter_tiles(
            pa.Table.from_pylist(bundle), "kind"
        )
        for a, b in (combinations(left, 2) if is_same_block else product(left, right))
    )
    assert pair_counts == Counter(
        (a, b)
        for a, b in combinations(range(700), 2)
        if (a < 690) == (b < 690) and b >= 600
    )
    assert max(map(len, bundles)) < 100


@pytest.mark.parametrize("shingles_per_block", [500_000, 1500])
def test_near_duplicate_text_components_match_brute_force(spark, shingles_per_block):
    original = make_random_text(1, 150)
    passage = make_random_text(2, 90)
    words = make_random_text(3, 400).split()
    texts = [
        original,
        original.upper().replace("É", "é").replace(" ", "\n "),
        *(apply_random_edits(original, 1 + seed % 6, seed) for seed in range(60)),
        *(f"{passage} {make_random_text(seed + 10, 8 + seed)}" for seed in range(30)),
        # A chain in which only adjacent texts meet the similarity threshold.
        *(" ".join(words[start : start + 104]) for start in range(0, 200, 8)),
        # Exactly at the threshold, and just below it.
        *(make_random_text(4, count) for count in (84, 104)),
        *(make_random_text(5, count) for count in (83, 104)),
        *("two words", "Two  WORDS", "two words more", "la " * 50, "la " * 9),
        *(
            apply_random_edits(make_random_text(6, 30_000), 20, seed)
            for seed in range(2)
        ),
    ]
    docs = with_edge_case_rows(texts)
    word_lists = [split_words(lowered(text)) for _, text in docs]
    shingle_sets = [
        {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))}
        for words in word_lists
    ]
    edges = [
        (a, b)
        for a, b in combinations(range(len(docs)), 2)
        if shingle_sets[a]
        and 100 * len(shingle_sets[a] & shingle_sets[b])
        >= 80 * len(shingle_sets[a] | shingle_sets[b])
    ]

    rows = collect_in_input_order(
        find_near_duplicates(
            make_docs_df(spark, docs), shingles_per_block=shingles_per_block
        ),
        len(docs),
    )
    for row, shingles, component in zip(
        rows, shingle_sets, find_connected_components(len(docs), edges)
    ):
        assert row["n_shingles"] == len(shingles)
        assert row["component_id"] == min_id(docs[index][0] for index in component)
        assert [
            rows[index]["doc_id"] for index in component if rows[index]["kept"]
        ] == [row["component_id"]]


def test_texts_at_the_threshold_share_an_lsh_bucket():
    texts = [
        make_random_text(seed, count) for seed in range(3000) for count in (44, 54)
    ]
    half_bands = np.array(
        _compute_signatures(SimilarityConfig(), make_text_batch(texts))[
            "halves"
        ].to_pylist()
    )
    assert ((half_bands[::2] == half_bands[1::2]).sum(axis=1) >= 2).mean() > 0.998
    assert not (half_bands[2:] == half_bands[:-2]).any()


@pytest.mark.parametrize("vectors", [100, 10**5, 10**9])
def test_vectors_at_the_threshold_share_an_lsh_bucket_at_any_scale(vectors):
    bases, _ = np.linalg.qr(np.random.default_rng(1).normal(size=(2000, 48, 2)))
    tables = HashTables.tuned(vectors, 0.95, 0.001)
    anchors = bases[..., 0]
    orthogonal = bases[..., 1]
    similar = 0.95 * anchors + math.sqrt(1 - 0.95**2) * orthogonal
    assert (tables.buckets(anchors) == tables.buckets(similar)).any(
        axis=1
    ).mean() > 0.99
    assert (tables.buckets(anchors) == tables.buckets(orthogonal)).mean() < max(
        300 / vectors, 1e-4
    )


def make_vectors_df(spark, ids, vectors):
    embeddings_df = spark.createDataFrame(
        list(enumerate(vectors)), "place int, embedding array<double>"
    )
    return (
        make_docs_df(spark, [(vec_id, None) for vec_id in ids])
        .withColumnRenamed("doc_id", "vec_id")
        .join(embeddings_df, "place")
    )


@pytest.mark.parametrize("vectors_per_block", [512, 16])
def test_similar_vectors_match_brute_force(spark, vectors_per_block):
    noise = np.random.default_rng(2).normal(size=(400, 16))
    valid = np.vstack(
        (
            noise[0] + 0.02 * noise[10:130],
            noise[1] + 0.22 * noise[130:230],
            noise[230:],
            [noise[2]] * 5,
        )
    )
    valid[::7] *= 1e150
    non_finite = (
        [value, *noise[2, 1:].tolist()] for value in (None, math.nan, math.inf)
    )
    invalid = [None, [], [0.0] * 16, [0.0] * 16, *non_finite]
    vectors = [*valid.tolist(), *invalid, noise[2, :15].tolist()]
    ids = [None, 5, *range(2, len(vectors) - 1), None]
    unit_vectors = valid / np.linalg.norm(valid, axis=1, keepdims=True)
    edges = [
        (a, b) for a, b in np.argwhere(unit_vectors @ unit_vectors.T >= 0.95) if a != b
    ]
    degrees = Counter(a for a, _ in edges)

    result_df = find_similar_vectors(
        make_vectors_df(spark, ids, vectors),
        miss_rate=1e-7,
        vectors_per_block=vectors_per_block,
    )
    for row, component in zip(
        collect_in_input_order(result_df, len(ids)),
        find_connected_components(len(ids), edges),
    ):
        assert row["n_links"] == degrees[row["place"]]
        assert row["component_id"] == min_id(ids[index] for index in component)
        assert row["kept"] == (row["vec_id"] == row["component_id"])


def test_find_similar_vectors_handles_empty_input(spark):
    assert find_similar_vectors(make_vectors_df(spark, [], [])).collect() == []
