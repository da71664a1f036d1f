"""Test that int8 prefiltering misses no similar pairs, even at the similarity threshold."""

from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import reference_components
from viewmill.llm.embedding_dedup import find_near_duplicate_vectors, quantise


@pytest.mark.parametrize("tile_rows", [2048, 40, 2])
def test_matches_brute_force(spark, tile_rows):
    rng, vectors = np.random.default_rng(3), []
    for cosine in 0.9 + np.resize([1e-9, -1e-9, 1e-4, -1e-4], 48):
        base, orthogonal = np.linalg.qr(rng.normal(size=(24, 2)))[0].T
        vectors += [base * 1e3, cosine * base + np.sqrt(1 - cosine**2) * orthogonal]
    vectors += [vectors[0]] * 10 + list(vectors[1] + rng.normal(0, 0.07, (40, 24)))
    unit_vectors = [vector / np.linalg.norm(vector) for vector in vectors]
    edges = [
        (a, b)
        for a, b in combinations(range(len(unit_vectors)), 2)
        if unit_vectors[a] @ unit_vectors[b] >= 0.9
    ]
    invalid_vectors = [
        [value, *vectors[0][1:].tolist()] for value in (None, np.nan, np.inf)
    ]
    rows = list(
        enumerate(
            [
                *(v.tolist() for v in vectors),
                None,
                [],
                [0.0] * 24,
                [0.0] * 24,
                [1.0],
                [0.0] * 2,
                *invalid_vectors,
            ]
        )
    )
    input_rows = [(*row, "extra") for row in (*rows, rows[0], (None, rows[0][1]))]
    embeddings_df = spark.createDataFrame(
        input_rows, "vec_id long, embedding array<double>, tile string"
    )

    components = reference_components(range(len(rows)), edges)
    expected = [
        (node, sum(node in edge for edge in edges), root, node == root)
        for node, root in components.items()
    ]
    assert (
        sorted(
            map(
                tuple,
                find_near_duplicate_vectors(
                    embeddings_df, tile_rows=tile_rows
                ).collect(),
            )
        )
        == expected
    )


def test_quantisation_error_bound_holds_for_heavy_tailed_vectors():
    vectors = np.random.default_rng(1).standard_cauchy((300, 64))
    codes, scales, errors = quantise(vectors)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    dequantised = codes * scales[:, None].astype(float)
    assert (
        np.abs(unit_vectors @ unit_vectors.T - dequantised @ dequantised.T)
        <= np.outer(1 + errors, 1 + errors) - 1 + 1e-6
    ).all()
