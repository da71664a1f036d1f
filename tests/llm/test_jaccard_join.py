"""Test that the metric-space join finds the same connected components as an all-pairs comparison."""

from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    reference_components,
    create_documents_df,
    apply_random_edits,
    prose,
    with_edge_case_rows,
    split_words,
)
from viewmill.llm.jaccard_join import find_near_duplicate_components
from viewmill.llm.jaccard_space import find_similar_pairs


def shingles(text):
    words = split_words((text or "").encode().lower().decode())
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def is_similar(left, right):
    return bool(left) and 100 * len(left & right) >= 80 * len(left | right)


def brute_force_components(rows):
    shingle_sets = sorted(
        ((doc_id, shingles(text)) for doc_id, text in rows if doc_id is not None),
        key=lambda r: len(r[1]),
    )
    components = reference_components(
        dict(shingle_sets),
        [
            (a, b)
            for (a, left), (b, right) in combinations(shingle_sets, 2)
            if is_similar(left, right)
        ],
    )
    return sorted(
        (doc_id, len(shingle_set), components[doc_id])
        for doc_id, shingle_set in dict(shingle_sets).items()
    )


@pytest.mark.parametrize("region_size", [1024, 24], ids=["in tasks", "split by Spark"])
def test_matches_brute_force(spark, random, region_size):
    base_text = prose(random, 120)
    chapters = [prose(random, 80) for _ in range(6)]
    unique_words = [f"w{i}" for i in range(160)]
    texts = [prose(random, 50) for _ in range(10)] + [" ".join(chapters)]
    texts += [
        apply_random_edits(random, chapter, 1) for chapter in chapters for _ in range(8)
    ]
    texts += [
        apply_random_edits(random, base_text, random.randrange(5)) for _ in range(90)
    ]
    texts += [
        " ".join(unique_words[start : start + 49]) for start in (0, 5, 10, 15, 21, 26)
    ]
    texts += [
        "Short Text",
        "short  text",
        "short text too",
        "É",
        "é",
        (long_text := prose(random, 9000)),
        long_text + " more",
    ]
    rows = with_edge_case_rows(texts)
    result = find_near_duplicate_components(
        create_documents_df(spark, rows), region_size=region_size
    )
    assert sorted(map(tuple, result.collect())) == brute_force_components(rows)


def test_finds_similar_pairs_across_cell_boundaries(random):
    hash_arrays = [
        np.arange(start, start + random.randint(40, 50), dtype=np.uint64)
        for start in range(0, 900, 3)
    ]
    indices = np.arange(len(hash_arrays))
    actual = {
        (a, b)
        for pairs in find_similar_pairs(hash_arrays, indices, indices, 80)
        for a, b in pairs.T
        if a < b
    }
    hash_sets = [set(hashes.tolist()) for hashes in hash_arrays]
    assert actual == {
        (a, b)
        for a, b in combinations(indices, 2)
        if is_similar(hash_sets[a], hash_sets[b])
    }
