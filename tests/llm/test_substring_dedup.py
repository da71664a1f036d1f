"""Test substring deduplication against a brute-force n-gram reference."""

import pytest

from tests.llm.corpus import (
    create_documents_df,
    apply_random_edits,
    prose,
    with_edge_case_rows,
    split_words,
)
from viewmill.llm.substring_dedup import remove_repeated_passages


def brute_force_dedup(rows, window):
    def get_ngrams(text):
        words = split_words(text)
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    def sort_key(doc_id):
        return doc_id is None, doc_id or 0

    first_seen = {}
    for doc_id, text in sorted(rows, key=lambda row: sort_key(row[0])):
        for ngram in get_ngrams(text):
            first_seen.setdefault(ngram, sort_key(doc_id))
    for doc_id, text in rows:
        starts = [
            start
            for start, ngram in enumerate(get_ngrams(text))
            if first_seen[ngram] < sort_key(doc_id)
        ]
        removed_indices = {
            start + offset for start in starts for offset in range(window)
        }
        yield doc_id, len(split_words(text)), len(removed_indices), [
            word for i, word in enumerate(split_words(text)) if i not in removed_indices
        ]


@pytest.mark.parametrize("window, first_id", [(13, 0), (3, -5), (20, 2**62)])
def test_matches_brute_force(spark, random, window, first_id):
    passage = split_words(prose(random, 60))
    texts = [
        f"{prose(random, 9)} {' '.join(passage[:size])}\n{prose(random, 9)}"
        for size in range(10, 60, 3)
    ]
    texts += [apply_random_edits(random, " ".join(passage), 3) for _ in range(20)] + [
        "la " * 40,
        "la " * 13,
        "la " * 12,
    ]
    texts += [" ".join(random.choices("ab", k=200)) for _ in range(20)] + [
        prose(random, 20_000)
    ] * 2
    rows = [
        (doc_id if doc_id is None else doc_id + first_id, text)
        for doc_id, text in with_edge_case_rows(texts)
    ]
    result = remove_repeated_passages(
        create_documents_df(spark, rows), window
    ).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, split_words(row.text))
        for row in result
    ]
    assert sorted(actual, key=repr) == sorted(brute_force_dedup(rows, window), key=repr)
    assert {(row.lang, row.block, row.rest, row["a.b"]) for row in result} == {
        ("en", "extra", "extra", "extra")
    }


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, " a b\tc "), (2, "first\n\na b c\nlast  line\n"), (3, None)]
    result = remove_repeated_passages(create_documents_df(spark, rows), window=3)
    assert dict(result.select("doc_id", "text").collect()) == {
        1: " a b\tc ",
        2: "first\n\nlast  line\n",
        3: None,
    }
