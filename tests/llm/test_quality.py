"""Test the quality classifier on held-out texts and the quality rules against a pure Python reference."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    create_documents_df,
    junk,
    prose,
    with_edge_case_rows,
    split_words,
)
from viewmill.llm import divergence, rule_ensemble
from viewmill.operators import joins


def test_sparse_rule_ensemble_classifies_held_out_texts(spark, random):
    texts = [
        (prose if i % 4 else junk)(random, random.randint(25, 200)) for i in range(450)
    ]
    docs = create_documents_df(spark, rows := with_edge_case_rows(texts))
    labels = [(i, int(i % 4 > 0)) for i in range(150, 450)] + [
        (None, 1),
        (9, None),
        (200, 0),
        (9999, 1),
    ]
    model = rule_ensemble.train_rule_ensemble(
        docs, spark.createDataFrame(labels, "doc_id long, quality int")
    )
    scored = rule_ensemble.score_quality(docs, model).collect()
    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    assert (
        np.mean(
            [
                (row.score >= 0.3) == (row.doc_id % 4 > 0)
                for row in scored
                if row.doc_id in range(150)
            ]
        )
        > 0.97
    )
    assert 0 < len(model.weights) < 25


def test_rules_capture_feature_interaction():
    def generate_dataset(seed):
        features = dict(zip("abcd", np.random.default_rng(seed).random((4, 1500))))
        return features, (features["a"] > 0.4) & (features["b"] <= 0.7)

    (x_train, y_train), (x_test, y_test) = generate_dataset(1), generate_dataset(2)
    model = rule_ensemble.fit_rules(x_train, y_train.astype(float), 0.002)
    scores = sum(
        weight * rule_ensemble.evaluate_rule(rule, x_test)
        for rule, weight in model.weights.items()
    )
    assert np.mean((model.intercept + scores > 0) == y_test) > 0.99


def basic_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeated = len(
        {
            start + i
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for i in range(8)
        }
    )
    n_symbols, failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 20 or 100 * n_repeated > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_basic_counts_match_python_reference(spark, random):
    texts = [
        "".join(random.choices(["a ", "b ", "<c>\n", "\n"], k=size))
        for size in range(0, 300, 5)
    ]
    rows = with_edge_case_rows(
        [*texts, "la " * 8, "la " * 9, prose(random, 20_000) * 2]
    )
    docs = create_documents_df(spark, rows, lang=None)
    result = divergence.apply_quality_rules(
        docs, divergence.build_language_references(docs)
    ).collect()
    assert Counter(row[:7] for row in result) == Counter(
        (doc_id, *basic_counts(text)) for doc_id, text in rows
    )
    assert all(row.kept != row.base_failed for row in result)


def test_rejects_texts_that_diverge_from_language_reference(spark, random):
    clean = [prose(random, random.randint(20, 400)) for _ in range(100)]
    outliers = [junk(random, 200) for _ in range(8)] + [
        prose(random, 300, stop_words=("der", "die", "und"))
    ]
    references = divergence.build_language_references(
        create_documents_df(spark, enumerate(clean + outliers))
    )
    for lang in ("en", None):
        result = divergence.apply_quality_rules(
            create_documents_df(spark, enumerate(clean + outliers), lang), references
        )
        assert {row.doc_id for row in result.filter("kept").collect()} == set(
            range(100)
        )


def collect_quality_results(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    return divergence.apply_quality_rules(
        docs, divergence.build_language_references(docs)
    ).collect()


def generate_language_text(rng, lang_index, n_words):
    """Generate clean text in a synthetic language whose vocabulary is unique to `lang_index`."""
    return " ".join(
        chr(0x4E00 + lang_index) + word for word in split_words(prose(rng, n_words))
    )


@pytest.mark.parametrize(
    "limit", [joins.BROADCAST_LIMIT_BYTES, 0], ids=["broadcast", "salted"]
)
def test_uses_separate_reference_per_language(spark, random, monkeypatch, limit):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", limit)
    rows = [
        (i, f"l{i:03}", generate_language_text(random, i, 1000)) for i in range(300)
    ]
    null_key_rows = [(None, None, rows[i][2]) for i in (298, 299, 299)]
    result = collect_quality_results(
        spark,
        [
            *rows,
            *null_key_rows,
            (300, "rare", generate_language_text(random, 300, 400)),
        ],
    )
    assert Counter(row.doc_id for row in result if row.kept) == Counter(
        [*range(301), None, None, None]
    )
    assert all(
        row.word_distance == row.character_distance == 0
        for row in result
        if row.doc_id != 300
    )


def test_falls_back_to_basic_rules_for_language_with_too_few_words(spark, random):
    rare_rows = [
        (1, "rare", generate_language_text(random, 1, 400)),
        (2, "rare", generate_language_text(random, 1, 10)),
    ]
    for other_rows in ([], [(3, "en", prose(random, 2000))]):
        result = {
            row.doc_id: row[-3:]
            for row in collect_quality_results(spark, rare_rows + other_rows)
        }
        assert (result[1], result[2]) == ((True, None, None), (False, None, None))


def test_jensen_shannon_matches_known_distances(spark):
    cases = [
        ([3, 1], [0.75, 0.25]),
        ([4, 0], [0.0, 1.0]),
        ([2, 0], [0.5, 0.5]),
        ([0, 0], [0.5, 0.5]),
    ]
    distances = (
        spark.range(1)
        .select(*(divergence.jensen_shannon(lit(a), lit(b)) for a, b in cases))
        .first()
    )
    assert list(distances) == [0, 1, pytest.approx(0.557923), None]
