"""A quality classifier built from a small set of interpretable rules over text statistics.

Boosted trees are used only to generate candidate rules: each root-to-node path is a conjunction of thresholds. Lasso
logistic regression then selects and weights a subset (Friedman and Popescu, "Predictive Learning via Rule Ensembles",
2008). The model compiles to a single column expression, so scoring needs neither a Python UDF nor a shuffle.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    exp,
    greatest,
    inline,
    length,
    lit,
    log2,
    size,
    struct,
    when,
    xxhash64,
)

from viewmill.llm.columns import (
    SYMBOL_PATTERN,
    array_sum,
    count_characters,
    count_repeats,
    let,
    extract_nonblank_lines,
    text_or_empty,
    with_expensive_columns,
    extract_words,
)

_TREES = 30
_DEPTH = 3
_LEARNING_RATE = 0.3
_MIN_LEAF = 3
_LASSO_STEPS = 2000


class Condition(NamedTuple):
    """A threshold predicate on one statistic: `>` if `above` is true, otherwise `<=`."""

    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def evaluate_rule(
    rule: Rule, features: Mapping[str, np.ndarray] | Column
) -> np.ndarray | Column:
    """Return a boolean mask of the rows that satisfy every condition. Accepts NumPy columns or a Spark struct."""
    return reduce(
        and_,
        (
            features[name] > threshold if above else features[name] <= threshold
            for name, above, threshold in rule
        ),
    )


@dataclass(frozen=True)
class RuleEnsemble:
    """A model whose log odds of high quality are the intercept plus the weights of all matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def compile(self, features: Column) -> Column:
        """Build a column expression for the probability of high quality from a struct of text statistics."""
        terms = (
            when(evaluate_rule(rule, features), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        )
        return 1 / (1 + exp(-array_sum(array(lit(self.intercept), *terms), "double")))

    def __str__(self) -> str:
        rules = (
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in self.weights.items()
        )
        return "\n".join([f"{self.intercept:+.2f}", *rules])


def text_statistics(text: Column) -> Column:
    """Return a struct of the text statistics used as rule features. Ratios with a zero denominator are zero."""

    def safe_divide(numerator: Column, denominator: Column) -> Column:
        return numerator / greatest(denominator, lit(1))

    def build_features(parsed_text: Column) -> Column:
        words = parsed_text["words"]
        lines = parsed_text["lines"]
        num_chars = parsed_text["characters"]
        features = {
            "words": size(words).cast("double"),
            "characters_per_word": safe_divide(num_chars, size(words)),
            "words_per_line": safe_divide(size(words), size(lines)),
            "repeated_words": safe_divide(count_repeats(words), size(words)),
            "repeated_lines": safe_divide(count_repeats(lines), size(lines)),
            # Unlike the repeated-word ratio, this is nearly independent of length for ordinary prose.
            "vocabulary_growth": safe_divide(
                log2(size(array_distinct(words)) + 1), log2(size(words) + 1)
            ),
            "capitals": safe_divide(count_characters(text, r"\p{Lu}"), num_chars),
            "digits": safe_divide(count_characters(text, "[0-9]"), num_chars),
            "symbols": safe_divide(count_characters(text, SYMBOL_PATTERN), num_chars),
            "exclamations": safe_divide(count_characters(text, "[!?]"), num_chars),
        }
        return struct(*(value.alias(name) for name, value in features.items()))

    fields = (
        extract_words(text).alias("words"),
        extract_nonblank_lines(text).alias("lines"),
        length(text).alias("characters"),
    )
    return let(struct(*fields), build_features)


def train_rule_ensemble(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    penalty: float = 0.001,
) -> RuleEnsemble:
    """Train on the documents for at most `max_examples` rows of `labels` (`doc_id`, `quality`), sampled by hash.

    Labels that are not 0 or 1, or that match no document, are ignored, and rows are deduplicated. With no training
    examples, every text scores 0.5. A larger lasso `penalty` selects fewer rules.
    """
    valid_labels_df = labels.select("doc_id", "quality").filter(
        col("quality").isin(0, 1) & col("doc_id").isNotNull()
    )
    sample_df = (
        valid_labels_df.distinct()
        .orderBy(xxhash64("doc_id"), "quality")
        .limit(max_examples)
    )
    labelled_df = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sample_df), "doc_id"
    )
    features_df = labelled_df.select(
        "doc_id", "quality", inline(array(text_statistics(col("text"))))
    ).distinct()
    examples = (
        features_df.orderBy(xxhash64(*features_df.columns))
        .limit(max_examples)
        .toArrow()
        .drop_columns("doc_id")
    )
    features = {
        name: examples[name].to_numpy().astype(float) for name in examples.column_names
    }
    targets = features.pop("quality")
    return fit_rules(features, targets, penalty)


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Add or replace `score`, a value in [0, 1] computed only from the row's `text`. Null text is scored as empty."""
    return with_expensive_columns(
        docs, score=let(text_statistics(text_or_empty()), model.compile)
    )


def fit_rules(
    features: Mapping[str, np.ndarray], targets: np.ndarray, penalty: float
) -> RuleEnsemble:
    """Generate candidate rules by gradient boosting and keep those with a nonzero lasso weight."""
    prior = float(np.log((targets.sum() + 1) / (len(targets) - targets.sum() + 1)))
    if len(np.unique(targets)) < 2:
        return RuleEnsemble(prior, {})
    rng = np.random.default_rng(0)
    log_odds = np.full(len(targets), prior)
    rules_by_coverage = {}
    for _ in range(_TREES):
        probabilities = _sigmoid(log_odds)
        residual = targets - probabilities
        hessian = probabilities * (1 - probabilities)
        sampled_names = rng.permutation(list(features))[
            : len(features) // 2 + 1
        ].tolist()
        sampled_features = {name: features[name] for name in sampled_names}
        for rule, is_leaf in _grow_tree_paths(
            sampled_features, residual, hessian, rng.random(len(targets)) < 0.7, ()
        ):
            covered = evaluate_rule(rule, features)
            rules_by_coverage.setdefault(np.packbits(covered).tobytes(), rule)
            if is_leaf:
                log_odds[covered] += (
                    _LEARNING_RATE
                    * residual[covered].sum()
                    / (hessian[covered].sum() + 1)
                )
    rules = list(rules_by_coverage.values())
    if not rules:
        return RuleEnsemble(prior, {})
    # Penalise longer rules more, so that the simpler of two rules covering the same examples is selected.
    penalties = penalty * np.sqrt([len(rule) for rule in rules])
    intercept, weights = _fit_lasso(
        np.column_stack([evaluate_rule(rule, features) for rule in rules]),
        targets,
        penalties,
    )
    return RuleEnsemble(
        intercept,
        {rule: float(weight) for rule, weight in zip(rules, weights) if weight},
    )


def _grow_tree_paths(
    features: Mapping[str, np.ndarray],
    residual: np.ndarray,
    hessian: np.ndarray,
    row_mask: np.ndarray,
    path: Rule,
) -> Iterator[tuple[Rule, bool]]:
    """Grow a tree on the rows selected by `row_mask` and yield (path, is_leaf) for each non-root node."""
    splits = []
    if len(path) < _DEPTH and row_mask.sum() >= 2 * _MIN_LEAF:
        node_stats = residual[row_mask], hessian[row_mask]
        splits = [
            (*_find_best_split(values[row_mask], *node_stats), name)
            for name, values in features.items()
        ]
    gain, threshold, name = max(splits, default=(0.0, 0.0, ""))
    if path:
        yield path, gain <= 0
    if gain > 0:
        for above in (False, True):
            branch = (Condition(name, above, threshold),)
            yield from _grow_tree_paths(
                features,
                residual,
                hessian,
                row_mask & evaluate_rule(branch, features),
                path + branch,
            )


def _find_best_split(
    values: np.ndarray, residual: np.ndarray, hessian: np.ndarray
) -> tuple[float, float]:
    """Return the largest second-order split gain and its threshold, the midpoint between the adjacent values."""
    order = np.argsort(values)
    values = values[order]
    residual = residual[order].cumsum()
    hessian = hessian[order].cumsum()
    gains = residual**2 / (hessian + 1) + (residual[-1] - residual) ** 2 / (
        hessian[-1] - hessian + 1
    )
    gains = ((gains[:-1] - gains[-1]) * (values[:-1] < values[1:]))[
        _MIN_LEAF - 1 : len(values) - _MIN_LEAF
    ]
    best_idx = gains.argmax() + _MIN_LEAF - 1
    return float(gains.max()), float(values[best_idx : best_idx + 2].mean())


def _fit_lasso(
    rule_matrix: np.ndarray, targets: np.ndarray, penalties: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit an L1-penalised logistic regression by accelerated proximal gradient and return (intercept, weights)."""
    unique_rows, counts = np.unique(
        np.packbits(np.column_stack([targets > 0, rule_matrix]), axis=1),
        axis=0,
        return_counts=True,
    )
    unique_rows = np.unpackbits(unique_rows, axis=1, count=rule_matrix.shape[1] + 1)
    sample_weights = counts / len(targets)
    means = rule_matrix.mean(axis=0)
    targets = unique_rows[:, 0]
    design = np.column_stack([np.ones(len(unique_rows)), unique_rows[:, 1:] - means])
    step_size = (
        4 / np.linalg.eigvalsh(design.T @ (design * sample_weights[:, None]))[-1]
    )
    shrinkage = step_size * np.append(0, penalties)
    weights = lookahead = np.zeros(design.shape[1])
    for step in range(_LASSO_STEPS):
        updated = lookahead + design.T @ (
            step_size * sample_weights * (targets - _sigmoid(design @ lookahead))
        )
        thresholded = np.sign(updated) * np.maximum(np.abs(updated) - shrinkage, 0)
        weights, lookahead = thresholded, thresholded + step / (step + 3) * (
            thresholded - weights
        )
    return float(weights[0] - means @ weights[1:]), weights[1:]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
