"""Detect and redact credentials using only built-in Spark functions.

Three regex patterns match common secret formats. Other secrets are detected by scoring every long token with two
first-order character Markov models: one for random strings and one for ordinary identifiers.
"""

import string
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    exists,
    explode,
    floor,
    greatest,
    lit,
    position,
    regexp_extract,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

from viewmill.llm.columns import (
    array_sum,
    large_literal,
    let,
    text_or_empty,
    with_expensive_columns,
)

# Patterns for credential assignments, cloud access key IDs and long hexadecimal strings.
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{14,}"
HEX_PATTERN = "[0-9a-f]{16,}"
MIN_ASSIGNED_LENGTH = 12

# Tie-break order for spans with the same start offset.
SECRET_KINDS = ("assign", "access", "hex", "markov")

ALPHABET = string.ascii_letters + string.digits + "+/_-"
_TOKEN_CHAR_PATTERN = "[A-Za-z0-9+/_-]"
_SPANS_TYPE = "array<struct<start:long,rank:int,end:long,kind:string>>"
_SUM_GROUP_SIZE = 128


@dataclass(frozen=True)
class MarkovRatio:
    """Log-likelihood ratio of each character transition: log P(next | random) - log P(next | ordinary)."""

    log_ratios: list[list[float]]

    def score(self, token: Column) -> Column:
        """Return the mean log-likelihood ratio per transition for a token of two or more `ALPHABET` characters."""
        ratios = large_literal(self.log_ratios, "array<array<double>>")

        def mean_log_ratio(codes: Column) -> Column:
            scores = transform(
                sequence(lit(1), F.size(codes) - 1),
                lambda i: ratios[codes[i - 1]][codes[i]],
            )
            return array_sum(scores, "double") / (F.size(codes) - 1)

        return let(
            transform(split(token, ""), lambda char: position(char, lit(ALPHABET)) - 1),
            mean_log_ratio,
        )


def label_tokens(docs: DataFrame) -> DataFrame:
    """Generate training samples (`token`, `is_random`) from all texts when no hand-labelled data is available.

    Long tokens matching the access key or hex pattern are random; those with only letters, `_` and `-` are ordinary.
    """
    token = col("token")
    tokens = regexp_extract_all(
        text_or_empty(), lit(_long_token_pattern(MIN_ASSIGNED_LENGTH)), 0
    )
    is_random = when(token.rlike(f"{ACCESS_KEY_PATTERN}|{HEX_PATTERN}"), True).when(
        ~token.rlike("[0-9+/]"), False
    )
    return docs.select(explode(tokens).alias("token")).select(
        "token", is_random.alias("is_random")
    )


def train_markov_ratio(samples: DataFrame) -> MarkovRatio:
    """Fit both models from character transition counts in `samples` (`token`, `is_random`), ignoring rows with nulls.

    Only the counts are collected to the driver, two per character pair. The random model is 50% uniform so that it
    covers character sets missing from the samples. With no samples, both models are uniform and all tokens score zero.
    """
    bigrams = explode(
        regexp_extract_all("token", lit(f"(?=({_TOKEN_CHAR_PATTERN}{{2}}))"), 1)
    ).alias("step")
    labelled = samples.select(col("is_random").cast("boolean"), bigrams)
    counts = {True: Counter(), False: Counter(), None: Counter()}
    for is_random, bigram, count in (
        labelled.groupBy("is_random", "step").count().collect()
    ):
        counts[is_random][bigram] = count
    random_probs = _smoothed_transition_probs(counts[True], 0.0, 0.5)
    ordinary_probs = _smoothed_transition_probs(counts[False], 0.25, 0.05)
    return MarkovRatio(
        [
            [log(p / q) for p, q in zip(*rows)]
            for rows in zip(random_probs, ordinary_probs)
        ]
    )


def _smoothed_transition_probs(
    counts: Counter, unigram_weight: float, uniform_weight: float
) -> list[list[float]]:
    """Return transition probabilities interpolated with unigram and uniform distributions.

    Transitions from characters that are rare in the samples fall back to this prior.
    """
    size = len(ALPHABET)
    prior_weight = unigram_weight + uniform_weight
    unigrams = [
        1 + sum(counts[first + second] for first in ALPHABET) for second in ALPHABET
    ]
    prior = [
        (unigram_weight * count / sum(unigrams) + uniform_weight / size) / prior_weight
        for count in unigrams
    ]

    def next_char_probs(first: str) -> list[float]:
        smoothed = [
            counts[first + second] + size * p for second, p in zip(ALPHABET, prior)
        ]
        return [
            (1 - prior_weight) * count / sum(smoothed) + prior_weight * p
            for count, p in zip(smoothed, prior)
        ]

    return [next_char_probs(first) for first in ALPHABET]


def find_secrets(
    docs: DataFrame,
    model: MarkovRatio,
    min_length: int = MIN_ASSIGNED_LENGTH,
    min_ratio: float = 0.6,
    evidence_transitions: int = 19,
    whole_assignments: bool = False,
) -> DataFrame:
    """Add or replace `spans`, an array of (`kind`, `start`, `end`) with zero-based, end-exclusive code point offsets.

    An assignment span covers the value, or the full match including the name if `whole_assignments` is set. A
    `markov` span is a token of at least `min_length` that scores at least `min_ratio` and is not contained in a
    regex span. Short tokens can score high by chance, so a token with fewer than `evidence_transitions` transitions
    must reach the total log ratio required for that many. Each row is scanned independently, regardless of its
    other columns. Null text produces no spans.
    """
    if min_length < 2:
        raise ValueError("a token needs two characters to be scored")
    text = text_or_empty()

    def assignment_length(match: Column) -> Column:
        length = F.length(regexp_extract(match, ASSIGNMENT_PATTERN, 2))
        return when(
            length >= MIN_ASSIGNED_LENGTH,
            F.length(match) if whole_assignments else length,
        )

    def random_token_length(match: Column) -> Column:
        length_penalty = greatest(
            evidence_transitions / (F.length(match) - 1), lit(1.0)
        )
        return when(model.score(match) >= min_ratio * length_penalty, F.length(match))

    detectors = (
        (ASSIGNMENT_PATTERN, assignment_length),
        (ACCESS_KEY_PATTERN, F.length),
        (HEX_PATTERN, F.length),
        (_long_token_pattern(min_length), random_token_length),
    )
    *regex_spans, markov_spans = (
        _find_match_spans(text, kind, *detector)
        for kind, detector in zip(SECRET_KINDS, detectors)
    )

    def add_markov_spans(spans: Column) -> Column:
        def is_uncovered(span: Column) -> Column:
            return ~exists(
                spans,
                lambda other: (other["start"] <= span["start"])
                & (other["end"] >= span["end"]),
            )

        return sort_array(concat(spans, F.filter(markov_spans, is_uncovered)))

    all_spans = let(concat(*regex_spans), add_markov_spans)
    fields = ("kind", "start", "end")
    return with_expensive_columns(
        docs,
        spans=transform(
            all_spans, lambda span: struct(*(span[f].alias(f) for f in fields))
        ),
    )


def redact_secrets(docs: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """Replace the `spans` in each `text` with `mask`, merging overlaps. Texts without spans are unchanged."""
    text, spans = col("text"), col("spans")

    def redact_span(acc: Column, span: Column) -> Column:
        gap = substring(text, acc["done"] + 1, span["start"] - acc["done"])
        prefix = when(span["start"] < acc["done"], acc["clean"])
        prefix = prefix.otherwise(concat(acc["clean"], gap, lit(mask)))
        return struct(
            prefix.alias("clean"), greatest(acc["done"], span["end"]).alias("done")
        )

    initial = struct(lit("").alias("clean"), lit(0).cast("long").alias("done"))
    redacted = aggregate(
        spans,
        initial,
        redact_span,
        lambda acc: concat(acc["clean"], substr(text, acc["done"] + 1)),
    )
    return with_expensive_columns(
        docs, text=when(F.size(spans) > 0, redacted).otherwise(text)
    )


def _long_token_pattern(min_length: int) -> str:
    return f"(?<!{_TOKEN_CHAR_PATTERN}){_TOKEN_CHAR_PATTERN}{{{min_length},}}"


def _find_match_spans(
    text: Column, kind: str, pattern: str, secret_length: Callable[[Column], Column]
) -> Column:
    """Return a span for the last `secret_length` characters of each match, skipping matches where that is null.

    Spark does not expose match positions, so end offsets are cumulative sums of the match and gap lengths.
    """

    def build_span(match: Column, end: Column) -> Column:
        return struct(
            end - secret_length(match), lit(SECRET_KINDS.index(kind)), end, lit(kind)
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, F.size(matches))
        ends = let(
            zip_with(gaps, matches, lambda gap, match: F.length(gap) + F.length(match)),
            _running_sums,
        )
        spans = F.filter(
            zip_with(matches, ends, build_span).cast(_SPANS_TYPE),
            lambda span: span["start"].isNotNull(),
        )
        return when(F.size(matches) > 0, spans).otherwise(array().cast(_SPANS_TYPE))

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def _running_sums(values: Column) -> Column:
    """Return inclusive prefix sums. Summing in groups avoids quadratic time on texts with many matches."""

    def sum_group_prefix(group: Column, length: Column | int) -> Column:
        return array_sum(F.slice(values, group * _SUM_GROUP_SIZE + 1, length))

    def compute_prefix_sums(group_totals: Column) -> Column:
        def prefix_sum_at(_: Column, index: Column) -> Column:
            group = floor(index / _SUM_GROUP_SIZE).cast("int")
            return array_sum(F.slice(group_totals, 1, group)) + sum_group_prefix(
                group, index % _SUM_GROUP_SIZE + 1
            )

        return transform(values, prefix_sum_at)

    groups = sequence(lit(0), floor(F.size(values) / _SUM_GROUP_SIZE).cast("int"))
    return let(
        transform(groups, lambda group: sum_group_prefix(group, _SUM_GROUP_SIZE)),
        compute_prefix_sums,
    )
