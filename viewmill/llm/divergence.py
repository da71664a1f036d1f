"""Quality rules that compare a text with a per-language reference, using only Spark's built-in functions.

Each reference consists of two corpus-wide histograms: character classes, and the most frequent words plus one bin
for all others. All-caps text, leftover markup and keyword lists are detected by their Jensen-Shannon distance.
"""

from dataclasses import dataclass
from functools import reduce
from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    crc32,
    desc,
    explode,
    get,
    greatest,
    least,
    length,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    replace,
    row_number,
    sequence,
    shiftleft,
    size,
    sort_array,
    sqrt,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zip_with,
)

from viewmill.llm.columns import (
    WHITESPACE_PATTERN,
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
from viewmill.operators.joins import fits_broadcast, salted_lookup
from viewmill.sources.workspace import materialize

# Uppercase, digits, prose punctuation, and other punctuation or symbols. Whitespace and remainder bins follow these.
CHARACTER_CLASSES = (
    r"\p{Lu}",
    r"\p{N}",
    r"""[.,;:'"()\-]""",
    r"""[\p{P}\p{S}&&[^.,;:'"()\-]]""",
)

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Tolerance:
    """The maximum allowed distance, and the minimum sample size at which it is enforced."""

    max_distance: float
    min_items: int

    def allows(
        self, distance: Column, num_items: Column, num_bins: Column | int
    ) -> Column:
        """Check the distance, with a margin of twice the expected sampling divergence because short texts are noisy."""
        noise_margin = 2 * (num_bins - 1) / (8 * log(2) * greatest(num_items, lit(1)))
        return (
            (num_items < self.min_items)
            | distance.isNull()
            | (distance * distance <= self.max_distance**2 + noise_margin)
        )


def build_language_references(
    docs: DataFrame, common_words: int = 24, min_words: int = 1000
) -> DataFrame:
    """Materialize corpus-wide reference distributions, one row per `lang` with at least `min_words` words.

    Each row holds `character_shares`, `common_words`, and their `word_shares` followed by the share of all other words.
    """
    text = text_or_empty()
    bins = range(len(CHARACTER_CLASSES) + 2)
    docs_with_lang = docs.select("lang", "text").filter(col("lang").isNotNull())
    class_totals = array(*(F.sum(col("classes")[i]) for i in bins)).alias("classes")
    char_counts = (
        with_expensive_columns(docs_with_lang, classes=_character_counts(text))
        .groupBy("lang")
        .agg(class_totals)
    )

    word_counts = (
        docs_with_lang.select("lang", explode(extract_words(text)).alias("word"))
        .groupBy("lang", "word")
        .count()
    )
    word_totals = (
        word_counts.groupBy("lang")
        .agg(F.sum("count").alias("words"))
        .filter(col("words") >= min_words)
    )
    # Spark applies the top-k limit per partition first, so no task receives a language's whole vocabulary.
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("count"), "word"))
    ranked = word_counts.withColumn("rank", rank).filter(col("rank") <= common_words)
    top_words = ranked.groupBy("lang").agg(
        sort_array(collect_list(struct("word", "count"))).alias("leaders")
    )

    def normalize(counts: Column) -> Column:
        return let(
            array_sum(counts),
            lambda total: transform(counts, lambda count: count / total),
        )

    languages = word_totals.join(char_counts, "lang").join(top_words, "lang", "left")
    top_entries = coalesce("leaders", array())
    references = languages.select(
        "lang",
        normalize(col("classes")).alias("character_shares"),
        top_entries["word"].alias("common_words"),
        normalize(_append_remainder_bin(top_entries["count"], col("words"))).alias(
            "word_shares"
        ),
    )
    return materialize(references)


def apply_quality_rules(
    docs: DataFrame,
    references: DataFrame,
    character_tolerance: Tolerance = Tolerance(0.26, 200),
    word_tolerance: Tolerance = Tolerance(0.28, 50),
) -> DataFrame:
    """Return each row's `doc_id`, basic counts, `base_failed`, `kept`, and both distances from its reference.

    The basic rules reject texts with fewer than 20 words (including null or empty ones) or with over 30% of their
    words in repeated 8-word windows. A row with a `lang` is compared with that language only; a row without one is
    compared with the nearest reference. If there is no reference, the distances are null and only the basic rules
    apply. Rows are evaluated independently, regardless of their ids, and other columns are ignored.
    """
    df = docs.select("doc_id", "lang", text_or_empty().alias("text"))
    has_lang = col("lang").isNotNull()
    # Size estimation only supports flat rows, so serialize the arrays to JSON first.
    can_broadcast = fits_broadcast(
        references.select(to_json(struct("*")).alias("reference"))
    )
    lang_metrics = _compare_to_language_reference(
        df.filter(has_lang), references, can_broadcast
    )
    metrics = lang_metrics.unionByName(
        _compare_to_nearest_reference(df.filter(~has_lang), references, can_broadcast)
    )

    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    in_tolerance = character_tolerance.allows(
        col("character_distance"), col("n_chars"), len(CHARACTER_CLASSES) + 2
    )
    in_tolerance &= word_tolerance.allows(
        col("word_distance"), n_words, col("word_bins")
    )
    flags = (
        base_failed.alias("base_failed"),
        (~base_failed & in_tolerance).alias("kept"),
    )
    return metrics.select(
        "doc_id", *_COUNT_COLUMNS, *flags, "character_distance", "word_distance"
    )


def jensen_shannon(counts: Column, shares: Column) -> Column:
    """Return the Jensen-Shannon distance (0 to 1) of a histogram from a distribution. Null for an empty histogram."""

    def kl_term(p: Column, q: Column) -> Column:
        return when(p > 0, p * log2(2 * p / (p + q))).otherwise(0.0)

    def compute_distance(total: Column) -> Column:
        terms = zip_with(
            counts,
            shares,
            lambda count, share: kl_term(count / total, share)
            + kl_term(share, count / total),
        )
        return when(total > 0, sqrt(greatest(array_sum(terms, "double") / 2, lit(0.0))))

    return let(array_sum(counts), compute_distance)


def _compare_to_language_reference(
    df: DataFrame, references: DataFrame, broadcast: bool
) -> DataFrame:
    """Compute each row's counts and its distances from the reference for its `lang`, if one exists."""
    if broadcast:
        joined = df.join(F.broadcast(references), "lang", "left")
    else:
        lang_lookup = df.select("lang").distinct().join(references, "lang", "left")
        joined = salted_lookup(df, lang_lookup, ["lang"], xxhash64("doc_id", "text"))
    return _with_distances(_with_counts(joined), "doc_id")


def _compare_to_nearest_reference(
    df: DataFrame, references: DataFrame, broadcast: bool
) -> DataFrame:
    """Compute each row's counts and its minimum distances over all references. Only numeric values are shuffled."""
    # Ids may be duplicated or null, so add a surrogate key and materialize it to keep it stable across task retries.
    keyed = materialize(
        df.select("doc_id", "text", monotonically_increasing_id().alias("row"))
    )
    # An all-null reference yields null distances and preserves the rows when `references` is empty.
    candidates = references.unionByName(
        df.sparkSession.sql("SELECT NULL AS lang"), allowMissingColumns=True
    )
    joined = _with_counts(keyed).crossJoin(
        F.broadcast(candidates) if broadcast else candidates
    )
    min_distances = (
        F.min(name).alias(name) for name in ("character_distance", "word_distance")
    )
    by_row = _with_distances(joined, "row", "doc_id").groupBy(
        "row", "doc_id", *_COUNT_COLUMNS, "n_chars"
    )
    return by_row.agg(*min_distances, F.max("word_bins").alias("word_bins")).drop("row")


def _with_counts(df: DataFrame) -> DataFrame:
    """Add the columns derived from `text` alone: `words`, the basic counts, `n_chars` and `classes`."""
    text, words = col("text"), col("words")
    return with_expensive_columns(
        with_expensive_columns(df, words=extract_words(text)),
        n_words=size(words).cast("long"),
        word_chars=length(array_join(words, "")).cast("long"),
        n_symbols=count_characters(text, SYMBOL_PATTERN).cast("long"),
        n_dup_lines=let(extract_nonblank_lines(text), count_repeats).cast("long"),
        n_repeat_words=_count_words_in_repeats(words).cast("long"),
        n_chars=length(text),
        classes=_character_counts(text),
    )


def _with_distances(joined: DataFrame, *keys: str) -> DataFrame:
    """Return `keys`, the counts, both distances and `word_bins` for rows that have counts and a joined reference."""
    common_words = col("common_words")
    shares = col("word_shares")
    # Prefilter by substring search, which is far cheaper than an array search. Partial matches pass but aren't counted.
    candidates = let(
        array_join(common_words, ""),
        lambda vocab: F.filter("words", lambda word: vocab.contains(word)),
    )
    padded_text = concat(lit(" "), array_join(candidates, "  "), lit(" "))
    counts = let(
        padded_text, lambda text: _word_counts(text, common_words, col("n_words"))
    )
    metrics = {
        "character_distance": jensen_shannon(col("classes"), col("character_shares")),
        "word_distance": let(
            counts, lambda histogram: jensen_shannon(histogram, shares)
        ),
        "word_bins": size(shares),
    }
    scored = with_expensive_columns(
        joined,
        **{name: when(shares.isNotNull(), value) for name, value in metrics.items()}
    )
    return scored.select(*keys, *_COUNT_COLUMNS, "n_chars", *metrics)


def _character_counts(text: Column) -> Column:
    """Count characters per class. Strips a-z and spaces, the bulk of prose, first to keep each class's scan short."""
    num_spaces = octet_length(text) - octet_length(replace(text, lit(" ")))

    def count_by_class(stripped: Column) -> Column:
        class_counts = (
            count_characters(stripped, pattern) for pattern in CHARACTER_CLASSES
        )
        return array(
            *class_counts, num_spaces + count_characters(stripped, WHITESPACE_PATTERN)
        )

    return _append_remainder_bin(
        let(regexp_replace(text, "[a-z ]+", ""), count_by_class), length(text)
    )


def _word_counts(padded_text: Column, common_words: Column, total: Column) -> Column:
    """Count each common word in `padded_text`, where every word must have its own leading and trailing space."""

    def count_occurrences(word: Column) -> Column:
        stripped = replace(padded_text, concat(lit(" "), word, lit(" ")))
        return (octet_length(padded_text) - octet_length(stripped)) / (
            octet_length(word) + 2
        )

    return _append_remainder_bin(transform(common_words, count_occurrences), total)


def _append_remainder_bin(counts: Column, total: Column) -> Column:
    return let(
        counts.cast("array<long>"),
        lambda histogram: array_append(histogram, total - array_sum(histogram)),
    )


def _count_words_in_repeats(words: Column) -> Column:
    """Count the words covered by a window that occurs more than once. Sorting makes duplicate windows adjacent."""

    def count_covered_words(starts: Column) -> Column:
        gaps = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW)),
        )
        return array_sum(gaps)

    def find_repeat_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_window, next_window = (
                get(sorted_windows, i + offset)["window"] for offset in (-1, 1)
            )
            return (entry["window"] == prev_window) | (entry["window"] == next_window)

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def build_window(start: Column) -> Column:
        return struct(
            concat_ws(" ", F.slice(words, start, REPEAT_WINDOW)).alias("window"),
            start.alias("start"),
        )

    num_windows = size(words) - REPEAT_WINDOW + 1
    starts = let(
        sort_array(transform(sequence(lit(1), num_windows), build_window)),
        find_repeat_starts,
    )
    may_repeat = (
        let(F.slice(_window_fingerprints(words), 1, num_windows), count_repeats) > 0
    )
    return (
        when(num_windows < 2, 0)
        .when(may_repeat, let(starts, count_covered_words))
        .otherwise(0)
    )


def _window_fingerprints(words: Column) -> Column:
    """Hash each window of words. Most texts have no duplicate hashes and can skip the string sort."""

    def double_window(hashes: Column, width: int) -> Column:
        def combine_hashes(left: Column, right: Column) -> Column:
            return shiftleft(left, 4 * width).bitwiseXOR(right)

        return let(
            hashes,
            lambda arr: zip_with(
                arr, F.slice(arr, width + 1, size(arr)), combine_hashes
            ),
        )

    widths = (2**step for step in range(REPEAT_WINDOW.bit_length() - 1))
    return reduce(double_window, widths, transform(words, lambda word: crc32(word)))
