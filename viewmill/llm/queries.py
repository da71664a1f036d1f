"""Queries that run each operator with its production settings on a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from viewmill.llm import (
    bpe,
    divergence,
    html_extraction,
    packing,
    records,
    rule_ensemble,
    secret_scan,
)
from viewmill.llm.columns import text_or_empty, extract_words
from viewmill.llm.embedding_dedup import find_near_duplicate_vectors
from viewmill.llm.jaccard_join import find_near_duplicate_components
from viewmill.llm.substring_dedup import remove_repeated_passages
from viewmill.llm.tokens import get_tokenizer_path
from viewmill.sources.workspace import Workspace

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
MIN_QUALITY = 0.3
PRETRAINING_LIMITS = packing.SequenceLimits(
    tokens=1024, segments=64, loss_tokens=1024, max_gap=8
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set used to evaluate the classifier."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def with_quality_score(docs: DataFrame, data_dir: str) -> DataFrame:
    """Add `score` using a rule ensemble trained on the labels in `data_dir`, excluding the holdout set."""
    train_labels_df = read_table(docs.sparkSession, data_dir, "labels").filter(
        ~is_held_out()
    )
    return rule_ensemble.score_quality(
        docs, rule_ensemble.train_rule_ensemble(docs, train_labels_df)
    )


def with_secret_spans(docs: DataFrame, whole_assignments: bool = False) -> DataFrame:
    """Add `spans` of secrets detected by the fixed patterns and by Markov models trained on the documents' tokens."""
    model = secret_scan.train_markov_ratio(secret_scan.label_tokens(docs))
    return secret_scan.find_secrets(docs, model, whole_assignments=whole_assignments)


def pack_pretraining_sequences(docs: DataFrame) -> DataFrame:
    """Pack documents into 1,024-token sequences, returning each piece with its token ids and their checksum."""
    pieces_df = packing.pack_documents(
        docs, get_tokenizer_path(BYTE_TOKENIZER), PRETRAINING_LIMITS
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents as binary token records, read them back, and return each record's token range and checksum."""
    path = Workspace(spark).folder.path
    records.write_records(
        read_table(spark, data_dir, "documents"),
        path,
        get_tokenizer_path(BYTE_TOKENIZER),
    )
    return records.read_records(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's neighbour count (cosine similarity >= 0.9), duplicate cluster and whether it is kept."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word passages seen in earlier documents, and return word counts and a digest of the remaining words."""
    deduplicated_df = remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    digest = sha2(array_join(extract_words(text_or_empty()), " "), 256)
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality using a sparse rule ensemble."""
    scored_df = with_quality_score(read_table(spark, data_dir, "documents"), data_dir)
    predicted = (col("score") >= MIN_QUALITY).cast("int")
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement of each document piece in the packed training sequences."""
    return pack_pretraining_sequences(read_table(spark, data_dir, "documents")).drop(
        "ids"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages_df = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return html_extraction.extract_main_text(
        pages_df, html_extraction.train_block_labeller(pages_df)
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all secret spans per document, plus counts and a digest of the fixed patterns' full-match spans."""

    def format_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(span_strings, ",")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    pattern_kinds = secret_scan.SECRET_KINDS[:-1]
    return with_secret_spans(
        read_table(spark, data_dir, "documents"), whole_assignments=True
    ).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        sha2(format_spans(filter_spans(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def divergence_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document against the basic quality rules and the reference distribution for its language."""
    docs = read_table(spark, data_dir, "documents")
    return divergence.apply_quality_rules(
        docs, divergence.build_language_references(docs)
    )


def jaccard_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.8 on five-word shingles."""
    return find_near_duplicate_components(read_table(spark, data_dir, "documents"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, and return digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    tokenizer_path = get_tokenizer_path(WORD_TOKENIZER)
    decoded_df = bpe.decode_ids(bpe.encode_texts(docs, tokenizer_path), tokenizer_path)
    digests = (sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded"))
    return decoded_df.select("doc_id", "n_tokens", *digests)
