"""Convert raw documents to packed training sequences: filter, deduplicate, redact, pack.

Each stage reads the previous stage's output, stored as Parquet on the cluster's shared storage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, struct

from viewmill.llm import queries
from viewmill.llm.jaccard_join import find_near_duplicate_components
from viewmill.llm.secret_scan import redact_secrets
from viewmill.llm.substring_dedup import remove_repeated_passages
from viewmill.sources.workspace import Workspace

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that score below the quality threshold. Null text is scored as empty text."""
    scored_df = queries.with_quality_score(docs.select(COLUMNS), sf_dir)
    return scored_df.filter(col("score") >= queries.MIN_QUALITY).select(COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate component.

    Rows with a null ID are dropped. For duplicate IDs, the row that sorts first is kept.
    """
    canonical_df = find_near_duplicate_components(docs).filter(
        col("doc_id") == col("component_id")
    )
    unique_docs_df = docs.groupBy("doc_id").agg(
        F.min(struct(*COLUMNS[1:])).alias("row")
    )
    return unique_docs_df.join(canonical_df, "doc_id", "left_semi").select(
        "doc_id", "row.*"
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also occur in a document with a smaller ID. Rows are kept even if no words remain."""
    return _with_char_count(remove_repeated_passages(docs.select(COLUMNS)))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets in each document. All rows are kept, and null text remains null."""
    return _with_char_count(
        redact_secrets(queries.with_secret_spans(docs.select(COLUMNS)))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into sequences and return the segments with their token IDs. Null text is treated as empty."""
    return queries.pack_pretraining_sequences(docs)


def _with_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long")).select(COLUMNS)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("secret_scan", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the documents table in `sf_dir`."""
    workspace = Workspace(spark)
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = workspace.save(stage(spark, docs, sf_dir))
    return docs
