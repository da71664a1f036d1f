"""Taste profiles (each contract's event counts per app) and nearest-neighbour search over them."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    col,
    collect_list,
    exp,
    explode,
    flatten,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from viewmill.functions.clock import floor_div
from viewmill.operators.running import with_row_number
from viewmill.sources.workspace import materialize

NUM_ORDERINGS = 6
CONTRACTS_PER_BLOCK = 384

# Each ordering scales each app's weight by a factor between exp(-JITTER) and exp(JITTER).
JITTER = 0.7


def build_taste_profiles(events: DataFrame) -> DataFrame:
    """Return each contract's `taste`: an array of (`rows`, `app_name`) structs sorted by descending event count.

    The array's length is bounded by the size of the app catalogue.
    """
    app_counts = (
        events.filter(col("app_name").isNotNull())
        .groupBy("contract", "app_name")
        .count()
    )
    entry = struct(col("count").alias("rows"), "app_name")
    return app_counts.groupBy("contract").agg(
        sort_array(collect_list(entry), asc=False).alias("taste")
    )


def lookalikes(
    events: DataFrame, count: int = 5, block_contracts: int = CONTRACTS_PER_BLOCK
) -> DataFrame:
    """Return each contract's `count` approximate nearest neighbours by taste, with their exact cosine similarity.

    This is a sorted-neighbourhood search. Sorting contracts by their most used app, then their second and so on
    places similar profiles close together. The sorted rows are split into equal-sized blocks, and each block is
    searched with one matrix product. Several orderings with jittered app weights recover matches missed at block
    boundaries. Cost is linear in the number of contracts, even when a third of them have identical profiles.
    """
    profiles = materialize(build_taste_profiles(events))
    num_contracts = profiles.count()
    num_blocks = max(num_contracts // max(block_contracts, count + 1), 1)
    orderings = sequence(lit(1), lit(NUM_ORDERINGS if num_blocks > 1 else 1))
    keyed = profiles.withColumn("ordering", explode(orderings)).select(
        "contract",
        "ordering",
        _preference_key().alias("key"),
        transform("taste.app_name", lambda app: xxhash64(app)).alias("apps"),
        col("taste.rows").alias("rows"),
    )
    numbered = with_row_number(
        keyed,
        ["ordering", "key", xxhash64("ordering", "contract"), "contract"],
        "place",
    )
    block_id = floor_div((col("place") - 1) * num_blocks, max(num_contracts, 1)).alias(
        "block"
    )
    candidates = _find_matches_in_blocks(
        numbered.select(block_id, "contract", "apps", "rows"), count
    )

    matches = array_distinct(
        flatten(collect_list(arrays_zip("similarity", "lookalike")))
    )
    top_k = candidates.groupBy("contract").agg(
        F.slice(sort_array(matches, asc=False), 1, count).alias("best")
    )
    return top_k.select("contract", posexplode("best").alias("index", "match")).select(
        "contract",
        (col("index") + 1).alias("rank_no"),
        "match.lookalike",
        "match.similarity",
    )


def _preference_key() -> Column:
    """Build a sort key of a contract's apps by descending jittered weight, hashed differently for each ordering."""

    def apply_jitter(entry: Column) -> Column:
        app_hash = F.hash(entry["app_name"], "ordering")
        factor = exp(JITTER * F.hash(app_hash) / 2**31)
        return struct((entry["rows"] * factor).alias("weight"), app_hash.alias("label"))

    return sort_array(transform("taste", apply_jitter), asc=False)["label"]


def _find_matches_in_blocks(profiles: DataFrame, count: int) -> DataFrame:
    """Return each contract's top `count` matches within its block as parallel `similarity` and `lookalike` arrays."""

    def search_block(block: pa.Table) -> pa.Table:
        contract_ids, apps, event_counts = (
            block[name].combine_chunks() for name in ("contract", "apps", "rows")
        )
        block_size = len(contract_ids)
        k = min(count, len(contract_ids) - 1)
        row_idx = apps.value_parent_indices().to_numpy()
        weights = event_counts.flatten().to_numpy().astype(float)
        _, app_idx, users_per_app = np.unique(
            apps.flatten().to_numpy(), return_inverse=True, return_counts=True
        )

        # An app with a single user in the block only affects that user's norm, so it needs no matrix column.
        is_shared = users_per_app[app_idx] > 1
        vectors = np.zeros((block_size, np.count_nonzero(users_per_app > 1)))
        vectors[
            row_idx[is_shared], (np.cumsum(users_per_app > 1) - 1)[app_idx[is_shared]]
        ] = weights[is_shared]
        norms = np.sqrt(np.bincount(row_idx, weights**2))
        similarity_matrix = vectors @ vectors.T / np.outer(norms, norms)
        np.fill_diagonal(similarity_matrix, -1)

        top_k_idx = np.argpartition(-similarity_matrix, k, axis=1)[:, :k]
        top_k_scores = np.minimum(
            np.take_along_axis(similarity_matrix, top_k_idx, axis=1), 1
        )
        offsets = np.arange(block_size + 1, dtype=np.int32) * k
        similarities = pa.ListArray.from_arrays(offsets, top_k_scores.ravel())
        matches = pa.ListArray.from_arrays(
            offsets, contract_ids.take(top_k_idx.ravel())
        )
        return pa.table(
            {"contract": contract_ids, "similarity": similarities, "lookalike": matches}
        )

    schema = "contract string, similarity array<double>, lookalike array<string>"
    return profiles.groupBy("block").applyInArrow(search_block, schema)
