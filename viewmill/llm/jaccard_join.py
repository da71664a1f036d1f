"""Exact near-duplicate clustering using a metric-space similarity join on word shingles.

Jaccard distance is a metric, so regions of documents can be partitioned around pivots into Voronoi cells, replicating
documents near a boundary (Jacox and Samet, "Metric Space Similarity Joins", 2008). Spark splits regions until they
fit in a task, which continues splitting locally. A dense cluster of near duplicates cannot be split this way. Its
members that link to a pivot are resolved by that link, and only the rest are compared with the cluster, tile by tile.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    collect_set,
    explode,
    first,
    floor,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from viewmill.llm.components import local_connected_components, with_component_id
from viewmill.llm.jaccard_space import (
    NUM_PIVOTS,
    MAX_SPLIT_COST_RATIO,
    ShingleSets,
    pairwise_jaccard,
    find_similar_pairs,
    assign_voronoi_cells,
)
from viewmill.llm.shingles import build_shingle_sets
from viewmill.llm.tasks import (
    from_binary,
    sizes_to_offsets,
    find_run_boundaries,
    get_shuffle_partitions,
)
from viewmill.sources.workspace import Workspace

# A document has weight 1, plus 1 per this many shingles, so that task size is also bounded in bytes.
_SHINGLES_PER_UNIT = 1024


def find_near_duplicate_components(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, region_size: int = 1024
) -> DataFrame:
    """Return one row per `doc_id` with `n_shingles` and `component_id`, the smallest id in its connected component.

    Documents are linked if their shingle sets, after ASCII lowercasing, have a Jaccard similarity of at least
    `percent`. A text shorter than a shingle counts as one shingle; one that is null or has no words is never linked.
    Shingles are compared by 64-bit fingerprints. Rows with a null id are dropped. Rows sharing an id are merged into
    one document, with the links of all its texts and the largest shingle count. Other columns are ignored.
    `region_size`, the approximate number of documents a task joins at once, does not affect the result.
    """
    if not 0 < percent <= 100 or shingle_words < 1 or region_size < 1:
        raise ValueError(
            "percent must be from 1 to 100, and shingle_words and region_size positive"
        )
    workspace = Workspace(docs.sparkSession)
    sets = workspace.save(
        build_shingle_sets(
            docs.filter(col("doc_id").isNotNull()), shingle_words, percent
        )
    )
    linkable = sets.filter(col("digest").isNotNull())
    edges = (
        _RegionJoin(workspace, linkable, percent, region_size)
        .join()
        .unionByName(_link_identical_sets(linkable))
    )
    return with_component_id(
        sets.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles")),
        "doc_id",
        edges,
    )


def _link_identical_sets(linkable: DataFrame) -> DataFrame:
    """Link documents with identical sets to their smallest id, salting so that no task receives a whole group."""
    salt = pmod(xxhash64("doc_id"), lit(get_shuffle_partitions(linkable)))
    salted = linkable.select("digest", col("doc_id").alias("node"), salt.alias("salt"))
    partial_mins = salted.groupBy("digest", "salt").agg(F.min("node").alias("hub"))
    hubs = partial_mins.groupBy("digest").agg(
        F.min("hub").alias("hub"), collect_list("salt").alias("salts")
    )
    hubs = hubs.select("digest", "hub", explode("salts").alias("salt"))
    return (
        salted.join(hubs, ["digest", "salt"])
        .filter("node != hub")
        .select("node", "hub")
    )


class _RegionJoin:
    """Join by recursively splitting regions. Member tables key each set by digest; shingles are joined on demand."""

    def __init__(
        self, workspace: Workspace, linkable: DataFrame, percent: int, size: int
    ) -> None:
        self._workspace = workspace
        self._percent = percent
        self._size = size
        dedup_aggs = (
            F.min("doc_id").alias("doc_id"),
            first("shingles").alias("shingles"),
        )
        self._sets = linkable.groupBy("digest").agg(*dedup_aggs)
        self._salt = pmod(
            xxhash64("digest"), lit(get_shuffle_partitions(linkable))
        ).alias("salt")
        weight = (1 + floor(col("n_shingles") / _SHINGLES_PER_UNIT)).alias("weight")
        self._members = linkable.select(
            explode("neighbourhoods").alias("region"), "digest", weight
        ).distinct()

    def join(self) -> DataFrame:
        """Return (`node`, `hub`) edges with the same connected components as the links between distinct sets."""
        members, leaves, edges = self._members, [], []
        for depth in count():
            sized = self._with_totals(members, load=col("weight"), sets=lit(1))
            sized = self._workspace.save(sized.filter(col("sets") > 1))
            fits_in_task = col("load") <= self._size
            leaves.append(
                sized.filter(fits_in_task).select(
                    "digest", *_tile_assignment(lit(0), lit(0))
                )
            )
            if sized.filter(~fits_in_task).isEmpty():
                break
            assignments = self._workspace.save(
                self._place(sized.filter(~fits_in_task), depth)
            )
            edges.append(assignments.filter("node != hub").select("node", "hub"))
            flagged = self._workspace.save(self._with_verdict(assignments))
            leaves.append(self._tiles(flagged.filter(~col("splits"))))
            if flagged.filter("splits").isEmpty():
                break
            cells = flagged.filter("splits").withColumn("cell", explode("cells"))
            members = cells.select(
                xxhash64("region", "cell").alias("region"), "digest", "weight"
            )

        tiles = (
            reduce(DataFrame.unionByName, leaves)
            .join(self._sets, "digest")
            .drop("digest")
        )
        sorted_tiles = tiles.repartition(
            get_shuffle_partitions(tiles), "tile"
        ).sortWithinPartitions("tile")
        edges.append(
            sorted_tiles.mapInArrow(
                partial(_join_tiles, self._percent), "node long, hub long"
            )
        )
        return self._workspace.save(reduce(DataFrame.unionByName, edges))

    def _with_totals(self, members: DataFrame, **measures: Column) -> DataFrame:
        """Add per-region sums of `measures` to each member, replicating the totals per salt for a salted join."""
        salted = members.select("*", self._salt)
        sums = (F.sum(measure).alias(name) for name, measure in measures.items())
        totals = salted.groupBy("region").agg(*sums, collect_set("salt").alias("salts"))
        salted_totals = totals.select(
            "region", *measures, explode("salts").alias("salt")
        )
        return salted.join(salted_totals, ["region", "salt"]).drop("salt")

    def _place(self, members: DataFrame, depth: int) -> DataFrame:
        """Sample each region's pivots and assign its members to cells, one partition of the region at a time."""
        sample_hash = xxhash64("digest", lit(depth))
        num_parts = ceil(col("load") * NUM_PIVOTS / self._size)
        members = members.join(self._sets, "digest").withColumn(
            "part", pmod(xxhash64("digest"), num_parts)
        )
        pivots = (
            members.groupBy(
                "region", "load", pmod(sample_hash, lit(NUM_PIVOTS)).alias("slot")
            )
            .agg(
                min_by(
                    struct("doc_id", "shingles"), struct(sample_hash, "digest")
                ).alias("pivot")
            )
            .select(
                "region",
                explode(sequence(lit(0), num_parts - 1)).alias("part"),
                "slot",
                "pivot.*",
            )
            .withColumnRenamed("region", "drawn_from")
        )
        cogrouped = members.groupBy("region", "part").cogroup(
            pivots.groupBy("drawn_from", "part")
        )
        percent = self._percent
        schema = "region long, part long, digest binary, weight long, node long, hub long, settled boolean"
        return cogrouped.applyInArrow(
            lambda part, pivot_rows: _assign_cells(part, pivot_rows, percent),
            f"{schema}, cells array<long>",
        )

    @staticmethod
    def _with_verdict(assignments: DataFrame) -> DataFrame:
        """Add the `splits` flag: whether splitting the region into cells substantially reduces the number of pairs."""
        cell_sizes = (
            assignments.select("region", explode("cells").alias("cell"))
            .groupBy("region", "cell")
            .count()
        )
        split_costs = cell_sizes.groupBy("region").agg(
            F.sum(F.pow("count", 2)).alias("after")
        )
        region_sizes = assignments.groupBy("region").agg(
            F.count("*").alias("members"), collect_set("part").alias("parts")
        )
        should_split = (
            col("after") <= MAX_SPLIT_COST_RATIO * F.pow("members", 2)
        ).alias("splits")
        flags = region_sizes.join(split_costs, "region").select(
            "region", explode("parts").alias("part"), should_split
        )
        return assignments.join(flags, ["region", "part"])

    def _tiles(self, members: DataFrame) -> DataFrame:
        """Bucket a dense region by hash, unsettled (open) members first, and pair each open bucket with all buckets."""
        settled = col("settled")
        weight = col("weight")
        loads = self._with_totals(
            members, open_load=when(~settled, weight).otherwise(0), load=weight
        )
        open_buckets = ceil(col("open_load") / self._size)
        settled_buckets = ceil((col("load") - col("open_load")) / self._size)
        row_hash = xxhash64("digest", "region")
        bucket = when(
            settled, open_buckets + pmod(row_hash, settled_buckets)
        ).otherwise(pmod(row_hash, open_buckets))
        partners = sequence(
            lit(0),
            when(settled, open_buckets).otherwise(open_buckets + settled_buckets) - 1,
        )
        paired = loads.filter(col("open_load") > 0).withColumn(
            "partner", explode(partners)
        )
        return paired.select("digest", *_tile_assignment(bucket, col("partner")))


def _tile_assignment(bucket: Column, partner_bucket: Column) -> list[Column]:
    """Return the `tile` key for a pair of buckets, and `left` and `right` flags for the member's join sides."""
    tile = xxhash64(
        "region", least(bucket, partner_bucket), greatest(bucket, partner_bucket)
    )
    return [
        tile.alias("tile"),
        (bucket <= partner_bucket).alias("left"),
        (bucket >= partner_bucket).alias("right"),
    ]


def _extract_shingle_sets(table: pa.Table) -> ShingleSets:
    shingles, offsets = from_binary(table["shingles"], np.uint64)
    return [shingles[start:end] for start, end in pairwise(offsets)]


def _assign_cells(members: pa.Table, pivots: pa.Table, percent: int) -> pa.Table:
    """Assign each member to its cells, and flag it as `settled` if it links to the largest component of pivots."""
    pivots = pivots.sort_by("slot")
    pivot_sets = _extract_shingle_sets(pivots)
    pivot_distances, pivot_links = pairwise_jaccard(pivot_sets, pivot_sets, percent)
    components = local_connected_components(len(pivot_sets), *np.nonzero(pivot_links))
    largest_component = np.bincount(components).argmax()
    distances, is_linked = pairwise_jaccard(
        _extract_shingle_sets(members), pivot_sets, percent
    )
    settled = is_linked[:, components == largest_component].any(axis=1)
    membership = assign_voronoi_cells(distances, pivot_distances, percent)
    cells = pa.ListArray.from_arrays(
        sizes_to_offsets(membership.sum(axis=1)), np.nonzero(membership)[1]
    )
    hubs = np.where(
        settled,
        pivots["doc_id"][largest_component].as_py(),
        members["doc_id"].to_numpy(),
    )
    passthrough = {
        name: members[name] for name in ("region", "part", "digest", "weight")
    }
    return pa.table(
        {
            **passthrough,
            "node": members["doc_id"],
            "hub": hubs,
            "settled": settled,
            "cells": cells,
        }
    )


def _join_tiles(
    percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run the similarity join within each tile and reduce its links to at most one edge per member."""
    for tile in _rebatch_by_tile(batches):
        left, right = (
            np.flatnonzero(tile[side].to_numpy()) for side in ("left", "right")
        )
        pairs = np.hstack(
            [
                np.empty((2, 0), np.int64),
                *find_similar_pairs(_extract_shingle_sets(tile), left, right, percent),
            ]
        )
        ids = tile["doc_id"].to_numpy()
        hubs = ids[local_connected_components(len(ids), *pairs)]
        if (is_non_root := hubs != ids).any():
            yield pa.record_batch({"node": ids[is_non_root], "hub": hubs[is_non_root]})


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield one table per tile from batches sorted by tile. Most tiles are too small to justify their own UDF call."""
    buffered = []
    for batch in batches:
        for start, end in pairwise(find_run_boundaries(batch["tile"].to_numpy())):
            if buffered and buffered[0]["tile"][0] != batch["tile"][start]:
                yield pa.Table.from_batches(buffered).sort_by("doc_id")
                buffered = []
            buffered.append(batch.slice(start, end - start))
    if buffered:
        yield pa.Table.from_batches(buffered).sort_by("doc_id")
