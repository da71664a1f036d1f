"""Exact near-duplicate detection for embeddings, prefiltered by tiled int8 matrix products.

A unit vector is u = s*q + e, with q in int8. By Cauchy-Schwarz the quantised dot product of two vectors is within
|e_u| + |e_v| + |e_u||e_v| of their cosine similarity, so only pairs whose upper bound reaches the threshold are
recomputed in double precision, with no false negatives. All tile pairs are compared, but only the arithmetic is
quadratic: tiles are written once to shared storage instead of shuffled per pair, and tasks return a row per vector.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from io import BytesIO
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence, xxhash64

from viewmill.llm.components import local_connected_components, with_component_id
from viewmill.llm.tasks import (
    open_shared,
    get_shuffle_partitions,
    ensure_library_shipped,
    write_shared,
)
from viewmill.sources.workspace import Workspace

_PARTNERS_PER_TASK = 32

# Up to this many dimensions, sums of int8 products stay below 2^24 and are exact in single precision.
_MAX_EXACT_FLOAT32_DIMS = 1040

# Well above the worst-case rounding error in the prefilter bound.
_ROUNDING_TOLERANCE = 1e-5

# At this density within their rows and columns, candidates are cheaper to verify with a single matrix product.
_DENSITY_THRESHOLD = 1 / 32
_MAX_GATHERED_VALUES = 1 << 22


def find_near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.9, tile_rows: int = 2048
) -> DataFrame:
    """Return one row per `vec_id` with `n_links`, `component_id` (the smallest id in its component) and `kept`.

    Vectors are linked if the cosine similarity of their `embedding` is at least `threshold`. Vectors that are null,
    empty or zero, contain a null or non-finite value, or differ in length are never linked. Rows with a null id are
    dropped, and duplicate ids are deduplicated by keeping the greatest vector. Other columns are ignored.
    """
    spark = vectors.sparkSession
    workspace = Workspace(vectors.sparkSession)
    rows = (
        ensure_library_shipped(vectors)
        .select(col("vec_id").cast("long"), "embedding")
        .filter("vec_id is not null")
    )
    tiles = max(1, ceil(rows.count() / tile_rows))
    folder = workspace.folder.path

    deduplicated = rows.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))
    bucketed = deduplicated.withColumn("tile", pmod(xxhash64("vec_id"), lit(tiles)))
    # Cogroup with all tile numbers so that files are written for empty tiles too.
    by_tile = bucketed.groupBy("tile").cogroup(spark.range(tiles).groupBy("id"))
    ids = workspace.save(
        by_tile.applyInArrow(partial(_write_tile, folder), "vec_id long")
    )

    steps = sequence(lit(0), lit(tiles // 2), lit(_PARTNERS_PER_TASK))
    work = spark.range(tiles).select(
        col("id").alias("tile"), explode(steps).alias("step")
    )
    matches = workspace.save(
        work.repartition(max(get_shuffle_partitions(rows), tiles // 4)).mapInArrow(
            partial(_search_tile_pairs, folder, tiles, threshold),
            "node long, hub long, links long",
        )
    )
    degrees = matches.groupBy(col("node").alias("vec_id")).agg(
        F.sum("links").alias("n_links")
    )
    link_counts = ids.join(degrees, "vec_id", "left").fillna(0, "n_links")
    result = with_component_id(link_counts, "vec_id", matches.select("node", "hub"))
    return result.withColumn("kept", col("vec_id") == col("component_id"))


def quantise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Scale each vector to unit length and return its int8 codes, scale factor and quantisation error norm."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scales = (np.abs(unit_vectors).max(axis=1) / 127).astype(np.float32)
    codes = np.rint(unit_vectors / scales[:, None]).astype(np.int8)
    errors = np.linalg.norm(
        unit_vectors - codes * scales[:, None].astype(np.float64), axis=1
    )
    return codes, scales, errors.astype(np.float32)


def _write_tile(folder: str, rows: pa.Table, number: pa.Table) -> pa.Table:
    """Write a tile's valid vectors, grouped by length, to a quantised file and a full-precision file."""
    rows = rows.sort_by("vec_id")
    coarse = {}
    exact = {}
    lengths = pc.list_value_length(rows["embedding"]).fill_null(0).to_numpy()
    for length in np.unique(lengths[lengths > 0]).tolist():
        group = rows.filter(lengths == length)
        values = pc.list_flatten(group["embedding"]).to_numpy().reshape(-1, length)
        is_valid = np.isfinite(values).all(axis=1) & values.any(axis=1)
        packed = np.empty(
            is_valid.sum(),
            [
                ("id", "i8"),
                ("codes", "i1", (length,)),
                ("scale", "f4"),
                ("error", "f4"),
            ],
        )
        packed["id"] = group["vec_id"].to_numpy()[is_valid]
        packed["codes"], packed["scale"], packed["error"] = quantise(
            _rescale(values[is_valid])
        )
        coarse[str(length)], exact[str(length)] = packed, values[is_valid]
    for kind, arrays in (("coarse", coarse), ("exact", exact)):
        buffer = BytesIO()
        np.savez(buffer, **arrays)
        write_shared(
            f"{folder}/{kind}-{number['id'][0].as_py()}.npz", [buffer.getvalue()]
        )
    return rows.select(["vec_id"])


def _rescale(values: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale by powers of two, which preserves cosines and keeps squares from overflowing."""
    values = values.astype(np.float64)
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


@dataclass
class _Tile:
    """A lazily loaded tile. Its full-precision file is only read when a candidate needs verifying."""

    folder: str
    number: int

    @cached_property
    def coarse(self) -> dict[str, np.ndarray]:
        return self._load("coarse")

    @cached_property
    def exact(self) -> dict[str, np.ndarray]:
        return self._load("exact")

    def _load(self, kind: str) -> dict[str, np.ndarray]:
        with open_shared(f"{self.folder}/{kind}-{self.number}.npz") as file:
            return dict(np.load(BytesIO(file.read())))


def _search_tile_pairs(
    folder: str, tiles: int, threshold: float, work: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare each tile with the next half of the tiles in ring order, balancing load and visiting each pair once."""
    for item in (item for batch in work for item in batch.to_pylist()):
        tile = _Tile(folder, item["tile"])
        matches = [np.empty((3, 0), np.int64)]
        for step in range(
            item["step"], min(item["step"] + _PARTNERS_PER_TASK, tiles // 2 + 1)
        ):
            if 2 * step != tiles or tile.number < step:
                matches.extend(
                    _find_links(
                        tile, _Tile(folder, (tile.number + step) % tiles), threshold
                    )
                )
        nodes, hubs, degrees = np.hstack(matches)
        ids, indices = np.unique(nodes, return_inverse=True)
        roots = local_connected_components(
            len(ids), indices, np.searchsorted(ids, hubs)
        )
        yield pa.record_batch(
            {
                "node": ids,
                "hub": ids[roots],
                "links": np.bincount(indices, degrees).astype(np.int64),
            }
        )


def _find_links(
    left_tile: _Tile, right_tile: _Tile, threshold: float
) -> Iterator[np.ndarray]:
    """Yield the ids, local component roots and link counts of the vectors linked between two tiles."""
    for length in left_tile.coarse.keys() & right_tile.coarse.keys():
        left = left_tile.coarse[length]
        right = right_tile.coarse[length]
        is_candidate = _candidate_mask(left, right, threshold)
        if left_tile.number == right_tile.number:
            is_candidate = np.triu(is_candidate, 1)
        rows = np.flatnonzero(is_candidate.any(axis=1))
        columns = np.flatnonzero(is_candidate.any(axis=0))
        if not len(rows):
            continue
        exact = _rescale(left_tile.exact[length][rows]), _rescale(
            right_tile.exact[length][columns]
        )
        src, dst = _verify_candidates(
            *exact, is_candidate[np.ix_(rows, columns)], threshold
        )
        ids = np.concatenate([left["id"][rows], right["id"][columns]])
        dst = dst + len(rows)
        degrees = np.bincount(src, minlength=len(ids)) + np.bincount(
            dst, minlength=len(ids)
        )
        yield np.stack(
            [ids, ids[local_connected_components(len(ids), src, dst)], degrees]
        )[:, degrees > 0]


def _candidate_mask(
    left: np.ndarray, right: np.ndarray, threshold: float
) -> np.ndarray:
    """Flag pairs where product + (1 + e_u)(1 + e_v) - 1 >= threshold. Codes are cast losslessly to float for BLAS."""
    dtype = (
        np.float32 if left["codes"].shape[1] <= _MAX_EXACT_FLOAT32_DIMS else np.float64
    )
    upper_bound = left["codes"].astype(dtype) @ right["codes"].astype(dtype).T
    upper_bound *= left["scale"][:, None]
    upper_bound *= right["scale"].copy()
    upper_bound += np.outer(1 + left["error"], 1 + right["error"])
    return upper_bound >= 1 + threshold - _ROUNDING_TOLERANCE


def _verify_candidates(
    left: np.ndarray, right: np.ndarray, is_candidate: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of candidate pairs whose double-precision cosine reaches the threshold."""
    src, dst = np.nonzero(is_candidate)
    if len(src) >= _DENSITY_THRESHOLD * is_candidate.size:
        products = (left @ right.T)[is_candidate]
    else:
        chunks = np.array_split(
            np.arange(len(src)), ceil(len(src) * left.shape[1] / _MAX_GATHERED_VALUES)
        )
        products = np.concatenate(
            [
                np.einsum("ij,ij->i", left[src[chunk]], right[dst[chunk]])
                for chunk in chunks
            ]
        )
    is_linked = (
        products
        / (np.linalg.norm(left, axis=1)[src] * np.linalg.norm(right, axis=1)[dst])
        >= threshold
    )
    return src[is_linked], dst[is_linked]
