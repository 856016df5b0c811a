"""Exact near-duplicate search over embeddings, prefiltered with tiled int8 matrix products.

A unit vector u is quantized to int8 codes q with a scale s and a quantization error norm
e = |u - s q|. By the Cauchy-Schwarz inequality, the cosine similarity of two vectors is at most

    s s' (q . q') + e + (1 + e) e'

so pairs whose upper bound is below the threshold can be pruned. Only the codes are shuffled to every
tile (pair of blocks). A full-precision vector is sent only to tiles where it may have a match, and
only candidate pairs are verified in double precision. There are no false negatives or positives.

A large family (a group of comparable vectors) is partitioned into blocks of nearby vectors, and two
blocks form a tile only if the centres and radii of their cells allow a match.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    size,
    struct,
)

from filmkin.llm.components import components, merge, with_component
from filmkin.operators.joins import spread
from filmkin.operators.search.cells import CellSummary, partition_into_cells
from filmkin.sources.scratch import materialize

_TILE_KEY = ["family", "low", "high"]
_BLOCK_SCHEMA = (
    "family long, block long, n_blocks long,"
    " ids array<long>, codes binary, scales array<double>, errors array<double>"
)
# Families with fewer blocks are hash-partitioned, as tile pruning would not offset the layout cost.
_MIN_BLOCKS_FOR_LAYOUT = 6
# Int8 dot products over this many dimensions stay below 2^24, so they are exact in float32.
_MAX_EXACT_DIMENSIONS = 1024
_MAX_CELLS_PER_CHUNK = 1 << 20
# Well above the rounding error from scaling and summing those dot products in float32.
_ROUNDING_TOLERANCE = 1e-5


class QuantizedVectors(NamedTuple):
    """Quantized unit vectors: int8 codes, a scale and the quantization error norm for each row."""

    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray


def group_similar_embeddings(
    vectors: DataFrame,
    threshold: float = 0.98,
    within: str | None = None,
    block_rows: int = 4096,
    block_values: int = 1 << 21,
) -> DataFrame:
    """Cluster (vec_id, embedding) rows and return (vec_id, n_links, component_id, kept).

    Two vectors are linked if they have the same dimension, the same value in the `within` column
    and a cosine similarity of at least `threshold` (inclusive). `component_id` is the lowest vec_id
    in the connected component, and that vector is kept. Identical vectors are deduplicated before
    the search. The rest are split into blocks, so task size is independent of group size. The
    number of tasks grows linearly with group size for clustered vectors, and quadratically for
    uniformly distributed ones.

    A vector has no links if it is null or zero, contains a null or non-finite value, or has a null
    `within` value. Rows are deduplicated by vec_id, keeping the greatest values, and rows with a
    null vec_id are dropped. Other columns are ignored. Empty input gives an empty result.
    """
    if not 0 < threshold < 1:
        raise ValueError("threshold must lie between 0 and 1")
    value = struct((col(within) if within else lit(0)).alias("label"), "embedding")
    is_valid = (
        "label IS NOT NULL AND exists(embedding, x -> x != 0)"
        " AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    )
    deduplicated = materialize(
        vectors.where("vec_id IS NOT NULL")
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.max(value).alias("value"))
        .select("vec_id", "value.*")
    )
    distinct_vectors = materialize(
        deduplicated.where(is_valid)
        .groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("original"), count("*").alias("copies"))
    )
    blocks = _build_quantized_blocks(
        distinct_vectors, threshold, block_rows, block_values
    )
    matches = materialize(
        _verify_candidates(_screen(blocks, threshold), distinct_vectors, threshold)
    )

    component_ids = components(
        matches.selectExpr("original AS source", "root AS target")
    )
    link_counts = matches.groupBy("original").agg(F.sum("n_links").alias("n_others"))
    results = with_component(
        distinct_vectors.join(link_counts, "original", "left"),
        "original",
        component_ids,
        "root",
    )
    return deduplicated.join(results, ["label", "embedding"], "left").selectExpr(
        "vec_id",
        "ifnull(copies - 1, 0) + ifnull(n_others, 0) AS n_links",
        "ifnull(root, vec_id) AS component_id",
        "ifnull(root = vec_id, true) AS kept",
    )


def quantize(matrix: np.ndarray) -> QuantizedVectors:
    """L2-normalize the rows and quantize them to int8. All rows must be non-zero."""
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    scales = np.abs(unit_vectors).max(axis=1) / 127
    codes = np.rint(unit_vectors / scales[:, None]).astype(np.int8)
    return QuantizedVectors(
        codes, scales, np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1)
    )


def find_candidate_pairs(
    left: QuantizedVectors, right: QuantizedVectors, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices of pairs whose cosine may reach `threshold`, once per pair in a self-join."""
    right_codes = right.codes.T.astype(np.float32)
    right_scales = right.scales.astype(np.float32)
    threshold -= _ROUNDING_TOLERANCE
    chunk_size = max(1, _MAX_CELLS_PER_CHUNK // len(right.codes))
    for start in range(0, len(left.codes), chunk_size):
        codes, scales, errors = (field[start : start + chunk_size] for field in left)
        products = _quantized_dot_products(codes.astype(np.float32), right_codes)
        products *= right_scales
        # Bounding by the right side's maximum error prunes nearly all pairs in one comparison.
        cutoffs = (threshold - errors - (1 + errors) * right.errors.max()) / scales
        flat_indices = np.flatnonzero(products >= cutoffs.astype(np.float32)[:, None])
        rows, columns = np.divmod(flat_indices, len(right.codes))
        error_bounds = errors[rows] + (1 + errors[rows]) * right.errors[columns]
        is_candidate = (
            products.ravel()[flat_indices] * scales[rows] + error_bounds >= threshold
        )
        if left is right:
            is_candidate &= rows + start < columns
        yield rows[is_candidate] + start, columns[is_candidate]


def _quantized_dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    products = left[:, :_MAX_EXACT_DIMENSIONS] @ right[:_MAX_EXACT_DIMENSIONS]
    if len(right) > _MAX_EXACT_DIMENSIONS:
        products += _quantized_dot_products(
            left[:, _MAX_EXACT_DIMENSIONS:], right[_MAX_EXACT_DIMENSIONS:]
        )
    return products


def _build_quantized_blocks(
    distinct_vectors: DataFrame, threshold: float, block_rows: int, block_values: int
) -> DataFrame:
    """Return one row of codes per block; `others` lists the blocks to compare with, itself included.

    A family is a group of comparable vectors, i.e. those with the same label and dimension.
    """

    def pack_block(block: pa.Table) -> pa.Table:
        codes, scales, errors = quantize(_to_scaled_matrix(block["embedding"]))
        ids = block["original"].to_numpy()
        packed = {
            "ids": [ids],
            "codes": [codes.tobytes()],
            "scales": [scales],
            "errors": [errors],
        }
        metadata = {name: block[name][:1] for name in ("family", "block", "n_blocks")}
        return pa.table(metadata | packed)

    def list_candidate_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for (row,) in (
                batch.slice(index, 1).to_pylist() for index in range(len(batch))
            ):
                for block, candidates in enumerate(
                    _find_candidate_blocks(CellSummary.of(row), threshold)
                ):
                    record = {
                        "family": [row["family"]],
                        "block": [block],
                        "others": [candidates],
                    }
                    yield pa.record_batch(record)

    def group_into_blocks(df: DataFrame, block_id: Column) -> DataFrame:
        with_block = df.withColumn("block", block_id)
        return with_block.groupBy("family", "block").applyInArrow(
            pack_block, _BLOCK_SCHEMA
        )

    with_dimensions = distinct_vectors.withColumn("dimensions", size("embedding"))
    families = materialize(
        with_dimensions.groupBy("label", "dimensions")
        .agg(F.min("original").alias("family"), count("*").alias("n_rows"))
        .withColumn(
            "block_rows",
            expr(f"least({block_rows}, ceil({block_values} / dimensions))"),
        )
        .withColumn("n_blocks", expr("ceil(n_rows / block_rows)"))
    )
    vectors = with_dimensions.join(families, ["label", "dimensions"]).drop("label")
    hash_block_id = expr("pmod(xxhash64(original), n_blocks)")
    all_block_ids = expr("sequence(0L, n_blocks - 1)")
    is_large = col("n_blocks") >= _MIN_BLOCKS_FOR_LAYOUT
    if families.where(is_large).isEmpty():
        return group_into_blocks(vectors, hash_block_id).withColumn(
            "others", all_block_ids
        )

    renamed = vectors.withColumnsRenamed({"original": "row_id", "embedding": "values"})
    assignments, cell_summaries = partition_into_cells(renamed.where(is_large))
    assigned = vectors.join(assignments.toDF("original", "block"), "original", "left")
    candidate_blocks = cell_summaries.mapInArrow(
        list_candidate_blocks, "family long, block long, others array<long>"
    )
    blocks = group_into_blocks(assigned, coalesce("block", hash_block_id)).join(
        candidate_blocks, ["family", "block"], "left"
    )
    return blocks.withColumn("others", coalesce("others", all_block_ids))


def _find_candidate_blocks(
    cells: CellSummary, threshold: float
) -> Iterator[np.ndarray]:
    """For each block in order, yield the blocks with a cell close enough to contain a match."""
    gaps = cells.angles(cells.pivots) - cells.radii - cells.radii[:, None]
    are_close = np.minimum(gaps, gaps.T) <= np.arccos(threshold)
    for block in range(cells.lasts[-1] + 1):
        is_nearby = are_close[(cells.firsts <= block) & (block <= cells.lasts)].any(
            axis=0
        )
        block_ranges = map(
            np.arange, cells.firsts[is_nearby], cells.lasts[is_nearby] + 1
        )
        yield np.unique(np.concatenate(list(block_ranges)))


def _screen(blocks: DataFrame, threshold: float) -> DataFrame:
    """Return the vectors in each tile that belong to at least one candidate pair."""

    def screen_tile(tile: pa.Table) -> pa.Table:
        sides = tile.to_pylist()
        quantized = [_unpack_block(side) for side in sides]
        is_candidate = [np.zeros(len(side["ids"]), bool) for side in sides]
        # If the other block of the tile is empty, don't self-join this block a second time.
        is_complete = len(sides) == len({sides[0]["low"], sides[0]["high"]})
        for rows, columns in (
            find_candidate_pairs(quantized[0], quantized[-1], threshold)
            if is_complete
            else ()
        ):
            is_candidate[0][rows] = is_candidate[-1][columns] = True
        vectors = tile.select([*_TILE_KEY, "block"]).take(
            pc.list_parent_indices(tile["ids"])
        )
        vectors = vectors.append_column("original", pc.list_flatten(tile["ids"]))
        return vectors.filter(np.concatenate(is_candidate))

    tiles = blocks.withColumn("other", explode("others")).withColumns(
        {"low": least("block", "other"), "high": greatest("block", "other")}
    )
    schema = "family long, low long, high long, block long, original long"
    return (
        spread(tiles.drop("others"), *_TILE_KEY)
        .groupBy(*_TILE_KEY)
        .applyInArrow(screen_tile, schema)
    )


def _verify_candidates(
    candidates: DataFrame, distinct_vectors: DataFrame, threshold: float
) -> DataFrame:
    """Verify candidates exactly and return each linked vector's link count and root per tile."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        ids, copies, blocks = (
            tile[name].to_numpy() for name in ("original", "copies", "block")
        )
        matrix = _to_scaled_matrix(tile["embedding"])
        norms = np.linalg.norm(matrix, axis=1)
        sides = [np.flatnonzero(blocks == block) for block in np.unique(blocks)]
        quantized = [quantize(matrix[side]) for side in sides]
        roots = np.arange(len(ids))
        n_links = np.zeros(len(ids), np.int64)
        for rows, columns in find_candidate_pairs(
            quantized[0], quantized[-1], threshold
        ):
            left, right = sides[0][rows], sides[-1][columns]
            is_match = (
                _pair_dot_products(matrix, left, right) / (norms[left] * norms[right])
                >= threshold
            )
            left, right = left[is_match], right[is_match]
            np.add.at(n_links, np.append(left, right), copies[np.append(right, left)])
            merge(roots, left, right)
        matches = pa.table({"original": ids, "n_links": n_links, "root": ids[roots]})
        return matches.filter(n_links > 0)

    tiles = candidates.join(distinct_vectors.drop("label"), "original")
    schema = "original long, n_links long, root long"
    return (
        spread(tiles, *_TILE_KEY).groupBy(*_TILE_KEY).applyInArrow(verify_tile, schema)
    )


def _to_scaled_matrix(embeddings: pa.ChunkedArray) -> np.ndarray:
    """Return float64 rows, each scaled losslessly by a power of two so squares can't overflow."""
    values = pc.list_flatten(embeddings).to_numpy().astype(np.float64)
    matrix = values.reshape(len(embeddings), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _unpack_block(block: dict) -> QuantizedVectors:
    codes = np.frombuffer(block["codes"], np.int8).reshape(len(block["ids"]), -1)
    return QuantizedVectors(codes, np.array(block["scales"]), np.array(block["errors"]))


def _pair_dot_products(
    matrix: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    products = np.empty(len(left))
    chunk_size = max(1, _MAX_CELLS_PER_CHUNK // matrix.shape[1])
    for start in range(0, len(left), chunk_size):
        chunk = slice(start, start + chunk_size)
        products[chunk] = np.einsum(
            "ij,ij->i", matrix[left[chunk]], matrix[right[chunk]]
        )
    return products
