"""Exact top-k search by inner product (Li et al., "FEXIPRO", 2017).

Candidates are scanned in descending norm order, and a query terminates early once the product of
the norms falls below its k-th best score. Vectors are first rotated onto the candidates' singular
vectors, which concentrates most of each score in the leading dimensions. That partial inner
product plus a Cauchy-Schwarz bound on the residual prunes most pairs. The remaining pairs are
scored exactly with integer arithmetic.
"""

from collections.abc import Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.literals import array_literal
from shoptrail.llm import corpus
from shoptrail.llm.tasks import Batches, Columns, map_groups, sum_vectors
from shoptrail.operators.ranking import top_n_per_group, with_cumulative_sums

# Fraction of the candidates' total squared norm captured by the leading dimensions.
HEAD_ENERGY = 0.9

# Bounds are padded by this fraction of the norm product, well above any floating-point error.
BOUND_TOLERANCE = 1e-9

# Batch sizes: candidates per bound computation, and vector components per exact scoring step.
CANDIDATES_PER_STEP = 256
COMPONENTS_PER_STEP = 1 << 20

INT64_INFO = np.iinfo(np.int64)


def quantize(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null or non-finite."""
    values = vector.cast("array<double>")
    is_finite = F.forall(values, lambda x: F.abs(x) < float("inf"))
    return F.when(is_finite, F.transform(values, lambda x: F.floor(x * scale)))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    band_rows: int = 16_384,
    block_rows: int = 2048,
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``(query_id, rank, vec_id, score)``.

    Both inputs have a ``vec_id`` and an integer ``vector``. A query never matches its own id, and
    ties go to the smaller id. Rows containing nulls are dropped, duplicate ids keep their greatest
    vector, shorter vectors are zero-padded, and scores are clamped to the range of a long.

    Each tile pairs a band of ``band_rows`` candidates with a block of about ``block_rows`` queries.
    The highest-norm band is searched first, and its scores are used to prune the remaining bands.
    """
    queries = corpus.saved(_prepare_vectors(queries), "queries")
    # Among duplicate vectors, only the k + 1 smallest ids can appear in any query's top k.
    eligible_df = top_n_per_group(
        _prepare_vectors(candidates), ["vector"], ["vec_id"], k + 1
    )
    sort_cols = [F.desc("norm"), "vec_id"]
    ranked_df, _ = with_cumulative_sums(eligible_df, sort_cols, {"position": F.lit(1)})
    band = F.floor((F.col("position") - 1) / band_rows)
    banded_df = corpus.saved(
        ranked_df.withColumn("band", band).drop("position"), "bands"
    )

    dim_df = (
        banded_df.select("vector")
        .union(queries.select("vector"))
        .agg(F.max(F.size("vector")))
    )
    basis = _Basis.fit(banded_df, dim_df.first()[0] or 1)
    num_blocks = max(1, ceil(queries.count() / block_rows))

    def search_bands(probes_df: DataFrame, bands: range) -> DataFrame:
        return _search_tiles(probes_df, banded_df, bands, num_blocks, basis, k)

    initial_probes_df = queries.withColumns({"band": F.lit(0), "bar": F.lit(-np.inf)})
    matches_df = corpus.saved(search_bands(initial_probes_df, range(1)), "first-band")

    max_norms = [
        norm for _, norm in sorted(banded_df.groupBy("band").max("norm").collect())
    ]
    if len(max_norms) > 1:
        threshold = F.when(F.count("*") == k, F.min("score")).otherwise(-np.inf)
        thresholds_df = matches_df.groupBy(F.col("query_id").alias("vec_id")).agg(
            threshold.alias("bar")
        )
        probes_df = (
            queries.join(thresholds_df, "vec_id", "left")
            .withColumn("bar", F.coalesce("bar", F.lit(-np.inf)))
            .select(
                "*",
                F.posexplode(array_literal(max_norms, "double")).alias(
                    "band", "longest"
                ),
            )
            .filter(F.col("band") > 0)
            .filter(
                F.col("norm") * F.col("longest") * (1 + BOUND_TOLERANCE) >= F.col("bar")
            )
        )
        max_band = probes_df.agg(F.max("band")).first()[0] or 0
        matches_df = matches_df.union(search_bands(probes_df, range(1, max_band + 1)))

    top_k_df = top_n_per_group(matches_df, ["query_id"], [F.desc("score"), "vec_id"], k)
    return top_k_df.select(
        "query_id", F.col("position").alias("rank"), "vec_id", "score"
    )


def _prepare_vectors(rows: DataFrame) -> DataFrame:
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    return (
        rows.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
        .filter(F.col("vec_id").isNotNull() & F.forall("vector", F.isnotnull))
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
        .withColumn("norm", F.sqrt(squared_norm))
    )


def _to_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dimensions), np.int64)
    has_value = np.arange(dimensions) < vectors.value_lengths().to_numpy()[:, None]
    matrix[has_value] = vectors.flatten().to_numpy()
    return matrix


class _Basis(NamedTuple):
    """The candidates' right singular vectors. Partial inner products use the first ``head``."""

    rotation: np.ndarray
    head: int

    @classmethod
    def fit(cls, candidates_df: DataFrame, dimensions: int) -> "_Basis":
        def compute_gram_matrices(batches: Batches) -> Iterator[tuple[str, np.ndarray]]:
            for batch in batches:
                matrix = _to_matrix(batch["vector"], dimensions).astype(float)
                yield "gram", (matrix.T @ matrix).ravel()

        gram = sum_vectors(
            candidates_df.select("vector"), compute_gram_matrices, dimensions**2
        )["gram"]
        rotation, energy, _ = np.linalg.svd(gram.reshape(dimensions, dimensions))
        return cls(
            rotation,
            1 + int(np.searchsorted(energy.cumsum(), HEAD_ENERGY * energy.sum())),
        )

    def bounding(self, matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return reduced vectors that upper-bound the rows' inner products, and the row norms."""
        rotated = matrix @ self.rotation
        norms = np.linalg.norm(rotated, axis=1)
        tail_norms = np.linalg.norm(rotated[:, self.head :], axis=1)
        return (
            np.column_stack(
                [rotated[:, : self.head], tail_norms, BOUND_TOLERANCE**0.5 * norms]
            ),
            norms,
        )


def _search_tiles(
    probes_df: DataFrame,
    banded_df: DataFrame,
    bands: range,
    num_blocks: int,
    basis: _Basis,
    k: int,
) -> DataFrame:
    """Return the top ``k`` candidates per query and band that meet the score threshold ``bar``."""
    dimensions = len(basis.rotation)

    def search_tile(_: int, batches: Batches) -> Iterator[Columns]:
        tile = pa.concat_batches(list(batches))
        num_candidates = tile["bar"].null_count
        ids = tile["vec_id"].to_numpy()
        matrix = _to_matrix(tile["vector"], dimensions)
        if num_candidates < tile.num_rows:
            yield _scan(
                ids,
                matrix,
                num_candidates,
                tile["bar"][num_candidates:].to_numpy().copy(),
                basis,
                k,
            )

    columns = ["vec_id", "vector", "norm", "bar"]
    tile = (F.col("band") * num_blocks + F.col("block")).alias("tile")
    queries_df = probes_df.withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks))
    )
    candidates_df = banded_df.filter(
        F.col("band").between(bands.start, bands.stop - 1)
    ).withColumns(
        {
            "block": F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1))),
            "bar": F.lit(None),
        }
    )
    return map_groups(
        queries_df.select(tile, *columns).union(candidates_df.select(tile, *columns)),
        "tile",
        len(bands) * num_blocks,
        [F.col("bar").isNotNull(), F.desc("norm"), "vec_id"],
        search_tile,
        "query_id long, vec_id long, score long",
    )


def _scan(
    ids: np.ndarray,
    matrix: np.ndarray,
    num_candidates: int,
    thresholds: np.ndarray,
    basis: _Basis,
    k: int,
) -> Columns:
    """Find each query's top ``k`` candidates within one tile.

    The first ``num_candidates`` rows are candidates sorted by descending norm; the rest are queries.
    """
    bound_vectors, norms = basis.bounding(matrix)
    active = np.arange(num_candidates, len(ids))
    thresholds = np.append(np.zeros(num_candidates), thresholds)
    top_k = np.empty((3, 0), np.int64)
    start = 0
    while start < num_candidates and len(active):
        active = active[
            norms[active] * norms[start] * (1 + BOUND_TOLERANCE) >= thresholds[active]
        ]
        # Start with small batches, while the thresholds are still too low to prune much.
        end = min(num_candidates, start + min(CANDIDATES_PER_STEP, start + 2 * k))
        rows, columns = np.nonzero(
            bound_vectors[active] @ bound_vectors[start:end].T
            >= thresholds[active, None]
        )
        query_idx = active[rows]
        candidate_idx = start + columns
        scores = _exact_scores(
            matrix,
            query_idx,
            candidate_idx,
            norms[start] * norms[active].max(initial=0),
        )
        is_eligible = (scores >= thresholds[query_idx]) & (
            ids[query_idx] != ids[candidate_idx]
        )
        top_k = np.hstack(
            [top_k, np.stack([query_idx, ids[candidate_idx], scores])[:, is_eligible]]
        )

        top_k = top_k[:, np.lexsort([top_k[1], ~top_k[2], top_k[0]])]
        rank = np.arange(top_k.shape[1]) - np.searchsorted(top_k[0], top_k[0])
        thresholds[top_k[0, rank == k - 1]] = top_k[2, rank == k - 1]
        top_k, start = top_k[:, rank < k], end
    return ids[top_k[0]], top_k[1], top_k[2]


def _exact_scores(
    matrix: np.ndarray, a: np.ndarray, b: np.ndarray, largest: float
) -> np.ndarray:
    """Compute inner products of rows ``a`` and ``b``. ``largest`` must bound their magnitude."""
    scores = np.empty(len(a), np.int64)
    step = max(1, COMPONENTS_PER_STEP // matrix.shape[1])
    dtype = np.int64 if largest < INT64_INFO.max / 2 else object
    for start in range(0, len(a), step):
        left, right = (
            matrix[rows[start : start + step]].astype(dtype) for rows in (a, b)
        )
        scores[start : start + step] = (
            (left * right).sum(axis=1).clip(INT64_INFO.min, INT64_INFO.max)
        )
    return scores
