"""Near-duplicate detection using SimHash fingerprints and BK-trees.

When the 64 bits are split into blocks, two fingerprints within Hamming distance r differ in at most
r blocks. Each fingerprint is therefore bucketed by every combination of all but r blocks, and each
bucket gets a BK-tree that is probed only by its own members (Manku, Jain and Das Sarma, 2007). The
number of blocks grows with the corpus, which keeps the trees shallow without affecting results.
"""

from collections.abc import Iterable, Iterator
from itertools import combinations, islice, repeat
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shoptrail import settings
from shoptrail.functions.literals import array_literal
from shoptrail.llm import corpus
from shoptrail.llm.bk_tree import Forest
from shoptrail.llm.tasks import Batches, Columns, map_groups, map_partitions, map_slices
from shoptrail.operators.graphs import connected_components
from shoptrail.operators.joins import LookupTable, lookup_join

SEED = 42

# Target number of tree nodes per tile. Larger shards are split into multiple tiles.
NODES_PER_TILE = 8192

# Maximum mean bucket size before fingerprints are split into more blocks.
BUCKET_SIZE = 1024

# Shingles per bit-counting batch, small enough to avoid overflowing 16-bit counters.
SHINGLES_PER_BATCH = 1 << 15


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a text's SimHash: the bits set in more than half of its shingles' XXH64 hashes.

    The text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than
    ``shingle_words`` words forms a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shifted = [
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    ]
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(SEED))
    bit_votes = np.zeros(64, np.int64)
    while len(batch := np.fromiter(islice(hashes, SHINGLES_PER_BATCH), "<u8")):
        bits = np.unpackbits(batch.view(np.uint8), bitorder="little").reshape(-1, 64)
        bit_votes += bits.sum(axis=0, dtype=np.uint16) * np.int64(2) - len(batch)
    return int.from_bytes(
        np.packbits(bit_votes > 0, bitorder="little"), "little", signed=True
    )


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return ``(doc_id, variant, fingerprint)``, with the 64-bit SimHash stored as a long."""

    def fingerprint_batch(batch: pa.RecordBatch) -> Columns:
        hashes = [
            fingerprint(text, shingle_words) for text in batch["text"].to_pylist()
        ]
        return batch["doc_id"], batch["variant"], hashes

    texts_df = corpus.documents(docs).withColumn("text", F.col("text").cast("binary"))
    return map_slices(
        texts_df, fingerprint_batch, "doc_id long, variant int, fingerprint long"
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_nodes: int = NODES_PER_TILE,
) -> DataFrame:
    """Return ``(doc_id, variant, fingerprint, component_id)`` for every row with a non-null id.

    Fingerprints within Hamming distance ``max_distance`` share an edge, and each connected
    component is labelled with its smallest document id. Null, empty and blank texts get fingerprint
    0, which is matched like any other. Duplicate rows all get the same result.
    """
    hashes_df = corpus.saved(fingerprints(docs, shingle_words), "fingerprints")
    distinct_df = hashes_df.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id")
    )
    distinct_df = corpus.saved(distinct_df, "distinct-fingerprints")
    components_df = connected_components(
        find_spanning_edges(distinct_df, max_distance, tile_nodes)
    )
    members_df = distinct_df.join(
        components_df.toDF("fingerprint", "component"), "fingerprint", "left"
    )
    members_df = members_df.withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    members_df = corpus.saved(members_df, "components")
    min_ids_df = members_df.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    labels_df = lookup_join(members_df, min_ids_df, ["component"]).select(
        "fingerprint", "component_id"
    )
    return lookup_join(hashes_df, labels_df, ["fingerprint"]).select(
        *hashes_df.columns, "component_id"
    )


def find_spanning_edges(
    distinct_df: DataFrame, radius: int, tile_nodes: int = NODES_PER_TILE
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as the full similarity graph.

    The trees are broadcast if their measured size is small, and otherwise shuffle-joined to their
    probes by tile. Each search emits at most one edge per fingerprint, however dense the graph.
    """
    trees = LookupTable(
        _build_tiles(distinct_df, radius, tile_nodes), ["shard", "tile"]
    )
    # Each tile probes itself and the next half of its shard's tiles (wrapping) to cover all pairs.
    target_tiles = F.sequence("tile", F.col("tile") + F.floor(F.col("tiles") / 2))
    probes_df = trees.table.select(
        "shard",
        F.explode(F.transform(target_tiles, lambda tile: tile % F.col("tiles"))).alias(
            "tile"
        ),
        F.col("keys").alias("probe_keys"),
        F.col("values").alias("probe_values"),
    )
    if trees.is_small:
        probes_df = probes_df.repartition(
            settings.shuffle_partitions(distinct_df.sparkSession), *trees.keys
        )

    def search_trees(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for row in zip(*batch.columns):
                *node_arrays, keys, values = (
                    cell.values.to_numpy().view(np.uint64) for cell in row
                )
                forest = Forest(*node_arrays)
                hashes, vertex_ids = np.unique(
                    np.append(values, forest.values), return_inverse=True
                )
                matches = forest.search(keys, values, radius)
                edges = (
                    (vertex_ids[probe], vertex_ids[len(values) + node])
                    for probe, node in matches
                )
                roots = _label_components(len(hashes), edges)
                non_roots = np.flatnonzero(roots != np.arange(len(hashes)))
                yield hashes[non_roots].view(np.int64), hashes[roots[non_roots]].view(
                    np.int64
                )

    joined_df = trees.attach(probes_df, "inner").select(
        *Forest._fields, "probe_keys", "probe_values"
    )
    return map_partitions(joined_df, search_trees, "a long, b long").distinct()


def block_masks(num_fingerprints: int, radius: int) -> list[int]:
    """Return signed 64-bit masks such that fingerprints within ``radius`` match on at least one."""
    if not 0 <= radius < 32:
        raise ValueError("the distance must be between 0 and 31 bits")
    num_blocks = radius + 1
    while num_fingerprints > BUCKET_SIZE << 64 * (num_blocks - radius) // num_blocks:
        num_blocks += 1
    block_bits = [
        sum(1 << bit for bit in range(start, 64, num_blocks))
        for start in range(num_blocks)
    ]
    masks = [sum(subset) for subset in combinations(block_bits, num_blocks - radius)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _build_tiles(distinct_df: DataFrame, radius: int, tile_nodes: int) -> DataFrame:
    """Build one BK-tree per bucket, hashing buckets to shards and splitting hot shards into tiles."""
    num_fingerprints = distinct_df.count()
    masks = block_masks(num_fingerprints, radius)
    num_shards = max(1, ceil(2 * num_fingerprints * len(masks) / tile_nodes))
    bucket_key = F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask")))
    entries_df = distinct_df.select(
        "fingerprint", F.explode(array_literal(masks, "bigint")).alias("mask")
    ).select(
        "fingerprint",
        bucket_key.alias("key"),
        F.pmod(bucket_key, F.lit(num_shards)).alias("shard"),
    )
    tile_counts_df = entries_df.groupBy("shard").agg(
        F.ceil(F.count("*") / tile_nodes).alias("tiles")
    )
    tiled_df = (
        lookup_join(entries_df, tile_counts_df.filter(F.col("tiles") > 1), ["shard"])
        .fillna({"tiles": 1})
        .withColumn(
            "number",
            F.pmod(F.xxhash64("fingerprint"), "tiles") * num_shards + F.col("shard"),
        )
    )

    def build_tile(group_id: int, batches: Batches) -> Iterator[Columns]:
        tile = pa.concat_batches(list(batches))
        forest = Forest.build(
            *(tile[c].to_numpy().view(np.uint64) for c in ("key", "fingerprint"))
        )
        arrays = ([array.view(np.int64)] for array in forest)
        yield [group_id % num_shards], [group_id // num_shards], tile["tiles"][
            :1
        ], *arrays

    node_fields = ", ".join(f"{name} array<long>" for name in Forest._fields)
    schema = f"shard long, tile long, tiles long, {node_fields}"
    return map_groups(
        tiled_df, "number", num_shards, [F.xxhash64("fingerprint")], build_tile, schema
    )


def _label_components(
    num_vertices: int, edges: Iterable[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Label each vertex with the smallest id in its connected component, using union-find."""
    parents = np.arange(num_vertices)
    for a, b in edges:
        while (needs_union := parents[a] != parents[b]).any():
            a = parents[a[needs_union]]
            b = parents[b[needs_union]]
            np.minimum.at(parents, np.maximum(a, b), np.minimum(a, b))
            while (parents[parents] != parents).any():
                parents = parents[parents]
    return parents
