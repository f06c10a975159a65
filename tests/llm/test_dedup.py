"""Tests for exact and near deduplication and the underlying fuse filters and BK-trees."""

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoptrail.llm import exact_dedup, simhash
from shoptrail.llm.bk_tree import Forest
from shoptrail.llm.exact_dedup import Snapshot, deduplicate, find_duplicates
from shoptrail.llm.fuse_filter import FuseFilter
from shoptrail.operators.graphs import connected_components
from tests.llm import plain
from tests.support import (
    CLUSTER_LIKE_CONF,
    make_df,
    explain_plan,
    session_with,
    collect_sorted,
)

DOCS_SCHEMA = "doc_id long, text string"


@pytest.mark.parametrize("size", [0, 1, 2, 3, 50, 100_000])
def test_fuse_filter_contains_all_keys_with_few_false_positives(size):
    fuse_filter = FuseFilter.build(np.tile(np.arange(-size, 0), 2))
    assert fuse_filter.contains(np.arange(-size, 0)).all()
    assert fuse_filter.contains(np.arange(200_000)).sum() < 20
    assert len(fuse_filter.table) < 1.2 * size + 100


def test_batch_is_deduplicated_against_all_snapshots(spark, tmp_path):
    batches = [
        [(1, "a"), (2, "a"), (3, None)],
        [(4, "a"), (5, "b")],
        [(6, "b"), (7, ""), (8, "c")],
    ]
    actual = []
    for batch_id, rows in enumerate(batches):
        batch = make_df(spark, rows, DOCS_SCHEMA)
        duplicates = find_duplicates(
            batch, [Snapshot(spark, f"{tmp_path}/{n}") for n in range(batch_id)]
        )
        snapshot = Snapshot.seal(batch, duplicates, f"{tmp_path}/{batch_id}")
        actual.append(collect_sorted(duplicates, "doc_id", "keep_id"))
    assert actual == [[(1, 2)], [(4, 2)], [(6, 5), (7, 3)]]
    assert collect_sorted(snapshot.texts, "doc_id") == [(8,)]
    assert snapshot.screen(spark.range(1000).toDF("digest")).count() < 3


def test_hash_collisions_are_resolved_by_byte_comparison(cluster_like, monkeypatch):
    monkeypatch.setattr(exact_dedup, "digest", lambda: F.length("text").cast("long"))
    rows = list(enumerate(["a", "b", "a", "A", "c", "b", "c", "d"]))
    docs = make_df(
        cluster_like, rows + rows[1:3] + [(None, "a"), (7, "e")], DOCS_SCHEMA
    )
    assert collect_sorted(
        deduplicate(docs, batches=3), "doc_id", "keep_id", "group_size"
    ) == [
        (0, 2, 2),
        (1, 5, 2),
        (2, 2, 2),
        (3, 3, 1),
        (4, 6, 2),
        (5, 5, 2),
        (6, 6, 2),
        (7, 7, 1),
        (7, 7, 1),
    ]


def near_duplicate_fingerprints(count: int) -> np.ndarray:
    """Generate distinct fingerprints, most within a small Hamming distance of an earlier one."""
    rng, fingerprints = Random(6), [0, 2**64 - 1]
    while len(fingerprints) < count:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.choice([1, 4, 5, 5, 32]))
        )
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    return np.array(list(dict.fromkeys(fingerprints)), np.uint64)


@pytest.mark.parametrize("radius", [0, 4, 64])
def test_bk_tree_radius_search_matches_brute_force(radius):
    values = near_duplicate_fingerprints(400)
    keys = values % 3
    forest = Forest.build(keys[keys > 0], values[keys > 0])
    hits = forest.search(keys, values, radius)
    actual = [
        pair
        for probes, nodes in hits
        for pair in zip(values[probes], forest.values[nodes])
    ]
    is_match = (np.bitwise_count(values[:, None] ^ values) <= radius) & (
        keys[:, None] == keys
    )
    assert sorted(actual) == sorted(
        zip(*(values[indices] for indices in np.nonzero(is_match & (keys > 0))))
    )


@pytest.mark.parametrize("count", [1, 10**8, 10**12])
def test_near_duplicates_share_a_bucket_at_any_corpus_size(count):
    masks = simhash.block_masks(count, 4)
    rng = Random(count)
    assert (
        count >> min((mask % 2**64).bit_count() for mask in masks)
        <= 2 * simhash.BUCKET_SIZE
    )
    for _ in range(500):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not mask & flip_mask for mask in masks)


@pytest.mark.parametrize(
    "settings", [{}, CLUSTER_LIKE_CONF], ids=["broadcast", "shuffled"]
)
def test_tiling_preserves_connected_components(spark, settings):
    fingerprints = near_duplicate_fingerprints(500).view(np.int64).tolist()
    fingerprints_df = make_df(
        session_with(spark, settings), list(zip(fingerprints)), "fingerprint long"
    )
    edges = simhash.find_spanning_edges(fingerprints_df, radius=4, tile_nodes=12)
    assert ("BroadcastExchange" in explain_plan(edges)) == (not settings)
    labels = dict(collect_sorted(connected_components(edges)))
    expected = plain.components({value: value for value in fingerprints}, 4)
    pairs = {(labels.get(value, value), expected[value]) for value in fingerprints}
    assert len(pairs) == len(dict(pairs)) == len(set(expected.values()))


def test_duplicate_rows_share_a_component(spark):
    rows = [(None, "a b"), (3, "A  b"), (3, "A  b"), (2, "a b"), (5, None), (4, " ")]
    components = simhash.find_near_duplicates(make_df(spark, rows, DOCS_SCHEMA))
    assert collect_sorted(components, "doc_id", "component_id") == [
        (2, 2),
        (3, 2),
        (3, 2),
        (4, 4),
        (5, 4),
    ]
