"""Tests for external suffix array construction and the substring deduplication that uses it."""

import tracemalloc
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail.llm import repeats, spill
from shoptrail.llm.induced_sort import suffix_array
from tests.llm import odd, plain
from tests.support import make_df, collect_sorted

phrases = st.lists(st.integers(1, 4), min_size=1, max_size=6)


@settings(deadline=None, max_examples=150, database=None)
@given(
    st.lists(st.tuples(phrases, st.integers(1, 12)), max_size=8),
    st.sampled_from([1, 3, 100]),
    st.sampled_from([2, 7, 64, 4096]),
)
def test_suffix_array_and_lcp_match_naive_sort(parts, max_lcp, block_size):
    text = [symbol for phrase, count in parts for symbol in phrase * count] + [0]
    suffixes = sorted((text[start:] for start in range(len(text) - 1)), reverse=True)
    expected = [
        [len(text) - len(suffix), min(max_lcp, len(commonprefix([previous, suffix])))]
        for previous, suffix in zip([[], *suffixes], suffixes)
    ]
    blocks = suffix_array(np.array(text, np.uint16), max_lcp, block_size)
    assert [row for rows in blocks for row in rows.tolist()] == expected


def test_peak_memory_stays_below_input_size():
    rng = np.random.default_rng(1)
    size = 1_500_000
    block_size = 2048
    text = spill.concat_with_spill(
        [rng.integers(1, 30, size), np.zeros(1)], np.uint16, block_size
    )
    tracemalloc.start()
    total = sum(int(rows[:, 0].sum()) for rows in suffix_array(text, 100, block_size))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert total == size * (size - 1) // 2
    assert peak < text.nbytes


def test_spill_queue_drains_in_key_order_after_merging_runs():
    queue = spill.SpillQueue(16)
    keys = np.random.default_rng(2).integers(0, 300, (90, 40))
    for batch in keys:
        queue.push(batch, -batch)
    popped_keys, values = map(np.concatenate, zip(*queue.drain()))
    assert popped_keys.tolist() == (-values).tolist() == sorted(keys.ravel())


def run_repeat_removal(docs_df, min_length: int, **options) -> list[tuple]:
    result = repeats.remove_repeats(docs_df, min_length, **options).collect()
    return sorted((row.doc_id, list(map(tuple, row.spans)), row.kept) for row in result)


@pytest.mark.parametrize("length", [1, 24, 100])
def test_finds_all_matches_with_hot_anchors_and_small_blocks(
    cluster_like, monkeypatch, length
):
    monkeypatch.setattr(repeats, "HOT_SEGMENTS", 3)
    rng = Random(length)
    shared_text = odd.generate_text(rng, 40)[: length - 2]
    texts = [
        odd.generate_text(rng, 20, "a b")
        + shared_text
        + odd.generate_text(rng, 20, "a b")
        for _ in range(60)
    ]
    texts = dict(enumerate(texts + odd.EDGE_CASE_TEXTS))
    docs_df = make_df(
        cluster_like, list(texts.items()), "doc_id long, text string"
    ).repartition(3)
    expected = [
        (doc_id, *rest)
        for doc_id, rest in plain.remove_repeated_spans(texts, length).items()
    ]
    assert run_repeat_removal(docs_df, length, shard_bytes=4000, block=512) == expected


def test_duplicate_rows_count_as_one_document_and_null_ids_are_dropped(spark):
    text = odd.generate_text(Random(1), 60)
    rows = [(None, text), (1, text), (1, text), (1, "other"), (2, text), (2, text)]
    docs_df = make_df(spark, rows, "doc_id long, text string")
    assert collect_sorted(repeats.remove_repeats(docs_df), "doc_id", "n_removed") == [
        *[(1, 0)] * 3,
        *[(2, len(text))] * 2,
    ]
