"""Tests for pre-tokenization and for encoding, editing, counting, storing and packing tokens."""

import sys
from itertools import pairwise, product
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoptrail.llm import packing, token_files
from shoptrail.llm.arrays import lengths_to_offsets
from shoptrail.llm.huffman import HuffmanCode, code_lengths
from shoptrail.llm.pieces import PieceCache, read_vocabulary
from shoptrail.llm.prefix_bpe import BytePairCodec, Vocabulary
from shoptrail.llm.token_counts import TokenCounter, count_tokens
from shoptrail.llm.tokenizer import DocumentTokenizer
from tests.llm import odd, plain
from tests.support import make_df, session_with, collect_sorted

BPE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
DOCS_SCHEMA = "doc_id long, text string"

fragments = [*" \n\t'sdlrea1.=é́　\x1cΣ語", "'ll", "  ", "the", "aaa", "<|endoftext|>"]
edge_case_texts = st.lists(st.sampled_from(fragments), max_size=20).map("".join)
thorough_settings = settings(deadline=None, max_examples=300, database=None)


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary(read_vocabulary(BPE_RANKS_FILE))


@pytest.fixture(scope="module")
def tokenizer() -> DocumentTokenizer:
    return DocumentTokenizer("byte_bpe_50k.json", end_id=2)


@pytest.fixture(scope="module")
def counters() -> dict[str, TokenCounter]:
    return {
        name: TokenCounter(name) for name in ("word_bpe_49k.json", "byte_bpe_50k.json")
    }


def split_by_offsets(ids: np.ndarray, offsets: np.ndarray) -> list[list[int]]:
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@thorough_settings
@given(st.lists(edge_case_texts | st.text(max_size=10), min_size=1, max_size=5))
def test_token_ids_and_counts_match_reference_libraries(
    vocabulary, tokenizer, counters, texts
):
    batch = pa.array(["skipped", *texts])[1:]
    encode = plain.library_encoding(BPE_RANKS_FILE).encode_ordinary
    assert split_by_offsets(*vocabulary.encode(batch)) == list(map(encode, texts))
    assert split_by_offsets(*tokenizer(batch)) == [
        plain.token_ids(text) + [2] for text in texts
    ]
    for name, counter in counters.items():
        assert counter(batch).tolist() == [
            len(plain.token_ids(text, name)) for text in texts
        ]


def test_pretokenization_matches_reference_across_unicode_planes(vocabulary):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x34000, 5),
        *range(0x34000, sys.maxunicode, 997),
    ]
    text = "".join(f"{chr(code_point)}'s" for code_point in code_points)
    ids, _ = vocabulary.encode(pa.array([text]))
    assert ids.tolist() == plain.library_encoding(BPE_RANKS_FILE).encode_ordinary(text)


@thorough_settings
@given(edge_case_texts, st.integers(-3, 30), st.integers(-3, 30), edge_case_texts)
def test_incremental_edit_matches_full_table_rebuild(
    vocabulary, text, start, end, replacement
):
    table, _ = vocabulary.tables(pa.array([text]))
    edited_text, table = vocabulary.edit(text, table, start, end, replacement)
    assert table.tolist() == vocabulary.tables(pa.array([edited_text]))[0].tolist()


def test_edit_recomputes_only_nearby_bytes(vocabulary, monkeypatch):
    text = odd.generate_text(Random(1), 2000) + " " + "x" * 5000
    table, _ = vocabulary.tables(pa.array([text]))
    original_extend = vocabulary.extend
    recomputed_sizes = []

    def spy_extend(valid: list[int], piece: bytes) -> list[int]:
        recomputed_sizes.append(len(piece) - len(valid))
        return original_extend(valid, piece)

    monkeypatch.setattr(vocabulary, "extend", spy_extend)
    vocabulary.edit(text, table, len(text), len(text), "yz")
    assert recomputed_sizes == [2]
    vocabulary.edit(text, table, 3000, 3005, "new")
    assert sum(recomputed_sizes) < 30


def test_codec_edits_and_appends_text_in_dataframes(spark):
    codec = BytePairCodec(spark, BPE_RANKS_FILE)
    state_df = codec.editable(
        make_df(spark, [(1, "the old wor"), (None, None)], DOCS_SCHEMA)
    )
    state_df = codec.append(
        codec.edit(state_df, F.lit(4), F.lit(7), F.lit("new")), F.lit("ld's")
    )
    encode = plain.library_encoding(BPE_RANKS_FILE).encode_ordinary
    assert collect_sorted(codec.decode(state_df), "ids", "decoded") == sorted(
        (plain.as_bytes(encode(text)), text.encode())
        for text in ["the new world's", "newld's"]
    )


def test_decode_rejects_unknown_token_id(vocabulary):
    with pytest.raises(ValueError, match="not in the vocabulary"):
        vocabulary.decode(np.array([99_999], np.uint32), np.array([0, 1]))


def test_encodes_and_counts_rows_with_null_or_duplicate_ids(spark):
    docs_df = make_df(spark, [(None, "a b"), (1, None), (1, None)], DOCS_SCHEMA)
    expected = [(None, 2), (1, 0), (1, 0)]
    assert (
        collect_sorted(count_tokens(docs_df, "word_bpe_49k.json"), "doc_id", "n_tokens")
        == expected
    )
    assert (
        collect_sorted(
            BytePairCodec(spark, BPE_RANKS_FILE).encode(docs_df), "doc_id", "n_tokens"
        )
        == expected
    )


def test_piece_cache_evicts_least_recently_used():
    cache_misses = []
    cache = PieceCache(
        lambda missing: cache_misses.extend(missing) or missing,
        pa.large_binary(),
        capacity=2,
    )
    for pieces in ([b"a", b"b", b"a"], [b"c", b"a"], [b"b", b"c", b"a"]):
        assert cache(pa.array(pieces, pa.large_binary())).to_pylist() == pieces
    assert cache_misses == [b"a", b"b", b"c", b"b"]


@settings(deadline=None, max_examples=60, database=None)
@given(
    st.lists(st.sampled_from([1, 1, 2, 5, 40, 999]), min_size=1, max_size=6),
    st.integers(3, 4),
)
def test_length_limited_huffman_codes_are_optimal(counts, max_length):
    candidates = np.array(list(product(range(1, max_length + 1), repeat=len(counts))))
    decodable = candidates[(0.5**candidates).sum(axis=1) <= 1]
    lengths = code_lengths(np.array([0, *counts]), max_length)
    assert lengths[0] == 0 and lengths[1:].tolist() in decodable.tolist()
    assert lengths[1:] @ counts == (decodable @ counts).min()


def test_huffman_codes_are_canonical_and_blocks_decode_independently():
    code = HuffmanCode(np.array([2, 1, 3, 3]), block_size=2)
    streams = code.encode(np.array([1, 0, 2, 3, 1]), np.array([0, 5]))
    assert "".join(f"{byte:08b}" for byte in streams.data[:2]) == "0101101110000000"
    assert streams.checkpoints.tolist() == [0, 3, 9]
    second_block = streams._replace(
        checkpoints=np.array([3]), block_offsets=np.array([0, 1])
    )
    assert code.decode(second_block, np.array([2])).tolist() == [2, 3]


@pytest.mark.parametrize("symbols", [1, 2, 40])
def test_sequences_round_trip_with_max_length_codes(symbols):
    rng = np.random.default_rng(symbols)
    code = HuffmanCode(code_lengths(2 ** np.arange(symbols), 24), block_size=7)
    for _ in range(50):
        sizes = rng.integers(1, 30, rng.integers(1, 5))
        ids = rng.integers(0, symbols, sizes.sum())
        assert (
            code.decode(code.encode(ids, lengths_to_offsets(sizes)), sizes).tolist()
            == ids.tolist()
        )


def test_token_files_are_globally_sorted_by_doc_id(spark, tokenizer, tmp_path):
    session = session_with(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    rng, path = Random(3), tmp_path / "tokens"
    rows = [
        (None, None),
        (-1, "a"),
        (-1, "a"),
        *((n, odd.generate_text(rng, n)) for n in range(200)),
    ]
    docs_df = make_df(session, rows[::-1], DOCS_SCHEMA)
    token_files.write_tokens(docs_df, str(path), tokenizer, block_tokens=16)

    part_files = sorted(path.glob("streams/*.parquet"))
    stored = pa.concat_tables(map(pq.read_table, part_files)).to_pydict()
    assert len(part_files) > 1 and stored["doc_id"] == [doc_id for doc_id, _ in rows]
    assert stored["start"] == lengths_to_offsets(stored["n_tokens"])[:-1].tolist()
    assert sum(map(len, stored["bits"])) < sum(stored["n_tokens"])
    last_doc_df = token_files.read_tokens(session, str(path), F.col("doc_id") == 199)
    assert collect_sorted(last_doc_df, "ids") == [
        (plain.as_bytes(plain.token_ids(rows[-1][1]) + [2]),)
    ]


@pytest.mark.parametrize("rule", ["norm", "dot"])
@pytest.mark.parametrize("capacity", [(64, 99, 4096), (64, 3, 4096), (64, 99, 900)])
def test_best_fit_respects_all_limits_and_nearly_saturates_the_tightest(rule, capacity):
    lengths = -np.sort(-np.random.default_rng(5).integers(1, 31, 3000))
    sequence_ids, _ = packing.best_fit(lengths, packing.SequenceLimits(*capacity), rule)
    utilization = (
        np.array([np.bincount(sequence_ids, lengths**power) for power in (1, 0, 2)]).T
        / capacity
    )
    assert utilization.max() <= 1
    assert utilization.mean(axis=0).max() > 0.9


def test_packed_sequences_contain_each_document_once(spark, tokenizer):
    texts = {doc_id: odd.generate_text(Random(doc_id), doc_id) for doc_id in range(20)}
    docs_df = make_df(
        spark, [*texts.items(), *texts.items(), (None, "lost")], DOCS_SCHEMA
    )
    limits = packing.SequenceLimits(tokens=32, documents=4, attention=400)
    packed_df = packing.pack_pieces(
        packing.chunk_documents(docs_df, tokenizer, limits), limits, shard_pieces=12
    )
    tokens_by_doc = {doc_id: [] for doc_id in texts}
    for _, doc_ids, lengths, ids in packing.build_sequences(packed_df).collect():
        assert (
            len(ids) == 4 * sum(lengths) <= 4 * 32 and np.dot(lengths, lengths) <= 400
        )
        for doc_id, chunk in zip(
            doc_ids,
            split_by_offsets(np.frombuffer(ids, "<u4"), lengths_to_offsets(lengths)),
        ):
            tokens_by_doc[doc_id] += chunk
    for doc_id, text in texts.items():
        assert sorted(tokens_by_doc[doc_id]) == sorted(plain.token_ids(text) + [2])
