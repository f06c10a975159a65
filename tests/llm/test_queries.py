"""Test each corpus query against a reference on realistic, edge-case and empty tables."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from hashlib import sha256
from itertools import accumulate, pairwise
from zlib import crc32

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shoptrail.catalog import equivalent_sql
from shoptrail.llm import queries
from shoptrail.sources.tables import table_path
from tests.llm import plain
from tests.support import (
    CLUSTER_LIKE_CONF,
    assert_same_table,
    session_with,
    collect_sorted,
)

SETTINGS = {
    "shop_dir": {},
    "odd_corpus": CLUSTER_LIKE_CONF,
    "blank_corpus": {},
    "empty_corpus": {},
}

pytestmark = pytest.mark.parametrize("data", SETTINGS)


@pytest.fixture(scope="module")
def running(request, spark) -> Iterator[dict[str, Future]]:
    """Run the selected tests' small queries concurrently. Tests must be named ``test_<query>``."""
    with ThreadPoolExecutor(4) as pool:
        futures = {}
        for item in (
            item for item in request.session.items if item.module is request.module
        ):
            query = getattr(queries, item.originalname.removeprefix("test_"))
            data = item.callspec.params["data"]
            arguments = (
                query,
                session_with(spark, SETTINGS[data]),
                request.getfixturevalue(data),
            )
            futures[item.name] = pool.submit(
                lambda func, *args: func(*args).toArrow(), *arguments
            )
        yield futures
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(request, running) -> pa.Table:
    return running[request.node.name].result()


@pytest.fixture
def tables(request, data) -> dict[str, pa.Table]:
    data_dir = request.getfixturevalue(data)
    names = ["documents", "labels", "embeddings"]
    return {name: pq.read_table(table_path(data_dir, name)) for name in names}


@pytest.fixture
def texts(tables) -> dict[int, str]:
    return {
        doc_id: text or ""
        for doc_id, text in collect_sorted(tables["documents"], "doc_id", "text")
    }


def digest(data: bytes) -> str:
    return sha256(data).hexdigest()


def run_equivalent_sql(query, tables: dict[str, pa.Table]) -> pa.Table:
    with duckdb.connect() as connection:
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(equivalent_sql(query)).to_arrow_table()


def test_repeated_passages(result, texts):
    sizes = {doc_id: len(text.encode()) for doc_id, text in texts.items()}
    assert collect_sorted(result) == [
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(deduped),
            len(spans),
            digest(deduped),
        )
        for doc_id, (spans, deduped) in plain.remove_repeated_spans(texts, 100).items()
    ]


def test_exact_copies(result, tables):
    assert_same_table(result, run_equivalent_sql(queries.exact_copies, tables))


def test_near_copies(result, texts):
    fingerprints = {doc_id: plain.simhash(text) for doc_id, text in texts.items()}
    clusters = plain.components(fingerprints, 4)
    assert collect_sorted(result) == [
        (doc_id, f"{fingerprints[doc_id]:016x}", clusters[doc_id]) for doc_id in texts
    ]


def test_byte_pair_encoding(result, texts):
    encode = plain.library_encoding("byte_bpe_multi_50k.tiktoken").encode_ordinary
    assert collect_sorted(result) == [
        (
            doc_id,
            len(ids := encode(text)),
            digest(plain.as_bytes(ids)),
            digest(text.encode()),
        )
        for doc_id, text in texts.items()
    ]


def test_stored_token_ids(result, texts):
    encoded = [plain.token_ids(text) + [0] for text in texts.values()]
    starts = accumulate(map(len, encoded), initial=0)
    assert collect_sorted(result) == [
        (doc_id, start, len(ids), crc32(plain.as_bytes(ids)))
        for doc_id, start, ids in zip(texts, starts, encoded)
    ]


def test_document_token_counts(result, texts):
    assert collect_sorted(result) == [
        (
            doc_id,
            len(text.encode()),
            n := len(plain.token_ids(text, "word_bpe_49k.json")),
            n > 2048,
        )
        for doc_id, text in texts.items()
    ]


def test_packed_sequences(result, texts):
    expected = []
    for doc_id, text in texts.items():
        ids = plain.token_ids(text) + [2]
        boundaries = [0, *range(len(ids) % 1024 or 1024, len(ids) + 1, 1024)]
        for chunk_index, (start, end) in enumerate(pairwise(boundaries)):
            checksum = crc32(plain.as_bytes(ids[start:end]))
            expected.append((doc_id, chunk_index, start, end - start, checksum))
    assert (
        collect_sorted(result, "doc_id", "piece", "start", "length", "ids_crc32")
        == expected
    )

    sequence_lengths = {}
    for sequence_id, offset, length in collect_sorted(
        result, "sequence_id", "offset", "length"
    ):
        assert (
            offset == sequence_lengths.get(sequence_id, 0) and offset + length <= 1024
        )
        sequence_lengths[sequence_id] = offset + length
    assert len(sequence_lengths) <= 1.005 * sum(sequence_lengths.values()) / 1024 + 2


def test_document_languages(result, tables, texts):
    labels = dict(collect_sorted(tables["documents"], "doc_id", "lang"))
    assert [doc_id for doc_id, *_ in collect_sorted(result)] == list(texts)
    is_correct = []
    for doc_id, held_out, language, score in collect_sorted(result):
        assert held_out == (crc32(str(doc_id).encode()) % 4 == 2)
        assert (language == "und") == (not any(map(str.isalpha, texts[doc_id])))
        assert 0 <= score <= 1
        if held_out and language != "und":
            is_correct.append(language == labels[doc_id])
    assert sum(is_correct) >= 0.99 * len(is_correct)


def test_quality_selection(result, tables, texts):
    is_selected = dict(collect_sorted(result, "doc_id", "kept"))
    assert list(is_selected) == list(texts)
    assert not any(
        is_selected[doc_id] for doc_id, text in texts.items() if not text.strip()
    )
    labels = collect_sorted(tables["labels"].drop_null(), "doc_id", "quality")
    is_correct = [
        is_selected[doc_id] == quality
        for doc_id, quality in labels
        if doc_id in is_selected
    ]
    assert sum(is_correct) >= 0.99 * len(is_correct)


def test_nearest_embeddings(result, tables):
    assert_same_table(result, run_equivalent_sql(queries.nearest_embeddings, tables))
