"""Tests for row selection and span removal by document ID, with and without a broadcast bitmap."""

import pytest

from shoptrail.llm import corpus
from shoptrail.llm.repeats import remove_repeats
from tests.support import CLUSTER_LIKE_CONF, make_df, session_with, collect_sorted

DOCS_SCHEMA = "doc_id long, text string, _page string"


@pytest.fixture(params=["1", "1000000"])
def any_limit(spark, request):
    return session_with(
        spark, {**CLUSTER_LIKE_CONF, "spark.shoptrail.filterBytes": request.param}
    )


def test_select_rows_by_key_returns_one_row_per_document(any_limit):
    expected = [
        (-1, "a", None),
        (2, None, "x"),
        (3, "b", "first"),
        (3, "c", "x"),
        (2**62, "d", "x"),
    ]
    excluded = [
        (None, "a", "x"),
        (3, "b", "second"),
        (3, "no", "x"),
        (4, "no", "x"),
    ] + expected[2:3] * 50
    docs = make_df(any_limit, excluded + expected, DOCS_SCHEMA)
    assert (
        collect_sorted(
            corpus.select_rows_by_key(
                docs, corpus.documents(docs).filter("text != 'no'")
            )
        )
        == expected
    )


def test_select_rows_by_key_avoids_shuffle_for_unique_ids(cluster_like):
    docs = cluster_like.range(0, 9000, 1, 3).selectExpr(
        "id AS doc_id", "string(id) AS text"
    )
    selected = corpus.select_rows_by_key(
        docs, corpus.documents(docs).filter("doc_id % 7 = 0")
    )
    assert collect_sorted(selected.selectExpr("doc_id", "spark_partition_id()")) == [
        (doc_id, doc_id // 3000) for doc_id in range(0, 9000, 7)
    ]


def test_removes_same_spans_from_duplicate_rows(any_limit):
    rows = [(1, "0123456789", "x"), (2, "untouched", "x")] + [
        (2, "<0123456789>", "x")
    ] * 40
    assert collect_sorted(
        remove_repeats(make_df(any_limit, rows, DOCS_SCHEMA), length=8),
        "doc_id",
        "kept",
    ) == [
        (1, b"0123456789"),
        *[(2, b"<>")] * 40,
        (2, b"untouched"),
    ]
