"""Tests for ``IdSet`` filtering with both the broadcast bitmap and join strategies."""

import pytest

from shoptrail.operators.bitmaps import IdSet
from tests.support import CLUSTER_LIKE_CONF, make_df, session_with, collect_sorted

MEMBERS = [-(2**63), -4097, -64, -1, 0, 63, 64, 4095, 2**40, 2**63 - 1]
NON_MEMBERS = [None, -4096, -65, -2, 1, 62, 127, 4096, 2**32, 2**40 + 64, 2**63 - 2]


@pytest.mark.parametrize(("limit", "is_small"), [(1 << 20, True), (600, False)])
def test_id_set_membership_is_exact_with_bitmap_or_join(spark, limit, is_small):
    session = session_with(
        spark, {**CLUSTER_LIKE_CONF, "spark.shoptrail.filterBytes": str(limit)}
    )
    id_set = IdSet(
        make_df(session, [(n,) for n in [*MEMBERS, 0, None]], "id long"), "id"
    )
    df = make_df(
        session, [("x", n) for n in MEMBERS * 2 + NON_MEMBERS], "name string, id long"
    )
    assert (id_set.is_small, id_set.is_empty) == (is_small, False)
    assert collect_sorted(id_set.inside(df)) == [("x", n) for n in sorted(MEMBERS * 2)]
    assert collect_sorted(id_set.outside(df)) == [("x", n) for n in NON_MEMBERS]


def test_empty_id_set_matches_no_rows(spark):
    empty_set = IdSet(spark.range(0), "id")
    assert empty_set.is_empty
    assert empty_set.inside(spark.range(3)).isEmpty()
    assert empty_set.outside(spark.range(3)).count() == 3
