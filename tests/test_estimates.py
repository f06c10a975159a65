"""Compare sketch estimates with exact results, using enough keys to reach estimation mode."""

import numpy as np
import pandas as pd
import pytest

from shoptrail.reports import estimates


@pytest.fixture(scope="module")
def rows() -> pd.DataFrame:
    rng, num_rows = np.random.default_rng(11), 150_000

    def make_skewed_ids(cardinality: int, hot_key: str) -> np.ndarray:
        uniform_ids = rng.integers(0, cardinality, num_rows).astype(str)
        return np.where(rng.random(num_rows) < 1 / 3, hot_key, uniform_ids)

    days = pd.to_datetime(
        ["2019-10-31", "2019-11-01", "2019-12-24", "2020-12-24"], utc=True
    )
    categories = rng.choice(
        ["a", "b", "", "é"], num_rows, p=[0.6, 0.39, 0.0099, 0.0001]
    )
    pdf = pd.DataFrame(
        {
            "event_time": rng.choice(days, num_rows, p=[0.5, 0.3, 0.1999, 0.0001]),
            "event_type": rng.choice(
                ["view", "cart", "purchase", "View", None], num_rows
            ),
            "product_id": rng.zipf(1.3, num_rows).astype(str),
            "brand": rng.choice(
                ["a", "A", "", None], num_rows, p=[0.69, 0.3, 0.003, 0.007]
            ),
            "price": np.round(rng.lognormal(3, 1, num_rows) - 2, 2),
            "user_id": make_skewed_ids(80_000, ""),
            "user_session": make_skewed_ids(200_000, "busy"),
            "category_level_1": categories,
        }
    )
    pdf.loc[0, ["event_time", "user_id"]] = [pd.Timestamp("1970-01-01", tz="UTC"), ""]
    pdf.loc[1, ["category_level_1", "user_id"]] = ["lonely", "nobody else"]
    return pdf


@pytest.fixture(scope="module")
def events(spark, rows, tmp_path_factory):
    path = tmp_path_factory.mktemp("estimates") / "events.parquet"
    rows.to_parquet(path, coerce_timestamps="us")
    return spark.read.parquet(str(path)).repartition(4)


def assert_near(estimate: int, exact: int, scale: int | None = None) -> None:
    assert abs(estimate - exact) <= 0.03 * (scale or exact)


def test_daily_reach(rows, events):
    rows_by_date = dict(list(rows.groupby(rows.event_time.dt.date)))
    result = estimates.daily_reach(events).collect()
    assert sorted(row.date_id for row in result) == sorted(rows_by_date)
    for row in result:
        day_rows = rows_by_date[row.date_id]
        assert row.events == len(day_rows)
        assert_near(row.users, day_rows.user_id.nunique())
        assert_near(row.sessions, day_rows.user_session.nunique())
        assert_near(row.products, day_rows.product_id.nunique())


def test_brand_reach(rows, events):
    months = rows.event_time.dt.date.map(lambda day: day.replace(day=1))
    audiences_df = estimates.brand_audiences(events.dropna(subset="brand"))
    result = estimates.brand_reach(audiences_df).collect()
    assert len(result) == rows.groupby([months, "brand"]).ngroups
    for row in result:
        brand_mask = rows.brand == row.brand
        assert_near(
            row.month_users,
            rows.user_id[brand_mask & (months == row.month_start)].nunique(),
        )
        assert_near(
            row.users_to_date,
            rows.user_id[brand_mask & (months <= row.month_start)].nunique(),
        )


def test_price_quantiles(rows, events):
    funnel_rows = rows[rows.event_type.isin(["view", "cart", "purchase"])]
    groups = funnel_rows.groupby(["category_level_1", "event_type"]).price
    result = estimates.price_quantiles(events).collect()
    assert len(result) == groups.ngroups
    for row in result:
        prices = groups.get_group((row.category_level_1, row.event_type))
        assert row.events == len(prices)
        for name, quantile in estimates.PRICE_QUANTILES.items():
            assert row[name] in prices.values
            assert (prices < row[name]).sum() <= (quantile + 0.005) * len(prices) + 1
            assert (prices <= row[name]).sum() >= (quantile - 0.005) * len(prices) - 1


def test_hot_keys(rows, events):
    columns = ["product_id", "brand", "user_id"]
    expected = {
        (column, value, count)
        for column in columns
        for value, count in rows[column].value_counts().items()
        if count >= 0.0045 * len(rows)
    }
    assert set(map(tuple, estimates.hot_keys(events, columns).collect())) == expected


def test_audience_overlap(rows, events):
    audiences = rows.groupby("category_level_1").user_id.agg(set)
    result = estimates.audience_overlap(events).collect()
    pairs = [(a, b) for a in audiences.index for b in audiences.index if a < b]
    assert sorted(row[:2] for row in result) == pairs
    for row in result:
        a, b = audiences[row.category_a], audiences[row.category_b]
        assert_near(row.either_users, len(a | b))
        assert_near(row.shared_users, len(a & b), scale=len(a | b))
