"""Test ML models on held-out data and against brute-force implementations."""

import re
from datetime import date
from pathlib import Path
from random import Random

import numpy as np
import pandas as pd
import pytest

from shoptrail.catalog import equivalent_sql
from shoptrail.models import embeddings, propensity, queries, recommendations, segments
from shoptrail.sources.tables import cleaned_events, table_path
from tests.support import (
    START,
    assert_same_rows,
    event,
    make_df,
    explain_plan,
    run_sql,
    collect_sorted,
)

DECEMBER = date(2019, 12, 1)


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - positives * (positives + 1) / 2
    return u_statistic / positives / (~labels).sum()


def log_loss(probabilities, labels: pd.Series) -> float:
    return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()


def test_session_model_beats_baselines_on_holdout(spark, shop_dir):
    scored = queries.session_purchase_model(spark, shop_dir).toArrow().to_pandas()
    sessions = run_sql(equivalent_sql(propensity.session_signals), shop_dir).to_pandas()
    base_rate = sessions.purchased[sessions.started_on < DECEMBER].mean()
    labels = scored.purchased
    assert area_under_curve(scored.probability, labels) > area_under_curve(
        scored.carts, labels
    )
    assert log_loss(scored.probability, labels) < 0.8 * log_loss(base_rate, labels)
    assert (
        scored.groupby(list(propensity.FEATURE_EVENT_TYPES)).probability.nunique() == 1
    ).all()


def test_session_features_stop_at_first_purchase(cluster_like, awkward_dir):
    scored = queries.session_purchase_model(cluster_like, awkward_dir).drop(
        "probability"
    )
    sessions = collect_sorted(
        run_sql(equivalent_sql(propensity.session_signals), awkward_dir)
    )
    assert collect_sorted(scored) == [
        (session_id, *rest) for session_id, day, *rest in sessions if day >= DECEMBER
    ]


def test_holdout_sessions_do_not_leak_into_training(spark):
    rows = [event(-1e6, user_session=session_id) for session_id in "abc"]
    rows += [event(0, "cart"), event(1, "purchase")]
    scored = propensity.score_sessions(make_df(spark, rows), START.date())
    assert collect_sorted(scored) == [("s", 0, 1, 0, True, 0.2)]


@pytest.mark.parametrize("data", ["shop_dir", "awkward_dir"])
def test_segments_converge_with_inertia_no_worse_than_view_quintiles(
    request, spark, data
):
    data_dir = request.getfixturevalue(data)
    result = queries.user_segments(spark, data_dir).toArrow()
    activity = run_sql(equivalent_sql(segments.user_activity), data_dir)
    assert collect_sorted(result.drop_columns("segment")) == collect_sorted(activity)
    users = result.to_pandas()
    features = np.log1p(users[segments.ACTIVITY_COLUMNS])

    def compute_inertia(labels: pd.Series) -> float:
        return (
            ((features - features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = features.groupby(users.segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    nearest = (
        ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    )
    assert (nearest == users.segment).mean() >= 0.98
    assert compute_inertia(users.segment) <= compute_inertia(
        5 * (users.views.rank(method="min") - 1) // len(users)
    )


@pytest.mark.parametrize("kinds", [1, 3])
def test_one_segment_per_profile_when_fewer_profiles_than_clusters(spark, kinds):
    rows = [
        event(user_id=f"{prefix}{profile}")
        for prefix in "ab"
        for profile in range(kinds)
        for _ in range(profile + 1)
    ]
    assignments = set(
        collect_sorted(segments.segment_users(make_df(spark, rows)), "segment", "views")
    )
    assert sorted(segment for segment, _ in assignments) == list(range(kinds))


def test_recommendations_approach_popularity_baseline_with_higher_coverage(
    spark, shop_dir
):
    events = pd.read_parquet(table_path(shop_dir, "cleaned_events"))
    interactions = events[events.event_type.isin(["view", "cart", "purchase"])]
    is_train = interactions.event_time.dt.date < DECEMBER
    history = interactions[is_train].groupby("user_id").product_id.agg(set)
    user_counts = interactions[is_train].groupby("product_id").user_id.nunique()
    ranked_products = sorted(
        user_counts.index, key=lambda product: (-user_counts[product], product)
    )
    baseline = {
        (user, product)
        for user, seen in history.items()
        for product in [product for product in ranked_products if product not in seen][
            :10
        ]
    }
    relevant = set(
        zip(interactions.user_id[~is_train], interactions.product_id[~is_train])
    )
    recommended = set(
        collect_sorted(
            queries.product_recommendations(spark, shop_dir), "user_id", "product_id"
        )
    )
    assert len(recommended) == len(baseline)
    assert not any(product in history[user] for user, product in recommended)
    assert len(recommended & relevant) >= 0.9 * len(baseline & relevant)
    assert len({pair[1] for pair in recommended}) >= 3 * len(
        {pair[1] for pair in baseline}
    )


def test_recommendations_match_brute_force_scoring(cluster_like, monkeypatch):
    monkeypatch.setattr(recommendations, "SLOTS_PER_PIECE", 4)
    rng = Random(8)
    categories = {
        f"p{n}": rng.choice(["", "shop", "big", "big", "big"]) for n in range(40)
    }
    ratings = {
        f"u{i}": {key: rng.randint(1, 3) for key in rng.sample(list(categories), size)}
        for i, size in enumerate([1, 1, 2, 3, 5, 8, 13, 25, 34, 40])
    }
    rows = [
        event(
            0,
            event_type,
            user_id=user,
            product_id=product,
            category_id=categories[product],
        )
        for user, products in ratings.items()
        for product, funnel_depth in products.items()
        for event_type in ["view", "cart", "purchase"][:funnel_depth] + ["view", None]
    ]
    popularity = pd.DataFrame(ratings).sum(axis=1)
    category_weight = popularity.groupby(categories).sum()
    prior = recommendations.PRIOR_WEIGHT / popularity.sum()
    expected = []
    for user, products in ratings.items():
        affinity = (
            pd.Series(products).groupby(categories).sum() / category_weight
        ).fillna(0)
        scores = {
            p: popularity[p] * (affinity[c] + prior) for p, c in categories.items()
        }
        ranked = sorted(
            set(scores) - set(products), key=lambda product: (-scores[product], product)
        )
        expected += [
            (user, n + 1, product, scores[product])
            for n, product in enumerate(ranked[:10])
        ]
    assert_same_rows(
        collect_sorted(recommendations.recommend(make_df(cluster_like, rows))), expected
    )


def test_similar_products_share_latent_family(spark):
    """Each session browses one product family, with random products and a best seller as noise."""
    rng, rows = Random(9), []
    for session in range(600):
        session_family = rng.choice("abcdef")
        for second in range(6):
            product_family = rng.choice([session_family] * 7 + [rng.choice("abcdef")])
            product = f"{product_family}{rng.randrange(8)}"
            product = "best seller" if rng.random() < 0.2 else product
            rows.append(event(second, product_id=product, user_session=str(session)))
    rows += [event(product_id="lonely")] * 2
    result = embeddings.similar_products(make_df(spark, rows)).toArrow().to_pandas()
    assert result.groupby("product_id").size().tolist() == [5] * 49
    assert (result.product_id != result.other_product_id).all()
    family_rows = result[result.product_id != "best seller"]
    assert (
        family_rows.product_id.str[:-1] == family_rows.other_product_id.str[:-1]
    ).mean() > 0.95


def test_similar_products_have_high_recall_against_exact_knn(spark, shop_dir):
    events = cleaned_events(spark, shop_dir)
    vectors_pdf = (
        embeddings.product_vectors(embeddings.view_contexts(events))
        .toArrow()
        .to_pandas()
    )
    vectors = pd.DataFrame(np.stack(vectors_pdf.vector), vectors_pdf.product_id)
    cosines = vectors @ vectors.T
    expected = {(a, b) for a in cosines for b in cosines[a].drop(a).nlargest(5).index}
    actual = {
        (a, b): cosine
        for a, _, b, cosine in collect_sorted(embeddings.similar_products(events))
    }
    assert len(actual.keys() & expected) >= 0.9 * len(expected)
    assert all(abs(cosine - cosines.at[pair]) < 1e-5 for pair, cosine in actual.items())


def test_ann_search_has_high_recall_on_thousands_of_products(spark, shop_dir):
    events = cleaned_events(spark, str(Path(shop_dir).with_name("sf0.1")))
    vectors_pdf = (
        embeddings.product_vectors(embeddings.view_contexts(events))
        .toArrow()
        .to_pandas()
    )
    vectors = np.stack(vectors_pdf.vector)
    product_ids = vectors_pdf.product_id.to_numpy()
    cosines = vectors @ vectors.T - 2 * np.eye(len(product_ids), dtype=np.float32)
    top_k = np.argpartition(-cosines, 5)[:, :5]
    expected = {
        (product, other)
        for product, others in zip(product_ids, product_ids[top_k])
        for other in others
    }
    actual = set(
        collect_sorted(embeddings.similar_products(events), *embeddings.PAIR_KEY)
    )
    assert len(product_ids) > 3000
    assert len(actual & expected) >= 0.97 * len(expected)


def random_views(num_products: int) -> list[dict]:
    rng = Random(4)
    return [
        event(
            second,
            product_id=str(rng.randrange(num_products)),
            user_session=str(session),
        )
        for session in range(num_products)
        for second in range(4)
    ]


def test_ann_search_does_not_shuffle_vectors_with_candidate_pairs(
    cluster_like, monkeypatch
):
    original_scratch_table = embeddings.scratch_table
    plans = []

    def record_plan(df, purpose):
        plans.append(explain_plan(df))
        return original_scratch_table(df, purpose)

    monkeypatch.setattr(embeddings, "scratch_table", record_plan)
    embeddings.similar_products(make_df(cluster_like, random_views(15)))
    shuffle_inputs = re.findall(r"\) Exchange\nInput.*", "\n".join(plans))
    assert shuffle_inputs
    assert not [
        columns
        for columns in shuffle_inputs
        if re.search(r"\b(vector|other)#", columns)
    ]


def test_incremental_neighbour_update_matches_full_rewrite(spark, monkeypatch):
    events = make_df(spark, random_views(150))
    monkeypatch.setattr(embeddings, "BUSY_SHARE", 0)
    full_rewrite = collect_sorted(
        embeddings.similar_products(events, limit=4, breadth=4)
    )
    monkeypatch.setattr(embeddings, "BUSY_SHARE", 4)
    assert (
        collect_sorted(embeddings.similar_products(events, limit=4, breadth=4))
        == full_rewrite
    )


def test_products_with_shared_context_are_similar_without_co_views(spark):
    rows = [
        event(second, product_id=product, user_session=substitute)
        for substitute in ("", "twin")
        for second, product in enumerate(["before", substitute, "after"])
    ]
    nearest = embeddings.similar_products(make_df(spark, rows)).where("position = 1")
    assert ("", "twin") in collect_sorted(nearest, *embeddings.PAIR_KEY)


def test_similar_products_predict_next_view_in_holdout_month(spark, shop_dir):
    events = cleaned_events(spark, shop_dir)
    pair_key = ["product_id", "other_product_id"]
    predicted = set(
        collect_sorted(
            embeddings.similar_products(events.where("month < 12")), *pair_key
        )
    )
    holdout = {
        row[:2]
        for row in collect_sorted(embeddings.view_contexts(events.where("month = 12")))
    }
    products = {product for product, _ in predicted}
    random_baseline = len(holdout) / len(products) ** 2
    assert len(predicted & holdout) / len(predicted) > 3 * random_baseline
