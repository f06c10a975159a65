"""Tests for language profiles, importance resampling and vector search on synthetic data."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from shoptrail.llm import quality, search
from shoptrail.llm.language import (
    COMMON_WEIGHT,
    LanguageModel,
    build_profiles,
    extract_trigrams,
)
from tests.llm import odd
from tests.support import make_df, collect_sorted

DOCS_SCHEMA = "doc_id long, text string"
VECTORS_SCHEMA = "vec_id long, vector array<long>"


def test_identifies_languages_by_character_order_in_any_script(spark):
    rng = Random(1)
    syllables_by_lang = {
        "one": "ab cd ef",
        "two": "ba dc fe",
        "greek": "λο γω σι",
        "han": "日本 語 文字",
    }
    rows = [
        (lang, odd.generate_text(rng, 50, syllables))
        for lang, syllables in syllables_by_lang.items()
    ] * 3
    rows += [(None, "ab cd"), ("digits", "123"), ("nothing", None)]
    model = LanguageModel.fit(make_df(spark, rows, "lang string, text string"))
    assert model.languages == tuple(sorted(syllables_by_lang))

    unseen = [
        odd.generate_text(rng, 8, syllables).upper()
        for syllables in syllables_by_lang.values()
    ] + ["42!", None]
    predictions = model.predict(
        make_df(spark, [*enumerate(unseen), (None, ""), (None, "")], DOCS_SCHEMA)
    )
    assert [row[1] for row in collect_sorted(predictions)] == [
        "und",
        "und",
        *syllables_by_lang,
        "und",
        "und",
    ]


def test_profiles_are_additive_and_unrelated_trigrams_are_nearly_orthogonal():
    first, second = build_profiles(
        [extract_trigrams("abc"), extract_trigrams("cba")], 4096
    )
    assert abs(first @ second) < 0.1 * first @ first
    combined = tuple(
        map(np.concatenate, zip(extract_trigrams("abc"), extract_trigrams("cba")))
    )
    assert (build_profiles([combined], 4096)[0] == first + second).all()


def test_profile_is_independent_of_trigram_frequency_in_batch():
    rng = Random(5)
    han_text = "".join(chr(rng.randrange(0x4E00, 0x5E00)) for _ in range(700))
    trigram_bags = [
        extract_trigrams(text or "")
        for text in [han_text, odd.generate_text(rng, 300), *odd.EDGE_CASE_TEXTS]
    ]
    expected = np.vstack([build_profiles([bag], 256) for bag in trigram_bags])
    assert (build_profiles(trigram_bags, 256) == expected).all()
    assert (
        build_profiles(trigram_bags * COMMON_WEIGHT, 256)[: len(trigram_bags)]
        == expected
    ).all()


@pytest.mark.parametrize("step", [1, 2, 7, 100])
def test_trigrams_are_counted_across_chunk_boundaries(step):
    for text in ["", "x", " 12  A, b!!  ", odd.generate_text(Random(6), 200)]:
        assert dict(zip(*extract_trigrams(text, step))) == dict(
            zip(*extract_trigrams(text))
        )


def test_quality_filter_drops_corrupted_text_and_keeps_duplicated_clean_text(spark):
    rng = Random(2)
    clean_texts = [odd.generate_text(rng, 80) for _ in range(150)]
    # Synthetic text, deliberately corrupted for the test.
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", "$$$ "),
        lambda text: f"{text[:2]} " * 80,
    ]
    corrupted_texts = [
        corrupt(odd.generate_text(rng, 80)) for corrupt in corruptions * 8
    ]
    rows = list(
        enumerate(clean_texts + [clean_texts[-1]] * 100 + corrupted_texts + [None, " "])
    )
    labels = make_df(
        spark, [(n, 1) for n in range(60)] + [(260, None)], "doc_id long, quality int"
    )
    result = quality.select(
        make_df(spark, rows + rows[:2] + [(None, clean_texts[0])], DOCS_SCHEMA), labels
    )
    assert collect_sorted(result, "doc_id", "kept") == [
        (doc_id, doc_id < 250) for doc_id, _ in rows
    ]


def test_quality_filter_keeps_entire_clean_corpus(spark):
    rows = [(n, odd.generate_text(Random(n), 5 + n**2 // 10)) for n in range(200)]
    labels = make_df(
        spark, [(n, 1) for n in range(0, 200, 3)], "doc_id long, quality int"
    )
    assert (
        collect_sorted(
            quality.select(make_df(spark, rows, DOCS_SCHEMA), labels), "kept"
        )
        == [(True,)] * 200
    )


def test_quality_filter_keeps_nonblank_texts_without_positive_labels(spark):
    docs = make_df(spark, [(1, "a"), (2, "B!!"), (3, "")], DOCS_SCHEMA)
    result = quality.select(docs, make_df(spark, [], "doc_id long, quality int"))
    assert collect_sorted(result, "doc_id", "kept") == [
        (1, True),
        (2, True),
        (3, False),
    ]


@pytest.mark.parametrize("step", [1, 30, 10**6])
def test_features_are_independent_of_adjacent_texts_and_block_size(step):
    texts = [text or "" for text in odd.EDGE_CASE_TEXTS] + ["x", "x x", "x x y y y z"]
    batch_features, text_indices = map(
        np.hstack, zip(*quality.features(pa.array(texts), 1000, step))
    )
    for index, text in enumerate(texts):
        [(expected, _)] = quality.features(pa.array([text]), 1000)
        assert expected.shape == (quality.FEATURE_FAMILIES, len(text.encode().split()))
        assert (batch_features[:, text_indices == index] == expected).all()


def test_documents_are_sampled_in_proportion_to_weight(spark):
    weights = spark.range(100_000).selectExpr(
        "id AS doc_id", "0 AS variant", "ln(if(id % 2 = 0, 3, 1)) AS log_weight"
    )
    sampled = collect_sorted(
        quality.resample(weights, keep=2000).filter("kept"), "doc_id"
    )
    assert len(sampled) == 2000
    assert sum(doc_id % 2 == 0 for (doc_id,) in sampled) == pytest.approx(1500, abs=70)


def brute_force_top_k(vectors: np.ndarray, query_ids: range, k: int) -> list[tuple]:
    expected = []
    for query_id in query_ids:
        scores = enumerate((vectors @ vectors[query_id]).tolist())
        ranked = sorted(
            (-score, vec_id) for vec_id, score in scores if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return expected


@pytest.mark.parametrize("band_rows", [3, 100])
def test_top_k_matches_brute_force_across_bands_and_blocks(cluster_like, band_rows):
    rng = np.random.default_rng(3)
    vectors = rng.integers(-2, 3, (400, 5)) * rng.integers(0, 9, (400, 1))
    vectors[::3] = vectors[1]
    vectors_df = make_df(
        cluster_like, list(enumerate(vectors.tolist())), VECTORS_SCHEMA
    )
    result = search.top_inner_products(
        vectors_df.filter("vec_id % 10 = 0"), vectors_df, 4, band_rows, 15
    )
    assert collect_sorted(result) == brute_force_top_k(vectors, range(0, 400, 10), 4)


def test_bounds_prune_most_exact_score_computations(monkeypatch):
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(5020, 32)) * 0.8 ** np.arange(32) * 100).astype(
        np.int64
    )
    vectors[:5000] = vectors[np.argsort(-np.linalg.norm(vectors[:5000], axis=1))]
    exact_scores, scored = search._exact_scores, []
    monkeypatch.setattr(
        search,
        "_exact_scores",
        lambda *args: scored.extend(args[1]) or exact_scores(*args),
    )
    basis = search._Basis(np.eye(32), head=8)
    search._scan(np.arange(5020), vectors, 5000, np.full(20, -np.inf), basis, 5)
    assert len(scored) < 0.03 * 20 * 5000


def test_edge_case_vectors_have_defined_scores(spark):
    rows = [
        (0, [2**40, 1]),
        (1, [2**40]),
        (2, []),
        (3, [0, 5, 9]),
        (3, [0, 5, 9]),
        (4, [-(2**40)]),
    ]
    vectors = make_df(
        spark, rows + [(None, [1]), (5, None), (6, [None, 1])], VECTORS_SCHEMA
    )
    result = search.top_inner_products(vectors.filter("vec_id = 0"), vectors, k=9)
    assert [row[2:] for row in collect_sorted(result)] == [
        (1, 2**63 - 1),
        (3, 5),
        (2, 0),
        (4, -(2**63)),
    ]
