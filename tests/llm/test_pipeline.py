"""Per-stage and end-to-end tests of the corpus pipeline on edge-case documents."""

from concurrent.futures import ThreadPoolExecutor
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from shoptrail.sources.tables import table_path
from tests.llm import odd, plain
from tests.support import collect_sorted

STAGES = dict(corpus_pipeline.STAGES)

random = Random(7)
STORY, PASSAGE, OPENING = (
    odd.generate_text(random, num_words) for num_words in (3000, 60, 80)
)
CLEAN_DOCS = {doc_id: odd.generate_text(random, 80) for doc_id in range(100, 160)}
EDGE_CASE_DOCS = {
    1: STORY,
    2: STORY,
    3: STORY + " ta",
    4: f"{odd.generate_text(random, 80)} é{PASSAGE}é.",
    # The characters around PASSAGE share a UTF-8 byte with doc 4's, so the repeated span splits them.
    5: f"{OPENING} ©{PASSAGE}è.",
    # Synthetic text, deliberately corrupted for the test.
    6: odd.generate_text(random, 900).upper().replace(" ", "!! "),
    7: None,
    8: "",
}
ROWS = [
    *CLEAN_DOCS.items(),
    *EDGE_CASE_DOCS.items(),
    (100, CLEAN_DOCS[100]),
    (None, CLEAN_DOCS[101]),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    data_dir = str(tmp_path_factory.mktemp("planted"))
    labels = pa.table([range(100, 130), [1] * 30], schema=odd.LABELS_SCHEMA)
    pq.write_table(labels, table_path(data_dir, "labels"))
    pq.write_table(odd.documents(ROWS), table_path(data_dir, "documents"))
    return data_dir


@pytest.fixture(scope="module")
def alone(spark, folder) -> dict[str, pa.Table]:
    """Run each stage in isolation on the raw documents and return the outputs by stage name."""

    def run_stage(stage) -> pa.Table:
        session = spark.newSession()
        docs = session.read.parquet(table_path(folder, "documents"))
        return stage(session, docs, folder).toArrow()

    with ThreadPoolExecutor() as pool:
        return dict(zip(STAGES, pool.map(run_stage, STAGES.values())))


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [
        ("quality_classifier", {6, 7, 8}),
        ("exact_dedup", {1, 7}),
        ("simhash_near_dedup", {2, 3, 8}),
    ],
)
def test_filter_stage_drops_expected_rows_and_preserves_the_rest(alone, stage, dropped):
    expected = [
        row for row in (EDGE_CASE_DOCS | CLEAN_DOCS).items() if row[0] not in dropped
    ]
    assert alone[stage].schema.names == odd.DOCUMENTS_SCHEMA.names
    assert collect_sorted(alone[stage]) == collect_sorted(odd.documents(expected))


def test_span_removal_drops_partial_characters_and_updates_length(alone):
    result = alone["suffix_array_dedup"]
    assert result.schema.names == odd.DOCUMENTS_SCHEMA.names
    trimmed_texts = {2: "", 3: " ta", 5: f"{OPENING} ."}
    assert [
        row
        for row in collect_sorted(result, "doc_id", "text", "n_chars")
        if row[0] in trimmed_texts
    ] == [(doc_id, text, len(text)) for doc_id, text in trimmed_texts.items()]
    unchanged_docs = odd.documents(
        [row for row in ROWS if row[0] not in {None, *trimmed_texts}]
    )
    assert [
        row for row in collect_sorted(result) if row[0] not in trimmed_texts
    ] == collect_sorted(unchanged_docs)


def packed_ids(pieces) -> dict[int, bytes]:
    ids_by_doc = {}
    for doc_id, _, ids in collect_sorted(pieces, "doc_id", "piece", "ids"):
        ids_by_doc[doc_id] = ids_by_doc.get(doc_id, b"") + ids
    return ids_by_doc


def encode_texts(texts: dict[int, str | None]) -> dict[int, bytes]:
    return {
        doc_id: plain.as_bytes(plain.token_ids(text) + [2])
        for doc_id, text in texts.items()
    }


def test_every_document_is_packed_once(alone):
    assert packed_ids(alone["best_fit_packing"]) == encode_texts(
        EDGE_CASE_DOCS | CLEAN_DOCS
    )


def test_pipeline_applies_all_stages(spark, folder):
    expected = CLEAN_DOCS | {2: STORY, 4: EDGE_CASE_DOCS[4], 5: f"{OPENING} ."}
    assert packed_ids(corpus_pipeline.run(spark, folder)) == encode_texts(expected)


def test_empty_corpus_produces_no_sequences(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()
