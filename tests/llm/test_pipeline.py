"""Integration tests for the corpus pipeline stages. All texts and the email address are synthetic."""

import pytest
from pyspark.sql.functions import col, length

import corpus_pipeline
from tallydesk.llm.inputs import SCHEMAS
from tallydesk.llm.shuffles import materialize_and_release_shuffles
from tallydesk.session import create_literal_df
from tests.llm.corpus_data import (
    EDGE_CASE_TEXTS,
    generate_low_quality_text,
    generate_prose,
    add_conflicting_columns,
)

PASSAGE = generate_prose(60, 1000)
TEXTS = {
    **{
        i: (
            generate_prose(100 + i, i)
            if i % 3
            else generate_low_quality_text(100 + i, i)
        )
        for i in range(120)
    },
    200: generate_prose(101, 1),
    201: generate_prose(102, 2) + " Indeed.",
    202: f"{generate_prose(90, 202)} {PASSAGE}",
    203: f"{PASSAGE} {generate_prose(90, 203)}",
    204: f"{generate_prose(150, 204)} Ask made.up@example.com today.",
    205: PASSAGE,
}


def make_documents_df(spark, rows):
    return create_literal_df(
        spark,
        [(doc_id, text, None, "web", None) for doc_id, text in rows],
        SCHEMAS["documents"],
    )


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels_df = create_literal_df(
        spark,
        [(doc_id, int(doc_id % 3 > 0), 0) for doc_id in range(120)],
        SCHEMAS["labels"],
    )
    labels_df.write.parquet(f"{corpus_dir}/labels.parquet")
    make_documents_df(spark, TEXTS.items()).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    return str(corpus_dir)


def test_each_stage_transforms_previous_stage_output(spark, data_dir):
    docs_df = add_conflicting_columns(make_documents_df(spark, TEXTS.items()))
    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    expected = dict(TEXTS)
    changes_by_stage = [
        dict.fromkeys(range(0, 120, 3)),
        {200: None, 201: None},
        {203: generate_prose(90, 203), 205: None},
        {204: f"{generate_prose(150, 204)} Ask <EMAIL> today."},
    ]
    for (_, stage), changes in zip(cleaning_stages, changes_by_stage, strict=True):
        input_df, docs_df = docs_df, materialize_and_release_shuffles(
            stage(spark, docs_df, data_dir)
        )
        expected = {
            doc_id: text for doc_id, text in (expected | changes).items() if text
        }
        assert docs_df.dtypes == input_df.dtypes
        assert dict(docs_df.select("doc_id", "text").collect()) == expected
    assert docs_df.filter(~col("n_chars").eqNullSafe(length("text"))).isEmpty()
    assert sorted(
        chunk.doc_id for chunk in pack(spark, docs_df, data_dir).collect()
    ) == sorted(expected)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_do_not_drop_edge_case_rows_unexpectedly(spark, data_dir, name, stage):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_prose(50_000, 1)], 500),
        (None, "no id"),
        (600, "twice"),
        (600, "twice"),
    ]
    output_df = stage(
        spark, add_conflicting_columns(make_documents_df(spark, rows)), data_dir
    )
    per_doc_df = output_df.filter("start = 0") if name == "packing" else output_df
    ids = [row.doc_id for row in per_doc_df.collect()]
    assert 500 + len(EDGE_CASE_TEXTS) in ids
    assert name == "quality_classifier" or len(ids) == len(rows) - (
        name == "near_dedup"
    )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    for name in ("documents", "labels"):
        create_literal_df(spark, [], SCHEMAS[name]).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
