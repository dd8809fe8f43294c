"""End-to-end tests of the queries and pipeline on the example corpus, plus pipeline edge cases."""

import hashlib
import zlib
from collections import Counter
from statistics import fmean

import pytest

import corpus_pipeline
from tests.llm.corpus import documents, make_text
from tests.support import assert_same_rows, read_rows, collect_rows, run_sql
from wattledger.llm import queries, queries_sql


def read_column_by_doc_id(data_dir, table, column):
    return {row["doc_id"]: row[column] for row in read_rows(data_dir, table)}


@pytest.mark.parametrize("name", ["near_duplicate_groups", "similar_vector_groups"])
def test_groups_match_all_pairs_sql_reference(spark, medium_dir, name):
    assert_same_rows(
        getattr(queries, name)(spark, medium_dir),
        run_sql(medium_dir, getattr(queries_sql, name.upper())),
    )


def test_language_id_has_high_held_out_accuracy_and_low_rejection_rate(
    spark, medium_dir
):
    langs = read_column_by_doc_id(medium_dir, "documents", "lang")
    rows = collect_rows(queries.language_predictions(spark, medium_dir))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1)
        for row in rows
    )
    assert (
        fmean(
            row["lang_pred"] == langs[row["doc_id"]] for row in rows if row["held_out"]
        )
        > 0.98
    )
    assert fmean(row["rejected"] for row in rows) < 0.01


def test_toxicity_held_out_recall_and_specificity_with_300_labels(spark, medium_dir):
    labels = read_column_by_doc_id(medium_dir, "labels", "toxic")
    rows = collect_rows(queries.toxicity_scores(spark, medium_dir))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        for row in rows
    )
    confusion = Counter(
        (labels.get(row["doc_id"]), row["predicted"]) for row in rows if row["held_out"]
    )
    assert (
        confusion[1, 1] > 2 * confusion[1, 0] and confusion[0, 0] > 19 * confusion[0, 1]
    )


def test_flags_all_verbatim_benchmark_matches(spark, medium_dir):
    items = [
        " ".join(row["text"].split()) for row in read_rows(medium_dir, "benchmark")
    ]
    texts = {
        doc_id: " ".join(text.split())
        for doc_id, text in read_column_by_doc_id(
            medium_dir, "documents", "text"
        ).items()
    }
    verbatim_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in queries.benchmark_contamination(spark, medium_dir)
        .where("contaminated")
        .collect()
    }
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) < 1.5 * len(verbatim_ids)
    )


def test_checksums_match_inputs(spark, small_dir):
    texts = {
        doc_id: text.encode()
        for doc_id, text in read_column_by_doc_id(
            small_dir, "documents", "text"
        ).items()
    }
    shards = queries.shuffled_shards(spark, small_dir).collect()
    assert sorted(row[:3] for row in shards) == [
        (doc_id, len(texts[doc_id]) + 1, zlib.crc32(texts[doc_id]))
        for doc_id in sorted(texts)
    ]
    page_digests = {
        row["page_id"]: hashlib.sha256(row["html"].encode()).hexdigest()
        for row in read_rows(small_dir, "pages")
    }
    assert (
        dict(
            queries.archived_pages(spark, small_dir)
            .select("page_id", "payload_digest")
            .collect()
        )
        == page_digests
    )


def test_pipeline_packs_clean_documents_without_truncation(spark, small_dir):
    segments = corpus_pipeline.run(spark, small_dir).collect()
    tokens_by_doc = Counter()
    for segment in segments:
        tokens_by_doc[segment.doc_id] += segment.length
    assert tokens_by_doc == {segment.doc_id: segment.doc_tokens for segment in segments}

    texts = read_column_by_doc_id(small_dir, "documents", "text")
    toxic_labels = read_column_by_doc_id(small_dir, "labels", "toxic")
    items = [row["text"] for row in read_rows(small_dir, "benchmark")]
    assert (
        len({texts[doc_id] for doc_id in tokens_by_doc})
        == len(tokens_by_doc)
        > 0.6 * len(texts)
    )
    assert not any(
        toxic_labels.get(doc_id) or any(item in texts[doc_id] for item in items)
        for doc_id in tokens_by_doc
    )


@pytest.mark.parametrize(
    ("rows", "packed"),
    [
        ([], []),
        (
            [
                (-1, None),
                (-2, ""),
                (None, "made up, no id"),
                *2 * [(-3, "made up twice", "en", "web")],
            ],
            [None, -3],
        ),
        (
            [
                (-5, make_text(60_000, 0)),
                (-4, make_text(60_000, 0)),
                (-7, "made up", "bb"),
                (-6, "made up", "aa"),
            ],
            [-5, -7],
        ),
    ],
)
def test_stages_handle_edge_cases_and_filters_preserve_schema(
    spark, small_dir, tmp_path, rows, packed
):
    docs = input_df = documents(spark, rows)
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        stage(spark, docs, small_dir).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
    assert Counter(
        segment.doc_id for segment in docs.collect() if segment.start == 0
    ) == Counter(packed)
