"""Tests that the corpus pipeline applies each stage and retains clean documents."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reelmart.llm.queries import read_corpus_table
from tests.llm import corpus
from tests.support import assert_rows_equal, create_df, collect_tuples

STAGES = dict(corpus_pipeline.STAGES)
DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LONG_TEXT = " ".join(corpus.generate_words(0, 100_000))
# None of these IDs has a label in the sample tables.
EDGE_CASE_ROWS = [
    (-1, None, None, None, None),
    (-2, "", "en", "web", 0),
    (-3, "a line\nanother", "en", "web", 14),
    (-3, "a line\nanother", "en", "web", 14),
    (-4, f"a line\n{LONG_TEXT}", "en", None, 1),
    (None, "no id", None, "web", 5),
]
EXPECTED_IDS_BY_STAGE = {
    "quality_classifier": [-1, -2, -3, -3, -4, None],
    "line_dedup": [-1, -2, -3, -3, -4, None],
    "near_dedup": [-1, -2, -3, -4],
    "decontamination": [-1, -2, -3, -3, -4, None],
}


def test_drops_injected_bad_documents_and_packs_clean_documents(
    spark, data_dir, tmp_path
):
    texts = dict(corpus.read_sample_rows(data_dir, "documents", "doc_id", "text"))
    labels = dict(corpus.read_sample_rows(data_dir, "labels", "doc_id", "quality"))
    clean_doc_words = [
        texts[doc_id].split()[::-1]
        for doc_id in labels
        if labels[doc_id] and len(texts[doc_id]) > 4_000
    ]
    benchmark_text = max(
        (text for (text,) in corpus.read_sample_rows(data_dir, "benchmark", "text")),
        key=len,
    )
    injected_docs = {
        -9: " ".join(clean_doc_words[0]),
        -8: " ".join(clean_doc_words[0]),
        -7: "\n".join(
            " ".join(clean_doc_words[0][n : n + 200])
            for n in range(0, len(clean_doc_words[0]), 200)
        ),
        -6: " ".join(clean_doc_words[1][:200] + [benchmark_text]),
        -5: "buy " * 300,
    }
    injected_df = create_df(
        spark,
        DOCUMENT_SCHEMA,
        [(doc_id, text, "en", "web", 0) for doc_id, text in injected_docs.items()],
    )
    for name in ("documents", "labels", "benchmark"):
        df = read_corpus_table(spark, data_dir, name)
        df = df.union(injected_df) if name == "documents" else df
        df.write.parquet(str(tmp_path / f"{name}.parquet"))

    packed_ids = {
        row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    }
    assert packed_ids & set(injected_docs) == {-9}
    canonical_ids = {
        text: doc_id for doc_id, text in sorted(texts.items(), reverse=True)
    }.values()
    clean_ids = {doc_id for doc_id in canonical_ids if labels.get(doc_id) == 1}
    low_quality_ids = {doc_id for doc_id in labels if labels[doc_id] == 0}
    assert len(packed_ids & clean_ids) > 0.85 * len(clean_ids) and len(
        packed_ids & low_quality_ids
    ) < 0.05 * len(low_quality_ids)


@pytest.mark.parametrize("name", EXPECTED_IDS_BY_STAGE)
def test_filter_stage_handles_edge_cases_and_preserves_columns(spark, data_dir, name):
    docs_df = corpus.with_conflicting_columns(
        create_df(spark, DOCUMENT_SCHEMA, EDGE_CASE_ROWS)
    )
    result = STAGES[name](spark, docs_df, data_dir)
    assert result.dtypes == docs_df.dtypes
    passthrough_df = result.drop("text", "lang", "source", "n_chars")
    passthrough_values = ["mine"] * len(corpus.CONFLICTING_COLUMNS)
    assert_rows_equal(
        passthrough_df,
        [(doc_id, *passthrough_values) for doc_id in EXPECTED_IDS_BY_STAGE[name]],
    )


def test_quality_stage_classifies_edge_cases_alongside_labelled_rows(spark, data_dir):
    docs_df = read_corpus_table(spark, data_dir, "documents").union(
        create_df(spark, DOCUMENT_SCHEMA, EDGE_CASE_ROWS)
    )
    docs_df = corpus.with_conflicting_columns(docs_df)
    filtered_df = STAGES["quality_classifier"](spark, docs_df, data_dir)
    doc_ids = [
        doc_id
        for (doc_id,) in collect_tuples(
            filtered_df.filter(F.col("score") == "mine").select("doc_id")
        )
    ]
    assert filtered_df.dtypes == docs_df.dtypes and 800 < len(doc_ids) < 900
    assert doc_ids.count(-1) == doc_ids.count(-2) and doc_ids.count(-3) in (0, 2)


def test_line_dedup_stage_recomputes_n_chars_and_drops_emptied_documents(
    spark, data_dir
):
    rows = [
        (1, "old", "en", "a", 99),
        (2, "old\nnew!", "en", "a", 8),
        (3, "old\n\n", "en", "a", 5),
    ]
    result = STAGES["line_dedup"](
        spark, create_df(spark, DOCUMENT_SCHEMA, rows), data_dir
    )
    assert_rows_equal(result, [rows[0], (2, "new!", "en", "a", 4)])


def test_line_dedup_stage_clusters_truncated_duplicates_with_few_comparisons(
    spark, data_dir, monkeypatch
):
    comparison_counts = corpus.count_line_comparisons(monkeypatch)
    words = corpus.generate_words(0, 400)
    texts = [" ".join([*words[: 20 + n % 30], f"end{n}"]) for n in range(1200)]
    rows = [(doc_id, text, "en", "a", len(text)) for doc_id, text in enumerate(texts)]
    assert_rows_equal(
        STAGES["line_dedup"](spark, create_df(spark, DOCUMENT_SCHEMA, rows), data_dir),
        rows[:1],
    )
    assert sum(comparison_counts) < 40 * len(rows)


def test_packing_stage_handles_edge_cases(spark, data_dir):
    docs_df = corpus.with_conflicting_columns(
        create_df(spark, DOCUMENT_SCHEMA, EDGE_CASE_ROWS)
    )
    first_pieces_df = (
        STAGES["packing"](spark, docs_df, data_dir).filter("start = 0").select("doc_id")
    )
    assert_rows_equal(first_pieces_df, [row[:1] for row in EDGE_CASE_ROWS])


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_empty_input(spark, data_dir, name):
    assert_rows_equal(
        STAGES[name](spark, create_df(spark, DOCUMENT_SCHEMA, []), data_dir), []
    )
