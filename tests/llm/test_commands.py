"""End-to-end CLI tests for the corpus jobs."""

import shlex

import pytest

from reelmart.llm.__main__ import main
from tests.support import assert_rows_equal, create_df


@pytest.fixture
def run(spark, data_dir, tmp_path):
    """Run a CLI command and read its output. ``~`` expands to tmp_path and ``@`` to data_dir."""

    def run_command(command):
        assert (
            main(
                shlex.split(command.replace("~", str(tmp_path)).replace("@", data_dir))
            )
            == 0
        )
        return (
            spark.read.parquet(str(tmp_path / "out")) if "--output" in command else None
        )

    return run_command


@pytest.mark.parametrize(
    ("command", "condition"),
    [
        ("scan-licences", "array_contains(licences, 'MIT')"),
        ("dedup-lines", "n_removed > 0"),
        ("dedup-documents --similarity 0.9", "doc_id = 0"),
        ("mark-contamination --benchmark @/benchmark.parquet", "contaminated"),
        ("pack --tiers 64 256", "octet_length(ids) = 4 * 64"),
        ("shard --weights 1 3", "shard = 1 AND slot > 600"),
    ],
)
def test_document_job_output_has_matching_and_non_matching_rows(
    run, command, condition
):
    output_df = run(f"{command} --documents @/documents.parquet --output ~/out")
    assert 0 < output_df.filter(condition).count() < output_df.count()


@pytest.mark.parametrize(
    ("kind", "label"), [("quality", "quality"), ("toxicity", "toxic")]
)
def test_saved_model_scores_documents(spark, run, data_dir, tmp_path, kind, label):
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").selectExpr(
        "doc_id", f"{label} truth"
    )
    documents.join(labels.filter("truth = 1"), "doc_id").write.parquet(
        str(tmp_path / "confirmed")
    )
    options = {
        "quality": "--labels @/labels.parquet",
        "toxicity": "--confirmed ~/confirmed --prior 0.12",
    }
    run(f"train-{kind} --documents @/documents.parquet --model ~/model {options[kind]}")
    scored = run(
        f"score-{kind} --documents @/documents.parquet --model ~/model --output ~/out"
    )
    misclassified = scored.join(labels, "doc_id").filter(f"round({kind}) != truth")
    assert misclassified.count() < 0.03 * labels.count()


def test_format_chats_writes_aligned_input_ids_and_loss_mask(run):
    output_df = run(
        "format-chats --conversations @/conversations.parquet --output ~/out"
    )
    assert (
        output_df.filter("size(input_ids) = size(loss_mask)").count()
        == output_df.count()
        > 0
    )


def test_search_returns_top_k_matches(spark, run, tmp_path):
    vectors_df = create_df(
        spark, "vec_id long, vector array<int>", [(1, [1, 0]), (2, [2, 1]), (3, [0, 5])]
    )
    vectors_df.write.parquet(str(tmp_path / "vectors"))
    matches = run(
        "search --queries ~/vectors --candidates ~/vectors --k 1 --output ~/out"
    )
    assert_rows_equal(matches, [(1, 1, 2, 2), (2, 1, 3, 5), (3, 1, 2, 5)])
