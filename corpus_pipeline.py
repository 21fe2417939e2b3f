"""From raw documents to packed training sequences: filter, deduplicate, decontaminate and pack.

Each stage takes a SparkSession, the previous stage's output, and the data directory, which also
contains ``labels`` and ``benchmark``. Every stage except the last preserves its input columns.

    spark-submit --py-files reelmart.zip corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.llm.decontamination import mark_contamination
from reelmart.llm.documents import with_results
from reelmart.llm.line_dedup import dedup_lines
from reelmart.llm.near_dedup import drop_near_duplicates
from reelmart.llm.packing import pack_documents
from reelmart.llm.queries import MIN_QUALITY, corpus_quality_model, read_corpus_table
from reelmart.operators.scratch import materialize, scratch_tables
from reelmart.session import build_session


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labeled documents and filter by ``MIN_QUALITY``.

    Each row is scored on its text, including null or empty text. If no document has a usable
    label, there is no training data and the input is returned unfiltered.
    """
    model = corpus_quality_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    if not model.examples:
        return docs
    return (
        model.score(_nest_row(docs))
        .filter(F.col("score") >= MIN_QUALITY)
        .select("row.*")
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and recompute ``n_chars``.

    Documents that lose all their words are dropped. Text that is null or has no words is left
    unchanged, and duplicate rows produce the same result.
    """
    is_modified = F.col("n_removed") > 0
    # Clear the text in the nested row so that only one copy of it is shuffled.
    nested_df = _nest_row(docs).withColumn(
        "row", F.col("row").withField("text", F.lit(""))
    )
    deduped_df = dedup_lines(nested_df).filter(~is_modified | (F.col("n_kept") > 0))
    n_chars = F.when(is_modified, F.length("text")).otherwise(F.col("row.n_chars"))
    return with_results(deduped_df, {"text": F.col("text"), "n_chars": n_chars})


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster.

    Text without words never counts as a duplicate. Keeps one row per ID and drops null IDs.
    """
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose overlap with benchmark items is 5% or more.

    Each row is evaluated on its own text. Rows whose text has no words are kept.
    """
    flagged_df = mark_contamination(
        _nest_row(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter(~F.col("contaminated")).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences and return segments with token IDs and their CRC32.

    Every row is packed. Null or empty text produces only the end-of-document token.
    """
    return pack_documents(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", keep_one_of_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filter_stages, (last_name, last_stage) = STAGES
    with scratch_tables(spark, "corpus") as checkpoint:
        for _, stage in filter_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir), last_name)


def _nest_row(docs: DataFrame) -> DataFrame:
    """Select ID and text, plus a ``row`` struct so operators cannot overwrite input columns."""
    return docs.select(F.struct("*").alias("row"), "doc_id", "text")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="folder with documents, labels and benchmark")
    parser.add_argument("output", help="new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.data).write.parquet(
        arguments.output
    )
