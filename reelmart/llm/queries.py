"""Queries that run the corpus operators with production settings on a data directory's tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.llm.decontamination import mark_contamination
from reelmart.llm.learning import sample_labelled_documents, filter_documents_by_id
from reelmart.llm.licences import scan_licences
from reelmart.llm.line_dedup import dedup_lines
from reelmart.llm.near_dedup import find_near_duplicate_groups
from reelmart.llm.packing import pack_documents
from reelmart.llm.quality import QualityModel, fit_quality_model
from reelmart.llm.sharding import assign_shards, shard_of
from reelmart.llm.top_k import top_inner_products
from reelmart.llm.toxicity import fit_toxicity_model
from reelmart.llm.word_vectors import train_word_vectors
from reelmart.sources.tables import get_table_path

MIN_QUALITY = 0.7
MIN_TOXICITY = 0.5
SHARDS = 40
RECORD_OVERHEAD_BYTES = 16


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into training sequences, replacing each piece's token ids with a checksum."""
    pieces_df = pack_documents(read_corpus_table(spark, data_dir, "documents"))
    placement_cols = [
        "doc_tokens",
        "sequence_id",
        "offset",
        "tier",
        "step_id",
        "device",
    ]
    return pieces_df.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), *placement_cols
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five other embeddings by inner product for every fiftieth embedding.

    Components are first floored to steps of 1/256. Vectors with non-finite components are excluded.
    """

    def quantise(component: Column) -> Column:
        value = component.cast("double")
        return F.when(F.abs(value) < float("inf"), F.floor(256 * value))

    embeddings_df = read_corpus_table(spark, data_dir, "embeddings")
    vectors_df = embeddings_df.select(
        "vec_id", F.transform("embedding", quantise).alias("vector")
    )
    return top_inner_products(
        vectors_df.filter(F.col("vec_id") % 50 == 0), vectors_df, k=5
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licences and the sentences they were extracted from."""
    scanned_df = scan_licences(read_corpus_table(spark, data_dir, "documents"))
    return scanned_df.select("doc_id", "licences", "licence_sentences", "n_unknown")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    deduplicated_df = dedup_lines(read_corpus_table(spark, data_dir, "documents"))
    return deduplicated_df.select("doc_id", "n_kept", "n_removed", "text")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the retained document."""
    return find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, holding out a fifth of them from training.

    The labels are used only to identify confirmed toxic texts and to estimate the class prior.
    """
    documents_df = read_corpus_table(spark, data_dir, "documents")
    held_out = _is_in_fold(0, folds=5)
    train_labels_df = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    is_toxic = F.col("toxic") == 1
    [prior] = train_labels_df.agg(
        (F.count_if(is_toxic) + 0.5) / (F.count("toxic") + 2)
    ).first()
    positives_df = filter_documents_by_id(
        documents_df, train_labels_df.filter(is_toxic)
    )
    model = fit_toxicity_model(positives_df, documents_df.filter(~held_out), prior)
    return _select_predictions(model.score(documents_df), held_out, MIN_TOXICITY)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of good quality, holding out a quarter of the labels."""
    documents_df = read_corpus_table(spark, data_dir, "documents")
    model = corpus_quality_model(
        documents_df, read_corpus_table(spark, data_dir, "labels")
    )
    return _select_predictions(
        model.score(documents_df), _is_quality_holdout(), MIN_QUALITY
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise how much of each document overlaps the benchmark and which items it matches."""
    tables = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return mark_contamination(*tables).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot for 40 equal shards, and its shard after adding one."""
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return assign_shards(
        read_corpus_table(spark, data_dir, "documents"), SHARDS
    ).select(
        "doc_id",
        (F.octet_length(text_bytes).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        shard_of(F.col("doc_id"), SHARDS + 1).alias("grown_shard"),
    )


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark``, ``embeddings`` or ``conversations``."""
    return spark.read.parquet(get_table_path(data_dir, name))


def corpus_quality_model(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Train word vectors on all documents and fit a quality classifier on the training labels."""
    train_labels_df = labels.filter(~_is_quality_holdout()).select("doc_id", "quality")
    examples_df = sample_labelled_documents(
        documents.select("doc_id", "text"), train_labels_df
    )
    return fit_quality_model(
        examples_df, train_word_vectors(documents), label_col="quality"
    )


def _is_in_fold(fold: int, folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def _is_quality_holdout() -> Column:
    return _is_in_fold(2, folds=4)


def _select_predictions(
    scored_df: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", predicted)
