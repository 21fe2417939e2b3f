"""CLI commands for the corpus jobs. Each reads Parquet tables and writes a new Parquet folder."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from reelmart.llm import (
    chat,
    decontamination,
    licences,
    line_dedup,
    near_dedup,
    packing,
    sharding,
)
from reelmart.llm.learning import sample_labelled_documents
from reelmart.llm.minhash import MinHash
from reelmart.llm.quality import QualityModel, fit_quality_model
from reelmart.llm.top_k import top_inner_products
from reelmart.llm.toxicity import ToxicityModel, fit_toxicity_model
from reelmart.llm.word_vectors import train_word_vectors


def train_quality(spark: SparkSession, documents: str, labels: str, model: str) -> None:
    """Train word vectors on all documents and a quality classifier on the labelled ones."""
    texts = spark.read.parquet(documents).select("doc_id", "text")
    examples = sample_labelled_documents(
        texts, spark.read.parquet(labels).select("doc_id", "quality")
    )
    fit_quality_model(examples, train_word_vectors(texts), label_col="quality").save(
        spark, model
    )


def score_quality(spark: SparkSession, documents: str, model: str, output: str) -> None:
    """Score each document with its probability of being high quality."""
    scored = QualityModel.load(spark, model).score(
        spark.read.parquet(documents), name="quality"
    )
    scored.write.parquet(output)


def train_toxicity(
    spark: SparkSession, confirmed: str, documents: str, prior: float, model: str
) -> None:
    """Train a toxicity classifier on confirmed toxic texts and unlabelled documents."""
    fitted = fit_toxicity_model(
        spark.read.parquet(confirmed), spark.read.parquet(documents), prior
    )
    fitted.save(spark, model)


def score_toxicity(
    spark: SparkSession, documents: str, model: str, output: str
) -> None:
    """Score each document with its probability of being toxic."""
    scored = ToxicityModel.load(spark, model).score(
        spark.read.parquet(documents), name="toxicity"
    )
    scored.write.parquet(output)


def scan_licences(spark: SparkSession, documents: str, output: str) -> None:
    """Annotate each document with the licences it declares."""
    licences.scan_licences(spark.read.parquet(documents)).write.parquet(output)


def dedup_lines(
    spark: SparkSession, documents: str, output: str, similarity: float = 0.8
) -> None:
    """Remove exact and near-duplicate lines, keeping the first occurrence."""
    matching = line_dedup.LineMatching(min_similarity=similarity)
    line_dedup.dedup_lines(spark.read.parquet(documents), matching).write.parquet(
        output
    )


def dedup_documents(
    spark: SparkSession, documents: str, output: str, similarity: float = 0.75
) -> None:
    """Deduplicate documents, keeping one from each cluster of near-duplicates."""
    deduped = near_dedup.drop_near_duplicates(
        spark.read.parquet(documents), MinHash(similarity)
    )
    deduped.write.parquet(output)


def mark_contamination(
    spark: SparkSession, documents: str, benchmark: str, output: str, window: int = 13
) -> None:
    """Annotate each document with its benchmark overlap and the matching item ids."""
    tables = spark.read.parquet(documents), spark.read.parquet(benchmark)
    decontamination.mark_contamination(*tables, window).write.parquet(output)


def pack(
    spark: SparkSession,
    documents: str,
    output: str,
    tiers: Sequence[int] = packing.PackingPlan.tiers,
    devices: int = packing.PackingPlan.devices,
    end_id: int = packing.PackingPlan.end_id,
    tokenizer: str | None = None,
) -> None:
    """Tokenize the documents and pack them into training sequences, grouped into steps."""
    plan = packing.PackingPlan(tuple(tiers), devices, end_id)
    chunks = packing.pack_documents(spark.read.parquet(documents), plan, tokenizer)
    packing.assemble_sequences(chunks).write.parquet(output)


def shard(
    spark: SparkSession, documents: str, output: str, weights: Sequence[float]
) -> None:
    """Shard the documents by rendezvous hashing of their ids, writing one folder per shard."""
    sharded = sharding.assign_shards(
        spark.read.parquet(documents), dict(enumerate(weights))
    )
    sharding.write_shards(sharded, output)


def format_chats(
    spark: SparkSession, conversations: str, output: str, tokenizer: str | None = None
) -> None:
    """Write each conversation as token ids with a loss mask."""
    turns = spark.read.parquet(conversations)
    chat.format_conversations(turns, tokenizer_path=tokenizer).write.parquet(output)


def search(
    spark: SparkSession, queries: str, candidates: str, output: str, k: int = 5
) -> None:
    """Find the top-k candidates by inner product for each query vector."""
    tables = spark.read.parquet(queries), spark.read.parquet(candidates)
    top_inner_products(*tables, k).write.parquet(output)
