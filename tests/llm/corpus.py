"""Synthetic text generators and sample table readers for the corpus tests."""

import os
from collections.abc import Iterable, Sequence
from random import Random

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelmart.llm import line_dedup
from reelmart.llm.tokenizer import DEFAULT_FILE
from tests.support import create_df

CORPUS_TABLES = ("documents", "labels", "benchmark", "embeddings", "conversations")

# Internal and output column names used by the operators, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row doc id node lines words bucket pool size score shard slot place part count kept n_words "
    "n_removed licences vector_id draw features a.b"
).split()


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_df(spark, "doc_id long, text string", rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def generate_words(seed: int, length: int) -> list[str]:
    """Generate random words, with almost no overlap between different seeds."""
    rng = Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnop", k=rng.randint(4, 8)))
        for _ in range(length)
    ]


def replace_words(
    words: Sequence[str], positions: Iterable[int], marker: object = "x"
) -> str:
    """Join the words into a text, replacing those at the given positions."""
    replaced_positions = set(positions)
    return " ".join(
        f"z{marker}z{n}" if n in replaced_positions else word
        for n, word in enumerate(words)
    )


def generate_lines_with_shared_passage(count: int) -> list[str]:
    """Generate lines that share a passage but fall just below the similarity threshold."""
    passage = generate_words(0, count)
    unique_words = [
        [f"own{n}x{position}" for position in range(count // 4)] for n in range(count)
    ]
    return [" ".join([*unique_words[n], passage[n], *passage]) for n in range(count)]


def count_line_comparisons(monkeypatch: pytest.MonkeyPatch) -> list[int]:
    """Spy on line edit distance calls and return a list that records each call's pair count."""
    counts = []
    original_similar_pairs = line_dedup._similar_pairs

    def spy(pairs: DataFrame, *args: object) -> DataFrame:
        counts.append(pairs.count())
        return original_similar_pairs(pairs, *args)

    monkeypatch.setattr(line_dedup, "_similar_pairs", spy)
    return counts


def read_sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values(), strict=True))


def open_corpus(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in CORPUS_TABLES:
        connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def load_reference_tokenizer() -> Tokenizer:
    """Load the default vocabulary with its native library, Hugging Face ``tokenizers``."""
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def uses_python_execution(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(
        node in plan for node in ("EvalPython", "InArrow", "InPandas", "ExistingRDD")
    )
