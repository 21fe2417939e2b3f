"""Helpers to extract documents from a DataFrame and attach results, preserving other columns."""

from collections.abc import Callable, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.llm.words import chunk_slices

TextFunction = Callable[[pa.Array], pa.Array]


def key_documents(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Return each document's join key ``doc``, its ``text`` and the original ``row`` as a struct.

    The key is a struct of the ``id`` and a hash of the text. It is never null, and two rows share a
    key only if both fields match.
    """
    join_key = F.struct(
        F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash")
    )
    return documents.select(
        join_key.alias("doc"), F.col(text_col).alias("text"), F.struct("*").alias("row")
    )


def apply_text_udf(func: TextFunction, return_type: str, text: Column | str) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, in chunks of bounded size."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[chunk]) for chunk in chunk_slices(texts)])

    # The UDF is deterministic, but marking it nondeterministic stops Spark duplicating it in filters.
    return F.arrow_udf(apply, return_type).asNondeterministic()(text)


def with_results(df: DataFrame, results: Mapping[str, Column]) -> DataFrame:
    """Expand the ``row`` struct and append ``results``, overwriting fields with the same name."""
    columns = {name: F.col("row")[name] for name in df.schema["row"].dataType.names}
    by_lowercase_name = {
        name.lower(): value.alias(name)
        for name, value in [*columns.items(), *results.items()]
    }
    return df.select(*by_lowercase_name.values())
