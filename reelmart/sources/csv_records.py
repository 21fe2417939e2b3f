"""Parse numbered lines into CSV records, in parallel even within a single file.

*Lines* have the columns ``file_id``, ``line_no`` and ``line``. *Records* have ``file_id``, the
``line_no`` of their first line and ``text``. Lines read from files also have a ``crlf`` flag that
marks CRLF line endings.
"""

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from reelmart.functions.csv_fields import (
    index_of,
    split_fields,
    to_integer,
    value_at,
    has_valid_quoting,
)
from reelmart.operators.joins import lookup
from reelmart.operators.scratch import materialize

LINES_PER_BLOCK = 50_000


def read_lines(
    spark: SparkSession, paths: list[str], count_turns: bool = False
) -> DataFrame:
    """Read text files as lines numbered from 1. ``file_id`` is the file's URI.

    If ``count_turns`` is set, also add the columns from ``with_quote_toggles``. They are computed
    while the lines are still in file order, which avoids a later sort.
    """
    value = F.col("value")
    crlf = value.endswith("\r")
    lines = spark.read.text(paths, lineSep="\n", recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file_id"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("line_no"),
        F.when(crlf, F.left(value, F.length(value) - 1)).otherwise(value).alias("line"),
        crlf.alias("crlf"),
    )
    increments = {"line_no": F.lit(1)}
    if count_turns:
        lines = lines.withColumn("turns", _quote_toggle()).withColumn(
            "so_far", _running_sum_in_partition("turns")
        )
        increments["so_far"] = F.col("turns")
    return _offset_counters_across_splits(materialize(lines, "lines"), increments)


def with_quote_toggles(
    lines: DataFrame, lines_per_block: int = LINES_PER_BLOCK
) -> DataFrame:
    """Add ``turns`` (1 if a line's quote count is odd) and its per-file running sum ``so_far``."""
    if "so_far" in lines.columns:
        return lines
    return materialize(_count_quote_toggles(lines, lines_per_block), "quotes")


def concat_lines(lines: DataFrame) -> Column:
    """Return an aggregate that concatenates lines in order, using their original line endings."""
    crlf = F.col("crlf") if "crlf" in lines.columns else F.lit(False)
    line_ending = F.when(crlf, "\r\n").otherwise("\n")
    sorted_lines = F.sort_array(
        F.collect_list(F.struct("line_no", F.concat("line", line_ending).alias("line")))
    )
    text = F.array_join(sorted_lines["line"], "")
    return F.left(text, F.length(text) - F.max_by(F.length(line_ending), "line_no"))


def parse_single_line_records(lines: DataFrame) -> DataFrame:
    """Parse each line as one record. ``fields`` is null if the line's quoting is invalid."""
    line = F.col("line")
    fields = split_fields(line)
    return lines.select(
        "file_id", "line_no", line.alias("text"), fields.alias("fields")
    )


def parse_multiline_records(
    lines: DataFrame, lines_per_block: int = LINES_PER_BLOCK
) -> DataFrame:
    """Merge lines into records, each ending once its quotes are balanced or at end of file.

    Adds ``line_count``, ``sound`` (whether the quoting is valid) and, if it is, ``fields``. A stray
    quote can turn the rest of a file into one malformed record, so malformed text is chunked across
    rows, numbered from 0 in ``piece``. A valid record is always a single row.
    """
    lines = with_quote_toggles(lines, lines_per_block)
    toggle_count = F.col("so_far")
    starts_in_quotes = (toggle_count - F.col("turns")) % 2 == 1
    ends_in_quotes = toggle_count % 2 == 1
    single_line_records = parse_single_line_records(
        lines.filter(~starts_in_quotes & ~ends_in_quotes)
    ).withColumns(
        {
            "line_count": F.lit(1),
            "piece": F.lit(0),
            "sound": has_valid_quoting(F.col("text")),
        }
    )
    span_lines = lines.filter(starts_in_quotes | ends_in_quotes).withColumns(
        {
            "starts_open": starts_in_quotes,
            "ends_open": ends_in_quotes,
            "span": F.ceil(toggle_count / 2),
        }
    )
    return single_line_records.unionByName(
        _merge_multiline_spans(span_lines, lines_per_block)
    )


def extract_headers(records: DataFrame) -> DataFrame:
    """Return the line number (``header_line``) and fields (``header``) of each file's first record.

    The result is materialized so that Spark can use its size to decide whether to broadcast it.
    """
    first_line_numbers = records.groupBy("file_id").agg(
        F.min("line_no").alias("line_no")
    )
    candidates = records.filter(
        F.col("line_no") <= first_line_numbers.agg(F.max("line_no")).scalar()
    )
    first_records = candidates.groupBy("file_id").agg(
        F.min(F.struct("line_no", "text")).alias("first")
    )
    return materialize(
        first_records.select(
            "file_id",
            F.col("first.line_no").alias("header_line"),
            split_fields(F.col("first.text")).alias("header"),
        ),
        "headers",
    )


def resolve_layouts(records: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Return each file's ``header_line``, ``width`` and the ``indexes`` of the given columns.

    ``indexes`` is null unless every column appears in the header exactly once.
    """
    indexes = F.array(*(index_of(F.col("header"), name) for name in column_names))
    return extract_headers(records).select(
        "file_id",
        "header_line",
        F.size("header").alias("width"),
        F.when(F.forall(indexes, F.isnotnull), indexes).alias("indexes"),
    )


def validate_by_header(
    records: DataFrame, layouts: DataFrame, schema: StructType
) -> DataFrame:
    """Validate the data records against their file's header layout; see ``with_status``."""
    values = [
        value_at(F.col("fields"), F.col("indexes")[i]) for i in range(len(schema))
    ]
    return with_status(
        filter_data_records(records, layouts).withColumns(
            dict(zip(schema.names, values, strict=True))
        ),
        schema,
        right_width=F.size("fields") == F.col("width"),
        bad_header=F.col("indexes").isNull(),
    ).drop("header_line", "width", "indexes")


def with_status(
    records: DataFrame,
    schema: StructType,
    right_width: Column,
    bad_header: Column | bool = False,
) -> DataFrame:
    """Add a ``status`` column with each record's first validation error, or ``ok``.

    ``records`` must have the ``schema`` columns as strings. Valid records get typed values;
    invalid records get nulls and keep their raw ``text``.
    """
    typed_columns = {name: F.col(name) for name in schema.names}
    status = (
        F.when(F.lit(bad_header), "bad_header")
        .when(F.col("fields").isNull(), "bad_quotes")
        .when(~right_width, "bad_width")
    )
    for name in schema.names:
        if isinstance(schema[name].dataType, IntegralType):
            typed_columns[name] = to_integer(F.col(name)).try_cast(
                schema[name].dataType
            )
            status = status.when(
                F.isnotnull(name) & typed_columns[name].isNull(), "bad_number"
            )
    is_valid = F.col("status") == "ok"
    return (
        records.withColumn("status", status.otherwise("ok"))
        .withColumns(
            {name: F.when(is_valid, value) for name, value in typed_columns.items()}
        )
        .withColumn("text", F.when(~is_valid, F.col("text")))
        .drop("fields")
    )


def filter_data_records(records: DataFrame, layouts: DataFrame) -> DataFrame:
    """Return the non-empty records after each file's header, joined with that file's layout.

    ``layouts`` is derived from ``extract_headers``.
    """
    non_empty_records = records.filter(F.col("text") != "")
    return non_empty_records.join(layouts, "file_id").filter(
        F.col("line_no") > F.col("header_line")
    )


def _sum_preceding(value_col: str, order_col: str) -> Column:
    file_window = Window.partitionBy("file_id").orderBy(order_col)
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    return F.zeroifnull(F.sum(value_col).over(preceding_window))


def _quote_toggle() -> Column:
    """Return 1 for lines with an odd quote count; only these open or close a multiline value."""
    return (F.octet_length("line") - F.octet_length(F.replace("line", F.lit('"')))) % 2


def _running_sum_in_partition(column_name: str) -> Column:
    """Compute the running sum of a column within each Spark partition, in read order."""

    def compute_running_sums(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        total = 0
        for batch in batches:
            yield pc.cumulative_sum(batch.cast(pa.int64()), start=total)
            total += pc.sum(batch, min_count=0).as_py()

    return F.arrow_udf(compute_running_sums, "long").asNondeterministic()(column_name)


def _offset_counters_across_splits(
    lines: DataFrame, increments: Mapping[str, Column]
) -> DataFrame:
    """Convert per-partition counters to per-file counters, given their per-line ``increments``."""
    split_keys = ["file_id", "split"]
    split_aggregates = [
        F.struct(
            F.min(F.col(name) - increment).alias("start"),
            F.sum(increment).alias("total"),
        ).alias(name)
        for name, increment in increments.items()
    ]
    offsets = [
        (_sum_preceding(f"{name}.total", "split") - F.col(f"{name}.start")).alias(name)
        for name in increments
    ]
    split_offsets = (
        lines.groupBy(split_keys)
        .agg(*split_aggregates)
        .select(*split_keys, F.struct(offsets).alias("shift"))
    )
    return (
        lookup(lines, split_offsets, split_keys)
        .withColumns({name: F.col(name) + F.col("shift")[name] for name in increments})
        .drop("split", "shift")
    )


def _count_quote_toggles(lines: DataFrame, lines_per_block: int) -> DataFrame:
    """Add ``turns`` and its per-file running sum ``so_far``. The input need not be sorted.

    The sum is computed within blocks of lines, then offset by the total of the preceding blocks.
    """
    block = F.floor(F.col("line_no") / lines_per_block).alias("block")
    lines_with_block = lines.select("*", _quote_toggle().alias("turns"), block)
    block_offsets = (
        lines_with_block.groupBy("file_id", "block")
        .agg(F.sum("turns").alias("turns"))
        .select("file_id", "block", _sum_preceding("turns", "block").alias("start"))
    )
    block_window = Window.partitionBy("file_id", "block").orderBy("line_no")
    return (
        lines_with_block.join(block_offsets, ["file_id", "block"], "left")
        .withColumn("so_far", F.col("start") + F.sum("turns").over(block_window))
        .drop("block", "start")
    )


def _merge_multiline_spans(lines: DataFrame, lines_per_chunk: int) -> DataFrame:
    """Merge multiline spans into records, validating quoting per line before aggregating text."""
    opening_quote, closing_quote = (
        F.when(F.col(flag), '"') for flag in ("starts_open", "ends_open")
    )
    balanced_line = F.concat_ws("", opening_quote, "line", closing_quote)
    spans = lines.groupBy("file_id", "span").agg(
        F.min("line_no").alias("first_line"),
        F.count("*").alias("line_count"),
        (F.bool_and(has_valid_quoting(balanced_line)) & ~F.bool_and("ends_open")).alias(
            "sound"
        ),
    )
    offset = F.col("line_no") - F.col("first_line")
    chunk_index = F.when(F.col("sound"), 0).otherwise(F.floor(offset / lines_per_chunk))
    return (
        lookup(lines, spans, ["file_id", "span"])
        .groupBy(
            "file_id", "first_line", "line_count", "sound", chunk_index.alias("piece")
        )
        .agg(concat_lines(lines).alias("text"))
        .withColumn("fields", F.when(F.col("sound"), split_fields(F.col("text"))))
        .withColumnRenamed("first_line", "line_no")
    )
