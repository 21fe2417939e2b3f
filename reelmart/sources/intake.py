"""CSV parsing with error recovery: each input line is part of a valid record or is rejected.

Starting at the next unread line, the shortest span of lines with valid quoting is a record if it
also matches the header. Otherwise only that line is rejected, so a stray quote invalidates one
line rather than the rest of the file.

This rule does not require a sequential pass. A multiline span always runs from one line with an
odd number of quotes to the next such line, so all candidate spans can be validated in parallel.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelmart.functions.csv_fields import split_fields, has_valid_quoting
from reelmart.operators.joins import lookup
from reelmart.operators.ordered import OrderedGroups
from reelmart.operators.parallel import run_concurrently
from reelmart.operators.scratch import materialize
from reelmart.sources import csv_records

_SPAN_KEYS = ["file_id", "span"]


def parse_and_validate_records(lines: DataFrame, schema: StructType) -> DataFrame:
    """Return one row per valid record and one per rejected non-empty line.

    Valid records have parsed values; rejected lines keep their raw ``text``. Both have ``file_id``,
    the starting ``line_no``, a ``line_count`` and a ``status``, which is ``ok`` or the first
    validation error. Each file's header must contain every ``schema`` column exactly once.
    """
    lines = csv_records.with_quote_toggles(lines)
    layouts, spans = run_concurrently(
        lines.sparkSession,
        lambda: csv_records.resolve_layouts(
            csv_records.parse_single_line_records(lines), schema.names
        ),
        lambda: materialize(_find_well_quoted_spans(lines), "spans"),
    )
    candidates = (
        lines.join(_explode_span_lines(spans), ["file_id", "line_no"])
        .groupBy(_SPAN_KEYS)
        .agg(
            F.min("line_no").alias("line_no"),
            F.count("*").cast("int").alias("line_count"),
            csv_records.concat_lines(lines).alias("text"),
        )
        .withColumn("fields", split_fields(F.col("text")))
    )
    validated = materialize(
        csv_records.validate_by_header(candidates, layouts, schema), "long-records"
    )
    multiline_records = _drop_overlapping_records(
        validated.filter(F.col("status") == "ok")
    )
    remaining_lines = lines.join(
        _explode_span_lines(multiline_records), ["file_id", "line_no"], "left_anti"
    )
    single_line_records = csv_records.parse_single_line_records(
        remaining_lines
    ).withColumn("line_count", F.lit(1))
    return csv_records.validate_by_header(
        single_line_records, layouts, schema
    ).unionByName(multiline_records.drop("span"))


def _find_well_quoted_spans(lines: DataFrame) -> DataFrame:
    """Return the ``line_no`` and ``line_count`` of each span whose lines all have valid quoting.

    Span n starts at the n-th line with an odd number of quotes. Quoting is validated per line to
    avoid aggregating the text of spans that cannot be records.
    """
    quote = F.lit('"')
    has_odd_quotes = F.col("turns") == 1
    closes_span = F.col("span") < F.col("so_far")
    balanced_line = F.concat_ws(
        "",
        F.when(closes_span | ~has_odd_quotes, quote),
        "line",
        F.when(~closes_span, quote),
    )
    return (
        lines.filter(F.col("line").contains(quote))
        .withColumn(
            "span", F.explode(F.sequence(F.col("so_far") - F.col("turns"), "so_far"))
        )
        .groupBy(_SPAN_KEYS)
        .agg(
            F.min("line_no").alias("line_no"),
            (F.max("line_no") - F.min("line_no") + 1).alias("line_count"),
            (
                F.bool_and(has_valid_quoting(balanced_line)) & (F.sum("turns") == 2)
            ).alias("sound"),
        )
        .filter("sound")
    )


def _explode_span_lines(spans: DataFrame) -> DataFrame:
    line_numbers = F.sequence("line_no", F.col("line_no") + F.col("line_count") - 1)
    return spans.select(*_SPAN_KEYS, F.explode(line_numbers).alias("line_no"))


def _drop_overlapping_records(records: DataFrame) -> DataFrame:
    """Drop records that start on the last line of a previously retained record.

    In a chain of consecutive valid spans, this keeps the first and drops every second one.
    """
    spans = records.select(_SPAN_KEYS)
    overlapping_spans = spans.join(
        spans.withColumn("span", F.col("span") + 1), _SPAN_KEYS, "left_semi"
    )
    if overlapping_spans.isEmpty():
        return records
    numbered_spans = (
        OrderedGroups.of(overlapping_spans, "file_id", ["span"])
        .with_row_number("place")
        .rows
    )
    chains = numbered_spans.withColumn("chain", F.col("span") - F.col("place"))
    chain_starts = chains.groupBy("file_id", "chain").agg(F.min("span").alias("start"))
    chains_with_start = lookup(chains, chain_starts, ["file_id", "chain"])
    return records.join(
        chains_with_start.filter((F.col("span") - F.col("start")) % 2 == 0),
        _SPAN_KEYS,
        "left_anti",
    )
