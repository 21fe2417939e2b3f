"""Streaming aggregations over reviews and logs, maintained incrementally in stored tables."""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelmart.functions.dates import event_day, event_time, parse_date
from reelmart.functions.measures import count_positives, safe_divide, sum_counts
from reelmart.functions.text import POSITIVE_KEYWORDS, keyword_flag
from reelmart.operators.scratch import materialize
from reelmart.sources.schemas import DATE, DOUBLE, LONG, STRING, nullable_schema
from reelmart.sources.stored import Manifest, StoredTable
from reelmart.streaming.runs import StreamConfig

ALLOWED_DELAY_DAYS = 3

SCORE_WINDOWS_SCHEMA = nullable_schema(
    window_start=DATE,
    window_end=DATE,
    row_count=LONG,
    positives=LONG,
    positive_share=DOUBLE,
)
LOG_TIMELINESS_SCHEMA = nullable_schema(
    log_date=DATE, device=STRING, on_time=LONG, late=LONG, future=LONG
)
SESSIONS_SCHEMA = nullable_schema(
    user_id=LONG, first_day=DATE, last_day=DATE, row_count=LONG, positives=LONG
)

_OPEN_PARTITION = "open"


def score_windows(
    raw_reviews: DataFrame,
    output_dir: str,
    run: StreamConfig,
    days: int = 7,
    keywords: Collection[str] = POSITIVE_KEYWORDS,
) -> StreamingQuery:
    """Compute the positive share over windows of ``days`` that slide daily, including open ones.

    The state is only one row per day, so windows never expire and late reviews are never dropped.
    """
    return run.keep_current(
        raw_reviews.select(
            event_time(F.col("ingest_date")).alias("time"),
            keyword_flag(F.col("review_str"), keywords).alias("positive_review"),
        )
        .groupBy(F.window("time", f"{days} days", "1 day"))
        .agg(F.count("*").alias("row_count"), count_positives())
        .select(
            event_day(F.col("window.start")).alias("window_start"),
            event_day(F.col("window.end")).alias("window_end"),
            "row_count",
            "positives",
            safe_divide("positives", "row_count").alias("positive_share"),
        ),
        "score-windows",
        output_dir,
        keys=["window_start"],
    )


def log_timeliness(
    logs: DataFrame,
    output_dir: str,
    run: StreamConfig,
    allowed_days: int = ALLOWED_DELAY_DAYS,
) -> StreamingQuery:
    """Count on-time, late and future-dated staged logs per visit date and device.

    Lateness is evaluated per row because a single far-future date would advance a watermark on the
    visit date past every valid row. The state is one row per day and device.
    """
    delay = F.col("delay")
    counts = (
        _with_delay(logs)
        .groupBy(F.col("day").alias("log_date"), "device")
        .agg(
            F.count_if(delay.between(0, allowed_days)).alias("on_time"),
            F.count_if(delay > allowed_days).alias("late"),
            F.count_if(delay < 0).alias("future"),
        )
    )
    return run.keep_current(
        counts, "log-timeliness", output_dir, keys=["log_date", "device"]
    )


def late_logs(
    logs: DataFrame,
    output_dir: str,
    run: StreamConfig,
    allowed_days: int = ALLOWED_DELAY_DAYS,
) -> StreamingQuery:
    """Append the logs that ``log_timeliness`` counts as late to a side output, with their delay."""
    late_rows = _with_delay(logs).filter(F.col("delay") > allowed_days)
    return run.append_to(late_rows.drop("day"), "late-logs", output_dir)


def account_sessions(
    reviews: DataFrame, output_dir: str, run: StreamConfig, quiet_days: int = 3
) -> StreamingQuery:
    """Sessionize staged reviews per account, splitting on gaps longer than ``quiet_days``.

    Spark's session windows can emit open sessions only by rewriting all sessions in every batch.
    This job stores open sessions in one small partition and rewrites only that. Closed sessions are
    appended to the partition for their end month, which only out-of-order rows can reopen.
    """

    def update_sessions(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        day = F.col("ingest_date")
        daily_totals = materialize(
            batch.dropna(subset="user_id")
            .groupBy("user_id", day.alias("first_day"), day.alias("last_day"))
            .agg(F.count("*").alias("row_count"), count_positives())
        )
        previous_mark = date.fromisoformat(
            Manifest(spark, output_dir).marks.get("clock", str(date.min))
        )
        min_date, max_date = daily_totals.agg(
            F.min("first_day"), F.max("last_day")
        ).first()
        high_water_mark = str(max(previous_mark, max_date or previous_mark))
        is_open = F.date_add("last_day", quiet_days) >= high_water_mark
        partition_key = F.when(is_open, _OPEN_PARTITION).otherwise(
            F.date_format("last_day", "yyyy-MM")
        )
        sessions = StoredTable(spark, output_dir, SESSIONS_SCHEMA, partition_key)
        if run.has_applied(sessions, batch_id):
            return
        affected_partitions = {_OPEN_PARTITION}
        if min_date and min_date < previous_mark:
            first_month = str(min_date - timedelta(quiet_days))[:7]
            affected_partitions.update(
                month for month in sessions.parts if month >= first_month
            )
        merged = merge_sessions(
            sessions.read(affected_partitions).unionByName(daily_totals), quiet_days
        )
        sessions.replace(
            merged, affected_partitions, run.mark(batch_id) | {"clock": high_water_mark}
        )
        sessions.compact()

    return run.for_each_batch(reviews, "sessions", update_sessions)


def merge_sessions(intervals: DataFrame, quiet_days: int) -> DataFrame:
    """Merge each account's date intervals that overlap or are at most ``quiet_days`` apart.

    The intervals are pre-aggregated to a day or longer, so even the guest account has few rows.
    """
    user_window = Window.partitionBy("user_id").orderBy("first_day", "last_day")
    previous_max_end = F.max("last_day").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "after_gap", F.datediff("first_day", previous_max_end) > quiet_days
        )
        .withColumn("session", F.count_if("after_gap").over(user_window))
        .groupBy("user_id", "session")
        .agg(
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            *sum_counts("row_count", "positives"),
        )
        .drop("session")
    )


def _with_delay(logs: DataFrame) -> DataFrame:
    dated_logs = logs.withColumn("day", parse_date(F.col("log_date"))).dropna(
        subset="day"
    )
    return dated_logs.withColumn("delay", F.datediff("ingest_date", "day"))
