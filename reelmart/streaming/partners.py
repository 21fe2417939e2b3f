"""Streaming jobs that join reviews to their logs and alert on missing logs.

Both jobs take streams of staged reviews and logs that each arrive roughly in ``ingest_date`` order.
Pending rows are buffered in a small state table next to the checkpoint, so the cost of a batch
scales with its own size rather than with the full history.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelmart.operators.groups import union_all
from reelmart.operators.joins import multiplying_join
from reelmart.operators.scratch import materialize
from reelmart.plans.fact_store import (
    LATEST_SCHEMA,
    IdBlockPartitioner,
    union_staged_versions,
)
from reelmart.sources import files
from reelmart.sources.schemas import DATE, INT, LONG, STRING, nullable_schema
from reelmart.sources.stored import StoredTable
from reelmart.streaming.runs import StreamConfig

JOINED_SCHEMA = nullable_schema(
    review_id=LONG,
    user_id=LONG,
    positive_review=INT,
    review_ingest_date=DATE,
    log_ingest_date=DATE,
    log_date=STRING,
    device=STRING,
    location=STRING,
    os=STRING,
    phone_number=STRING,
)
ALERTS_SCHEMA = nullable_schema(review_id=LONG, first_seen=DATE, deadline=DATE)

_ARRIVALS_SCHEMA = nullable_schema(
    review_id=LONG, first_seen=DATE, first_log=DATE, last_log=DATE
)
_FEEDS = ("review", "log")
_MIN_DAY_SENTINEL = -(10**9)


def join_within(
    reviews: DataFrame,
    logs: DataFrame,
    output_dir: str,
    run: StreamConfig,
    days: int = 7,
    max_delay_days: int = 7,
) -> StreamingQuery:
    """Join distinct review and log rows by id, appending pairs that are at most ``days`` apart.

    A row may arrive up to ``max_delay_days`` behind the slower stream, and is evicted from state
    once no such row can match it. Rows that arrive later go to the table ``<output_dir>-late``.
    Each batch detects its own skewed ids and spreads them across tasks. Spark's stream-stream join
    cannot do this because it permanently assigns each id's state to one partition.
    """
    ingest_day = F.unix_date(F.coalesce("review.ingest_date", "log.ingest_date"))

    def join_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        state = StoredTable(
            spark,
            files.join(run.checkpoint_dir, "waiting-rows"),
            LATEST_SCHEMA,
            ingest_day,
        )
        if run.has_applied(state, batch_id):
            return
        high_water_marks = [
            int(state.marks.get(feed, _MIN_DAY_SENTINEL)) for feed in _FEEDS
        ]
        is_late = ingest_day < min(high_water_marks) - max_delay_days
        incoming = materialize(batch.distinct().subtract(state.read()), "arrived")
        batch_max_days = [F.max(F.unix_date(f"{feed}.ingest_date")) for feed in _FEEDS]
        updated_marks = [
            F.greatest(*pair)
            for pair in zip(batch_max_days, map(F.lit, high_water_marks), strict=True)
        ]
        has_late_rows, *high_water_marks = incoming.agg(
            F.bool_or(is_late), *updated_marks
        ).first()
        new_rows = incoming.filter(~is_late)

        if has_late_rows:
            late_table = StoredTable(
                spark, f"{output_dir.rstrip('/')}-late", LATEST_SCHEMA
            )
            run.append_once(late_table, incoming.filter(is_late), batch_id)
        output = StoredTable(
            spark, output_dir, JOINED_SCHEMA, _format_month("review_ingest_date")
        )
        run.append_once(output, _join_new_pairs(state.read(), new_rows, days), batch_id)

        min_retained_day = min(high_water_marks) - max_delay_days - days
        expired_partitions = [
            partition for partition in state.parts if int(partition) < min_retained_day
        ]
        marks = dict(zip(_FEEDS, map(str, high_water_marks), strict=True)) | run.mark(
            batch_id
        )
        state.replace(
            new_rows.filter(ingest_day >= min_retained_day), expired_partitions, marks
        )
        state.compact()
        state.manifest.clean_up(timedelta(0))

    return run.for_each_batch(union_staged_versions(reviews, logs), "join", join_batch)


def alert_missing_logs(
    reviews: DataFrame,
    logs: DataFrame,
    alerts_dir: str,
    run: StreamConfig,
    grace_days: int = 3,
    blocks: IdBlockPartitioner = IdBlockPartitioner(),
) -> StreamingQuery:
    """Write one alert per review that has no log when the log stream passes its deadline.

    A log counts no matter how early it arrives, and editing a review raises no second alert. Each
    id's first arrival dates are therefore retained indefinitely, but a batch reads only the
    partitions for its own reviews and for those still pending.
    """
    deadline = F.date_add("first_seen", grace_days)

    def write_alerts(batch: DataFrame, _batch_id: int) -> None:
        spark = batch.sparkSession
        history = blocks.open(
            spark, files.join(run.checkpoint_dir, "first-arrivals"), _ARRIVALS_SCHEMA
        )
        pending = StoredTable(
            spark, files.join(run.checkpoint_dir, "waiting-reviews"), ALERTS_SCHEMA
        )
        alerts = StoredTable(
            spark, alerts_dir, ALERTS_SCHEMA, _format_month("first_seen")
        )
        incoming = history.read_written(
            history.append(_aggregate_arrivals_by_id(batch)).values()
        )

        # The high-water mark is the latest log ingest date; deadlines before it have passed.
        max_log_date = incoming.agg(F.max("last_log")).first()[0] or date.min
        high_water_mark = max(alerts.marks.get("clock", ""), max_log_date.isoformat())
        ids = union_all([pending.read(), incoming]).dropna(
            subset=["review_id", "first_seen"]
        )
        unmatched = materialize(
            _aggregate_arrivals_by_id(
                history.read(history.parts_of(ids)).join(ids, "review_id", "left_semi")
            )
            .filter(F.isnull("first_log") | (F.col("first_log") > deadline))
            .withColumn("deadline", deadline)
        )
        overdue = unmatched.filter(deadline < high_water_mark)
        existing_alerts = alerts.read(alerts.parts_of(overdue))
        alerts.append(
            overdue.join(existing_alerts, "review_id", "left_anti"),
            {"clock": high_water_mark},
        )
        pending.replace(unmatched.filter(deadline >= high_water_mark))
        pending.manifest.clean_up(timedelta(0))
        alerts.compact()
        history.compact(_aggregate_arrivals_by_id)

    day = F.col("ingest_date")
    log_columns = [
        F.col("log_id").alias("review_id"),
        day.alias("first_log"),
        day.alias("last_log"),
    ]
    arrivals = union_all(
        [reviews.select("review_id", day.alias("first_seen")), logs.select(log_columns)]
    )
    return run.for_each_batch(arrivals, "missing-logs", write_alerts)


def _format_month(day: str) -> Column:
    return F.date_format(day, "yyyy-MM")


def _aggregate_arrivals_by_id(arrivals: DataFrame) -> DataFrame:
    return arrivals.groupBy("review_id").agg(
        F.min("first_seen").alias("first_seen"),
        F.min("first_log").alias("first_log"),
        F.max("last_log").alias("last_log"),
    )


def _join_new_pairs(
    buffered_rows: DataFrame, new_rows: DataFrame, days: int
) -> DataFrame:
    """Join new reviews to all logs, and buffered reviews to new logs, at most ``days`` apart.

    The join key includes a time bucket of width ``days`` to avoid comparing rows far apart in time.
    """

    def build_join_side(df: DataFrame, feed: str, review_is_new: bool) -> DataFrame:
        bucket = F.floor(F.unix_date(f"{feed}.ingest_date") / max(days, 1))
        buckets = (
            F.sequence(bucket - 1, bucket + 1) if feed == "review" else F.array(bucket)
        )
        join_key = F.struct(
            "review_id", "period", F.lit(review_is_new).alias("review_is_new")
        )
        bucketed = df.filter(F.isnotnull(feed)).withColumn("period", F.explode(buckets))
        return bucketed.select(join_key.alias("key"), feed)

    joined = multiplying_join(
        build_join_side(new_rows, "review", True).union(
            build_join_side(buffered_rows, "review", False)
        ),
        build_join_side(new_rows.union(buffered_rows), "log", True).union(
            build_join_side(new_rows, "log", False)
        ),
        "key",
    )
    ingest_dates = [
        F.col(f"{feed}.ingest_date").alias(f"{feed}_ingest_date") for feed in _FEEDS
    ]
    in_range = joined.filter(F.abs(F.datediff(*ingest_dates)) <= days)
    return in_range.select("key.review_id", "review.*", "log.*", *ingest_dates).select(
        JOINED_SCHEMA.names
    )
