"""Storage layout and retention settings for declared tables."""

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql.types import DateType, StructType, TimestampNTZType, TimestampType

PARTITION_UNITS = ("hour", "day", "month", "year")


@dataclass(frozen=True)
class TableLayout:
    """Partitioning, expiration and clustering. The partition field defaults to ingestion time."""

    partition_field: str | None = None
    partition_unit: str | None = None
    expiration_ms: int | None = None
    require_partition_filter: bool = False
    clustering: tuple[str, ...] = ()

    @property
    def partition_column(self) -> str | None:
        """The name of the derived partition start column, such as ``partition_month``."""
        is_supported = self.partition_unit in PARTITION_UNITS
        return f"partition_{self.partition_unit}" if is_supported else None

    @property
    def partition_type(self) -> str:
        """The SQL type of the partition column."""
        return "timestamp_ntz" if self.partition_unit == "hour" else "date"

    def partition_of(self, time_expr: str) -> str:
        """Return SQL that truncates the SQL expression ``time_expr`` to its partition start."""
        day = f"CAST({time_expr} AS date)"
        if self.partition_unit == "hour":
            return f"CAST({day} AS timestamp_ntz) + hour({time_expr}) * INTERVAL 1 HOUR"
        return (
            day
            if self.partition_unit == "day"
            else f"trunc({day}, '{self.partition_unit}')"
        )

    def first_kept(self, now: datetime) -> date | datetime | None:
        """Return the start of the oldest unexpired partition, or ``None`` if none ever expire."""
        if self.expiration_ms is None:
            return None
        now = now.replace(tzinfo=None)
        cutoff = now - min(
            timedelta(milliseconds=self.expiration_ms), now - datetime.min
        )
        return {
            "hour": cutoff.replace(minute=0, second=0, microsecond=0),
            "day": cutoff.date(),
            "month": cutoff.date().replace(day=1),
            "year": cutoff.date().replace(month=1, day=1),
        }.get(self.partition_unit)

    def check(self, schema: StructType) -> None:
        """Validate the layout against ``schema``, raising ``ValueError`` if it is invalid."""
        if self.partition_unit not in (None, *PARTITION_UNITS):
            raise ValueError(f"the partition unit must be one of {PARTITION_UNITS}")
        partition_settings = (
            self.partition_field,
            self.expiration_ms,
            self.require_partition_filter,
        )
        if any(partition_settings) and not self.partition_unit:
            raise ValueError(
                "a partition field, expiry or required filter needs a partition unit"
            )
        if unknown_columns := {self.partition_field, *self.clustering} - {
            None,
            *schema.names,
        }:
            raise ValueError(
                f"the layout names unknown columns {sorted(unknown_columns)}"
            )
        time_types = DateType | TimestampType | TimestampNTZType
        if self.partition_field and not isinstance(
            schema[self.partition_field].dataType, time_types
        ):
            raise ValueError("the partition field must be a date or a timestamp")
