"""Run all review-log pair reports in one job, sharing a join that costs more than most of them."""

from functools import partial

from pyspark.sql import DataFrame

from reelmart.operators.parallel import run_concurrently
from reelmart.operators.scratch import materialize
from reelmart.plans.pairs import BASE_COLUMNS, join_latest
from reelmart.reports import accounts, audience, locations, periods, platforms
from reelmart.sources import files
from reelmart.sources.stored import store


def write_reports(reviews: DataFrame, logs: DataFrame, output_dir: str) -> None:
    """Overwrite one table per report under ``output_dir``, named after the report's query."""
    joined = join_latest(reviews, logs, phones=True)
    pairs = materialize(joined.select(*BASE_COLUMNS, "phone_number"), "pairs")
    report_builders = {
        "calendar_rollup": periods.rollup_by_calendar,
        "daily_score_trend": partial(periods.daily_trend, reviews=reviews),
        "platform_cube": platforms.cube_by_platform,
        "browser_mix_by_month": platforms.browser_mix,
        "location_ranking": locations.rank_by_volume,
        "top_locations_by_month": locations.monthly_leaders,
        "leading_device_by_location": locations.leading_devices,
        "location_year_over_year": locations.year_over_year,
        "location_volume_spikes": locations.volume_spikes,
        "reviewer_profiles": accounts.profiles,
        "reviewer_cohorts": accounts.cohorts,
        "reviewer_location_history": accounts.location_history,
        "os_switches": accounts.system_switches,
        "linked_accounts": audience.link_by_phone,
    }

    def write(name: str) -> None:
        store(report_builders[name](pairs), files.join(output_dir, name))

    run_concurrently(
        reviews.sparkSession, *(partial(write, name) for name in report_builders)
    )
