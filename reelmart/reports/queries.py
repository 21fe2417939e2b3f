"""Query entry points that run the reports on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from reelmart.operators.scratch import create_scratch_dir
from reelmart.plans.pairs import read_pairs
from reelmart.reports import accounts, audience, locations, periods, platforms
from reelmart.sources.tables import read_table


def calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up reviews and positive share by year, season and month, with subtotals.

    One row per period with dated review-log pairs; ``grain`` is month, season, year or total.
    December belongs to the winter of the same calendar year.
    """
    return periods.rollup_by_calendar(read_pairs(spark, data_dir))


def daily_score_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily series with a rolling 7-day positive share and running total.

    One row per day in the ingest date range of the staged reviews. Pairs are counted by visit date
    and excluded if that date is outside the range.
    """
    reviews = read_table(spark, data_dir, "staged_reviews")
    return periods.daily_trend(read_pairs(spark, data_dir), reviews)


def platform_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews, reviewers and positives in a cube over device, OS and browser.

    One row per combination in each of the eight grouping sets. ``rolled_up`` is the grouping id
    bitmask (device 4, OS 2, browser 1), which distinguishes subtotals from nulls.
    """
    return platforms.cube_by_platform(read_pairs(spark, data_dir))


def browser_mix_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews by month and device, pivoted by browser.

    One row per month and device of the dated pairs, with a count for each browser and for nulls.
    """
    return platforms.browser_mix(read_pairs(spark, data_dir))


def location_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank locations by review count.

    One row per location, with its reviews, reviewers, positive share and share of all reviews.
    Ties share a rank.
    """
    return locations.rank_by_volume(read_pairs(spark, data_dir))


def top_locations_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top five locations by positive reviews, with their previous ranks.

    Ties are broken by higher review count, then by name. ``previous_place`` is the previous month's
    rank, even outside the top five, or null if the location had no reviews that month.
    """
    return locations.monthly_leaders(read_pairs(spark, data_dir))


def leading_device_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most used device for each location.

    One row per location, with the device's local share and its ``lift``: the local share divided by
    the device's overall share.
    """
    return locations.leading_devices(read_pairs(spark, data_dir))


def location_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each location's seasonal review counts year over year.

    One row per location, year and season with pairs. ``growth`` is the ratio of current to
    prior-year reviews, or null if that season had none in the prior year.
    """
    return locations.year_over_year(read_pairs(spark, data_dir))


def location_volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in a location's daily review volume, such as those caused by a campaign.

    One row per location and day with at least five reviews and more than four times the daily mean
    of the previous 28 days. A spike with few distinct ``reviewers`` is suspicious.
    """
    return locations.volume_spikes(read_pairs(spark, data_dir))


def reviewer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each account's activity.

    One row per account with pairs: its reviews, positives, first and last day, active days, number
    of devices and most frequent location.
    """
    return accounts.profiles(read_pairs(spark, data_dir))


def reviewer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for cohorts of accounts with the same first active month.

    One row per cohort month and month offset, with the number of active accounts and their share
    of the cohort.
    """
    return accounts.cohorts(read_pairs(spark, data_dir))


def reviewer_location_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each account's location history as SCD Type 2 validity periods.

    One row per run of an account's consecutive reviews from one location, ordered by date and
    review id. A period ends when the next starts; the last is open-ended.
    """
    return accounts.location_history(read_pairs(spark, data_dir))


def os_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count operating system transitions between each account's consecutive reviews.

    One row per source and target OS, including self-transitions, with the transition count,
    distinct accounts and share of all transitions from the source OS.
    """
    return accounts.system_switches(read_pairs(spark, data_dir))


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that are connected through shared phone numbers.

    One row per account, with its group's lowest user id, account count and review count.
    Links are transitive, so large groups suggest review rings.
    """
    return audience.link_by_phone(read_pairs(spark, data_dir, phones=True))


def approx_reviewers_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct accounts per month, year and overall from stored monthly sketches.

    One row per period, based on ingest date. ``row_count`` is exact; ``reviewers`` has a standard
    error below one percent.
    """
    reviews = read_table(spark, data_dir, "staged_reviews")
    sketches = audience.store_monthly_sketches(
        reviews, create_scratch_dir(spark, "sketches")
    )
    return audience.estimate_reviewers(sketches)
