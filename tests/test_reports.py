"""Report tests with hand-computed results, covering ties, nulls and window boundaries."""

from datetime import date, timedelta
from itertools import combinations

import pytest

from reelmart.plans.pairs import join_latest
from reelmart.quality import repeats
from reelmart.reports import accounts, locations, periods, platforms
from reelmart.text import word_sets
from tests.support import assert_rows_equal, create_df

JAN, FEB, MAR, DEC = (date(2022, month, 1) for month in (1, 2, 3, 12))


def make_january_date(day):
    return JAN + timedelta(day - 1)


def make_visit_row(
    log_date=JAN, flag=1, user=7, place="Oslo", device="Mobile", system="Linux"
):
    return user, flag, log_date and f"{log_date:%m-%d-%Y}", device, place, system


@pytest.fixture
def pairs(spark):
    """Return a factory that builds review-log pairs from visits, with sequential review IDs."""

    def build_pairs(*visits):
        reviews = [
            (*visit[:2], review_id, JAN) for review_id, visit in enumerate(visits)
        ]
        logs = [(log_id, *visit[2:], None, JAN) for log_id, visit in enumerate(visits)]
        staged_dfs = create_df(spark, "staged_reviews", reviews), create_df(
            spark, "staged_logs", logs
        )
        return join_latest(*staged_dfs)

    return build_pairs


def test_calendar_rollup_groups_january_and_december_into_same_year_winter(pairs):
    pairs_df = pairs(
        make_visit_row(JAN),
        make_visit_row(DEC, flag=None),
        make_visit_row(MAR, flag=0),
        make_visit_row(None),
    )
    expected = [
        ("month", 2022, "Winter", 1, 1, 1, 1.0),
        ("month", 2022, "Winter", 12, 1, 0, 0.0),
        ("month", 2022, "Spring", 3, 1, 0, 0.0),
        ("season", 2022, "Winter", None, 2, 1, 0.5),
        ("season", 2022, "Spring", None, 1, 0, 0.0),
        ("year", 2022, None, None, 3, 1, 1 / 3),
        ("total", None, None, None, 3, 1, 1 / 3),
    ]
    assert_rows_equal(periods.rollup_by_calendar(pairs_df), expected)


def test_daily_trend_uses_seven_day_rolling_window(spark, pairs):
    pairs_df = pairs(
        make_visit_row(make_january_date(0)),
        make_visit_row(make_january_date(1)),
        make_visit_row(make_january_date(2), flag=0),
        make_visit_row(make_january_date(10)),
        make_visit_row(None),
    )
    date_range_df = create_df(
        spark,
        "staged_reviews",
        [(None, None, None, make_january_date(day)) for day in (1, 9)],
    )
    expected = [
        (make_january_date(1), 1, 1, 1.0, 1),
        (make_january_date(2), 1, 0, 0.5, 2),
    ]
    expected += [(make_january_date(day), 0, 0, 0.5, 2) for day in range(3, 8)]
    expected += [
        (make_january_date(8), 0, 0, 0.0, 2),
        (make_january_date(9), 0, 0, None, 2),
    ]
    assert_rows_equal(periods.daily_trend(pairs_df, date_range_df), expected)


def test_platform_cube_distinguishes_subtotals_from_null_values(pairs):
    pairs_df = pairs(
        make_visit_row(),
        make_visit_row(flag=0, device=None),
        make_visit_row(user=None, device=None),
    )
    expected = []
    for grouping_id, platform in enumerate(
        [("Linux", "Firefox"), ("Linux", None), (None, "Firefox"), (None, None)]
    ):
        expected += [
            (grouping_id, "Mobile", *platform, 1, 1, 1),
            (grouping_id, None, *platform, 2, 1, 1),
            (grouping_id + 4, None, *platform, 3, 1, 2),
        ]
    assert_rows_equal(platforms.cube_by_platform(pairs_df), expected)


def test_browser_mix_maps_apple_os_to_safari_and_unrecognized_os_to_no_browser(pairs):
    os_names = ["Apple iOS", "Apple MacOS", "Google Android", "linux", None]
    other_visits = make_visit_row(
        FEB, device=None, system="Microsoft Windows"
    ), make_visit_row(None)
    pairs_df = pairs(
        *(
            make_visit_row(make_january_date(31), system=os_name)
            for os_name in os_names
        ),
        *other_visits,
    )
    expected = [(JAN, "Mobile", 1, 2, 0, 0, 2, 5), (FEB, None, 0, 0, 0, 1, 0, 1)]
    assert_rows_equal(platforms.browser_mix(pairs_df), expected)


def test_tied_locations_share_a_rank_and_leave_a_gap(pairs):
    tied_visits = (
        make_visit_row(),
        make_visit_row(flag=None),
        make_visit_row(place="Alta"),
        make_visit_row(place="Alta", user=8),
    )
    pairs_df = pairs(
        *tied_visits,
        make_visit_row(place="oslo", user=None, flag=0),
        make_visit_row(place=None),
    )
    expected = [
        ("Oslo", 2, 1, 1, 0.5, 0.4, 1),
        ("Alta", 2, 2, 2, 1.0, 0.4, 1),
        ("oslo", 1, 0, 0, 0.0, 0.2, 3),
    ]
    assert_rows_equal(locations.rank_by_volume(pairs_df), expected)


def test_previous_rank_includes_non_leaders_and_uses_only_prior_month(pairs):
    april = date(2022, 4, 1)
    january_visits = [
        *(make_visit_row(place=location) for location in "ABCDEF"),
        make_visit_row(place="E", flag=0),
    ]
    pairs_df = pairs(
        *january_visits,
        make_visit_row(FEB, place="F"),
        make_visit_row(april, place="F"),
        make_visit_row(FEB, place=None),
    )
    expected = [
        (JAN, 1, "E", 1, 2, None),
        (FEB, 1, "F", 1, 1, 6),
        (april, 1, "F", 1, 1, None),
    ]
    expected += [
        (JAN, rank, location, 1, 1, None) for rank, location in enumerate("ABCD", 2)
    ]
    assert_rows_equal(locations.monthly_leaders(pairs_df), expected)


def test_leading_devices_breaks_ties_alphabetically(pairs):
    alta_visits = [make_visit_row(place="Alta", device="Tablet")] * 2
    pairs_df = pairs(
        make_visit_row(),
        make_visit_row(device="Tablet"),
        *alta_visits,
        make_visit_row(device=None),
        make_visit_row(place=None),
    )
    expected = [
        ("Oslo", "Mobile", 1, 2, 0.5, 2.0),
        ("Alta", "Tablet", 2, 2, 1.0, 4 / 3),
    ]
    assert_rows_equal(locations.leading_devices(pairs_df), expected)


def test_year_over_year_compares_season_with_prior_year_only(pairs):
    pairs_df = pairs(
        make_visit_row(date(2021, 12, 5)),
        make_visit_row(JAN, flag=0),
        make_visit_row(DEC),
        make_visit_row(date(2024, 2, 29)),
    )
    expected = [
        ("Oslo", 2021, "Winter", 1, 1, 0, 0, None),
        ("Oslo", 2022, "Winter", 2, 1, 1, 1, 2.0),
        ("Oslo", 2024, "Winter", 1, 1, 0, 0, None),
    ]
    assert_rows_equal(locations.year_over_year(pairs_df), expected)


def test_volume_spike_requires_five_reviews_and_over_four_times_28_day_average(pairs):
    cases = {
        "just": (34, 1, 5),
        "equal": (35, 1, 5),
        "long ago": (35, 0, 5),
        "few": (0, 1, 4),
    }
    visits = []
    for location, (prior_count, prior_day, current_count) in cases.items():
        visits += [
            make_visit_row(make_january_date(prior_day), place=location)
        ] * prior_count + [
            make_visit_row(make_january_date(29), place=location)
        ] * current_count
    spikes_df = locations.volume_spikes(pairs(*visits)).filter(
        "log_date = '2022-01-29'"
    )
    assert_rows_equal(
        spikes_df,
        [
            ("just", make_january_date(29), 5, 5, 1, 34),
            ("long ago", make_january_date(29), 5, 5, 1, 0),
        ],
    )


def test_profiles_ignore_nulls_and_break_location_ties_by_name(pairs):
    user_visits = (
        make_visit_row(),
        make_visit_row(place="Alta", device="Tablet"),
        *[make_visit_row(MAR, 0, place=None)] * 2,
    )
    pairs_df = pairs(
        *user_visits,
        make_visit_row(None, None, 8, None, None),
        make_visit_row(user=None),
    )
    expected = [(7, 4, 2, JAN, MAR, 2, 2, "Alta"), (8, 1, 0, None, None, 0, 0, None)]
    assert_rows_equal(accounts.profiles(pairs_df), expected)


def test_cohorts_count_an_account_once_per_calendar_month(pairs):
    returning_user_visits = (
        make_visit_row(make_january_date(31)),
        make_visit_row(FEB),
        make_visit_row(FEB),
        make_visit_row(date(2023, 1, 1)),
    )
    pairs_df = pairs(
        *returning_user_visits,
        make_visit_row(user=8),
        make_visit_row(FEB, user=9),
        make_visit_row(None, user=9),
    )
    expected = [
        (JAN, 0, 2, 2, 1.0),
        (JAN, 1, 1, 2, 0.5),
        (JAN, 12, 1, 2, 0.5),
        (FEB, 0, 1, 1, 1.0),
    ]
    assert_rows_equal(accounts.cohorts(pairs_df), expected)


def test_location_history_starts_new_period_when_location_is_revisited(pairs):
    pairs_df = pairs(
        make_visit_row(MAR, place="Alta"),
        make_visit_row(MAR),
        make_visit_row(),
        make_visit_row(place=None),
        make_visit_row(FEB),
    )
    expected = [(7, 1, "Oslo", JAN, MAR, 2), (7, 2, "Alta", MAR, MAR, 1)]
    assert_rows_equal(
        accounts.location_history(pairs_df), [*expected, (7, 3, "Oslo", MAR, None, 1)]
    )


def test_system_switches_counts_self_transitions_and_skips_null_os(pairs):
    first_user_visits = (
        make_visit_row(),
        make_visit_row(system=None),
        make_visit_row(),
        make_visit_row(),
        make_visit_row(FEB, system="Apple iOS"),
    )
    pairs_df = pairs(
        *first_user_visits,
        make_visit_row(user=8),
        make_visit_row(user=8),
        make_visit_row(user=9),
    )
    expected = [("Linux", "Linux", 3, 2, 0.75), ("Linux", "Apple iOS", 1, 1, 0.25)]
    assert_rows_equal(accounts.system_switches(pairs_df), expected)


def test_duplicate_inflation_is_product_of_row_counts_on_both_join_sides(spark):
    def make_log_row(log_id, log_date, ingest_date):
        return (log_id, log_date, "Mobile", "Oslo", "Linux", None, ingest_date)

    reviews = [(7, 1, 1, JAN), (7, 0, 1, FEB), (7, 1, 2, JAN), (7, None, 3, JAN)]
    logs = [make_log_row(1, "01-05-2022", JAN)] * 3 + [
        make_log_row(3, "01-05-2022", JAN)
    ]
    logs += [make_log_row(2, "02-05-2022", JAN), make_log_row(2, "01-05-2022", FEB)]
    staged_dfs = create_df(spark, "staged_reviews", reviews), create_df(
        spark, "staged_logs", logs
    )
    assert_rows_equal(
        repeats.compute_duplicate_inflation(*staged_dfs),
        [(JAN, 2, 1, 7, 4, 3.5), (FEB, 0, 0, 1, 1, None)],
    )


def test_resent_rows_are_distinguished_from_new_rows_and_same_day_duplicates(spark):
    rows = [(1, "a", JAN), (None, None, JAN), (2, "b", FEB), (2, "b", FEB)]
    rows += [
        (1, "a", MAR),
        (1, "a", MAR),
        (None, None, MAR),
        (2, "b", MAR),
        (1, "edited", MAR),
    ]
    expected = [
        (JAN, 2, 2, 0, 0, None, 0),
        (FEB, 2, 1, 0, 1, None, 0),
        (MAR, 5, 1, 3, 1, JAN, 2),
    ]
    assert_rows_equal(
        repeats.count_resent_rows(create_df(spark, "raw_logs", rows)), expected
    )


def test_frequent_itemsets_of_duplicated_text_are_counted_across_partitions(
    spark, scattered, monkeypatch
):
    monkeypatch.setattr(word_sets, "TRIPLES_PER_LANE", 10)
    duplicated_words = list("abcdefgh")
    baskets = (
        [duplicated_words * 2] * 30
        + [["x", "y"]] * 5
        + [["x", "z"]] * 4
        + [["z"]]
        + [[]] * 60
    )
    reviews_df = create_df(spark, "words array<string>", zip(baskets)).repartition(
        7, "words"
    )
    expected = [(("x", "y"), 5, 0.05, 1 / 0.09)]
    for size in (2, 3):
        expected += [
            (itemset, 30, 0.3, 0.3 / 0.3**size)
            for itemset in combinations(duplicated_words, size)
        ]
    assert_rows_equal(word_sets.find_frequent_itemsets(reviews_df), expected)
