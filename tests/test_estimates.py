"""Tests that sketches and samples stay within their documented error bounds."""

from collections import Counter, defaultdict
from itertools import pairwise
from random import Random

from reelmart.reports import audience
from reelmart.reports.queries import approx_reviewers_rollup
from reelmart.sources.tables import read_table
from reelmart.text import keywords, phrases, queries
from reelmart.text.corpus import read_reviews
from tests import brute_force
from tests.support import assert_rows_equal, create_df, collect_tuples


def get_latest_reviews(data_dir):
    return brute_force.latest(brute_force.table(data_dir, "raw_reviews")).values()


def assert_frequent_phrases(result_df, tokenized_texts, one_in):
    counts = Counter(
        " ".join(bigram) for words in tokenized_texts for bigram in pairwise(words)
    )
    threshold = counts.total() / one_in
    estimates = dict(collect_tuples(result_df))
    assert {phrase for phrase, count in counts.items() if count >= threshold} <= set(
        estimates
    )
    for phrase, estimate in estimates.items():
        assert counts[phrase] >= threshold / 2
        assert abs(estimate - counts[phrase]) <= threshold / 2


def test_finds_all_frequent_phrases(spark, any_data_dir):
    stop_words = brute_force.load_stop_words(any_data_dir)
    rows = brute_force.table(any_data_dir, "raw_reviews")
    tokenized_texts = [brute_force.tokenize(text, stop_words) for _, _, text, _ in rows]
    assert_frequent_phrases(
        queries.approx_frequent_phrases(spark, any_data_dir), tokenized_texts, 5_000
    )


def test_finds_frequent_phrases_when_long_tail_exceeds_sketch_capacity(spark):
    rng = Random(0)
    tokenized_texts = [[str(rng.random()), "rare"] for _ in range(40_000)]
    tokenized_texts += [
        [str(count), "often"] for count in range(150, 800, 25) for _ in range(count)
    ]
    rng.shuffle(tokenized_texts)
    df = create_df(spark, "words array<string>", zip(tokenized_texts)).repartition(20)
    assert_frequent_phrases(
        phrases.find_frequent_phrases(df, one_in=100), tokenized_texts, 100
    )


def test_reviewer_estimates_are_within_tolerance_at_every_grain(spark, any_data_dir):
    users_by_period = defaultdict(list)
    for user_id, _, _, day in brute_force.table(any_data_dir, "staged_reviews"):
        periods = {
            "month": day.replace(day=1),
            "year": day.replace(month=1, day=1),
            "total": None,
        }
        for period in periods.items() if user_id is not None else ():
            users_by_period[period].append(user_id)
    rows = collect_tuples(approx_reviewers_rollup(spark, any_data_dir))
    assert len(rows) == len(users_by_period)
    for grain, start, row_count, approx_distinct in rows:
        exact_distinct = len(set(users_by_period[grain, start]))
        assert row_count == len(users_by_period[grain, start])
        assert abs(approx_distinct - exact_distinct) <= max(2, 0.05 * exact_distinct)


def test_incremental_monthly_sketches_match_full_recompute(
    spark, awkward_dir, tmp_path
):
    reviews_df = read_table(spark, awkward_dir, "staged_reviews")
    audience.store_monthly_sketches(
        reviews_df.filter("ingest_date < '2022-06-10'"), str(tmp_path)
    )
    incremental_df = reviews_df.filter("ingest_date >= '2022-06-01'")
    sketches_df = audience.store_monthly_sketches(incremental_df, str(tmp_path))
    expected_df = approx_reviewers_rollup(spark, awkward_dir)
    assert_rows_equal(
        audience.estimate_reviewers(sketches_df), collect_tuples(expected_df)
    )


def test_length_quantiles_are_within_rank_error_bound(spark, any_data_dir):
    lengths_by_flag = defaultdict(list)
    for _, _, text, _ in get_latest_reviews(any_data_dir):
        tokens = brute_force.tokenize(text)
        lengths_by_flag[int("good" in tokens)].append(len(tokens))
    rows = collect_tuples(queries.approx_review_lengths(spark, any_data_dir))
    assert len(rows) == 10
    for flag, percentile, size, length in rows:
        assert size == len(lengths_by_flag[flag])
        ranks = [
            rank
            for rank, value in enumerate(sorted(lengths_by_flag[flag]), 1)
            if value == length
        ]
        assert (
            min(abs(rank - size * percentile / 100) for rank in ranks) <= size / 200 + 1
        )


def test_audit_sample_fills_each_stratum_uniformly_and_deterministically(
    spark, any_data_dir
):
    strata = defaultdict(dict)
    for key, _, text, day in get_latest_reviews(any_data_dir):
        strata[day.replace(day=1), int("good" in brute_force.tokenize(text))][key] = (
            text
        )
    sample = collect_tuples(queries.review_audit_sample(spark, any_data_dir))
    for stratum, texts in strata.items():
        sampled = {
            key: (size, text)
            for key, *group, size, text in sample
            if tuple(group) == stratum
        }
        assert len(sampled) == min(50, len(texts))
        assert sampled == {key: (len(texts), texts[key]) for key in sampled}
        ranks = [rank for rank, key in enumerate(sorted(texts), 1) if key in sampled]
        assert len(texts) <= 50 or 0.3 < sum(ranks) / len(ranks) / len(texts) < 0.7
    assert_rows_equal(
        keywords.draw_stratified_sample(
            read_reviews(spark, any_data_dir).repartition(7)
        ),
        sample,
    )
