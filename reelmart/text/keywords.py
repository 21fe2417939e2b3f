"""Extensions, evaluation and error analysis for the keyword rule that flags reviews."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions import text
from reelmart.functions.dates import period_start
from reelmart.functions.measures import count_reviews, safe_divide
from reelmart.operators.groups import top_per_group
from reelmart.operators.ordered import OrderedGroups
from reelmart.operators.scratch import materialize
from reelmart.operators.words import get_active_keywords

NEGATIONS = ("not", "no", "never")


def match_keywords(
    reviews: DataFrame, stop_words: DataFrame, keywords: Collection[str]
) -> DataFrame:
    """Return each review's distinct matched keywords, match count (``hits``) and ``flag``."""
    matches = text.find_keyword_matches(
        F.col("review_str"), get_active_keywords(keywords, stop_words)
    )
    return reviews.withColumn("found", matches).select(
        "id_review",
        F.sort_array(F.array_distinct("found")).alias("matched"),
        F.size("found").alias("hits"),
        (F.size("found") > 0).cast("int").alias("flag"),
    )


def evaluate_keyword_rules(
    reviews: DataFrame, labels: DataFrame, keywords: Sequence[str]
) -> DataFrame:
    """Evaluate each keyword as a standalone classifier against the manual labels."""
    flags = F.array(
        *(text.keyword_flag(F.col("review_str"), [keyword]) for keyword in keywords)
    )
    actual = F.col("liked") == 1

    def build_confusion_matrix(index: int) -> Column:
        predicted = F.col("flags")[index] == 1
        return F.struct(
            F.lit(keywords[index]).alias("keyword"),
            F.count_if(predicted & actual).alias("true_pos"),
            F.count_if(predicted & ~actual).alias("false_pos"),
            F.count_if(~predicted & actual).alias("false_neg"),
            F.count_if(~predicted & ~actual).alias("true_neg"),
        )

    true_pos = F.col("true_pos")
    return (
        reviews.select("id_review", flags.alias("flags"))
        .join(labels, "id_review")
        .agg(
            F.array(*map(build_confusion_matrix, range(len(keywords)))).alias("rules"),
            count_reviews(),
        )
        .select(F.inline("rules"), "reviews")
        .withColumn(
            "rule_precision", safe_divide(true_pos, true_pos + F.col("false_pos"))
        )
        .withColumn("rule_recall", safe_divide(true_pos, true_pos + F.col("false_neg")))
        .withColumn("accuracy", safe_divide(true_pos + F.col("true_neg"), "reviews"))
        .drop("reviews")
    )


def find_keyword_blind_spots(
    reviews: DataFrame, keyword: str = text.POSITIVE_KEYWORDS[0]
) -> DataFrame:
    """Find reviews where the keyword is ``hidden`` by punctuation or always ``negated``."""
    if not keyword.isalpha():
        raise ValueError(f"the keyword must consist of letters: {keyword!r}")
    token_regex = text.token_pattern([keyword])
    patterns = {
        "token_hits": token_regex,
        "negated_hits": rf"{text.token_pattern(NEGATIONS)}\s+{token_regex}",
        "word_hits": rf"(?:\A|\P{{L}}){keyword.lower()}(?!\p{{L}})",
    }
    token_hits = F.col("token_hits")
    kind = F.when((token_hits == 0) & (F.col("word_hits") > 0), "hidden").when(
        (token_hits > 0) & (token_hits == F.col("negated_hits")), "negated"
    )
    hit_counts = [
        F.regexp_count("lowered", F.lit(regex)).alias(name)
        for name, regex in patterns.items()
    ]
    # Emit the counts through a generator so the filter does not recompute them for each reference.
    counts_if_present = F.when(
        F.col("lowered").contains(keyword.lower()), F.array(F.struct(hit_counts))
    )
    return (
        reviews.withColumn("lowered", F.lower("review_str"))
        .select("id_review", F.inline(counts_if_present))
        .select("id_review", kind.alias("kind"), *patterns)
        .filter(F.col("kind").isNotNull())
    )


def find_review_edits(raw_reviews: DataFrame) -> DataFrame:
    """Return each change to a review's text, with the flag before and after the edit."""
    # Edits are rare, so detect them by digest to avoid shuffling the text of unedited reviews.
    digest = F.coalesce(F.unhex(F.sha1("review_str")), F.lit(b""))
    edited_ids = (
        raw_reviews.groupBy("id_review")
        .agg((F.min(digest) != F.max(digest)).alias("edited"))
        .filter("edited")
    )
    versions = (
        raw_reviews.join(materialize(edited_ids, "edited"), "id_review", "left_semi")
        .select("id_review", "ingest_date", "review_str")
        .distinct()
    )
    text_changed = F.col("previous").isNotNull() & ~F.col("review_str").eqNullSafe(
        F.col("previous.review_str")
    )
    return (
        OrderedGroups.of(versions, "id_review", ["ingest_date", "review_str"])
        .with_previous("previous", "review_str")
        .with_running_count("edit_no", text_changed)
        .rows.filter(text_changed)
        .select(
            "id_review",
            F.col("edit_no").cast("int"),
            "ingest_date",
            text.keyword_flag(F.col("previous.review_str")).alias("flag_before"),
            text.keyword_flag(F.col("review_str")).alias("flag_after"),
        )
    )


def draw_stratified_sample(
    reviews: DataFrame, size: int = 50, seed: int = 0
) -> DataFrame:
    """Randomly sample ``size`` reviews per month and flag for a manual audit of the flag.

    Reviews are ranked by a hash of their id, so the sample does not depend on input order.
    """
    stratum_keys = ["month_start", "positive_review"]
    flagged = reviews.select(
        "id_review",
        period_start(F.col("ingest_date"), "month").alias("month_start"),
        text.keyword_flag(F.col("review_str")).alias("positive_review"),
        "review_str",
    )
    stratum_sizes = flagged.groupBy(*stratum_keys).agg(
        F.count("*").alias("stratum_size")
    )
    hash_order = [F.xxhash64(F.lit(seed), "id_review"), "id_review"]
    sample = top_per_group(flagged, stratum_keys, hash_order, size)
    return sample.join(stratum_sizes, stratum_keys).select(
        "id_review", *stratum_keys, "stratum_size", "review_str"
    )


def estimate_length_quantiles(
    reviews: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    accuracy: int = 2_000,
) -> DataFrame:
    """Estimate token count quantiles per flag, with relative rank error up to ``1 / accuracy``."""
    review_text = F.col("review_str")
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = F.percentile_approx(
        F.size(text.tokens(review_text)), probabilities, accuracy
    )
    by_percentile = F.arrays_zip(F.lit(list(percentiles)).alias("pct"), "token_count")
    return (
        reviews.groupBy(text.keyword_flag(review_text).alias("positive_review"))
        .agg(count_reviews(), quantiles.alias("token_count"))
        .select("positive_review", "reviews", F.inline(by_percentile))
        .select("positive_review", "pct", "reviews", "token_count")
    )
