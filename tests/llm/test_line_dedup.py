"""Tests for line deduplication against hand-written cases and a brute-force reference."""

from itertools import combinations
from random import Random

import pytest
import regex

from reelmart.llm import line_dedup, repeats
from reelmart.llm.documents import key_documents
from reelmart.llm.line_dedup import (
    WORD_PATTERN,
    LineMatching,
    dedup_lines,
    extract_distinct_lines,
)
from reelmart.llm.queries import deduplicated_lines
from reelmart.operators import scratch
from tests.llm import corpus
from tests.support import assert_rows_equal, create_df


def tokenize_line(line):
    return tuple(regex.findall(WORD_PATTERN, line.lower()))


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_word in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_word != right_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def brute_force_line_dedup(rows, matching):
    first_seen = {}
    for doc_id, text in sorted(rows):
        for line_number, line in enumerate(text.split("\n")):
            first_seen.setdefault(tokenize_line(line), (doc_id, line_number))

    def is_similar(left, right):
        max_length = max(len(left), len(right))
        return (
            1 - edit_distance(left, right) / max_length
            >= matching.min_similarity - 1e-9
        )

    edges = [
        (first_seen[a], first_seen[b])
        for a, b in combinations(first_seen, 2)
        if is_similar(a, b)
    ]
    canonical_lines = set(
        corpus.find_connected_components(first_seen.values(), edges).values()
    )
    return [
        (
            doc_id,
            "\n".join(
                line
                for n, line in enumerate(text.split("\n"))
                if (doc_id, n) in canonical_lines
            ),
        )
        for doc_id, text in rows
    ]


@pytest.mark.parametrize("crowd_lines", [1, line_dedup.CROWD_LINES])
def test_finds_all_duplicates_at_similarity_threshold(spark, monkeypatch, crowd_lines):
    monkeypatch.setattr(line_dedup, "CROWD_LINES", crowd_lines)
    originals, similar, dissimilar = [], [], []
    for length in range(5, 70):
        replaced, shortened, changed = (
            corpus.generate_words(3 * length + n, length) for n in range(3)
        )
        # Evenly spaced edits leave the fewest n-grams intact.
        edit_positions = range(2, length - 2, 5)
        originals += map(" ".join, (replaced, shortened, changed))
        similar.append(corpus.replace_words(replaced, edit_positions))
        similar.append(
            " ".join(
                word for n, word in enumerate(shortened) if n not in edit_positions
            )
        )
        dissimilar.append(corpus.replace_words(changed, [0, *edit_positions]))
    rows = enumerate(map("\n".join, (originals, similar, dissimilar)))
    result = dedup_lines(corpus.create_documents_df(spark, rows)).drop("text")
    assert_rows_equal(
        result, [(0, len(originals), 0), (1, 0, len(similar)), (2, len(dissimilar), 0)]
    )


@pytest.mark.parametrize(("similarity", "vocabulary"), [(0.8, "abc"), (0.6, "abcdefg")])
def test_small_vocabulary_matches_brute_force(spark, similarity, vocabulary):
    rng = Random(0)
    matching = LineMatching(similarity)
    rows = [
        (n, " ".join(rng.choices(vocabulary, k=rng.randint(1, 11)))) for n in range(200)
    ]
    result = dedup_lines(corpus.create_documents_df(spark, rows), matching)
    assert_rows_equal(
        result.select("doc_id", "text"), brute_force_line_dedup(rows, matching)
    )


def test_large_variant_clusters_match_brute_force(spark, scattered, monkeypatch):
    monkeypatch.setattr(line_dedup, "TILE_SIDE_LINES", 8)
    rng, lines = Random(0), []
    for seed, num_variants in ((0, 150), (1, 20), (2, 3)):
        base_words = corpus.generate_words(seed, 40)
        for i in range(num_variants):
            words = (
                rng.sample(base_words, len(base_words)) if i % 10 == 0 else base_words
            )
            lines.append(
                corpus.replace_words(words, rng.sample(range(40), rng.randint(0, 4)))
            )
    rng.shuffle(lines)
    rows = [(doc_id, "\n".join(lines[doc_id::60])) for doc_id in range(60)]
    matching = LineMatching(min_similarity=0.95)
    expected = brute_force_line_dedup(rows, matching)
    assert (
        30 < sum(len(text.splitlines()) for _, text in expected) < len(set(lines)) - 20
    )
    result = dedup_lines(corpus.create_documents_df(spark, rows), matching)
    assert_rows_equal(result.select("doc_id", "text"), expected)


def test_shared_passage_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    comparison_counts = corpus.count_line_comparisons(monkeypatch)
    rows = list(enumerate(corpus.generate_lines_with_shared_passage(400)))
    assert_rows_equal(
        dedup_lines(corpus.create_documents_df(spark, rows)).select("doc_id", "text"),
        rows,
    )
    assert sum(comparison_counts) < len(rows)


@pytest.fixture
def bucket_rows(monkeypatch):
    """Return a list that records the row count of each materialised bucket membership table."""
    counts = []
    original_write = scratch._write_and_read

    def write_and_count(df, path):
        stored_df = original_write(df, path)
        if {"bucket", "node", "size"} <= set(stored_df.columns):
            counts.append(stored_df.count())
        return stored_df

    monkeypatch.setattr(scratch, "_write_and_read", write_and_count)
    return counts


def test_near_duplicates_use_one_bucket_despite_many_shared_ngrams(spark, bucket_rows):
    lines = [corpus.generate_words(seed, 200) for seed in range(10)]
    variants = [corpus.replace_words(words, [100]) for words in lines]
    rows = [(1, "\n".join(map(" ".join, lines))), (2, "\n".join(variants))]
    assert_rows_equal(
        dedup_lines(corpus.create_documents_df(spark, rows)).drop("text"),
        [(1, 10, 0), (2, 0, 10)],
    )
    assert sum(bucket_rows) == 20


def test_lines_with_two_boilerplate_passages_are_not_bucketed_by_word(
    spark, bucket_rows
):
    passage_a = corpus.generate_words(0, 20)
    passage_b = corpus.generate_words(1, 20)
    passages = [passage_a] * 80 + [passage_b] * 80 + [passage_a + passage_b] * 40
    rows = [
        (n, " ".join([*(f"own{n}x{position}" for position in range(15)), *passage]))
        for n, passage in enumerate(passages)
    ]
    assert_rows_equal(
        dedup_lines(corpus.create_documents_df(spark, rows)).select("doc_id", "text"),
        rows,
    )
    ngram_bucket_rows, word_bucket_rows = bucket_rows
    assert ngram_bucket_rows > 0 and word_bucket_rows == 0


def test_singleton_ngrams_are_not_shuffled_as_individual_rows(
    spark, monkeypatch, capsys
):
    original_write = scratch._write_and_read

    def explain_and_write(df, path):
        df.collect()
        df.explain("formatted")
        return original_write(df, path)

    monkeypatch.setattr(scratch, "_write_and_read", explain_and_write)
    rows = [
        (n, " ".join(f"w{n}x{position}" for position in range(500))) for n in range(100)
    ]
    result = dedup_lines(
        corpus.create_documents_df(spark, [*rows, (100, f"{rows[0][1]} more")])
    )
    assert_rows_equal(result.select("doc_id", "text"), [*rows, (100, "")])
    shuffle_row_counts = regex.findall(
        r"ShuffleQueryStage.*rowCount=([\d.E+]+)", capsys.readouterr().out
    )
    assert 0 < sum(map(float, shuffle_row_counts)) < 100 * 500 / 5


def test_spreading_hot_ngrams_across_slots_preserves_matches(
    spark, scattered, monkeypatch
):
    monkeypatch.setattr(line_dedup, "PROBE_ONE_IN", 2)
    monkeypatch.setattr(line_dedup, "CROWD_LINES", 4)
    monkeypatch.setattr(repeats, "HOT_USES", 2)
    monkeypatch.setattr(repeats, "MAX_HOT_GRAMS", 40)
    monkeypatch.setattr(repeats, "SLOT_VALUES", 16)
    rng, original_conf = Random(1), spark.conf.getAll
    rows = [(n, " ".join(rng.choices("abc", k=rng.randint(4, 12)))) for n in range(200)]
    result = dedup_lines(corpus.create_documents_df(spark, rows))
    assert_rows_equal(
        result.select("doc_id", "text"), brute_force_line_dedup(rows, LineMatching())
    )
    changed_keys = {key for key, _ in spark.conf.getAll.items() ^ original_conf.items()}
    assert changed_keys <= {scratch._SHUFFLE_CLEANUP_CONF}


def test_line_normalisation_preserves_unicode_words(spark):
    # Random strings of letters, combining marks, digits, whitespace and symbols, some above U+FFFF.
    rng = Random(0)
    characters = "aZ7 ,_\t\r\0\xa0É²中\u0301\U00010400\U00020000\U0001f600"
    rows = [(n, "".join(rng.choices(characters, k=n % 9))) for n in range(3000)]
    docs_df = corpus.create_documents_df(spark, rows)
    actual = docs_df.select(
        "doc_id", line_dedup._normalise_line(docs_df["text"]).alias("line")
    )
    assert_rows_equal(actual, [(n, " ".join(tokenize_line(text))) for n, text in rows])


def test_handles_nulls_duplicates_long_lines_and_extra_columns(spark):
    long_line_words = corpus.generate_words(0, 20_000)
    rows = [
        (2, "Accept  COOKIES!\n\nOwn line\n---\nown line"),
        (1, "accept cookies\n\n---"),
        (3, "Accept cookies"),
        (4, None),
        (5, ""),
        (6, "twice"),
        (6, "twice"),
        (7, "Café au lait"),
        (None, "CAFÉ AU LAIT\r"),
        (8, " ".join(long_line_words)),
        (9, corpus.replace_words(long_line_words, [19_999]) + "\nthe end"),
    ]
    result = dedup_lines(
        corpus.with_conflicting_columns(corpus.create_documents_df(spark, rows))
    )
    expected = [
        (2, "\nOwn line\n---", 1, 2),
        (1, "accept cookies\n\n---", 1, 0),
        (3, "", 0, 1),
        (4, None, 0, 0),
        (5, "", 0, 0),
        (6, "twice", 1, 0),
        (6, "twice", 1, 0),
        (7, "", 0, 1),
        (None, "CAFÉ AU LAIT\r", 1, 0),
        (8, " ".join(long_line_words), 1, 0),
        (9, "the end", 1, 1),
    ]
    actual = result.select("doc_id", "text", "n_kept", "n_removed", "lines", "`a.b`")
    assert_rows_equal(actual, [(*row, "mine", "mine") for row in expected])


def test_finds_all_near_duplicate_lines_in_large_document(spark):
    lines = [" ".join(corpus.generate_words(seed, 6)) for seed in range(30_000)]
    near_duplicate_text = "\n".join(f"{line} {line.split()[-1]}" for line in lines)
    rows = [(1, "\n".join(lines)), *[(2, near_duplicate_text)] * 3]
    result = dedup_lines(corpus.create_documents_df(spark, rows)).drop("text")
    assert_rows_equal(result, [(1, 30_000, 0), *[(2, 0, 30_000)] * 3])


def test_detects_duplicate_of_very_long_line_with_inserted_word(spark):
    lines = [" ".join(f"w{line}x{n}" for n in range(16_385)) for line in range(4)]
    rows = [(1, "\n".join(lines)), (2, "\n".join(f"inserted {line}" for line in lines))]
    assert_rows_equal(
        dedup_lines(corpus.create_documents_df(spark, rows)).drop("text"),
        [(1, 4, 0), (2, 0, 4)],
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(dedup_lines(corpus.create_documents_df(spark, [])), [])


def test_removes_duplicate_lines_from_sample_documents(spark, data_dir):
    result = deduplicated_lines(spark, data_dir)
    input_texts = [
        text for (text,) in corpus.read_sample_rows(data_dir, "documents", "text")
    ]
    output_texts = [row.text for row in result.collect()]
    input_lines, output_lines = (
        [
            words
            for text in texts
            for line in text.split("\n")
            if (words := tokenize_line(line))
        ]
        for texts in (input_texts, output_texts)
    )
    assert len(output_texts) == len(input_texts)
    assert (
        0.95 * len(set(input_lines))
        < len(output_lines)
        == len(set(output_lines))
        < len(set(input_lines))
    )
    keyed_df = key_documents(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", "text"
    )
    assert not corpus.uses_python_execution(
        result
    ) and not corpus.uses_python_execution(extract_distinct_lines(keyed_df))
