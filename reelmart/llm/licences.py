"""Sentence-based licence detection using only DataFrame functions, with no shuffle.

Each text is normalised and split into sentences. Legal sentences are mapped to the IDs of known
licence sentences, and ordered rules then map ID sequences to licences (German, Manabe and Inoue,
2010). A licence with an added or missing clause therefore matches no rule, and is surfaced for
manual review instead of being misclassified as the original.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.llm.documents import with_results
from reelmart.llm.licence_rules import RIGHTS_RESERVED, STANDARD_RULEBOOK, Rulebook

UNKNOWN = "unknown"

# Applied in order to lower-cased text. Every possible sentence boundary becomes a newline.
_NORMALISATION_RULES = (
    (r"https?://\S*[^\s.,;>)]", "url"),
    ("licence", "license"),
    ("©", " copyright "),
    (r"""[.!?:;]["')\]]*+(?!\S)""", "\n"),
    (r"[^\p{L}\p{N}.\n]|(?<!\d)\.|\.(?!\d)", " "),
    (" {2,}", " "),
    (r" ?\n\s*", "\n"),
)


def scan_licences(
    documents: DataFrame, rulebook: Rulebook = STANDARD_RULEBOOK, text_col: str = "text"
) -> DataFrame:
    """Add a sorted, distinct array of the ``licences`` detected in each row's full text.

    ``licence_sentences`` lists the IDs of the legal sentences in order, and ``n_unknown`` counts the
    unrecognised ones. All three overwrite existing columns of the same name. "All rights reserved"
    is reported only if no other licence is found, since open licences often begin with it.

    Null, empty and non-legal texts produce empty arrays. Results depend only on the row's text, so
    IDs, duplicate rows and other columns have no effect.
    """
    text = F.col("text")
    df = documents.select(F.struct("*").alias("row"), F.lower(text_col).alias("text"))
    df = df.withColumn(
        "text", F.when(_may_contain_legal_text(text, rulebook), _normalise_text(text))
    )
    sentence_ids = F.coalesce(_identify_sentences(text, rulebook), F.array())
    sentences = F.col("sentences")
    licences = F.col("licences")
    df = df.select("row", sentence_ids.alias("sentences"))
    df = df.withColumn("licences", _apply_rules(sentences, rulebook))
    explicit_licences = F.array_remove(licences, RIGHTS_RESERVED)
    result_cols = {
        "licences": F.when(F.size(licences) > 1, explicit_licences).otherwise(licences),
        "licence_sentences": sentences,
        "n_unknown": F.size(sentences) - F.size(F.array_remove(sentences, UNKNOWN)),
    }
    return with_results(df, result_cols)


def _may_contain_legal_text(text: Column, rulebook: Rulebook) -> Column:
    """Build a cheap prefilter for text that may contain a known or unknown legal sentence."""
    stems = {keyword.split()[-1] for keyword in (*rulebook.keywords, *rulebook.cues)}
    return reduce(or_, (text.contains(stem) for stem in sorted({*stems, "©"})))


def _normalise_text(text: Column) -> Column:
    for pattern, replacement in _NORMALISATION_RULES:
        text = F.regexp_replace(text, pattern, replacement)
    return F.trim(text)


def _identify_sentences(text: Column, rulebook: Rulebook) -> Column:
    """Return the IDs of the legal sentences in a normalised text.

    A known sentence starts and ends at a possible sentence boundary but may span others, since
    licence texts are line-wrapped and contain abbreviations. Other text is split at every boundary.
    """
    patterns = {
        name: pattern.replace(" ", r"\s")
        for name, pattern in rulebook.sentences.items()
    }
    sentence_pattern = "|".join([*patterns.values(), ".+"])
    sentences = F.regexp_extract_all(text, F.lit(f"(?md)^(?:{sentence_pattern})$"), 0)

    def classify_sentence(sentence: Column) -> Column:
        matches = (
            F.when(sentence.rlike(rf"\A(?:{patterns[name]})\z"), name)
            for name in patterns
        )
        return F.coalesce(
            *matches, F.when(sentence.rlike("|".join(rulebook.keywords)), UNKNOWN)
        )

    candidates = F.filter(
        sentences, lambda sentence: _may_contain_legal_text(sentence, rulebook)
    )
    return F.array_compact(F.transform(candidates, classify_sentence))


def _apply_rules(sentence_ids: Column, rulebook: Rulebook) -> Column:
    """Apply the rules in order and return the matched licences. Each match consumes its sentences."""

    def apply_rule(acc: Column, rule: Column) -> Column:
        updated = F.struct(
            F.replace(acc["rest"], rule["run"], F.lit("<>")).alias("rest"),
            F.array_union(acc["found"], F.array(rule["licence"])).alias("found"),
        )
        return F.when(acc["rest"].contains(rule["run"]), updated).otherwise(acc)

    rules = [
        F.struct(
            F.lit(licence).alias("licence"),
            F.lit(f"<{'><'.join(sequence)}>").alias("run"),
        )
        for licence, sequence in rulebook.rules
    ]
    serialised_ids = F.concat(F.lit("<"), F.array_join(sentence_ids, "><"), F.lit(">"))
    empty_array = F.array().cast("array<string>")
    initial = F.struct(serialised_ids.alias("rest"), empty_array.alias("found"))
    licences = F.sort_array(F.aggregate(F.array(*rules), initial, apply_rule)["found"])
    return F.when(F.size(sentence_ids) > 0, licences).otherwise(empty_array)
