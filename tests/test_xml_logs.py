"""Tests comparing XML log extraction with a DOM parser and Spark's XPath functions."""

import re
from collections import Counter, defaultdict
from datetime import date, datetime
from random import Random

from pyspark.sql import functions as F

from reelmart.operators.xml_logs import STAGED_FIELDS, with_log_fields
from reelmart.plans import queries as plans
from reelmart.plans.staging import extract_logs
from reelmart.quality import queries as quality
from reelmart.text import queries as text
from tests import awkward_data, brute_force
from tests.support import (
    assert_rows_equal,
    get_executed_plan,
    create_df,
    build_log_xml,
    collect_tuples,
)

DAY = date(2023, 1, 1)


def generate_logs(count):
    rng = Random(1)
    return [
        (review_id, awkward_data.generate_log_document(rng), DAY)
        for review_id in range(count)
    ]


def test_extracted_fields_match_dom_parser(spark):
    logs = generate_logs(20_000)
    assert_rows_equal(
        extract_logs(create_df(spark, "raw_logs", logs)), brute_force.staged_logs(logs)
    )


def test_fast_path_check_handles_snippets_injected_at_any_offset(spark):
    # Synthetic snippets that deliberately corrupt the document.
    snippets = [
        "<",
        ">",
        "&",
        "&lt;",
        "&#13;",
        "&#0;",
        "]]>",
        "<log>",
        "</log>",
        "<log/>",
        "<os/>",
    ]
    snippets += [
        "<?pi?>",
        "<!---->",
        "<log>x</log>",
        "\r",
        "\0",
        "\v",
        "\ufffe",
        "\ufffd",
        " ",
    ]
    xml = build_log_xml()
    offsets = range(len(xml) + 1)
    logs = [
        (i, xml[:i] + snippet + xml[i:], DAY) for i in offsets for snippet in snippets
    ]
    assert_rows_equal(
        extract_logs(create_df(spark, "raw_logs", logs)), brute_force.staged_logs(logs)
    )


def test_extracted_fields_match_xpath_for_well_formed_logs(spark):
    well_formed_logs = [
        row for row in generate_logs(500) if brute_force.parse_xml_root(row[1])
    ]
    df = create_df(spark, "raw_logs", well_formed_logs)
    xpaths = (F.lit(f"reviewlog/log/{name}") for name in STAGED_FIELDS.values())
    raw_cols = (F.xpath_string("log", xpath) for xpath in xpaths)
    xpath_cols = [
        F.nullif(F.btrim(col, F.lit(" \t\n\r")), F.lit("")) for col in raw_cols
    ]
    assert_rows_equal(
        extract_logs(df),
        collect_tuples(df.select("id_review", *xpath_cols, "ingest_date")),
    )


def test_malicious_xml_does_not_fail_job_or_read_local_files(spark, tmp_path):
    # Synthetic attack payloads: entity expansion, XXE, invalid UTF-8, extreme depth and width.
    (tmp_path / "private.txt").write_text("private")
    nested_entities = "".join(
        f'<!ENTITY e{n + 1} "{f"&e{n};" * 10}">' for n in range(12)
    )
    external_entity = f'<!ENTITY e SYSTEM "{tmp_path}/private.txt">'
    documents = [
        f'<!DOCTYPE reviewlog [<!ENTITY e0 "ha">{nested_entities}]>{build_log_xml(device="&e12;")}'.encode(),
        f'<!DOCTYPE r [{external_entity}]>{build_log_xml(device="&e;")}'.encode(),
        build_log_xml(device="\xff").encode("latin-1"),
        build_log_xml(device="<a>" * 50_000 + "deep" + "</a>" * 50_000).encode(),
        (
            "<reviewlog>" + "<log><device>many</device></log>" * 50_000 + "</reviewlog>"
        ).encode(),
    ]
    df = create_df(spark, "log binary", zip(documents)).select(
        F.col("log").cast("string")
    )
    assert_rows_equal(
        with_log_fields(df).select("device", "xml_fault"),
        [(None, "malformed")] * 3 + [("deep", None), ("many", None)],
    )


def test_filter_on_extracted_field_does_not_parse_twice(spark):
    df = extract_logs(create_df(spark, "raw_logs", generate_logs(10))).dropna()
    assert get_executed_plan(df).count("ArrowEvalPython") == 1


def test_rejected_logs_report_first_failed_check(spark, any_data_dir):
    def is_valid_date(value):
        try:
            return re.fullmatch(r"\d\d-\d\d-\d{4}", value) and datetime.strptime(
                value, "%m-%d-%Y"
            )
        except ValueError:
            return False

    def get_reason(key, log):
        root = brute_force.parse_xml_root(log)
        entries = brute_force.log_entries(log)
        required_values = brute_force.get_first_values(
            entries, ["logDate", "device", "location", "os"]
        )
        checks = {
            "no_log": (log or "").strip(" \t\n\v\f\r"),
            "malformed": root,
            "wrong_root": root and root.tagName == "reviewlog",
            "no_entry": entries,
            "missing_field": all(required_values),
            "bad_date": is_valid_date(required_values[0] or ""),
            "no_id": key is not None,
        }
        return next((name for name, passed in checks.items() if not passed), None)

    logs = brute_force.table(any_data_dir, "raw_logs")
    expected = [
        (key, day, log, reason)
        for key, log, day in logs
        if (reason := get_reason(key, log))
    ]
    assert len({row[-1] for row in expected}) == 7
    assert_rows_equal(quality.log_xml_rejects(spark, any_data_dir), expected)


def test_log_entries_are_flattened_to_one_row_each(spark, any_data_dir):
    expected = [
        (
            key,
            day,
            position,
            *brute_force.get_first_values([entry], awkward_data.LOG_ELEMENT_NAMES),
        )
        for key, log, day in set(brute_force.table(any_data_dir, "raw_logs"))
        for position, entry in enumerate(brute_force.log_entries(log), 1)
    ]
    assert_rows_equal(quality.log_entries(spark, any_data_dir), expected)


def test_element_profile_counts_every_element(spark, any_data_dir):
    occurrences_by_element = defaultdict(list)
    for row_id, (_, log, day) in enumerate(brute_force.table(any_data_dir, "raw_logs")):
        for entry in brute_force.log_entries(log):
            for name, value in entry:
                occurrences_by_element[name].append((row_id, len(value), day))
    expected = []
    for name, occurrences in occurrences_by_element.items():
        row_ids, lengths, days = zip(*occurrences)
        stats = len(set(row_ids)), len(row_ids), lengths.count(0), max(lengths)
        expected.append(
            (name, *stats, min(days), max(days), name in brute_force.STAGED_ELEMENTS)
        )
    assert_rows_equal(quality.log_element_profile(spark, any_data_dir), expected)


def test_top_words_are_grouped_by_device_from_latest_log(spark, any_data_dir):
    logs = brute_force.latest(brute_force.table(any_data_dir, "raw_logs")).values()
    devices = {
        key: device for key, _, device, *_ in brute_force.staged_logs(logs) if device
    }
    stop_words = brute_force.load_stop_words(any_data_dir)
    term_freqs = defaultdict(Counter)
    doc_freqs = defaultdict(Counter)
    raw_reviews = brute_force.table(any_data_dir, "raw_reviews")
    for key, _, review, _ in brute_force.latest(raw_reviews).values():
        if key in devices:
            term_freqs[devices[key]].update(brute_force.tokenize(review, stop_words))
            doc_freqs[devices[key]].update(
                set(brute_force.tokenize(review, stop_words))
            )
    expected = [
        (device, rank, word, counts[word], doc_freqs[device][word])
        for device, counts in term_freqs.items()
        for rank, word in enumerate(
            sorted(sorted(counts), key=counts.get, reverse=True)[:20], 1
        )
    ]
    assert_rows_equal(text.top_words_by_device(spark, any_data_dir), expected)


def test_new_locations_get_surrogate_keys_after_existing_locations(spark, any_data_dir):
    incoming_logs = brute_force.staged_logs(brute_force.table(any_data_dir, "raw_logs"))
    existing_locations = {
        row[3] for row in brute_force.table(any_data_dir, "staged_logs")
    } - {None}
    new_locations = {row[3] for row in incoming_logs} - existing_locations - {None}
    expected = [
        (name, name in new_locations, None if name in new_locations else key, key)
        for key, name in enumerate(sorted(existing_locations) + sorted(new_locations))
    ]
    assert_rows_equal(plans.dim_location_merge(spark, any_data_dir), expected)


def test_extracted_fields_match_xpath_for_markup_edge_cases(spark):
    documents = [
        build_log_xml().replace("<reviewlog>", '<reviewlog xmlns="urn:logs">'),
        build_log_xml().replace("<os>", "<app:build>7</app:build><os>"),
        build_log_xml(device="&lt;/log> &amp;lt;"),
        build_log_xml(device="<![CDATA[</log><os>x</os> &lt;]]>"),
        build_log_xml().replace("<log>", "<log></log><log><log>inner</log>"),
        '<?xml version="1.0" encoding="ISO-8859-1"?>' + build_log_xml(location="Öv"),
    ]
    df = create_df(spark, "log string", zip(documents))
    fields = {name: name for name in ("device", "location", "os")}
    xpath_cols = [
        F.xpath_string("log", F.lit(f"reviewlog/log/{name}")) for name in fields
    ]
    assert_rows_equal(
        with_log_fields(df, fields).select(*fields),
        collect_tuples(df.select(xpath_cols)),
    )
