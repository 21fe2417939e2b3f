"""Tests for licence detection by sentence sequence, ignoring line wrapping and comment style."""

import pytest

from reelmart.llm.licence_rules import RIGHTS_RESERVED, Rulebook
from reelmart.llm.licences import scan_licences
from reelmart.llm.queries import document_licences
from tests.llm import corpus
from tests.support import assert_rows_equal

# The copyright holders in these notices are fictional.
BSD_OPENING = """/* Copyright (c) 2019 Example, Inc. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice, this
 *    list of conditions and the following disclaimer.
 * 2. Redistributions in binary form must reproduce the above copyright notice,
 *    this list of conditions and the following disclaimer in the documentation
 *    and/or other materials provided with the distribution.
"""
BSD_ENDORSEMENT = """ * 3. Neither the name of Example, Inc. nor the names of its contributors may
 *    be used to endorse or promote products derived from this software without
 *    specific prior written permission.
"""
BSD_CLOSING = """ * THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
 * AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED
 * WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.
 * IN NO EVENT SHALL THE COPYRIGHT HOLDER BE LIABLE FOR ANY DAMAGES, ON ANY THEORY
 * OF LIABILITY, ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF
 * ADVISED OF THE POSSIBILITY OF SUCH DAMAGE. */
"""
MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
    'and associated documentation files (the "Software"), to deal in the Software without '
    "restriction, subject to the following conditions: The above copyright notice and this "
    "permission notice shall be included in all copies or substantial portions of the Software. "
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, INCLUDING THE WARRANTIES OF '
    "MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT."
)
GPL_NOTICE = """# This program is free software: you can redistribute it and/or modify\r
# it under the terms of the GNU General Public License as published by\r
# the Free Software Foundation, either version 3 of the License, or\r
# (at your option) any later version.\r
"""
APACHE_NOTICE = """// Licensed under the Apache License, Version 2.0 (the "License");
// you may not use this file except in compliance with the License.
// You may obtain a copy of the License at
//
//     http://www.apache.org/licenses/LICENSE-2.0
"""
APACHE_TEXT = """Apache License
Version 2.0, January 2004
1. Definitions. "License" shall mean the terms and conditions for use, reproduction,
and distribution as defined by Sections 1 through 9 of this document.
"""
EXTRA_CLAUSE = " * 3. This licence ends if you sell the work.\n"

CASES = {
    "three clauses": (BSD_OPENING + BSD_ENDORSEMENT + BSD_CLOSING, ["BSD-3-Clause"], 0),
    "two clauses": (BSD_OPENING + BSD_CLOSING, ["BSD-2-Clause"], 0),
    "a foreign clause": (
        BSD_OPENING + EXTRA_CLAUSE + BSD_CLOSING,
        [RIGHTS_RESERVED],
        1,
    ),
    "clauses out of order": (BSD_CLOSING + BSD_OPENING, [RIGHTS_RESERVED], 0),
    "one line": (MIT, ["MIT"], 0),
    "a heading": ("The MIT License (MIT)\n" + MIT, ["MIT"], 0),
    "a full text": (APACHE_TEXT, ["Apache-2.0"], 0),
    "later versions": (GPL_NOTICE, ["GPL-3.0-or-later"], 0),
    "two licences": (APACHE_NOTICE + MIT + "\n" + MIT, ["Apache-2.0", "MIT"], 0),
    "a tag": ("x = 1\n# SPDX-License-Identifier: LGPL-2.1-only", ["LGPL-2.1-only"], 0),
    "British spelling": (
        "It is available under a CC BY-SA 4.0 licence.",
        ["CC-BY-SA-4.0"],
        0,
    ),
    "no keyword": ("Released under GPLv2", ["GPL-2.0-only"], 0),
    "a sign": ("© 2020 Someone. All Rights Reserved", [RIGHTS_RESERVED], 0),
    "a denial": ("This work is not licensed under the MIT License.", [], 1),
    "a mention": ("We walked under the bridge to MIT.", [], 0),
    "at the end of a long text": ("Some words. " * 100_000 + MIT, ["MIT"], 0),
    "an endless sentence": ("licensed under " * 100_000, [], 1),
    "empty": ("", [], 0),
    "null": (None, [], 0),
}
SAMPLE_LINES = {
    "All rights reserved.": RIGHTS_RESERVED,
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
}


@pytest.fixture(scope="module")
def scanned(spark):
    docs_df = corpus.create_documents_df(
        spark, enumerate(text for text, _, _ in CASES.values())
    )
    return dict(
        zip(CASES, scan_licences(docs_df).orderBy("doc_id").collect(), strict=True)
    )


@pytest.mark.parametrize("case", CASES)
def test_detects_licences_and_counts_unknown_sentences(scanned, case):
    assert (scanned[case].licences, scanned[case].n_unknown) == CASES[case][1:]


def test_sentences_are_listed_in_order(scanned):
    assert scanned["a foreign clause"].licence_sentences == (
        "rights_reserved bsd_permission bsd_source bsd_binary unknown as_is no_liability".split()
    )


def test_detects_licences_in_sample_documents(spark, data_dir):
    result = document_licences(spark, data_dir)
    expected = [
        (
            doc_id,
            tuple(
                sorted({SAMPLE_LINES[line] for line in SAMPLE_LINES if line in text})
            ),
        )
        for doc_id, text in corpus.read_sample_rows(
            data_dir, "documents", "doc_id", "text"
        )
    ]
    assert_rows_equal(result.select("doc_id", "licences"), expected)
    assert not corpus.uses_python_execution(result)


def test_handles_custom_rules_duplicate_rows_and_extra_columns(spark):
    rulebook = Rulebook(
        {"yes": "take it", "but": "take care"}, [("Own", ["yes", "but"])], ["take"]
    )
    docs_df = corpus.create_documents_df(spark, [(None, "Take it! Take care.")] * 2)
    docs_df = corpus.with_conflicting_columns(docs_df)
    result = scan_licences(docs_df, rulebook)
    assert_rows_equal(
        result.select("licences", "row", "`a.b`"), [(("Own",), "mine", "mine")] * 2
    )
    assert_rows_equal(scan_licences(docs_df.limit(0)), [])
