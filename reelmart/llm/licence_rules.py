"""Sentence patterns and matching rules for licence detection.

Patterns are regular expressions over normalised text: lower case, without punctuation except inside
version numbers, with "license" in American spelling and every URL replaced by "url". The wording
comes from the licence texts and their standard notices, and licence names are SPDX identifiers.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


@dataclass(frozen=True)
class Rulebook:
    """The patterns and rules used by a licence scan.

    ``sentences`` maps sentence IDs to patterns, and ``rules`` pairs each licence with a sequence of
    sentence IDs. Both are tried in order, and earlier matches take precedence. An unmatched sentence
    counts as legal text if it contains one of the ``keywords``. Every known sentence must contain a
    keyword or one of the ``cues``, so that the scan can cheaply skip texts that have neither.
    """

    sentences: Mapping[str, str]
    rules: Sequence[tuple[str, Sequence[str]]]
    keywords: Sequence[str]
    cues: Sequence[str] = ()


_KEYWORDS = (
    "licen",
    "copyright",
    "rights",
    "warrant",
    "liabilit",
    "be liable",
    "permission",
    "redistribut",
    "public domain",
    "the software",
    "this software",
)

_GAP_PATTERN = "(?s:.){0,400}?"
_GNU_LICENCES = {
    "GPL": ("gnu general public license", (2, 3)),
    "LGPL": ("gnu (?:lesser|library) general public license", (2, 2.1, 3)),
    "AGPL": ("gnu affero general public license", (3,)),
}
_CREATIVE_COMMONS_TERMS = {
    "BY": "(?:by|attribution)",
    "NC": "(?:nc|non ?commercial)",
    "ND": "(?:nd|no ?deriv(?:ative)?s)",
    "SA": "(?:sa|share ?alike)",
}
_CREATIVE_COMMONS_KINDS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")


def _version_pattern(version: float) -> str:
    digits = (
        rf"{version:.0f}(?:\.0)?"
        if version == int(version)
        else str(version).replace(".", r"\.")
    )
    return rf" ?(?:version |v ?)?{digits}"


def _licence_name_patterns() -> dict[str, str]:
    """Map each SPDX identifier to a pattern matching the licence's name variants."""
    patterns = {
        "MIT": "mit",
        "ISC": "isc",
        "Apache-2.0": f"apache(?: software)?(?: license)?{_version_pattern(2)}",
        "BSD-2-Clause": "(?:bsd 2 clause|2 clause bsd|simplified bsd)",
        "BSD-3-Clause": "(?:bsd 3 clause|3 clause bsd|(?:new|modified|revised) bsd)",
        "MPL-2.0": f"(?:mpl|mozilla public license){_version_pattern(2)}",
        "EPL-2.0": f"(?:epl|eclipse public license){_version_pattern(2)}",
        "BSL-1.0": f"(?:bsl|boost software license){_version_pattern(1)}",
        "CC0-1.0": f"(?:cc0|creative commons (?:zero|cc0))(?:{_version_pattern(1)})?(?: universal)?",
        "Unlicense": "unlicense",
    }
    for family, (title, versions) in _GNU_LICENCES.items():
        for version in versions:
            pattern = (
                f"(?:{title}|(?:gnu )?{family.lower()}){_version_pattern(version)}"
            )
            patterns[f"{family}-{version:.1f}-or-later"] = (
                f"{pattern} or (?:any )?later(?: version)?"
            )
            patterns[f"{family}-{version:.1f}-only"] = f"{pattern}(?: only)?"
    for kind in _CREATIVE_COMMONS_KINDS:
        terms = " ".join(_CREATIVE_COMMONS_TERMS[term] for term in kind.split("-"))
        for version in (3, 4):
            pattern = f"(?:cc|creative commons) {terms}{_version_pattern(version)}"
            patterns[f"CC-{kind}-{version:.1f}"] = (
                f"{pattern}(?: international| unported)?"
            )
    return patterns


def _grant_pattern(name_pattern: str) -> str:
    """Build a pattern for a sentence or tag that places a work under the given licence."""
    subject = r"(?:(?:\S+ ){1,6}?(?:is|are) )?"
    verb = "(?:licensed|released|distributed|published|provided|(?:made )?available)"
    sentence = f"{subject}{verb} under (?:the terms of )?(?:the |an? )?"
    return f"(?:{sentence}|spdx license identifier |license ){name_pattern}(?: license| the license)?"


def _gnu_notice_patterns() -> dict[str, str]:
    """The standard notice of each GNU licence, with and without its later versions."""
    notices = {}
    for family, (title, versions) in _GNU_LICENCES.items():
        prefix = (
            r"(?:\S+ ){1,6}?is free software you can redistribute it and or modify it under the "
            f"terms of the {title}"
        )
        publisher = " as published by the free software foundation"
        for version in versions:
            version_regex = _version_pattern(version)
            notices[f"{family}-{version:.1f}-or-later"] = (
                f"{prefix}{publisher} either{version_regex}(?: of the license)? "
                "or at your option any later version"
            )
            notices[f"{family}-{version:.1f}-only"] = (
                f"{prefix}(?:{version_regex}{publisher}|{publisher}{version_regex}(?: of the license)?)"
            )
    return notices


_CLAUSES = {
    "mit_permission": (
        "permission is hereby granted free of charge to any person obtaining a copy of this "
        f"software{_GAP_PATTERN}subject to the following conditions"
    ),
    "mit_notice": (
        "the above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the software"
    ),
    "isc_permission": (
        "permission to use copy modify and(?: or)? distribute this software for any purpose with "
        "or without fee is hereby granted provided that the above copyright notice and this "
        "permission notice appear in all copies"
    ),
    "bsd_permission": (
        "redistribution and use in source and binary forms with or without modification are "
        "permitted provided that the following conditions are met"
    ),
    "bsd_source": (
        "redistributions of source code must retain the above copyright notice this list of "
        "conditions and the following disclaimer"
    ),
    "bsd_binary": (
        f"redistributions in binary form must reproduce the above copyright notice{_GAP_PATTERN}"
        "provided with the distribution"
    ),
    "bsd_endorsement": (
        f"(?:neither the name|the names?) of {_GAP_PATTERN}to endorse or promote products derived from "
        "this software without specific prior written permission"
    ),
    "apache_compliance": "you may not use this file except in compliance with the license",
    "apache_copy": "you may obtain a copy of the license at url",
    "apache_as_is": (
        f"unless required by applicable law or agreed to in writing{_GAP_PATTERN}without warranties or "
        "conditions of any kind either express or implied"
    ),
    "apache_details": (
        "see the license for the specific language governing permissions and limitations under "
        "the license"
    ),
    "apache_title": f"apache license{_version_pattern(2)} january 2004",
    "apache_definition": (
        "license shall mean the terms and conditions for use reproduction and distribution as "
        "defined by sections 1 through 9 of this document"
    ),
    "lgpl3_title": "gnu lesser general public license version 3 29 june 2007",
    "gnu_verbatim": (
        "everyone is permitted to copy and distribute verbatim copies of this license document but "
        "changing it is not allowed"
    ),
    "heading": "(?:the )?(?:mit|isc|bsd [23] clause) license(?: mit)?",
    "mpl_terms": (
        f"this source code form is subject to the terms of the mozilla public license{_version_pattern(2)}"
    ),
    "unlicense_release": "this is free and unencumbered software released into the public domain",
    "gnu_no_warranty": (
        r"(?:\S+ ){1,6}?is distributed in the hope that it will be useful but without any warranty"
        f"{_GAP_PATTERN}for a particular purpose"
    ),
    "gnu_details": r"see the gnu (?:\S+ )?general public license for more details",
    "as_is": (
        f"(?:the|this) software is provided {_GAP_PATTERN}as is{_GAP_PATTERN}warrant{_GAP_PATTERN}"
        "(?:noninfringement|are disclaimed|merchantability and fitness)"
    ),
    "no_liability": (
        f"in no event shall {_GAP_PATTERN}be liable for any {_GAP_PATTERN}arising {_GAP_PATTERN}"
        "(?:dealings in the software|performance of this software|possibility of such damages?)"
    ),
    "rights_reserved": "(?:copyright .*? )?all rights reserved",
    "copyright": r"copyright (?:c |copyright )?\d{4}.*",
}

# Order matters: longer sequences must precede the sequences they contain.
_CLAUSE_RULES = (
    (
        "BSD-3-Clause",
        ("bsd_permission", "bsd_source", "bsd_binary", "bsd_endorsement", "as_is"),
    ),
    ("BSD-2-Clause", ("bsd_permission", "bsd_source", "bsd_binary", "as_is")),
    ("BSD-1-Clause", ("bsd_permission", "bsd_source", "as_is")),
    ("MIT", ("mit_permission", "mit_notice", "as_is")),
    ("ISC", ("isc_permission", "as_is")),
    ("Apache-2.0", ("grant:Apache-2.0", "apache_compliance", "apache_copy")),
    ("Apache-2.0", ("apache_title", "apache_definition")),
    ("LGPL-3.0-only", ("lgpl3_title", "copyright", "gnu_verbatim")),
    ("MPL-2.0", ("mpl_terms",)),
    ("Unlicense", ("unlicense_release",)),
)


def _build_standard_rulebook() -> Rulebook:
    standalone = {
        f"notice:{name}": pattern for name, pattern in _gnu_notice_patterns().items()
    }
    standalone |= {
        f"grant:{name}": _grant_pattern(pattern)
        for name, pattern in _licence_name_patterns().items()
    }
    rules = [
        (sentence_id.partition(":")[2], (sentence_id,)) for sentence_id in standalone
    ]
    fallback_rule = (RIGHTS_RESERVED, ("rights_reserved",))
    return Rulebook(
        _CLAUSES | standalone,
        [*_CLAUSE_RULES, *rules, fallback_rule],
        _KEYWORDS,
        ["under"],
    )


STANDARD_RULEBOOK = _build_standard_rulebook()
