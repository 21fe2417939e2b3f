"""Extract values from the XML access logs in a ``log`` column.

A log has a ``<reviewlog>`` root containing any number of ``<log>`` entries, with one element per
value. A value is the element's full decoded text, without comments or surrounding whitespace.

Spark's ``xpath_string`` fails the task on a malformed document, and ``from_xml`` neither checks
the root nor reads to the end, so neither can validate a log. Nearly all documents are simple
enough to be validated by a regular expression in the JVM. The rest are sent in Arrow batches to a
full XML parser, which either returns an error code or rewrites them as flat text. The same Spark
expressions then extract values from both kinds.
"""

import re
import string
import sys
from collections.abc import Mapping
from xml.etree import ElementTree
from xml.parsers import expat

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.text import trim_space

# Pickle by value so executors can run the parser without having this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maps each staged column name to its XML element name.
STAGED_FIELDS = {
    "log_date": "logDate",
    "device": "device",
    "location": "location",
    "os": "os",
    "phone_number": "phoneNumber",
}

# A simple document is well-formed by construction: its entries hold values, and it has no
# attributes, comments, CDATA, deeper nesting, carriage returns, forbidden characters or entities
# other than &amp; and &lt;. Characters are listed individually because Java matches such a
# character class seven times faster than one made of ranges.
_CONTROL_CHARS = "".join(
    rf"\x{code:02X}" for code in range(32) if chr(code) not in "\t\n"
)
_CHARACTERS = rf"[^<&\]{_CONTROL_CHARS}\x{{FFFD}}-\x{{FFFF}}]*"
_TEXT = rf"{_CHARACTERS}(?:&(?:amp|lt);{_CHARACTERS})*+"
_WHITESPACE = r"[ \t\n]*"
_ELEMENT = rf"<(?!log>)([{string.ascii_letters}]+)(?:>{_TEXT}</\1>|/>){_WHITESPACE}"
_SIMPLE_DOCUMENT = (
    r'\A(?:<\?xml version="1\.0" encoding="UTF-8"\?>)?'
    rf"{_WHITESPACE}<reviewlog>{_WHITESPACE}(?:<log>{_WHITESPACE}(?:{_ELEMENT})++</log>{_WHITESPACE})++</reviewlog>{_WHITESPACE}\z"
)

# Matches what follows an element name in flat text, capturing the raw value.
_ELEMENT_VALUE = "(?:>([^<]*)</|/>)"
# Matches flat text through the end of the next entry.
_ENTRY = r"\G(?:[^<]*<(?!/log>))*+[^<]*</log>"


def with_log_fields(
    df: DataFrame, fields: Mapping[str, str] = STAGED_FIELDS
) -> DataFrame:
    """Add one column per field, plus an ``xml_fault`` error code.

    Each field takes the value of the first matching element in any entry, or null if that is
    missing or blank. ``xml_fault`` is null for a valid log with entries, and otherwise ``no_log``,
    ``malformed``, ``wrong_root`` or ``no_entry``.
    """
    return (
        _with_flat_text(df)
        .withColumns(_extract_first_values("_flat", fields))
        .drop("_flat")
    )


def explode_entries(df: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Explode ``log`` into one row per entry, with its ``fields`` and a 1-based ``entry_no``."""
    entries = F.regexp_extract_all("_flat", F.lit(_ENTRY), 0)
    return (
        _with_flat_text(df)
        .select(
            *df.drop("log").columns, F.posexplode(entries).alias("entry_no", "_entry")
        )
        .withColumns(
            {"entry_no": F.col("entry_no") + 1}
            | _extract_first_values("_entry", fields)
        )
        .drop("_entry")
    )


def explode_elements(df: DataFrame) -> DataFrame:
    """Explode ``log`` into one row per ``element`` of each entry, with its ``value``.

    Each distinct element name gets one extra null-valued row per document, so documents can be
    counted without assigning them ids.
    """
    names, values = (
        F.regexp_extract_all("_flat", F.lit(f"<([^<>/]+){_ELEMENT_VALUE}"), group)
        for group in (1, 2)
    )
    names_with_markers = F.concat("_names", F.array_distinct("_names")).alias("element")
    return (
        _with_flat_text(df)
        .withColumns({"_names": names, "value": values})
        .select(
            *df.drop("log").columns, F.inline(F.arrays_zip(names_with_markers, "value"))
        )
        .withColumn("value", _unescape_xml(F.col("value")))
    )


def _extract_first_values(
    flat_col: str, fields: Mapping[str, str]
) -> dict[str, Column]:
    def extract_value(element: str) -> Column:
        raw_value = F.regexp_extract(
            flat_col, f"<{re.escape(element)}{_ELEMENT_VALUE}", 1
        )
        return F.nullif(_unescape_xml(raw_value), F.lit(""))

    return {name: extract_value(element) for name, element in fields.items()}


def _unescape_xml(raw_value: Column) -> Column:
    value = F.replace(trim_space(raw_value), F.lit("&lt;"), F.lit("<"))
    return F.replace(value, F.lit("&amp;"), F.lit("&"))


def _with_flat_text(df: DataFrame) -> DataFrame:
    """Add ``xml_fault`` and, for valid logs, the flattened entries in ``_flat``."""
    # The parser is deterministic, but is marked otherwise so Spark won't copy it into later filters.
    parse_udf = F.arrow_udf(
        _flatten_documents, "fault string, flat string"
    ).asNondeterministic()
    log = F.col("log")
    is_simple = F.col("_plain")
    parsed = F.col("_parsed")
    return (
        df.withColumn("_plain", log.rlike(_SIMPLE_DOCUMENT))
        .withColumn("_parsed", parse_udf(F.when(~is_simple, log).cast("binary")))
        .select(
            *df.columns,
            F.when(log.isNull(), "no_log")
            .otherwise(parsed["fault"])
            .alias("xml_fault"),
            F.when(is_simple, log).otherwise(parsed["flat"]).alias("_flat"),
        )
    )


def _flatten_documents(documents: pa.Array) -> pa.Array:
    results = [
        None if doc is None else _flatten_document(doc) for doc in documents.to_pylist()
    ]
    return pa.array(results, pa.struct({"fault": pa.string(), "flat": pa.string()}))


def _flatten_document(document: bytes) -> dict[str, str]:
    """Flatten each entry to ``<name>value</>...</log>``, or return the document's ``fault``."""
    if not document.strip():
        return {"fault": "no_log"}
    try:
        root = _parse_xml(document)
    except expat.ExpatError:
        return {"fault": "malformed"}
    if root.tag != "reviewlog":
        return {"fault": "wrong_root"}
    parts = []
    for entry in root.iterfind("log"):
        for element in entry:
            value = (
                "".join(element.itertext()).replace("&", "&amp;").replace("<", "&lt;")
            )
            parts.append(f"<{element.tag}>{value}</>")
        parts.append("</log>")
    return {"flat": "".join(parts)} if parts else {"fault": "no_entry"}


def _parse_xml(document: bytes) -> ElementTree.Element:
    """Parse the document and return its root. Like Spark's XPath, this is not namespace-aware."""
    builder = ElementTree.TreeBuilder()
    parser = expat.ParserCreate("UTF-8")
    parser.StartElementHandler = builder.start
    parser.EndElementHandler = builder.end
    parser.CharacterDataHandler = builder.data
    # Returning 0 rejects external entities, so the document is reported as malformed.
    parser.ExternalEntityRefHandler = lambda *_: 0
    parser.Parse(document, True)
    return builder.close()
