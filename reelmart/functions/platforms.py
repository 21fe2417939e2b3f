"""Operating system name normalization and browser lookup."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelmart.functions.text import normalize_name

# The logs have no browser field, so each operating system maps to its typical browser.
BROWSER_BY_OS = {
    "Google Android": "Google Chrome",
    "Apple iOS": "Safari",
    "Apple MacOS": "Safari",
    "Linux": "Firefox",
    "Microsoft Windows": "Edge",
}


def browser(system: Column, browsers: Mapping[str, str] = BROWSER_BY_OS) -> Column:
    """Look up the browser by exact operating system name, returning null if there is no match."""
    return _map_lookup(system, browsers)


def canonicalize_os(
    system: Column, known_systems: Iterable[str] = BROWSER_BY_OS
) -> Column:
    """Return the canonical OS name matching ``system``, ignoring case and extra whitespace."""
    return _map_lookup(
        normalize_name(system), {name.lower(): name for name in known_systems}
    )


def _map_lookup(key: Column, mapping: Mapping[str, str]) -> Column:
    map_col = F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))
    return F.try_element_at(map_col, key)
