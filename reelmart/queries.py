"""Query registry. Each query takes a SparkSession and a data directory and returns a DataFrame."""

import inspect
from collections.abc import Callable
from types import ModuleType

from reelmart.catalog import queries as catalog
from reelmart.models import queries as models
from reelmart.plans import queries as plans
from reelmart.quality import queries as quality
from reelmart.reports import queries as reports
from reelmart.text import queries as text


def collect_public_functions(*modules: ModuleType) -> dict[str, Callable]:
    """Return the modules' public functions by name, in definition order, excluding imports."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
    }


QUERIES = collect_public_functions(plans, catalog, quality, reports, text, models)
