"""Warehouse-safe column names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def column_name(name: Column) -> Column:
    """Snake-case, lower-case name with only ``a-z``, ``0-9`` and ``_``.

    An underscore goes before each upper-case letter that follows a lower-case letter
    or digit; every run of other characters becomes one ``_``; a name starting with a
    digit, or left empty, gets a leading ``_``. ``adSetId`` → ``ad_set_id``,
    ``3p url`` → ``_3p_url``.
    """
    snake = F.lower(F.regexp_replace(name, r"([a-z0-9])([A-Z])", "$1_$2"))
    safe = F.regexp_replace(snake, r"[^a-z0-9_]+", "_")
    return F.when((safe == "") | safe.rlike(r"^[0-9]"), F.concat(F.lit("_"), safe)).otherwise(safe)


def python_column_name(name: str) -> str:
    """The same rule for a name known on the driver (a schema field, not data)."""
    import re

    snake = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", name).lower()
    safe = re.sub(r"[^a-z0-9_]+", "_", snake)
    return "_" + safe if (safe == "" or safe[0].isdigit()) else safe
