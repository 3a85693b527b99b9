"""Array literals built from short Python lists."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def literal_array(values: Iterable, element_type: str = "string") -> Column:
    """Build an array literal of scalars or dicts, typed even when empty. The optimizer constant-folds it."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")
