"""Deterministic hash-based identifiers that are stable across runs and task retries."""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, md5, regexp_replace


def deterministic_uuid(*parts: Column) -> Column:
    """Return a name-based (version 3) UUID derived from ``parts``."""
    digest = md5(concat_ws("/", *(part.cast("string") for part in parts)))
    return regexp_replace(digest, "^(.{8})(.{4}).(.{3}).(.{3})", "$1-$2-3$3-a$4-")
