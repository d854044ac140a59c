"""Generic DataFrame operators; they take column names and know nothing of tuition."""

from commitwatch.operators.latest import first_per_key
from commitwatch.operators.matching import (
    exclude_keys,
    expand_copies,
    explode_chunks,
    keep_keys,
    split_copies,
)
from commitwatch.operators.project import project_once

__all__ = [
    "exclude_keys", "expand_copies", "explode_chunks", "first_per_key", "keep_keys",
    "project_once", "split_copies",
]
