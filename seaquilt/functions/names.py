"""Normalize source field names to lower snake case."""

from __future__ import annotations

import re
from collections.abc import Iterable
from itertools import chain, count


def clean_names(names: Iterable[str]) -> list[str]:
    """Convert names like ``GeoName`` to ``geo_name``, suffixing duplicates ``_2``, ``_3``, etc."""
    cleaned = []
    for name in names:
        words = re.findall(
            "[a-z0-9]+", re.sub("(?<=[a-z])(?=[A-Z])", " ", name).lower()
        )
        base_name = "_".join(words)
        candidates = chain(
            [base_name], (f"{base_name}_{suffix}" for suffix in count(2))
        )
        cleaned.append(
            next(candidate for candidate in candidates if candidate not in cleaned)
        )
    return cleaned
