"""Helpers for locating and reading tokenizer files."""

from __future__ import annotations

import os
from pathlib import Path

# Tokenizer files are broadcast, so executors need no local copy. Public ones are a few megabytes.
MAX_FILE_BYTES = 64 << 20


def tokenizer_path(file_name: str, directory: str | None = None) -> str:
    """Return a file's path in ``directory`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], file_name)


def read_tokenizer(path: str) -> bytes:
    """Read a tokenizer file from the driver's local filesystem."""
    file = Path(path)
    if file.stat().st_size > MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large for a tokenizer file")
    return file.read_bytes()
