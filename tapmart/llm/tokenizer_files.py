"""Tokenizer file loading. Files are read on the driver and broadcast, so executors need no local copy."""

from __future__ import annotations

import os
from collections.abc import Callable, Hashable
from functools import lru_cache
from pathlib import Path
from typing import TypeVar

T = TypeVar("T")

_MAX_FILE_BYTES = 64 * 2**20


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise FileNotFoundError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return os.path.join(folder, name)


def read_tokenizer_file(path: str) -> bytes:
    """Read a tokenizer file, raising ``ValueError`` if it is too large to broadcast."""
    if Path(path).stat().st_size > _MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large to be a tokenizer file.")
    return Path(path).read_bytes()


@lru_cache(maxsize=2)
def loaded(load: Callable[..., T], *arguments: Hashable) -> T:
    """Return ``load(*arguments)``, cached across tasks in each Python worker."""
    return load(*arguments)
