"""Locate and read tokenizer files. They are read on the driver and broadcast to executors."""

from __future__ import annotations

import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def read_vocabulary(path: str | Path) -> bytes:
    """Read a tokenizer file. If ``path`` does not exist, resolve it against ``TOKENIZER_DIR`` when that is set."""
    path = Path(path)
    if not path.exists() and TOKENIZER_DIR_ENV_VAR in os.environ:
        path = os.environ[TOKENIZER_DIR_ENV_VAR] / path
    return path.read_bytes()
