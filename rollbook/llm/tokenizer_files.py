"""Finds the vocabulary files of public tokenizers and reads them on the driver.

The files are a few megabytes at most; their content travels to the Python
workers with the function that uses it, so workers need no shared folder.
"""

from __future__ import annotations

import base64
import os


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    root = folder or os.environ.get("TOKENIZER_DIR")
    if not root:
        raise ValueError("pass the folder of the tokenizer files or set TOKENIZER_DIR")
    return os.path.join(root, name)


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their merge ranks from a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def read_json(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()
