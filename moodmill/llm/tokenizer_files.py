"""Locate the vocabulary files of public tokenizers."""

import os
from pathlib import Path

from moodmill.errors import MoodmillError


def resolve_tokenizer_path(path: str | None, default_name: str) -> Path:
    """Return `path` if given, otherwise `default_name` in the TOKENIZER_DIR directory."""
    if path:
        return Path(path)
    if "TOKENIZER_DIR" not in os.environ:
        raise MoodmillError(
            f"Give the path of {default_name}, or set TOKENIZER_DIR to its folder."
        )
    return Path(os.environ["TOKENIZER_DIR"], default_name)
