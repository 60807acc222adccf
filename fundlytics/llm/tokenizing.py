"""Tokenizer files for tasks on executors."""

from __future__ import annotations

import os
from functools import cache

from tokenizers import Tokenizer


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, which defaults to the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@cache
def tokenizer_of(definition: str) -> Tokenizer:
    """The tokenizer that a JSON text defines; built once per Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
    return Tokenizer.from_str(definition)


def definition_of(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()
