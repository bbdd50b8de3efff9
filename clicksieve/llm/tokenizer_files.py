"""Read JSON vocabulary files saved by the `tokenizers` library."""

from __future__ import annotations

import os
from pathlib import Path


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """Return the contents of a tokenizer file in `folder`, which defaults to `$TOKENIZER_DIR`.

    Operators serialize the returned JSON string with their tasks, so only the driver needs access
    to the file.
    """
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
