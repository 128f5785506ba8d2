"""Loading of tokenizer files for broadcast to executors."""

from __future__ import annotations

from pathlib import Path

MAX_FILE_BYTES = 64 << 20


def read_vocabulary_file(path: str | Path) -> bytes:
    """Return the file's contents, or raise ``ValueError`` if it is too large to broadcast."""
    if Path(path).stat().st_size > MAX_FILE_BYTES:
        raise ValueError(f"{path} has more than {MAX_FILE_BYTES} bytes")
    return Path(path).read_bytes()
