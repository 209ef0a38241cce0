"""Words of whole texts as byte strings, a bounded piece of text at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

PIECE_BYTES = 1 << 22


def byte_table(kept: Callable[[int], bool]) -> bytes:
    """A table for ``bytes.translate``: A-Z become a-z, other bytes that are not ``kept`` a space."""
    lower = [c + 32 if 65 <= c <= 90 else c for c in range(256)]
    return bytes(c if kept(c) else 32 for c in lower)


def word_lists(text: bytes, table: bytes, piece: int = PIECE_BYTES) -> Iterator[list[bytes]]:
    """The words between the spaces of the translated text, as lists from pieces of about
    ``piece`` bytes, so that a very long text never becomes one list."""
    text = text.translate(table)
    start = 0
    while start < len(text):
        end = text.find(b" ", start + piece)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end
