"""Words of a text as bytes, split on ASCII characters only.

Letters A-Z are lowered; every character beyond ASCII belongs to a word.
"""

from __future__ import annotations

_WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)
_LETTER_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def plain_words(text: str) -> list[bytes]:
    """Runs of ASCII letters, digits and characters beyond ASCII."""
    return text.encode("utf-8", "replace").translate(_WORD_BYTES).split()


def spaced_words(text: str) -> list[bytes]:
    """Runs of characters other than ASCII white space."""
    return text.encode("utf-8", "replace").lower().split()


def letter_words(text: str) -> list[bytes]:
    """Runs of ASCII letters and characters beyond ASCII."""
    return text.encode("utf-8", "replace").translate(_LETTER_BYTES).split()
