"""Token ids of whole texts from a public tokenizer file.

The file is a byte-level BPE as JSON whose ids follow the order of its merges.
Its vocabulary is then a table of ranks, which a fast encoder applies to whole
texts with the same ids as the file's own library. Special strings inside a
text become their special ids, as that library does by default.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator, Sequence

import numpy as np

# How the tokenizer splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# No token spans the start of a run of white space.
_SAFE_CUT = re.compile(r"(?<!\s)(?=\s)")
# Characters encoded in one call, about.
LONGEST = 1_000_000


def tokenizer_path(path: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """``path``, or the named file in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


def _letters() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class TextEncoder:
    """Encodes whole texts as little-endian unsigned 32-bit ids."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocabulary, split = spec["model"].get("vocab"), spec["pre_tokenizer"] or {}
        merged = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in spec["model"].get("merges", [])]
        if split.get("type") != "ByteLevel" or split.get("add_prefix_space") or spec["normalizer"] or merged != sorted(merged):
            raise ValueError(f"{path} is not a byte-level BPE with ids in the order of its merges")
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        letters = _letters()
        ranks = {bytes(map(letters.__getitem__, t)): k for t, k in vocabulary.items() if t not in special}
        self.path = path
        self.encoding = tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> np.ndarray:
        """The ids of one text; a long one is encoded in parts that no token spans."""
        parts, start = [], 0
        while len(text) - start > LONGEST and (cut := _SAFE_CUT.search(text, start + LONGEST)):
            parts.append(text[start : cut.start()])
            start = cut.start()
        parts.append(text[start:] if start else text)
        found = [self._encode_part(p) for p in parts]
        return (np.concatenate(found) if len(found) > 1 else found[0]).astype("<u4", copy=False)

    def _encode_part(self, text: str) -> np.ndarray:
        try:
            return self.encoding.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # the split pattern gives up on a very long run of white space
            from tokenizers import Tokenizer

            return np.array(Tokenizer.from_file(self.path).encode(text, add_special_tokens=False).ids, "<u4")


def byte_groups(texts: Sequence[str], limit: int = 1_000_000) -> Iterator[list[str]]:
    """Consecutive texts in groups of about ``limit`` characters, one text at least."""
    group: list[str] = []
    size = 0
    for x in texts:
        if group and size + len(x) > limit:
            yield group
            group, size = [], 0
        group.append(x)
        size += len(x)
    if group:
        yield group


_encoders: dict[str, TextEncoder] = {}


def encoder(path: str) -> TextEncoder:
    """The encoder of this Python worker, kept between batches and tasks."""
    if path not in _encoders:
        _encoders[path] = TextEncoder(path)
    return _encoders[path]
