"""Find licence notices and evaluate licence expressions in whole texts.

An Aho-Corasick automaton runs over the words of a text, lower-cased and
joined by single spaces, and finds notice phrases wherever their words stand
consecutively. A second automaton finds identifier tags in the raw text; the
expression behind a tag is read by a shunting-yard parser.

Null and empty texts have no words and no labels; an empty table gives an
empty result; repeated rows are scanned once each.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from tasklane.llm.tables import text_of
from tasklane.llm.words import plain_words

# Phrases every scan counts, and their labels.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
# Further phrases that name a licence, and their labels.
MORE_PHRASES = {
    "apache 2 0": "apache",
    "gnu gpl": "gpl",
    "gnu lgpl": "lgpl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "permission is hereby granted free of charge": "mit",
    "isc license": "isc",
    "creative commons": "cc",
    "cc by": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nc nd": "cc-by-nc-nd",
    "public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}
TAGS = ("spdx-license-identifier:", "license-expression:", "license:")
# Identifier prefixes, longest first, and their labels.
IDENTIFIERS = {
    "cc-by-nc-sa": "cc-by-nc-sa", "cc-by-nc-nd": "cc-by-nc-nd", "cc-by-nc": "cc-by-nc", "cc-by-sa": "cc-by-sa",
    "cc-by-nd": "cc-by-nd", "cc-by": "cc-by", "cc0": "public-domain", "unlicense": "public-domain",
    "apache": "apache", "mit": "mit", "bsd": "bsd", "isc": "isc", "agpl": "agpl", "lgpl": "lgpl", "gpl": "gpl",
    "mpl": "mpl", "epl": "epl", "0bsd": "bsd", "zlib": "zlib", "bsl": "boost", "python": "python", "psf": "python",
    "postgresql": "postgresql", "artistic": "artistic", "wtfpl": "wtfpl", "ofl": "ofl", "ms-pl": "ms-pl",
    "eupl": "eupl", "cddl": "cddl", "odbl": "odbl",
}
# Labels whose terms restrict reuse most; the rest allow it with notice.
RESTRICTIVE = {"all-rights-reserved", "cc-by-nc", "cc-by-nd", "cc-by-nc-sa", "cc-by-nc-nd"}
COPYLEFT = {"gpl", "agpl", "lgpl", "mpl", "epl", "cc-by-sa", "eupl", "cddl", "odbl"}

_TOKEN = re.compile(r"[ \t]*(\(|\)|[A-Za-z0-9][A-Za-z0-9.+-]*)")
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}


def _openness(label: str) -> float:
    return 0.0 if label in RESTRICTIVE else 0.5 if label in COPYLEFT else 1.0


def _identifier(token: str) -> str | None:
    low = token.lower()
    return next((label for prefix, label in IDENTIFIERS.items() if re.match(rf"{prefix}(?![a-z])", low)), None)


def evaluate(text: str, at: int = 0) -> tuple[set[str], float] | None:
    """Labels named by the licence expression at a place of a text, and how freely it allows reuse (0 to 1).

    ``or`` lets the reader choose the freest side, ``and`` binds to the
    strictest, and the exception after ``with`` only loosens the licence
    before it. An unknown licence has no label and is not known to allow
    anything. Reading stops where the expression does, at the end of its line
    at the latest; None if it names no known licence.
    """
    output: list[tuple[set[str], float]] = []
    operators: list[str] = []

    def apply() -> None:
        op = operators.pop()
        (right, r), (left, l) = output.pop(), output.pop()
        output.append((left, l) if op == "with" else (left | right, max(l, r) if op == "or" else min(l, r)))

    operand_next, depth = True, 0
    while m := _TOKEN.match(text, at):
        token = m[1]
        op = token.lower() if token.lower() in _PRECEDENCE else None
        if operand_next:
            if token == "(":
                operators.append(token)
                depth += 1
            elif op or token == ")":
                break
            else:
                label = _identifier(token)
                is_exception = bool(operators) and operators[-1] == "with"
                output.append(({label}, _openness(label)) if label else (set(), float(is_exception)))
                operand_next = False
        elif token == ")":
            if not depth:
                break
            while operators[-1] != "(":
                apply()
            operators.pop()
            depth -= 1
        elif op:
            while operators and operators[-1] != "(" and _PRECEDENCE[operators[-1]] >= _PRECEDENCE[op]:
                apply()
            operators.append(op)
            operand_next = True
        else:
            break
        at = m.end()
    if operand_next and operators and operators[-1] != "(":
        operators.pop()  # a dangling operator is the next word of the sentence
    while operators and len(output) > 1:
        if operators[-1] == "(":
            operators.pop()
        else:
            apply()
    return output[0] if output and output[0][0] else None


@cache
def _automata() -> tuple[ahocorasick.Automaton, ahocorasick.Automaton]:
    phrases, tags = ahocorasick.Automaton(), ahocorasick.Automaton()
    for phrase, label in (MORE_PHRASES | BASE_PHRASES).items():
        phrases.add_word(f" {phrase} ", (label, phrase.count(" ") + 1, phrase in BASE_PHRASES))
    for tag in TAGS:
        tags.add_word(tag, len(tag))
    phrases.make_automaton()
    tags.make_automaton()
    return phrases, tags


def scan(text: str) -> tuple[int, int, int | None, int | None, set[str], set[str], float, float | None]:
    """Words, base places, first and last base word, base labels, all labels, score, openness."""
    phrases, tags = _automata()
    words = plain_words(text)
    joined = f" {b' '.join(words).decode()} "
    places, base, labels, score, openness = [], set(), set(), 0.0, None
    seen = read = 0  # spaces up to the last match, so that long texts are read once
    for end, (label, n, is_base) in phrases.iter(joined):
        seen, read = seen + joined.count(" ", read, end), end
        labels.add(label)
        if is_base:
            places.append(seen - n)
            base.add(label)
    low = text.encode("utf-8", "replace").lower().decode() if ":" in text else ""
    for end, _ in tags.iter(low):
        if found := evaluate(low, end + 1):
            labels |= found[0]
            openness = found[1] if openness is None else min(openness, found[1])
            score = 1.0
    score = max(score, 0.9 if base else 0.6 if labels else 0.0)
    first, last = (min(places), max(places)) if places else (None, None)
    return len(words), len(places), first, last, base, labels, score, openness


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per document with its licence notices.

    n_words, n_base (places of the base phrases), first_word and last_word
    (where they start, counted in words from 0), base_labels, labels, a score
    (1 for a readable identifier tag, 0.9 for a base phrase, 0.6 for another
    phrase, 0 for none) and openness: how freely the licence expressions behind
    the tags allow reuse, from 0 to 1, by the strictest; null without a tag.
    """
    kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()] * 2
    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "openness"]

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = []
            for text in b["text"].to_pylist():
                n, places, first, last, base, labels, score, openness = scan(text)
                rows.append((n, places, first, last, ",".join(sorted(base)), ",".join(sorted(labels)), score, openness))
            columns = zip(*rows) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays(
                [b["doc_id"], *(pa.array(c, k) for c, k in zip(columns, kinds))], ["doc_id", *names]
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text_of(docs).alias("text")).mapInArrow(
        scan_batches,
        f"doc_id {id_type}, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
        "base_labels string, labels string, score double, openness double",
    )
