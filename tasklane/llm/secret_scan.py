"""Find credentials in whole texts, with built-in functions only.

Patterns find assigned passwords and tokens, access keys and long runs of
hexadecimal digits. Beyond them, two character Markov models tell random
strings from ordinary identifiers: the log-likelihood ratio of their
transitions is added up over a candidate, and a high sum marks a secret that
no pattern knows. Both models are learned from labelled samples.

Long texts are read in parts, cut where no match can reach across, so the time
a text takes grows with its length, however many matches it holds.

Null and empty texts have no spans; overlapping spans of different kinds are
all returned; an empty table gives an empty result; repeated rows are scanned
once each.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasklane.llm.tables import text_of

# Kinds in their order of precedence, what they match, and the least length
# of the whole match or, for assignments, of the assigned value.
ASSIGN = (
    r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]"""
    r"""|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
LEAST_VALUE = 12
KINDS = ("assign", "access", "hex", "random")
# What the models judge: long runs of characters that keys are made of.
CANDIDATE = r"[A-Za-z0-9+/_=-]{16,}"
ALPHABET = "".join(map(chr, (*range(48, 58), *range(65, 91), *range(97, 123)))) + "+/_=-"
# Parts of a long text: so many characters, then up to a place no match crosses. That
# is behind a character no pattern has, behind spaces without a colon or equals sign on
# either side, or behind a colon or quote that no keyword or sign stands before.
PART_CHARS = 2000
PART = (
    rf"""(?s).{{{PART_CHARS}}}.*?(?:[^A-Za-z0-9+/_.=:"'\x20-]|[^:=\x20]\x20+(?=[^:=\x20])"""
    r"""|[^dtnyDTNY"':=\x20]["':])|(?s).+"""
)
# Documents that training strings are made from, about; and the ratio, in nats,
# from which a candidate is a secret: in all, and for each of its transitions.
TRAINING_DOCUMENTS = 5000
LEAST_RATIO = 12.0
LEAST_MEAN_RATIO = 0.8


def _matches(text: Column, pattern: str, kind: int) -> Column:
    """Every non-overlapping match: start, kind, stop and the text matched.

    Splitting gives what stands between the matches, and the lengths of both,
    added up, give their places.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    pairs = F.zip_with(
        F.slice(between, 1, F.size(found)), found, lambda gap, hit: F.struct(F.length(gap).alias("gap"), hit.alias("hit"))
    )
    empty = F.array().cast("array<struct<start:int,kind:int,stop:int,hit:string>>")

    def add(so_far: Column, x: Column) -> Column:
        start = so_far["at"] + x["gap"]
        stop = start + F.length(x["hit"])
        one = F.struct(start.alias("start"), F.lit(kind).alias("kind"), stop.alias("stop"), x["hit"].alias("hit"))
        return F.struct(stop.alias("at"), F.concat(so_far["spans"], F.array(one)).alias("spans"))

    listed = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), empty.alias("spans")), add, lambda s: s["spans"])
    return F.when(F.regexp_like(text, F.lit(pattern)), listed).otherwise(empty)


def _transitions(text: Column) -> Column:
    """Numbers of the character pairs of a string of the alphabet."""

    def code(k: Column) -> Column:
        return F.instr(F.lit(ALPHABET), F.substr(text, k, F.lit(1))) - 1

    return F.transform(F.sequence(F.lit(1), F.length(text) - 1), lambda k: code(k) * len(ALPHABET) + code(k + 1))


def train(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of every character pair, from rows (text, is_random).

    A transition seldom seen falls back on how common its second character is.
    """
    size = len(ALPHABET)
    known = samples.where(F.length("text") > 1).where(~F.regexp_like("text", F.lit(r"[^A-Za-z0-9+/_=-]")))
    pairs = known.select("is_random", F.explode(_transitions(F.col("text"))).alias("pair"))
    counts: dict[bool, list[float]] = {True: [0.0] * size**2, False: [0.0] * size**2}
    for r in pairs.groupBy("is_random", "pair").count().collect():  # two rows per pair of characters at most
        counts[r["is_random"]][r["pair"]] += r["count"]

    def logs(c: Sequence[float]) -> list[float]:
        known = sum(c) + size / 2
        common = [(sum(c[k::size]) + 0.5) / known for k in range(size)]
        after = [sum(c[k * size : (k + 1) * size]) for k in range(size)]
        return [math.log((x + 2 * common[k % size]) / (after[k // size] + 2)) for k, x in enumerate(c)]

    return [round(a - b, 3) for a, b in zip(logs(counts[True]), logs(counts[False]))]


def labelled_samples(docs: DataFrame, documents: int = TRAINING_DOCUMENTS) -> DataFrame:
    """Random strings made from digests of texts, and identifiers made from their words.

    Uses about ``documents`` texts, chosen by a hash, however many there are.
    """
    rows = docs.select(text_of(docs).alias("text"))
    share = min(1.0, documents / max(1, rows.count()))
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < share * 1_000_003)
    digest = F.unhex(F.sha2("text", 256))
    letters = F.translate(F.base64(digest), "+/=", "")
    random = [F.base64(digest), F.lower(F.hex(digest)), F.upper(letters), letters]
    words = F.filter(F.split("text", r"[^A-Za-z]+"), lambda w: F.length(w) > 1)
    number = F.abs(F.xxhash64("text"))
    day = F.date_add(F.lit("1990-01-01").cast("date"), F.pmod(number, F.lit(20_000)).cast("int")).cast("string")
    sign = F.substr(F.lit("=-_+/"), F.pmod(number, F.lit(5)).cast("int") + 1, F.lit(1))
    identifiers = [
        number.cast("string"),
        F.concat_ws("-", day, day),
        F.concat_ws("_", F.get(words, F.lit(0)), F.translate(day, "-", ""), F.pmod(number, F.lit(1000))),
        F.repeat(sign, F.lit(24)),
        F.array_join(F.slice(words, 1, 4), "_"),
        F.array_join(F.transform(F.slice(words, 5, 4), F.initcap), ""),
        F.upper(F.array_join(F.slice(words, 9, 4), "_")),
        F.array_join(F.slice(words, 13, 4), "-"),
        F.array_join(F.slice(words, 17, 6), "/"),
        F.array_join(F.slice(words, 23, 4), ""),
    ]
    strings = [F.struct(x.alias("text"), F.lit(True).alias("is_random")) for x in random]
    strings += [F.struct(x.alias("text"), F.lit(False).alias("is_random")) for x in identifiers]
    return chosen.select(F.explode(F.array(*strings)).alias("s")).select("s.text", "s.is_random")


def find_secrets(
    docs: DataFrame, ratios: list[float], least: float = LEAST_RATIO, least_mean: float = LEAST_MEAN_RATIO
) -> DataFrame:
    """One row per document: doc_id and ``spans``, sorted by start, then kind.

    A span has its kind (see KINDS, by number), start and stop in characters,
    the stop being exclusive. Random strings that overlap a span found by a
    pattern are part of it and not listed again.
    """
    table = F.split(F.lit(",".join(map(str, ratios))), ",").cast("array<double>")

    def is_random(span: Column) -> Column:
        ratio = F.aggregate(_transitions(span["hit"]), F.lit(0.0), lambda total, pair: total + F.get(table, pair))
        return ratio >= F.greatest(F.lit(least), least_mean * (F.length(span["hit"]) - 1))

    def assigned(span: Column) -> Column:
        return F.length(F.regexp_extract(span["hit"], ASSIGN, 1)) >= LEAST_VALUE

    def scanned(at: Column, part: Column) -> Column:
        known = F.concat(F.filter(_matches(part, ASSIGN, 0), assigned), _matches(part, ACCESS, 1), _matches(part, HEX, 2))
        random = F.filter(_matches(part, CANDIDATE, 3), is_random)
        return F.struct(at.alias("at"), known.alias("known"), random.alias("random"))

    def spans(part: Column) -> Column:
        known = part["known"]
        apart = F.filter(
            part["random"], lambda r: ~F.exists(known, lambda k: (k["start"] < r["stop"]) & (r["start"] < k["stop"]))
        )
        return F.transform(
            F.concat(known, apart),
            lambda s: F.struct(
                (s["start"] + part["at"]).alias("start"), s["kind"].alias("kind"), (s["stop"] + part["at"]).alias("stop")
            ),
        )

    # What a lambda uses more than once is passed to it as an element: anything else is worked out anew for each.
    text = F.col("text")
    parts = F.when(F.length(text) <= PART_CHARS, F.array(text)).otherwise(F.regexp_extract_all(text, F.lit(PART), F.lit(0)))
    span = "struct<start:int,kind:int,stop:int,hit:string>"
    none = F.array().cast(f"array<struct<at:int,known:array<{span}>,random:array<{span}>>>")
    found = F.aggregate(
        parts,
        F.struct(F.lit(0).alias("at"), none.alias("parts")),
        lambda so_far, part: F.struct(
            (so_far["at"] + F.length(part)).alias("at"),
            F.concat(so_far["parts"], F.array(scanned(so_far["at"], part))).alias("parts"),
        ),
        lambda so_far: so_far["parts"],
    )
    return docs.select("doc_id", text_of(docs).alias("text")).select(
        "doc_id",
        F.transform(
            F.sort_array(F.flatten(F.transform(found, spans))), lambda s: F.struct(s["kind"], s["start"], s["stop"])
        ).alias("spans"),
    )
