"""Exact copies, near copies and repeated passages. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np
import xxhash
from pyspark.sql import functions as F

from tasklane.llm import exact_dedup, near_dedup, passage_dedup
from tasklane.llm.components import connected

ODD = [None, "", " \n", "a b", "ab", "a\tb ", "a b", "x" * 5000, "x" * 5000, "é", "é", "only one"]


def _brute_groups(texts):
    groups = defaultdict(list)
    for k, t in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append((-len(t or ""), k))
    return {k: (min(g)[1], len(g)) for g in groups.values() for _, k in g}


def test_exact_groups_match_brute_force(spark, documents):
    docs = documents(ODD, "'clash' AS digest").withColumn("kept", F.lit(1))
    got = {r["doc_id"]: (r["keep_id"], r["group_size"]) for r in exact_dedup.deduplicate(spark, docs).collect()}
    assert got == _brute_groups(ODD)


def test_texts_that_share_a_digest_are_told_apart(spark, documents):
    docs = documents(ODD)
    weak = exact_dedup.deduplicate(spark, docs, digest=lambda c: F.length(c).cast("string"))
    assert {r["doc_id"]: (r["keep_id"], r["group_size"]) for r in weak.collect()} == _brute_groups(ODD)


def test_state_spans_micro_batches(spark, documents):
    docs = documents(["same text"] * 40).repartition(6)
    found = exact_dedup.deduplicate(spark, docs, files_per_batch=1).collect()
    assert {(r["keep_id"], r["group_size"]) for r in found} == {(0, 40)} and len(found) == 40


def test_keep_distinct_returns_whole_rows(spark, documents):
    docs = documents(ODD, "7 AS kept")
    kept = exact_dedup.keep_distinct(spark, docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {k for k, _ in _brute_groups(ODD).values()}
    assert exact_dedup.keep_distinct(spark, docs.limit(0)).count() == 0


def _fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_groups_match_brute_force(spark, documents):
    rng = random.Random(4)
    words = ["W%d" % k for k in range(300)] + ["É", "ß"]
    texts = [None, "", "one", "One two", "one two three"]
    for _ in range(12):
        base = [rng.choice(words) for _ in range(120)]
        for _ in range(rng.randrange(1, 9)):
            copy = list(base)
            copy[rng.randrange(120)] = rng.choice(words)
            texts.append("\n ".join(copy))
    prints = np.array([_fingerprint(t) for t in texts], "u8")
    root = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            near = np.flatnonzero(np.bitwise_count(prints ^ prints[a]) <= 3)
            root[a] = min(root[int(b)] for b in near)
    found = near_dedup.near_groups(spark, documents(texts, "1 AS fingerprint")).collect()
    assert {r["doc_id"]: r["fingerprint"] % 2**64 for r in found} == dict(enumerate(prints.tolist()))
    assert {r["doc_id"]: r["component_id"] for r in found} == dict(enumerate(root))


def test_near_groups_of_an_empty_table(spark, documents):
    assert near_dedup.near_groups(spark, documents(["x"]).limit(0)).count() == 0


def test_gray_index_finds_every_pair():
    rng = np.random.default_rng(9)
    values = rng.integers(0, 2**63, 4, dtype="u8")[rng.integers(0, 4, 600)]
    for _ in range(4):
        values = values ^ (np.uint64(1) << rng.integers(0, 64, 600).astype("u8"))
    values = np.unique(values)
    values = values[np.argsort(near_dedup.gray_rank(values))]
    index = near_dedup.GrayIndex(values, np.zeros(len(values), "i8"))
    query, found = index.near(values, np.zeros(len(values), "i8"), 3)
    want = np.argwhere(np.bitwise_count(values[:, None] ^ values[None, :]) <= 3)
    assert set(zip(query.tolist(), found.tolist())) == set(map(tuple, want.tolist()))


def test_large_groups_are_split_and_keep_every_link(spark):
    rng = np.random.default_rng(3)
    values = np.repeat(rng.integers(0, 2**40, 150, dtype="u8"), 4)  # all alike in their upper 24 bits
    for _ in range(3):
        values = values ^ (np.uint64(1) << rng.integers(0, 64, 600).astype("u8"))
    values = np.unique(values)
    distinct = spark.createDataFrame([(v,) for v in values.view("i8").tolist()], "fingerprint long")
    groups = near_dedup.grouped(distinct, 3, 20).collect()
    members = defaultdict(set)
    for r in groups:
        members[r["mask"], r["fingerprint"] & r["mask"]].add(r["fingerprint"] % 2**64)
    assert max(map(len, members.values())) <= 20
    near = np.argwhere(np.bitwise_count(values[:, None] ^ values[None, :]) <= 3)
    pairs = {(int(values[a]), int(values[b])) for a, b in near if a < b}
    assert pairs and all(any({a, b} <= m for m in members.values()) for a, b in pairs)

    def roots(largest):
        links = near_dedup.fingerprint_links(distinct, 3, 4, largest)
        return {r["node"]: r["root"] for r in connected(spark, links).collect()}

    assert roots(20) == roots(10_000)


def test_components_of_chains_and_hubs(spark):
    chain = [(k, k + 1) for k in range(50)]
    hub = [(1000, k) for k in range(1001, 1200)] + [(1500, 1199), (7, 7)]
    random.Random(1).shuffle(chain)
    edges = spark.createDataFrame(chain + hub, "a long, b long")
    got = {r["node"]: r["root"] for r in connected(spark, edges).collect()}
    assert got == {k: 0 for k in range(51)} | {k: 1000 for k in [*range(1000, 1200), 1500]}


def test_shared_passages_are_found_and_others_left(spark, documents):
    rng = random.Random(6)

    def fresh(n):
        return " ".join("".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(n))

    passage = fresh(60)
    texts = [fresh(80) for _ in range(30)] + [None, "", "short"]
    texts += [f"{fresh(20 + k)} {passage} {fresh(30)}" for k in range(10)]
    texts += [f"{(line := fresh(40))}\n{line}"]  # repeats only itself
    found = {r["doc_id"]: r for r in passage_dedup.repeated_passages(documents(texts, "2 AS start")).collect()}
    assert set(found) == set(range(33, 44))
    own = found.pop(43)
    assert own["repeated_bytes"] == 2 * own["redundant_bytes"] > 1.5 * len(line)
    assert {s["first_id"] for s in own["spans"]} == {43}
    for r in found.values():
        at = texts[r["doc_id"]].index(passage)
        assert all(at - 30 <= s["start"] and s["stop"] <= at + len(passage) + 30 for s in r["spans"])
        assert (r["redundant_bytes"] < 50) == (r["doc_id"] == 33)


def test_rows_repeated_under_one_id_are_no_repeat(spark, documents):
    text = " ".join(map(str, range(1000, 1100)))
    assert passage_dedup.repeated_passages(documents([(1, text), (1, text)])).count() == 0
    twice = passage_dedup.repeated_passages(documents([(1, f"{text}\n{text}")] * 2)).collect()
    assert len(twice) == 1 and abs(twice[0]["redundant_bytes"] - len(text)) < 50


def test_insertions_move_only_the_chunks_around_them():
    data = np.random.default_rng(2).integers(97, 123, 5000, dtype="u1").tobytes()

    def cut(d):
        ends = passage_dedup.cut_points(d).tolist()
        return {d[a:b] for a, b in zip([0, *ends], ends)}

    before, after = cut(data), cut(data[:2000] + b"inserted" + data[2000:])
    assert len(before - after) <= 4
    ends = passage_dedup.cut_points(b"a" * 2000)
    assert ends[-1] == 2000 and np.diff(ends, prepend=0).max() <= passage_dedup.LONGEST_CHUNK
