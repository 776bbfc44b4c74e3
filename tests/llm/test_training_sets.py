"""Source audits, fill-in-the-middle texts and the shingle join. All texts are made up."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tasklane.llm import fill_in_middle, queries, shingle_join, source_divergence


def _audit(rows, least, top):
    """The audit worked out term by term."""
    counts, documents, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        lang, source = lang or "", source or ""
        counts[lang, source].update(words)
        counts[lang, None].update(words)
        documents[lang].update(set(words))
        sources[lang].add(source)
    out = set()
    for lang, names in sources.items():
        kept = [t for t, n in documents[lang].items() if n >= least]

        def share(source):
            n = counts[lang, source]
            total = sum(n[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (n[t] + 5) // total for t in kept}

        usual, own = share(None), {s: share(s) for s in names}
        for s in names:
            pairs = sorted((-sum(abs(own[s][t] - own[o][t]) for t in kept), o.encode()) for o in names - {s})
            terms = sorted((usual[t] - own[s][t], t.encode()) for t in kept if counts[lang, s][t] and own[s][t] > usual[t])
            for part, found in (("pair", pairs), ("term", terms[:top])):
                out |= {(lang, s, part, item.decode(), -value, k + 1) for k, (value, item) in enumerate(found)}
    return out


def test_source_audit_matches_brute_force(spark):
    rng = random.Random(1)
    words = ["W%s" % "abcdefghij"[k % 10] * (k // 10 + 1) for k in range(60)] + ["Éa", "éa", "x1y", "日本"]
    rows = [
        (" ".join(rng.choices(words, weights=range(1, 65), k=rng.randrange(60))), rng.choice(["en", None, "日"]), f"s{rng.randrange(5)}")
        for _ in range(300)
    ]
    rows += [(None, "en", None), ("", "only", "a"), ("lonely", "only", "b"), ("lonely", "only", ""), ("12 34", "en", "digits")] * 2
    docs = spark.createDataFrame(rows, "text string, lang string, source string").withColumn("term", F.lit(1)).repartition(5)
    found = [tuple(r) for r in source_divergence.audit_sources(spark, docs, least=20, top=7).collect()]
    assert set(found) == _audit(rows, 20, 7) and len(found) == len(set(found))
    assert source_divergence.audit_sources(spark, docs.limit(0)).count() == 0


def test_shares_of_very_large_counts_are_exact():
    n = np.array([0, 7, 10**12, 8 * 10**14])
    weight = 9 * 10**14 + 1
    assert source_divergence.shares(n, weight).tolist() == [1 + 10**9 * (x + 5) // weight for x in n.tolist()]


@pytest.mark.parametrize("seed", range(6))
def test_rank_index_gives_every_character(seed):
    rng = random.Random(seed)
    text = "".join(
        "".join(rng.choices(alphabet, k=rng.randrange(1, 3000)))
        for alphabet in rng.choices(["abc ", "éa", "日本", "😀", "a😀"], k=rng.randrange(1, 12))
    )
    index = fill_in_middle.RankIndex(text.encode())
    assert [index.place(k) for k in range(len(text) + 1)] == [len(text[:k].encode()) for k in range(0, len(text) + 1)]


def test_rank_index_of_texts_longer_than_a_block(monkeypatch):
    monkeypatch.setattr(fill_in_middle, "BLOCK", 1000)
    text = "aé日" * 2000
    index = fill_in_middle.RankIndex(text.encode())
    assert all(index.place(k) == 6 * (k // 3) + (0, 1, 3)[k % 3] for k in range(len(text) + 1))


def _rewritten(doc_id, text):
    text, n = text or "", len(text or "")
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in (0, 8, 16, 24)]
    low, high = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if not n or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    p, m, s = "<P>" + text[:low], "<M>" + text[low:high], "<S>" + text[high:]
    return (n, "spm", low, high - low, s + p + m) if h[3] % 100 < 20 else (n, "psm", low, high - low, p + s + m)


def test_fill_in_middle_and_its_reversal(spark, documents):
    texts = [None, "", "a", "é😀", "<S", "has <M> in it", "<<P", "S>x<", "x" * 70_000, "日本 語\n" * 40_000] + [f"text {k}: aé日😀<" for k in range(150)]
    docs = documents(texts, "'clash' AS form")
    found = fill_in_middle.fill_in_middle(docs)
    rows = found.withColumn("back", fill_in_middle.restored(F.col("text"), F.col("form"))).collect()
    assert {r["doc_id"]: tuple(r)[1:6] for r in rows} == {k: _rewritten(k, t) for k, t in enumerate(texts)}
    assert all(r["back"] == (texts[r["doc_id"]] or "") for r in rows) and {r["form"] for r in rows} == {"plain", "psm", "spm"}


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k : k + 3]) for k in range(max(1, len(words) - 2))} if words else set()


def _linked_groups(texts):
    sets = [_shingles(t) for t in texts]
    root = list(range(len(texts)))
    for _ in range(6):
        for a, x in enumerate(sets):
            for b, y in enumerate(sets[:a]):
                if x and 100 * len(x & y) >= 90 * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
    return {k: (len(s), root[k]) for k, s in enumerate(sets)}


def _copies(rng, sizes, most=9):
    """Texts of many lengths, with copies that differ in few or just too many words."""
    words = ["W%d" % k for k in range(4000)] + ["É", "ß"]
    texts = [None, "", " \n", "one", "ONE", "One two", "one two", "one two three", "a a a a a", "a a a"]
    for size in sizes:
        base = rng.choices(words, k=size)
        for _ in range(rng.randrange(1, most)):
            copy = list(base)
            for _ in range(rng.randrange(0, 1 + size // 45)):
                copy[rng.randrange(size)] = rng.choice(words)
            texts.append("\n ".join(copy + rng.choices(words, k=rng.randrange(0, 1 + size // 60))))
    return texts


def test_similar_groups_match_brute_force(spark, documents):
    texts = _copies(random.Random(5), [*range(9, 40, 2), *range(60, 330, 30), 900])
    want = _linked_groups(texts)
    docs = documents(texts, "1 AS set_id")
    for block in (shingle_join.BLOCK_SHINGLES, 250):  # one block for a cluster, then many
        found = shingle_join.similar_groups(spark, docs, block_shingles=block).collect()
        assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == want
    assert len({root for _, root in want.values()}) < len(texts) - 30
    assert shingle_join.similar_groups(spark, docs.limit(0)).count() == 0


def test_linked_sets_always_share_a_signature():
    rng = np.random.default_rng(3)
    signatures = shingle_join.Signatures(90)
    for size in [*range(1, 60), *range(60, 3000, 97)] * 4:
        shared = shingle_join.mix(rng.integers(0, 2**62, size).astype("u8"))
        extra = shingle_join.mix(rng.integers(0, 2**62, size // 9).astype("u8"))  # as many as a link allows
        at = rng.integers(0, len(extra) + 1)
        a, b = np.union1d(shared, extra[:at]), np.union1d(shared, extra[at:])
        assert np.array_equal(a, b) or len(np.intersect1d(signatures.of(a), signatures.of(b)))


def test_overlaps_of_many_sets():
    rng = np.random.default_rng(7)
    sets = [np.unique(np.concatenate([rng.integers(0, 40, 30), rng.integers(40, 900, 12)])).astype("u8") for _ in range(300)]
    got = shingle_join.Overlaps(sets).of(np.arange(300))
    want = np.array([[len(np.intersect1d(a, b)) for b in sets] for a in sets])
    others = ~np.eye(300, dtype="?")
    assert (got[others] == want[others]).all()


def test_queries_give_digests_of_what_the_operators_return(spark, scratch_dir, documents):
    texts = [None, "Some text", "<P>"] + [f"numbered {k} text é" for k in range(30)]
    documents(texts).withColumn("source", F.lit("s")).write.parquet(f"{scratch_dir}/documents.parquet")
    rows = {r["doc_id"]: r for r in queries.rearranged_documents(spark, str(scratch_dir)).collect()}
    for k, t in enumerate(texts):
        new = _rewritten(k, t)[-1]
        assert rows[k]["output_sha256"] == hashlib.sha256(new.encode()).hexdigest()
        assert rows[k]["restored_sha256"] == hashlib.sha256((t or "").encode()).hexdigest()
