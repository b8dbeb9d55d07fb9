"""SimHash groups and connected components against brute force on small rows that the tests build."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from gainwood.llm import simhash
from gainwood.llm.components import components


def brute_components(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize("shape", ["chain", "star", "random"])
def test_components(spark, shape):
    rng = random.Random(3)
    links = {"chain": [(i, i + 1) for i in range(60)], "star": [(0, i) for i in range(1, 80)],
             "random": [(rng.randrange(300), rng.randrange(300)) for _ in range(220)]}[shape]
    got = {r.node: r.root for r in components(spark.createDataFrame([*links, links[0], (5, 5), (None, 3)], "a long, b long")).collect()}
    want = brute_components({n for link in links for n in link}, links)
    assert got == {n: r for n, r in want.items() if n != r}


def plain_fingerprint(text, shingle=3):
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[k:k + shingle]) for k in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@settings(max_examples=40, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="aBé \n\t", max_size=40)), max_size=8))
def test_fingerprints(texts):
    assert simhash.fingerprint_texts(texts).tolist() == [plain_fingerprint(t) for t in texts]


def test_fingerprints_of_long_texts_cross_chunks(monkeypatch):
    monkeypatch.setattr(simhash, "_CHUNK", 7)
    texts = [" ".join(str((i * k) % 11) for i in range(n)) for k, n in enumerate([0, 3, 40, 1, 7, 0, 90, 5], 1)]
    assert simhash.fingerprint_texts(texts).tolist() == [plain_fingerprint(t) for t in texts]


def test_links_join_all_close_fingerprints(spark):
    rng = random.Random(5)
    prints = [rng.getrandbits(64) for _ in range(60)]
    for p in prints[:40]:
        prints += [p ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)), p ^ (7 << rng.randrange(60))]
    prints = sorted(set(prints))
    signed = {p: p - (1 << 64) if p >> 63 else p for p in prints}
    links = [(a, b) for k, a in enumerate(prints) for b in prints[:k] if (a ^ b).bit_count() <= 2]
    found = simhash.fingerprint_links(spark.createDataFrame([(s,) for s in signed.values()], "fingerprint long")).collect()
    assert all(((r.high ^ r.low) & ((1 << 64) - 1)).bit_count() <= 2 for r in found)
    want, got = brute_components(signed.values(), [(signed[a], signed[b]) for a, b in links]), brute_components(signed.values(), [(r.low, r.high) for r in found])
    assert want == got
    with pytest.raises(ValueError):
        simhash.fingerprint_links(spark.range(1).toDF("fingerprint"), 3)


def test_near_duplicate_documents(spark):
    rng = random.Random(9)
    words = [f"w{k}" for k in range(500)]
    texts = [" ".join(rng.choices(words, k=300)) for _ in range(12)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(100 + i, t.upper() + "\n") for i, t in enumerate(texts[:5])]
    rows += [(200, ""), (201, None), (202, " "), (None, texts[0]), (3, texts[3])]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, component_id string")
    prints = {(d, t): plain_fingerprint(t) for d, t in rows}
    links = [(a, b) for a in prints for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2]
    number = {key: k for k, key in enumerate(prints)}
    root = brute_components(range(len(prints)), [(number[a], number[b]) for a, b in links])
    smallest = {}
    for (doc_id, _), k in zip(prints, number.values(), strict=True):
        if doc_id is not None:
            smallest[root[k]] = min(doc_id, smallest.get(root[k], doc_id))
    want = sorted((str(d), prints[d, t], smallest[root[number[d, t]]]) for d, t in rows)
    got = sorted((str(r.doc_id), r.fingerprint % (1 << 64), r.component_id) for r in simhash.near_duplicates(docs).collect())
    assert got == want
    kept = simhash.keep_first_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(["None", "200", "3", "3", *(str(i) for i in range(12) if i != 3)])
    assert simhash.near_duplicates(docs.where("false")).count() == 0
