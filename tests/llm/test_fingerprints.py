"""Fingerprint groups against plain Python. All texts are made up for the tests."""

import random

import xxhash

from windcast.llm.simhash import TREE_SIZE, group_by_fingerprint, link_fingerprints

SCHEMA = "doc_id long, text string, value string, component_id string"


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [words[i : i + 3] for i in range(len(words) - 2)] or ([words] if words else [])
    hashes = [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(values, radius=2):
    """Least index that each value is connected with, by comparing all with all."""
    root = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if root[j] < root[i] and (a ^ b).bit_count() <= radius:
                    root[i], changed = root[j], True
    return root


def test_groups_equal_brute_force(spark):
    draw = random.Random(5)
    base = [f"word{draw.randrange(10**6)}" for _ in range(600)]
    texts = [None, "", " \n\t", "one", "One", "one two", "ONE two", "a b c", "é ü 中文 word", " ".join(base), "x y z " * 5000]
    for _ in range(60):
        words = list(base)
        for _ in range(draw.randrange(4)):
            words[draw.randrange(600)] = "changed"
        texts.append(" ".join(words))
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)] + [(3, "one", "x", "y")]
    found = group_by_fingerprint(spark.createDataFrame(rows, SCHEMA)).collect()
    expected = [plain_fingerprint(t) for t in texts]
    assert len(found) == len(rows)
    root = components(expected)
    assert len(set(root)) < len(set(expected)) < len(texts)
    assert {(r["doc_id"], r["fingerprint"], r["component_id"]) for r in found} == {(i, f"{v:016x}", root[i]) for i, v in enumerate(expected)}


def test_empty_table(spark):
    assert group_by_fingerprint(spark.createDataFrame([], SCHEMA)).count() == 0


def test_chains_are_followed_and_far_values_left_apart(spark):
    chain = [0, 0b11, 0b1111, 0b111111]  # neighbours differ in two bits, the ends in six
    links = link_fingerprints(spark.createDataFrame([(v,) for v in [*chain, -1, 0b111 << 40]], "value long")).collect()
    assert {v for r in links for v in r} == set(chain) and len({frozenset(r) for r in links}) == 3


def test_many_values_that_agree_in_half_their_bits(spark):
    """More values under one key than a tree holds, in two families that no close pair connects."""
    draw = random.Random(6)
    low = list({1 << draw.randrange(31) | 1 << draw.randrange(31) | 1 << draw.randrange(31) for _ in range(20_000)} | {0})[: TREE_SIZE + 900]
    family = [v for v in low if v.bit_count() > 0]
    values = family + [v | 0xFFFF << 40 for v in family]
    links = link_fingerprints(spark.createDataFrame([(v,) for v in values], "value long")).collect()
    assert all((r[0] ^ r[1]).bit_count() <= 2 for r in links)
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for high, low in links:
        root[find(high)] = find(low)
    assert len({find(v) for v in values}) == 2
