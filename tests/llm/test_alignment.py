"""Aligned tokenizers against plain Python. All texts are made up for the tests."""

import hashlib
import os
import random
from collections import Counter

import pytest

from windcast.llm.alignment import ByteVocabulary, PieceVocabulary, align_documents

SCHEMA = "doc_id long, text string, key string, pair string"
PARTS = [" ", "  ", "\n", "\n\n", "\t", "a", "the", " Straße", "'s", "é", "中文", "😀", "\xa0", " ", "▁", "<s>", "<|endoftext|>", "<0x0A>", "\x00", "\x1c", "123", ".", "!?", "’", "ation", "\x85", "\r\n", " x", "ﬁ"]


@pytest.fixture(scope="module")
def vocabularies():
    folder = os.environ["TOKENIZER_DIR"]
    return ByteVocabulary(f"{folder}/byte_bpe_50k.json"), PieceVocabulary(f"{folder}/piece_bpe_32k.model")


def plain_alignment(text, vocabularies):
    """Tokens, groups and links from whole texts and the overlap of all token ranges."""
    sides = []
    for v in vocabularies:
        tokens, at = [], 0
        for i in v.encode_plainly(text) if text else []:
            tokens.append((i, at, at + len(v.bytes[i])))
            at = tokens[-1][2]
        if b"".join(v.bytes[i] for i, _, _ in tokens) != f" {text}".encode():
            return 0, 0, 0, "", Counter()
        sides.append(tokens)
    a, b = sides
    links = Counter((i, j) for i, s, e in a for j, u, v in b if max(s, u) < min(e, v))
    groups, start = [], 0
    for end in sorted({t[2] for t in a} & {t[2] for t in b}):
        groups.append("|".join(",".join(str(i) for i, s, _ in side if start <= s < end) for side in sides))
        start = end
    return len(a), len(b), len(groups), ";".join(groups), links


def test_alignment_equals_brute_force(spark, vocabularies):
    draw = random.Random(4)
    texts = ["".join(draw.choice(PARTS) for _ in range(draw.randrange(25))) for _ in range(400)]
    texts += [None, "", " ", "a ", "a  ", " a", "\n", texts[0], "the cat sat on the mat " * 400] + ["The same text."] * 50
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)]
    expected = [plain_alignment(t, vocabularies) for t in texts]
    counts = sum((e[4] for e in expected), Counter())
    most = Counter()
    for (_, j), n in counts.items():
        most[j] = max(most[j], n)
    docs = spark.createDataFrame(rows, SCHEMA)
    found = {r["doc_id"]: r for r in align_documents(docs).collect()}
    digests = {r["doc_id"]: r["groups"] for r in align_documents(docs, digests=True).collect()}
    assert len(found) == len(texts)
    for i, (n_a, n_b, n_groups, groups, links) in enumerate(expected):
        best = sum(n for p, n in links.items() if counts[p] == most[p[1]])
        total = sum(n * counts[p] for p, n in links.items())
        assert tuple(found[i]) == (i, n_a, n_b, n_groups, sum(links.values()), best, total, groups), texts[i]
        assert digests[i] == (hashlib.sha256(groups.encode()).hexdigest() if groups else "")
    assert sum(e[0] > 0 for e in expected) > 200


def test_empty_table(spark):
    assert align_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_long_words_take_seconds(spark, vocabularies):
    texts = ["a" * 300_000, " " * 300_000, "." * 300_000, "中" * 100_000]
    rows = align_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), digests=True).collect()
    for r in rows:
        assert (r["n_a"], r["n_b"]) == tuple(len(v.encode_plainly(texts[r["doc_id"]])) for v in vocabularies)
