"""Corpus operators against plain Python on small rows: nulls, empty and long texts, repeats, clashing columns.

All texts here are made up for the tests.
"""

import hashlib
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from windcast.llm.contamination import drop_contaminated, find_contamination
from windcast.llm.language import fit_languages, identify_language
from windcast.llm.lines import close_lines, drop_repeated_lines
from windcast.llm.near_duplicates import close_texts, group_near_duplicates, keep_one_of_each, similarity
from windcast.llm.packing import choose_cuts, pack_documents
from windcast.llm.pages import cut_blocks, extract_main_text
from windcast.llm.quality import judge_quality
from windcast.llm.repeats import COVER, PERIOD, removal_digests, remove_repeats
from windcast.llm.surrogates import Surrogates, replace_personal_data
from windcast.llm.toxicity import Lexicon, fit_toxicity, learn_lexicon, score_toxicity

SCHEMA = "doc_id long, text string, n_words string, score string, content string"


def prose(seed, n, words=400):
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(words)}" for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    base = prose(1, 300, 10_000)
    near = base.split()
    near[150] = "changed"
    shared = prose(2, 50, 10_000)
    return [base, base, " ".join(near), prose(3, 90) + " " + shared, shared + "\n" + prose(4, 60), None, "", " \n\t", "one", "one two", prose(5, 40_000), "a b " * 200, "é ü 中文 word"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "x", "y", "z") for i, t in enumerate(texts)] + [(None, "no id here", "x", "y", "z"), (3, texts[3], "x", "y", "z")]
    return spark.createDataFrame(rows, SCHEMA)


def empty(docs):
    return docs.limit(0)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect() if r["doc_id"] is not None}


def test_quality_statistics(docs, texts):
    rows = by_id(judge_quality(docs))
    for i, text in enumerate(texts):
        words = re.findall("[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[a : a + 3]) for a in range(len(words) - 2)]
        counts = Counter(windows)
        repeated = {a + k for a, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
        assert (rows[i]["n_words"], rows[i]["word_chars"], rows[i]["n_repeat_words"]) == (len(words), sum(map(len, words)), len(repeated))
        assert rows[i]["base_failed"] == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
    assert judge_quality(docs).count() == docs.count() and judge_quality(empty(docs)).count() == 0


def test_quality_verdicts(spark):
    plain = prose(1, 300, 10_000).translate(str.maketrans("0123456789", "aeioulnrst"))
    rows = [(1, plain), (2, plain.upper()), (3, plain.replace(" ", " | ")), (4, plain.replace(" ", "!! ")), (5, prose(1, 300, 10_000)), (6, plain + "\n" + "same line\n" * 9)]
    assert {i: r["kept"] for i, r in by_id(judge_quality(spark.createDataFrame(rows, "doc_id long, text string"))).items()} == {1: True, 2: False, 3: False, 4: False, 5: False, 6: False}


def test_contamination_finds_windows_and_nothing_else(spark, docs, texts):
    shared = texts[4].split("\n")[0].split()
    items = spark.createDataFrame([(1, " ".join(shared[5:20]).upper()), (1, " ".join(shared[5:20]).upper()), (2, "One, two!"), (3, None), (4, ""), (5, prose(99, 30, 10**6))], "item_id long, text string")
    rows = by_id(find_contamination(docs, items))
    assert (rows[3]["n_hit"], rows[3]["items"]) == (15, ["1"]) and rows[4]["n_hit"] == 15
    assert (rows[9]["n_hit"], rows[9]["items"]) == (2, ["2"])
    assert all(r["n_hit"] == 0 and r["items"] == [] for i, r in rows.items() if i not in (3, 4, 9))
    assert sorted(r[0] for r in drop_contaminated(docs, items).select("doc_id").na.fill(-1).collect()) == [-1, 0, 1, 2, 5, 6, 7, 8, 10, 11, 12]
    assert find_contamination(docs, items.limit(0)).where("n_hit > 0").count() == 0


def test_repeated_passages_equal_brute_force(docs, texts):
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))
    every = [(r["doc_id"], (r["text"] or "").encode().split()) for r in docs.collect()]
    counts = Counter(tuple(w[a : a + 35]) for _, w in every for a in range(len(w) - 34))
    expected = []
    for i, words in every:
        gone = {a + k for a in range(len(words) - 34) if counts[tuple(words[a : a + 35])] > 1 for k in range(35)}
        kept = b" ".join(w for a, w in enumerate(words) if a not in gone)
        expected.append((i or -1, len(words), len(gone), hashlib.sha256(kept).hexdigest()))
    assert sorted(tuple(r) for r in removal_digests(remove_repeats(docs)).na.fill(-1).replace(0, -1, "doc_id").collect()) == sorted((-1 if i == 0 else i, *rest) for i, *rest in expected)
    assert remove_repeats(empty(docs)).count() == 0


def test_repeated_lines(spark):
    long = "The quick brown fox jumps over the lazy dog."
    rows = [(1, f"{long}\nshort\n\nshort"), (2, f"first\n{long.replace('quick', 'quack')}\nshort"), (3, long.replace("quick brown", "slow red")), (4, None), (5, ""), (6, f"{long[1:]}x"), (2, f"first\n{long.replace('quick', 'quack')}\nshort")]
    df = drop_repeated_lines(spark.createDataFrame([(*r, "k") for r in rows], "doc_id long, text string, n_removed string"))
    assert {r["doc_id"]: (r["text"], r["n_removed"]) for r in df.collect()} == {1: (f"{long}\nshort\n", 1), 2: ("first", 2), 3: (rows[2][1], 0), 4: (None, 0), 5: ("", 0), 6: ("", 1)}
    assert df.count() == 7 and drop_repeated_lines(df.limit(0)).count() == 0


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_close_lines_equal_brute_force(spark):
    """Lines made from few templates by up to three edits anywhere, some with characters beyond 16 bits."""
    draw = random.Random(11)
    lines = set()
    for _ in range(220):
        line = list(("the cat sat on a mat 😀 ok", "aaaaaaaabbbbbbbbaaaaaaaa", "größer als 12 Äpfel 中文字")[draw.randrange(3)])
        for _ in range(draw.randrange(4)):
            at = draw.randrange(len(line))
            line[at : at + draw.randrange(2)] = draw.choice(["", "a", "b", "😀", "é"])
        lines.add("".join(line))
    lines = sorted(lines)
    expected = {(i, j) for i in range(len(lines)) for j in range(i) if edit_distance(lines[i], lines[j]) <= 2}
    found = close_lines(spark.createDataFrame(list(enumerate(lines)) * 2, "id long, line string"), 2).collect()
    assert {(max(r), min(r)) for r in found} == expected and len(found) == len(expected)


def test_near_duplicates(docs):
    groups = group_near_duplicates(docs)
    assert {i: r["group_id"] for i, r in by_id(groups).items()} == {i: (0 if i < 3 else i) for i in range(13)}
    kept = keep_one_of_each(docs, groups)
    assert kept.columns == docs.columns and kept.count() == 12
    assert group_near_duplicates(empty(docs)).count() == 0


def test_near_duplicates_among_look_alikes(spark):
    """Pairs at 0.97 are found although all texts share 0.7 with each other, and so share buckets."""
    rows = []
    for family in range(12):
        words = [f"w{i}" for i in range(330)] + [f"f{family}x{i}" for i in range(66)]
        rows += [(2 * family, " ".join(words)), (2 * family + 1, " ".join(["other", *words[1:]]))]
    groups = group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["doc_id"]: r["group_id"] for r in groups.collect()} == {i: i - i % 2 for i in range(24)}


def changed(text, places, mark):
    words = text.split()
    for at in places:
        words[at] = f"{mark}x{at}"
    return " ".join(words)


def test_near_duplicates_through_their_original(spark):
    """1,000 copies at about 0.82 to one original, and at about 0.69 to each other."""
    draw, original = random.Random(8), prose(6, 600, 10**6)
    rows = [(0, original)] + [(i, changed(original, draw.sample(range(600), 12), i)) for i in range(1, 1001)]
    groups = {r["doc_id"]: r["group_id"] for r in group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert len(groups) == 1001 and set(groups.values()) == {0}


def test_near_duplicates_among_many_look_alikes(spark, monkeypatch):
    """Each text has one partner at 0.97 and 399 others at 0.7 in its buckets, which span several blocks."""
    monkeypatch.setattr("windcast.llm.near_duplicates.BLOCK_BYTES", 1 << 18)
    common = [f"w{i}" for i in range(330)]
    rows = []
    for family in range(200):
        words = common + [f"f{family}x{i}" for i in range(66)]
        rows += [(2 * family, " ".join(words)), (2 * family + 1, " ".join(["other", *words[1:]]))]
    groups = group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["doc_id"]: r["group_id"] for r in groups.collect()} == {i: i - i % 2 for i in range(400)}


def test_close_texts_equal_brute_force():
    draw, original = random.Random(9), prose(7, 120, 60)
    texts = [changed(original, draw.sample(range(120), draw.randrange(8)), i) for i in range(90)] + ["", "one", "one"]
    groups = lambda links: {i: min(g) for g in merged(links, len(texts)) for i in g}
    pairs = [(i, j) for i in range(len(texts)) for j in range(i)]
    near = similarity(pa.array([texts[i] for i, _ in pairs]), pa.array([texts[j] for _, j in pairs])) >= 0.8
    found = close_texts(pa.array(texts), 0.8)
    assert groups(found) == groups([p for p, n in zip(pairs, near) if n]) and {(max(p), min(p)) for p in found} <= {p for p, n in zip(pairs, near) if n}


def merged(links, n):
    groups = {i: {i} for i in range(n)}
    for i, j in links:
        if groups[i] is not groups[j]:
            groups[i] |= groups[j]
            for k in groups[j]:
                groups[k] = groups[i]
    return groups.values()


def test_packing_round_trip(docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    odd = ["It's John's 'street, DON'T!", "créé, né. É — “x”. 12.5% ...!!??", "<|endoftext|> İΣ ≠. ²!"]
    more = docs.sparkSession.createDataFrame([(100 + i, t, "", "", "") for i, t in enumerate(odd)], SCHEMA)
    pieces = pack_documents(docs.where("doc_id is null or doc_id <> 3").union(more).coalesce(1), path, window=256).collect()
    found = {}
    for p in sorted(pieces, key=lambda p: (p["doc_id"] or -1, p["start"])):
        assert p["start"] == len(found.setdefault(p["doc_id"], [])) and p["length"] * 4 == len(p["ids"])
        found[p["doc_id"]] += np.frombuffer(p["ids"], "<u4").tolist()
    encode = Tokenizer.from_file(path).encode
    for i, text in [*enumerate(texts), *((100 + i, t) for i, t in enumerate(odd))]:
        assert i == 3 or found[i] == encode(text or "", add_special_tokens=False).ids + [2]
    filled = Counter()
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == filled[p["sequence_id"]]
        filled[p["sequence_id"]] += p["length"]
    assert max(filled.values()) <= 256 and sum(256 - n for n in list(filled.values())[:-1]) < 0.05 * sum(filled.values())
    assert pack_documents(empty(docs), path).count() == 0


def test_cuts_are_the_cheapest():
    draw = random.Random(7)
    for _ in range(200):
        at = sorted(draw.sample(range(1, 60), 12))
        at = [a for a, b in zip(at, [0, *at]) if a - b <= 20] or [5]
        if any(b - a > 20 for a, b in zip([0, *at], at)):
            continue
        extra = [draw.choice([0, 3]) for _ in at]
        best = [0] + [10**9] * len(at)
        for j, end in enumerate(at):
            best[j + 1] = min(best[i] + 20 - (end - s) + extra[j] for i, s in enumerate([0, *at[:j]]) if end - s <= 20)
        cuts = choose_cuts(at, extra, 20, True)
        assert sum(20 - (b - a) + extra[at.index(b)] for a, b in zip([0, *cuts], cuts)) == best[-1]


def test_languages(spark):
    words = {"en": "the and that with have this from they", "de": "und der nicht mit eine auch sich für", "fr": "les des une pour dans avec être très"}
    draw = random.Random(3)
    text = lambda code: " ".join(draw.choice(words[code].split()) for _ in range(40))
    rows = [(i, text(code), code) for i, code in enumerate(list(words) * 30)]
    train = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    odd = spark.createDataFrame([(1000, None, "en"), (1001, "12 !?", None), (1002, text("de"), None)], train.schema)
    found = by_id(identify_language(train.union(odd), fit_languages(train.union(odd), per_language=15)))
    assert all(found[i]["lang_pred"] == code for i, _, code in rows)
    assert [found[i]["lang_pred"] for i in (1000, 1001, 1002)] == ["und", "und", "de"] and found[1000]["score"] == 0
    assert identify_language(odd, fit_languages(train.limit(0))).where("lang_pred = 'und'").count() == 3


def test_lexicon_tolerates_one_edit():
    lexicon = Lexicon(["idiot", "scum"], ["lowei"])
    assert [lexicon.match(w) for w in ("idiot", "idi0t", "idoit", "idot", "iddiot", "scum", "scam", "loweichen", "idea", "idiotic", "")] == [0, 1, 1, 1, 1, 0, None, 0, None, None, None]


def test_misspelled_inflected_insults(spark):
    """An insult with many endings, some of them rare, is found with a mistake in its stem."""
    endings = ["", "s", "ish", "ery", "ness", "like", "dom", "hood", "ism", "ette"]
    rows = [(f"{prose(i, 20, 10**6)} dimwit{endings[i % 10]} {prose(-i - 1, 20, 10**6)}", 1) for i in range(60)] + [(prose(1000 + i, 40, 10**6), 0) for i in range(60)]
    lexicon = learn_lexicon(spark.createDataFrame(rows, "text string, toxic int"))
    assert [lexicon.match(w) for w in ("dimwitness", "dmiwitness", "dinwitish", "imwithood", "dimwitful", "window")] == [0, 1, 1, 1, 0, None]


def test_toxicity(spark):
    draw = random.Random(5)
    rows = []
    for i in range(240):
        words = prose(i, 60, 500).split()
        if i % 4 == 0:
            for bad in ("blockhead", "dimwit", "nitwit"):
                words.insert(draw.randrange(len(words)), bad)
        rows.append((i, " ".join(words), int(i % 4 == 0), "x"))
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int, toxicity string")
    docs = labelled.drop("toxic")
    model = fit_toxicity(docs, labelled)
    odd = spark.createDataFrame([(900, None, None, ""), (901, "", 0, ""), (902, prose(1000, 60, 500) + " you blockhaed nitwitt dimwit", 1, "")], labelled.schema)
    found = by_id(score_toxicity(labelled.union(odd), model))
    assert all((found[i]["toxicity"] >= 0.5) == bool(toxic) for i, _, toxic, _ in rows)
    assert found[900]["toxicity"] < 0.5 and found[901]["toxicity"] < 0.5 and found[902]["toxicity"] >= 0.5
    assert score_toxicity(labelled, fit_toxicity(docs, labelled.limit(0))).where("toxicity > 0.5").count() == 0


def test_surrogates(spark):
    # Made-up personal data.
    text = 'Herr Karl Meier, a.b@mail.example.com, (278) 555-1630, 10.1.2.3, 4111 1111 1111 1111, password=ab12cd. Meier: a.b@mail.example.com, c.d@mail.example.com'
    row = replace_personal_data(spark.createDataFrame([(1, text, "k"), (2, None, "k"), (3, "plain 12 text", "k")], "doc_id long, text string, n_entities string"), "secret").orderBy("doc_id").collect()
    out = row[0]["text"]
    for value in ("Karl", "Meier", "a.b@mail", "555-1630", "10.1.2.3", "4111 1111 1111 1111", "ab12cd"):
        assert value not in out
    mails = re.findall(r"[a-z]\.[a-z]@[a-z]{4}\.[a-z]{7}\.com", out)
    assert len(mails) == 3 and mails[0] == mails[1] != mails[2] and out.count(re.match(r"Herr \w+ (\w+),", out)[1]) == 2
    assert re.search(r"\(\d{3}\) \d{3}-\d{4}, \d+\.\d+\.\d+\.\d+, 4\d{3} \d{4} \d{4} \d{4}, password=[0-9a-z]{6}", out)
    assert (row[1]["text"], row[1]["n_entities"], row[2]["text"], row[2]["n_entities"]) == (None, 0, "plain 12 text", 0)
    cipher = Surrogates("secret")
    assert sorted(cipher.permute(i, 1000, "x") for i in range(1000)) == list(range(1000))


def test_page_texts(spark):
    menu = "home news sport weather culture travel money contact about help"
    page = "<html><head><title>T</title></head><body>{}</body></html>"
    marked = page.format(f"<nav>{menu}</nav><article class='post'><h1>Big&nbsp;&amp; small</h1><p>One <b>two</b>three<br>four<aside>see also</aside><div class=\"comments\">nice</div><p>five</article><footer>f</footer>")
    plain = [page.format(f"<div>{menu}</div><div>{prose(i, 20, 10**6)}</div><script>x('</p>')</script>") for i in (1, 2)]
    rows = [(1, "http://a.org/1", marked), (2, "http://a.org/2", plain[0]), (3, "http://a.org/3", plain[1]), (4, None, None), (5, "x", ""), (6, "http://b.org", "<article>cut <b>off")]
    found = extract_main_text(spark.createDataFrame([(*r, "k") for r in rows], "page_id long, url string, html string, text string")).collect()
    assert {r["page_id"]: r["text"] for r in found} == {1: "Big & small One twothree four five", 2: prose(1, 20, 10**6), 3: prose(2, 20, 10**6), 4: "", 5: "", 6: "cut off"}


@pytest.mark.parametrize(
    "html, text",
    [
        ("<article><p>One</p>Two</article>", "One Two"),
        ('<article><p class="advert">Buy now</p><p>Text</p>', "Text"),
        ('<article><header class="entry-header"><h1>Title</h1></header><p>Text</article>', "Title Text"),
        ('<div class="layout with-sidebar"><article><p>Text</p></article><aside>Other</aside></div>', "Text"),
        ('<article><p>See <a href="x"">this</a> page</p></article>', "See this page"),
        ('<article><div class="related-work">Earlier studies</div><div class="related-posts">More</div></article>', "Earlier studies"),
        ('<article>Text</article><div class="comments"><article>Nice</article></div>', "Text"),
        ('<article><p title="a > b">Text</p><p>more<br/>lines</article>', "Text more lines"),
    ],
)
def test_article_blocks(html, text):
    assert " ".join(cut_blocks(html)[0]) == text


def test_broken_pages_take_seconds():
    start = time.process_time()
    for html in ("<b<" * 300_000, "<div>" * 100_000 + "</p>" * 100_000, '<a href="' * 100_000, "<div><i></div2>" * 60_000, "<!--" * 200_000):
        cut_blocks(html)
    assert time.process_time() - start < 30


def test_names_keep_apart_over_all_documents():
    """60,000 made-up surnames, each in a document of its own and again beside another."""
    cipher, draw = Surrogates("secret"), random.Random(12)
    names = sorted({"".join(draw.choice("bdfgklmnprst") + draw.choice("aeiouü") for _ in range(3)).capitalize() + draw.choice(["", "n", "rt"]) for _ in range(60_000)})
    alone = [cipher.replace(f"Herr {n}")[0] for n in names]
    assert len(set(alone)) == len(names)
    short = [a + b for a in "АБЙЁЬ" for b in "абвгдеёжзийклмнопрстуфхцчшщъыьэюя"]
    assert len({cipher.name(w) for w in short}) == len(short)
    beside = [cipher.replace(f"Frau {m}, Herr {n}")[0].split(", ")[1] for m, n in zip(names[1:2000], names)]
    assert beside == alone[:1999]


def test_names_without_a_title():
    # Made-up people.
    cipher = Surrogates("secret")
    texts = ["Yesterday John Smithson wrote to us.", "Hello, my name is Zorba Quill.", "See you.\nBest regards,\nOlwen Tarrick\n", 'From: "Ilka Brandow" <x@mail.example>\nHello', "Then Peter J. Marlow left."]
    for text, names in zip(texts, ["John Smithson", "Zorba Quill", "Olwen Tarrick", "Ilka Brandow", "Peter Marlow"]):
        out, count = cipher.replace(text)
        assert count >= 1 and not any(n in out for n in names.split()), out
    plain = "The White House in New York said on Monday that Best Western is open."
    assert cipher.replace(plain) == (plain, 0)


def test_copied_pages_keep_their_text(spark):
    """A repeated row, and one article under two addresses, on a host with a menu."""
    menu = "home news sport weather culture travel money contact about help"
    page = lambda i: f"<div>{menu}</div><div>{prose(i, 30, 10**6)}</div>"
    rows = [(1, "http://a.org/1", page(1)), (1, "http://a.org/1", page(1)), (2, "http://a.org/2", page(2)), (3, "http://a.org/3", page(2)), (4, "http://b.org/", page(4)), (4, "http://b.org/", page(4))]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted((r["page_id"], r["text"]) for r in found) == sorted([(1, prose(1, 30, 10**6))] * 2 + [(2, prose(2, 30, 10**6)), (3, prose(2, 30, 10**6))] + [(4, f"{menu} {prose(4, 30, 10**6)}")] * 2)


def test_repeats_are_found_on_large_hosts(spark):
    """4,100 pages, of which each two share a notice that no other page has."""
    notice = lambda i: prose(10**6 + i // 2, 9, 10**6)
    rows = [(i, f"http://a.org/{i}", f"<div>{notice(i)}</div><div>{prose(i, 12, 10**6)}</div>") for i in range(4100)]
    found = by_id(extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).withColumnRenamed("page_id", "doc_id"))
    assert all((found[i]["text"], found[i]["n_repeated"]) == (prose(i, 12, 10**6), 9) for i in range(4100))


def test_repeated_runs_equal_brute_force(spark):
    """Pages of few different words on 100 hosts; runs count once for pages of equal words."""
    draw = np.random.default_rng(1)
    rows, expected = [], {}
    for host in range(100):
        pages = [tuple(map(str, draw.integers(0, 3, draw.integers(0, 24)))) for _ in range(5)]
        pages.append(pages[0])
        having = {}
        for words in pages:
            for a in range(len(words) - 4):
                having.setdefault(words[a : a + 5], set()).add(words)
        for words in pages:
            gone = {a + k for a in range(len(words) - 4) if len(having[words[a : a + 5]]) > 1 for k in range(5)}
            expected[len(rows)] = (" ".join(w for a, w in enumerate(words) if a not in gone), len(gone))
            rows.append((len(rows), f"http://h{host}.org/{len(rows)}", " ".join(words)))
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"), 5).collect()
    assert {r["page_id"]: (r["text"], r["n_repeated"]) for r in found} == expected


def test_settled_pages_are_not_dealt_anew(spark):
    rows = [(i, f"https://a.example/{i}", f"<article>Text {i}</article>") for i in range(200)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert [(r["page_id"], r["text"], r["n_repeated"]) for r in found] == [(i, f"Text {i}", 0) for i in range(200)]
