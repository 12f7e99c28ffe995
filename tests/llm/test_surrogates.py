"""Surrogates of personal data. All names, numbers, addresses and keys here are made up for the tests."""

import re
import time

import pytest

from windcast.llm.surrogates import KINDS, Surrogates, check_sum, entities, replace_personal_data


@pytest.fixture(scope="module")
def cipher():
    return Surrogates("made-up key")


@pytest.mark.parametrize(
    "text",
    ["1 2 3 4 5 6 7 8 9 10 11 12 13 14", "order 9807915762804490", "4111 1111 1111 1112", "4111-1111 1111-1111", "id 12345678901234567890", "x4111111111111111", ""],
)
def test_other_numbers_stay(cipher, text):
    assert cipher.replace(text) == (text, 0)


@pytest.mark.parametrize("card", ["4111 1111 1111 1111", "4111-1111-1111-1111", "4111111111111111", "3782 822463 10005", "378282246310005"])
def test_cards_stay_valid(cipher, card):
    made, n = cipher.replace(f"card {card}.")
    digits = re.sub(r"\D", "", made)
    assert n == 1 and card not in made and check_sum(digits) == 0 and digits[0] == card[0]
    assert re.sub(r"\d", "9", made) == re.sub(r"\d", "9", f"card {card}.")


@pytest.mark.parametrize(
    "ways",
    [
        ["+1 (278) 555-1630", "(278) 555-1630", "278-555-1630", "+1 278 555 1630"],
        ["+49 30 1234 5678", "+493012345678"],
        ["Jo.Doe@Mail.example.com", "jo.doe@mail.example.com", "JO.DOE@MAIL.EXAMPLE.com"],
        ["DE12 5001 0517 0648 4898 90", "DE12500105170648489890"],
        ["4111 1111 1111 1111", "4111111111111111"],
    ],
)
def test_one_value_has_one_surrogate_in_every_format(cipher, ways):
    made = [cipher.replace(way)[0] for way in ways]
    plain = [re.sub(r"^1(?=\d{10}$)", "", re.sub(r"[^\w@]", "", m).lower()) for m in made]
    assert len(set(plain)) == 1 and made[0] != ways[0]
    assert [re.sub(r"\w", "w", m) for m in made] == [re.sub(r"\w", "w", w) for w in ways]


def test_one_name_has_one_surrogate_in_every_document(cipher):
    texts = ["Dr Kimber Meier", "Frau Kimber Meier", "Herr KIMBER MEIER", "Regards,\nKimber Meier"]
    made = {" ".join(cipher.replace(t)[0].split()[-2:]).lower() for t in texts}
    assert len(made) == 1 and "meier" not in made.pop()


def test_different_values_stay_different(cipher):
    phones = {cipher.replace(f"555-{i:04}")[0] for i in range(3000)}
    assert len(phones) == 3000
    names = [a + b + c for a in "BDFGK" for b in "aeiou" for c in ("rn", "lt", "mp", "rner")]
    assert len({cipher.name(n) for n in names}) == len(names)


def test_long_secrets_are_changed_throughout(cipher):
    secret = "Ab3" * 4000
    made = cipher.replace(f"token={secret} end")[0]
    assert re.fullmatch(r"token=(?:[A-Z][a-z]\d){4000} end", made)
    same = [a == b for a, b in zip(secret, made[6:])]
    assert max(sum(same[i : i + 60]) for i in range(0, 12000, 60)) < 25


@pytest.mark.parametrize("text", ["a" * 10**6, "A" * 10**6, "token=" + "a" * 10**6, "a." * 500_000 + "@x", "1 " * 500_000, "@" * 10**6, "Mr " * 300_000])
def test_endless_words_take_seconds(cipher, text):
    start = time.process_time()
    cipher.replace(text)
    assert time.process_time() - start < 20


def test_signs_lose_no_entity():
    """A text is searched for the kinds alone whose sign it holds; searching for all kinds finds the same."""
    text = "a@b.example password=x1 'aaaaaaaaaaaaaaaa' sk-abcdefghijklmn DE12500105170648489890 10.1.2.3 4111111111111111 123-45-6789 555-1234 +4930123456 Mr Doe"
    every = entities(tuple(KINDS))
    found = [(m.lastgroup, m[0]) for m in every.finditer(text)]
    assert {kind for kind, _ in found} == set(KINDS)
    for kind, value in found:
        before = {"x1": "password=", "a" * 16: "'"}.get(value, "")
        assert re.search(KINDS[kind][0], before + value)


def test_odd_tables(spark):
    rows = [(1, None, "k"), (1, "555-1234", "k"), (1, "555-1234", "k"), (None, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_entities string")
    found = replace_personal_data(docs, "made-up key").collect()
    assert sorted(r["n_entities"] for r in found) == [0, 0, 1, 1] and len({r["text"] for r in found}) == 3
    assert replace_personal_data(docs.limit(0), "made-up key").count() == 0
