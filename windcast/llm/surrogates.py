"""Replacing personal data in texts by surrogates of the same kind.

Numbers, addresses and keys are permuted within their format by a keyed cipher: letters stay
letters, digits digits, and marks stay in place. A permutation never maps two values to one, so
different people stay different, and the same value has the same surrogate in every document, however
it is written: a phone number with other marks, a mail address or a name in capitals.
Names are permuted too, vowels for vowels and consonants for consonants, and get an ending that fits the
gender of common given names; so different names have different surrogates over all documents. Names are
known by a form of address, an introduction, a signature, a mail header or a common given name before a surname.
Payment cards are digits grouped as on cards whose check sum is right; other long numbers stay.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from hashlib import blake2b
from ipaddress import IPv4Address
from unicodedata import category

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from windcast.llm.words import in_slices

LOWER, UPPER, DIGITS, HEX = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "0123456789abcdef"

#: Forms of address.
TITLES = ["Mr", "Herr", "Herrn", "Monsieur", "Señor", "Sr", "господин", "Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "госпожа", "Dr", "Prof"]
#: Letters of names that stand for each other. Those of other scripts do so within 128 code points.
NAME_LETTERS = ["aeiou", "bcdfghjklmnpqrstvwxyz", "аеёиоуыэюя", "бвгджзйклмнпрстфхцчшщ", "ъь", "αειουηω", "βγδζθκλμνξπρστφχψ"]
#: Endings by script and gender, all of two letters: without its ending a surrogate belongs to one name only.
ENDINGS = {
    "latin": {"m": ["en", "or", "us"], "f": ["ia", "na", "ea"], "": ["el", "in", "ot"]},
    "cyrillic": {"m": ["ов", "ин", "ан"], "f": ["ия", "на", "ла"], "": ["ко", "ль", "ук"]},
    "greek": {"m": ["ος", "ας", "ης"], "f": ["ια", "να", "λη"], "": ["ις", "ου", "ων"]},
}

#: Each kind of entity: a pattern without which a text holds none, and its own pattern. The first that fits at a place counts.
KINDS = {
    "email": (r"@", r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
    "secret": (
        r"password=|passwd=|token=|secret=|[\"'][0-9A-Fa-f]{16}|AKIA|ASIA|ghp_|gho_|sk-|xox[bap]-",
        r"(?<=password=)\S+|(?<=passwd=)\S+|(?<=token=)\S+|(?<=secret=)\S+|(?<=[\"'])[0-9A-Fa-f]{16,}(?=[\"'])|\b(?:AKIA|ASIA|ghp_|gho_|sk-|xox[bap]-)[A-Za-z0-9-]{12,}",
    ),
    "iban": (r"[A-Z]\d\d", r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b"),
    "address": (r"\d\.\d", r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)"),
    "card": (
        r"\d{4}",
        r"(?<![\w-])(?:[2-6]\d{3}(?P<by_four>[ -]?)\d{4}(?P=by_four)\d{4}(?P=by_four)\d{4}(?:(?P=by_four)\d{3})?|3[47]\d\d(?P<by_six>[ -]?)\d{6}(?P=by_six)\d{5})(?![\w-])",
    ),
    "ssn": (r"\d-\d", r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"),
    "phone": (
        r"\d[ .-]\d|\+\d",
        r"(?<![\w-])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,5}\)[ .-]?|\d{2,4}[ .-])?\d{3}[ .-]\d{4}(?![\w-])|\+\d{1,3}(?:[ .-]?\d{2,4}){2,5}(?![\w-])",
    ),
    "name": ("|".join(TITLES), rf"(?<=\b)(?:{'|'.join(TITLES)})\.? (?:[^\W\d_a-zа-яα-ω]\w+)(?: [^\W\d_a-zа-яα-ω]\w+)?"),
}
SIGNS = {kind: re.compile(sign) for kind, (sign, _) in KINDS.items()}
#: What stays of a value: marks of keys, the country of an account, and that of a phone number with a zero after it.
LEADS = {
    "secret": re.compile(r"(?:AKIA|ASIA|ghp_|gho_|sk-|xox[bap]-)?"),
    "iban": re.compile(r"[A-Z]{2}"),
    "phone": re.compile(r"(?:\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{1,3}))?[ .(-]*0?"),
}
#: Characters that are exchanged together; longer values are cut.
BLOCK = 32


@cache
def entities(kinds: tuple[str, ...]) -> re.Pattern:
    """The pattern of all entities of these kinds."""
    return re.compile("|".join(f"(?P<{kind}>{KINDS[kind][1]})" for kind in kinds))


def check_sum(digits: str) -> int:
    """The last digit of the sum over a card number, 0 for a valid one."""
    return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits))) % 10


WORD_OF_NAME = r"[^\W\d_a-zа-яα-ω][^\W\d_]+(?:[-'’][^\W\d_]+)*"
FULL_NAME = rf"{WORD_OF_NAME}(?: (?:[^\W\d_]\. )?{WORD_OF_NAME}){{1,2}}"
#: Phrases after which a name stands, and the names after them; texts without the phrase are not searched.
INTRODUCTIONS = ["y name is ", "ch heiße ", "ein Name ist ", "e m'appelle ", "e llamo ", "еня зовут "]
SIGNATURES = ["egards", "incerely", "est wishes", "Cheers", "Grüßen", "Grüße", "ordialement", "aludos", "tentamente", "уважением"]
HEADERS = ["From: ", "To: ", "Cc: ", "Reply-To: ", "Von: ", "An: ", "De: ", "Para: "]
CUES = [
    (INTRODUCTIONS, re.compile(rf"(?:{'|'.join(INTRODUCTIONS)})({FULL_NAME}|{WORD_OF_NAME})")),
    (SIGNATURES, re.compile(rf"(?:{'|'.join(SIGNATURES)})[,.!]?[ \t]*\r?\n\s*({FULL_NAME}|{WORD_OF_NAME})[ \t]*\r?$", re.M)),
    (HEADERS, re.compile(rf"^(?:{'|'.join(HEADERS)})\"?({FULL_NAME}|{WORD_OF_NAME})\"? *<", re.M)),
]
#: Common given names that are hardly ever other words, with their gender.
GIVEN_NAMES = {
    name: gender
    for gender, names in {
        "m": "James John Robert Michael William David Richard Joseph Thomas Charles Christopher Daniel Matthew Anthony Steven Paul Andrew Joshua Kenneth Kevin Brian George Edward Ronald Timothy Jason Jeffrey Ryan Jacob Nicholas Eric Jonathan Stephen Larry Justin Scott Brandon Benjamin Samuel Gregory Alexander Patrick Peter Henry Hans Klaus Jürgen Wolfgang Stefan Andreas Matthias Karl Heinz Werner Uwe Jens Pierre Jean Jacques Michel Philippe François Nicolas Laurent José Juan Carlos Luis Miguel Javier Pedro Pablo Antonio Manuel Иван Сергей Александр Дмитрий Андрей Алексей Николай Владимир Γιώργος Γιάννης Δημήτρης Νίκος",
        "f": "Mary Patricia Jennifer Linda Elizabeth Barbara Susan Jessica Sarah Karen Lisa Nancy Betty Sandra Margaret Ashley Kimberly Emily Donna Michelle Carol Amanda Melissa Deborah Stephanie Rebecca Laura Sharon Cynthia Kathleen Amy Angela Anna Emma Helen Julia Maria Ursula Monika Petra Sabine Renate Helga Karin Brigitte Ingrid Claudia Susanne Katharina Marie Nathalie Isabelle Sylvie Catherine Françoise Carmen Ana Lucía Isabel Elena Анна Мария Елена Ольга Наталья Татьяна Ирина Μαρία Ελένη Κατερίνα",
    }.items()
    for name in names.split()
}
GENDERS = {name.lower(): gender for name, gender in GIVEN_NAMES.items()}
CAPITALIZED = re.compile(rf"(?<!\w)[^\W\d_a-zа-яα-ω]\w+(?= (?:[^\W\d_]\. )?({WORD_OF_NAME}))")


def in_case_of(letter: str, made: str) -> str:
    return made.upper() if letter.isupper() else made


def untitled_names(text: str) -> Iterator[str]:
    """Names that stand after a cue or begin with a common given name."""
    for phrases, cue in CUES:
        if any(p in text for p in phrases):
            for found in cue.finditer(text):
                words = [w for w in found[1].split(" ") if w.rstrip(".") not in TITLES and not w.endswith(".")]
                yield " ".join(words)
    for found in CAPITALIZED.finditer(text):
        if found[0] in GIVEN_NAMES:
            yield f"{found[0]} {found[1]}"


@cache
def _name_letters(letter: str) -> str:
    """The letters for which a letter of a name can be exchanged, itself among them."""
    for letters in NAME_LETTERS:
        if letter in letters or letter in letters.upper():
            return letters if letter in letters else letters.upper()
    kind, start, known = category(letter), ord(letter) & ~127, "".join(NAME_LETTERS)
    return "".join(c for c in map(chr, range(start, start + 128)) if category(c) == kind and c not in known + known.upper()) if letter.isalnum() else letter


class Surrogates:
    def __init__(self, key: str):
        self.key = blake2b(key.encode()).digest()

    def _draw(self, *parts: object) -> int:
        return int.from_bytes(blake2b("\0".join(map(str, parts)).encode(), key=self.key, digest_size=16).digest())

    def permute(self, number: int, size: int, kind: str) -> int:
        """A keyed permutation of the numbers below ``size``: Feistel rounds, repeated until in range."""
        half = max(1, (size.bit_length() + 1) // 2)
        while True:
            left, right = number >> half, number & ((1 << half) - 1)
            for turn in range(6):
                left, right = right, left ^ (self._draw(kind, size, turn, right) & ((1 << half) - 1))
            number = left << half | right
            if number < size:
                return number

    def same_format(self, value: str, kind: str) -> str:
        """The value with letters for letters, in the same case, and digits for digits."""
        hexadecimal = kind == "secret" and re.fullmatch("[0-9a-f]+", value)
        return self._exchange(value, [HEX if hexadecimal else next((s for s in (LOWER, UPPER, DIGITS) if c in s), c) for c in value], kind)

    def any_format(self, value: str, kind: str) -> str:
        """As ``same_format``, but marks and case between which the same value is written make no difference."""
        made = iter(self.same_format("".join(c for c in value if c.isalnum()).lower(), kind))
        return "".join(in_case_of(c, next(made)) if c.isalnum() else c for c in value)

    def _exchange(self, value: str, sets: list[str], kind: str) -> str:
        """The value with each character exchanged within its set, block by block; what stands before a block changes it."""
        made, before = [], blake2b(key=self.key)
        for at in range(0, len(value), BLOCK):
            block, among = value[at : at + BLOCK], sets[at : at + BLOCK]
            number, size = 0, 1
            for c, s in zip(block, among):
                number, size = number * len(s) + s.index(c), size * len(s)
            number = self.permute(number, size, kind + "".join(s[0] for s in among) + (before.hexdigest() if at else ""))
            before.update(block.encode("utf-8", "surrogatepass"))
            out = []
            for s in reversed(among):
                number, i = divmod(number, len(s))
                out.append(s[i])
            made += reversed(out)
        return "".join(made)

    def card(self, value: str) -> str:
        """A valid card number of the same issuer digit."""
        digits = re.sub(r"\D", "", value)
        body = digits[0] + self.same_format(digits[1:-1], "card")
        made = iter(body + str(-check_sum(body + "0") % 10))
        return "".join(next(made) if c.isdigit() else c for c in value)

    def name(self, word: str) -> str:
        """A made-up name for one word of a name, the same in every document and for no other word.

        Its ending tells a gender only if the word itself does, as a title may stand in one document alone.
        """
        plain = "".join(c.lower() if len(c.lower()) == 1 else c for c in word)
        script = "cyrillic" if "а" <= plain[-1] <= "я" else "greek" if "α" <= plain[-1] <= "ω" else "latin"
        ending = ENDINGS[script][GENDERS.get(plain, "")][self._draw("ending", plain) % 3]
        made = self._exchange(plain, [_name_letters(c) for c in plain], "name")
        return "".join(map(in_case_of, word, made)) + (ending.upper() if len(word) > 1 and word.isupper() else ending)

    def surrogate(self, value: str, kind: str) -> str:
        """The surrogate of a value of any kind but names."""
        if kind == "email":
            local, _, domain = value.partition("@")
            site, dot, top = domain.rpartition(".")
            return self.marked(local, "local") + "@" + self.marked(site, "site") + dot + top
        if kind == "address":
            return str(IPv4Address(self.permute(int(IPv4Address(value)), 1 << 32, kind)))
        if kind == "card":
            return self.card(value)
        lead = LEADS[kind].match(value)[0] if kind in LEADS else ""
        rest = value[len(lead) :]
        return lead + (self.same_format(rest, kind) if kind == "secret" else self.any_format(rest, kind))

    def marked(self, value: str, kind: str) -> str:
        """As ``same_format``, but case makes no difference; marks do."""
        return "".join(map(in_case_of, value, self.same_format(value.lower(), kind)))

    def replace(self, text: str) -> tuple[str, int]:
        """The text with surrogates, and the number of entities replaced."""
        people: dict[str, str] = {}
        count = 0

        def one(found: re.Match) -> str:
            nonlocal count
            kind, value = found.lastgroup, found[0]
            if kind == "card" and check_sum(re.sub(r"\D", "", value)):
                return value
            count += 1
            if kind != "name":
                return self.surrogate(value, kind)
            people.update((word, self.name(word)) for word in value.split(" ")[1:])
            return value

        untitled = list(untitled_names(text))
        kinds = tuple(kind for kind, sign in SIGNS.items() if sign.search(text))
        if kinds:
            text = entities(kinds).sub(one, text)
        for name in untitled:
            words = name.split()
            count += any(w not in people for w in words)
            people.update((word, self.name(word)) for word in words)
        if people:
            text = re.sub(rf"\b(?:{'|'.join(map(re.escape, people))})\b", lambda w: people[w[0]], text)
        return text, count


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with surrogates in ``text`` and their number in ``n_entities``, which replaces such a column.

    Keep ``key`` secret: with it the surrogates of numbers and addresses can be undone. Null texts
    stay null and have no entities, and an empty table gives an empty one; all other columns and repeated
    rows are kept as they are. Time grows in proportion to a text's length, also for one endless word.
    """
    docs = docs.drop("n_entities")
    at = docs.columns.index("text")

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        surrogates = Surrogates(key)
        for batch in batches:
            for part in in_slices(batch):
                done = [(None, 0) if t is None else surrogates.replace(t) for t in part.column("text").to_pylist()]
                columns = [*part.columns, pa.array([n for _, n in done], pa.int64())]
                columns[at] = pa.array([t for t, _ in done], pa.string())
                yield pa.record_batch(columns, [*part.schema.names, "n_entities"])

    return docs.mapInArrow(replace, StructType([*docs.schema, StructField("n_entities", LongType())]))
