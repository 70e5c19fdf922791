"""Personal data in texts, plain or disguised, with offsets into the text as written."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

KINDS = ("email", "ip", "card", "phone")

# Characters that may stand in a mailbox name.
MAILBOX = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9]){13,}")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Cyrillic and Greek letters that look like the Latin letters below them.
LOOKALIKES = str.maketrans(
    "АВЕКМНОРСТУХаеорсухіјѕԁԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧο",
    "ABEKMHOPCTYXaeopcyxijsdqwABEZHIKMNOPTYXo",
)
# Full-width forms of the printable ASCII characters.
FULL_WIDTH = {code: code - 0xFEE0 for code in range(0xFF01, 0xFF5F)}
# Characters without width: soft hyphen, zero-width spaces and joiners, byte-order mark.
INVISIBLE = dict.fromkeys([0xAD, 0x200B, 0x200C, 0x200D, 0x2060, 0xFEFF], "")
CHARACTERS = LOOKALIKES | FULL_WIDTH | INVISIBLE
DISGUISED_CHARACTER = re.compile("[%s]" % re.escape("".join(map(chr, CHARACTERS))))

DIGITS = ("zero", "one", "two", "three", "four", "five", "six", "seven", "eight", "nine")
DIGIT = "|".join(DIGITS)
SPELLED_NUMBER = re.compile(
    rf"\b(?:(?:{DIGIT}|[0-9]++)(?:[ .-]{{1,3}}| +dot +)){{3,}}(?:{DIGIT}|[0-9]+)\b", re.IGNORECASE | re.ASCII
)
# Four numbers parted by dots, each in figures or as up to three digit words.
IP_PART = rf"(?:[0-9]++|(?:{DIGIT})(?:[ -]{{1,3}}(?:{DIGIT})){{0,2}})"
SPELLED_IP = re.compile(
    rf"(?<![0-9A-Za-z+.]){IP_PART}(?:(?:\.| +dot +){IP_PART}){{3}}(?![0-9A-Za-z]|[ -]{{1,3}}(?:{DIGIT})\b)",
    re.IGNORECASE | re.ASCII,
)
IP_WORD = re.compile(rf"{DIGIT}|dot|[0-9]+|\.", re.IGNORECASE | re.ASCII)
NUMBER_DOT = re.compile(r"(?<=[0-9]) +dot +(?=[0-9])", re.IGNORECASE | re.ASCII)
# "plus" directly before a digit, and each digit word, within a spelled number.
PLUS_OR_DIGIT = re.compile(
    rf"\b(?:plus +(?=[0-9]|(?:{DIGIT})\b)|(?:{DIGIT})\b)", re.IGNORECASE | re.ASCII
)
BRACKETED_SIGN = re.compile(r" *[\[({<] *(at|dot) *[\])}>] *", re.IGNORECASE | re.ASCII)
# A mailbox name, and its host after a bare "at" or an @; see _address for what else they must hold.
# What stands before a further "at" is no host but the next name: "look at jane dot doe at ...".
# A name is read as a whole even if no host follows, so that long runs of "dot" are read only once.
SPELLED_ADDRESS = re.compile(
    r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++(?: +dot +[A-Za-z0-9._%+-]++)*+"
    r"(?:(?: +at +|@)(?P<host>[A-Za-z0-9-]++(?:(?:\.| +dot +)[A-Za-z0-9-]++)++)(?! +at +[A-Za-z0-9-]+ +dot +|@))?",
    re.IGNORECASE | re.ASCII,
)
SPELLED_SIGN = re.compile(r" +(at|dot) +", re.IGNORECASE | re.ASCII)
TOP_DOMAIN = re.compile(r"[ .][A-Za-z]{2,4}$")
LONG_TOP_DOMAIN = re.compile(r"[ .][A-Za-z]{5,63}$")
# "Look at the dot matrix" names no host.
DETERMINER = re.compile(r"(?:an?|the|this|that|these|those|each|every|my|your|his|her|its|our|their) ", re.IGNORECASE)
SIGNS = {"at": "@", "dot": "."}

Span = tuple[int, int, int]  # start, position of the kind in KINDS, end


def personal_data(docs: DataFrame) -> DataFrame:
    """Find e-mail and IP addresses, card and phone numbers in ``docs(doc_id, text)``.

    Returns one row per row of ``docs``: ``doc_id``, ``plain`` and ``disguised``, both arrays of
    ``(kind, start, end)`` ordered by start.  Offsets count characters of the text as written, end
    exclusive.  ``plain`` holds identifiers written openly; ``disguised`` holds those that appear
    only after undoing look-alike and full-width letters, invisible characters, spelled-out digits
    and "at"/"dot" in place of the signs.  A null text counts as empty.
    """

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [text or "" for text in batch["text"]]
            plain = [identifiers(text) for text in texts]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"],
                "plain": [_named(found) for found in plain],
                "disguised": [_named(disguised(t, set(found))) for t, found in zip(texts, plain)],
            })

    spans = "array<struct<kind: string, start: int, end: int>>"
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        rows, f"doc_id {id_type}, plain {spans}, disguised {spans}"
    )


def _named(spans: list[Span]) -> list[dict]:
    return [{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in spans]


def identifiers(text: str) -> list[Span]:
    """All identifiers written openly, each kind leftmost first and without overlaps."""
    found = [(start, 0, end) for start, end in _emails(text)]
    for m in IP.finditer(text):
        # Leading zeros, of which there may be thousands, do not count.
        parts = [part.lstrip("0") or "0" for part in m[0].split(".")]
        if all(len(part) < 4 and int(part) <= 255 for part in parts):
            found.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        if _valid_card([int(c) for c in m[0] if c.isdigit()]):
            found.append((m.start(), 2, m.end()))
    for m in PHONE.finditer(text):
        if 10 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Grow each address from its @ sign, so that long runs of letters are read only once."""
    free = 0
    at = text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(MAILBOX))
        free = at + 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            yield start, domain.end()
            free = domain.end()
        at = text.find("@", free)


def _valid_card(digits: list[int]) -> bool:
    """14 to 19 digits whose Luhn checksum holds."""
    doubled = sum(sum(divmod(2 * d, 10)) for d in digits[-2::-2])
    return 14 <= len(digits) <= 19 and (sum(digits[::-2]) + doubled) % 10 == 0


class Rewritten:
    """A text after some replacements, whose characters know where they stood at first."""

    def __init__(self, text: str):
        self.text = text
        self.starts = list(range(len(text)))
        self.ends = list(range(1, len(text) + 1))

    def replace(self, pattern: re.Pattern, new: Callable[[re.Match], str]) -> None:
        """One more transducer: every character of a replacement stands for the whole match."""
        parts, starts, ends, done = [], [], [], 0
        for m in pattern.finditer(self.text):
            if (part := new(m)) == m[0]:
                continue
            a, b = m.span()
            parts += self.text[done:a], part
            starts += self.starts[done:a] + [self.starts[a]] * len(part)
            ends += self.ends[done:a] + [self.ends[b - 1]] * len(part)
            done = b
        self.text = "".join(parts) + self.text[done:]
        self.starts = starts + self.starts[done:]
        self.ends = ends + self.ends[done:]


def disguised(text: str, plain: set[Span]) -> list[Span]:
    """Identifiers that show only once the disguises are undone, as spans of ``text``."""
    lowered = text.lower()
    rules = []
    if not text.isascii() and DISGUISED_CHARACTER.search(text):
        rules.append((DISGUISED_CHARACTER, lambda m: m[0].translate(CHARACTERS)))
        lowered = text.translate(CHARACTERS).lower()
    if BRACKETED_SIGN.search(lowered):
        rules.append((BRACKETED_SIGN, lambda m: SIGNS[m[1].lower()]))
        lowered = BRACKETED_SIGN.sub(lambda m: SIGNS[m[1]], lowered)
    if SPELLED_NUMBER.search(lowered):
        rules += (SPELLED_IP, _ip), (PLUS_OR_DIGIT, _digit), (NUMBER_DOT, lambda m: ".")
    if " dot " in lowered:
        rules.append((SPELLED_ADDRESS, _address))
    if not rules:
        return []
    clean = Rewritten(text)
    for pattern, new in rules:
        clean.replace(pattern, new)
    found = {(clean.starts[a], kind, clean.ends[b - 1]) for a, kind, b in identifiers(clean.text)}
    return sorted(found - plain)


def _digit(m: re.Match) -> str:
    word = m[0].lower()
    return "+" if word.startswith("plus") else str(DIGITS.index(word))


def _ip(m: re.Match) -> str:
    words = (word.lower() for word in IP_WORD.findall(m[0]))
    return "".join("." if w == "dot" else str(DIGITS.index(w)) if w in DIGITS else w for w in words)


def _address(m: re.Match) -> str:
    """An address must spell a dot and end like a domain; "look at example.com" is none."""
    host = m["host"]
    if host is None or " dot " not in m[0].lower():
        return m[0]
    if not TOP_DOMAIN.search(host) and (not LONG_TOP_DOMAIN.search(host) or DETERMINER.match(host)):
        return m[0]
    return SPELLED_SIGN.sub(lambda sign: SIGNS[sign[1].lower()], m[0])
