"""Personal data: patterns propose spans, checksums confirm them, nearby words adjust their score."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame

from starspark.llm.documents import map_texts

KINDS = ("email", "ip", "card", "phone", "iban", "local_phone")
#: Kinds whose pattern and checksum suffice; the others also need a fitting word nearby.
CERTAIN = 0.5
CONTEXT_CHARS = 40
CONTEXT = {
    "email": r"e-?mail|contact|write to",
    "ip": r"\bip\b|address|host|server",
    "card": r"card|credit|visa|payment",
    "phone": r"phone|tel\b|call|mobile|fax",
    "iban": r"iban|account|bank|konto",
    "local_phone": r"phone|tel\b|call|mobile|fax|telefon|téléphone|teléfono",
}
#: Score by pattern and checksum alone, and what a context word adds.
BASE_SCORE = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.9, "local_phone": 0.3}
CONTEXT_SCORE = 0.3

#: How long international bank account numbers are in each country.
IBAN_LENGTHS = {
    "AD": 24, "AE": 23, "AL": 28, "AT": 20, "AZ": 28, "BA": 20, "BE": 16, "BG": 22, "BH": 22, "BR": 29, "BY": 28, "CH": 21, "CR": 22,
    "CY": 28, "CZ": 24, "DE": 22, "DK": 18, "DO": 28, "EE": 20, "EG": 29, "ES": 24, "FI": 18, "FO": 18, "FR": 27, "GB": 22, "GE": 22,
    "GI": 23, "GL": 18, "GR": 27, "GT": 28, "HR": 21, "HU": 28, "IE": 22, "IL": 23, "IQ": 23, "IS": 26, "IT": 27, "JO": 30, "KW": 30,
    "KZ": 20, "LB": 28, "LC": 32, "LI": 21, "LT": 20, "LU": 20, "LV": 21, "LY": 25, "MC": 27, "MD": 24, "ME": 22, "MK": 19, "MR": 27,
    "MT": 31, "MU": 30, "NL": 18, "NO": 15, "PK": 24, "PL": 28, "PS": 29, "PT": 25, "QA": 29, "RO": 24, "RS": 22, "SA": 24, "SC": 31,
    "SD": 18, "SE": 24, "SI": 19, "SK": 24, "SM": 27, "ST": 25, "SV": 28, "TL": 23, "TN": 24, "TR": 26, "UA": 29, "VA": 22, "VG": 24,
    "XK": 20}

_LOCAL = "".join(map(chr, (*range(48, 58), *range(65, 91), *range(97, 123)))) + "._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A run of digits that starts no address is consumed whole: no later start within it can match.
_ADDRESS = re.compile(r"([0-9]++\.[0-9]++\.[0-9]++\.[0-9]++)|[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_IBAN = re.compile(r"\b([A-Z]{2})[0-9]{2}(?=\x20?[A-Z0-9])")
#: Characters of an international bank account number after its first four, in groups of four, by its total length.
_ACCOUNT = {n: re.compile(rf"(?:\x20?[A-Z0-9]{{4}}){{{(n - 4) // 4}}}" + rf"\x20?[A-Z0-9]{{{n % 4}}}" * (n % 4 > 0) + r"(?!\w)")
            for n in set(IBAN_LENGTHS.values())}
_LOCAL_PHONE = re.compile(r"(?<![0-9+.-])(?:\([0-9]{2,4}\)\x20?|[0-9]{2,4}[\x20-])[0-9]{3,4}[\x20-][0-9]{3,4}(?![0-9.-])")
_CONTEXT = {kind: re.compile(words, re.IGNORECASE) for kind, words in CONTEXT.items()}


class Span(NamedTuple):
    """A stretch of text in code points, ``end`` excluded."""

    kind: str
    start: int
    end: int
    score: float


def digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def luhn(number: str) -> bool:
    """Whether a string of digits passes the check-digit test of payment cards."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in number[-2::-2])
    return (sum(map(int, number[::-2])) + sum(doubled)) % 10 == 0


def mod97(account: str) -> bool:
    """Whether an international bank account number passes its check-digit test."""
    plain = account.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    floor, at = 0, text.find("@")
    while at >= 0:
        before = text[floor:at]
        name = len(before) - len(before.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if name else None
        if domain:
            yield at - name, domain.end()
        floor = domain.end() if domain else at + 1
        at = text.find("@", floor)


def _proposed(text: str) -> Iterator[tuple[str, int, int]]:
    for start, end in _emails(text):
        yield "email", start, end
    for m in _ADDRESS.finditer(text):
        if m[1] and all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[1].split(".")):
            yield "ip", *m.span()
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(number := digits(m[0])) <= 19 and luhn(number):
            yield "card", *m.span()
    for m in _PHONE.finditer(text):
        if 8 <= len(digits(m[0])) <= 15:
            yield "phone", *m.span()
    for m in _IBAN.finditer(text):
        account = _ACCOUNT[IBAN_LENGTHS[m[1]]].match(text, m.end()) if m[1] in IBAN_LENGTHS else None
        if account and mod97(text[m.start():account.end()]):
            yield "iban", m.start(), account.end()
    for m in _LOCAL_PHONE.finditer(text):
        yield "local_phone", *m.span()


def find(text: str) -> list[Span]:
    """All spans of personal data, by kind as in ``KINDS``, then start."""
    spans = []
    for kind, start, end in _proposed(text):
        near = text[max(0, start - CONTEXT_CHARS):start] + "\n" + text[end:end + CONTEXT_CHARS]
        score = min(1.0, BASE_SCORE[kind] + CONTEXT_SCORE * bool(_CONTEXT[kind].search(near)))
        if score >= CERTAIN:
            spans.append(Span(kind, start, end, score))
    return spans


def scan(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``found``, an array of (kind, start, end, score), for every document.

    Empty and null texts give an empty array; repeated documents give a row each.
    """
    return map_texts(docs, lambda texts: {"found": [find(t) for t in texts]},
                     "found array<struct<kind:string,start:bigint,end:bigint,score:double>>")
