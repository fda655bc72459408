"""Personal data in texts: patterns propose spans, checksums confirm them, context words adjust the score."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "iban")

# The part of an address before the @ is found by looking back from it, which
# keeps long texts without any @ cheap.
MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
MAIL_NAME = re.compile(r"[^A-Za-z0-9._%+-]")
# A match can only start where a run of digits starts.
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")

# How sure a span is by itself, and the words within CONTEXT characters that raise it.
SCORES = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.6, "iban": 0.9}
HINTS = {
    "email": re.compile(r"mail|contact|write to|kontakt|correo|courriel", re.I),
    "ip": re.compile(r"\bip\b|address|server|host|login", re.I),
    "card": re.compile(r"card|visa|mastercard|credit|payment|karte|tarjeta|carte", re.I),
    "phone": re.compile(r"phone|call|tel\b|mobile|fax|telefon|tel[eé]fono", re.I),
    "iban": re.compile(r"iban|bank|account|konto|cuenta|compte", re.I),
}
AGAINST = re.compile(r"version|build|order|invoice|tracking|serial|isbn|example", re.I)
CONTEXT = 40

SPANS = "array<struct<kind:string,start:int,stop:int,score:double>>"


def luhn_valid(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def iban_valid(text: str) -> bool:
    plain = text.replace(" ", "")
    return 15 <= len(plain) <= 34 and int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end = 0
    for m in MAIL_DOMAIN.finditer(text):
        at = m.start()
        start = at
        while start > end and not MAIL_NAME.match(text, start - 1):
            start -= 1
        if start < at:
            yield start, m.end()
            end = m.end()


def _proposed(text: str) -> Iterator[tuple[str, int, int]]:
    if "@" in text:
        for start, end in _emails(text):
            yield "email", start, end
    for m in ADDRESS.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            yield "ip", m.start(), m.end()
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and luhn_valid(digits):
                yield "card", m.start(), m.end()
    if "+" in text:
        for m in PHONE.finditer(text):
            if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
                yield "phone", m.start(), m.end()
    for m in IBAN.finditer(text):
        # A capitalised word after the number may have been taken for a part of it.
        end = m.end()
        while end > m.start() and not iban_valid(text[m.start() : end]):
            end = text.rfind(" ", m.start(), end)
        if end > m.start():
            yield "iban", m.start(), end


def find_spans(text: str | None) -> list[dict]:
    """Confirmed spans of one text, by kind in the order of ``KINDS``, then by start."""
    spans = []
    for kind, start, end in _proposed(text or ""):
        around = text[max(0, start - CONTEXT) : start] + " " + text[end : end + CONTEXT]
        score = SCORES[kind] + 0.1 * bool(HINTS[kind].search(around)) - 0.2 * bool(AGAINST.search(around))
        spans.append({"kind": kind, "start": start, "stop": end, "score": round(score, 2)})
    return spans


def digest(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def personal_data(docs: DataFrame) -> DataFrame:
    """Find e-mail addresses, IP addresses, payment cards, phone numbers and bank accounts.

    Reads ``doc_id`` and ``text`` and ignores other columns; a null or empty text
    has no spans.  Spans are in code points, end exclusive.  Rows that repeat a
    ``doc_id`` each get their own result.  An empty table gives an empty result.

    Returns ``doc_id`` and ``found``, an array of kind, start, stop and score.
    """
    spans = F.pandas_udf(lambda texts: pd.Series([find_spans(t) for t in texts]), SPANS)
    return docs.select("doc_id", spans("text").alias("found"))
