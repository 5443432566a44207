"""Personal data in texts: patterns propose spans, check digits and nearby words decide.

Four kinds are always reported where their pattern and check hold: ``email``, ``ip`` (parts up
to 255), ``card`` (16 to 19 digits with a valid Luhn sum) and ``phone`` (a plus sign and 8 to
15 digits). Further spans need evidence: an ``iban`` must satisfy mod 97, and numbers without
these marks count only where a word such as "phone" or "card" stands close before them.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import DataFrame

KINDS = ("email", "ip", "card", "phone")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
#: Characters of an account number, by country.
IBAN_SIZE = {country: size for size, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU"}.items() for country in countries.split()}
NUMBER = re.compile(r"(?<![\w+.-])\(?[0-9](?:[\x20()./-]{0,2}[0-9]){7,18}(?![\w-])")
#: Words that make a number of this kind likelier, and how far before it they may stand.
CONTEXT = {
    "phone": re.compile(r"\b(?:phone|telephone|tel|mobile|cell|fax|telefon|telefono|teléfono|téléphone|handy)\b", re.I),
    "card": re.compile(r"\b(?:card|visa|mastercard|amex|credit|karte|tarjeta|carte)\b", re.I),
}
REACH = 40
#: Scores of a pattern alone, of a valid check digit and of a context word; a span needs ``ENOUGH``.
PATTERN_SCORE, CHECK_SCORE, CONTEXT_SCORE, ENOUGH = 0.2, 0.4, 0.4, 0.6
REPORT = ("doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")


def luhn(digits: str) -> bool:
    """Whether the digits' Luhn sum is a multiple of 10."""
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(int(d) * 2 - 9 * (d > "4") for d in digits[-2::-2])) % 10 == 0


def mod97(iban: str) -> bool:
    """Whether an international account number has valid check digits."""
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def emails(text: str) -> list[tuple[int, int]]:
    """Leftmost addresses that don't overlap. Looking from each @ keeps this linear in long texts."""
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        before = text[end:at]
        local = len(before) - len(before.rstrip(LOCAL))
        match = DOMAIN.match(text, at + 1) if local else None
        if match:
            found.append((at - local, match.end()))
        end = match.end() if match else at + 1
        at = text.find("@", end)
    return found


def accounts(text: str) -> list[tuple[int, int]]:
    """Account numbers with valid check digits.

    Words and numbers in capitals after an account number look like more of it, so it may end at any
    blank where it has its country's size. Without a known country, the longest valid one counts.
    """
    found, match = [], IBAN.search(text)
    while match:
        start, whole = match.span()
        ends = [whole, *(start + i for i in range(len(match[0]) - 1, 0, -1) if match[0][i] == " ")]
        sizes = [len(text[start:end].replace(" ", "")) for end in ends]
        known = IBAN_SIZE.get(match[0][:2])
        ends = [end for end, size in zip(ends, sizes, strict=True) if (size == known if known else size >= min(IBAN_SIZE.values()))]
        end = next((e for e in [*ends, whole] if mod97(text[start:e].replace(" ", ""))), None)
        if end:
            found.append((start, end))
        match = IBAN.search(text, end or start + 1)
    return found


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def base_spans(text: str) -> dict[str, list[tuple[int, int]]]:
    """Spans (start, end) of the four kinds that need no context, in code points."""
    found: dict[str, list[tuple[int, int]]] = {k: [] for k in KINDS}
    if "@" in text:
        found["email"] = emails(text)
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found["ip"].append(m.span())
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(d := _digits(m[0])) <= 19 and luhn(d):
            found["card"].append(m.span())
    if "+" in text:
        found["phone"] = [m.span() for m in PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return found


def more_spans(text: str, taken: list[tuple[int, int]]) -> list[tuple[str, int, int]]:
    """Spans whose score is high enough and that touch none of ``taken``."""
    found = []
    proposed = [("iban", *span) for span in accounts(text)] + [("number", *m.span()) for m in NUMBER.finditer(text)]
    covered = bytearray(len(text) if proposed else 0)
    for start, end in taken if proposed else ():
        covered[start:end] = b"\1" * (end - start)
    for kind, start, end in proposed:
        if covered.find(1, start, end) >= 0:
            continue
        before, digits = text[max(0, start - REACH) : start], _digits(text[start:end])
        if kind == "iban":
            score = PATTERN_SCORE + CHECK_SCORE
        elif len(digits) >= 13:
            kind, score = "card", PATTERN_SCORE + (CHECK_SCORE if luhn(digits) else -1) + CONTEXT_SCORE * bool(CONTEXT["card"].search(before)) - 0.2
        else:
            kind, score = "phone", PATTERN_SCORE + CONTEXT_SCORE * bool(CONTEXT["phone"].search(before))
        if score >= ENOUGH - 1e-9:
            found.append((kind, start, end))
            covered[start:end] = b"\1" * (end - start)
    return found


def _joined(spans: list[tuple[str, int, int]]) -> str:
    order = {k: i for i, k in enumerate((*KINDS, "iban"))}
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: (order[s[0]], s[1])))


def find(text: str | None) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
    """The base spans and the further ones as (kind, start, end)."""
    text = text or ""
    base = [(k, a, b) for k, spans in base_spans(text).items() for a, b in spans]
    return base, more_spans(text, [(a, b) for _, a, b in base])


def span_report(docs: DataFrame) -> DataFrame:
    """Per document: counts of the base kinds, a digest of their spans, and all spans as text.

    A NULL or empty text has none; every row of ``docs`` gives one row.
    """

    def run(batches):
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                base, more = find(text)
                rows.append((doc_id, *(sum(s[0] == k for s in base) for k in KINDS), hashlib.sha256(_joined(base).encode()).hexdigest(), _joined(base + more)))
            kinds = (pa.int64(),) * 5 + (pa.string(),) * 2
            names = ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    return docs.select("doc_id", "text").mapInArrow(run, REPORT)


def masked(text: str | None) -> str | None:
    """The text with every span replaced by its kind in brackets; spans that overlap become one."""
    if not text:
        return text
    base, more = find(text)
    out, end = [], 0
    for kind, a, b in sorted(base + more, key=lambda s: (s[1], -s[2])):
        if a >= end:
            out += [text[end:a], f"[{kind}]"]
        end = max(end, b)
    return "".join([*out, text[end:]])


def mask(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` masked; all rows and columns stay."""

    def run(batches):
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = pa.array([masked(t) for t in batch.column(at).to_pylist()], batch.schema.field(at).type)
            yield pa.RecordBatch.from_arrays([texts if i == at else c for i, c in enumerate(batch.columns)], schema=batch.schema)

    return docs.mapInArrow(run, docs.schema)
