"""Find personal data in texts and mask it.

Regular expressions propose spans, checksums (Luhn for cards, modulo 97 for bank accounts) confirm
them, and words nearby raise a span's score.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.batches import map_columns

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "local_phone")
# Spans other than those of the base kinds need this score.
LEAST_SCORE = 0.7
# Characters on both sides of a span that are searched for context words.
NEARBY = 40

_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A match can't begin within a run of digits, so only its first digit is tried; that keeps long runs fast.
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"(?<![0-9])[0-9]([ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
_LOCAL_PHONE = re.compile(r"(?<![0-9A-Za-z.+-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9A-Za-z-])")
_DIGIT = re.compile("[0-9]")
_CONTEXT = {
    "email": re.compile(r"\b(e-?mail|mail|contact|write)\b", re.I),
    "ip": re.compile(r"\b(ip|address|host|server)\b", re.I),
    "card": re.compile(r"\b(card|credit|visa|payment|karte|tarjeta|carte)\b", re.I),
    "phone": re.compile(r"\b(phone|call|tel|mobile|fax|telefon)\b", re.I),
    "iban": re.compile(r"\b(iban|bank|account|konto|cuenta|compte)\b", re.I),
    "local_phone": re.compile(r"\b(phone|call|tel|mobile|fax|telefon)\b", re.I),
}


def luhn(digits: str) -> bool:
    """Whether a number passes the Luhn checksum."""
    doubled = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def mod97(account: str) -> bool:
    """Whether a bank account number (without blanks) passes the modulo-97 checksum."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """Bank accounts that pass their checksum; groups at the end of a match may be words that follow the account."""
    match = _IBAN.search(text)
    while match:
        start, end = match.span()
        while end - start >= 15 and not mod97(text[start:end].replace(" ", "")):
            end = max(text.rfind(" ", start, end), start)
        if end - start >= 15:  # no account is shorter
            yield start, end
        else:
            end = start + 1
        match = _IBAN.search(text, end)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses: from each @, the characters before it back to the last match, and the domain after it."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL_PART:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def find_spans(text: str | None) -> list[dict]:
    """Kind, start, end (exclusive, in code points) and score of each span, by start, then kind.

    Spans of a base kind are the leftmost non-overlapping matches that pass its test: any email, an
    ip whose parts are at most 255, a card of 14 to 19 digits that passes Luhn, a phone of 10 to 15
    digits after a plus sign.  Bank accounts and phones without a plus sign are added where their
    checksum or context gives them a high score and no base span overlaps.
    """
    if not text:
        return []
    found = [("email", *span) for span in _emails(text)]
    if _DIGIT.search(text):
        for match in _IP.finditer(text):
            parts = [part.lstrip("0") for part in match.group().split(".")]
            if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
                found.append(("ip", *match.span()))
        for match in _CARD.finditer(text):
            digits = match.group().replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn(digits):
                found.append(("card", *match.span()))
        for match in _PHONE.finditer(text):
            if 10 <= sum(map(str.isdigit, match.group())) <= 15:
                found.append(("phone", *match.span()))
        more = [("iban", *span) for span in _accounts(text)]
        more += [("local_phone", *m.span()) for m in _LOCAL_PHONE.finditer(text)]
        # A span overlaps an earlier one if one of those that begin before its end also ends after its start.
        starts = sorted(start for _, start, _ in found)
        ends = list(accumulate(sorted((start, end) for _, start, end in found), lambda most, span: max(most, span[1]), initial=0))
        found += [x for x in more if ends[bisect_left(starts, x[2])] <= x[1]]
    spans = []
    for kind, start, end in found:
        near = text[max(0, start - NEARBY):start] + " " + text[end:end + NEARBY]
        score = (0.5 if kind == "local_phone" else 0.75) + 0.25 * bool(_CONTEXT[kind].search(near))
        if kind in BASE_KINDS or score >= LEAST_SCORE:
            spans.append({"kind": kind, "start": start, "end": end, "score": score})
    return sorted(spans, key=lambda span: (span["start"], KINDS.index(span["kind"])))


def mask(text: str | None, spans: list[dict]) -> str | None:
    """The text with each span replaced by its kind in brackets; of overlapping spans, the first names the kind."""
    parts, end = [], 0
    for span in spans:
        if span["start"] >= end:
            parts += [text[end:span["start"]], f"[{span['kind'].upper()}]"]
        end = max(end, span["end"])
    return "".join([*parts, text[end:]]) if spans else text


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       keep: Sequence[str] = ()) -> DataFrame:
    """``doc_id, spans, masked`` of every row: the personal data found in the whole text, and the text without it.

    A null text has no spans and stays null.  Repeated rows and null ids give a row each.  The columns
    ``keep`` are returned too; others are ignored.
    """
    def prepare() -> Callable:
        def work(ids: list, texts: list) -> tuple:
            spans = list(map(find_spans, texts))
            return ids, spans, list(map(mask, texts, spans))
        return work

    kind = dict(docs.dtypes)[id_column]
    return map_columns(docs.select(F.col(id_column), F.col(text_column), *keep),
                       f"doc_id {kind}, spans array<struct<kind: string, start: long, end: long, score: double>>, "
                       "masked string", prepare, keep=keep)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _number_of(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's personal data: spans by kind, a digest of those of the base kinds, and all of them as text."""
    found = find_personal_data(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *map(_number_of, BASE_KINDS), F.sha2(_listed(base).cast("binary"), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"))
