"""Find and mask personal data by anchor expansion.

One pass of an Aho-Corasick automaton finds anchors: at-signs, plus signs,
digits, URL schemes and identifier cues such as ``token``.  From each anchor a
small deterministic parser expands to the boundaries of the candidate and
validates it.  Positions are code points with exclusive ends.

Kinds: ``email``, ``ip`` (IPv4), ``card`` (13 to 19 digits passing the Luhn
check), ``phone`` (international, 9 to 15 digits), ``url`` (the parts of web
addresses that identify someone: credentials and telling query values) and
``account`` (the value after an identifier cue).  A null or empty text has no spans.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "url", "account")

#: Words that announce an account number, key or other identifier, in lower and upper case.
CUES = ("token", "api_key", "apikey", "access_key", "private_key", "secret", "password", "passwd", "iban", "account", "ssn", "passport")
#: The same in the middle of names such as ``myApiKey``.
JOINED_CUES = ("apiKey", "ApiKey", "accessKey", "AccessKey", "privateKey", "PrivateKey")
#: Words in the names of query values that identify someone.
TELLING_NAMES = frozenset((*CUES, "key", "auth", "signature", "session", "sessionid", "sid", "user", "username", "userid", "uid",
                           "login", "email", "mail", "phone", "name", "firstname", "lastname"))
SCHEMES = ("http://", "https://", "ftp://")

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_DIGITS = re.compile(r"[0-9]++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_URL = re.compile(r"[^\s<>\"'|]+")
_CREDENTIALS = re.compile(r"[^/?#@]++(?=@)")
_QUERY_VALUE = re.compile(r"[?&;]([^=&;#?]++)=([^&;#]++)")
_NAME_PARTS = re.compile(r"[^A-Za-z]+")
_BEFORE_VALUE = re.compile(r"(?:[ _-]?(?:access|key|id|no|number|value)){0,3}[\"']?\s{0,3}[=:]\s{0,3}([\"']?)", re.IGNORECASE)
_AFTER_BEARER = re.compile(r"\s{1,3}([\"']?)")
_QUOTED = {quote: re.compile(f"([^{quote}\\n]++){quote}") for quote in "\"'"}
#: Parts joined by full stops, as in web tokens, or groups of digits with blanks between them.
_TOKEN = re.compile(r"[A-Za-z0-9_/+-]++=*+(?:\.[A-Za-z0-9_/+-]++=*+)*+")
_GROUPS = re.compile(r"[0-9](?:[ -]?[0-9])*+(?![A-Za-z0-9_])")
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}", re.IGNORECASE)


@lru_cache(maxsize=1)
def _anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for anchor in "@+0123456789":
        automaton.add_word(anchor, (anchor if anchor in "@+" else "digit", 1))
    for scheme in SCHEMES:
        automaton.add_word(scheme, ("url", len(scheme)))
    for cue in CUES:
        for form in {cue, cue.upper(), cue.capitalize()}:
            automaton.add_word(form, ("cue", len(form)))
    for cue in JOINED_CUES:
        automaton.add_word(cue, ("cue", len(cue)))
    for form in ("bearer", "Bearer", "BEARER"):
        automaton.add_word(form, ("bearer", len(form)))
    automaton.make_automaton()
    return automaton


def passes_luhn(digits: str) -> bool:
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def _iban_end(text: str, start: int) -> int:
    """Where the account number with valid check digits that begins at ``start`` ends, or ``start`` if none does."""
    match = _IBAN.match(text, start)
    for end in range(match.end() if match else start, start, -1):
        code = text[start:end].replace(" ", "")
        if len(code) < 15:
            break
        if text[end - 1] != " " and not text[end : end + 1].isalnum() and int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1:
            return end
    return start


def _telling_parts(text: str, start: int, end: int) -> Iterator[tuple[int, int]]:
    """Credentials and telling query values of a web address whose part after the scheme is ``text[start:end]``."""
    if credentials := _CREDENTIALS.match(text, start, end):
        yield credentials.span()
    for value in _QUERY_VALUE.finditer(text, start, end):
        parts = _NAME_PARTS.split(value[1].lower())
        if "@" in value[2] or "%40" in value[2] or not TELLING_NAMES.isdisjoint(parts):
            yield value.span(2)


def _value_span(text: str, cue_end: int, between: re.Pattern[str] = _BEFORE_VALUE) -> tuple[int, int] | None:
    """The whole value announced by a cue that ends at ``cue_end``: up to its closing quote, or as far as its characters go."""
    if not (before := between.match(text, cue_end)):
        return None
    start = before.end()
    if before[1] and (quoted := _QUOTED[before[1]].match(text, start)):
        end = quoted.end(1)
    else:
        ends = [match.end() for pattern in (_TOKEN, _GROUPS) if (match := pattern.match(text, start))]
        end = max([*ends, _iban_end(text, start)])
    return (start, end) if end - start >= 8 and any(map(str.isdigit, text[start:end])) else None


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """All ``(kind, start, end)`` of one text, by kind and then by start."""
    found: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    # Where the search for each kind goes on: candidates of one kind never overlap.
    email_from = ip_from = card_from = phone_from = digits_to = url_from = account_from = at_seen = 0
    for last, (anchor, length) in _anchors().iter(text):
        if anchor == "digit":
            if last < digits_to:
                continue
            digits_to = _DIGITS.match(text, last).end()
            if last >= ip_from and (match := _IP.match(text, last)):
                ip_from = match.end()
                if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
                    found["ip"].append(match.span())
            if last >= card_from and (match := _CARD.match(text, last)):
                card_from = match.end()
                digits = match[0].replace(" ", "").replace("-", "")
                if 13 <= len(digits) <= 19 and passes_luhn(digits):
                    found["card"].append(match.span())
        elif anchor == "@":
            low = max(email_from, at_seen)
            start = low + len(text[low:last].rstrip(_LOCAL))
            at_seen = last + 1
            if start < last and (match := _DOMAIN.match(text, last + 1)):
                found["email"].append((start, match.end()))
                email_from = match.end()
        elif anchor == "+":
            if last >= phone_from and (match := _PHONE.match(text, last)):
                phone_from = match.end()
                if 9 <= sum(map(str.isdigit, match[0])) <= 15:
                    found["phone"].append(match.span())
        elif anchor == "url":
            start = last + 1 - length
            if start >= url_from and (match := _URL.match(text, last + 1)):
                url_from = match.end()
                found["url"] += _telling_parts(text, *match.span())
        elif last >= account_from and (span := _value_span(text, last + 1, _AFTER_BEARER if anchor == "bearer" else _BEFORE_VALUE)):
            found["account"].append(span)
            account_from = span[1]
    return [(kind, start, end) for kind in KINDS for start, end in found[kind]]


def _joined(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def span_report(documents: DataFrame) -> DataFrame:
    """Per row of ``doc_id, text``: counts of the base kinds, a digest of their spans, and all spans as text."""

    def report(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for text in frame["text"]:
                spans = find_spans(text) if text else []
                kinds = [kind for kind, _, _ in spans]
                base = _joined([span for span in spans if span[0] in BASE_KINDS])
                rows.append((*[kinds.count(kind) for kind in BASE_KINDS], hashlib.sha256(base.encode()).hexdigest(), _joined(spans)))
            made = pd.DataFrame(rows, columns=[*[f"n_{kind}" for kind in BASE_KINDS], "base_sha256", "spans"])
            yield pd.concat([frame[["doc_id"]].reset_index(drop=True), made], axis=1)

    counts = ", ".join(f"n_{kind} long" for kind in BASE_KINDS)
    return documents.select("doc_id", "text").mapInPandas(report, f"doc_id long, {counts}, base_sha256 string, spans string")


def mask_text(text: str) -> str:
    """The text with every span replaced by its kind in angle brackets; overlapping spans become one."""
    pieces, at = [], 0
    for start, end, kind in sorted((start, end, kind) for kind, start, end in find_spans(text)):
        if end <= at:
            continue
        if start >= at:
            pieces += [text[at:start], f"<{kind.upper()}>"]
        at = end
    return "".join([*pieces, text[at:]])


def masked(documents: DataFrame, text: str = "text") -> DataFrame:
    """All rows and columns, with personal data in ``text`` masked; nulls stay null."""

    @F.pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        return texts.map(mask_text, na_action="ignore")

    return documents.withColumn(text, mask(F.col(text)))
