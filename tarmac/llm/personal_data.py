"""Personal data by anchor expansion.

One Aho-Corasick pass over a text finds anchors: at-signs, plus signs, digits, ``://`` and
words that announce an identifier. From each anchor a small parser expands to the
boundaries of one kind of span and validates it. Kinds, in the order used for ties:

``email``, ``ip``, ``card`` (14 to 19 digits with a valid check digit), ``phone``
(international, 10 to 15 digits), ``url``, ``account`` (an identifier with six digits or more
after a word such as *account* or *IBAN*) and ``secret`` (a value after *password*, *token*, ...).
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.words import slices

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "url", "account", "secret")
ACCOUNT_CUES = ("account", "acct", "iban", "passport", "ssn", "routing")
SECRET_CUES = ("password", "passwd", "secret", "token", "api_key", "apikey")

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_SCHEME = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+.-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_DIGITS = re.compile(r"[0-9]++")
_IP = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_URL = re.compile(r"[^\s<>\"']+")
_ACCOUNT = re.compile(r"(?: ?(?:no|number)\.?)?[ :#=]{1,3}([A-Z]{0,2}[0-9](?:[ -]?[A-Z0-9]){5,33})(?![A-Za-z0-9])", re.I)
_SECRET = re.compile(r"[\"']? ?[=:] ?[\"']?([^\s\"']{8,})")

Span = tuple[int, int, int]  # start, kind, end


@lru_cache(maxsize=1)
def _anchors():
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for sign in "@+0123456789":
        automaton.add_word(sign, (sign if sign in "@+" else "0", 1))
    automaton.add_word("://", ("/", 3))
    for kind, cues in (("account", ACCOUNT_CUES), ("secret", SECRET_CUES)):
        for cue in cues:
            for form in {cue, cue.title(), cue.upper()}:
                automaton.add_word(form, (kind, len(form)))
    automaton.make_automaton()
    return automaton


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = sum(int(d) * 2 - 9 * (d > "4") for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + doubled) % 10 == 0


def _reach_left(text: str, at: int, least: int, allowed: frozenset[str]) -> int:
    while at > least and text[at - 1] in allowed:
        at -= 1
    return at


def find_spans(text: str | None) -> list[Span]:
    """All spans of a text as (start, number of the kind, end) in code points, in order."""
    spans: list[Span] = []
    if not text:
        return spans
    # Where each kind's next span may begin: spans of a kind never overlap.
    email = ip = card = phone = url = secret = account = 0
    for last, (anchor, length) in _anchors().iter(text):
        at = last - length + 1
        if anchor == "0":
            if at >= card:
                match = _CARD.match(text, at)
                card = match.end() if match else at + 1
                if match and 14 <= len(digits := match.group().replace(" ", "").replace("-", "")) <= 19:
                    if passes_luhn(digits):
                        spans.append((at, 2, card))
            if at >= ip:
                match = _IP.match(text, at)
                ip = (match or _DIGITS.match(text, at)).end()
                if match and all(len(n := part.lstrip("0")) < 4 and int(n or 0) < 256 for part in match.group().split(".")):
                    spans.append((at, 1, ip))
        elif anchor == "@":
            start, match = _reach_left(text, at, email, _LOCAL), _DOMAIN.match(text, at + 1)
            if match and start < at:
                email = match.end()
                spans.append((start, 0, email))
        elif anchor == "+":
            if at >= phone and (match := _PHONE.match(text, at)):
                phone = match.end()
                if 10 <= sum(c.isdigit() for c in match.group()) <= 15:
                    spans.append((at, 3, phone))
        elif anchor == "/":
            start, match = _reach_left(text, at, url, _SCHEME), _URL.match(text, last + 1)
            if match and start < at:
                url = last + 1 + len(match.group().rstrip(".,;:!?)]}"))
                if url > last + 1:
                    spans.append((start, 4, url))
        elif at and text[at - 1].isalnum():
            continue
        elif anchor == "account":
            if at >= account and (match := _ACCOUNT.match(text, last + 1)) and sum(c.isdigit() for c in match[1]) >= 6:
                account = match.end(1)
                spans.append((match.start(1), 5, account))
        elif at >= secret and (match := _SECRET.match(text, last + 1)):
            secret = match.end(1)
            spans.append((match.start(1), 6, secret))
    return sorted(spans)


def written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row for each row of ``docs``: how many spans of each base kind, their digest, and all spans.

    ``base_sha256`` is the SHA-256 of the base kinds' spans written as in ``spans``
    (``kind:start:end``, comma-joined). A null text has no span.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = [find_spans(t) for t in part.column("text").to_pylist()]
                base = [[s for s in spans if s[1] < len(BASE_KINDS)] for spans in found]
                out = {"doc_id": part.column("doc_id")}
                for i, kind in enumerate(BASE_KINDS):
                    out[f"n_{kind}"] = pa.array([sum(s[1] == i for s in spans) for spans in base], pa.int64())
                out["base_sha256"] = pa.array([hashlib.sha256(written(spans).encode()).hexdigest() for spans in base])
                out["spans"] = pa.array([written(spans) for spans in found])
                yield pa.RecordBatch.from_pydict(out)

    counts = ", ".join(f"n_{kind} long" for kind in BASE_KINDS)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, f"doc_id long, {counts}, base_sha256 string, spans string"
    )
