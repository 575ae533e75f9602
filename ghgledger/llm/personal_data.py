"""Personal data in text by anchor expansion.

One Aho-Corasick pass finds the anchors: at-signs, plus signs, digits, address schemes
and the words that announce an account number.  Small deterministic parsers then expand
each anchor to the borders of an e-mail address, network address, card number, phone
number, web address or account number, and validate it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: In the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "url", "account")
SCHEMES = ("http://", "https://", "ftp://")
ACCOUNT_CUES = ("iban", "account", "acct", "konto", "compte", "cuenta")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGITS = re.compile(r"[0-9]+")
_IP = re.compile(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_URL = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+(?::[0-9]+)?(?:[/?#][^\s<>\"']*)?")
_IBAN = re.compile(r"[\s:#=]*([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)(?![A-Z0-9])")
_ACCOUNT = re.compile(r"(?: ?(?:no|nr|number|num)\b)?[.\s:#=]*([0-9](?:[ -]?[0-9]){5,16})(?![0-9])", re.IGNORECASE)


def _automaton() -> ahocorasick.Automaton:
    anchors = ahocorasick.Automaton()
    for c in "@+0123456789":
        anchors.add_word(c, (c if c in "@+" else "digit", 1))
    for scheme in SCHEMES:
        anchors.add_word(scheme, ("scheme", len(scheme)))
        anchors.add_word(scheme.upper(), ("scheme", len(scheme)))
    for cue in ACCOUNT_CUES:
        for form in (cue, cue.upper(), cue.capitalize()):
            anchors.add_word(form, ("cue", len(form)))
    anchors.make_automaton()
    return anchors


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _byte(digits: str) -> bool:
    """Whether a number of any length, leading zeros included, is at most 255."""
    digits = digits.lstrip("0")
    return len(digits) <= 3 and int(digits or "0") <= 255


def _mod97(iban: str) -> bool:
    moved = iban[4:] + iban[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def find_spans(text: str, anchors: ahocorasick.Automaton) -> Iterator[tuple[int, int, int]]:
    """Spans as (start, index of the kind, end), in the order in which they are met.

    Matches of one kind do not overlap: each starts at or after the end of the one before,
    also if that one failed validation.
    """
    email = ip = card = phone = url = account = 0
    for last, (anchor, size) in anchors.iter(text):
        at = last - size + 1
        if anchor == "digit":
            if at >= card:
                found = _CARD.match(text, at)
                card = found.end() if found else at + 1
                if found and card - at >= 12:
                    digits = "".join(_DIGITS.findall(text, at, card))
                    if 12 <= len(digits) <= 19 and _luhn(digits):
                        yield at, 2, card
            if at >= ip:
                found = _IP.match(text, at)
                ip = found.end() if found else _DIGITS.match(text, at).end()
                if found and all(_byte(p) for p in found.groups()):
                    yield at, 1, ip
        elif anchor == "@":
            start = at
            while start > email and text[start - 1] in _LOCAL:
                start -= 1
            found = _DOMAIN.match(text, at + 1) if start < at else None
            if found:
                email = found.end()
                yield start, 0, email
        elif anchor == "+":
            found = _PHONE.match(text, at) if at >= phone else None
            if found:
                phone = found.end()
                if 9 <= sum(c.isdigit() for c in found.group()) <= 15:
                    yield at, 3, phone
        elif anchor == "scheme":
            found = _URL.match(text, last + 1) if at >= url else None
            if found:
                url = last + 1 + len(found.group().rstrip(".,;:!?)]}"))
                yield at, 4, url
        elif at >= account and not (at and text[at - 1].isalpha()):
            found = _IBAN.match(text, last + 1)
            if found and not _mod97(found.group(1).replace(" ", "")):
                found = None
            found = found or _ACCOUNT.match(text, last + 1)
            if found:
                account = found.end(1)
                yield found.start(1), 5, account


def personal_data(text: Column) -> Column:
    """Spans of personal data: array<struct<kind, start, end>> ordered by start, then kind.

    Positions are code points, end exclusive.  Null and empty texts have no spans.
    """

    @F.arrow_udf("array<struct<kind:string,start:int,end:int>>")
    def found(texts: pa.Array) -> pa.Array:
        anchors = _automaton()
        spans = [sorted(find_spans(t.as_py(), anchors)) if t.is_valid and len(t.as_py()) else [] for t in texts]
        counts = [0]
        for s in spans:
            counts.append(counts[-1] + len(s))
        flat = [x for s in spans for x in s]
        rows = pa.StructArray.from_arrays(
            [pa.array([KINDS[k] for _, k, _ in flat], pa.string()), pa.array([s for s, _, _ in flat], pa.int32()),
             pa.array([e for _, _, e in flat], pa.int32())], names=["kind", "start", "end"])
        return pa.ListArray.from_arrays(pa.array(counts, pa.int32()), rows)

    return found(text)


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in square brackets; of overlapping spans the first counts."""
    step = lambda done, s: F.when(s["start"] < done["at"], done).otherwise(F.struct(
        F.concat(done["out"], F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.lit("["), s["kind"],
                 F.lit("]")).alias("out"), s["end"].alias("at")))
    begin = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    return F.aggregate(spans, begin, step,
                       lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))
