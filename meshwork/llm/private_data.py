"""Personal data in texts, found by expanding around tell-tale characters and words.

One Aho-Corasick automaton finds every anchor in a single pass: at-signs, spelled
at-signs such as ``[at]``, plus signs, digits, url schemes with ``://`` and words
that announce an identifier, such as ``IBAN``. A small parser per kind then reads
outwards from the anchor to where the item begins and ends, and validates it.

==========  =====================================================================
email       ``name@host.example``, also with the at-sign and dots spelled out
ip          four numbers up to 255, joined by dots
card        13 to 19 digits that pass the Luhn check, single spaces or hyphens between
phone       plus sign, then 9 to 15 digits with usual separators
iban        country, check digits and account of a bank account that passes the mod 97 check
account     number of at least 6 digits that an identifying word announces
login       ``user:password`` in a url
==========  =====================================================================

Items of one kind never overlap; of overlapping ones the first counts. A digit run
that fails its check is left alone as a whole. Null and empty texts hold nothing.
Positions count code points.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "iban", "account", "login")

#: Words that announce an account or document number, in English, German, French and Spanish.
ACCOUNT_WORDS = (
    "account", "acct", "passport", "ssn", "social security", "tax id", "konto", "kontonummer", "ausweis", "steuernummer",
    "compte", "passeport", "cuenta", "pasaporte")

_SPELLED_AT = ("(at)", "[at]", "{at}", " at ")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"

_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_SPELLED_HOST = re.compile(r" ?[A-Za-z0-9-]+(?: ?(?:\(dot\)|\[dot\]|\{dot\}) ?[A-Za-z0-9-]+| dot [A-Za-z0-9-]+|\.[A-Za-z0-9-]+)+", re.I)
_NUMBERS = re.compile(r"[0-9]+(?:\.[0-9]+)*")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"[\s:#.]{0,3}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})(?![A-Za-z0-9])")
_ACCOUNT = re.compile(r"(?: ?(?:no|nr|number|num|id)\b)?[\s:#.]{0,3}([0-9](?:[ -]?[0-9]){5,})(?![A-Za-z0-9])", re.I)
_LOGIN = re.compile(r"([^\s:/?#@]+:[^\s/?#@]+)@")

Span = tuple[int, int, int]


def passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def passes_mod97(iban: str) -> bool:
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


class Finder:
    """Spans (kind, start, end) of one text after another."""

    def __init__(self) -> None:
        self.anchors = ahocorasick.Automaton()
        cues: dict[str, Callable[[str, int, int], None]] = {"@": self.email, "+": self.phone, "://": self.login}
        cues |= dict.fromkeys("0123456789", self.number)
        cues |= dict.fromkeys((form for w in _SPELLED_AT for form in (w, w.upper())), self.spelled_email)
        for words, parser in ((("iban",), self.iban), (ACCOUNT_WORDS, self.account)):
            cues |= dict.fromkeys((form for w in words for form in (w, w.upper(), w.capitalize(), w.title())), parser)
        for cue, parser in cues.items():
            self.anchors.add_word(cue, (len(cue), parser))
        self.anchors.make_automaton()

    def spans(self, text: str) -> list[Span]:
        self.found: list[Span] = []
        self.read = [0] * len(KINDS)  # where each kind's next item may begin
        self.at_sign = self.spelled = 0
        for last, (length, parser) in self.anchors.iter(text):
            parser(text, last + 1 - length, last + 1)
        return sorted(self.found)

    def add(self, kind: int, start: int, end: int) -> None:
        self.found.append((kind, start, end))
        self.read[kind] = end

    def name_before(self, text: str, low: int, at: int) -> int:
        """Where the name that ends at ``at`` begins."""
        return low + len(text[low:at].rstrip(_LOCAL))

    def email(self, text: str, start: int, end: int) -> None:
        low, self.at_sign = max(self.read[0], self.at_sign), end
        begin = self.name_before(text, low, start)
        if begin < start and (host := _HOST.match(text, end)):
            self.add(0, begin, host.end())

    def spelled_email(self, text: str, start: int, end: int) -> None:
        low, self.spelled = max(self.read[0], self.at_sign, self.spelled), end
        stop = start - (text[start] != " " and text[start - 1 : start] == " ")
        host = _SPELLED_HOST.match(text, end)
        if not host or stop <= low or text[start] == " " and not re.search(r" dot |[(\[{]dot", host.group(), re.I):
            return
        begin = self.name_before(text, low, stop)
        # What an at-sign right behind would claim stays with it.
        if begin < stop and text[host.end() : host.end() + 1] not in tuple("@_%+"):
            self.found.append((0, begin, host.end()))
            self.spelled = host.end()

    def number(self, text: str, start: int, end: int) -> None:
        if start >= self.read[1]:
            numbers = _NUMBERS.match(text, start)
            self.read[1] = numbers.end()
            parts, at = numbers.group().split("."), start
            for i in range(0, len(parts) - 3, 4):
                four = parts[i : i + 4]
                stop = at + sum(map(len, four)) + 3
                if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in four):
                    self.found.append((1, at, stop))
                at = stop + 1
        if start >= self.read[2] and (run := _DIGITS.match(text, start)):
            self.read[2] = run.end()
            digits = run.group().replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and passes_luhn(digits):
                self.found.append((2, start, run.end()))

    def phone(self, text: str, start: int, end: int) -> None:
        if (run := _PHONE.match(text, start)) and 9 <= sum(map(str.isdigit, run.group())) <= 15:
            self.add(3, start, run.end())

    def iban(self, text: str, start: int, end: int) -> None:
        if (item := _IBAN.match(text, end)) and item.start(1) >= self.read[4]:
            number = item.group(1)
            while number and not passes_mod97(number.replace(" ", "")):
                number = number.rpartition(" ")[0]  # capitals behind it may belong to the next word
            if len(number) >= 15:
                self.add(4, item.start(1), item.start(1) + len(number))

    def account(self, text: str, start: int, end: int) -> None:
        if (item := _ACCOUNT.match(text, end)) and item.start(1) >= self.read[5]:
            self.add(5, *item.span(1))

    def login(self, text: str, start: int, end: int) -> None:
        if (item := _LOGIN.match(text, end)) and item.start(1) >= self.read[6]:
            self.add(6, *item.span(1))


def private_spans(text: Column) -> Column:
    """Array of (kind, start, end, spelled) by kind and start.

    ``spelled`` marks email addresses whose at-sign is written out.
    """

    @F.pandas_udf("array<struct<kind:string,start:int,end:int,spelled:boolean>>")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        finder = Finder()
        for texts in batches:
            yield pd.Series([
                [{"kind": KINDS[k], "start": a, "end": b, "spelled": k == 0 and "@" not in text[a:b]} for k, a, b in finder.spans(text)]
                if text else [] for text in texts])

    return find(text)


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with each item replaced by its kind in angle brackets; overlapping items by that of the first."""
    ordered = F.array_sort(spans, lambda a, b: F.when(a.start != b.start, a.start - b.start).otherwise(b.end - a.end))
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("end"))

    def replace(done: Column, span: Column) -> Column:
        between = F.substr(text, done.end + 1, span.start - done.end)
        return F.when(span.start < done.end, F.struct(done.text.alias("text"), F.greatest(done.end, span.end).alias("end"))).otherwise(
            F.struct(F.concat(done.text, between, F.lit("<"), span.kind, F.lit(">")).alias("text"), span.end.alias("end")))

    return F.aggregate(ordered, start, replace, lambda done: F.concat(done.text, F.substr(text, done.end + 1)))


def find_private_data(docs: DataFrame) -> DataFrame:
    """``docs`` with the array ``private``, which replaces any column of that name; one row per input row."""
    return docs.withColumn("private", private_spans(F.col("text")))
