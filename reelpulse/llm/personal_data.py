"""Personal data in texts, also where it is disguised.

Identifiers are searched in the text as it stands, and again in a normalised
form in which look-alike letters, spelled digits and written-out "at" and
"dot" are undone.  Each normalised character remembers the source characters
it stands for, so every span points into the original text.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.llm.common import documents
from reelpulse.session import ship_package

KINDS = ("email", "ip", "card", "phone")
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: Cyrillic and Greek letters, and the Latin letters they look like.
LOOK_ALIKES = dict(zip("аеорсухіјѕԁһАВЕКМНОРСТУХІЈЅαορνικΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
                       "aeopcyxijsdhABEKMHOPCTYXIJSaopvikABEZHIKMNOPTYX"))
#: Digits as words in English, German, French and Spanish, from 0 to 9.
DIGIT_WORDS = {word: str(n) for n, words in enumerate((
    "zero null zéro cero", "one eins un uno", "two zwei deux dos", "three drei trois tres",
    "four vier quatre cuatro", "five fünf cinq cinco", "six sechs seis", "seven sieben sept siete",
    "eight acht huit ocho", "nine neun neuf nueve")) for word in words.split()}
#: Spelled digits in a row below which they are ordinary words, unless they complete an address or number.
LEAST_SPELLED = 7

_WORD = "(?:" + "|".join(DIGIT_WORDS) + ")"
_DOT = r"(?:\s*[\[({<]\s*(?:dot|\.)\s*[\])}>]\s*|\s+dot\s+)"


def _disguises(least: int) -> re.Pattern[str]:
    """What is rewritten.

    An "at" in brackets, or bare before a domain with a disguised dot; such
    dots; rows of ``least`` spelled digits; invisible characters.
    """
    return re.compile(
        rf"(?P<at>\s*[\[({{<]\s*(?:at|@)\s*[\])}}>]\s*|(?<=\w)\s+at\s+(?=[\w-]+{_DOT}\w))"
        rf"|(?P<dot>{_DOT})"
        rf"|(?P<digits>\b(?:plus\s+)?{_WORD}(?:[\s-]+{_WORD}){{{least - 1},}}\b"
        + (r"|\bplus\s+(?=[0-9]))" if least == 1 else ")") +
        r"|(?P<gone>[\u200b-\u200d\u2060\ufeff\u00ad]+)", re.IGNORECASE)


DISGUISES = _disguises(LEAST_SPELLED)
#: Also single spelled digits, and a "plus" before written ones.
ALL_SPELLED = _disguises(1)
SPELLED = re.compile(rf"\b{_WORD}\b", re.IGNORECASE)
#: What may stand beside a complete number without being part of it.
BESIDE = re.compile(rf"\W*(?:{_WORD})?\W*", re.IGNORECASE)
#: What every text with an identifier has, plain or disguised (RE2 syntax, where \W is all but ASCII letters, digits and
#: underscores): a digit, an "@", a character that may stand for a Latin one, a disguised "at" or dot, or spelled digits.
POSSIBLE = (r"[0-9@ªº¹²³\x{017f}-\x{1fff}\x{2024}\x{2070}-\x{10ffff}]"
            r"|(?i:\bdot\b|[\[({<]\W*(?:at|\.)\W*[\])}>]|\b" + r"\W+".join([_WORD] * 3) + r"\b)")

Span = tuple[int, int, int]  # start, place of the kind in KINDS, end


def _luhn(digits: str) -> bool:
    doubled = sum(int(d) for c in digits[-2::-2] for d in str(2 * int(c)))
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def find(text: str) -> Iterator[Span]:
    """Identifiers written plainly: leftmost, without overlap within a kind."""
    if "@" in text:
        for m in EMAIL.finditer(text):
            yield m.start(), 0, m.end()
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")):
            yield m.start(), 1, m.end()
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and _luhn(digits):
            yield m.start(), 2, m.end()
    if "+" in text:
        for m in PHONE.finditer(text):
            if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
                yield m.start(), 3, m.end()


class _Latin(dict):
    """Translation table, filled as characters are met."""

    def __missing__(self, code: int) -> str:
        char = chr(code)
        self[code] = plain = LOOK_ALIKES.get(char) or _plain(char)
        return plain


def _plain(char: str) -> str:
    """A compatibility form or digit of another script as its single Latin character."""
    if char < "\x80":
        return char
    digit = unicodedata.decimal(char, None)
    if digit is not None:
        return str(digit)
    same = unicodedata.normalize("NFKC", char)
    return same if len(same) == 1 and same < "\x80" else char


_LATIN = _Latin()


def latin(text: str) -> str:
    """``text`` with each character that stands for a Latin one replaced by it."""
    return text if text.isascii() else text.translate(_LATIN)


class Normalised:
    """A ``latin`` text without ``disguises``, whose characters know the source characters they stand for.

    Kept as stretches, copied or rewritten, so that a long text costs little
    more than itself.
    """

    def __init__(self, text: str, disguises: re.Pattern[str]) -> None:
        parts: list[str] = []
        self.places: list[int] = []  # where each stretch starts here
        self.sources: list[tuple[int, int | None]] = []  # and in the source; the end only of rewritten ones
        size = 0

        def put(piece: str, start: int, end: int | None = None) -> None:
            nonlocal size
            if piece:
                parts.append(piece)
                self.places.append(size)
                self.sources.append((start, end))
                size += len(piece)

        at = 0
        for m in disguises.finditer(text):
            put(text[at:m.start()], at)
            at = m.end()
            if m.lastgroup == "digits":
                for word in re.finditer(r"\w+", m[0]):
                    put(DIGIT_WORDS.get(word[0].lower(), "+"), m.start() + word.start(), m.start() + word.end())
            elif m.lastgroup != "gone":
                put("@" if m.lastgroup == "at" else ".", m.start(), m.end())
        put(text[at:], at)
        self.text = "".join(parts)

    def source(self, place: int) -> tuple[int, int]:
        """Start and end in the source of the character at ``place``."""
        i = bisect_right(self.places, place) - 1
        start, end = self.sources[i]
        if end is None:
            start += place - self.places[i]
            end = start + 1
        return start, end


def disguised(text: str, spans: list[Span]) -> set[Span]:
    """Identifiers that only the normalised text shows, besides the plain ``spans``.

    Short rows of spelled digits count where they make an IP address or a
    number.  A single one beside a number that is complete without it ("call
    +1 415 555 0123 one day") is an ordinary word.
    """
    same = latin(text)

    def hidden(disguises: re.Pattern[str]) -> Iterator[Span]:
        plain = Normalised(same, disguises)
        if plain.text != text:
            for start, kind, end in find(plain.text):
                begin, stop = plain.source(start)[0], plain.source(end - 1)[1]
                if text[begin:stop] != plain.text[start:end]:
                    yield begin, kind, stop

    found = set(hidden(DISGUISES))
    if SPELLED.search(same):
        known = found.union(spans)
        found.update((begin, kind, stop) for begin, kind, stop in hidden(ALL_SPELLED)
                     if KINDS[kind] != "email" and SPELLED.search(same, begin, stop)
                     and not any(k == kind and begin <= start and end <= stop and BESIDE.fullmatch(same, begin, start)
                                 and BESIDE.fullmatch(same, end, stop) for start, k, end in known))
    return found.difference(spans)


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


def personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in each text.

    Returns ``doc_id``, ``plain`` and ``disguised``: lists like
    ``email:10:31,ip:40:47`` in order of start and then kind, in code points,
    the end not included.  A null or empty text has none; a very long one is
    read whole, in memory of a few times its size.  Each row counts for
    itself, repeated or not; other columns are ignored; an empty table gives
    an empty result.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            plain, hidden = [""] * len(texts), [""] * len(texts)
            for i in pc.indices_nonzero(pc.match_substring_regex(texts, POSSIBLE)).to_pylist():
                text = texts[i].as_py()
                spans = list(find(text))
                plain[i] = _listed(spans)
                hidden[i] = _listed(list(disguised(text, spans)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(plain, pa.string()),
                                              pa.array(hidden, pa.string())], names=["doc_id", "plain", "disguised"])

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {id_type}, plain string, disguised string")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain identifiers per document, counted and hashed, and all spans."""
    plain, hidden = F.col("plain"), F.col("disguised")
    start = lambda s: F.split(s, ":")[1].cast("int")
    kind = lambda s: F.array_position(F.array(*map(F.lit, KINDS)), F.split(s, ":")[0])
    spans = F.filter(F.split(F.concat_ws(",", plain, hidden), ","), lambda s: s != "")
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(start(s).alias("start"), kind(s).alias("kind"), s.alias("span"))))
    return personal_data(documents(spark, data_dir)).select(
        "doc_id", *(F.regexp_count(plain, F.lit(f"{k}:")).cast("long").alias(f"n_{k}") for k in KINDS),
        F.sha2(plain, 256).alias("base_sha256"),
        F.array_join(F.transform(ordered, lambda s: s["span"]), ",").alias("spans"))
