"""Personal data in texts: email and IP addresses, card and phone numbers, plain or disguised.

Plain ones are found as they stand. Disguised ones, such as ``jo [at] mail [dot] org`` or a number
in words, are found in a plainer copy of the text: each rewriting step keeps, for every character,
the place in the source that it comes from, so what is found there is reported where it stands.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.storage import read_corpus

KINDS = ("email", "ip", "card", "phone")
SPAN_TYPE = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("disguised", pa.bool_()), ("value", pa.string())])
FOUND_SCHEMA = "doc_id long, spans array<struct<kind: string, start: long, end: long, disguised: boolean, value: string>>"
ROWS_TOGETHER = 1000

# Plain identifiers -------------------------------------------------------------------------

_LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]*\Z")
_LOCAL_CHARACTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Found from each @ outwards, so that long unbroken text is read only once."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL_CHARACTERS:
            start -= 1
        domain = _DOMAIN.match(text, at + 1)
        if start < at and domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def ip_addresses(text: str) -> Iterator[tuple[int, int]]:
    for m in _IP.finditer(text):
        parts = [part.lstrip("0") or "0" for part in m.groups()]
        if all(len(part) <= 3 and int(part) <= 255 for part in parts):
            yield m.span()


def card_numbers(text: str) -> Iterator[tuple[int, int]]:
    for m in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", m.group())
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            yield m.span()


def phone_numbers(text: str) -> Iterator[tuple[int, int]]:
    for m in _PHONE.finditer(text):
        if 9 <= len(_NOT_DIGIT.sub("", m.group())) <= 15:
            yield m.span()


FINDERS = dict(zip(KINDS, (emails, ip_addresses, card_numbers, phone_numbers), strict=True))

# Disguises ---------------------------------------------------------------------------------

#: Cyrillic and Greek letters that look like Latin ones, and the letters they look like.
LOOK_ALIKES = str.maketrans("аеорсухіјѕԁһАВЕКМНОРСТХІЈЅοαινρΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aeopcyxijsdhABEKMHOPCTXIJSoaivpABEZHIKMNOPTYX")
#: Names of the digits 0 to 9 in English, German, French and Spanish.
DIGIT_NAMES = [
    "zero one two three four five six seven eight nine".split(),
    "null eins zwei drei vier fünf sechs sieben acht neun".split(),
    "zéro un deux trois quatre cinq six sept huit neuf".split(),
    "cero uno dos tres cuatro cinco seis siete ocho nueve".split(),
]
#: Names of @ and of the dot in the same languages.
AT_DOT_NAMES = [("at", "dot"), ("ät", "punkt"), ("arobase", "point"), ("arroba", "punto")]
#: Endings that an address whose @ is an unmarked word must have: others occur in plain sentences.
SPOKEN_ENDINGS = "com org net edu gov info biz eu uk de fr es ch nl ca au".split()

_DIGIT_OF = {name: str(digit) for names in DIGIT_NAMES for digit, name in enumerate(names)}
_DIGIT_NAME = "|".join(sorted(_DIGIT_OF))
_AT_NAMES, _DOT_NAMES = ("|".join(names) for names in zip(*AT_DOT_NAMES, strict=True))
_INVISIBLE = re.compile("[­​-‏⁠-⁤﻿]")
_PART = rf"(?:{_DIGIT_NAME}|{_DOT_NAMES}|plus|[0-9]++)"
#: Four or more digits, names of digits and of dots in a row.
_SPELLED_NUMBER = re.compile(rf"\b{_PART}\b(?:[ ().-]{{1,3}}{_PART}\b){{3,}}", re.I)
_SPELLED_PART = re.compile(rf" ?\b({_DOT_NAMES})\b ?|\b(plus) |\b({_DIGIT_NAME})\b(?:[ -](?=(?:{_DIGIT_NAME})\b))?", re.I)
_MARKED_AT = re.compile(rf"\s?[\[({{<]\s?(?:{_AT_NAMES}|@)\s?[\])}}>]\s?|(?<=\w) ?@ ?(?=\w)", re.I)
_MARKED_DOT = re.compile(rf"\s?[\[({{<]\s?(?:{_DOT_NAMES}|\.)\s?[\])}}>]\s?", re.I)
#: Parts are as long as addresses allow, and few: long texts of such words are then read only once.
_LABEL, _NAME = r"[\w-]{1,63}", r"[\w%+-]{1,64}+"
_ENDING = rf"(?:{'|'.join(SPOKEN_ENDINGS)})\b"
#: Either a dot is spoken too, or the part before the @ looks like no plain word.
_SPOKEN_ADDRESS = re.compile(
    r"(?<![\w.%+-])(?:"
    + "|".join(rf"{_NAME}(?:(?: {dot} |\.){_NAME}){{0,4}} {at} {_LABEL}(?:(?: {dot} |\.){_LABEL}){{0,6}} {dot} {_ENDING}" for at, dot in AT_DOT_NAMES)
    + rf"|[^\W\d]\w{{0,40}}(?:[._+-]\w{{1,20}}){{1,3}} (?:{_AT_NAMES}) {_LABEL}(?:\.{_LABEL}){{0,6}}\.{_ENDING})",
    re.I,
)
_SPOKEN_PART = re.compile(rf" (?:({_AT_NAMES})|{_DOT_NAMES}) ", re.I)

#: What a text must hold for any of these patterns to match. Arrow looks for it in many texts at
#: once and far faster, so most texts are not read by them at all.
_ANY_PART = rf"(?:{_DIGIT_NAME}|{_DOT_NAMES}|plus|[0-9])"
_MAY_BE_DISGUISED = "|".join(
    [
        _INVISIBLE.pattern,
        rf"[\[({{<]\s?(?:{_AT_NAMES}|{_DOT_NAMES}|@|\.)\s?[\])}}>]",
        " @|@ ",
        rf" (?:{_AT_NAMES}) [^\s.]+(?: (?:{_DOT_NAMES}) |\.)[^\s.]",
        rf"(?:{_DIGIT_NAME}|{_DOT_NAMES}|plus)[ ().-]{{1,3}}{_ANY_PART}|[0-9][ ().-]{{1,3}}(?:{_DIGIT_NAME}|{_DOT_NAMES}|plus)",
    ]
)


class PlainCharacters(dict):
    """For ``str.translate``: characters that are forms of one ASCII character, or look like one."""

    def __missing__(self, code: int) -> int:
        plain = unicodedata.normalize("NFKC", chr(code)).translate(LOOK_ALIKES)
        if unicodedata.decimal(chr(code), None) is not None:
            plain = str(unicodedata.decimal(chr(code)))
        elif unicodedata.category(chr(code)) == "Pd":
            plain = "-"
        self[code] = ord(plain) if len(plain) == 1 and plain.isascii() else code
        return self[code]


_PLAIN = PlainCharacters()


@dataclass
class Traced:
    """A rewritten text; character ``i`` comes from ``begins[i]`` to ``ends[i]`` of the source."""

    text: str
    begins: np.ndarray
    ends: np.ndarray

    def rewritten(self, edits: Iterable[tuple[int, int, str]]) -> Traced:
        """With each stretch ``start, end`` replaced; edits come in order and do not overlap."""
        texts, begins, ends, done = [], [], [], 0
        for start, end, new in edits:
            texts += [self.text[done:start], new]
            begins += [self.begins[done:start], np.repeat(self.begins[start], len(new))]
            ends += [self.ends[done:start], np.repeat(self.ends[end - 1], len(new))]
            done = end
        if not texts:
            return self
        return Traced("".join([*texts, self.text[done:]]), np.concatenate([*begins, self.begins[done:]]), np.concatenate([*ends, self.ends[done:]]))


def spelled_numbers(text: str) -> Iterator[tuple[int, int, str]]:
    """Names of digits become digits without spaces between them, ``dot`` and ``plus`` their signs."""
    for number in _SPELLED_NUMBER.finditer(text):
        for m in _SPELLED_PART.finditer(text, *number.span()):
            dot, plus, digit = m.groups()
            if digit:
                # The space is dropped on its own, so that the digit's place is that of its name.
                yield m.start(), m.end(3), _DIGIT_OF[digit.lower()]
                if m.end() > m.end(3):
                    yield m.end(3), m.end(), ""
            else:
                yield m.start(), m.end(), "." if dot else "+"


def spoken_addresses(text: str) -> Iterator[tuple[int, int, str]]:
    for address in _SPOKEN_ADDRESS.finditer(text):
        for m in _SPOKEN_PART.finditer(text, *address.span()):
            yield m.start(), m.end(), "@" if m.group(1) else "."


def without_disguises(text: str) -> Traced:
    """``text``, in which look-alikes are replaced already, with all disguises rewritten."""
    places = np.arange(len(text) + 1)
    now = Traced(text, places[:-1], places[1:])
    now = now.rewritten((*m.span(), "") for m in _INVISIBLE.finditer(now.text))
    now = now.rewritten((*m.span(), "@") for m in _MARKED_AT.finditer(now.text) if m.group() != "@")
    now = now.rewritten((*m.span(), ".") for m in _MARKED_DOT.finditer(now.text))
    now = now.rewritten(spoken_addresses(now.text))
    return now.rewritten(spelled_numbers(now.text))


def disguised_spans(kind: str, text: str, plain: Traced, taken: list[tuple[int, int]]) -> Iterator[tuple[int, int, bool, str]]:
    """What is found in the ``plain`` form of ``text`` only and overlaps none of the ``taken`` places."""
    for start, end in FINDERS[kind](plain.text):
        value, begin, stop = plain.text[start:end], int(plain.begins[start]), int(plain.ends[end - 1])
        ending = value.rpartition(".")[2]
        if value != text[begin:stop] and (kind != "email" or (ending.isalpha() and len(ending) > 1)):
            if not any(a < stop and begin < b for a, b in taken):
                yield begin, stop, True, value


def find_in_texts(texts: list[str]) -> Iterator[list[tuple[str, int, int, bool, str]]]:
    """For each text ``kind, start, end, disguised, value``, in the order of ``KINDS`` and then of place.

    Places count code points. ``value`` is what is meant, without its disguise. A disguised one
    that overlaps a plain one of its kind is left out.
    """
    looks = [text if text.isascii() else text.translate(_PLAIN) for text in texts]
    suspect = pc.match_substring_regex(pa.array(looks, pa.large_string()), _MAY_BE_DISGUISED, ignore_case=True)
    for text, look, may_be in zip(texts, looks, suspect.to_pylist(), strict=True):
        plain = without_disguises(look) if may_be or look != text else None
        found = []
        for kind, find in FINDERS.items():
            taken = list(find(text))
            spans = [(start, end, False, text[start:end]) for start, end in taken]
            if plain and plain.text != text:
                spans += disguised_spans(kind, text, plain, taken)
            found += [(kind, *span) for span in sorted(spans)]
        yield found


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, spans`` for every row of ``docs(doc_id, text)``.

    ``spans`` lists ``kind, start, end, disguised, value``, as ``find_in_texts`` gives them. Null and
    empty texts have none. Repeated rows and rows without a doc_id give a row each; other columns,
    whatever their names, are not read; an empty table gives none. One text is read by one task,
    whatever its length.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.name for field in SPAN_TYPE]
        for batch in batches:
            for some in (batch.slice(i, ROWS_TOGETHER) for i in range(0, batch.num_rows, ROWS_TOGETHER)):
                texts = some.column(1).fill_null("").to_pylist()
                spans = [[dict(zip(names, span, strict=True)) for span in found] for found in find_in_texts(texts)]
                yield pa.RecordBatch.from_arrays([some.column(0), pa.array(spans, pa.list_(SPAN_TYPE))], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, FOUND_SCHEMA)


def listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def n_plain(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: (s.kind == kind) & ~s.disguised)).cast("long").alias(f"n_{kind}")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many plain identifiers of each kind a document holds, a checksum of their places, and the
    places of all that were found, disguised ones included."""
    found = find_personal_data(read_corpus(spark, data_dir, "documents"))
    plain = F.filter("spans", lambda s: ~s.disguised)
    disguised = (F.size("spans") - F.size(plain)).cast("long").alias("n_disguised")
    return found.select("doc_id", *map(n_plain, KINDS), F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"), disguised)
