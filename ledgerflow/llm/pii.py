"""Personal data, also where it is disguised; spans always point into the original text.

Plain values are found by their form.  A disguised text is rewritten first: look-alike
letters and digits of other scripts become ASCII, digits spelled as words become digits,
and "at" and "dot" in brackets or between the parts of an address become signs.  The words
may be English, German, French or Spanish.  The
rewriting keeps the source position of every piece, so what is found in the rewritten
text is reported where it stands in the source.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # rank of the kind, start, end

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGIT = re.compile("[0-9]")
# a number that fails from its first digit also fails from a later one
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: Letters of the Cyrillic and Greek scripts that look like the Latin letter below them.
_LOOK_ALIKE = str.maketrans(
    "аеорсухіјѕԁһԛԝАВЕКМНОРСТХІЈЅαορνΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
    "aeopcyxijsdhqwABEKMHOPCTXIJSaopvABEZHIKMNOPTYX")
#: Full-width forms of the printable ASCII characters, and Arabic-Indic digits.
_WIDE = {0xFEE0 + c: c for c in range(0x21, 0x7F)} | {0x0660 + d: 0x30 + d for d in range(10)}
_HOMOGLYPHS = _LOOK_ALIKE | _WIDE
_HAS_HOMOGLYPH = re.compile("[" + re.escape("".join(map(chr, _HOMOGLYPHS))) + "]")

_SPELLED = {word: str(digit) for digit, words in enumerate((
    "zero oh null zéro cero", "one eins un une uno una", "two zwei zwo deux dos", "three drei trois tres",
    "four vier quatre cuatro", "five fünf fuenf cinq cinco", "six sechs seis", "seven sieben sept siete",
    "eight acht huit ocho", "nine neun neuf nueve")) for word in words.split()}
_WORD = f"(?:{'|'.join(_SPELLED)})"
_AT = "at|ät|klammeraffe|arobase|arobas|arroba"
_DOT = "(?:dot|punkt|point|punto)"
#: Without brackets, "at" and "dot" are words unless one of these ends the address.
_TOP_LEVEL = ("com", "org", "net", "edu", "gov", "info", "io", "co", "eu", "uk", "de", "fr", "es", "it", "nl", "ch")
_ADDRESS_END = rf"(?:[a-z0-9-]+\x20{_DOT}\x20)*(?:{'|'.join(_TOP_LEVEL)})\b"
# "at that point it" is no address, so a plain "at" needs a "dot" or "punkt"
_DISGUISE = re.compile(
    rf"(?P<digits>\b{_WORD}(?:[\x20,-]+{_WORD}){{2,}}\b)"
    rf"|(?P<plus>\bplus[\x20]+(?=[0-9]|{_WORD}\b)|\bmás[\x20]+(?={_WORD}\b))"
    rf"|(?P<at>\x20?[\[({{<]\x20?(?:{_AT}|@)\x20?[\])}}>]\x20?"
    rf"|\x20[aä]t\x20(?=[a-z0-9-]+\x20(?:dot|punkt)\x20{_ADDRESS_END})"
    rf"|\x20(?:klammeraffe|arobase|arobas|arroba)\x20(?=[a-z0-9-]+\x20{_DOT}\x20{_ADDRESS_END}))"
    rf"|(?P<dot>\x20?[\[({{<]\x20?(?:{_DOT}|\.)\x20?[\])}}>]\x20?"
    rf"|(?<=[a-z0-9])\x20{_DOT}\x20(?={_ADDRESS_END}))",
    re.IGNORECASE)


def _digit(word: str) -> str:
    """The digit of a spelled one; its letters may be any that match without regard to case."""
    return _SPELLED[word.casefold().replace("ı", "i").replace("\u0307", "")]


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """Goes from one @ to the next, so a long run of letters costs no more than its length."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        match = _DOMAIN.match(text, at + 1) if start < at else None
        if match:
            end = match.end()
            yield 0, start, end
        at = text.find("@", max(at + 1, end))


def plain_spans(text: str) -> list[Span]:
    """Values in their usual form: leftmost matches of each kind, less those that fail its test."""
    found = list(_emails(text))
    if not _DIGIT.search(text):
        return found
    found += [(1, *m.span()) for m in _IP.finditer(text)
              if all(int(part[-4:]) <= 255 and not part[:-4].strip("0") for part in m[0].split("."))]
    for match in _CARD.finditer(text):
        digits = re.sub("[^0-9]", "", match[0])
        if 13 <= len(digits) <= 19 and _luhn(digits):
            found.append((2, *match.span()))
    if "+" in text:
        found += [(3, *m.span()) for m in _PHONE.finditer(text)
                  if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return found


def normalised(text: str) -> tuple[str, list[int], list[int]] | None:
    """The text without disguises, and where its pieces begin in it and in the source.

    None if there is nothing to rewrite.
    """
    plain = text if text.isascii() or not _HAS_HOMOGLYPH.search(text) else text.translate(_HOMOGLYPHS)
    matches = [*_DISGUISE.finditer(plain)]
    if not matches and plain is text:
        return None
    pieces, new_at, old_at, length, last = [], [0], [0], 0, 0

    def add(piece: str, source: int) -> None:
        nonlocal length
        new_at.append(length)
        old_at.append(source)
        pieces.append(piece)
        length += len(piece)

    for match in matches:
        add(plain[last:match.start()], last)
        if match["digits"]:
            for word in re.finditer(r"[^\x20,-]+", match["digits"]):
                add(_digit(word[0]), match.start() + word.start())
        else:
            add("+" if match["plus"] else "@" if match["at"] else ".", match.start())
        last = match.end()
    add(plain[last:], last)
    return "".join(pieces), new_at, old_at


def disguised_spans(text: str, known: list[Span]) -> list[Span]:
    """Values that only the normalised text shows, as spans of the source."""
    rewritten = normalised(text)
    if rewritten is None:
        return []
    plain, new_at, old_at = rewritten
    ends = [*old_at[1:], len(text)]

    def first(at: int) -> int:
        piece = bisect_right(new_at, at) - 1
        return old_at[piece] + at - new_at[piece]

    def past(end: int) -> int:
        piece = bisect_right(new_at, end - 1) - 1
        inside = end - new_at[piece]
        size = (new_at[piece + 1] if piece + 1 < len(new_at) else len(plain)) - new_at[piece]
        # a rewritten piece ends where its source does, a copied one character by character
        return old_at[piece] + inside if inside < size else max(
            old_at[piece] + inside, _trimmed(text, old_at[piece], ends[piece]))

    taken = sorted((a, b) for _, a, b in known)
    starts = [a for a, _ in taken]
    found = []
    for kind, a, b in plain_spans(plain):
        a, b = first(a), past(b)
        # a known value stays; the disguised one is new if it holds more than that
        near = bisect_right(starts, a)
        if not any(b <= y for _, y in taken[max(0, near - len(KINDS)):near]):
            found.append((kind, a, b))
    return found


def _trimmed(text: str, start: int, end: int) -> int:
    while end > start + 1 and text[end - 1] in " ,-":
        end -= 1
    return end


def _listed(spans: Iterable[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in sorted(spans))


_RESULT = ("doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, "
           "base_sha256 string, spans string, n_disguised bigint")


def _scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text in batch.column("text"):
            text = text.as_py() or ""
            plain = plain_spans(text)
            hidden = disguised_spans(text, plain)
            counts = [sum(s[0] == k for s in plain) for k in range(len(KINDS))]
            rows.append((*counts, hashlib.sha256(_listed(plain).encode()).hexdigest(),
                         _listed(plain + hidden), len(hidden)))
        columns = [*zip(*rows, strict=True)] or [()] * 7
        types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.int64()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *[pa.array(c, t) for c, t in zip(columns, types, strict=True)]],
            names=["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans",
                   "n_disguised"])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Email and IP addresses, card and phone numbers of every text; one row per input row.

    Counts and ``base_sha256`` cover the plain values, ``spans`` also the disguised ones:
    ``kind:start:end`` in code points, end exclusive, by kind and start.  A NULL text is
    treated as empty, and other columns of ``docs`` are ignored.
    """
    rows = docs.selectExpr("CAST(doc_id AS BIGINT) AS doc_id", "text")
    return rows.mapInArrow(_scan, _RESULT)
