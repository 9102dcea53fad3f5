"""Personal data in texts: anchors found by one automaton, boundaries by small local parsers.

An Aho-Corasick automaton passes over a text once and reports anchors: at-signs,
plus signs, digits, web schemes and words that announce an identifier.  At each
anchor a parser reads outwards for as long as the kind allows and keeps the span
if it is valid.

Kinds, always in this order:

* ``email``, ``ip``, ``card`` (13 to 19 digits, Luhn), ``phone`` (international)
* ``url``: a web address that names a person's account (``user@`` or ``/~user``)
* ``secret``: the value after a cue such as ``password=`` or ``token =`` if it is no
  plain word (it has a digit, or capitals after small letters), and cloud access key ids
* ``account``: an international bank account number with a valid check number
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arrears.llm.corpus import read, values

KINDS = ("email", "ip", "card", "phone", "url", "secret", "account")
BASE_KINDS = KINDS[:4]

DIGITS = frozenset("0123456789")
LETTERS = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")
LOCAL_PART = LETTERS | DIGITS | frozenset("._%+-")
HOST_LABEL = LETTERS | DIGITS | frozenset("-")
PHONE_INSIDE = DIGITS | frozenset(" ().-")
SECRET_CUES = ("password", "passwd", "secret", "token", "api_key", "apikey")
KEY_ID = "AKIA"  # begins a cloud access key id of 20 letters and digits

SECRET_VALUE = re.compile(r"""["']?[ \t]*[=:][ \t]*["']?([A-Za-z0-9_+/.~-]{8,})""")
NO_PLAIN_WORD = re.compile(r"[0-9]|[a-z][A-Z]")
ACCOUNT_VALUE = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}")
# Characters of an account number, by country.
ACCOUNT_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}.items() for country in countries.split()}
PERSONAL_URL = re.compile(r"[A-Za-z0-9._%+-]+(?::[^\s/@]*)?@[A-Za-z0-9.-]+[^\s<>\"']*|[A-Za-z0-9.:-]+/~[^\s<>\"']+")

Span = tuple[int, int, int]  # position of the kind in KINDS, start, end (exclusive), in code points


def build_anchors() -> ahocorasick.Automaton:
    anchors = ahocorasick.Automaton()
    for sign in ("@", "+", *sorted(DIGITS)):
        anchors.add_word(sign, (sign if sign in "@+" else "digit", 1))
    anchors.add_word("://", ("scheme", 3))
    anchors.add_word(KEY_ID, ("key", len(KEY_ID)))
    for cue in SECRET_CUES:
        for form in (cue, cue.upper(), cue.capitalize()):
            anchors.add_word(form, ("secret", len(form)))
    anchors.make_automaton()
    return anchors


def run_end(text: str, at: int, allowed: frozenset[str]) -> int:
    while at < len(text) and text[at] in allowed:
        at += 1
    return at


def email_at(text: str, at: int, floor: int) -> tuple[int, int] | None:
    """The address around the at-sign ``at`` that begins no earlier than ``floor``."""
    start = at
    while start > floor and text[start - 1] in LOCAL_PART:
        start -= 1
    end = run_end(text, at + 1, HOST_LABEL)
    if start == at or end == at + 1:
        return None
    last = end
    while last < len(text) and text[last] == "." and (label := run_end(text, last + 1, HOST_LABEL)) > last + 1:
        last = label
    return (start, last) if last > end else None


def addresses_in(text: str, start: int) -> tuple[int, list[tuple[int, int]]]:
    """Groups of four dotted numbers from ``start`` on, and where the dotted run ends."""
    parts, end = [], start
    while True:
        last = run_end(text, end, DIGITS)
        parts.append((end, last))
        end = last
        if end + 1 < len(text) and text[end] == "." and text[end + 1] in DIGITS:
            end += 1
        else:
            break
    groups = [parts[k:k + 4] for k in range(0, len(parts) - 3, 4)]
    return end, [(group[0][0], group[3][1]) for group in groups
                 if all(len(number := text[a:b].lstrip("0")) <= 3 and int(number or 0) <= 255 for a, b in group)]


def card_run_end(text: str, start: int) -> int:
    """End of the run of digits from ``start`` with single spaces or hyphens between them."""
    end = start + 1
    while end < len(text):
        if text[end] in DIGITS:
            end += 1
        elif text[end] in " -" and end + 1 < len(text) and text[end + 1] in DIGITS:
            end += 2
        else:
            break
    return end


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def phone_at(text: str, at: int) -> int | None:
    """End of the number that begins with the plus sign ``at``."""
    if at + 1 >= len(text) or text[at + 1] not in DIGITS:
        return None
    end = run_end(text, at + 2, PHONE_INSIDE)
    while end > at + 3 and text[end - 1] not in DIGITS:
        end -= 1
    return end if end > at + 3 and text[end - 1] in DIGITS else None


def account_at(text: str, start: int) -> int | None:
    """End of the valid bank account number that begins at ``start`` with a country and two digits.

    Its length is fixed by the country, because capitals and digits after a number
    look like more of it.  The check number holds by chance for one text in 97 that
    has this form, so no cue is needed before it.
    """
    match = ACCOUNT_VALUE.match(text, start)
    if not match or (start and text[start - 1].isalnum()):
        return None
    places = [at for at in range(start, match.end()) if text[at] != " "][:ACCOUNT_LENGTHS[text[start:start + 2]]]
    end = places[-1] + 1
    if len(places) < ACCOUNT_LENGTHS[text[start:start + 2]] or (end < len(text) and text[end] in LETTERS | DIGITS):
        return None
    plain = text[start:end].replace(" ", "")
    return end if int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1 else None


def url_end(text: str, start: int, end: int) -> int:
    """End of an address without the punctuation of the sentence around it."""
    while text[end - 1] in ".,;:!?" or (text[end - 1] == ")" and "(" not in text[start:end]):
        end -= 1
    return end


def find_spans(text: str, anchors: ahocorasick.Automaton) -> list[Span]:
    """All spans of a text, by kind, then start."""
    found: list[Span] = []
    done = dict.fromkeys(("email", "ip", "card", "phone", "url", "secret", "account"), 0)

    def keep(kind: str, start: int, end: int) -> None:
        found.append((KINDS.index(kind), start, end))
        done[kind] = end

    for last, (anchor, size) in anchors.iter(text):
        at = last + 1 - size
        if anchor == "digit":
            if at >= done["ip"]:
                done["ip"], groups = addresses_in(text, at)
                found.extend((KINDS.index("ip"), a, b) for a, b in groups)
            if at >= done["card"]:
                done["card"] = end = card_run_end(text, at)
                digits = text[at:end].replace(" ", "").replace("-", "")
                if 13 <= len(digits) <= 19 and luhn(digits):
                    keep("card", at, end)
            if at >= done["account"] and text[max(at - 2, 0):at] in ACCOUNT_LENGTHS and (end := account_at(text, at - 2)):
                keep("account", at - 2, end)
        elif anchor == "@":
            if at >= done["email"] and (span := email_at(text, at, done["email"])):
                keep("email", *span)
        elif anchor == "+":
            if at >= done["phone"] and (end := phone_at(text, at)):
                done["phone"] = end
                if 9 <= sum(c in DIGITS for c in text[at:end]) <= 15:
                    keep("phone", at, end)
        elif anchor == "scheme":
            start = at
            while start > 0 and text[start - 1] in LETTERS:
                start -= 1
            if start >= done["url"] and start < at and (match := PERSONAL_URL.match(text, last + 1)):
                keep("url", start, url_end(text, start, match.end()))
        elif anchor == "secret":
            if at >= done["secret"] and (match := SECRET_VALUE.match(text, last + 1)) and NO_PLAIN_WORD.search(match[1]):
                keep("secret", match.start(1), match.end(1))
        else:
            end = run_end(text, last + 1, LETTERS | DIGITS)
            if at >= done["secret"] and end - at == 20 and text[at:end].isupper() and (at == 0 or not text[at - 1].isalnum()):
                keep("secret", at, end)
    return sorted(found)


SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
                                  T.StructField("end", T.IntegerType())]))


@F.arrow_udf(SPANS)
def personal_spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The spans of every text as ``kind, start, end``; none for a null text."""
    anchors = build_anchors()
    kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
    for batch in batches:
        yield pa.array([[{"kind": KINDS[k], "start": a, "end": b} for k, a, b in find_spans(text or "", anchors)]
                        for text in batch.to_pylist()], pa.list_(kind))


def mask_spans(text: str, spans: list[tuple[int, int, int]]) -> str:
    """The text with its spans (of ``find_spans``) replaced by their kind in angle brackets."""
    parts, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            parts += [text[at:start], f"<{KINDS[kind]}>"]
        at = max(at, end)
    return "".join(parts) + text[at:]


@F.arrow_udf(T.StringType())
def masked(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Each text without its personal data, found and replaced in one pass."""
    anchors = build_anchors()
    for batch in batches:
        yield pa.array([mask_spans(text, find_spans(text, anchors)) if text else text for text in values(batch)],
                       pa.string())


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Add ``personal_spans``, the personal data found in ``text``, to ``documents``.

    Spans are in code points with an exclusive end, ordered by kind, then start;
    those of one kind don't overlap.  Null and empty texts have none.  An
    existing column of that name is replaced; all others are kept as they are.
    """
    return documents.withColumn("personal_spans", personal_spans("text"))


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """Replace all personal data in ``text`` by its kind; a null text stays null."""
    return documents.withColumn("text", masked("text"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, digest and list of the personal data in every document."""
    spans = F.col("personal_spans")
    base = F.filter(spans, lambda s: s.kind.isin(*BASE_KINDS))

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return find_personal_data(read(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id",
        *map(count, BASE_KINDS), F.sha2(_listed(base).cast("binary"), 256).alias("base_sha256"), _listed(spans).alias("spans"))
