"""Detect and redact personal data (PII) and credentials.

For each kind, a regular expression finds candidate spans, a validator confirms them, and context
words raise or lower their score. Email and IP addresses, card numbers and international phone
numbers meet the default threshold regardless of context. Ambiguous patterns, such as local phone
numbers, need a supporting context word.

Each row is processed independently, with no shuffle, in time linear in the length of its text.
"""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.llm.corpus import select_id_and_text

# Reported regardless of overlap. Spans of other kinds are dropped if already fully covered.
BASE_KINDS = ("email", "ip", "card", "phone")

DEFAULT_THRESHOLD = 0.5
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.3
CONTEXT_PENALTY = 0.2

# Context words for card numbers, network addresses, phone numbers and credentials.
CARD_CONTEXT_WORDS = "amex card carte credit karte mastercard payment tarjeta visa"
HOST_CONTEXT_WORDS = "address adresse client host ip ipv login server"
PHONE_CONTEXT_WORDS = "call fax mobile phone tel telefon teléfono téléphone"
SECRET_CONTEXT_WORDS = "apikey auth bearer credential key passwd password secret token"

# Context words that suggest a number or address is not personal data.
NEGATIVE_CONTEXT_WORDS = frozenset(
    "invoice isbn order sample serial sku test version".split()
)

# Country codes by IBAN length, per ISO 13616.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "PT ST",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
    32: "LC",
}

# Credentials with a known prefix: AWS access keys, GitHub tokens and JSON Web Tokens.
TOKEN_PATTERNS = (
    r"A[KS]IA[0-9A-Z]{16}",
    r"gh[oprsu]_\w{36,}",
    r"eyJ[\w-]++\.eyJ[\w-]++\.[\w-]++",
)

SPANS_TYPE = "array<struct<kind: string, start: int, end: int, score: double>>"
SPAN_FIELDS = {
    "kind": pa.string(),
    "start": pa.int32(),
    "end": pa.int32(),
    "score": pa.float64(),
}


def _digits(value: str) -> str:
    return re.sub("[^0-9]+", "", value)


def is_card_number(value: str) -> bool:
    """Return whether ``value`` has 13 to 19 digits that pass the Luhn check."""
    digits = _digits(value)[::-1]
    if not 13 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[1::2])
    return (sum(map(int, digits[::2])) + sum(doubled)) % 10 == 0


def is_iban(value: str) -> bool:
    """Return whether ``value`` is an IBAN that passes the ISO 7064 mod-97 check."""
    iban = value.replace(" ", "")
    digits = "".join(str(int(char, 36)) for char in iban[4:] + iban[:4])
    return 15 <= len(iban) <= 34 and int(digits) % 97 == 1


def _is_ipv4(value: str) -> bool:
    octets = (octet.lstrip("0") for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_ipv6(value: str) -> bool:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return len(re.findall(r"\w+", value)) > 2


def _is_social_security_number(value: str) -> bool:
    area, group, serial = map(int, value.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _looks_random(value: str) -> bool:
    return len(set(value)) >= 10 and 0 < len(_digits(value)) < len(value)


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of personal data.

    ``trigger`` is a much cheaper prefilter that every valid match of ``pattern`` contains. Matches
    rejected by ``is_valid`` are dropped, and their substrings are not retried. ``context`` lists
    the words that boost ``score``.
    """

    kind: str
    trigger: str
    pattern: str
    is_valid: Callable[[str], bool]
    score: float
    context: str

    def find(self, text: str) -> Iterator[tuple[str, int, int, float]]:
        for match in regex.finditer(self.pattern, text):
            if self.is_valid(match[0]):
                yield self.kind, *match.span(), self._score(text, *match.span())

    def _score(self, text: str, start: int, end: int) -> float:
        window = f"{text[max(0, start - CONTEXT_CHARS) : start]} {text[end : end + CONTEXT_CHARS]}"
        context_words = set(re.findall(r"[^\W\d_]+", window.lower()))
        bonus = CONTEXT_BONUS if context_words.intersection(self.context.split()) else 0
        penalty = CONTEXT_PENALTY if context_words & NEGATIVE_CONTEXT_WORDS else 0
        return round(min(1.0, self.score + bonus - penalty), 2)


_TEN_DIGITS = r"(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
_CARD_GROUPS = r"[0-9]{4}([ -])(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})"
_PRIVATE_KEY = r"[A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"

# Try country-specific lengths first so a match does not consume a trailing amount or bank code.
_IBAN_PATTERNS = (
    *(
        rf"(?:{'|'.join(countries.split())})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, countries in IBAN_COUNTRIES.items()
    ),
    r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?",
)

# (*SKIP) resumes the search after a run that failed to match. Starting later in the same run would
# also fail, so this avoids quadratic time on long runs without changing the matches.
RECOGNIZERS = (
    Recognizer(
        kind="email",
        trigger="@",
        pattern=r"[A-Za-z0-9._%+-]+(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        is_valid=bool,
        score=0.9,
        context="contact correo courriel email kontakt mail",
    ),
    Recognizer(
        kind="ip",
        trigger=r"[0-9]\.[0-9]+\.[0-9]",
        pattern=r"[0-9]+(*SKIP)\.[0-9]+\.[0-9]+\.[0-9]+",
        is_valid=_is_ipv4,
        score=0.7,
        context=HOST_CONTEXT_WORDS,
    ),
    Recognizer(
        kind="card",
        trigger=r"([0-9][ -]?){13}",
        pattern=r"[0-9](?:[ -]?[0-9])+",
        is_valid=is_card_number,
        score=0.8,
        context=CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        kind="phone",
        trigger=r"\+[0-9]",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        is_valid=lambda value: 9 <= len(_digits(value)) <= 15,
        score=0.7,
        context=PHONE_CONTEXT_WORDS,
    ),
    # The two greedy patterns above consume any adjacent number and then fail. These are bounded.
    Recognizer(
        kind="adjacent_card",
        trigger=r"([0-9][ -]?){14}",
        pattern=rf"(?<![\w.])(?:[0-9]{{15,16}}|{_CARD_GROUPS})(?!\w)",
        is_valid=is_card_number,
        score=0.6,
        context=CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        kind="adjacent_phone",
        trigger=r"\+[0-9]",
        pattern=rf"\+[0-9]{{1,3}}[ .-]?{_TEN_DIGITS}(?!\w)",
        is_valid=bool,
        score=0.6,
        context=PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        kind="iban",
        trigger=r"[A-Z]{2}[0-9]{2}",
        pattern=rf"\b(?=[A-Z]{{2}}[0-9])(?:{'|'.join(_IBAN_PATTERNS)})\b",
        is_valid=is_iban,
        score=0.9,
        context="account bank compte cuenta iban konto transfer",
    ),
    Recognizer(
        kind="ipv6",
        trigger=r":[0-9A-Fa-f]*:",
        pattern=r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?!\w|:[\w:])",
        is_valid=_is_ipv6,
        score=0.6,
        context=HOST_CONTEXT_WORDS,
    ),
    Recognizer(
        kind="local_phone",
        trigger=r"[0-9]{3}[ .-][0-9]{4}",
        pattern=rf"(?<![\w(-]){_TEN_DIGITS}(?![\w-])",
        is_valid=bool,
        score=0.4,
        context=PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        kind="secret",
        trigger=r"""([=:] *["']?|earer )[\w+/-]{20}""",
        pattern=r"""(?a)(?:[=:] *+["']?|[Bb]earer )\K(?!/)[\w+/-]{20,}(?:\.[\w+/-]{16,})*=*""",
        is_valid=_looks_random,
        score=0.4,
        context=SECRET_CONTEXT_WORDS,
    ),
    Recognizer(
        kind="ssn",
        trigger=r"[0-9]-[0-9]{2}-[0-9]",
        pattern=r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        is_valid=_is_social_security_number,
        score=0.5,
        context="security social ssn taxpayer",
    ),
    Recognizer(
        kind="access_token",
        trigger=r"A[KS]IA|gh[oprsu]_|\.eyJ",
        pattern=rf"(?a)(?<![\w-])(?:{'|'.join(TOKEN_PATTERNS)})(?!\w)",
        is_valid=_looks_random,
        score=0.7,
        context=SECRET_CONTEXT_WORDS,
    ),
    Recognizer(
        kind="private_key",
        trigger="PRIVATE KEY",
        pattern=rf"-----BEGIN {_PRIVATE_KEY}(?:[^-]++|-(?!----))++-----END {_PRIVATE_KEY}",
        is_valid=bool,
        score=0.9,
        context=SECRET_CONTEXT_WORDS,
    ),
)


def find_personal_data(
    docs: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return each row's ``doc_id`` and the ``spans`` that score at least ``threshold``.

    A span has ``kind``, ``start``, ``end`` (exclusive, in code points) and ``score``. Spans are
    ordered by kind, as in ``RECOGNIZERS``, and then by start; spans of different kinds may overlap.
    A null or empty text has none. Duplicate rows and rows with a null id are scanned as usual.
    Empty input returns no rows, and other columns are ignored.
    """

    @F.arrow_udf(SPANS_TYPE)
    def find_spans(texts: pa.Array) -> pa.Array:
        return pa.array(
            _detect_spans(texts, threshold), pa.list_(pa.struct(SPAN_FIELDS))
        )

    return select_id_and_text(docs).select("doc_id", find_spans("text").alias("spans"))


def redacted(text: Column, threshold: float = DEFAULT_THRESHOLD) -> Column:
    """Return ``text`` with each span replaced by its kind, e.g. ``[EMAIL]``. Nulls are preserved.

    Overlapping spans are merged and take the kind of the earliest, or of the longest on a tie.
    """

    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        spans_by_row = _detect_spans(texts, threshold)
        replacements = [
            _redact(texts[row].as_py(), spans)
            for row, spans in enumerate(spans_by_row)
            if spans
        ]
        has_spans = pa.array(map(bool, spans_by_row), pa.bool_())
        return pc.replace_with_mask(
            texts, has_spans, pa.array(replacements, texts.type)
        )

    return redact(text.cast("string"))


def _detect_spans(texts: pa.Array, threshold: float) -> list[list[tuple]]:
    spans_by_row = [[] for _ in range(len(texts))]
    for recognizer in RECOGNIZERS:
        has_trigger = pc.match_substring_regex(texts, recognizer.trigger)
        for row in pc.indices_nonzero(has_trigger).to_pylist():
            text = texts[row].as_py()
            spans = [span for span in recognizer.find(text) if span[-1] >= threshold]
            is_base = recognizer.kind in BASE_KINDS
            spans_by_row[row] += (
                spans
                if is_base
                else _drop_covered_spans(spans, spans_by_row[row], len(text))
            )
    return spans_by_row


def _drop_covered_spans(
    spans: list[tuple], existing_spans: list[tuple], text_length: int
) -> list[tuple]:
    """Return the ``spans`` that are not fully covered by ``existing_spans``."""
    is_covered = np.zeros(text_length, bool)
    for _, start, end, _ in existing_spans:
        is_covered[start:end] = True
    return [span for span in spans if not is_covered[span[1] : span[2]].all()]


def _redact(text: str, spans: list[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
