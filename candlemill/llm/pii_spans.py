"""PII span extraction: rule-based base spans, candidate generation and candidate features."""

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")
# Obfuscated or internationalized email addresses, local phone numbers, card and bank numbers without a valid
# checksum, identity numbers, other network addresses, and keys or tokens.
ADDED_KINDS = ("mailbox", "telephone", "account", "identity", "host", "secret")
KINDS = BASE_KINDS + ADDED_KINDS

CONTEXT_CHARACTERS = 40
# Words that indicate which kind of value follows. The "impersonal" cues indicate that it is not PII.
CUE_WORDS = {
    "mailbox": "mail email e-mail contact write reach",
    "telephone": "phone tel telephone telefon téléphone teléfono mobile cell fax call dial whatsapp",
    "account": "card visa mastercard amex account iban bank debit credit konto carte tarjeta",
    "identity": "ssn social security passport taxpayer tin insurance",
    "host": "ip ipv6 host address mac client login",
    "secret": "token key secret password passwd apikey bearer auth credential",
    "impersonal": """order invoice isbn version release build commit checksum sha md5 hash digest serial sku part
        total price page pages date dated timestamp ref item model issue ticket tracking doi uuid file score""",
}


class Span(NamedTuple):
    """A range of code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def span_order(span: Span) -> tuple[int, int, int]:
    return span.start, KINDS.index(span.kind), span.end


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _digits(value: str) -> str:
    return "".join(_DIGIT_RUN_PATTERN.findall(value))


def _is_card(value: str) -> bool:
    return 14 <= len(digits := _digits(value)) <= 19 and passes_luhn(digits)


def _is_octet(part: str) -> bool:
    return len(significant := part.lstrip("0")) <= 3 and int(significant or "0") <= 255


_DIGIT_RUN_PATTERN = re.compile("[0-9]+")
_WORD_PATTERN = re.compile(r"[^\W_]+(?:-[^\W_]+)?")
_DATE_PATTERN = re.compile(
    r"(?:19|20)\d\d([-./ ])[01]?\d\1[0-3]?\d\b|[0-3]?\d([-./ ])[0-3]?\d\2(?:19|20)\d\d\b"
)
_YEARS_PATTERN = re.compile(r"(?:(?:1[5-9]|20)\d\d\W*)+")
_GROUP_BEFORE = re.compile(r"(?:\d[^\w\s]|\b\w{0,3}\d )\Z")
_GROUP_AFTER = re.compile(r"[^\w\s]\d| \d{1,4}\b")
_CUE_SETS = [frozenset(words.split()) for words in CUE_WORDS.values()]

# Per kind: (required character, pattern, validator). The patterns consume a long run in a single pass, because
# retrying from each character would take quadratic time. The email pattern therefore also matches runs with
# no domain, which its validator rejects.
_BASE_RULES = {
    "email": (
        "@",
        r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?",
        lambda value: "@" in value,
    ),
    "ip": (
        ".",
        r"[0-9](?<![0-9].)[0-9]*+(?:\.[0-9]++){3}",
        lambda value: all(map(_is_octet, value.split("."))),
    ),
    "card": ("", r"[0-9](?:[ -]?[0-9])++", _is_card),
    "phone": (
        "+",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(_digits(value)) <= 15,
    ),
}

_AT = r"(?: ?@ ?| ?[\[({]at[\])}] ?| at )"
_DOT = r"(?:\.| ?[\[({](?:dot|\.)[\])}] ?| dot )"
_LOCAL_PART = r"[\w.%+-]{1,64}+(?: dot \w{1,64}+){0,3}"
_PASSWORD = r"""(?=\S{0,63}[0-9])[^\s"']{1,63}[^\s"'.,;!)]"""
# Per kind: a prefilter that the text must match, and deliberately permissive patterns. If a pattern has a
# capture group, that group is the candidate.
_GENERATORS = {
    "mailbox": (
        r"@|[\[({](?:at|AT)[\])}]| (?:dot|DOT) ",
        [
            rf"(?i)(?<![\w.%+-]){_LOCAL_PART}{_AT}[\w-]{{1,63}}+(?:{_DOT}[\w-]{{1,63}}+){{1,6}}"
        ],
    ),
    "telephone": (
        "[0-9]{2}",
        [
            r"(?<![\w+])\+?\(?[0-9]{1,12}\)?(?:[ ./-]\(?[0-9]{2,8}\)?){0,5}(?<=[0-9])(?!\w)"
        ],
    ),
    "account": (
        "[0-9]{2}",
        [
            r"(?<![0-9])[0-9]{8,19}(?![0-9])",
            r"\b[0-9]{4}(?:[ .-][0-9]{3,6}){2,3}\b",
            r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b",
        ],
    ),
    "identity": (
        "[0-9]{2}",
        [
            r"\b[0-9]{2,4}[ -][0-9]{2}[ -][0-9]{2,4}\b",
            r"\b[A-Z]{1,2}[0-9]{6,9}[A-Z]?\b",
        ],
    ),
    "host": (
        "[0-9]",
        [
            r"(?i)(?<![\w:])[0-9a-f]{1,4}(?::{1,2}[0-9a-f]{1,4}){2,7}(?![\w:])",
            rf"\b[0-9]{{1,3}}(?:{_DOT}[0-9]{{1,3}}){{3}}\b",
        ],
    ),
    "secret": (
        "[0-9]",
        [
            r"(?<![\w+/-])(?=[A-Za-z_+/-]{0,200}+[0-9])[A-Za-z0-9_+/-]{16,}+={0,2}",
            rf"(?i:{'|'.join(CUE_WORDS['secret'].split())})(?: is |: ?| ?= ?)[\"']?({_PASSWORD})",
        ],
    ),
}
_MIN_CANDIDATE_LENGTH = 7

# A text that does not match this pattern cannot contain a span of any kind.
PREFILTER_PATTERN = "|".join(
    dict.fromkeys(prefilter for prefilter, _ in _GENERATORS.values())
)


def base_spans(text: str) -> list[Span]:
    """Find email addresses, IPv4 addresses, Luhn-valid card numbers and international phone numbers.

    Each kind is matched left to right without overlap. A match that fails validation is not retried as a shorter one.
    """
    spans = [
        Span(kind, *match.span())
        for kind, (required_char, pattern, is_valid) in _BASE_RULES.items()
        if required_char in text
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=span_order)


def candidate_spans(text: str) -> Iterator[Span]:
    """Yield the candidate spans from each generator. Spans from different patterns often overlap."""
    for kind, (prefilter, patterns) in _GENERATORS.items():
        if re.search(prefilter, text):
            offsets = {
                match.span(match.lastindex or 0)
                for pattern in patterns
                for match in re.finditer(pattern, text)
            }
            yield from (
                Span(kind, start, end)
                for start, end in sorted(offsets)
                if end - start >= _MIN_CANDIDATE_LENGTH
            )


def extract_span_features(text: str, span: Span) -> list[float]:
    """Build a candidate's feature vector from its kind, format and context."""
    before = text[max(span.start - CONTEXT_CHARACTERS, 0) : span.start]
    after = text[span.end : span.end + CONTEXT_CHARACTERS]
    kind_one_hot = [span.kind == kind for kind in ADDED_KINDS]
    return list(
        map(
            float,
            kind_one_hot
            + _format_features(text[span.start : span.end])
            + _context_features(before, after, span.kind),
        )
    )


def _format_features(value: str) -> list:
    digit_runs = _DIGIT_RUN_PATTERN.findall(value) or [""]
    char_counts = Counter(value)
    digits = "".join(digit_runs)
    return [
        len(value),
        len(digits),
        len(digit_runs),
        len(digit_runs[0]),
        len(digit_runs[-1]),
        max(map(len, digit_runs)),
        sum(count for char, count in char_counts.items() if char.isupper())
        / len(value),
        sum(count for char, count in char_counts.items() if char.islower())
        / len(value),
        sum(char_counts[char] for char in "0123456789abcdef") / len(value),
        -sum(count * math.log2(count / len(value)) for count in char_counts.values())
        / len(value),
        *(char_counts[char] for char in " .-/:_(@["),
        value.count("dot") + value.count("DOT"),
        value[0] == "+",
        digits[:1] == "0",
        passes_luhn(digits),
        bool(_DATE_PATTERN.match(value)),
        bool(_YEARS_PATTERN.fullmatch(value)),
        all(map(_is_octet, digit_runs)),
        value[-2:].isalpha(),
    ]


def _context_features(before: str, after: str, kind: str) -> list:
    words = _WORD_PATTERN.findall(before.lower())[::-1]
    cue_positions = (
        [i for i, word in enumerate(words) if word in cues] for cues in _CUE_SETS
    )
    distances = [
        min(positions, default=CONTEXT_CHARACTERS) for positions in cue_positions
    ]
    return [
        distances[ADDED_KINDS.index(kind)],
        min(distances[:-1]),
        distances[-1],
        before[-1:].isalnum() or after[:1].isalnum(),
        bool(_GROUP_BEFORE.search(before) or _GROUP_AFTER.match(after)),
        before.endswith(("$", "€", "£", "#", "/")),
        before.endswith(('"', "'")),
        before.rstrip(" \"'").endswith(("=", ":")),
    ]
