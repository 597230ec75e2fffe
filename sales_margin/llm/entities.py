"""Detect personally identifiable information (PII) and credentials in text."""

import ipaddress
from typing import NamedTuple

import regex

from sales_margin.llm.person_names import (
    ABBREVIATED_TITLES,
    GIVEN_NAMES,
    INTRODUCTIONS,
    PARTICLES,
    SURNAME,
    TITLES,
)

# Prefixes of well-known access key formats.
KEY_PREFIX = (
    r"AKIA|ASIA|AIza|gh[opsur]_|github_pat_|xox[abprs]-|[sr]k_(?:live|test)_|sk-|eyJ"
)

# Entity kinds whose values are compared with separators removed.
GROUPED_KINDS = ("phone", "card", "ssn", "iban")

_SECRET_NAME = r"(?i:pass(?:word|wd|phrase)|pwd|secret|token|(?:api|access|secret|private)[_-]?key)"
# Colons also occur in prose, so treat one as an assignment only if the value contains a digit.
_ASSIGNMENT_OPERATOR = r"(?:=|:(?=[ \t]*\S{0,64}[0-9]))"
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_NAME_WORD = (
    r"\p{Lu}[\p{L}\p{M}]{0,30}(?:['’-]\p{Lu}[\p{L}\p{M}]{0,30})?(?<=[\p{Ll}\p{M}])\b"
)
_NAME_PART = rf"(?:(?:{PARTICLES}) )?(?<word>{_NAME_WORD})"
_GIVEN, _TITLE, _ABBREVIATED = map("|".join, (GIVEN_NAMES, TITLES, ABBREVIATED_TITLES))

# Street types. Ambiguous ones, such as Platz and Plaza, are excluded.
_ENGLISH_STREET = "Street|St|Avenue|Ave|Road|Rd|Boulevard|Blvd|Lane|Terrace"
_GERMAN_STREET = r"straße|strasse|str\.|gasse|allee"
_FRENCH_STREET = "[Rr]ue|avenue|boulevard|impasse|chemin"
_SPANISH_STREET = "[Cc]alle|[Aa]venida|Paseo"
_PARTICLE = "de|del|des|du|la|las|los"
_STREET_NAME = rf"(?: (?:{_PARTICLE})){{0,2}}(?: {_NAME_WORD}){{1,3}}"
# Limit to three digits to avoid matching years as house numbers.
_HOUSE_NUMBER = r"[0-9]{1,3}[a-z]?\b(?![.,][0-9])"
# Non-identifying parts of an address: street types and particles.
STREET_WORDS = rf"(?:{_GERMAN_STREET})(?= [0-9])|\b(?:{_FRENCH_STREET}|{_SPANISH_STREET}|{_PARTICLE})\b"

# Capture group 1 is the span to replace. Earlier patterns take precedence when matches overlap.
_PATTERNS = [
    (kind, regex.compile(pattern))
    for kind, pattern in (
        ("secret", r"PRIVATE KEY-----\s+([A-Za-z0-9+/=\s]{16,}+)-----END"),
        (
            "secret",
            rf"""{_SECRET_NAME}["']?[ \t]*[=:][ \t]*["']([^"'\r\n]{{4,}}+)["']""",
        ),
        (
            "secret",
            rf"""{_SECRET_NAME}[ \t]*{_ASSIGNMENT_OPERATOR}[ \t]*([^\s"',;&]{{6,}})(?<!\.)""",
        ),
        ("secret", r"://[^\s/:@]{1,64}:([^\s/@]{1,128})@"),
        ("secret", r"\bBearer ([\w.~+/-]{20,})(?<!\.)"),
        ("secret", r"\b(A[KS]IA[A-Z0-9]{16})\b"),
        (
            "secret",
            rf"\b(?!A[KS]IA)((?:{KEY_PREFIX})[A-Za-z0-9_-]{{16,}}(?:\.[\w-]{{8,}}){{0,2}})",
        ),
        ("email", r"\b(\w[\w.%+-]{0,63}+@(?:[\w-]{1,63}+\.){1,8}\p{L}{2,24})"),
        ("iban", r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b"),
        (
            "card",
            r"(?<![\w+]|[0-9]\.)([0-9]{13,19}|[0-9]{4}([ -])[0-9]{4}\2[0-9]{4}\2[0-9]{4})\b",
        ),
        ("card", r"\b([0-9]{4}([ -])[0-9]{6}\2[0-9]{4,5})\b"),
        (
            "ipv6",
            r"(?<![\w:])((?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4})(?![\w:]|\.[0-9])",
        ),
        ("ipv4", rf"(?<!\w|[0-9]\.)({_OCTET}(?:\.{_OCTET}){{3}})(?!\w|\.[0-9])"),
        (
            "address",
            rf"\b([0-9]{{1,5}}(?: {_NAME_WORD}){{1,3}}) (?:{_ENGLISH_STREET})\b",
        ),
        ("ssn", r"(?<![\w-])([0-9]{3}-[0-9]{2}-[0-9]{4})(?![\w-])"),
        ("phone", r"((?:\([0-9]{3}\) ?|\b[0-9]{3}[.-])[0-9]{3}[ .-][0-9]{4})\b"),
        ("phone", r"(?<!\w)\+(?:[17]|[0-9]{2})((?:[ .()-]{0,2}[0-9]){7,12})\b"),
        (
            "address",
            rf"\b(\p{{Lu}}\p{{Ll}}{{2,30}}(?:{_GERMAN_STREET}) {_HOUSE_NUMBER})",
        ),
        ("address", rf"\b([0-9]{{1,3}},? (?:{_FRENCH_STREET}){_STREET_NAME})"),
        ("address", rf"\b((?:{_SPANISH_STREET}){_STREET_NAME},? {_HOUSE_NUMBER})"),
    )
]
_FULL_NAME = regex.compile(
    rf"\b(?:(?:(?<cue>{_ABBREVIATED})\.|(?<cue>{_TITLE}|{INTRODUCTIONS})) (?!(?:{_TITLE})\b)"
    rf"{_NAME_PART}(?: {_NAME_PART})?"
    rf"|(?:(?<word>{_GIVEN}) ){{1,3}}(?:\p{{Lu}}\. )?{_NAME_PART})"
)
_CAPITALIZED = regex.compile(r"\b\p{Lu}[\p{L}\p{M}]*+(?:['’-]\p{Lu}[\p{L}\p{M}]++)?")

# Matches every text that contains an entity, using only syntax a linear-time regex engine supports.
PREFILTER_PATTERN = "|".join(
    [
        rf"""{_SECRET_NAME}["']?[ \t]*[=:]""",
        rf"@|Bearer |PRIVATE KEY|{KEY_PREFIX}",
        r"[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}",
        r"[0-9](?:[ .()-]{0,2}[0-9]){6}",
        r"[0-9](?:\.[0-9]+){3}|:[0-9A-Fa-f]{0,4}:",
        rf"[0-9](?: \S+){{1,3}} (?:{_ENGLISH_STREET})\b",
        rf"(?:{_GERMAN_STREET}) [0-9]|[0-9],? (?:{_FRENCH_STREET}) |(?:{_SPANISH_STREET}) ",
        rf"(?:{_GIVEN}|{_TITLE}|{INTRODUCTIONS})\.? (?:(?:{PARTICLES}) )?\p{{Lu}}",
    ]
)


class Mention(NamedTuple):
    """An entity mention: its span in code points, its kind and its normalized value."""

    start: int
    stop: int
    kind: str
    value: str


def find_mentions(text: str) -> list[Mention]:
    """Return the non-overlapping entity mentions in a text, sorted by position.

    Person names are detected by a title, a cue such as "my name is", or a known given name before a
    surname. Each part of a detected name is then also matched elsewhere in the text, including on
    its own or in uppercase.
    """
    candidates = [
        (*match.span(1), kind)
        for kind, pattern in _PATTERNS
        for match in pattern.finditer(text)
    ]
    if name_kinds := _classify_name_parts(text):
        words = ((match, match[0].lower()) for match in _CAPITALIZED.finditer(text))
        candidates += [
            (*match.span(), name_kinds[word])
            for match, word in words
            if word in name_kinds
        ]
    covered, mentions = bytearray(len(text)), []
    for start, stop, kind in candidates:
        if covered.find(1, start, stop) < 0 and (
            value := _normalize_entity(kind, text[start:stop])
        ):
            covered[start:stop] = b"\x01" * (stop - start)
            mentions.append(Mention(start, stop, kind, value))
    return sorted(mentions)


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 if the card's check digit is valid."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10


def iban_remainder(iban: str) -> int:
    """Return the IBAN checksum modulo 97, which is 1 if the check digits are valid."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _classify_name_parts(text: str) -> dict[str, str]:
    """Map each lowercased word of the person names in the text to its entity kind."""
    kinds = {}
    for match in _FULL_NAME.finditer(text):
        words = match.captures("word")
        if match["cue"] or len(set(words)) > 1:
            for word in words:
                title_kind = TITLES.get(match["cue"]) if word != words[-1] else None
                kind = (
                    GIVEN_NAMES[word][0]
                    if word in GIVEN_NAMES
                    else title_kind or SURNAME
                )
                kinds.setdefault(word.lower(), kind)
    return kinds


def _normalize_entity(kind: str, raw_value: str) -> str | None:
    """Return the canonical form of an entity, or None if the match fails validation."""
    if kind == "secret":
        return raw_value
    if kind == "ipv6":
        try:
            address = ipaddress.IPv6Address(raw_value)
        except ValueError:
            return None
        return (
            str(address)
            if len(raw_value) > 6 and regex.search("[0-9]", raw_value)
            else None
        )
    if kind not in GROUPED_KINDS:
        return raw_value.lower()
    stripped = "".join(filter(str.isalnum, raw_value))
    # Skip validation for 16-digit numbers: a mistyped one still exposes most of the card.
    if (
        kind == "card"
        and len(stripped) != 16
        and (luhn_remainder(stripped) or stripped[0] not in "23456")
    ):
        return None
    return None if kind == "iban" and iban_remainder(stripped) != 1 else stripped
