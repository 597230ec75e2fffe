"""Generate deterministic, keyed surrogates that preserve an entity's type and format."""

import hmac
import ipaddress
import re
import string
import unicodedata
from functools import cache
from random import Random

from sales_margin.llm.entities import (
    GROUPED_KINDS,
    KEY_PREFIX,
    STREET_WORDS,
    iban_remainder,
    luhn_remainder,
)
from sales_margin.llm.person_names import (
    FEMALE,
    GENDERED_ENDINGS,
    GIVEN_NAMES,
    MALE,
    SURNAME,
)

# Later attempts lengthen the surrogate, so collisions resolve even in a small value space.
MAX_FORMAT_PRESERVING_ATTEMPTS = 4

# Per script: vowels, consonants, and typical female and male given name suffixes.
_SCRIPTS = {
    "LATIN": ("aeiou", "bcdfghjklmnprstvwz", "a", "o"),
    "CYRILLIC": ("аеиоуыэюя", "бвгджзклмнпрстфхчш", "а", "он"),
    "GREEK": ("αεηιουω", "βγδζθκλμνξπρτφχ", "α", "ος"),
}
_HEX_DIGITS = "0123456789abcdef"
# Reserved for documentation by RFC 2606 and RFC 3849, so these surrogates are never real addresses.
_RESERVED_DOMAIN_TLDS = ("com", "net", "org")
_RESERVED_IPV6 = 0x20010DB8 << 96


def generate_surrogate(key: bytes, kind: str, value: str, attempt: int = 0) -> str:
    """Return the surrogate for an entity. Each attempt generates an independent candidate."""
    rng = _keyed_rng(key, kind, value, attempt)
    padding = max(attempt - MAX_FORMAT_PRESERVING_ATTEMPTS + 1, 0)
    if kind in (FEMALE, MALE):
        if value.title() in GIVEN_NAMES and not attempt:
            return _permute_given_name(key, value.title()).lower()
        script_spec = _SCRIPTS.get(_get_script(value[0]), ("",) * 4)
        stem = _randomize_characters(value + value[0] * padding, rng).rstrip(
            script_spec[0]
        )
        return stem + script_spec[2 if kind == FEMALE else 3]
    if kind == SURNAME:
        suffixes = (ending for ending in GENDERED_ENDINGS if value[3:].endswith(ending))
        suffix = next(suffixes, "")
        return (
            _randomize_characters(value.removesuffix(suffix) + value[0] * padding, rng)
            + suffix
        )
    if kind == "email":
        local_part, _, domain = value.rpartition("@")
        host, *_, tld = domain.split(".")
        host = _randomize_characters(host, _keyed_rng(key, "domain", domain, 0))
        tld = tld if tld in _RESERVED_DOMAIN_TLDS else _RESERVED_DOMAIN_TLDS[0]
        return f"{_randomize_characters(local_part + '0' * padding, rng)}@{host}.example.{tld}"
    if kind == "ipv4":
        octets = value.split(".") + ["0"] * (
            padding // MAX_FORMAT_PRESERVING_ATTEMPTS**2
        )
        octet_ranges = {1: (1, 10), 2: (10, 100), 3: (100, 256)}
        return ".".join(
            str(
                rng.randrange(256)
                if padding
                else rng.randrange(*octet_ranges[len(octet)])
            )
            for octet in octets
        )
    if kind == "ipv6":
        return str(ipaddress.IPv6Address(_RESERVED_IPV6 | rng.getrandbits(96)))
    if kind == "secret":
        return _generate_secret(value + "0" * padding, rng)
    if kind == "address":
        return _generate_address(
            re.sub("(?=[0-9])", "0" * padding, value, count=1), rng
        )
    return _generate_number(
        kind, value, _randomize_characters(value + "0" * padding, rng)
    )


def match_mention_format(mention: str, kind: str, surrogate: str) -> str:
    """Format the surrogate with the separators and letter case of the original mention."""
    if kind in GROUPED_KINDS:
        chars = iter(surrogate)
        return "".join(
            [next(chars) if char.isalnum() else char for char in mention] + list(chars)
        )
    if kind == "secret":
        return surrogate
    if kind == "address":
        is_upper = (char.isupper() for char in mention if char.isalpha())
        return "".join(
            char.upper() if char.isalpha() and next(is_upper, False) else char
            for char in surrogate
        )
    if mention.isupper():
        return surrogate.upper()
    return surrogate.title() if kind in (FEMALE, MALE, SURNAME) else surrogate


def _keyed_rng(key: bytes, *seed_parts: object) -> Random:
    return Random(hmac.digest(key, "\0".join(map(str, seed_parts)).encode(), "sha256"))


def _permute_given_name(key: bytes, name: str) -> str:
    """Map names one-to-one within their gender and script using a keyed cyclic permutation."""
    _, names = GIVEN_NAMES[name]
    shuffled_names = _keyed_rng(key, "names", names[0]).sample(names, len(names))
    return shuffled_names[shuffled_names.index(name) - 1]


def _generate_number(kind: str, value: str, candidate: str) -> str:
    """Restore a card or IBAN prefix on the candidate and preserve its checksum validity."""
    if kind == "card":
        body = value[0] + candidate[1:-1]
        return body + str((luhn_remainder(value) - luhn_remainder(body + "0")) % 10)
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(value[:2] + '00' + candidate[4:]):02}{candidate[4:]}"
    return candidate


def _generate_address(value: str, rng: Random) -> str:
    """Randomize the street name and house number, preserving the street type."""
    parts = re.split(f"({STREET_WORDS})", value)
    parts[::2] = [_randomize_characters(part, rng) for part in parts[::2]]
    return re.sub(r"\b0", rng.choice("123456789"), "".join(parts))


def _generate_secret(value: str, rng: Random) -> str:
    prefix = re.match(f"(?:{KEY_PREFIX})?", value)[0]
    body = value.removeprefix(prefix)
    for digits in (string.digits, _HEX_DIGITS, _HEX_DIGITS.upper()):
        if not body.strip(digits):
            return prefix + "".join(rng.choices(digits, k=len(body)))
    # Unlike a name, a secret must not leak its vowel positions or original symbols.
    charsets = (string.ascii_lowercase, string.ascii_uppercase, "!#$%*?^~")
    random_chars = (
        next((rng.choice(charset) for charset in charsets if char in charset), None)
        or _randomize_characters(char, rng)
        for char in body
    )
    return prefix + "".join(random_chars)


def _randomize_characters(value: str, rng: Random) -> str:
    """Replace each digit or letter with a random one of the same script and character class."""
    return "".join(rng.choice(_same_class_characters(char)) for char in value)


@cache
def _same_class_characters(character: str) -> str:
    if character in string.digits:
        return string.digits
    if not character.isalnum():
        return character
    script = _get_script(character)
    if script in _SCRIPTS:
        vowels, consonants, *_ = _SCRIPTS[script]
        is_vowel = unicodedata.normalize("NFD", character.lower())[0] in vowels
        letters = vowels if is_vowel else consonants
        return letters.upper() if character.isupper() else letters
    block_start = ord(character) & ~0x7F
    category = unicodedata.category(character)
    block = map(chr, range(block_start, block_start + 0x80))
    return "".join(
        char
        for char in block
        if (_get_script(char), unicodedata.category(char)) == (script, category)
    )


def _get_script(character: str) -> str:
    return unicodedata.name(character, "").partition(" ")[0]
