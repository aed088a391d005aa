"""Detect personal identifiers (PII) in text and generate format-preserving surrogate values."""

import string
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from random import Random

import regex

_OCTET = "(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_HEXTET = "[0-9A-Fa-f]{1,4}"
_COUNTRY_CODE = r"\+(?:[17]|[0-9]{2,3}(?=[ .(-])|[0-9]{2})[ .-]?"

# Unix timestamps in milliseconds or nanoseconds, 2001 to 2033. Card numbers starting with 1 always have 15 digits.
_UNIX_TIME = r"1[0-9]{12}(?:[0-9]{6})?\b"

# Each named group captures only the identifying part, so top-level domains and country codes are preserved.
_EMAIL = r"(?<![\w.%+-])(?P<email>[\w.%+-]++@[\w-]+(?:\.[\w-]+)*)\.\p{L}{2,}"
_CREDENTIAL_LABEL = r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
_CREDENTIAL = _CREDENTIAL_LABEL + r"""\K(?P<credential>[^\s"',;&<>()]{7,}[\w+/=-])"""
_NUMERIC_PATTERNS = (
    r"(?P<iban>[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?)",
    rf"(?P<ipv6>(?:{_HEXTET}:){{7}}{_HEXTET}|(?=[23fF]\w{{3}}:)(?:{_HEXTET}:){{1,6}}(?::{_HEXTET}){{1,6}})",
    rf"(?<![0-9]\.)(?P<ipv4>(?:{_OCTET}\.){{3}}{_OCTET})(?!\.[0-9])",
    r"(?P<ssn>[0-9]{3}-[0-9]{2}-[0-9]{4})",
    rf"(?<![0-9][.,])(?!{_UNIX_TIME})(?P<card>[0-9]{{13,19}})",
    r"(?<![0-9][.,])(?P<card>[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})",
    rf"(?:{_COUNTRY_CODE})?(?P<phone>(?:\([0-9]{{3}}\) ?|[0-9]{{3}}[ .-])[0-9]{{3}}[ .-][0-9]{{4}})",
    rf"{_COUNTRY_CODE}(?P<phone>\(?[0-9](?:\)?[ .-]?[0-9]){{6,11}})",
    r"(?<![0-9][ .,-])0(?P<phone>[0-9](?:[ .][0-9]{2}){4}|[0-9]{2,4}[ /-][0-9]{3,4} ?[0-9]{4})",
)
_IDENTIFIER_RE = regex.compile(
    rf"{_EMAIL}|{_CREDENTIAL}|(?<!\w)(?:{'|'.join(_NUMERIC_PATTERNS)})(?!\w)"
)

# Cheap prefilter: every line that contains an identifier matches this pattern.
IDENTIFIER_HINT = "[0-9@:=]"
_HINT_RE = regex.compile(IDENTIFIER_HINT)

# Kinds whose punctuation is part of the value. For all other kinds it is only formatting.
_PUNCTUATED_KINDS = ("email", "credential", "ipv4", "ipv6")

# Each character in a shape represents any character of its alphabet. This one represents a hexadecimal letter.
_HEX_PLACEHOLDER = "f"

# Code point range size used to approximate a script's Unicode block.
_UNICODE_BLOCK_SIZE = 128

# Layout placeholders for one character of the value, unchanged and uppercased respectively.
_SLOT, _UPPER_SLOT = "#", "^"

# Capitalisation layouts that apply to words of any length.
ALL_CAPITALS = _UPPER_SLOT
FIRST_CAPITAL = _UPPER_SLOT + _SLOT

# After this many consecutive collisions a format's value space is nearly exhausted, so the format is widened.
_DRAWS_PER_WIDTH = 16


def _get_alphabet(character: str) -> str:
    """Return the letters, marks or digits of the same script, case and block. Other characters map to themselves."""

    def classify(char: str) -> tuple[str, str]:
        return unicodedata.category(char), unicodedata.name(char, "").partition(" ")[0]

    if character.isascii():
        return next(
            (
                alphabet
                for alphabet in (string.digits, string.ascii_lowercase)
                if character in alphabet
            ),
            character,
        )
    char_class = classify(character)
    block_start = ord(character) // _UNICODE_BLOCK_SIZE * _UNICODE_BLOCK_SIZE
    if char_class[0][0] not in "LMN":
        return character
    alphabet = (
        char
        for char in map(chr, range(block_start, block_start + _UNICODE_BLOCK_SIZE))
        if classify(char) == char_class
    )
    return (
        "".join(char for char in alphabet if char.upper().lower() == char) or character
    )


@dataclass(frozen=True)
class Identifier:
    """One occurrence of an identifier, split into its normalised `value` and its original formatting (`layout`)."""

    kind: str
    start: int
    end: int
    value: str
    layout: str

    @property
    def shape(self) -> str:
        """The value with each letter and digit replaced by its alphabet's placeholder. IBANs keep the country code."""
        shape = "".join(_get_alphabet(character)[0] for character in self.value)
        if not self.value.strip(f"{string.hexdigits}:"):
            shape = shape.replace("a", _HEX_PLACEHOLDER)
        return self.value[:2].upper() + shape[2:] if self.kind == "iban" else shape


def _parse_identifier(match: "regex.Match", offset: int) -> Identifier:
    kind, value, slots = match.lastgroup, "", ""
    for character in match[kind]:
        if kind in _PUNCTUATED_KINDS or character.isalnum():
            value += character.lower()[0]
            slots += _UPPER_SLOT if character.isupper() else _SLOT
        else:
            slots += character
    layout = (
        match.string[match.start() : match.start(kind)]
        + slots
        + match.string[match.end(kind) : match.end()]
    )
    return Identifier(kind, offset + match.start(), offset + match.end(), value, layout)


def find_identifiers(text: str) -> Iterator[Identifier]:
    """Yield email and IP addresses, credentials, IBANs, SSNs, and phone and card numbers in order of appearance."""
    offset = 0
    for line in text.split("\n"):
        if _HINT_RE.search(line):
            yield from (
                _parse_identifier(match, offset)
                for match in _IDENTIFIER_RE.finditer(line)
            )
        offset += len(line) + 1


def _fix_luhn_check_digit(number: str) -> str:
    weighted_digits = (
        int(digit) * (2 - position % 2)
        for position, digit in enumerate(reversed(number[:-1]))
    )
    return number[:-1] + str(
        -sum(sum(divmod(value, 10)) for value in weighted_digits) % 10
    )


def _fix_iban_check_digits(account: str) -> str:
    rearranged = "".join(
        str(int(character, 36)) for character in f"{account[4:]}{account[:2]}00"
    )
    return f"{account[:2]}{98 - int(rearranged) % 97:02d}{account[4:]}".lower()


def draw_value(kind: str, shape: str, attempt: int, random: Random) -> str:
    """Generate a random value of the given kind and shape, with valid check digits."""
    extra_width = attempt // _DRAWS_PER_WIDTH
    if kind == "ipv4":
        octet_ranges = (
            {1: (1, 10), 2: (10, 100), 3: (100, 256)}[len(octet)]
            for octet in shape.split(".")
        )
        return ".".join(
            str(random.randrange(low, 256 * extra_width or high))
            for low, high in octet_ranges
        )
    alphabets = (
        "abcdef" if char == _HEX_PLACEHOLDER else _get_alphabet(char)
        for char in shape + "0" * extra_width
    )
    value = "".join(map(random.choice, alphabets))
    return {"card": _fix_luhn_check_digit, "iban": _fix_iban_check_digits}.get(
        kind, str
    )(value)


def lay_out(value: str, layout: str) -> str:
    """Format a value using the given layout. Any extra characters of a widened value go into the last slot."""
    num_slots = layout.count(_SLOT) + layout.count(_UPPER_SLOT)
    parts = iter([*value[: num_slots - 1], value[num_slots - 1 :]])
    formatters = {_SLOT: str, _UPPER_SLOT: str.upper}
    return "".join(
        formatters[char](next(parts)) if char in formatters else char for char in layout
    )
