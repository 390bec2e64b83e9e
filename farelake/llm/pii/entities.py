"""Detect PII and credentials in a single text using regex patterns, checksums, titles and known given names."""

import ipaddress
import re
import unicodedata
from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

import regex

from farelake.llm.pii import names, streets

SECRET = "secret"
EMAIL = "email"
IBAN = "iban"
IPV6 = "ipv6"
IPV4 = "ipv4"
CARD = "card"
SSN = "ssn"
PHONE = "phone"
STREET = "street_address"
NON_PII_ADDRESSES = {"0.0.0.0", "127.0.0.1", "255.255.255.0", "255.255.255.255"}
OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
ASSIGNED_SECRET = r"""(?i)(?:token|secret|passw(?:or)?d|(?:api|access)[_-]?key)["']? ?[:=] ?["']?([\w/+-]{8,})"""
CAPITALISED = regex.compile(
    r"\b(?:\p{Lu}['’])?\p{Lu}[\p{L}\p{M}]++(?:-\p{Lu}[\p{L}\p{M}]++){0,3}+\b"
)
HAN_NAME = regex.compile(
    rf"([{names.HAN_CHARACTERS[names.FAMILY]}])(\p{{Han}}{{0,2}}?)({'|'.join(names.HAN_TITLES)})"
)


class Mention(NamedTuple):
    """An entity's span, in code points. Mentions with the same ``kind`` and ``value`` refer to the same entity."""

    start: int
    end: int
    kind: str
    value: str


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum remainder, which is 0 for a valid card number."""
    return (
        sum(
            sum(divmod(int(digit) << (i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
    )


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum remainder, which is 1 for a valid IBAN."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _normalise_alphanumeric(spelling: str) -> str:
    """Lower-case the text, keep only letters and digits, and convert digits of any script to ASCII."""
    return "".join(
        str(unicodedata.decimal(char, char))
        for char in spelling.lower()
        if char.isalnum()
    )


def _parse_card(spelling: str) -> str | None:
    digits = _normalise_alphanumeric(spelling)
    is_plausible = len(set(digits)) > 1 and (len(digits) == 16 or digits[0] in "3456")
    return digits if is_plausible and luhn_remainder(digits) == 0 else None


def _parse_iban(spelling: str) -> str | None:
    return (
        _normalise_alphanumeric(spelling)
        if iban_remainder(_normalise_alphanumeric(spelling)) == 1
        else None
    )


def _parse_ipv4(spelling: str) -> str | None:
    address = ".".join(str(int(octet)) for octet in spelling.split("."))
    return None if address in NON_PII_ADDRESSES else address


def _parse_ipv6(spelling: str) -> str | None:
    try:
        return ipaddress.IPv6Address(spelling).compressed
    except ValueError:
        return None


def _parse_phone(spelling: str) -> str | None:
    return (
        _normalise_alphanumeric(spelling)
        if 7 <= len(_normalise_alphanumeric(spelling)) <= 14
        else None
    )


def _parse_secret(spelling: str) -> str | None:
    return spelling if any(map(str.isdecimal, spelling)) else None


# (kind, pattern, parser) triples. The parser returns the entity's value, or None for a false positive. Only the
# capture group is replaced, which preserves key prefixes and country codes. Earlier patterns take precedence.
PATTERNS: list[tuple[str, re.Pattern, Callable[[str], str | None]]] = [
    (kind, re.compile(pattern), parser)
    for kind, pattern, parser in [
        (SECRET, r"\b(?:AKIA|ASIA)([0-9A-Z]{16})\b", str),
        (
            SECRET,
            r"\b(?:gh[oprsu]_|xox[abprs]-|sk-|sk_live_)([0-9A-Za-z_-]{20,})",
            _parse_secret,
        ),
        (EMAIL, r"(?<![\w.%+-])([\w.%+-]++@(?:[\w-]++\.)+[^\W\d_]{2,})", str.lower),
        (SECRET, ASSIGNED_SECRET, _parse_secret),
        (
            IBAN,
            r"\b([A-Z]{2}[0-9]{2}(?:[0-9A-Z]{11,30}|(?: [0-9A-Z]{4}){2,7}(?: [0-9]{1,3})?))\b",
            _parse_iban,
        ),
        (
            IPV4,
            rf"(?<!\w)(?<![0-9]\.)((?:{OCTET}\.){{3}}{OCTET})(?!\w|\.[0-9])",
            _parse_ipv4,
        ),
        (
            IPV6,
            r"(?i)(?<![\w:])((?:[23][0-9a-f]{3}|fe80)(?::[0-9a-f]{0,4}){2,7})(?!\w)",
            _parse_ipv6,
        ),
        (
            CARD,
            r"(?<![\w+])(?<!\d[.,])(\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?!\w)",
            _parse_card,
        ),
        (SSN, r"(?<![\w-])(\d{3}-\d{2}-\d{4})(?![\w-])", _normalise_alphanumeric),
        (
            PHONE,
            r"((?:\(\d{3}\) ?\d{3}[ .-]|(?<!\w)\d{3}[.-]\d{3}[.-])\d{4})(?!\w)",
            _parse_phone,
        ),
        (
            PHONE,
            r"(?<!\w)\+(?:[17]|\d{3}(?=[ .(-])|\d\d)[ .-]?((?:\(\d{1,4}\)|\d)(?:[ .-]?\d){5,12})(?!\w)",
            _parse_phone,
        ),
        (STREET, streets.ADDRESS, str.lower),
    ]
]


def _find_name_cues(
    words: list[regex.Match], text: str, given_names: Mapping[str, str]
) -> Iterator[tuple[str, str]]:
    """Yield ``(name, kind)`` for each word identified as a name by a title or a known given name."""

    def get_next_word(i: int, separators: tuple[str, ...] = (" ",)) -> str | None:
        is_adjacent = (
            i + 1 < len(words)
            and text[words[i].end() : words[i + 1].start()] in separators
        )
        return (
            words[i + 1][0].lower()
            if is_adjacent and words[i + 1][0] not in names.TITLES
            else None
        )

    for i, word in enumerate(words):
        token = word[0]
        if token in names.TITLES:
            first = get_next_word(
                i, (" ", ". ") if token in names.ABBREVIATED_TITLES else (" ",)
            )
            if first and (second := get_next_word(i + 1)):
                title_kind = names.TITLES[token]
                yield first, (
                    given_names.get(first, title_kind)
                    if title_kind == names.UNGENDERED
                    else title_kind
                )
                yield second, given_names.get(second, names.FAMILY)
            elif first:
                yield first, given_names.get(first, names.FAMILY)
        elif (
            not token.isupper()
            and token.lower() in given_names
            and (second := get_next_word(i))
        ):
            yield token.lower(), given_names[token.lower()]
            yield second, given_names.get(second, names.FAMILY)


def _find_name_mentions(text: str, given_names: Mapping[str, str]) -> Iterator[Mention]:
    """Yield every capitalised occurrence of a word identified as a name anywhere in the text."""
    words = list(CAPITALISED.finditer(text))
    kind_by_name = dict(reversed(list(_find_name_cues(words, text, given_names))))
    for word in words:
        if kind := kind_by_name.get(word[0].lower()):
            yield Mention(*word.span(), kind, word[0].lower())


def _find_han_name_mentions(text: str) -> Iterator[Mention]:
    """Yield Chinese names followed by a title, plus all other occurrences of any full names found this way."""
    title_matches = list(HAN_NAME.finditer(text))
    gender_by_name = {
        match[1] + match[2]: names.HAN_TITLES[match[3]]
        for match in title_matches
        if match[2]
    }
    name_patterns = {
        match[1] + (match[2] or f"(?={match[3]})") for match in title_matches
    }
    for match in (
        re.finditer("|".join(sorted(name_patterns, reverse=True)), text)
        if title_matches
        else ()
    ):
        yield Mention(match.start(), match.start() + 1, names.FAMILY, match[0][0])
        if match[0] in gender_by_name:
            yield Mention(
                match.start() + 1, match.end(), gender_by_name[match[0]], match[0][1:]
            )


def _mask_mentions(text: str, mentions: list[Mention]) -> str:
    parts, offset = [], 0
    for mention in mentions:
        parts += [text[offset : mention.start], "\0" * (mention.end - mention.start)]
        offset = mention.end
    return "".join([*parts, text[offset:]])


def find_mentions(
    text: str, given_names: Mapping[str, str] = names.GIVEN_NAMES
) -> list[Mention]:
    """Return all mentions in a text, sorted by position and without overlaps."""
    mentions = []
    for kind, pattern, parser in PATTERNS:
        matches = (
            (match.span(1), parser(match[1])) for match in pattern.finditer(text)
        )
        new_mentions = [Mention(*span, kind, value) for span, value in matches if value]
        mentions, text = mentions + new_mentions, _mask_mentions(text, new_mentions)
    new_mentions = list(_find_han_name_mentions(text))
    return sorted(
        [
            *mentions,
            *new_mentions,
            *_find_name_mentions(_mask_mentions(text, new_mentions), given_names),
        ]
    )


def build_prefilter_pattern(given_names: Mapping[str, str]) -> str:
    """Build an RE2 pattern that matches every text with a mention. Most texts don't match and can skip detection."""
    name_patterns = (
        f"{re.escape(name[0].upper())}(?i:{re.escape(name[1:])})"
        for name in given_names
    )
    return "|".join(
        [r"[\p{Nd}@]", "AKIA", "ASIA", *names.TITLES, *names.HAN_TITLES, *name_patterns]
    )
