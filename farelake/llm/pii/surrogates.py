"""Generate keyed surrogates that preserve an entity's kind, gender, script and format, with valid checksums."""

import hmac
import ipaddress
import re
import string
import unicodedata
from functools import cache
from random import Random

from farelake.llm.pii import entities, names, streets

# The vowels and consonants of each alphabet. Substituting within each class keeps surrogates pronounceable.
ALPHABETS = {
    names.LATIN: ("aeiou", "bcdfghjklmnprstvwz"),
    names.CYRILLIC: ("аеиоу", "бвгдзклмнпрстф"),
    names.GREEK: ("αεηιο", "βγδθκλμνπρστφ"),
}
# Suffixes for synthetic names, in order: female given, male given, female family, male family.
NAME_ENDINGS = {
    names.LATIN: (
        ("na", "la", "ra"),
        ("no", "lo", "rd"),
        ("son", "ner", "ton"),
        ("son", "ner", "ton"),
    ),
    names.CYRILLIC: (
        ("на", "ла", "ра"),
        ("мир", "слав", "н"),
        ("нова", "рева", "кина"),
        ("нов", "рев", "кин"),
    ),
    names.GREEK: (
        ("να", "λα", "νη"),
        ("ρος", "νος", "της"),
        ("κη", "δου", "λου"),
        ("κης", "δης", "λος"),
    ),
}
FEMALE_FAMILY_ENDINGS = ("а", "я", "α", "ά", "η", "ή", "ου", "ού")
# Kinds whose values are normalised to letters and digits only, regardless of the separators in a mention.
GROUPED_KINDS = (entities.PHONE, entities.CARD, entities.SSN, entities.IBAN)
# Relax the format slightly after each run of this many collisions, so that an unused surrogate can be found.
ATTEMPTS_PER_FORMAT = 4


@cache
def _similar_characters(character: str) -> str:
    """Return a character's substitutes: digits or letters of the same script and case, or else the character itself."""
    if character.isdecimal():
        zero_code_point = ord(character) - unicodedata.decimal(character)
        return "".join(map(chr, range(zero_code_point, zero_code_point + 10)))
    if not character.isalpha():
        return character
    script = names.get_script(character)
    category = unicodedata.category(character)
    if script in ALPHABETS:
        vowels, consonants = ALPHABETS[script]
        letters = (
            vowels
            if unicodedata.normalize("NFD", character.lower())[0] in vowels
            else consonants
        )
        return letters.upper() if character.isupper() else letters
    nearby_characters = map(
        chr, range(ord(character) & ~0x7F, (ord(character) | 0x7F) + 1)
    )
    letters = (
        candidate
        for candidate in nearby_characters
        if unicodedata.category(candidate) == category
    )
    return "".join(letter for letter in letters if names.get_script(letter) == script)


def _scramble(value: str, random: Random) -> str:
    return "".join(random.choice(_similar_characters(character)) for character in value)


def _random_digits(count: int, random: Random) -> str:
    return "".join(random.choices(string.digits, k=count))


def _generate_name(kind: str, value: str, random: Random, slack: int) -> str:
    script = names.get_script(value[0])
    if script == names.HAN:
        return "".join(random.choices(names.HAN_CHARACTERS[kind], k=len(value) + slack))
    if script not in ALPHABETS:
        return _scramble(value + value[-1] * slack, random)
    if not slack and (script, kind) in names.NAMES:
        return random.choice(names.NAMES[script, kind].split())
    female_given, male_given, female_family, male_family = NAME_ENDINGS[script]
    endings = {
        names.FEMALE: female_given,
        names.MALE: male_given,
        names.UNGENDERED: female_given + male_given,
        names.FAMILY: (
            female_family if value.endswith(FEMALE_FAMILY_ENDINGS) else male_family
        ),
    }
    vowels, consonants = ALPHABETS[script]
    syllables = (
        random.choice(consonants) + random.choice(vowels) for _ in range(max(2, slack))
    )
    return "".join(syllables) + random.choice(endings[kind])


def _generate_email(value: str, random: Random, slack: int) -> str:
    local_part, _, domain = value.partition("@")
    host, _, tld = domain.rpartition(".")
    return f"{_scramble(local_part, random)}{_random_digits(slack, random)}@{_scramble(host, random)}.{tld}"


def _generate_ipv4(value: str, random: Random, slack: int) -> str:
    range_by_width = {1: (1, 9), 2: (10, 99), 3: (100, 254)}
    return ".".join(
        str(random.randint(*((1, 254) if slack else range_by_width[len(octet)])))
        for octet in value.split(".")
    )


def _generate_ipv6(value: str, random: Random, slack: int) -> str:
    prefix, *groups = (ipaddress.IPv6Address(value).exploded if slack else value).split(
        ":"
    )
    random_groups = (
        group and f"{random.randrange(16 ** (len(group) - 1), 16 ** len(group)):x}"
        for group in groups
    )
    return ":".join([prefix, *random_groups])


def _generate_card(value: str, random: Random, _: int) -> str:
    payload = value[0] + _random_digits(len(value) - 2, random)
    return f"{payload}{-entities.luhn_remainder(payload + '0') % 10}"


def _generate_iban(value: str, random: Random, _: int) -> str:
    country = value[:2]
    account = _scramble(value[4:], random)
    return f"{country}{98 - entities.iban_remainder(country + '00' + account):02d}{account}"


def _generate_number(value: str, random: Random, slack: int) -> str:
    """Generate a number, preserving a leading zero (a dialling prefix) but never introducing one."""
    return ("0" if value[0] == "0" else random.choice("2345678")) + _random_digits(
        len(value) - 1 + slack, random
    )


def _generate_secret(value: str, random: Random, slack: int) -> str:
    for alphabet in (string.digits, "0123456789abcdef", "0123456789ABCDEF"):
        if set(value) <= set(alphabet):
            return "".join(random.choices(alphabet, k=len(value) + slack))
    return _scramble(value, random) + _random_digits(slack, random)


def _generate_street(value: str, random: Random, slack: int) -> str:
    parts = streets.PRESERVED_WORDS.split(value)
    parts[::2] = [_scramble(part, random) for part in parts[::2]]
    return re.sub(
        "[0-9]",
        lambda _: random.choice("123456789") + _random_digits(slack, random),
        "".join(parts),
        count=1,
    )


GENERATORS = {
    entities.SECRET: _generate_secret,
    entities.EMAIL: _generate_email,
    entities.IBAN: _generate_iban,
    entities.IPV6: _generate_ipv6,
    entities.IPV4: _generate_ipv4,
    entities.CARD: _generate_card,
    entities.SSN: _generate_number,
    entities.PHONE: _generate_number,
    entities.STREET: _generate_street,
}


def generate_surrogate(key: bytes, kind: str, value: str, attempt: int) -> str:
    """Generate a deterministic surrogate for an entity and attempt, normalised the same way as ``value``."""
    random = Random(hmac.digest(key, f"{kind}\0{attempt}\0{value}".encode(), "sha256"))
    slack = attempt // ATTEMPTS_PER_FORMAT
    return (
        _generate_name(kind, value, random, slack)
        if kind in names.NAME_KINDS
        else GENERATORS[kind](value, random, slack)
    )


def _match_character_style(character: str, original: str) -> str:
    if original.isdecimal() and character.isdecimal():
        return _similar_characters(original)[int(character)]
    return character.upper() if original.isupper() else character


def format_surrogate(surrogate: str, kind: str, mention: str) -> str:
    """Format a surrogate to match the original mention's separators, capitalisation and digit script."""
    if kind in GROUPED_KINDS:
        chars = iter(surrogate)
        formatted = [
            (
                _match_character_style(next(chars), original)
                if original.isalnum()
                else original
            )
            for original in mention
        ]
        return "".join([*formatted, *chars])
    if kind == entities.SECRET:
        return surrogate
    if mention.isupper():
        return surrogate.upper()
    if kind in names.NAME_KINDS:
        return surrogate.capitalize()
    return "".join(
        new.upper() if old.isupper() else new
        for new, old in zip(surrogate, mention.ljust(len(surrogate)))
    )
