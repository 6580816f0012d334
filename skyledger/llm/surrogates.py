"""Keyed pseudonymization: synthetic surrogates that preserve an entity's type, script, gender and format."""

import hmac
import string
import unicodedata
from collections.abc import Sequence
from functools import cache
from itertools import count

from skyledger.llm.entities import GIVEN_NAMES

# Consonants and vowels used to generate surnames, by script.
SYLLABLES = {
    "LATIN": ("bcdfghklmnprstvwz", "aeiou"),
    "CYRILLIC": ("бвгдзклмнпрстш", "аеиоу"),
    "GREEK": ("βγδζκλμνπρστ", "αειο"),
}
# After this many collisions, treat the format's value space as nearly exhausted and allow a longer surrogate.
ATTEMPTS_PER_LENGTH = 8
HEX_DIGITS = string.digits + "abcdef"


class KeyedRandom:
    """HMAC-based random generator: deterministic for a given key and context, and unpredictable without the key."""

    def __init__(self, key: bytes, *context: object):
        self._seed = hmac.digest(key, "\0".join(map(str, context)).encode(), "sha256")
        self._throws = count()

    def throw(self) -> int:
        """Return the next pseudorandom 256-bit integer."""
        return int.from_bytes(
            hmac.digest(self._seed, next(self._throws).to_bytes(8), "sha256")
        )

    def pick(self, options: Sequence):
        """Return a pseudorandom element of ``options``."""
        return options[self.throw() % len(options)]

    def imitate(self, text: str) -> str:
        """Replace each letter and digit with a random one of the same script and case, keeping other characters."""
        return "".join(
            self.pick(_get_matching_alphabet(character)) for character in text
        )


def propose_surrogate(key: bytes, entity_type: str, value: str, attempt: int) -> str:
    """Generate a candidate surrogate. It varies with ``attempt``, except for given names, whose mapping is fixed."""
    rng = KeyedRandom(key, entity_type, value, attempt)
    extra_length = attempt // ATTEMPTS_PER_LENGTH
    match entity_type:
        case "given_name":
            return _build_given_name_mapping(key)[value]
        case "surname":
            return "-".join(
                _generate_surname(rng, part, extra_length) for part in value.split("-")
            )
        case "email":
            prefix, _, tld = value.rpartition(".")
            return f"{rng.imitate('a' * extra_length + prefix)}.{tld}"
        case "ip_address":
            octets = [
                rng.pick(
                    range(256) if extra_length else _same_length_octet_range(octet)
                )
                for octet in value.split(".")
            ]
            return ".".join(map(str, octets)) + rng.imitate("0" * (extra_length // 4))
        case "ipv6_address" | "mac_address":
            return "".join(
                rng.pick(HEX_DIGITS) if char.isalnum() else char
                for char in value + "0" * extra_length
            )
        case "card":
            digits = value[0] + rng.imitate(value[1:-1] + "0" * extra_length)
            return digits + _luhn_digit(digits)
        case "iban":
            account = rng.imitate(value[4:] + "0" * extra_length)
            remainder = (
                int(
                    "".join(
                        str(int(character, 36))
                        for character in f"{account}{value[:2]}00"
                    )
                )
                % 97
            )
            return f"{value[:2]}{98 - remainder:02}{account}"
        case "phone" | "ssn":
            return rng.pick("2345678") + rng.imitate(value[1:] + "0" * extra_length)
        case _:
            if value.strip(HEX_DIGITS):
                return rng.imitate(value + "0" * extra_length)
            digits = string.digits if value.isdigit() else HEX_DIGITS
            return "".join(rng.pick(digits) for _ in range(len(value) + extra_length))


def format_surrogate(entity_type: str, mention: str, surrogate: str) -> str:
    """Apply the original mention's separators and capitalization to its surrogate."""
    if entity_type in ("ipv6_address", "mac_address") and mention.isupper():
        surrogate = surrogate.upper()
    if entity_type in ("card", "iban", "mac_address", "phone", "ssn"):
        replacements = iter(surrogate)
        return "".join(
            [next(replacements) if char.isalnum() else char for char in mention]
            + list(replacements)
        )
    if entity_type == "email":
        uppercase_mask = (char.isupper() for char in mention.rjust(len(surrogate)))
        return "".join(
            char.upper() if is_upper else char
            for char, is_upper in zip(surrogate, uppercase_mask)
        )
    return surrogate


@cache
def _get_matching_alphabet(character: str) -> str:
    if not character.isalnum():
        return character
    block_start = ord(character) // 128 * 128
    candidates = map(chr, range(block_start, block_start + 128))
    return "".join(
        other
        for other in candidates
        if _script_and_case(other) == _script_and_case(character)
    )


def _script_and_case(character: str) -> tuple[str, str]:
    return unicodedata.name(character, "").partition(" ")[0], unicodedata.category(
        character
    )


@cache
def _build_given_name_mapping(key: bytes) -> dict[str, str]:
    """Map each name to the next in a keyed shuffle of its script and gender, avoiding self-mappings and collisions."""
    cycles = (
        sorted(names, key=lambda name: KeyedRandom(key, name).throw())
        for names in GIVEN_NAMES.values()
    )
    return {
        name: next_name
        for names in cycles
        for name, next_name in zip(names, names[1:] + names[:1])
    }


def _generate_surname(rng: KeyedRandom, original: str, extra_length: int) -> str:
    script, _ = _script_and_case(original[0])
    if script not in SYLLABLES:
        return rng.imitate(original + original[-1] * extra_length)
    length = max(len(original), 5) // 2 * 2 + 1 + 2 * extra_length
    return "".join(
        rng.pick(SYLLABLES[script][index % 2]) for index in range(length)
    ).capitalize()


def _same_length_octet_range(octet: str) -> range:
    return range(10 ** (len(octet) - 1), min(10 ** len(octet), 224))


def _luhn_digit(digits: str) -> str:
    weighted_digits = (
        int(digit) * (2 - index % 2) for index, digit in enumerate(reversed(digits))
    )
    return str(-sum(value // 10 + value % 10 for value in weighted_digits) % 10)
