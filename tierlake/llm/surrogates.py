"""Generate surrogate values for entities from a secret key and format them to match each mention."""

from __future__ import annotations

import hashlib
import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierlake.llm.entities import GIVEN_NAMES
from tierlake.llm.expressions import let

# Consonants and vowels by script, and suffixes for synthetic names by script and gender.
_LETTERS = {
    "Latin": ("bdfgklmnprstvz", "aeiou"),
    "Cyrillic": ("бвгдзклмнпрст", "аеиоу"),
    "Greek": ("βγδζθκλμνπρτφχ", "αεηιο"),
}
_GIVEN_ENDINGS = {
    ("Latin", "female"): ("a", "ella", "ette", "ina"),
    ("Latin", "male"): ("ard", "ert", "o", "us"),
    ("Cyrillic", "female"): ("а", "ия"),
    ("Cyrillic", "male"): ("ан", "ий"),
    ("Greek", "female"): ("ία", "ίνα"),
    ("Greek", "male"): ("ίας", "ίκος"),
}
_FAMILY_ENDINGS = {
    ("Latin", "female"): ("er", "ez", "ier", "ley", "son"),
    ("Latin", "male"): ("er", "ez", "ier", "ley", "son"),
    ("Cyrillic", "female"): ("ева", "ина", "ова"),
    ("Cyrillic", "male"): ("ев", "ин", "ов"),
    ("Greek", "female"): ("άκη", "ίδου", "οπούλου"),
    ("Greek", "male"): ("άκης", "ίδης", "όπουλος"),
}
_FEMALE_FAMILY_NAME = "(?:а|я|α|ά|η|ή|ου|ού)$"
# First and last character of a letter range in each additional script.
_OTHER_SCRIPTS = {
    "Arabic": "بغ",
    "Devanagari": "कन",
    "Han": "一丈",
    "Hangul": "가갛",
    "Hebrew": "אי",
    "Hiragana": "かの",
}

# Number of attempts that preserve a value's exact format. Later attempts produce progressively longer values, so an
# unused value can be found even when the corpus has exhausted a format.
_EXACT_ATTEMPTS = 6
_LISTED_NAME_ATTEMPTS = 2


def surrogate(
    kind: Column, value: Column, gender: Column, key: bytes, attempt: int
) -> Column:
    """Generate a surrogate of the same kind and format, determined only by the key, the entity and the attempt.

    A name with a ``gender`` is treated as a given name even if it is not in ``GIVEN_NAMES``.
    """
    extra_length = max(0, attempt + 1 - _EXACT_ATTEMPTS)

    def generate(seed: Column) -> Column:
        padding = F.lit("0" * extra_length)
        local_part = F.substring_index(value, "@", 1)
        domain = F.regexp_extract(value, r"@.*\.", 0)
        email = F.concat(
            _randomize_characters(F.concat(local_part, padding, domain), seed),
            F.substring_index(value, ".", -1),
        )
        number = F.concat(
            F.left(value, F.lit(1)),
            _randomize_characters(F.concat(F.substr(value, F.lit(2)), padding), seed),
        )
        return (
            F.when(
                kind == "name",
                _generate_name(value, gender, seed, attempt, extra_length),
            )
            .when(kind == "email", email)
            .when(kind == "ip", _generate_ip_address(value, seed, extra_length))
            .when(
                kind == "card",
                let(number, lambda digits: _with_check_digit(digits, value)),
            )
            .otherwise(number)
        )

    return let(_hmac(key, F.concat_ws(" ", kind, F.lit(str(attempt)), value)), generate)


def format_like_mention(
    mention: Column, kind: Column, value: Column, replacement: Column
) -> Column:
    """Format a surrogate with the mention's casing (emails) or its separators and prefix (card, phone and SSN)."""

    def map_characters(text: Column, func) -> Column:
        return F.array_join(F.transform(F.split(text, ""), func), "")

    def match_case(letter: Column, index: Column) -> Column:
        original = F.substr(mention, index + 1, F.lit(1))
        return F.when(original != F.lower(original), F.upper(letter)).otherwise(letter)

    def replace_digit(character: Column, index: Column) -> Column:
        digit_pos = F.length(value) - F.regexp_count(
            F.substr(mention, index + 2), F.lit(r"\d")
        )
        return F.when(
            character.rlike(r"\d") & (digit_pos > 0),
            F.substr(replacement, digit_pos, F.lit(1)),
        ).otherwise(character)

    as_number = F.concat(
        map_characters(mention, replace_digit),
        F.substr(replacement, F.length(value) + 1),
    )
    as_email = map_characters(replacement, match_case)
    return (
        F.when(kind == "email", as_email)
        .when(kind.isin("card", "phone", "ssn"), as_number)
        .otherwise(replacement)
    )


def _hmac(key: bytes, message: Column) -> Column:
    """Compute HMAC-SHA256, using the SHA-256 digest of ``key`` as the HMAC key."""
    block = hashlib.sha256(key).digest().ljust(64, b"\0")
    inner, outer = (F.lit(bytes(byte ^ pad for byte in block)) for pad in (0x36, 0x5C))
    return F.sha2(
        F.concat(outer, F.unhex(F.sha2(F.concat(inner, message.cast("binary")), 256))),
        256,
    )


def _draw(seed: Column, salt: Column | str, n_choices: Column | int) -> Column:
    return F.pmod(F.xxhash64(seed, F.lit(salt)), F.lit(n_choices)).cast("int")


def _seeded_choice(seed: Column, salt: Column | str, choices: Sequence[str]) -> Column:
    return F.split(F.lit(" ".join(choices)), " ")[_draw(seed, salt, len(choices))]


def _randomize_characters(text: Column, seed: Column) -> Column:
    """Replace each digit, vowel and consonant with a pseudorandom one of the same script, preserving punctuation."""
    classes = {r"\p{N}": string.digits}
    for script, (consonants, vowels) in _LETTERS.items():
        classes |= {f"[{vowels}]": vowels, rf"\p{{Is{script}}}": consonants}
    for script, (first, last) in _OTHER_SCRIPTS.items():
        classes[rf"\p{{Is{script}}}"] = "".join(
            map(chr, range(ord(first), ord(last) + 1))
        )
    classes[r"\p{L}"] = string.ascii_lowercase

    def replace_character(character: Column, index: Column) -> Column:
        cases = (
            F.when(character.rlike(pattern), _seeded_choice(seed, index, choices))
            for pattern, choices in classes.items()
        )
        return F.coalesce(*cases, character)

    return F.array_join(F.transform(F.split(text, ""), replace_character), "")


def _generate_name(
    name: Column, title_gender: Column, seed: Column, attempt: int, extra_length: int
) -> Column:
    """Pick given names from ``GIVEN_NAMES`` on early attempts. Otherwise, synthesize a name from syllables."""

    def synthesize_name(script: str, suffixes: Sequence[str]) -> Column:
        letters = [
            _seeded_choice(seed, str(index), _LETTERS[script][index % 2])
            for index in range(5 + 2 * extra_length)
        ]
        return F.initcap(F.concat(*letters, _seeded_choice(seed, "ending", suffixes)))

    gender_cases = (
        F.when(name.isin(names), gender) for (_, gender), names in GIVEN_NAMES.items()
    )
    name_gender = F.coalesce(*gender_cases, title_gender)
    cases = []
    for (script, gender), names in GIVEN_NAMES.items():
        suffixes = _GIVEN_ENDINGS[script, gender]
        given_name = (
            _seeded_choice(seed, "name", names)
            if attempt < _LISTED_NAME_ATTEMPTS
            else synthesize_name(script, suffixes)
        )
        cases.append(
            F.when(
                name.rlike(rf"^\p{{Is{script}}}") & (name_gender == gender), given_name
            )
        )
    for (script, gender), suffixes in _FAMILY_ENDINGS.items():
        is_match = name.rlike(rf"^\p{{Is{script}}}") & (
            name.rlike(_FEMALE_FAMILY_NAME) == (gender == "female")
        )
        cases.append(F.when(is_match, synthesize_name(script, suffixes)))
    return F.coalesce(
        *cases, synthesize_name("Latin", _FAMILY_ENDINGS["Latin", "male"])
    )


def _generate_ip_address(address: Column, seed: Column, extra_length: int) -> Column:
    """Generate an IP address with the same number of digits in each octet.

    Falls back to the IPv6 documentation range once the format-preserving attempts are exhausted.
    """
    if extra_length:
        return F.concat_ws(
            ":",
            F.lit("2001:db8"),
            *(F.substring(seed, 4 * group + 1, 4) for group in range(6)),
        )

    def generate_octet(digits: Column, index: Column) -> Column:
        bounds = F.lit([1, 10, 100, 255])
        width = F.length(digits)
        return (
            bounds[width - 1] + _draw(seed, index, bounds[width] - bounds[width - 1])
        ).cast("string")

    return F.array_join(F.transform(F.split(address, r"\."), generate_octet), ".")


def _with_check_digit(digits: Column, original: Column) -> Column:
    """Set the last digit so that the number passes the Luhn check if and only if the original does."""

    def luhn_sum(number: Column) -> Column:
        def weight_digit(digit: Column, index: Column) -> Column:
            product = digit.cast("int") * (index % 2 + 1)
            return product - F.when(product > 9, 9).otherwise(0)

        return F.aggregate(
            F.transform(F.split(F.reverse(number), ""), weight_digit),
            F.lit(0),
            lambda acc, x: acc + x,
        )

    payload = F.left(digits, F.length(digits) - 1)
    return F.concat(
        payload,
        F.pmod(
            luhn_sum(original) - luhn_sum(F.concat(payload, F.lit("0"))), F.lit(10)
        ).cast("string"),
    )
