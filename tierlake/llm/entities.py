"""Detect PII in text: names, email and IP addresses, and phone, card and social security numbers."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierlake.llm.expressions import let

# Common given names by script and gender.
GIVEN_NAMES: Mapping[tuple[str, str], list[str]] = {
    ("Latin", "female"): (
        "Alice Anna Camille Carmen Claire Elena Elizabeth Emily Emma Greta Hannah Isabel Jane Jennifer Julia Laura "
        "Linda Lucía Maria Marie Mary Olivia Petra Sarah Sofia Susan"
    ).split(),
    ("Latin", "male"): (
        "Antoine Carlos Charles Daniel David Diego George Hans Henry James Javier John José Juan Jürgen Klaus Louis "
        "Michael Miguel Paul Peter Pierre Richard Robert Thomas William"
    ).split(),
    (
        "Cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Борис Владимир Дмитрий Иван Михаил Николай Сергей".split(),
    (
        "Greek",
        "female",
    ): "Αγγελική Βασιλική Γεωργία Δήμητρα Ειρήνη Ελένη Κατερίνα Μαρία Σοφία".split(),
    (
        "Greek",
        "male",
    ): "Ανδρέας Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Πέτρος Χρήστος".split(),
}
# Honorifics by the gender they imply.
_GENDERED_TITLES = {
    "female": "Frau Madame Miss Mme Mrs Ms Señora Sra Госпожа Κυρία".split(),
    "male": "Herr Monsieur Mr Señor Sr Господин Κύριος".split(),
}
_TITLES = ["Dr", "Prof", *chain(*_GENDERED_TITLES.values())]

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
# Patterns are tried in order. Card check digits are not validated, since a mistyped number still exposes the card.
_PATTERNS = {
    "email": r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@[\p{L}\p{N}-]{1,63}+(?:\.[\p{L}\p{N}-]{1,63}+){1,8}",
    "card": r"\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}|\d{15,16}",
    "ssn": r"\d{3}-\d{2}-\d{4}",
    "ip": rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
    "phone": r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+\d(?:[ .()-]{0,2}\d){7,14}",
}
_NATIONAL_DIGITS = 10

_NAME_PATTERN = r"\p{Lu}\p{Ll}{1,40}+(?:-?\p{Lu}\p{Ll}{1,40}+)?"
_GIVEN_NAME_PATTERN = "|".join(chain(*GIVEN_NAMES.values()))
_CAPITALIZED_WORD_START = r"(?=\p{Lu})(?<!\p{L})"
_ACADEMIC_TITLES_PATTERN = r"\.?(?: (?:Dr|Prof)\b\.?){0,2}+"
_PERSON_PATTERN = rf"{_CAPITALIZED_WORD_START}(?:(?:{'|'.join(_TITLES)}){_ACADEMIC_TITLES_PATTERN}|({_GIVEN_NAME_PATTERN})(?! \1))(?: {_NAME_PATTERN}){{1,2}}"


def mention_pattern(text: Column) -> Column:
    """Build a regular expression that matches every entity mention in the text.

    A person is detected as a title or known given name followed by one or two capitalized words. Each word of the name
    is treated as a separate entity throughout the text, so a later "Keller" still refers to "Anna Keller".
    """
    full_names = F.array_join(
        F.array_distinct(F.regexp_extract_all(text, F.lit(_PERSON_PATTERN), 0)), " "
    )
    name_parts = F.array_except(
        F.regexp_extract_all(full_names, F.lit(_NAME_PATTERN), 0), F.lit(_TITLES)
    )
    email_pattern, *number_patterns = _PATTERNS.values()
    alternatives = F.concat_ws(
        "|",
        F.lit(rf"{email_pattern}|(?=[\d+(])(?:{'|'.join(number_patterns)})"),
        name_parts,
    )
    return F.concat(
        F.lit(r"(?<![\p{L}\p{N}])(?:"), alternatives, F.lit(r")(?![\p{L}\p{N}])")
    )


def extract_mentions(text: Column) -> Column:
    """Extract each ``mention`` in order, with its ``gender`` if it appears as a given name after a gendered title."""

    def extract_given_names(gender: str) -> Column:
        pattern = rf"{_CAPITALIZED_WORD_START}(?:{'|'.join(_GENDERED_TITLES[gender])}){_ACADEMIC_TITLES_PATTERN} ({_NAME_PATTERN}) {_NAME_PATTERN}"
        return F.array_distinct(F.regexp_extract_all(text, F.lit(pattern))).alias(
            gender
        )

    def add_gender(mention: Column, names: Column) -> Column:
        genders = (
            F.when(F.array_contains(names[gender], mention), gender)
            for gender in _GENDERED_TITLES
        )
        return F.struct(mention.alias("mention"), F.coalesce(*genders).alias("gender"))

    def annotate_mentions(mentions: Column) -> Column:
        names_by_gender = F.when(
            F.size(mentions) > 0, F.struct(*map(extract_given_names, _GENDERED_TITLES))
        )
        return let(
            names_by_gender,
            lambda names: F.transform(
                mentions, lambda mention: add_gender(mention, names)
            ),
        )

    return let(F.regexp_extract_all(text, mention_pattern(text), 0), annotate_mentions)


def normalize_mention(mention: Column) -> Column:
    """Return a mention's ``kind`` and canonical ``value``, shared by all variants of the same entity.

    Emails are lowercased. Card, social security and phone numbers keep only their digits (the last ten for phones).
    """
    kinds = (
        F.when(mention.rlike(f"^(?:{pattern})$"), kind)
        for kind, pattern in _PATTERNS.items()
    )
    digits = F.regexp_replace(mention, r"\D", "")

    def normalize(kind: Column) -> Column:
        value = (
            F.when(kind == "email", F.lower(mention))
            .when(kind == "phone", F.right(digits, F.lit(_NATIONAL_DIGITS)))
            .when(kind.isin("card", "ssn"), digits)
            .otherwise(mention)
        )
        return F.struct(kind.alias("kind"), value.alias("value"))

    return let(F.coalesce(*kinds, F.lit("name")), normalize)
