"""All people, addresses and numbers in this module are synthetic test data."""

import re

import pytest

from tests.building import table
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    assert_no_python_udfs,
    assert_preserves_other_columns,
    corpus,
    edge_case_rows,
    generate_text,
)
from tierlake.llm.entities import GIVEN_NAMES
from tierlake.llm.pii import assign_surrogates, replace_personal_data

PII_TEXT = "Écrit à Zoé.33@mail9.example.com, +1 (702) 555-0742 or 10.0.113.7; 4111 1111 1111 1111, ssn 078-05-1120."
ROWS = [
    (1, PII_TEXT),
    (2, "zoé.33@MAIL9.example.com 702.555.0742 4111111111111111 4111111111111112"),
    (3, "Anna Keller met John Keller. Later Mrs. Keller and Anna left."),
    (4, "Ольга Петрова и Иван Петров; Νίκος Παππάς, иван@почта.рф"),
    (
        5,
        "Version 2.0, 1.2.3.4.5, 999.1.1.1, 2018-01-01, 12345, Anna alone, f4111111111111111f",
    ),
    (6, f"{generate_text('long', 30_000)} 10.0.113.7"),
    (
        7,
        "Mrs. Priya Rao, Herr Prof. Dr. Torben Drews, Госпожа Дарья Орлова, Mr Okafor; thanks, Priya.",
    ),
    (8, "Dr. Priya Rao"),
    *[(None, PII_TEXT)] * 2,
]


def shape(text):
    return "".join(
        "9" if c.isdigit() else "A" if c.isupper() else "a" if c.isalpha() else c
        for c in text
    )


def passes_luhn(number):
    return (
        sum(
            sum(divmod(int(digit) * (1 + n % 2), 10))
            for n, digit in enumerate(reversed(number))
        )
        % 10
        == 0
    )


@pytest.fixture(scope="module")
def result(spark):
    return replace_personal_data(corpus(spark, ROWS + edge_case_rows()), b"a key")


@pytest.fixture(scope="module")
def rewritten(result):
    return {
        row.doc_id: (row.text, [surrogate.text for surrogate in row.surrogates])
        for row in result.collect()
    }


def test_surrogates_preserve_entity_format(rewritten):
    text, (email, phone, ip_address, card, ssn) = rewritten[1]
    assert text == f"Écrit à {email}, {phone} or {ip_address}; {card}, ssn {ssn}."
    assert shape(text) == shape(PII_TEXT) and not any(
        surrogate in PII_TEXT for surrogate in rewritten[1][1]
    )
    assert (
        email.endswith(".com")
        and phone.startswith("+1 (")
        and max(map(int, ip_address.split("."))) < 256
    )
    assert rewritten[6][0].endswith(f" {ip_address}")


def test_entity_gets_same_surrogate_across_formats(rewritten):
    (email, phone, _, card, _), (same_email, same_phone, same_card, invalid_card) = (
        rewritten[1][1],
        rewritten[2][1],
    )
    assert same_email.lower() == email.lower() and shape(rewritten[2][0]) == shape(
        ROWS[1][1]
    )
    assert re.sub(r"\D", "", phone) == "1" + same_phone.replace(".", "")
    assert (
        same_card == card.replace(" ", "")
        and passes_luhn(same_card)
        and not passes_luhn(invalid_card)
    )


def test_name_surrogates_preserve_gender_script_and_coreference(rewritten):
    text, (female_name, surname, male_name, *_) = rewritten[3]
    assert (
        text
        == f"{female_name} {surname} met {male_name} {surname}. Later Mrs. {surname} and {female_name} left."
    )
    assert (
        female_name in GIVEN_NAMES["Latin", "female"]
        and male_name in GIVEN_NAMES["Latin", "male"]
    )
    assert not {female_name, surname, male_name} & {"Anna", "John", "Keller"}

    (
        female_name,
        female_surname,
        male_name,
        male_surname,
        greek_name,
        greek_surname,
        email,
    ) = rewritten[4][1]
    assert female_name in GIVEN_NAMES["Cyrillic", "female"] and re.fullmatch(
        "[А-Я][а-я]+[вн]а", female_surname
    )
    assert male_name in GIVEN_NAMES["Cyrillic", "male"] and re.fullmatch(
        "[А-Я][а-я]+[вн]", male_surname
    )
    assert greek_name in GIVEN_NAMES["Greek", "male"] and greek_surname.endswith("ς")
    assert re.fullmatch(r"[а-я]{4}@[а-я]{5}\.рф", email)


def test_title_determines_gender_of_unknown_name_across_documents(rewritten):
    text, (
        female_name,
        female_surname,
        male_name,
        male_surname,
        russian_name,
        russian_surname,
        surname,
        _,
    ) = rewritten[7]
    assert text == (
        f"Mrs. {female_name} {female_surname}, Herr Prof. Dr. {male_name} {male_surname}, Госпожа {russian_name} {russian_surname}, "
        f"Mr {surname}; thanks, {female_name}."
    )
    assert (
        female_name in GIVEN_NAMES["Latin", "female"]
        and male_name in GIVEN_NAMES["Latin", "male"]
    )
    assert (
        re.fullmatch("[А-Я][а-я]+[ая]", russian_name)
        and surname not in GIVEN_NAMES["Latin", "male"]
    )
    assert rewritten[8][0] == f"Dr. {female_name} {female_surname}"


def test_clean_and_edge_case_rows_are_unchanged(result, rewritten):
    assert_rows_equal(
        result.where("size(surrogates) = 0").select("doc_id", "text"),
        [ROWS[4], *edge_case_rows()],
    )
    assert_rows_equal(
        result.where("size(surrogates) > 0 AND doc_id IS NULL").select("text"),
        [rewritten[1][:1]] * 2,
    )
    assert_preserves_other_columns(result)
    assert_no_python_udfs(result)


@pytest.mark.parametrize("key, same", [(b"a key", True), (b"another key", False)])
def test_surrogates_depend_on_the_key(spark, rewritten, key, same):
    assert (
        replace_personal_data(corpus(spark, ROWS[:1]), key).first().text
        == rewritten[1][0]
    ) == same


def test_surrogates_are_unique_when_value_space_is_dense_or_exhausted(spark, work):
    dense_ips = [
        f"{a}.{b}.{c}.1" for a in range(1, 9) for b in range(1, 9) for c in range(1, 9)
    ]
    exhaustive_emails = [f"{a}@{b}.org" for a in "aeiou" for b in "aeiou"]
    entities = [("ip", value) for value in dense_ips] + [
        ("email", value) for value in exhaustive_emails
    ]
    entities += [("name", name) for name in GIVEN_NAMES["Latin", "female"]]
    mentions = table(
        spark,
        "kind string, value string, gender string",
        [(*entity, None) for entity in entities] * 2,
    )
    assignments = assign_surrogates(mentions, b"k", work).collect()
    assert_rows_equal([row[:2] for row in assignments], entities)
    assert len(
        {row.surrogate for row in assignments} - {value for _, value in entities}
    ) == len(entities)
    assert all(
        row.surrogate.endswith(("a", "ette"))
        for row in assignments
        if row.kind == "name"
    )


def test_handles_empty_input(spark):
    assert replace_personal_data(corpus(spark, []), b"k").count() == 0
