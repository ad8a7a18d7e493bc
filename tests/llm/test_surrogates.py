"""Test PII pseudonymization. All names, addresses, numbers and credentials are synthetic."""

import hmac
import ipaddress
import re
import unicodedata

import pytest
from pyspark.sql.functions import lit

from clickstrata.functions.digests import hmac_sha256
from clickstrata.llm.names import GIVEN_NAMES
from clickstrata.llm.surrogates import pseudonymize, pseudonymized_documents
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    junk,
    generate_prose,
    write_corpus,
)

PII_MENTIONS = [
    ("email", "Jo.Bloggs7@mail.example.org"),
    ("email", "иван@пример.рф"),
    ("phone", "+1 (202) 555-0143"),
    ("phone", "202-555-0199"),
    ("phone", "+49 30 1234567"),
    ("card", "4111111111111111"),
    ("card", "5500 0000 0000 0004"),
    ("iban", "DE89 3704 0044 0532 0130 00"),
    ("ssn", "078-05-1120"),
    ("ipv4", "203.0.113.57"),
    ("ipv6", "2001:db8::8a2e:370:7334"),
    ("secret", "ghp_madeUpForThisTest0123456789"),
]
NON_PII_TEXTS = [
    "Order 4111111111111112 of 2026-03-20, version 1.2.3.4.5, 999.1.1.1, at 10:30:15 for 1,234.50",
    "The Big Apple. Mary had a key: small. std::vector, a@b, 0123456789abcdef0123456789abcdef",
    "Marie de la maison d'en face parle. Hans von nebenan. Mary I think. Tour de France",
    generate_prose(1, 500),
    junk(1, 100),
]
FULL_NAMES = {
    "Mrs Zelda Quarrel": r"Mrs (\w{5}) (\w{7})",
    "John F. Quibble": r"(\w+) F\. (\w{7})",
    "Dr. J. R. Quince": r"Dr\. J\. R\. (\w{6})",
    "Hans von Quast": r"(\w+) von (\w{5})",
    "Marie-Claire de la Quenelle": r"(\w+)-(\w+) de la (\w{8})",
    "Mr Quoin Mrs O’Quay": r"Mr (\w{5}) Mrs O’(\w{4})",
}
CASES = {
    **{name: name for name in FULL_NAMES},
    "scripts": "山田.たろう.タロウ.철수.דוד.سعيد.कमल.สมชาย.արամ@example.org",
    **{f"mention {mention}": f"See ({mention})### now." for _, mention in PII_MENTIONS},
    **{f"harmless {i}": text for i, text in enumerate(NON_PII_TEXTS)},
    "assigned": 'token = "0123456789abcdef0123456789abcdef" and 4111111111111112',
    "spellings": "JO.BLOGGS7@MAIL.EXAMPLE.ORG|+1-202-555-0143|4111-1111-1111-1111",
    "names": "Mary Quill met John Quill. Mrs. Quill ran; QUILL, said Mary to Анна Петрова.",
    "long": " ".join(f"{generate_prose(n, 10)} u{n}@example.com" for n in range(3000)),
}


def run_pii_replacement(spark, texts, key="test key"):
    rows = pseudonymize(
        documents(spark, list(enumerate(texts))), key, "kinds"
    ).collect()
    return sorted(rows, key=lambda row: row.doc_id)


@pytest.fixture(scope="module")
def results(spark):
    return dict(zip(CASES, run_pii_replacement(spark, CASES.values()), strict=True))


def extract_surrogate(results, mention):
    return re.fullmatch(r"See \((.*)\)### now\.", results[f"mention {mention}"].text)[1]


def character_shape(text):
    for pattern, placeholder in [
        ("[a-z]", "a"),
        ("[A-Z]", "A"),
        (r"\d", "9"),
        ("[а-я]", "я"),
    ]:
        text = re.sub(pattern, placeholder, text)
    return text


@pytest.mark.parametrize(("kind", "mention"), PII_MENTIONS)
def test_surrogate_is_valid_and_preserves_format(results, kind, mention):
    surrogate = extract_surrogate(results, mention)
    assert results[f"mention {mention}"].kinds == [kind]
    assert surrogate != mention and character_shape(surrogate) == character_shape(
        mention
    )
    compact = surrogate.replace(" ", "")
    if kind == "card":
        assert (
            sum(sum(divmod(int(d) << n % 2, 10)) for n, d in enumerate(compact[::-1]))
            % 10
            == 0
        )
    if kind == "iban":
        assert (
            int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1
        )
    if kind.startswith("ip"):
        ipaddress.ip_address(surrogate)


def test_non_pii_text_is_unchanged(results):
    for i, text in enumerate(NON_PII_TEXTS):
        assert (results[f"harmless {i}"].text, results[f"harmless {i}"].kinds) == (
            text,
            [],
        )
    assert re.fullmatch(
        'token = "(?!01234)[0-9a-f]{32}" and 4111111111111112', results["assigned"].text
    )


def test_format_variants_of_an_entity_share_a_surrogate(results):
    email, phone, card = results["spellings"].text.split("|")
    assert email == extract_surrogate(results, "Jo.Bloggs7@mail.example.org").upper()
    assert re.findall(r"\d", phone) == re.findall(
        r"\d", extract_surrogate(results, "+1 (202) 555-0143")
    )
    assert card.replace("-", "") == extract_surrogate(results, "4111111111111111")


def test_names_preserve_gender_script_and_coreference(results):
    pattern = r"(\w+) (\w+) met (\w+) \2\. Mrs\. \2 ran; (\w+), said \1 to (\w+) ([А-Я][а-я]+ова)\."
    match = re.fullmatch(pattern, results["names"].text)
    female_name, surname, male_name, upper_surname, cyrillic_name, cyrillic_surname = (
        match.groups()
    )
    assert female_name in set(GIVEN_NAMES["Latin", "female"]) - {"Mary"}
    assert male_name in set(GIVEN_NAMES["Latin", "male"]) - {"John"}
    assert cyrillic_name in set(GIVEN_NAMES["Cyrillic", "female"]) - {"Анна"}
    assert upper_surname == surname.upper() != "QUILL" and cyrillic_surname != "Петрова"


@pytest.mark.parametrize(("name", "form"), FULL_NAMES.items())
def test_replaces_every_given_name_and_surname_in_full_names(results, name, form):
    surrogates = re.fullmatch(form, results[name].text).groups()
    assert not set(surrogates) & set(re.findall(r"\w+", name))


def test_replacement_letters_preserve_unicode_script(results):
    def get_scripts(text):
        return [unicodedata.name(character).split()[0] for character in text]

    old = CASES["scripts"]
    new = results["scripts"].text
    assert get_scripts(new) == get_scripts(old)
    assert set(re.split("[.@]", new)) & set(re.split("[.@]", old)) == {"org"}


def test_all_entities_in_long_text_get_distinct_surrogates(results):
    old, new = (
        set(re.findall(r"\S+@\S+", text))
        for text in (CASES["long"], results["long"].text)
    )
    assert len(new) == 3000 and not old & new
    assert re.sub(r"\S+@\S+", "", results["long"].text) == re.sub(
        r"\S+@\S+", "", CASES["long"]
    )


def test_surrogates_stay_distinct_when_value_space_is_exhausted(spark):
    # There are only 105 consonant-vowel surnames, and 70 of them appear in the input.
    surnames = [
        consonant + vowel for consonant in "BCDFGHJKLNPRTV" for vowel in "aeiou"
    ]
    surrogates = {
        row.text[3:]
        for row in run_pii_replacement(spark, [f"Dr {surname}" for surname in surnames])
    }
    assert len(surrogates) == len(surnames) and not surrogates & set(surnames)


def test_surrogates_are_deterministic_per_hmac_key(spark, results):
    text = CASES["mention 203.0.113.57"]
    same_key_text, other_key_text = (
        run_pii_replacement(spark, [text], key)[0].text
        for key in ("test key", "other key")
    )
    assert results["mention 203.0.113.57"].text == same_key_text != other_key_text
    for key in ("short", "long " * 20):
        digest = spark.range(1).select(hmac_sha256(key, lit("é"))).first()[0]
        assert digest == hmac.digest(key.encode(), "é".encode(), "sha256").hex()


def test_preserves_edge_case_rows_and_conflicting_columns_without_python_udfs(
    spark, capsys
):
    conflicting_columns = dict.fromkeys(
        ["row_0", "found_0", "kind", "value", "surrogate"], lit("mine")
    )
    docs = documents(
        spark, [*EDGE_CASE_ROWS, *[(None, "at 203.0.113.57")] * 2]
    ).withColumns(conflicting_columns)
    result_df = pseudonymize(docs, "test key")
    assert result_df.dtypes == docs.dtypes
    changed_rows = result_df.exceptAll(docs).collect()
    assert len(changed_rows) == 2 and changed_rows[0] == changed_rows[1]
    assert_same_rows(result_df.drop("text"), docs.drop("text"))
    result_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert pseudonymized_documents(spark, write_corpus(tmp_path)).collect() == []
