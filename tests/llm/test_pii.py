"""Tests for PII replacement. All names, addresses, numbers and credentials are synthetic."""

import ipaddress
import re
import unicodedata
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import concat, lit

from gridshift.llm.entities import GIVEN_NAMES
from gridshift.llm.pii import replace_personal_data
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    collect_by_id,
    documents,
    make_edge_case_documents,
    get_executed_plan,
    random_words,
    collect_rows,
)

PII_MENTIONS = {
    "email": ("write to <", "Jo.Doe-7@mail.example.com", ">."),
    "same email": ("", "JO.DOE-7@MAIL.EXAMPLE.COM", "!!"),
    "phone": ("call +1 ", "(202) 555-0147", ", please"),
    "same phone": ("", "202.555.0147", ""),
    "foreign phone": ("Tel. +49 ", "30 5550123", "."),
    "card": ("", "4000123412341234", "###"),
    "same card": ("paid by ", "4000-1234-1234-1234", ""),
    "iban": ("IBAN ", "DE00 1234 5678 9012 3456 78", " please"),
    "national id": ("SSN ", "000-12-3456", ""),
    "address": ("from ", "203.0.113.42", "."),
    "password": ("DB_PASSWORD=", "hunter-Two2", ";"),
    "token": ('token = "', "0123456789abcdef0123456789abcdef", '"'),
    "access key": ("AKIA", "MADEUPMADEUP1234", " leaked"),
    "web token": ("Bearer eyJ", "madeUpHead0.madeUpBody1.made-up_seal2", ""),
    "bearer token": ("Authorization: Bearer ", "made.up-0123456789xyz", "."),
    "long address": ("2001", ":db8:85a3:8d3:1319:8a2e:370:7348", ","),
    "short address": ("[2001", ":db8::ab12:7", "]:443"),
    "same short address": ("2001", ":DB8::AB12:7", ""),
    "adapter": ("ether ", "00:00:5e:00:53:af", " up"),
}
PERSON_NAME_TEXTS = [
    "Mary Quillon met James Quillon. Later Quillon thanked Mary and Dr. Ostrander.",
    "Вчера Ольга Зорькина и Иван Лаптев спорили.",
    "Η Ελένη Ζαφειρίου και ο Γεώργιος Λάμπρος",
    "Frau Özbay-Krüger traf Mr. O'Dowd und Mrs. Quillon",
]
CLEAN_TEXTS = [
    "Version 1.2.3.4.5 of 2024-01-31 costs 1,299.00 at 12:30; see 999.1.1.1 and id 1700000000000.",
    "The Apache License and the General Public License. Mary had a secret: nothing. Anna Anna.",
    "Follow @someone, a token of thanks, x = y, user@localhost, +1 point.",
    "Call face::add at 2024:01:31 with the digest 00:11:22:33:44:55:66:77. Bearer of good news.",
    "Titles alone name nobody: Herr Dr.",
]


def run_pii_replacement(spark, texts, key="test key"):
    text_by_id = collect_by_id(
        replace_personal_data(documents(spark, enumerate(texts)), key), "text"
    )
    return [text_by_id[i] for i in range(len(text_by_id))]


@pytest.fixture(scope="module")
def new(spark):
    texts = [*map("".join, PII_MENTIONS.values()), *PERSON_NAME_TEXTS, *CLEAN_TEXTS]
    return dict(zip(texts, run_pii_replacement(spark, texts), strict=True))


@pytest.fixture(scope="module")
def surrogate(new):
    return {
        name: new[prefix + value + suffix].removeprefix(prefix).removesuffix(suffix)
        for name, (prefix, value, suffix) in PII_MENTIONS.items()
    }


def shape(text):
    """Map letters and digits to their Unicode category and script; keep other characters as is."""
    return [
        (unicodedata.category(c), unicodedata.name(c)[:5]) if c.isalnum() else c
        for c in text
    ]


def extract_digits(text):
    return re.sub(r"\D", "", text)


def test_replaces_each_mention_preserving_format(surrogate):
    for name, (_, value, _) in PII_MENTIONS.items():
        assert surrogate[name] != value
        assert shape(surrogate[name]) == shape(value)


def test_surrogates_are_valid_for_their_type(surrogate):
    luhn_terms = [int(digit) * (2 - i % 2) for i, digit in enumerate(surrogate["card"])]
    assert surrogate["card"][0] == "4"
    assert sum(sum(divmod(term, 10)) for term in luhn_terms) % 10 == 0
    iban = surrogate["iban"].replace(" ", "")
    assert (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )
    assert ipaddress.ip_address(surrogate["address"])
    assert ipaddress.ip_address("2001" + surrogate["long address"])
    assert ipaddress.ip_address("2001" + surrogate["short address"])
    assert bytes.fromhex(surrogate["adapter"].replace(":", ""))
    assert bytes.fromhex(surrogate["token"])
    assert surrogate["email"].endswith(".com")


def test_same_entity_gets_same_surrogate_across_formats(surrogate):
    assert surrogate["email"].upper() == surrogate["same email"]
    assert surrogate["short address"].upper() == surrogate["same short address"]
    assert extract_digits(surrogate["phone"]) == extract_digits(surrogate["same phone"])
    assert surrogate["card"] == extract_digits(surrogate["same card"])


def test_name_surrogates_preserve_gender_script_and_coreference(new):
    english, russian, greek, german = (
        re.findall(r"[\w'-]+", new[text]) for text in PERSON_NAME_TEXTS
    )
    given_names = {
        ("latin", "female"): english[0],
        ("latin", "male"): english[3],
        ("cyrillic", "female"): russian[1],
        ("cyrillic", "male"): russian[4],
        ("greek", "female"): greek[1],
        ("greek", "male"): greek[5],
    }
    assert all(
        name in GIVEN_NAMES[group].split() for group, name in given_names.items()
    )
    assert english[0] == english[8]
    assert english[1] == english[4] == english[6] == german[-1] != english[-1]
    suffixes = russian[2][-3:], russian[5][-2:], greek[2][-2:], greek[6][-2:]
    assert suffixes == ("ина", "ев", "ου", "ος")
    assert shape(russian[2] + greek[6] + german[1]) == shape(
        "ЗорькинаΛάμπροςÖzbay-Krüger"
    )
    unchanged_words = [
        a
        for text in PERSON_NAME_TEXTS
        for a, b in zip(text.split(), new[text].split())
        if a == b
    ]
    assert " ".join(unchanged_words) == (
        "met Later thanked and Dr. Вчера и спорили. Η και ο Frau traf Mr. und Mrs."
    )


def test_hyphenated_name_parts_preserve_coreference(spark):
    (text,) = run_pii_replacement(
        spark, ["Frau Özbay-Krüger, Krüger und das Anti-Özbay-Lager"]
    )
    _, first, second, standalone, _, _, prefix, embedded, suffix = re.findall(
        r"\w+", text
    )
    assert (embedded, standalone, prefix, suffix) == (first, second, "Anti", "Lager")
    assert not {first, second} & {"Özbay", "Krüger"}


def test_replaces_thousands_of_names_in_one_document(spark):
    originals = sorted(
        {f"Quill{word}" for word in random_words("register", 9000, vocabulary=10**6)}
    )
    (text,) = run_pii_replacement(
        spark, [" ".join(f"Mr. {name} is {name}. Next" for name in originals)]
    )
    with_title, without_title = zip(*re.findall(r"Mr\. (\w+) is (\w+)\. Next", text))
    assert with_title == without_title
    assert len(set(without_title) - set(originals)) == len(originals)


def test_no_pii_remains_in_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_dirs = set(checkpoint_dir.iterdir())
    run_pii_replacement(spark, ["Ask Mrs. Quillon at jo.doe@mail.example.com"])
    new_files = [
        file
        for new_dir in set(checkpoint_dir.iterdir()) - existing_dirs
        for file in new_dir.rglob("*.parquet")
    ]
    contents = str([pq.read_table(file).to_pylist() for file in new_files])
    assert "Ask Mrs." in contents
    assert not re.search("Quillon|jo.doe", contents)


def test_texts_without_pii_are_unchanged(new):
    assert [new[text] for text in CLEAN_TEXTS] == CLEAN_TEXTS


def test_surrogates_are_deterministic_per_key(spark, new):
    text = "".join(PII_MENTIONS["email"])
    assert (
        run_pii_replacement(spark, [text])
        == [new[text]]
        != run_pii_replacement(spark, [text], "another key")
    )


def test_surrogates_avoid_collisions_in_small_value_space(spark):
    originals = [".".join(f"{number:04}") for number in range(1111, 1700)]
    first, second = (
        text.split()
        for text in run_pii_replacement(spark, [originals, originals[::-1]])
    )
    assert first == second[::-1]
    assert len(set(first) - set(originals)) == len(originals)


def test_surrogate_format_expands_when_attempts_are_exhausted(spark, monkeypatch):
    monkeypatch.setattr("gridshift.llm.surrogates.ATTEMPTS_IN_FORMAT", 1)
    originals = [first + second for first in "AEIOU" for second in "aeiou"]
    surrogates = {
        text.split()[1]
        for text in run_pii_replacement(spark, [f"Mr. {name}" for name in originals])
    }
    assert len(surrogates - set(originals)) == len(originals)


def test_preserves_edge_case_rows(spark):
    clean_rows = collect_rows(
        replace_personal_data(make_edge_case_documents(spark), "key")
    )
    assert [(row["text"], row["n_replaced"]) for row in clean_rows] == [
        (row[1], 0) for row in EDGE_CASE_ROWS
    ]

    docs_df = make_edge_case_documents(spark)
    text_with_email = concat("text", lit(" x@example.org"))
    result_df = replace_personal_data(
        docs_df.withColumn("text", text_with_email), "key"
    )
    rows = collect_rows(result_df)
    assert sorted(row["n_replaced"] for row in rows) == [0] * 2 + [1] * (
        len(EDGE_CASE_ROWS) - 2
    )
    assert not any("example" in (row["text"] or "") for row in rows)
    assert any((row["text"] or "").startswith(LONG_TEXT) for row in rows)
    assert_extra_columns_preserved(clean_rows + rows)
    assert "Python" not in get_executed_plan(result_df)


def test_empty_input_returns_no_rows(spark):
    assert run_pii_replacement(spark, []) == []
