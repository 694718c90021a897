"""Keyed surrogates that preserve entity type, script and format, using built-in expressions."""

import hmac
import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    concat_ws,
    conv,
    format_string,
    left,
    length,
    lit,
    lower,
    overlay,
    pmod,
    regexp_count,
    regexp_extract,
    repeat,
    reverse,
    right,
    sha2,
    split,
    str_to_map,
    substr,
    transform,
    translate,
    upper,
    when,
    xxhash64,
)

from gridshift.functions.evaluation import let_bind
from gridshift.llm.entities import (
    GIVEN_NAME,
    GIVEN_NAMES,
    SURNAME,
    is_case_insensitive,
    is_numeric_kind,
)

# After this many collisions, the format is considered saturated and each retry adds a character.
ATTEMPTS_IN_FORMAT = 12

# Replacement alphabet per character class. Vowels map to vowels to keep names pronounceable.
_ALPHABETS = {
    r"\d": string.digits,
    "[aeiouà-æè-ïò-öø-ü]": "aeiou",
    "[аеёиіоуыэюя]": "аеиоу",
    "[αεηιουωάέήίόύώ]": "αεηιο",
    r"\p{IsCyrillic}": "бвгдзклмнпрст",
    r"\p{IsGreek}": "βγδκλμνπρτφχ",
    r"\p{IsArabic}": "بتجدرسعفكلمن",
    r"\p{IsHebrew}": "בגדהזחלסקרשת",
    r"\p{IsHan}": "山川田中木林森石金月花明",
    r"\p{L}": "bcdfghklmnprstvz",
}

# Surname suffixes that indicate gender and are therefore preserved.
_GENDERED_ENDING = "(?<=..)(?:[оеё]ва?|ина?|ск(?:ий|ая)|[οόηήαά]ς|ο[υύ]|ová|sk[ai])$"


def generate_surrogate(kind: Column, entity: Column, key: str, attempt: int) -> Column:
    """Generate a deterministic surrogate that cannot be reversed without the key."""

    def generate_from_seed(seed: Column) -> Column:
        randomized = _randomize_characters(entity, seed)
        candidate = (
            when(kind == GIVEN_NAME, _build_given_name_map(key)[entity])
            .when(
                kind == SURNAME, _preserve_suffix(randomized, entity, _GENDERED_ENDING)
            )
            .when(kind == "email", _preserve_suffix(randomized, entity, r"\.[^.]+$"))
            .when(kind == "ip_address", _randomize_ip_address(entity, seed))
            .when(
                kind == "card",
                _with_luhn_digit(overlay(randomized, left(entity, lit(1)), 1)),
            )
            .when(
                kind == "iban",
                _build_iban(left(entity, lit(2)), substr(randomized, lit(5))),
            )
            .when(
                entity.rlike("^(?i)[0-9a-f:]+$"),
                _randomize_characters(entity, seed, {"[a-f]": "abcdef"}),
            )
            .otherwise(randomized)
        )
        pad_length = attempt - ATTEMPTS_IN_FORMAT + 1
        if pad_length <= 0:
            return candidate
        padding = _randomize_characters(
            repeat(right(entity, lit(1)), pad_length), reverse(seed)
        )
        return concat(candidate, padding)

    # Use HMAC-style nested hashing so known entity-surrogate pairs do not reveal other mappings.
    inner, outer = (
        hmac.digest(key.encode(), label, "sha256").hex() for label in (b"in", b"out")
    )
    message = concat_ws("\n", lit(inner), kind, lit(attempt), entity)
    return let_bind(
        sha2(concat(lit(outer), sha2(message, 256)), 256), generate_from_seed
    )


def match_format(value: Column, kind: Column, surrogate: Column) -> Column:
    """Format the surrogate to match the separators and capitalization of a mention's ``value``."""

    def substitute_alphanumeric(character: Column, index: Column) -> Column:
        pos = regexp_count(left(value, index + 1), lit(r"[A-Z\d]"))
        replacement = substr(
            surrogate, pos, when(index + 1 < length(value), 1).otherwise(99)
        )
        return when(character.rlike(r"[A-Z\d]"), replacement).otherwise(character)

    def match_case(character: Column, index: Column) -> Column:
        is_upper = substr(value, index + 1, lit(1)).rlike(r"\p{Lu}")
        return when(is_upper, upper(character)).otherwise(character)

    return (
        when(is_numeric_kind(kind), _map_characters(value, substitute_alphanumeric))
        .when(is_case_insensitive(kind), _map_characters(surrogate, match_case))
        .otherwise(surrogate)
    )


def _map_characters(
    text: Column, replace: Callable[[Column, Column], Column]
) -> Column:
    return array_join(transform(split(text, ""), replace), "")


def _seeded_random_int(seed: Column, index: Column, n_choices: Column) -> Column:
    return pmod(xxhash64(index, seed), n_choices).cast("int")


def _randomize_characters(
    text: Column, seed: Column, extra_alphabets: dict[str, str] | None = None
) -> Column:
    """Replace each letter and digit with a random one of the same class and case."""

    def replace(character: Column, index: Column) -> Column:
        lowercase = lower(character)
        candidates = (
            when(
                lowercase.rlike(pattern),
                lit(list(alphabet))[_seeded_random_int(seed, index, len(alphabet))],
            )
            for pattern, alphabet in {**(extra_alphabets or {}), **_ALPHABETS}.items()
        )
        return let_bind(
            coalesce(*candidates, character),
            lambda new_char: when(lowercase == character, new_char).otherwise(
                upper(new_char)
            ),
        )

    return _map_characters(text, replace)


def _preserve_suffix(surrogate: Column, entity: Column, pattern: str) -> Column:
    suffix = regexp_extract(entity, pattern, 0)
    return concat(left(surrogate, length(entity) - length(suffix)), suffix)


def _build_given_name_map(key: str) -> Column:
    """Map each given name to a different one of the same script and gender via a keyed cycle."""
    pairs = []
    for names in GIVEN_NAMES.values():
        cycle = sorted(
            names.split(), key=lambda n: hmac.digest(key.encode(), n.encode(), "sha256")
        )
        pairs += (
            f"{name}:{successor}"
            for name, successor in zip(cycle, cycle[1:] + cycle[:1])
        )
    return str_to_map(lit(",".join(pairs)))


def _randomize_ip_address(address: Column, seed: Column) -> Column:
    """Replace each octet with a random valid octet that has the same number of digits."""

    def replace(octet: Column, index: Column) -> Column:
        minimum, n_choices = (
            lit(v)[length(octet) - 1] for v in ([1, 10, 100], [9, 90, 155])
        )
        return (minimum + _seeded_random_int(seed, index, n_choices)).cast("string")

    return array_join(transform(split(address, r"\."), replace), ".")


def _with_luhn_digit(number: Column) -> Column:
    """Replace the last digit with a valid Luhn check digit."""

    def weight_digit(digit: Column, index: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(index % 2 == 0, doubled).otherwise(digit).cast("int")

    def append_check_digit(reversed_digits: Column) -> Column:
        terms = transform(split(reversed_digits, ""), weight_digit)
        check_digit = pmod(
            aggregate(terms, lit(0), lambda acc, term: acc - term), lit(10)
        )
        return concat(reverse(reversed_digits), check_digit.cast("string"))

    return let_bind(substr(reverse(number), lit(2)), append_check_digit)


def _build_iban(country: Column, account: Column) -> Column:
    """Build an IBAN with valid check digits from a country code and account number."""

    def update_mod97(acc: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (acc * when(number < 10, 10).otherwise(100) + number) % 97

    def insert_check_digits(bban: Column) -> Column:
        remainder = aggregate(
            split(concat(bban, country, lit("00")), ""), lit(0), update_mod97
        )
        return concat(country, format_string("%02d", 98 - remainder), bban)

    return let_bind(account, insert_check_digits)
