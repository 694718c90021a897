"""Detect PII and secrets with built-in regular expressions.

A *mention* is one occurrence of an *entity* in a text. It has a ``lead`` (a prefix to preserve,
such as ``password=`` or a country code) and a ``value`` to redact. Mentions of the same entity may
be formatted differently.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from gridshift.functions.evaluation import let_bind
from gridshift.llm.corpus import binary_search

# Common given names by script and gender, excluding names that are also ordinary words.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): """Aisha Alice Ana Anna Barbara Beatriz Brigitte Carmen Catherine Chloé
        Claudia Elena Elizabeth Emily Emma Fatima Françoise Giulia Hannah Isabel Isabelle Jane
        Jennifer Jessica Julia Karen Katharina Laura Linda Lisa Lucía Margaret Maria María Marie
        Mary Monika Nathalie Olivia Patricia Petra Priya Sabine Sarah Sofia Sophie Susan Ursula""",
    (
        "latin",
        "male",
    ): """Ahmed Alejandro Andreas Andrew Antonio Carlos Charles Christopher Daniel
        David Francisco François Giovanni Hans Jacques James Javier John José Joseph Juan Jürgen
        Klaus Luis Manuel Marco Matthew Michael Michel Miguel Mohammed Nicolas Pablo Paul Pedro
        Peter Philippe Pierre Rahul Richard Robert Stefan Steven Thomas William Wolfgang""",
    (
        "cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия",
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Павел Сергей",
    ("greek", "female"): "Αικατερίνη Βασιλική Δήμητρα Ελένη Μαρία Σοφία",
    ("greek", "male"): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης",
}
GIVEN_NAME, SURNAME = "given_name", "surname"

# Honorifics that mark the following capitalized word as a name.
_TITLE_PATTERN = r"(?:(?:Mr|Mrs|Ms|Dr|Prof|Mme|Mlle|Sr|Sra)\.?|Herr|Frau|Madame|Monsieur|Señor|Señora)"
_NAME_PATTERN = r"\p{Lu}(?:\p{Ll}{1,30}|(?='))(?:['-]?\p{Lu}\p{Ll}{1,30})?(?<=\p{Ll})"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEX = "[0-9A-Fa-f]"
# The first group of a global, unique local or link-local IPv6 address.
_IPV6_START = rf"(?:[23]{_HEX}{{3}}|(?i:f[cd]{_HEX}{{2}}|fe80))"
_SECRET_NAME = r"(?i:password|passwd|pwd|secret|token|(?:api|access|secret)[_-]?key)"
# Mentions start at a word boundary and can't end mid-word or mid-number; letters may follow digits.
_START = r"(?<![\p{LC}\p{Nd}])"
_END = r"(?!\p{Nd}|(?<=\p{LC})\p{LC})"
# Fast path: reject plain lowercase words, which make up most text and never start a mention.
_PLAIN_WORD_GUARD = r"(?!\p{Ll}++[.,]? [^ =:])"


@dataclass(frozen=True)
class EntityPattern:
    """One format of an entity ``kind``, as prefix and value regexes without capturing groups."""

    kind: str
    lead: str
    value: str


# Order matters: the first pattern that matches at a given position takes precedence.
ENTITY_PATTERNS = (
    EntityPattern(
        "secret",
        _SECRET_NAME
        + r"""["']? {0,3}(?:= {0,3}["']?+|: {0,3}["']?+(?=[^\s"'\d]{0,64}\d))""",
        r"""[^\s"']{5,}[A-Za-z0-9]""",
    ),
    EntityPattern(
        "secret", "AKIA|ASIA|gh[opsu]_|xox[abp]-|sk-|sk_live_", "[A-Za-z0-9]{16,}+"
    ),
    EntityPattern("secret", "eyJ", r"[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+"),
    EntityPattern(
        "secret", "Bearer (?!eyJ)", r"(?=[\w.+/-]{0,64}\d)[\w.+/-]{15,}[A-Za-z0-9]"
    ),
    EntityPattern(
        "email",
        "",
        r"[\p{LC}\d][\p{LC}\d._%+-]{0,63}+@(?:[\p{LC}\d-]{1,63}+\.){1,8}\p{LC}{2,24}",
    ),
    EntityPattern(
        "iban", "", r"[A-Z]{2}\d\d ?[A-Z\d]{4}(?: ?\d{4}){2,6}(?: ?\d{1,3})?"
    ),
    EntityPattern("ip_address", "", rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)"),
    EntityPattern(
        "ipv6_address",
        _IPV6_START,
        rf"(?::{_HEX}{{1,4}}){{7}}|(?::{_HEX}{{1,4}}){{0,5}}:(?::{_HEX}{{1,4}}){{1,6}}",
    ),
    EntityPattern(
        "mac_address",
        "",
        rf"(?<!:{_HEX}{{2}}:){_HEX}{{2}}(?::{_HEX}{{2}}){{5}}(?!:{_HEX})",
    ),
    EntityPattern(
        "card", "", r"\d{15,16}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}"
    ),
    EntityPattern("national_id", "", r"\d{3}-\d\d-\d{4}"),
    EntityPattern(
        "phone", r"(?:\+\d{1,3}[ .-]?)?", r"(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
    ),
    EntityPattern(
        "phone", r"\+(?:[17]|\d{3}(?=[ .-])|\d\d)[ .-]?", r"\(?\d(?:\)?[ .-]?\d){6,11}"
    ),
)

_ANY_ENTITY_PATTERN = "|".join(
    f"(?:{pattern.lead})(?:{pattern.value})" for pattern in ENTITY_PATTERNS
)
_GIVEN_NAME_PATTERN = "|".join(
    name for names in GIVEN_NAMES.values() for name in names.split()
)
_PERSON_PATTERN = (
    r"(?=\p{Lu}\p{Ll}{1,30}+\.? \p{Lu})"
    rf"(?:(?:{_TITLE_PATTERN} ){{1,3}}+{_NAME_PATTERN}(?: {_NAME_PATTERN})?"
    rf"|({_GIVEN_NAME_PATTERN}) (?!\1{_END})(?:(?:{_GIVEN_NAME_PATTERN}) )?{_NAME_PATTERN})"
)
_NAME_PART_PATTERN = r"(?:\p{Lu}\p{Ll}{1,30}+){1,2}"


def might_have_mention(text: Column) -> Column:
    """Prefilter in one pass: return false if the text is null or definitely has no mentions."""
    return coalesce(
        regexp_like(text, _whole_word_pattern(_ANY_ENTITY_PATTERN, _PERSON_PATTERN)),
        lit(False),
    )


def extract_candidates(text: Column) -> Column:
    """Extract candidate mentions: all ``ENTITY_PATTERNS`` matches and all capitalized words."""
    return regexp_extract_all(
        text, _whole_word_pattern(_ANY_ENTITY_PATTERN, _NAME_PART_PATTERN), 0
    )


def split_on_candidates(text: Column) -> Column:
    """Return the text segments before, between and after the ``extract_candidates`` matches."""
    return split(text, _whole_word_pattern(_ANY_ENTITY_PATTERN, _NAME_PART_PATTERN))


def extract_mentions(text: Column) -> Column:
    """Extract each ``mention`` with its index (``place``) in the ``extract_candidates`` result.

    A name is detected when a title or known given name precedes a capitalized word. Its parts are
    then matched anywhere in the text, so a later standalone "Smith" is also found.
    """
    full_names = array_join(
        regexp_extract_all(text, _whole_word_pattern(_PERSON_PATTERN), 0), " "
    )
    name_parts = array_distinct(split(full_names, "[ '-]"))
    names = sort_array(
        F.filter(name_parts, lambda part: ~part.rlike(f"^{_TITLE_PATTERN}?$"))
    )
    candidates = transform(
        extract_candidates(text),
        lambda match, i: struct(i.alias("place"), match.alias("mention")),
    )

    def is_mention(match: Column, names: Column) -> Column:
        return (
            ~match.rlike(f"^{_NAME_PART_PATTERN}$")
            | binary_search(names, match).isNotNull()
        )

    return let_bind(
        names,
        lambda names: F.filter(candidates, lambda c: is_mention(c["mention"], names)),
    )


def parse_mention(mention: Column) -> Column:
    """Parse a mention into a struct of ``kind``, ``lead``, ``value`` and normalized ``entity``."""

    def build_struct(kind: Column, prefix: Column) -> Column:
        value = substr(mention, length(prefix) + 1)
        return struct(kind.alias("kind"), prefix.alias("lead"), value.alias("value"))

    def try_pattern(pattern: EntityPattern) -> Column:
        regex = f"^({pattern.lead})(?:{pattern.value})$"
        return when(
            mention.rlike(regex),
            build_struct(lit(pattern.kind), regexp_extract(mention, regex, 1)),
        )

    is_given_name = mention.isin(
        [name for names in GIVEN_NAMES.values() for name in names.split()]
    )
    name_fallback = build_struct(
        when(is_given_name, GIVEN_NAME).otherwise(SURNAME), lit("")
    )
    return let_bind(
        coalesce(*map(try_pattern, ENTITY_PATTERNS), name_fallback),
        lambda parsed: parsed.withField(
            "entity", _normalize_entity(parsed["kind"], parsed["value"])
        ),
    )


def is_numeric_kind(kind: Column) -> Column:
    """Return whether entities of this kind are compared ignoring separators and brackets."""
    return kind.isin("iban", "card", "national_id", "phone")


def is_case_insensitive(kind: Column) -> Column:
    """Return whether entities of this kind are compared case-insensitively."""
    return kind.isin("email", "ipv6_address", "mac_address")


def _whole_word_pattern(*alternatives: str) -> Column:
    return lit(f"{_START}{_PLAIN_WORD_GUARD}(?:{'|'.join(alternatives)}){_END}")


def _normalize_entity(kind: Column, value: Column) -> Column:
    return (
        when(is_numeric_kind(kind), regexp_replace(value, r"[^A-Z\d]", ""))
        .when(is_case_insensitive(kind), lower(value))
        .otherwise(value)
    )
