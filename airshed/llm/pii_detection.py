"""Detect PII and credentials with Spark regular expressions, and validate their checksums."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    concat,
    conv,
    flatten,
    get,
    initcap,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    when,
)

from airshed.llm import person_names as names

EMAIL = "email"
SECRET = "secret"
IBAN = "iban"
CARD = "card"
PHONE = "phone"
SSN = "ssn"
IPV4 = "ipv4"
IPV6 = "ipv6"
MAC = "mac"
NAME = "name"
STREET = "street"

# Phone numbers are matched on their trailing digits. Country and trunk prefixes are left unchanged.
PHONE_DIGITS = 9

# Street types (compound suffixes in German) and the particles that link them to a street name.
_ENGLISH_STREETS = "Avenue|Boulevard|Drive|Lane|Road|Street|Ave|Blvd|Rd|St"
_FRENCH_STREETS = "allée|avenue|boulevard|chemin|impasse|quai|rue"
_GERMAN_STREETS = "allee|gasse|platz|strasse|straße|weg"
_SPANISH_STREETS = "Avenida|Calle|Camino|Paseo|Plaza"
_PARTICLES = "de|del|des|du|la|las|los"
# Matches a non-identifying word or word suffix in an address.
STREET_TERM = (
    rf"(?i)(?:\A(?:{_ENGLISH_STREETS}|{_FRENCH_STREETS}|{_SPANISH_STREETS}|{_PARTICLES})"
    rf"|{_GERMAN_STREETS})\z"
)


class EntityPattern(NamedTuple):
    """Regexes for one entity type: the `lead` prefix is preserved and the `value` is replaced."""

    kind: str
    lead: str
    value: str


_LETTER = "A-Za-zÀ-ɏͰ-ӿ"
_EMAIL_LOCAL_CHAR = f"[{_LETTER}0-9_.%+-]"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_HEX = "[0-9A-Fa-f]"
_HEXTET = f"{_HEX}{{1,4}}"
_NUMBER_START = r"(?<!\d[.-])"
_NUMBER_END = r"(?![.-]?\d)"
_SECRET_CHAR = r"""[^\s"',;&<>]"""
_SECRET_ASSIGNMENT = r"""(?i:password|passwd|pwd|secret|token|(?:api|access)[_-]?key)["']? ?[=:] ?["']?"""

_TITLES = "|".join(names.FEMALE_TITLES + names.MALE_TITLES + names.OTHER_TITLES)
_TITLE = rf"(?<!\p{{L}})(?:{_TITLES})\.? "
_GIVEN_NAMES = "|".join(
    names.get_given_names(names.FEMALE) + names.get_given_names(names.MALE)
)
# A capitalized or all-caps word that is not the start of an email address.
_CAPITALIZED_WORD = (
    r"(?<!\p{L})(?:O['’])?\p{Lu}(?:\p{Ll}++(?:\p{Lu}\p{Ll}++)?|\p{Lu}{2,}+)"
    r"(?![\p{L}\d@_]|[.-][\w.-]{1,64}@)"
)
# A name must not consume the next entity's prefix, or that entity would go undetected.
_NAME_WORD = rf"(?!{_TITLE}\p{{Lu}}|{_SECRET_ASSIGNMENT}){_CAPITALIZED_WORD}(?:-(?!{_SECRET_ASSIGNMENT}){_CAPITALIZED_WORD})?"
_NAME_SEPARATOR = "[ -]"
# An all-caps third word is more likely an abbreviation than part of the name.
_TRAILING_NAME_WORDS = rf" {_NAME_WORD}(?: (?!\p{{Lu}}{{2}}){_NAME_WORD})?"

_HOUSE_NUMBER = rf"{_NUMBER_START}[1-9]\d{{0,4}}[A-Za-z]?(?!\w){_NUMBER_END}"
_STREET_NAME = f"(?:(?:{_PARTICLES}) ){{0,2}}{_NAME_WORD}(?: {_NAME_WORD}){{0,2}}"

ENTITY_PATTERNS = (
    EntityPattern(
        EMAIL,
        "",
        rf"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}++@(?:[{_LETTER}0-9-]++\.){{1,16}}[{_LETTER}]{{2,}}",
    ),
    EntityPattern(SECRET, "A[KS]IA", "[A-Z0-9]{16,}"),
    EntityPattern(SECRET, "gh[opsu]_|xox[abp]-|[sr]k_live_|AIza", r"[\w-]{20,}"),
    EntityPattern(
        SECRET,
        _SECRET_ASSIGNMENT,
        rf"(?={_SECRET_CHAR}{{0,256}}\d|(?<=[=\"'])){_SECRET_CHAR}{{5,}}[A-Za-z0-9]",
    ),
    EntityPattern(
        IBAN, "", r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)"
    ),
    EntityPattern(MAC, "", rf"(?:{_HEX}{{2}}:){{5}}{_HEX}{{2}}(?!:?\w)"),
    EntityPattern(
        IPV6,
        "",
        rf"{_HEX}{{4}}(?:(?::{_HEXTET}){{7}}|(?::{_HEXTET}){{0,5}}:(?::{_HEXTET}){{1,6}})(?!:?\w)",
    ),
    EntityPattern(IPV4, "", rf"(?=\d)(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.?\d)"),
    EntityPattern(
        CARD,
        "",
        rf"(?=[2-6]){_NUMBER_START}\d{{4}}"
        rf"(?:\d{{9,15}}|(?:[ -]\d{{4}}){{3}}|[ -]\d{{6}}[ -]\d{{5}}){_NUMBER_END}",
    ),
    EntityPattern(SSN, "", rf"(?=\d){_NUMBER_START}\d{{3}}-\d\d-\d{{4}}{_NUMBER_END}"),
    EntityPattern(
        PHONE,
        "",
        rf"(?=[+(\d]){_NUMBER_START}"
        r"(?:(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
        r"|\+\d(?:[ .()-]{0,2}\d){9,14}"
        r"|0\d(?:[ .]\d\d){4}"
        rf"|0(?=(?:[ /-]?\d){{9}})\d{{2,4}}[ /-]\d{{3,4}} ?\d{{4}}){_NUMBER_END}",
    ),
    EntityPattern(
        STREET,
        "",
        rf"(?=\d){_HOUSE_NUMBER}(?: {_STREET_NAME} (?:{_ENGLISH_STREETS})(?!\p{{L}})"
        rf"|,? (?:{_FRENCH_STREETS}) {_STREET_NAME})"
        rf"|(?:{_SPANISH_STREETS}) {_STREET_NAME},? {_HOUSE_NUMBER}"
        rf"|(?=\p{{Lu}}\p{{Ll}}++ \d)\p{{L}}{{3,40}}(?:{_GERMAN_STREETS}) {_HOUSE_NUMBER}",
    ),
    EntityPattern(NAME, _TITLE, f"{_NAME_WORD}(?:{_TRAILING_NAME_WORDS})?"),
    EntityPattern(
        NAME,
        "",
        # The lookahead rejects most words before they are compared with every given name.
        r"(?=\p{Lu}\p{Ll}++[ -]\p{Lu})(?<!\p{L})"
        rf"(?:{_CAPITALIZED_WORD}-)?(?:{_GIVEN_NAMES})(?:-{_CAPITALIZED_WORD})?(?: [A-Z]\.)?{_TRAILING_NAME_WORDS}",
    ),
)

_ALTERNATIVES = "|".join(
    f"(?:{pattern.lead})(?:{pattern.value})" for pattern in ENTITY_PATTERNS
)
# No entity starts at whitespace or at a lowercase word that is not followed by an assignment.
# Rejecting those first avoids trying every pattern at most positions in the text.
_ENTITY_START = r"(?<![A-Za-z0-9])(?![a-zß-ÿ]*+[,.]?+\s(?![=:]))"
_ENTITY = f"{_ENTITY_START}(?:{_ALTERNATIVES})"
_ENTITY_OR_WORD = f"{_ENTITY_START}(?:{_ALTERNATIVES}|{_CAPITALIZED_WORD})"


def find_candidates(text: Column) -> Column:
    """Extract all substrings that match an entity pattern, including their prefixes."""
    return regexp_extract_all(text, lit(_ENTITY), 0)


def segments(texts: DataFrame) -> DataFrame:
    """Split each text into segments at its entity mentions.

    Expects the columns `number`, `text` and `candidates`. Returns `number`, `place`, the preceding
    non-PII text in `before`, and the mention's `kind`, `surface`, `identity` and `role`.
    Concatenating `before` and `surface` in `place` order reconstructs the text.

    Each word of a person's name, and each half of a hyphenated name, is a separate mention, as is
    every other occurrence of that word in the same text, including in all caps. A segment without
    a mention has an empty `surface` and a null `kind`.
    """
    extract_name = _dispatch_by_pattern(
        lambda p, text: regexp_extract(text, _anchored_regex(p), 2), NAME
    )
    name_words = transform(
        "candidates", lambda text: _split_name(lower(extract_name(text)))
    )
    regex = when(size("people") > 0, _ENTITY_OR_WORD).otherwise(_ENTITY)
    gap_match_pairs = arrays_zip(
        split("text", regex).alias("gap"),
        regexp_extract_all("text", regex, 0).alias("found"),
    )
    matched_text = col("found")
    lead = _dispatch_by_pattern(
        lambda p, text: regexp_extract(text, _anchored_regex(p), 1)
    )(matched_text)
    kind = _dispatch_by_pattern(lambda p, _: lit(p.kind))(matched_text)
    known_name_kind = when(array_contains("people", lower(matched_text)), NAME)
    matches_df = (
        texts.withColumn("people", array_distinct(flatten(array_compact(name_words))))
        .select(
            "number", "people", posexplode(gap_match_pairs).alias("position", "part")
        )
        .select("number", "people", "position", "part.*")
        .withColumns(
            {"kind": coalesce(kind, known_name_kind), "lead": coalesce(lead, lit(""))}
        )
        .withColumn(
            "value", coalesce(substr(matched_text, length("lead") + 1), lit(""))
        )
        .drop("people")
    )
    words = when(col("kind") == NAME, _split_name(col("value"))).otherwise(
        array("value")
    )
    mentions_df = matches_df.select("*", posexplode(words).alias("word", "surface"))
    separator = get(
        regexp_extract_all("value", lit(_NAME_SEPARATOR), 0), col("word") - 1
    )
    preceding_text = when(col("word") == 0, concat("gap", "lead")).otherwise(separator)
    validated_df = mentions_df.withColumn("identity", _canonical_identity()).withColumn(
        "genuine", _is_valid_entity()
    )
    is_valid = col("genuine")
    return validated_df.select(
        "number",
        struct("position", "word").alias("place"),
        when(is_valid, preceding_text)
        .otherwise(concat(preceding_text, "surface"))
        .alias("before"),
        when(is_valid, col("kind")).alias("kind"),
        when(is_valid, col("surface")).otherwise("").alias("surface"),
        when(is_valid, col("identity")).alias("identity"),
        when(col("kind") == NAME, _infer_name_role()).alias("role"),
    )


def identity_char_class(kind: Column) -> Column:
    """Return the regex character class, without brackets, for an identity of the given kind."""
    return when(kind.isin(CARD, PHONE, SSN, IBAN), "0-9A-Z").otherwise(r"\s\S")


def luhn_remainder(digits: Column) -> Column:
    """Return the Luhn sum modulo 10, which is 0 if the check digit is valid."""

    def weight_digit(digit: Column, index: Column) -> Column:
        product = digit.try_cast("int") * (1 + index % 2)
        return when(product > 9, product - 9).otherwise(product)

    weighted_digits = transform(split(reverse(digits), ""), weight_digit)
    return aggregate(weighted_digits, lit(0), lambda acc, x: acc + x) % 10


def iban_remainder(iban: Column) -> Column:
    """Return the IBAN mod-97 remainder, which is 1 if the check digits are valid."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        return concat(remainder.cast("string"), conv(char, 36, 10)).try_cast("int") % 97

    rotated = concat(substr(iban, lit(5)), substring(iban, 1, 4))
    return aggregate(split(rotated, ""), lit(0), update_remainder)


def _split_name(name: Column) -> Column:
    return split(name, _NAME_SEPARATOR)


def _anchored_regex(pattern: EntityPattern) -> str:
    return rf"\A({pattern.lead})({pattern.value})\z"


def _dispatch_by_pattern(
    handler: Callable[[EntityPattern, Column], Column], kind: str | None = None
) -> Callable[[Column], Column]:
    """Return a function that applies `handler` to the first pattern matching a candidate.

    If `kind` is given, only patterns of that kind are tried.
    """
    patterns = [p for p in ENTITY_PATTERNS if kind in (None, p.kind)]
    return lambda text: coalesce(
        *(when(text.rlike(_anchored_regex(p)), handler(p, text)) for p in patterns)
    )


def _canonical_identity() -> Column:
    """Normalize a mention to the canonical form shared by all variants of its entity."""
    kind = col("kind")
    separator_regex = concat(lit("[^"), identity_char_class(kind), lit("]"))
    stripped = regexp_replace("surface", separator_regex, lit(""))
    return (
        when(kind == PHONE, right(stripped, lit(PHONE_DIGITS)))
        .when(kind.isin(SECRET, IBAN), stripped)
        .otherwise(lower(stripped))
    )


def _is_valid_entity() -> Column:
    kind, identity = col("kind"), col("identity")
    return (
        when(kind == CARD, luhn_remainder(identity) == 0)
        .when(kind == IBAN, iban_remainder(identity) == 1)
        .when(kind == NAME, ~identity.endswith("."))
        .otherwise(kind.isNotNull())
    )


def _infer_name_role() -> Column:
    """Classify a name word as a female given name, a male given name or a surname.

    Known given names use their listed gender. Otherwise, the first word of a multi-word name takes
    its gender from the title, falling back to a guess based on its last letter.
    """
    word = initcap("surface")
    title = regexp_replace("lead", r"\.? $", "")
    num_first_name_parts = size(_split_name(substring_index("value", " ", 1)))
    is_first_name = (col("word") < num_first_name_parts) & col("value").contains(" ")
    return (
        when(word.isin(names.get_given_names(names.FEMALE)), names.FEMALE)
        .when(word.isin(names.get_given_names(names.MALE)), names.MALE)
        .when(is_first_name & title.isin(names.FEMALE_TITLES), names.FEMALE)
        .when(is_first_name & title.isin(names.MALE_TITLES), names.MALE)
        .when(
            is_first_name,
            when(word.rlike("[aeаяαη]$"), names.FEMALE).otherwise(names.MALE),
        )
        .otherwise(names.SURNAME)
    )
