"""Generate a unique, format-preserving surrogate for each PII entity from a keyed hash."""

from __future__ import annotations

import hashlib
import itertools
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    floor,
    format_string,
    get,
    initcap,
    left,
    length,
    lit,
    lower,
    min_by,
    overlay,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    sequence,
    sha2,
    size,
    split,
    substr,
    substring_index,
    transform,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from airshed.llm import person_names as names
from airshed.llm import pii_detection as kinds
from airshed.sources.scratch import materialize

ATTEMPTS_PER_PASS = 4
# From this attempt on, assume the entity's format has too few unused values and widen it.
FALLBACK_ATTEMPT = 16

_HMAC_BLOCK_BYTES = 64
_ALPHABETS = (
    string.digits,
    string.ascii_uppercase,
    *(
        letters
        for script in names.SCRIPTS
        for letters in (script.vowels, script.consonants)
    ),
)


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Assign a `surrogate` to each distinct `kind` and `identity`, using `role` for names.

    Candidates are generated from the entity's keyed hash, and the first one that is neither a real
    entity nor already assigned is selected. On a collision, the lexicographically smallest identity
    gets the candidate and the others retry. The result therefore depends only on the key and the
    set of entities.
    """
    entity_cols = ["kind", "identity"]
    pending_df = materialize(entities.select(*entity_cols, "role"), "entities")
    reserved_df = pending_df.selectExpr("kind", "identity as surrogate")
    assigned_df = None
    seed = hmac_sha256(key, concat_ws(":", "kind", "attempt", "identity"))
    candidate = _generate_candidate()
    for first_attempt in itertools.count(0, ATTEMPTS_PER_PASS):
        attempts = sequence(
            lit(first_attempt), lit(first_attempt + ATTEMPTS_PER_PASS - 1)
        )
        accepted_df = materialize(
            pending_df.withColumn("attempt", explode(attempts))
            .withColumn("seed", seed)
            .withColumn("scrambled", _scramble_identity())
            .select(*entity_cols, "attempt", candidate.alias("surrogate"))
            .join(reserved_df, ["kind", "surrogate"], "anti")
            .groupBy(*entity_cols)
            .agg(min_by("surrogate", "attempt").alias("surrogate"))
            .groupBy("kind", "surrogate")
            .agg(F.min("identity").alias("identity")),
            "surrogates",
        )
        assigned_df = (
            accepted_df if assigned_df is None else assigned_df.union(accepted_df)
        )
        reserved_df = reserved_df.union(accepted_df.select("kind", "surrogate"))
        pending_df = materialize(
            pending_df.join(accepted_df, entity_cols, "anti"), "entities"
        )
        if pending_df.isEmpty():
            return assigned_df


def format_surrogate(
    surface: Column, kind: Column, identity: Column, surrogate: Column
) -> Column:
    """Format a surrogate to match a mention's capitalization, separators and prefix."""
    identity_char_regex = concat(lit("["), kinds.identity_char_class(kind), lit("]"))
    original_chars = regexp_extract_all(surface, identity_char_regex, 0)
    separators = split(surface, identity_char_regex)
    prefix = left(
        array_join(original_chars, ""), size(original_chars) - length(identity)
    )
    cased_chars = zip_with(
        split(concat(prefix, surrogate), ""),
        original_chars,
        lambda new, old: when(old != lower(old), upper(new)).otherwise(new),
    )
    formatted_parts = zip_with(
        separators, cased_chars, lambda sep, char: concat_ws("", sep, char)
    )
    cased_name = when(surface == upper(surface), upper(surrogate)).otherwise(
        initcap(surrogate)
    )
    return (
        when(kind == kinds.NAME, cased_name)
        .when(surface == identity, surrogate)
        .otherwise(array_join(formatted_parts, ""))
    )


def hmac_sha256(key: bytes, message: Column) -> Column:
    """Return the HMAC-SHA256 (RFC 2104) of `message` as a hex string."""
    short_key = hashlib.sha256(key).digest() if len(key) > _HMAC_BLOCK_BYTES else key
    padded_key = short_key.ljust(_HMAC_BLOCK_BYTES, b"\0")
    inner_key, outer_key = (
        lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    inner_hash = unhex(sha2(concat(inner_key, message.cast("binary")), 256))
    return sha2(concat(outer_key, inner_hash), 256)


def _random_index(salt: Column | int, num_choices: Column | int) -> Column:
    """Return a pseudorandom index in [0, `num_choices`) from the attempt's seed and `salt`."""
    return pmod(xxhash64("seed", lit(salt)), lit(num_choices)).cast("int")


def _random_letter(alphabet: str, salt: Column | int) -> Column:
    return substr(lit(alphabet), _random_index(salt, len(alphabet)) + 1, lit(1))


def _random_word(words: str, salt: int) -> Column:
    options = words.lower().split()
    return get(split(lit(" ".join(options)), " "), _random_index(salt, len(options)))


def _scramble_identity() -> Column:
    """Randomize each character of the identity within its own alphabet, preserving punctuation."""
    identity = col("identity")
    pad_length = floor((col("attempt") - FALLBACK_ATTEMPT) / ATTEMPTS_PER_PASS) + 1
    padding = repeat(lit("0"), pad_length.cast("int"))
    padded_email = when(col("kind") == kinds.EMAIL, concat(padding, identity))
    chars = split(padded_email.otherwise(concat(identity, padding)), "")

    def randomize(*alphabets: str) -> Column:
        random_chars = transform(
            chars, lambda char, index: _randomize_character(char, index, alphabets)
        )
        return array_join(random_chars, "")

    scrambled_hex = when(
        identity.rlike(r"\A[0-9a-f:]+\z"), randomize(string.digits, "abcdef")
    )
    return scrambled_hex.otherwise(randomize(*_ALPHABETS))


def _randomize_character(
    char: Column, index: Column, alphabets: tuple[str, ...]
) -> Column:
    alphabet_cases = (
        when(lit(letters).contains(char), _random_letter(letters, index))
        for letters in alphabets
    )
    accented_cases = (
        when(_contains_script(script, char), _random_letter(script.vowels, index))
        for script in names.SCRIPTS
    )
    return coalesce(*alphabet_cases, *accented_cases, char)


def _contains_script(script: names.Script, text: Column) -> Column:
    return text.rlike(rf"\p{{Is{script.unicode_name}}}")


def _generate_candidate() -> Column:
    kind = col("kind")
    identity = col("identity")
    scrambled = col("scrambled")
    tld = substring_index(identity, ".", -1)
    email = concat(regexp_replace(scrambled, r"[^.]+\z", ""), tld)
    card_payload = concat(left(identity, lit(1)), substr(scrambled, lit(3)))
    luhn_check_digit = (10 - kinds.luhn_remainder(concat(card_payload, lit("0")))) % 10
    country = left(identity, lit(2))
    account = substr(scrambled, lit(5))
    iban_check_digits = 98 - kinds.iban_remainder(concat(country, lit("00"), account))
    ssn = format_string(
        "%03d%02d%04d", *(_random_index(n, n) + 1 for n in (665, 99, 9999))
    )
    return (
        when(kind == kinds.NAME, _name())
        .when(kind == kinds.STREET, _generate_street_address())
        .when(kind == kinds.IPV4, _generate_ip_address())
        .when(kind == kinds.EMAIL, email)
        .when(kind == kinds.CARD, concat(card_payload, luhn_check_digit.cast("string")))
        .when(
            kind == kinds.IBAN,
            format_string("%s%02d%s", country, iban_check_digits, account),
        )
        .when(kind == kinds.SSN, overlay(scrambled, ssn, 1))
        # Local phone numbers never start with 0 or 1.
        .when(
            kind == kinds.PHONE, overlay(scrambled, _random_letter("23456789", -1), 3)
        )
        .otherwise(scrambled)
    )


def _generate_street_address() -> Column:
    """Generate a new house number and street name, preserving the street type."""

    def restore_street_term(original: Column, scrambled: Column) -> Column:
        term = regexp_extract(original, kinds.STREET_TERM, 0)
        return overlay(scrambled, term, length(original) - length(term) + 1)

    words = zip_with(
        split("identity", " "), split("scrambled", " "), restore_street_term
    )
    return regexp_replace(
        array_join(words, " "), lit(r"\b0"), _random_letter("123456789", -1)
    )


def _generate_ip_address() -> Column:
    """Generate an IPv4 address, preserving each octet's digit count until `FALLBACK_ATTEMPT`."""

    def randomize_octet(octet: Column, index: Column) -> Column:
        num_digits = when(col("attempt") < FALLBACK_ATTEMPT, length(octet))
        low = (
            when(num_digits == 3, 100)
            .when(num_digits == 2, 10)
            .when(num_digits == 1, 1)
            .otherwise(0)
        )
        high = when(num_digits == 1, 10).when(num_digits == 2, 100).otherwise(256)
        return (low + _random_index(index, high - low)).cast("string")

    return array_join(transform(split("identity", r"\."), randomize_octet), ".")


def _name() -> Column:
    """Generate a surrogate name with the same script and role.

    The first pass samples common names. Later passes synthesize increasingly long ones.
    """
    identity = col("identity")
    attempt = col("attempt")

    def generate_for_script(script: names.Script) -> Column:
        def generate_syllable(index: Column) -> Column:
            # Each script lists its most pronounceable letters first.
            vowel = when(index > 0, _random_letter(script.vowels[:5], 2 * index))
            return concat_ws(
                "", vowel, _random_letter(script.consonants[:12], 2 * index + 1)
            )

        syllable_indices = sequence(
            lit(0), floor(attempt / ATTEMPTS_PER_PASS).cast("int")
        )
        stem = array_join(transform(syllable_indices, generate_syllable), "")
        is_female_surname = (col("role") == names.SURNAME) & identity.rlike(
            script.female_surname
        )
        role = when(is_female_surname, names.SURNAME_FEMALE).otherwise(col("role"))
        common_name, suffix = (
            coalesce(
                *(
                    when(role == role_key, _random_word(words, -1))
                    for role_key, words in by_role.items()
                )
            )
            for by_role in (script.names, script.endings)
        )
        return when(attempt < ATTEMPTS_PER_PASS, common_name).otherwise(
            concat(stem, suffix)
        )

    non_latin_cases = (
        when(_contains_script(script, identity), generate_for_script(script))
        for script in names.SCRIPTS
        if script is not names.LATIN
    )
    return coalesce(*non_latin_cases, generate_for_script(names.LATIN))
