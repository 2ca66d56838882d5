"""Keyed, type-preserving surrogate generation with collision checks.

Each surrogate is derived from a keyed hash of the entity. It is accepted only if it is not assigned
to another entity and is not a real value in the corpus. Rejected entities are retried, so the
mapping is one-to-one. The given-name pools are too small for this approach, so listed names are
permuted within their pool instead. Unlisted given names get an unused name from the pool, falling
back to a hyphenated name.
"""

import hashlib
import hmac
import unicodedata
from collections.abc import Callable, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    bit_xor,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    initcap,
    left,
    length,
    lit,
    lower,
    lpad,
    map_from_arrays,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_replace,
    repeat,
    right,
    sha2,
    size,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    translate,
    upper,
    when,
    xxhash64,
)

from tracegap.llm.expressions import bind_once
from tracegap.llm.frames import store
from tracegap.llm.pii.entities import luhn_sum
from tracegap.llm.pii.names import CHARACTER_CLASSES, GENDERED_SUFFIXES
from tracegap.operators.columns import union_all
from tracegap.operators.sieve import Sieve

# After this many failed attempts, a format's value space is considered crowded. Variable-length
# surrogates then get longer, and fixed-length ones may equal another entity's real value.
WIDEN_AFTER_ATTEMPTS = 4
FIXED_LENGTH_KINDS = ("iban", "ipv4", "ipv6", "ssn")
MAX_ATTEMPTS = 64

# Entity kinds for given names that are not in any pool, in the order in which the pools alternate.
UNLISTED_NAME_KINDS = ("unlisted_female", "unlisted_male")
GIVEN_NAME_KINDS = ("given_name", *UNLISTED_NAME_KINDS)

# Non-public IPv4 network prefixes, and the first octets that always yield a public address.
_SPECIAL_NETWORK = r"^(?:10|127|169\.254|172\.(?:1[6-9]|2\d|3[01])|192\.168)(?=\.)"
_PUBLIC_OCTETS = sorted(set(range(1, 224)) - {10, 100, 127, 169, 172, 192, 198, 203})

# Uppercase letters count as digits in account numbers.
_DIGIT = "[0-9A-Z]"
_GENDERED_SUFFIX = f"(?<=..)(?:{'|'.join(GENDERED_SUFFIXES)})$"


def assign(
    entities: DataFrame, key: str | None, given_names: Sequence[Sequence[str]]
) -> DataFrame:
    """Add a unique ``surrogate`` for each distinct ``kind`` and canonical ``value``.

    On a collision, the entity that sorts first gets the surrogate. Raises ``RuntimeError`` if a
    fixed-length format is so saturated that no unused value can be found for some entity.
    """
    entities_df = pending_df = store(entities)
    secret = hashlib.sha256(
        (key or _derive_corpus_key(entities_df)).encode()
    ).hexdigest()
    name_mapping = _build_name_permutation(given_names, secret)
    kind, value = col("kind"), col("value")
    assigned_dfs: list[DataFrame] = []
    for attempt in range(MAX_ATTEMPTS):
        candidates_df = store(
            pending_df.withColumn(
                "surrogate", _generate_surrogate(secret, attempt, given_names)
            )
        )
        reusable_kinds = [
            "given_name",
            *(FIXED_LENGTH_KINDS if attempt >= WIDEN_AFTER_ATTEMPTS else ()),
        ]
        reserved_df = entities_df.where(~kind.isin(reusable_kinds)).select(
            value.alias("surrogate")
        )
        used_df = union_all(
            [reserved_df, *[df.select("surrogate") for df in assigned_dfs]]
        )
        if assigned_dfs:
            used_df = Sieve(candidates_df.select("surrogate")).possible(
                used_df, ["surrogate"]
            )
        is_usable = (col("surrogate") != value) & (
            kind.isin(*GIVEN_NAME_KINDS) | ~col("surrogate").isin(list(name_mapping))
        )
        # Used values have a null kind, which sorts first, so they take precedence over any entity.
        winners_df = (
            union_all([candidates_df.where(is_usable), used_df])
            .groupBy("surrogate")
            .agg(F.min(struct("kind", "value")).alias("winner"))
            .select("winner.*", "surrogate")
        )
        assigned_dfs.append(store(winners_df.where(kind.isNotNull())))
        pending_df = store(
            pending_df.join(assigned_dfs[-1], ["kind", "value"], "left_anti")
        )
        if pending_df.isEmpty():
            return union_all(assigned_dfs)
    raise RuntimeError(
        f"{pending_df.count()} entities found no free surrogate in {MAX_ATTEMPTS} draws"
    )


def match_mention_format(
    mention: Column, kind: Column, value: Column, surrogate: Column
) -> Column:
    """Format the surrogate to match the separators or capitalisation of the given mention."""

    def replace_digit(character: Column, index: Column) -> Column:
        remaining_digits = regexp_count(substr(mention, index + 1), lit(_DIGIT))
        digit = substr(surrogate, length(value) - remaining_digits + 1, lit(1))
        return when(character.rlike(_DIGIT), upper(digit)).otherwise(character)

    def match_case(character: Column, index: Column) -> Column:
        mention_char = substr(mention, index + 1, lit(1))
        return when(mention_char != lower(mention_char), upper(character)).otherwise(
            character
        )

    formatted_number = concat(
        _map_characters(mention, replace_digit), substr(surrogate, length(value) + 1)
    )
    is_uppercase_name = kind.isin("family_name", *GIVEN_NAME_KINDS) & (
        mention == upper(mention)
    )
    title_case_name = translate(initcap(translate(surrogate, "-", " ")), " ", "-")
    return (
        when(kind.isin("phone", "card", "ssn", "iban"), formatted_number)
        .when(
            is_uppercase_name | (kind == "ipv6") & (mention != lower(mention)),
            upper(surrogate),
        )
        .when(kind.isin(*UNLISTED_NAME_KINDS), title_case_name)
        .otherwise(_map_characters(surrogate, match_case))
    )


def _derive_corpus_key(entities: DataFrame) -> str:
    digest = sha2(concat_ws(":", "kind", "value"), 256)
    chunks = [conv(substring(digest, 1 + 15 * chunk, 15), 16, 10) for chunk in range(4)]
    return str(
        tuple(entities.agg(*[bit_xor(chunk.cast("long")) for chunk in chunks]).first())
    )


def _build_name_permutation(
    pools: Sequence[Sequence[str]], secret: str
) -> dict[str, str]:
    """Map each lowercase name to the next one in a keyed cyclic permutation of its pool."""
    names = [name.lower() for name in chain(*pools)]
    if len(set(names)) < len(names) or any(len(pool) < 2 for pool in pools):
        raise ValueError("every pool needs two names, and no name may be listed twice")
    name_mapping = {}
    for pool in pools:
        shuffled = sorted(
            map(str.lower, pool),
            key=lambda n: hmac.digest(secret.encode(), n.encode(), "sha256"),
        )
        name_mapping.update(zip(shuffled, shuffled[1:] + shuffled[:1]))
    return name_mapping


def _generate_surrogate(
    secret: str, attempt: int, pools: Sequence[Sequence[str]]
) -> Column:
    kind, value = col("kind"), col("value")
    widen_steps = attempt // WIDEN_AFTER_ATTEMPTS
    name_mapping = _build_name_permutation(pools, secret)

    def derive_seed(source: Column, nonce: int = attempt) -> Column:
        inner_hash = sha2(concat_ws(":", lit(f"{secret}:{nonce}"), kind, source), 256)
        return sha2(concat(lit(secret), inner_hash), 256)

    def widen(template: Column) -> Column:
        return concat(template, repeat(right(template, lit(2)), widen_steps))

    # Addresses that share a domain get the same surrogate domain. The TLD is preserved.
    local_part = concat(substring_index(value, "@", 1), lit("00" * widen_steps))
    domain, tld = (regexp_extract(value, r"@(.*)(\.[^.]*)$", group) for group in (1, 2))
    email = concat(
        _scramble(local_part, derive_seed(value)),
        lit("@"),
        _scramble(domain, derive_seed(domain, 0)),
        tld,
    )

    # Seed on the stem so that gendered forms of a family name get the same surrogate stem.
    stem = regexp_replace(value, _GENDERED_SUFFIX, "")
    family_name = concat(
        _scramble(widen(stem), derive_seed(stem)),
        regexp_extract(value, _GENDERED_SUFFIX, 0),
    )

    country_prefix = regexp_extract(value, r"^(?:[17]|\d{3})", 0)
    subscriber = widen(substr(value, length(country_prefix) + 1))
    account = widen(substr(value, lit(2), length(value) - 2))
    card_body = concat(left(value, lit(1)), _scramble(account, derive_seed(value)))
    check_digit = pmod(luhn_sum(value) - luhn_sum(concat(card_body, lit("0"))), lit(10))
    ipv6_groups = [
        lower(F.hex(pmod(xxhash64(derive_seed(value), lit(index)), lit(1 << 16))))
        for index in range(7)
    ]
    bank_account = concat(
        _scramble(substr(value, lit(5)), derive_seed(value)), value.substr(1, 2)
    )
    name_lookup = map_from_arrays(
        lit(list(name_mapping)).cast("array<string>"),
        lit(list(name_mapping.values())).cast("array<string>"),
    )
    return (
        when(kind == "email", email)
        .when(
            kind == "phone",
            _make_valid_phone_number(
                concat(country_prefix, _scramble(subscriber, derive_seed(value)))
            ),
        )
        .when(kind == "card", concat(card_body, check_digit))
        .when(kind == "ssn", _scramble(value, derive_seed(value)))
        .when(
            kind == "ipv4",
            _generate_ipv4(value, derive_seed(value), is_crowded=widen_steps > 0),
        )
        .when(
            kind == "ipv6", concat_ws(":", substring_index(value, ":", 1), *ipv6_groups)
        )
        .when(kind == "iban", bind_once(bank_account, _build_iban))
        .when(kind == "given_name", name_lookup[value])
        .otherwise(
            coalesce(
                *_sample_pool_names(pools, derive_seed(value), 1 + attempt // 2),
                family_name,
            )
        )
    )


def _seeded_choice(choices: Sequence, seed: Column, salt: int) -> Column:
    index = pmod(xxhash64(seed, lit(salt)), lit(len(choices)))
    return split(lit(" ".join(map(str, choices))), " ")[index]


def _sample_pool_names(
    pools: Sequence[Sequence[str]], seed: Column, num_parts: int
) -> list[Column]:
    """Sample a ``num_parts``-part name per pool, null unless the entity's gender and script match."""
    candidates = []
    for pool_index, pool in enumerate(pools):
        script = unicodedata.name(pool[0][0]).split()[0]
        matches_pool = (col("kind") == UNLISTED_NAME_KINDS[pool_index % 2]) & col(
            "value"
        ).rlike(rf"^\p{{Is{script}}}")
        name = concat_ws(
            "-", *[_seeded_choice(pool, seed, index) for index in range(num_parts)]
        )
        candidates.append(when(matches_pool, lower(name)))
    return candidates


def _generate_ipv4(address: Column, seed: Column, *, is_crowded: bool) -> Column:
    """Generate an address in the same special-use network, or a public one for a public address.

    Crowded special-use networks overflow into 10.0.0.0/8.
    """
    octet_ranges = _PUBLIC_OCTETS, range(256), range(256), range(1, 255)
    octets = array(
        *[
            _seeded_choice(choices, seed, index)
            for index, choices in enumerate(octet_ranges)
        ]
    )
    network = regexp_extract(address, _SPECIAL_NETWORK, 0)
    prefix_octets = split(lit("10") if is_crowded else network, r"\.")
    in_network_octets = concat(
        prefix_octets, F.slice(octets, size(prefix_octets) + 1, 3)
    )
    return array_join(when(network == "", octets).otherwise(in_network_octets), ".")


def _make_valid_phone_number(number: Column) -> Column:
    """Fix North American area codes and exchanges, which cannot start with 0 or 1 or end in 11."""
    for pattern, replacement in (("0", "8"), ("1", "9"), ("(.)11", "$1\\1\\2")):
        number = regexp_replace(number, f"(?<=^1|^1...){pattern}", replacement)
    return number


def _map_characters(text: Column, func: Callable[[Column, Column], Column]) -> Column:
    return array_join(transform(split(text, ""), func), "")


def _scramble(template: Column, seed: Column) -> Column:
    """Replace each digit, vowel and consonant with a seeded choice of the same class and script."""

    def substitute(character: Column, index: Column) -> Column:
        position_hash = xxhash64(seed, index)
        replacements = [
            when(
                character.rlike(f"[{members}]"),
                substr(
                    lit(pool),
                    pmod(position_hash, lit(len(pool))).cast("int") + 1,
                    lit(1),
                ),
            )
            for members, pool in CHARACTER_CLASSES
        ]
        return coalesce(*replacements, character)

    return _map_characters(template, substitute)


def _build_iban(account: Column) -> Column:
    """Build a valid IBAN from an account number followed by its two-letter country code."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            concat(remainder.cast("string"), conv(character, 36, 10)).cast("int") % 97
        )

    remainder = aggregate(
        split(concat(account, lit("00")), ""), lit(0), update_remainder
    )
    check_digits = lpad((98 - remainder).cast("string"), 2, "0")
    country_code = right(account, lit(2))
    account_number = left(account, length(account) - 2)
    return concat(country_code, check_digits, account_number)
