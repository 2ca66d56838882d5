"""Regex-based PII detection, and canonicalization to match mentions of the same entity."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    repeat,
    replace,
    reverse,
    sort_array,
    split,
    transform,
    when,
)

from tracegap.llm.pii.names import END, LETTER, START
from tracegap.llm.pii.people import person_pattern

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_NORTH_AMERICAN_PHONE = r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"

# Global, unique local and link-local addresses. Requiring the prefix excludes code such as "a::b".
_IPV6_GROUP = "[0-9a-f]{1,4}"
_IPV6 = (
    "(?i:(?:[23][0-9a-f]{3}|f[cd][0-9a-f]{2}|fe80)"
    f"(?:(?::{_IPV6_GROUP}){{7}}|(?::{_IPV6_GROUP}){{0,6}}::(?:{_IPV6_GROUP}(?::{_IPV6_GROUP}){{0,5}})?))"
)

# European country codes, keyed by IBAN length.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    19: "SI",
    20: "AT EE LT LU",
    21: "CH HR LI LV",
    22: "BG DE GB IE",
    24: "CZ ES RO SE SK",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT",
    28: "CY HU PL",
    29: "UA",
    31: "MT",
}
_IBAN = "|".join(
    rf"(?:{countries.replace(' ', '|')})\d\d(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in IBAN_COUNTRIES.items()
)

# Patterns for structured entities. If several match, the first takes precedence.
ENTITY_PATTERNS = {
    "email": rf"(?=[^ @]{{1,64}}+@)[{LETTER}0-9_][{LETTER}0-9._%+-]{{0,63}}+@"
    rf"(?:[{LETTER}0-9-]{{1,63}}+\.){{1,8}}[{LETTER}]{{2,24}}",
    "iban": rf"(?=[A-Z][A-Z]\d)(?:{_IBAN})",
    "ipv6": _IPV6,
    "ipv4": rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
    "card": r"(?<!\d\.)(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})",
    "ssn": r"\d{3}-\d{2}-\d{4}",
    "phone": rf"{_NORTH_AMERICAN_PHONE}|\+\d{{1,3}}(?:[ .-]?\(\d{{1,4}}\))?(?:[ .-]?\d){{7,12}}",
}
_NUMERIC_ALTERNATIVES = "|".join(
    pattern for kind, pattern in ENTITY_PATTERNS.items() if kind != "email"
)
# The only lowercase letter that can start a numeric entity is the "f" of an IPv6 address.
_NUMERIC_ENTITY = f"(?![a-eg-z])(?:{_NUMERIC_ALTERNATIVES})"
_STRUCTURED_ENTITY = f"{ENTITY_PATTERNS['email']}|{_NUMERIC_ENTITY}"
# Every numeric entity contains two digits at most one separator apart, or two colons at most one
# hex group apart.
_NUMERIC_PREFILTER = r"[0123456789:](?:[ .-]?\d|(?<=:)\p{XDigit}{0,4}+:)"

# Issuer prefixes of the major card networks, and keywords that precede a card number.
_CARD_ISSUER_PREFIX = "^(?:2[2-7]|3[04-9]|4|5|6)"
_CARD_AFTER_KEYWORD = r"(?i)(?:card|visa|amex|karte|carte|tarjeta)\D{0,20}(\d{13,19})"


def has_personal_data(text: Column, given_names: Sequence[Sequence[str]]) -> Column:
    """Return whether the text contains a structured entity or a person's name.

    Each full regex runs only on texts that pass a much cheaper prefilter with no false negatives.
    """

    def contains_match(pattern: str) -> Column:
        return text.rlike(f"{START}{pattern}{END}")

    return (
        (text.contains("@") & contains_match(ENTITY_PATTERNS["email"]))
        | (text.rlike(_NUMERIC_PREFILTER) & contains_match(_NUMERIC_ENTITY))
        | text.rlike(person_pattern(given_names))
    )


def mention_pattern(name_words: Column) -> Column:
    """Build a per-row regex that matches structured entities and the given name words.

    A name word matches wherever it is capitalised, including on its own or in all caps.
    """
    spellings = concat_ws(
        "|", lit("(?!)"), sort_array(name_words["spelling"], asc=False)
    )
    prefix = rf"{START}(?:{_STRUCTURED_ENTITY}|(?=\p{{Lu}})(?iu:"
    return concat(lit(prefix), spellings, lit(f")){END}"))


def extract_confirmed_values(text: Column, name_words: Column) -> Column:
    """Return the canonical values of confirmed name words and of card numbers after a keyword."""
    confirmed_words = F.filter(name_words, lambda word: word["is_sure"])["word"]
    return concat(confirmed_words, regexp_extract_all(text, lit(_CARD_AFTER_KEYWORD)))


def detect_entity_kind(mention: Column) -> Column:
    """Return the ``ENTITY_PATTERNS`` key that matches the mention, or null for a name word."""
    return coalesce(
        *[
            when(mention.rlike(f"^(?:{pattern})$"), kind)
            for kind, pattern in ENTITY_PATTERNS.items()
        ]
    )


def is_likely_card_number(mention: Column, digits: Column) -> Column:
    """Return whether a long number looks like a card without context, unlike a timestamp or ISBN.

    It must be written in groups, or have an issuer prefix and a valid Luhn checksum. Any 16-digit
    number starting with 2-9 also counts: that covers nearly all cards, and a mistyped number is
    still PII.
    """
    is_valid = digits.rlike(_CARD_ISSUER_PREFIX) & (luhn_sum(digits) % 10 == 0)
    return (mention != digits) | digits.rlike(r"^[2-9]\d{15}$") | is_valid


def luhn_sum(digits: Column) -> Column:
    """Compute the Luhn sum, which is a multiple of 10 for a valid card number."""

    def weight_digit(digit: Column, index: Column) -> Column:
        product = digit.try_cast("int") * (1 + index % 2)
        return when(product > 9, product - 9).otherwise(product)

    terms = transform(split(reverse(digits), ""), weight_digit)
    return aggregate(terms, lit(0), lambda acc, term: acc + term)


def canonicalize(mention: Column, kind: Column) -> Column:
    """Normalize a mention to its entity's canonical value: unspaced, fully expanded and lowercase."""
    digits = regexp_replace(mention, r"\D", "")
    lacks_country_code = (
        (kind == "phone") & ~mention.startswith("+") & (F.length(digits) == 10)
    )
    return (
        when(lacks_country_code, concat(lit("1"), digits))
        .when(kind.isin("phone", "card", "ssn"), digits)
        .when(kind == "iban", lower(replace(mention, lit(" "))))
        .when(kind == "ipv6", _expand_ipv6(lower(mention)))
        .otherwise(lower(mention))
    )


def _expand_ipv6(address: Column) -> Column:
    """Expand ``::`` in an IPv6 address and strip leading zeros from its groups."""
    zeros = repeat(lit("0:"), 8 - regexp_count(address, lit(_IPV6_GROUP)))
    expanded = replace(address, lit("::"), concat(lit(":"), zeros))
    return regexp_replace(expanded, "(?<=:)0+(?=[0-9a-f])|:$", "")
