"""The text that a web page shows, with built-in functions only."""

import json
import zlib
from html import unescape
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    concat,
    conv,
    crc32,
    decode,
    from_json,
    get,
    length,
    lit,
    lpad,
    regexp_extract,
    regexp_replace,
    split,
    substr,
    transform,
    unhex,
    when,
)

from tracegap.llm.expressions import bind_once

# The rest of a tag after its name. A quoted value may hold angle brackets.
_TAG_TAIL_PATTERN = r"""(?:[^<>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+>"""
# What a browser does not show. An element that is never closed reaches to the end of the page.
_HIDDEN_CONTENT_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|(script|style|template)(?=[\s/>]).*?(?:</\1\s*>|\z))"
)
# The tags that do not break a line.
INLINE_TAGS = "a abbr b cite code em font i mark small span strong sub sup u".split()
_INLINE_TAG_PATTERN = (
    rf"(?i)</?(?:{'|'.join(INLINE_TAGS)})(?=[\s/>]){_TAG_TAIL_PATTERN}"
)
_OTHER_TAGS_PATTERN = (
    rf"<[A-Za-z/!?]{_TAG_TAIL_PATTERN}(?:\s*+<[A-Za-z/!?]{_TAG_TAIL_PATTERN})*+"
)

_CHAR_REFERENCE_PATTERN = r"^&(#[0-9]+;?|#[xX]\p{XDigit}+;?|\p{Alnum}{2,32};)"
# The older names also count without their semicolon, even as the start of a longer word.
_UNTERMINATED_ENTITIES = sorted(
    (name for name in html5 if not name.endswith(";")), reverse=True
)
# A map is searched entry by entry, so the names are dealt into this many by a hash.
_NUM_ENTITY_BUCKETS = 256
# Below this number, HTML does not simply take a reference for its code point.
_FIRST_PLAIN_CODE_POINT = 160


def extract_visible_text(html: Column | str) -> Column:
    """The text of a page with a line for each block. Line breaks in the source stay."""
    text = regexp_replace(
        regexp_replace(html, _HIDDEN_CONTENT_PATTERN, ""), _INLINE_TAG_PATTERN, ""
    )
    return decode_references(
        btrim(regexp_replace(text, _OTHER_TAGS_PATTERN, "\n"), lit("\n"))
    )


def decode_references(text: Column) -> Column:
    """Replace HTML's named and numeric character references. Unknown names stay as they are."""

    def decoded(piece: Column) -> Column:
        def replaced(reference: Column) -> Column:
            character = when(
                reference.startswith("#"), _decode_numeric_reference(reference)
            )
            rest = substr(piece, length(reference) + 2)
            return concat(character.otherwise(_decode_named_reference(reference)), rest)

        forms = _CHAR_REFERENCE_PATTERN, f"^&({'|'.join(_UNTERMINATED_ENTITIES)})"
        return coalesce(
            *[bind_once(regexp_extract(piece, f, 1), replaced) for f in forms], piece
        )

    return array_join(transform(split(text, "(?=&)"), decoded), "")


def _decode_named_reference(name: Column) -> Column:
    buckets: list[dict[str, str]] = [{} for _ in range(_NUM_ENTITY_BUCKETS)]
    for known, characters in html5.items():
        buckets[zlib.crc32(known.encode()) % _NUM_ENTITY_BUCKETS][known] = characters
    table = from_json(lit(json.dumps(buckets)), "array<map<string, string>>")
    return get(table, (crc32(name) % _NUM_ENTITY_BUCKETS).cast("int"))[name]


def _decode_numeric_reference(reference: Column) -> Column:
    def character(code: Column) -> Column:
        low_codes = json.dumps(
            [unescape(f"&#{number};") for number in range(_FIRST_PLAIN_CODE_POINT)]
        )
        marked = unhex(concat(lit("0000FEFF"), lpad(F.hex(code), 8, "0")))
        return (
            when(
                code < _FIRST_PLAIN_CODE_POINT,
                from_json(lit(low_codes), "array<string>")[code],
            )
            .when(
                code.between(0xD800, 0xDFFF) | (code > 0x10FFFF),
                "\N{REPLACEMENT CHARACTER}",
            )
            .otherwise(decode(marked, "UTF-32"))
        )

    # Eight digits are beyond all code points already, so any further ones change nothing.
    digits = regexp_extract(reference, r"^#[xX]?0*(\p{XDigit}{1,8})", 1)
    number = when(reference.rlike("^#[xX]"), conv(digits, 16, 10)).otherwise(digits)
    return bind_once(number.cast("long"), character)
