"""Rule-based detection of person names from word shape and context.

A candidate name is a sequence of capitalised words, optionally with initials and particles between
them. It is classified as a person if a cue is present: a title or greeting, a known given or family
name, a family name suffix, a middle initial, or a context word before or after it. Stop words and
words that indicate a location or organisation are never part of a name.
"""

import re
from collections.abc import Iterable, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    explode,
    flatten,
    lit,
    lower,
    regexp_extract_all,
    size,
    struct,
    transform,
    when,
)

from tracegap.llm.expressions import bind_once
from tracegap.llm.pii import names
from tracegap.llm.pii.names import END, LETTER, START
from tracegap.operators.sieve import DEFAULT_MAX_FILTER_KEYS, Sieve

FAMILY = "family"
FEMALE = "female"
MALE = "male"
GIVEN = "given"


def _any_of(words: Iterable[str]) -> str:
    """Build a case-insensitive regex that matches any of the words, followed by a word boundary."""
    return f"(?iu:{'|'.join(map(re.escape, words)) or '(?!)'}){END}"


_TITLE = rf"{_any_of(names.HONORIFICS)}\.? "
_NON_NAME_WORD = _any_of(
    [
        *names.HONORIFICS,
        *names.GREETINGS,
        *names.NAME_LEFT_CONTEXT_WORDS,
        *names.STOP_WORDS,
    ]
)
_NON_PERSON_WORD = _any_of(names.NON_PERSON_WORDS)
_WORD = rf"\p{{Lu}}(?:['’]\p{{Lu}})?[{LETTER}]{{1,40}}+(?:-\p{{Lu}}[{LETTER}]{{1,40}}+)?+{END}"
_NAME = rf"(?=\p{{Lu}})(?!{_NON_NAME_WORD}|{_NON_PERSON_WORD}){_WORD}"
_INITIAL = r"\p{Lu}\. ?"
_PARTICLE = f"(?:{'|'.join(names.PARTICLES)}) "
_NAME_PREFIX = f"(?:{_INITIAL}){{0,3}}(?:{_PARTICLE}){{0,2}}"
_NEXT_NAME = f"(?: {_NAME_PREFIX}{_NAME})"
# A word in prose. Excludes addresses and paths, where even names are lowercase.
_STANDALONE_WORD = rf"(?<![{LETTER}0-9@./_])[{LETTER}]++(?![0-9@/_]|\.[{LETTER}])"


def person_pattern(given_names: Sequence[Sequence[str]]) -> str:
    """Build the regex for a person's name, including any preceding title or greeting."""
    known_given_name = _any_of(chain(*given_names))
    suffixed_name = rf"\p{{Lu}}[{LETTER}]{{1,40}}{_any_of(names.FAMILY_NAME_SUFFIXES)}"
    family_name = f"(?:{_any_of(names.FAMILY_NAMES)}|{suffixed_name})"
    left_context = (
        rf"(?<=(?<![{LETTER}]){_any_of(names.NAME_LEFT_CONTEXT_WORDS)}[:,]?\s)"
    )
    cues = [
        f"(?={known_given_name})",
        f"(?={_WORD}(?: {_WORD})? {_NAME_PREFIX}{family_name})",
        rf"(?={_WORD} \p{{Lu}}\. )",
        f"(?={_NAME}{_NEXT_NAME}{{1,3}}+,? {_any_of(names.NAME_RIGHT_CONTEXT_WORDS)})",
        left_context,
    ]
    alternatives = [
        f"(?:{_TITLE}){{1,3}}{_NAME_PREFIX}{_NAME}{_NEXT_NAME}{{0,3}}+",
        f"{_any_of(names.GREETINGS)},? {_NAME}{_NEXT_NAME}{{0,3}}+",
        rf"(?={family_name}|{_WORD}, {known_given_name}(?! ?[{LETTER}])){_NAME}, {_NAME}(?!{_NEXT_NAME})",
        f"(?={_NAME}{_NEXT_NAME})(?:{'|'.join(cues)}){_NAME}{_NEXT_NAME}{{1,3}}+(?! {_NON_PERSON_WORD})",
    ]
    # Every alternative has a second capital after its first word, which is rare in other text.
    prefilter = rf"(?=\p{{Lu}}[^ ]{{1,84}}+ (?:{_PARTICLE}){{0,2}}\p{{Lu}})"
    return f"{prefilter}{START}(?:{'|'.join(alternatives)})"


def extract_name_words(text: Column, given_names: Sequence[Sequence[str]]) -> Column:
    """Extract name words as structs of lowercase ``word``, ``spelling``, ``role`` and ``is_sure``.

    The family name is the last word, or the first in "Last, First" order. The other words are given
    names and take the title's gender, if any. ``is_sure`` is true if the word directly follows a
    title or is a known name.
    """
    known_name = f"^{_any_of([*chain(*given_names), *names.FAMILY_NAMES])}"

    def parse_name(name: Column) -> Column:
        gender = (
            when(name.rlike(START + _any_of(names.FEMALE_TITLES)), FEMALE)
            .when(name.rlike(START + _any_of(names.MALE_TITLES)), MALE)
            .otherwise(GIVEN)
        )
        has_title = name.rlike(f"^{_TITLE}")
        is_inverted = name.rlike(f"^{_NAME}, ")

        def annotate_words(words: Column) -> Column:
            last_index = when(has_title | (size(words) > 1), size(words) - 1)
            family_index = when(is_inverted, 0).otherwise(last_index)
            return transform(
                words,
                lambda word, index: struct(
                    lower(word).alias("word"),
                    word.alias("spelling"),
                    when(index == family_index, FAMILY).otherwise(gender).alias("role"),
                    ((has_title & (index == 0)) | word.rlike(known_name)).alias(
                        "is_sure"
                    ),
                ),
            )

        return bind_once(
            regexp_extract_all(name, lit(START + _NAME), 0), annotate_words
        )

    matches = array_distinct(
        regexp_extract_all(text, lit(person_pattern(given_names)), 0)
    )
    return array_distinct(flatten(transform(matches, parse_name)))


def find_common_words(documents: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the ``candidates`` that are lowercase in most of their occurrences in the corpus.

    ``candidates`` should already be materialized. Scans every text unless there are no candidates,
    and shuffles only the candidate word counts.
    """
    if not (n_candidates := candidates.count()):
        return candidates
    spelling = explode(regexp_extract_all("text", lit(_STANDALONE_WORD), 0)).alias(
        "spelling"
    )
    words_df = documents.select(spelling).withColumn("word", lower("spelling"))
    lowercase_vote = when(col("spelling") == col("word"), 1).otherwise(-1)
    candidate_filter = Sieve.sized_for(
        candidates, min(n_candidates, DEFAULT_MAX_FILTER_KEYS)
    )
    prefiltered_df = candidate_filter.possible(words_df, ["word"])
    votes_df = prefiltered_df.groupBy("word").agg(F.sum(lowercase_vote).alias("votes"))
    return candidates.join(votes_df.where(col("votes") > 0), "word", "left_semi")
