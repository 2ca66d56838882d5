"""Pseudonymize PII with keyed surrogates of the same type, using only built-in Spark functions.

``entities`` detects e-mail and IP addresses and phone, card, account and social security numbers,
and ``people`` detects names. ``surrogates`` assigns a unique replacement to each distinct entity in
the corpus. This module applies the replacements to the texts. Documents without PII are never
shuffled.
"""

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_if,
    inline,
    lit,
    posexplode,
    regexp_extract_all,
    sha2,
    sort_array,
    split,
    struct,
    to_json,
    when,
    zip_with,
)

from tracegap.llm.frames import lookup_join, unique_column_name, store
from tracegap.llm.pii import entities, people, surrogates
from tracegap.llm.pii.names import GIVEN_NAMES
from tracegap.operators.skew import join_by_group

# When titles do not indicate a gender, given names with these suffixes are assumed to be female.
_FEMALE_ENDING = "(?:a|ine|elle|ette|[аяαη])$"


def replace_personal_data(
    documents: DataFrame,
    key: str | None = None,
    *,
    given_names: Sequence[Sequence[str]] = GIVEN_NAMES,
) -> DataFrame:
    """Replace PII in ``text`` with surrogates, and add ``n_replaced`` and the sorted ``pii_kinds``.

    All mentions of an entity get the same surrogate across documents, regardless of spacing or
    case, and distinct entities get distinct surrogates. Surrogates preserve the format and script
    of the mention, and the gender of a name. ``given_names`` holds pools of single-word names, one
    script per pool, alternating between female and male.

    Anyone who knows ``key`` can test guesses of the original values. The key appears in Spark query
    plans, so treat event logs as equally sensitive. If omitted, it defaults to a digest of all
    detected entities: reruns on the same corpus are deterministic, and deriving the key requires
    access to that corpus.

    Null texts and texts without PII are unchanged. Only ``text`` is inspected, so ids may be null
    or duplicated. A long text needs a few times its size in memory, and time proportional to its
    number of uppercase letters times its number of names.

    Names are detected heuristically in Latin, Cyrillic and Greek scripts, using cues in the text.
    Initials and particles are not replaced. Neither are words that are mostly lowercase in the
    corpus, unless they follow a title or are listed names.
    """
    names_col, pattern_col, mentions_col, lookup_col = (
        unique_column_name(documents, name)
        for name in ("names", "pattern", "mentions", "found")
    )
    text = col("text")
    has_pii = coalesce(entities.has_personal_data(text, given_names), lit(False))
    detections = struct(
        regexp_extract_all(text, col(pattern_col), 0).alias("mentions"),
        col(names_col).alias("names"),
        entities.extract_confirmed_values(text, col(names_col)).alias("vouched"),
    )
    pii_df = store(
        documents.where(has_pii)
        .withColumn(names_col, people.extract_name_words(text, given_names))
        .withColumn(pattern_col, entities.mention_pattern(col(names_col)))
        .withColumn(mentions_col, detections)
        .drop(names_col)
    )

    # Duplicate documents share a mention list, so deduplicate to compute its replacements once.
    list_id = sha2(to_json(mentions_col), 256)
    mention_lists_df = store(
        pii_df.select(list_id.alias("list_id"), f"{mentions_col}.*").distinct()
    )
    replacements_df = _build_replacements(
        _resolve_entities(mention_lists_df, documents, given_names), key, given_names
    )

    non_pii_segments = split(text, col(pattern_col))
    segments = zip_with(
        non_pii_segments,
        col(lookup_col)["replacements"],
        lambda a, b: concat_ws("", a, b),
    )
    rewritten_df = lookup_join(
        pii_df, replacements_df, {"list_id": list_id}, lookup_col
    ).withColumns(
        {
            "text": array_join(segments, ""),
            "n_replaced": col(lookup_col)["replaced"],
            "pii_kinds": col(lookup_col)["kinds"],
        }
    )
    unchanged_df = documents.where(~has_pii).withColumns(
        {"n_replaced": lit(0).cast("long"), "pii_kinds": array().cast("array<string>")}
    )
    return rewritten_df.drop(pattern_col, mentions_col, lookup_col).unionByName(
        unchanged_df
    )


def _resolve_entities(
    mention_lists_df: DataFrame,
    documents: DataFrame,
    given_names: Sequence[Sequence[str]],
) -> DataFrame:
    """Return one row per ``mention`` with its canonical ``value`` and ``kind`` (null if not PII)."""
    mention = col("mention")
    form = col("form")
    value = col("value")
    mentions_df = store(
        mention_lists_df.select(
            "list_id", "vouched", posexplode("mentions").alias("place", "mention")
        )
        .withColumn("form", entities.detect_entity_kind(mention))
        .withColumn("value", entities.canonicalize(mention, form))
        .withColumn("vouched", array_contains("vouched", value))
    )
    name_kinds_df = _infer_name_kinds(
        mention_lists_df.select(inline("names")), documents, given_names
    )
    is_ambiguous = (
        when(form == "card", ~entities.is_likely_card_number(mention, value))
        .when(form.isNull(), col("is_plain"))
        .eqNullSafe(True)
    )
    kind = coalesce(form, "name_kind", lit("family_name"))
    return store(
        join_by_group(mentions_df, name_kinds_df, ["value"], "left")
        .withColumn("kind", when(col("vouched") | ~is_ambiguous, kind))
        .select("list_id", "place", "mention", "value", "kind")
    )


def _infer_name_kinds(
    name_words_df: DataFrame, documents: DataFrame, given_names: Sequence[Sequence[str]]
) -> DataFrame:
    """Assign each name word a kind by majority vote over its roles in the corpus."""
    word, role = col("word"), col("role")
    roles = people.FAMILY, people.FEMALE, people.MALE
    n_family, n_female, n_male = (count_if(role == role_name) for role_name in roles)
    is_female = when(n_female == n_male, word.rlike(_FEMALE_ENDING)).otherwise(
        n_female > n_male
    )
    kind = (
        when(word.isin([name.lower() for name in chain(*given_names)]), "given_name")
        .when(2 * n_family >= count("*"), "family_name")
        .when(is_female, surrogates.UNLISTED_NAME_KINDS[0])
        .otherwise(surrogates.UNLISTED_NAME_KINDS[1])
    )
    kinds_df = store(
        name_words_df.groupBy("word").agg(
            kind.alias("name_kind"), F.min("is_sure").alias("is_sure")
        )
    )
    common_words_df = people.find_common_words(
        documents, kinds_df.where(~col("is_sure")).select("word")
    )
    return kinds_df.join(
        common_words_df.withColumn("is_plain", lit(True)), "word", "left"
    ).select(word.alias("value"), "name_kind", "is_plain")


def _build_replacements(
    mentions_df: DataFrame, key: str | None, given_names: Sequence[Sequence[str]]
) -> DataFrame:
    """Return each mention list's ordered ``replacements``, ``replaced`` count and PII ``kinds``."""
    mention = col("mention")
    kind = col("kind")
    value = col("value")
    entities_df = mentions_df.where(kind.isNotNull()).select("kind", "value").distinct()
    surrogates_df = surrogates.assign(entities_df, key, given_names)
    surrogate = surrogates.match_mention_format(mention, kind, value, col("surrogate"))
    replacement = when(kind.isNull(), mention).otherwise(surrogate)
    sorted_replacements = sort_array(
        collect_list(struct("place", replacement.alias("replacement")))
    )
    reported_kind = when(
        kind.isin(*surrogates.UNLISTED_NAME_KINDS), "given_name"
    ).otherwise(kind)
    return (
        join_by_group(mentions_df, surrogates_df, ["kind", "value"], "left")
        .groupBy("list_id")
        .agg(
            sorted_replacements["replacement"].alias("replacements"),
            count(kind).alias("replaced"),
            sort_array(collect_set(reported_kind)).alias("kinds"),
        )
    )
