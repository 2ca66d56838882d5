"""Quality rules whose cutoffs are proven not to reject many good documents of any stratum.

The method is that of Angelopoulos et al., "Learn then Test" (2021). Every rule has a grid of
cutoffs that is fixed in advance. For each stratum, rule and cutoff, labelled documents give an
exact binomial upper bound on the share of good documents rejected. Bonferroni's correction makes
all those bounds hold at once, so cutoffs may be chosen freely among them. A stratum takes the
rules that catch the most bad documents, skipping those that add nothing, for as long as their
bounds add up to at most the risk.
"""

import math
import string
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    get,
    inline,
    isnotnull,
    lit,
    map_from_entries,
    min_by,
    row_number,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tracegap.functions.windows import cumulative_frame
from tracegap.llm.expressions import utf8
from tracegap.llm.frames import lookup_join, unique_column_name, store, flatten_struct
from tracegap.llm.kernels import apply_per_document
from tracegap.operators.sieve import Sieve
from tracegap.operators.skew import join_by_group

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

BASE_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
EXTRA_METRICS = ("n_lines", "n_capitals")

_CAPITALS = string.ascii_uppercase.encode()
_UNCOUNTED_BYTES = string.whitespace.encode() + bytes(range(0x80, 0xC0))


@dataclass(frozen=True)
class Rule:
    """Rejects a document whose score, an expression over the measures, is above the cutoff."""

    name: str
    score: Callable[[], Column]
    cutoffs: Sequence[float]


def ratio_rule(
    name: str, part: str, whole: str, strictest: float, mildest: float
) -> Rule:
    """A rule on the ratio of two measures, with twelve cutoffs in geometric steps."""
    cutoffs = np.geomspace(strictest, mildest, 12).round(4).tolist()
    return Rule(name, lambda: try_divide(part, whole), cutoffs)


RULES = (
    ratio_rule("symbols", "n_symbols", "n_words", 0.01, 2.0),
    ratio_rule("duplicate_lines", "n_dup_lines", "n_lines", 0.1, 0.9),
    ratio_rule("repeated_words", "n_repeat_words", "n_words", 0.1, 0.5),
    ratio_rule("capitals", "n_capitals", "word_chars", 0.05, 0.8),
    ratio_rule("long_words", "word_chars", "n_words", 6.0, 20.0),
    ratio_rule("short_words", "n_words", "word_chars", 0.2, 0.8),
)


def add_quality_metrics(documents: DataFrame) -> DataFrame:
    """Add counts over the whole text, and ``base_failed``. All counts of a null text are 0.

    ``word_chars`` are the code points in words, ``n_symbols`` those among ``#*$%&|<>`` and
    ``n_capitals`` those in A-Z. ``n_lines`` are the lines with a word, ``n_dup_lines`` those equal
    to an earlier one. ``n_repeat_words`` lie in a run of three words that the text has twice.
    ``base_failed`` marks fewer than 50 words, or more than half of them repeated.
    """
    fields = ", ".join(f"{name}: long" for name in (*BASE_METRICS, *EXTRA_METRICS))
    counts = unique_column_name(documents, "counts")
    counted = documents.withColumn(
        counts, apply_per_document(_count, f"struct<{fields}>", utf8("text"))
    )
    repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return flatten_struct(counted, counts).withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | repetitive
    )


def calibrate_cutoffs(
    documents: DataFrame,
    labels: DataFrame,
    *,
    stratum: str = "lang",
    rules: Sequence[Rule] = RULES,
    risk: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """The cutoffs: ``stratum``, ``rule`` and ``cutoff``, with their evidence and ``risk_bound``.

    ``labels`` has ``doc_id`` and ``quality``, 1 for good and 0 for bad. With probability
    ``confidence``, the cutoffs together reject at most ``risk`` of the good documents that pass the
    base rules, in every stratum at once. A stratum with too few good labels to prove that, about
    170 with the defaults, gets no cutoffs.

    Null is a stratum like any other, and null labels are ignored. Copies of a text are no
    independent evidence and count once; a text with conflicting labels counts as good. Among
    equally good cutoffs the middle one is taken, and rules that tie are taken by name.
    """
    if not (0 < risk < 1 and 0 < confidence < 1):
        raise ValueError("risk and confidence must lie between 0 and 1")
    scores = _scores(store(_build_holdout(documents, labels, stratum)), rules)
    trials = store(_evaluate_cutoffs(scores))
    level = (1 - confidence) / max(trials.count(), 1)
    bound = apply_per_document(
        upper_bound, "double", "good_rejected", "good", lit(level)
    )
    admissible = (
        trials.withColumn("gain", col("bad_rejected") - col("good_rejected"))
        .where(col("gain") > 0)
        .withColumn("risk_bound", bound)
        .where(col("risk_bound") <= risk)
    )
    spent = F.sum("risk_bound").over(
        cumulative_frame(Window.partitionBy("stratum").orderBy("turn"))
    )
    return store(
        _drop_redundant_rules(store(_select_best_cutoffs(admissible)), scores)
        .withColumn("spent", spent)
        .where(col("spent") <= risk)
        .drop("gain", "turn", "spent")
    )


def apply_rules(
    documents: DataFrame,
    cutoffs: DataFrame,
    *,
    stratum: str = "lang",
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """``measure``, and add the sorted ``failed_rules`` and ``kept``.

    A document is kept if it passes the base rules and exceeds none of its stratum's ``cutoffs``.
    A score that equals its cutoff, or is undefined for lack of words, passes.
    """
    by_stratum = cutoffs.groupBy("stratum").agg(
        map_from_entries(collect_list(struct("rule", "cutoff"))).alias("cutoffs")
    )
    own = unique_column_name(documents, "cutoffs")
    failures = [
        when(rule.score() > col(own)["cutoffs"][rule.name], rule.name)
        for rule in sorted(rules, key=lambda rule: rule.name)
    ]
    return (
        add_quality_metrics(
            lookup_join(documents, store(by_stratum), {"stratum": col(stratum)}, own)
        )
        .withColumn("failed_rules", array_compact(array(*failures)))
        # One comparison, as a filter on a conjunction would be split and measure each text twice.
        .withColumn("kept", col("base_failed").cast("int") + size("failed_rules") == 0)
        .drop(own)
    )


def upper_bound(failures: int, trials: int, level: float) -> float:
    """The Clopper-Pearson bound: the rate at which so few failures have probability ``level``."""
    if failures >= trials:
        return 1.0
    # Above the observed rate, counts further below ``failures`` add nothing that a double holds.
    counts = np.arange(max(failures - 12 * math.isqrt(failures) - 50, 0), failures + 1)
    log_ways = math.lgamma(trials + 1) - np.array(
        [math.lgamma(k + 1) + math.lgamma(trials - k + 1) for k in counts.tolist()]
    )
    low, high = failures / trials, 1.0
    while high - low > 1e-12:
        rate = (low + high) / 2
        log_chances = (
            log_ways + counts * math.log(rate) + (trials - counts) * math.log1p(-rate)
        )
        low, high = (rate, high) if np.exp(log_chances).sum() > level else (low, rate)
    return high


def _build_holdout(documents: DataFrame, labels: DataFrame, stratum: str) -> DataFrame:
    """The measures and ``is_good`` of each distinct labelled text that passes the base rules."""
    verdicts = (
        labels.where(isnotnull("doc_id") & isnotnull("quality"))
        .groupBy("doc_id")
        .agg(bool_or(col("quality").cast("boolean")).alias("is_good"))
    )
    # The sieve spares most unlabelled texts the measuring, and only the measures are shuffled.
    texts = documents.select("doc_id", col(stratum).alias("stratum"), "text")
    measured = add_quality_metrics(
        Sieve(labels.select("doc_id")).possible(texts, ["doc_id"])
    )
    narrow = store(measured.withColumn("text", xxhash64("text")))
    return (
        join_by_group(narrow.where(~col("base_failed")), verdicts, ["doc_id"])
        .groupBy("stratum", "text", *BASE_METRICS, *EXTRA_METRICS)
        .agg(bool_or("is_good").alias("is_good"))
    )


def _scores(holdout: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One row per text and rule, with the rule's ``score`` and its grid of ``cutoffs``."""
    scored = [
        struct(
            lit(rule.name).alias("rule"),
            rule.score().cast("double").alias("score"),
            lit([float(cutoff) for cutoff in sorted(set(rule.cutoffs))]).alias(
                "cutoffs"
            ),
        )
        for rule in rules
    ]
    return holdout.select("stratum", "text", "is_good", inline(array(*scored)))


def _evaluate_cutoffs(scores: DataFrame) -> DataFrame:
    """How many good and bad documents each cutoff of each rule rejects in each stratum."""
    rejected = col("score") > col("cutoff")
    is_good = col("is_good")
    return (
        scores.withColumn("cutoff", explode("cutoffs"))
        .groupBy("stratum", "rule", "cutoff")
        .agg(
            count_if(is_good).alias("good"),
            count_if(is_good & rejected).alias("good_rejected"),
            count_if(~is_good & rejected).alias("bad_rejected"),
        )
    )


def _select_best_cutoffs(admissible: DataFrame) -> DataFrame:
    """Each rule's most useful cutoff, and the rule's ``turn`` in its stratum, most useful first."""
    # These groups are no larger than the grid of cutoffs or the list of rules.
    evidence = struct(
        "cutoff", "gain", "good", "good_rejected", "bad_rejected", "risk_bound"
    )
    most_useful_first = Window.partitionBy("stratum").orderBy(
        desc("gain"), "risk_bound", "rule"
    )
    return (
        admissible.withColumn(
            "best", F.max("gain").over(Window.partitionBy("stratum", "rule"))
        )
        .where(col("gain") == col("best"))
        .groupBy("stratum", "rule")
        .agg(sort_array(collect_list(evidence)).alias("tied"))
        .select(
            "stratum",
            "rule",
            get("tied", (size("tied") / 2).cast("int")).alias("chosen"),
        )
        .select("stratum", "rule", "chosen.*")
        .withColumn("turn", row_number().over(most_useful_first))
    )


def _drop_redundant_rules(chosen: DataFrame, scores: DataFrame) -> DataFrame:
    """The rules that reject more bad than good texts among those that earlier rules let pass."""
    by_rule = {"stratum": col("stratum"), "rule": col("rule")}
    useful = (
        lookup_join(scores, chosen, by_rule, "chosen", "inner")
        .where(col("score") > col("chosen.cutoff"))
        .groupBy("stratum", "text", "is_good")
        .agg(min_by("rule", "chosen.turn").alias("rule"))
        .groupBy("stratum", "rule")
        .agg((2 * count_if("is_good") < count("*")).alias("is_useful"))
        .where("is_useful")
    )
    return lookup_join(chosen, useful, by_rule, "useful", "left_semi")


def _count(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text.translate(None, _UNCOUNTED_BYTES)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
        len(lines),
        len(text) - len(text.translate(None, _CAPITALS)),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    triples = list(zip(words, words[1:], words[2:]))
    counts = Counter(triples)
    if len(counts) == len(triples):
        return 0
    recurs = np.fromiter(map(counts.__getitem__, triples), np.int64, len(triples)) > 1
    return int(np.count_nonzero(np.convolve(recurs, np.ones(3, bool))))
