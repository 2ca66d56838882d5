from collections import defaultdict
from itertools import combinations, product
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    table,
    with_extra_columns,
)
from tracegap.llm import spelling
from tracegap.llm.spelling.automata import Acceptor, OneEditComposition

VOCABULARY_SCHEMA = "word string, n long"
word_lists = st.sets(st.text("abé", max_size=5), max_size=40).map(sorted)


def is_within_one_edit(a, b):
    shorter, longer = sorted((a, b), key=len)
    if len(shorter) == len(longer):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(
        longer[:pos] + longer[pos + 1 :] == shorter for pos in range(len(longer))
    )


def expected_groups(counts, dominance=5):
    """Compute the expected ``group_variants`` rows by trying every edit of every word."""
    neighbors = defaultdict(set)
    letters = {"", *"".join(counts)}
    for word in counts:
        for pos, letter in product(range(len(word)), letters):
            if (
                other := word[:pos] + letter + word[pos + 1 :]
            ) in counts and other != word:
                neighbors[word].add(other)
                neighbors[other].add(word)
    top_neighbor = {
        word: min(others, key=lambda w: (-counts[w], w))
        for word, others in neighbors.items()
    }
    parents = {
        word: parent
        for word, parent in top_neighbor.items()
        if counts[parent] >= dominance * counts[word]
    }

    def find_root(word):
        return find_root(parents[word]) if word in parents else word

    return [
        (
            word,
            parents.get(word),
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(parents.get(word)),
        )
        for word, n in sorted(counts.items())
    ]


def groups(spark, rows, **options):
    result_df = spelling.group_variants(
        table(spark, VOCABULARY_SCHEMA, rows), **options
    )
    return sorted(map(tuple, result_df.collect()))


@settings(max_examples=100)
@given(word_lists, word_lists)
def test_acceptor_has_one_state_per_suffix_set(first, second):
    acceptor, suffix_sets = Acceptor(), set()
    for words in (first, second):
        acceptor.add(words)
        for prefix in {
            "",
            *[word[:pos] for word in words for pos in range(len(word) + 1)],
        }:
            suffix_sets.add(
                frozenset(w[len(prefix) :] for w in words if w.startswith(prefix))
            )
    assert len(acceptor.arcs) == len(suffix_sets)


@settings(max_examples=100)
@given(word_lists)
def test_composition_returns_one_edit_pairs_with_edit_position(words):
    acceptor = Acceptor()
    initial_state = acceptor.add(words)
    actual = [
        (words[a], words[b], pos)
        for a, b, pos in OneEditComposition(acceptor).pairs(initial_state)
    ]
    expected = {
        frozenset(pair) for pair in combinations(words, 2) if is_within_one_edit(*pair)
    }
    assert {frozenset(path[:2]) for path in actual} == expected
    for word, other, pos in actual:
        assert other.startswith(word[:pos]) and other.endswith(word[pos + 1 :])


@pytest.mark.parametrize("partition_words", [3, spelling.PARTITION_WORDS])
def test_dense_vocabulary_matches_brute_force_for_any_partition_size(
    cramped_spark, partition_words
):
    random = Random(1)
    words = {
        "".join(random.choices("aabé😀", k=random.randint(0, 6))) for _ in range(500)
    }
    words |= {f"commonbeginning{word}" for word in sorted(words)[::2]}
    counts = {word: random.choice([1, 1, 5, 25, 125, 625]) for word in sorted(words)}
    actual = groups(cramped_spark, counts.items(), partition_words=partition_words)
    assert actual == expected_groups(counts)


def test_each_near_pair_is_listed_once(spark):
    words = ["aab", "ab", "abb", "ba", "aaab"]
    pairs = spelling.find_near_pairs(
        table(spark, VOCABULARY_SCHEMA, [(word, 1) for word in words])
    ).collect()
    assert sorted((row.word, row.other) for row in pairs) == [
        ("aaab", "aab"),
        ("aab", "ab"),
        ("aab", "abb"),
        ("abb", "ab"),
    ]


def test_variants_resolve_to_root_and_ties_break_lexicographically(spark):
    chain = [("x" * length, 5**length) for length in range(1, 8)]
    actual = groups(
        spark, [*chain, ("colour", 9), ("colous", 45), ("color", 45), ("colors", 10)]
    )
    assert actual[:4] == [
        ("color", None, "color", 45, 2, None),
        ("colors", None, "colors", 10, 2, None),
        ("colour", "color", "color", 9, 2, 45),
        ("colous", None, "colous", 45, 2, None),
    ]
    assert {root for _, _, root, *_ in actual[4:]} == {"x" * 7}


def test_tokenizer_extracts_latin_words_and_lowercases_only_ascii(spark):
    rows = [
        (1, "Élan ÉLAN élan, don't_2x Šik"),
        (1, "élan"),
        (1, "élan"),
        (2, None),
        (None, ""),
    ]
    df = with_extra_columns(documents(spark, rows), "word", "run", "n")
    word_counts = spelling.count_words(
        spelling.tokenize_words(df), min_length=2, min_count=1
    )
    assert dict(word_counts.collect()) == {"Élan": 2, "élan": 3, "don": 1, "ik": 1}


def test_group_variants_handles_edge_cases(spark):
    long_word = "ab" * 5000
    rows = [
        (None, 9),
        ("word", 3),
        ("word", 3),
        ("ward", None),
        (long_word, 1),
        (long_word + "c", 5),
    ]
    assert groups(spark, rows) == [
        (long_word, long_word + "c", long_word + "c", 1, 1, 5),
        (long_word + "c", None, long_word + "c", 5, 1, None),
        ("ward", "word", "word", 0, 1, 6),
        ("word", None, "word", 6, 1, None),
    ]
    assert groups(spark, []) == []
    with pytest.raises(ValueError):
        groups(spark, [], dominance=1)


def test_normalize_spelling_preserves_case_and_surrounding_text(any_spark):
    # The typos are made up for the test.
    rows = [
        (1, "Recieve, RECIEVE;\trecieved 2recieve"),
        (2, None),
        (3, ""),
        (4, "receive 😀"),
    ]
    rows += [(None, "cafés caffés"), (5, "recieve"), (5, "recieve"), (5, "to")]
    rows += [(6, "recieve " * 50_000)]
    roots = [
        ("recieve", "receive"),
        ("receive", "receive"),
        ("caffés", "cafés"),
        ("to", None),
    ]
    variants = table(
        any_spark, "word string, root string", [*roots, ("recieve", "z"), (None, "x")]
    )
    extra_columns = ["word", "root", "run", "version", "_found"]
    df = with_extra_columns(documents(any_spark, rows), *extra_columns, "n_respelled")
    actual = (
        spelling.normalize_spelling(df, variants).orderBy("doc_id", "text").collect()
    )
    assert [(row.text, row.n_respelled) for row in actual] == [
        ("cafés cafés", 1),
        ("Receive, RECEIVE;\trecieved 2receive", 3),
        (None, 0),
        ("", 0),
        ("receive 😀", 0),
        ("receive", 1),
        ("receive", 1),
        ("to", 0),
        ("receive " * 50_000, 50_000),
    ]
    assert_columns_preserved(actual, *extra_columns)
    assert spelling.normalize_spelling(df.limit(0), variants.limit(0)).isEmpty()
