"""All credentials in this module are synthetic test data."""

import re
from hashlib import sha256
from itertools import product
from time import process_time
from timeit import repeat

import numpy as np
import pytest

from tests.compare import get_executed_plan
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    generate_text,
    with_extra_columns,
)
from tracegap.llm import queries, secrets
from tracegap.llm.secrets.crf import INSIDE, OUTSIDE, TAGS, ChainModel
from tracegap.llm.secrets.examples import Example, generate_examples

SECRET_NAME_PATTERN = "(password|passwd|secret|token|api_?key)"
ASSIGNMENT_PATTERN = (
    SECRET_NAME_PATTERN + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
HEX_SECRET = "0123456789abcdef01234567"


def reference_matches(text, group=2):
    assignments = re.finditer(ASSIGNMENT_PATTERN, text or "", re.A | re.I)
    matches = [
        *[(*m.span(group), "assign", 6) for m in assignments if len(m[2]) >= 6],
        *[(*m.span(), "access", 20) for m in re.finditer("AKIA[A-Z0-9]+", text or "")],
        *[(*m.span(), "hex", 24) for m in re.finditer("[0-9a-f]+", text or "")],
    ]
    sorted_matches = sorted(matches, key=lambda match: match[0])
    return [
        (kind, start, end)
        for start, end, kind, min_length in sorted_matches
        if end - start >= min_length
    ]


@pytest.fixture(scope="module")
def tagger(spark, small_dir):
    return secrets.train_tagger(spark.read.parquet(f"{small_dir}/documents.parquet"))


@pytest.fixture(params=range(5))
def chains(request):
    """Return a random CRF, features and start flags for three chains, and all valid path scores."""
    rng = np.random.default_rng(request.param)
    model = ChainModel([rng.normal(size=(7, 3))], rng.normal(size=(3, 3)))
    is_start = np.array([True, False, False, False, True, True, False])
    path_scores = {}
    for tags in product(TAGS, repeat=7):
        prev_tags = np.where(is_start, OUTSIDE, np.roll(tags, 1))
        if not any((prev_tags == OUTSIDE) & (np.array(tags) == INSIDE)):
            transition_score = model.transitions[prev_tags, tags][~is_start].sum()
            path_scores[tags] = (
                model.weights[0][range(7), tags].sum() + transition_score
            )
    return model, [(np.arange(7), 7)], is_start, path_scores


@pytest.mark.parametrize("block", [1, 2, 3, 512])
def test_viterbi_returns_highest_scoring_path(chains, block):
    model, features, is_start, path_scores = chains
    assert tuple(model.decode(features, is_start, block)) == max(
        path_scores, key=path_scores.get
    )


def test_gradients_are_expected_minus_observed_counts(chains):
    model, features, is_start, path_scores = chains

    def count_features(tags):
        one_hot = np.eye(3)[list(tags)]
        non_start_idx = np.flatnonzero(~is_start)
        return np.vstack(
            [one_hot, one_hot[non_start_idx - 1].T @ one_hot[non_start_idx]]
        )

    true_tags = (1, 2, 0, 1, 0, 1, 2)
    expected = np.average(
        [count_features(tags) for tags in path_scores],
        0,
        np.exp(list(path_scores.values())),
    )
    gradients = np.vstack(model.gradients(features, is_start, np.array(true_tags)))
    np.testing.assert_allclose(
        gradients, expected - count_features(true_tags), atol=1e-9
    )


def test_tagger_detects_exact_spans_of_held_out_secrets(tagger):
    examples = generate_examples(
        [Example(generate_text(n, 30).encode()) for n in range(500)], 99, 1500
    )
    predicted_spans = tagger.tag(
        [e.text for e in examples], [e.file_name for e in examples]
    )
    predicted = {
        (e.text, e.text.decode()[a:b])
        for e, spans in zip(examples, predicted_spans)
        for a, b in spans
    }
    expected = {(e.text, e.text[a:b].decode()) for e in examples for a, b in e.secrets}
    assert len(predicted & expected) > 0.9 * max(len(predicted), len(expected))


@pytest.mark.parametrize(
    "before, secret, after",
    [
        (
            "Voilà 😀 we pushed with ",
            "ghp_Zx81KqmT4vB0nLw7Yc2RjH5sPd9Ue3GfA6oI",
            " last night",
        ),
        ("curl -H 'Authorization: Bearer ", "q8Zk1Lm4Xv7Bn2Tc5Rw9", "' example.com"),
        ("mysql://root:", "Tr0ub4dor77", "@db.example.net/shop"),
        ("Hello, my password is ", "hunter22", " if you need it"),
        ("database:\n  password:\n    ", "Zk81mmQ2x", "\n  port: 5432"),
        ("then run mysql ", "-pZk81mmQ2x", ""),
        ("Passwort: ", "Zk81mmQ2x", ""),
        (f'"integrity": "sha512-{"q8Zk1Lm4Xv7Bn2Tc5Rw9/" * 4}Ab==",', "", ""),
        ("request_id: 123e4567-e89b-12d3-a456-426614174000", "", ""),
        ("write to jo.7@mail.example.com, 192.0.2.1 or +1 (202) 555-0143", "", ""),
        ("the password is stored elsewhere, and the token = None", "", ""),
    ],
)
def test_tagger_distinguishes_secrets_from_hard_negatives(
    tagger, before, secret, after
):
    text = before + secret + after
    assert (
        "".join(text[a:b] for a, b in tagger.tag([text.encode()], [None])[0]) == secret
    )


def make_held_out_examples():
    """Return (text, secret or None) pairs in formats that no training template covers."""
    values = [
        "Qm7xK2pL9vRt4WzB",
        "9f3Kd82LsQx71mZp0aYc5Hn6",
        "T4nGx8Rb2Vq",
        "sunset4821",
    ]
    templates = [
        "<password>{}</password>",
        "ENV SECRET_KEY {}",
        "conn.setPassword('{}');",
        "Kennwort: {}",
        "machine ftp.example.org login bob password {}",
        "Server=db;Uid=sa;Pwd={};",
        ":api_token => '{}',",
        "define('AUTH_KEY', '{}');",
        "Your new password will be {} from now on",
        "PRIVATE-TOKEN: {}",
    ]
    negatives = [
        "<title>Quarterly Report 2031</title>",
        "ENV JAVA_VERSION 17.0.2",
        "conn.setTimeout(30000);",
        "Server=db01;Port=5432;Database=shop2;",
        "Kennzeichen: M-AB 1234",
        ":retries => 3,",
        "Your order A1B2C3 ships on 12 March",
        "password policies changed in 2019",
        "import org.example.auth.TokenFilter;",
        "color: #a3f2c9; margin: 10px",
        "see RFC4648 for base64",
        "The keyboard layout is called ISO9995",
        "x86_64-linux-gnu/libssl3.so",
        "ISBN 978-0-306-40615-7",
    ]
    positives = [
        (template.format(value), value) for template in templates for value in values
    ]
    return positives + [(text, None) for text in negatives]


def test_query_detects_secrets_in_unseen_formats(spark, given_rows, tmp_path):
    examples = enumerate(make_held_out_examples(), 1)
    cases = {
        -n: (f"{generate_text(n, 30)}\n{text}", value) for n, (text, value) in examples
    }
    rows = given_rows("documents", "doc_id", "text") + [
        (n, text) for n, (text, _) in cases.items()
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    predicted = {
        (row.doc_id, cases[row.doc_id][0][int(start) : int(end)])
        for row in queries.secret_scan(spark, str(tmp_path))
        .where("doc_id < 0")
        .collect()
        for start, end in re.findall(r"tagged:(\d+):(\d+)", row.spans)
    }
    expected = {
        (n, value)
        for n, (text, value) in cases.items()
        if value and not reference_matches(text)
    }
    assert len(predicted & expected) >= max(0.9 * len(predicted), 0.8 * len(expected))


def test_tagging_time_for_single_long_line_is_comparable_to_multiline_text(tagger):
    def measure_cpu_time(text):
        return min(
            repeat(lambda: tagger.tag([text], [None]), timer=process_time, number=1)
        )

    multiline_text = b"var item7=load(a,b);if(item7){send(item7)}\n" * 24_000
    assert measure_cpu_time(multiline_text.replace(b"\n", b" ")) < 5 * measure_cpu_time(
        multiline_text
    )


def test_regex_matches_are_exact_on_edge_case_rows_and_tagger_adds_spans(spark, tagger):
    token = "hf_Zx81KqmT4vB0nLw7Yc2RjH5sPd9Ue3Gf"
    texts = [
        None,
        "",
        "\n \0",
        f'é😀 API_Key" : "{HEX_SECRET}"',
        f"{HEX_SECRET[1:]} AKIA{'Q' * 15} AKIA{'Q' * 16}",
    ]
    texts += [
        "token:token: abcdefg",
        "ſecret=abcdefg",
        "passwd=abcde",
        f"{generate_text(1, 30_000)} {token}",
    ]
    rows = [*enumerate(texts), (None, texts[3]), (None, texts[3])]
    df = with_extra_columns(documents(spark, rows), "secrets", "kind")
    scanned_df = secrets.find_secrets(df, tagger, file_name="source")
    result = scanned_df.collect()
    assert len(result) == len(rows)
    for row in result:
        assert [
            tuple(s) for s in row.secrets if s.kind != "tagged"
        ] == reference_matches(row.text)
    token_row = next(row for row in result if row.doc_id == len(texts) - 1)
    assert [(s.kind, token_row.text[s.start : s.end]) for s in token_row.secrets] == [
        ("tagged", token)
    ]
    assert_columns_preserved(result, "kind")
    assert "Exchange" not in get_executed_plan(scanned_df)


def test_training_and_scanning_handle_empty_corpus(spark):
    empty_df = documents(spark, [])
    assert (
        secrets.find_secrets(empty_df, secrets.train_tagger(empty_df)).collect() == []
    )


def test_query_reports_all_regex_matches_with_few_tagger_false_positives(
    spark, realistic_dir, given_rows
):
    result = {
        row.doc_id: row for row in queries.secret_scan(spark, realistic_dir).collect()
    }
    for doc_id, text in given_rows("documents", "doc_id", "text"):
        row, matches = result[doc_id], reference_matches(text, group=0)
        expected_spans = [f"{kind}:{start}:{end}" for kind, start, end in matches]
        assert row[1:4] == tuple(
            [m[0] for m in matches].count(kind) for kind in secrets.PATTERNS
        )
        assert row.base_sha256 == sha256(",".join(expected_spans).encode()).hexdigest()
        assert re.findall(r"(?:assign|access|hex):\d+:\d+", row.spans) == expected_spans
    assert sum("tagged" in row.spans for row in result.values()) <= 0.005 * len(result)


def test_query_assignment_span_includes_name_and_min_length_applies_to_value(
    spark, tmp_path
):
    text = f'é😀 Token = "{HEX_SECRET}" password=abcde'
    documents(spark, [(1, text)]).write.parquet(f"{tmp_path}/documents.parquet")
    (row,) = queries.secret_scan(spark, str(tmp_path)).collect()
    assert row[1:5] == (1, 0, 1, sha256(b"assign:3:36,hex:12:36").hexdigest())
