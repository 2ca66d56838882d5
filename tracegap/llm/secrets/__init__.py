"""Credential detection using regexes and a linear-chain conditional random field (CRF).

The regexes match three well-known formats. The CRF gives each token a BIO (begin, inside, outside)
tag to find secrets that the regexes miss: vendor tokens, bearer tokens, and passwords in URLs or
prose. It is trained on a bounded sample of the corpus (``examples``) using token shape, context
and file type features (``features``), and decoded with Viterbi (``crf``). The scan reads each text
in full and requires no shuffle.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    greatest,
    isnotnull,
    length,
    lit,
    pmod,
    substr,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tracegap.llm.expressions import uniform, utf8
from tracegap.llm.kernels import code_point_offsets, span_coverage_mask
from tracegap.llm.secrets.crf import BEGIN, INSIDE, OUTSIDE, ChainModel
from tracegap.llm.secrets.examples import Example, generate_examples
from tracegap.llm.secrets.features import Tokens, code_share, build_vocabulary

# Maps each fixed-format span kind to (regex, minimum secret length). Group 1 captures the secret.
PATTERNS = {
    "assign": (
        r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f][0-9a-f]{23,})", 24),
}
TAGGED_KIND = "tagged"
KINDS = (*PATTERNS, TAGGED_KIND)

# Short texts are batched for tagging, up to about this many bytes per chunk.
_CHUNK_BYTES = 1 << 20

Span = tuple[str, int, int]


@dataclass(frozen=True)
class SecretTagger:
    """A trained CRF and its vocabulary. Model size is independent of corpus size."""

    vocabulary: Sequence[bytes]
    model: ChainModel

    @classmethod
    def fit(cls, examples: Sequence[Example]) -> "SecretTagger":
        """Train a tagger on labelled examples."""
        tokens = Tokens(*zip(*[(e.text, e.file_name, e.code_share) for e in examples]))
        secret_spans = [
            (offset + start, offset + end)
            for offset, example in zip(tokens.text_starts, examples)
            for start, end in example.secrets
        ]
        starts, ends = np.array(secret_spans, np.int64).reshape(-1, 2).T
        is_secret = span_coverage_mask(len(tokens.data), starts, ends)[tokens.starts]
        is_continuation = np.append(False, is_secret[:-1]) & tokens.is_glued
        tags = np.where(is_secret, np.where(is_continuation, INSIDE, BEGIN), OUTSIDE)
        vocabulary = build_vocabulary(tokens)
        return cls(
            vocabulary,
            ChainModel.fit(tokens.features(vocabulary), tokens.opens_line, tags),
        )

    def tag(
        self, texts: Sequence[bytes], file_names: Sequence[str | None]
    ) -> list[list[list[int]]]:
        """Return the start and end offsets of the secrets in each text, in code points."""
        tokens = Tokens(texts, file_names)
        tags = self.model.decode(tokens.features(self.vocabulary), tokens.opens_line)
        is_span_end = (tags != OUTSIDE) & (
            np.append(tags[1:], OUTSIDE)[: len(tags)] != INSIDE
        )
        spans = np.column_stack(
            [tokens.starts[tags == BEGIN], tokens.ends[is_span_end]]
        )
        spans_by_text = np.split(
            spans, np.searchsorted(spans[:, 0], tokens.text_starts[1:])
        )
        return [
            (
                code_point_offsets(text, text_spans - offset).tolist()
                if len(text_spans)
                else []
            )
            for text, offset, text_spans in zip(
                texts, tokens.text_starts, spans_by_text
            )
        ]


def train_tagger(
    documents: DataFrame,
    *,
    max_passages: int = 2000,
    passage_length: int = 100,
    seed: int = 0,
) -> SecretTagger:
    """Train a tagger on one passage from each of up to ``max_passages`` hash-sampled documents.

    Regex matches in a passage are labelled as secrets, and synthetic secrets and hard negatives are
    injected. Only the passages (``passage_length`` characters from any offset in the text) are
    collected to the driver. File-level features are computed on the full text, as they are in a
    scan. If the corpus is empty, the tagger is trained on synthetic examples only.
    """
    sample_key = uniform(lit(seed), "doc_id", "text")
    num_offsets = greatest(length("text") - passage_length + 1, lit(1))
    start = pmod(xxhash64("doc_id", "text"), num_offsets).cast("int") + 1
    passage = utf8(substr("text", start, lit(passage_length)))
    sample_df = (
        documents.where(
            isnotnull("text") & (sample_key * documents.count() < 2 * max_passages)
        )
        .select(sample_key.alias("lot"), passage, code_share(col("text")))
        .orderBy("lot")
        .limit(max_passages)
    )
    passages = [
        _label_passage(bytes(text), code_ratio)
        for _, text, code_ratio in sample_df.collect()
    ]
    return SecretTagger.fit(generate_examples(passages, seed))


def find_secrets(
    documents: DataFrame,
    tagger: SecretTagger,
    *,
    file_name: Column | str | None = None,
    whole_matches: bool = False,
) -> DataFrame:
    """Add a ``secrets`` array of ``kind``, ``start`` and exclusive ``end``, in code points.

    Spans are sorted by start, then by kind in ``KINDS`` order. All regex matches are included, even
    where different kinds overlap. Tagger spans have the kind ``tagged`` and are dropped if regex
    matches already cover them. ``file_name`` optionally gives the tagger each document's path. Null
    or empty texts have no secrets. A long text needs about 100 times its size in memory, and takes
    about the same time per byte with or without line breaks.

    By default, an ``assign`` span covers only the value, which is the part to redact. With
    ``whole_matches``, it starts at the name that the value is assigned to.
    """
    spark_type = DataType.fromDDL("array<struct<kind: string, start: long, end: long>>")
    arrow_type = to_arrow_type(spark_type)

    def scan(texts: pa.Array, file_names: pa.Array) -> pa.Array:
        spans_by_text = []
        for chunk, chunk_file_names in _iter_chunks(texts, file_names):
            tagged_texts = zip(chunk, tagger.tag(chunk, chunk_file_names))
            spans_by_text += [
                _collect_spans(text, spans, whole_matches)
                for text, spans in tagged_texts
            ]
        return pa.array(spans_by_text, arrow_type)

    file_name_col = lit(None).cast("string") if file_name is None else file_name
    return documents.withColumn(
        "secrets", arrow_udf(scan, spark_type)(utf8("text"), file_name_col)
    )


def _find_pattern_spans(text: str, whole_matches: bool = False) -> list[Span]:
    return [
        (kind, *match.span(0 if whole_matches else 1))
        for kind, (pattern, min_length) in PATTERNS.items()
        if kind != "assign" or "=" in text or ":" in text
        for match in re.finditer(pattern, text)
        if len(match[1]) >= min_length
    ]


def _label_passage(passage: bytes, code_ratio: float) -> Example:
    # The patterns are ASCII, so decoding as Latin-1 makes match offsets equal to byte offsets.
    spans = [
        (start, end) for _, start, end in _find_pattern_spans(passage.decode("latin-1"))
    ]
    return Example(passage, spans, code_share=code_ratio)


def _collect_spans(
    text: bytes, tagged_spans: list[list[int]], whole_matches: bool
) -> list[Span]:
    spans = _find_pattern_spans(text.decode(errors="replace"), whole_matches)
    if spans and tagged_spans:
        _, starts, ends = zip(*spans)
        is_covered = span_coverage_mask(len(text), starts, ends)
        tagged_spans = [
            (start, end)
            for start, end in tagged_spans
            if not is_covered[start:end].all()
        ]
    spans += [(TAGGED_KIND, start, end) for start, end in tagged_spans]
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def _iter_chunks(
    texts: pa.Array, file_names: pa.Array
) -> Iterator[tuple[list[bytes], list[str | None]]]:
    chunk, num_bytes, start = [], 0, 0
    for end, text in enumerate(texts, 1):
        chunk.append(text.as_py())
        num_bytes += len(chunk[-1])
        if num_bytes >= _CHUNK_BYTES or end == len(texts):
            yield chunk, file_names[start:end].to_pylist()
            chunk, num_bytes, start = [], 0, end
