"""Vectorised byte-level tokenisation and feature extraction for batches of texts.

A *token* is a run of letters and digits, or a single punctuation mark. A *field* is a run of tokens
with no whitespace, quote or separator between them, such as ``sk-live_4f9``. Each line is one CRF
sequence, which continues onto the next line if it ends in a colon or an equals sign.
"""

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import greatest, lit, regexp_count

from tracegap.llm.secrets.crf import Feature

MAX_VOCABULARY = 1000

# Keywords that indicate a credential, in English, German, French, Spanish and Portuguese.
SECRET_KEYWORDS = """password passwd pwd pass passphrase secret token key apikey credential auth authorization
    bearer passwort kennwort passe contraseña clave senha""".encode().split()
_ENDS_WITH_KEYWORD = f"(?:{'|'.join(keyword.decode() for keyword in SECRET_KEYWORDS)})$"

# File extensions for configuration, source code and prose.
FILE_TYPES = (
    (".env", ".ini", ".cfg", ".conf", ".toml", ".yml", ".yaml", ".json", ".properties"),
    (".py", ".js", ".ts", ".java", ".go", ".rb", ".php", ".sh", ".c", ".cs"),
    (".txt", ".md", ".rst", ".html"),
)

_LOWER, _UPPER, _DIGIT, _NOT_HEX, _NOT_ASCII, _MARK, _SEPARATOR, _CODE = (
    1 << n for n in range(8)
)
_CASE_MASK = _LOWER | _UPPER | _DIGIT
_BYTES_BY_FLAG = {
    _LOWER: string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    _UPPER: string.ascii_uppercase.encode(),
    _DIGIT: string.digits.encode(),
    _NOT_HEX: bytes(
        set(string.ascii_letters.encode()) - set(string.hexdigits.encode())
    ),
    _NOT_ASCII: bytes(range(0x80, 0x100)),
    _MARK: string.punctuation.encode(),
    _SEPARATOR: b"\"'`=:@,;()[]{}<>&?",
    _CODE: b'=:_"{};',
}
_FLAGS_BY_BYTE = bytes(
    sum(flag for flag, members in _BYTES_BY_FLAG.items() if byte in members)
    for byte in range(256)
)

# Lengths are binned into ten buckets, and counts of lowercase/uppercase/digit switches into four.
_LENGTH_BUCKETS = np.searchsorted(
    [2, 4, 6, 9, 13, 17, 24, 33, 48], np.arange(49), side="right"
)
_SWITCH_BUCKETS = np.searchsorted([2, 4, 8], np.arange(9), side="right")
_NUM_SIZE_BUCKETS = 10 * 4
# An outline (coarse shape) is a size bucket plus the three case flags. A full shape adds three more.
_OUTLINES = 8 * _NUM_SIZE_BUCKETS
_WORD_SHAPES = 64 * _NUM_SIZE_BUCKETS
_NUM_SHAPES = _WORD_SHAPES + 128


class Tokens:
    """Tokens for a batch of texts, stored as byte offsets into ``data``, the newline-joined texts.

    For texts that are excerpts, ``code_shares`` gives the code share of each whole file.
    """

    def __init__(
        self,
        texts: Sequence[bytes],
        file_names: Sequence[str | None],
        code_shares: Sequence[float | None] | None = None,
    ) -> None:
        self._code_shares = np.array(code_shares or [None] * len(texts), np.float64)
        joined = b"\n".join([b"", *texts, b""])
        self.data = np.frombuffer(joined.lower(), np.uint8)
        self.text_starts = np.cumsum([1, *[len(text) + 1 for text in texts]])[:-1]
        self._file_types = np.array(
            [_file_type_id(name) for name in file_names], np.int64
        )

        self._flags = np.frombuffer(joined.translate(_FLAGS_BY_BYTE), np.uint8)
        self._case = self._flags & _CASE_MASK
        self._in_word = (self._case[1:] > 0) & (self._case[:-1] > 0)
        self.starts = np.flatnonzero((self._flags[1:] > 0) & ~self._in_word) + 1
        self.ends = np.flatnonzero((self._flags[:-1] > 0) & ~self._in_word) + 1
        self.is_glued = self._flags[self.starts - 1] > 0

        is_line_start = np.zeros(len(self.starts) + 1, bool)
        is_line_start[
            np.searchsorted(self.starts, np.flatnonzero(self.data == ord("\n")))
        ] = True
        is_line_start[1:] &= ~np.isin(self.data[self.starts], list(b":="))
        is_line_start[np.searchsorted(self.starts, self.text_starts)] = True
        self.opens_line = is_line_start[:-1]

    def spellings(self) -> pa.Array:
        """Return the lowercased text of each token."""
        offsets = np.append(0, np.cumsum(self.ends - self.starts))
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(self.data[self._flags > 0]),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.starts), buffers)

    def features(self, vocabulary: Sequence[bytes]) -> list[Feature]:
        """Extract per-token features: token and field shapes, context words and file kind."""
        flags = np.bitwise_or.reduceat(self._flags, self.starts)
        lengths = self.ends - self.starts
        switch_offsets = np.flatnonzero(
            self._in_word & (self._case[1:] != self._case[:-1])
        )
        switch_counts = np.bincount(
            np.searchsorted(self.ends, switch_offsets, "right"), None, len(flags)
        )
        is_punct = flags & _MARK > 0
        is_separator = flags & _SEPARATOR > 0
        punct_shape = self.data[self.starts].astype(np.int64) + _WORD_SHAPES
        shape = np.where(
            is_punct, punct_shape, _encode_shape(flags, lengths, switch_counts)
        )
        spaced_shape = 1 + 4 * shape + 2 * self.is_glued + (self._flags[self.ends] > 0)

        is_field_start = ~self.is_glued | is_separator | np.roll(is_separator, 1)
        field_starts = np.flatnonzero(is_field_start)
        field_ids = np.cumsum(is_field_start) - 1
        field_shape = _encode_shape(
            np.bitwise_or.reduceat(flags, field_starts),
            np.add.reduceat(lengths, field_starts),
            np.add.reduceat(switch_counts, field_starts),
        )[field_ids]

        # Word id 0 is reserved for line boundaries, and id 1 for out-of-vocabulary words.
        token_texts = self.spellings()
        vocab_indices = pc.index_in(
            token_texts, pa.array(vocabulary, pa.large_binary())
        )
        word_ids = vocab_indices.fill_null(-1).to_numpy().astype(np.int64) + 2
        line_ids = np.cumsum(self.opens_line)
        word_indices = np.flatnonzero(~is_punct)
        padded_words = np.pad(word_ids[word_indices], 3)
        padded_lines = np.pad(line_ids[word_indices], 3)
        words_before = np.append(0, np.cumsum(~is_punct))
        context_indices = [words_before[field_starts] - n for n in (3, 2, 1)]
        context_indices.append(words_before[np.append(field_starts, len(flags))[1:]])
        padded_indices = [
            (i + 3) * (padded_lines[i + 3] == line_ids[field_starts])
            for i in context_indices
        ]
        context_words = [padded_words[i][field_ids] for i in padded_indices]

        # A keyword can also be the suffix of a camelCase name, as in setPassword.
        is_keyword = np.array(
            [False, False, *[word in SECRET_KEYWORDS for word in vocabulary]]
        )[word_ids]
        camel_case_indices = np.flatnonzero(switch_counts > 1)
        camel_case_names = token_texts.take(camel_case_indices)
        is_keyword[camel_case_indices] = pc.match_substring_regex(
            camel_case_names, _ENDS_WITH_KEYWORD
        )
        padded_is_keyword = np.pad(is_keyword[word_indices], 3)
        follows_keyword = np.logical_or.reduce(
            [padded_is_keyword[i] for i in padded_indices[:3]]
        )[field_ids]
        coarse_shape = field_shape % _OUTLINES
        size_bucket = field_shape % _NUM_SIZE_BUCKETS

        num_shapes = 1 + 4 * _NUM_SHAPES
        num_words = len(vocabulary) + 2
        num_file_kinds = 3 * (len(FILE_TYPES) + 1)
        return [
            *[
                (_shift_within_line(spaced_shape, line_ids, offset), num_shapes)
                for offset in (2, 1, -1)
            ],
            (spaced_shape, num_shapes),
            (2 * field_shape + is_field_start, 2 * _WORD_SHAPES),
            (2 * coarse_shape + follows_keyword, 2 * _OUTLINES),
            (
                2 * (coarse_shape // _NUM_SIZE_BUCKETS) + follows_keyword,
                2 * _OUTLINES // _NUM_SIZE_BUCKETS,
            ),
            (
                self._file_kinds(flags) * _NUM_SIZE_BUCKETS + size_bucket,
                num_file_kinds * _NUM_SIZE_BUCKETS,
            ),
            (word_ids, num_words),
            (word_ids[field_starts][field_ids], num_words),
            *[(context_word, num_words) for context_word in context_words],
        ]

    def _file_kinds(self, flags: np.ndarray) -> np.ndarray:
        """Return a category per token that combines its file's type and bucketed code share."""
        bounds = np.append(np.searchsorted(self.starts, self.text_starts), len(flags))
        token_counts = np.diff(bounds)
        code_punct_counts = np.diff(
            np.searchsorted(np.flatnonzero(flags & _CODE), bounds)
        )
        shares = code_punct_counts / np.maximum(token_counts, 1)
        shares = np.where(np.isnan(self._code_shares), shares, self._code_shares)
        share_buckets = np.searchsorted([0.05, 0.2], shares)
        return np.repeat(3 * self._file_types + share_buckets, token_counts)


def code_share(text: Column) -> Column:
    """Return the fraction of a text's tokens that are code punctuation, as counted by ``Tokens``."""
    token_count = regexp_count(text, lit(r"[\p{Alnum}\P{ASCII}]+|\p{Punct}"))
    code_punct_count = regexp_count(text, lit(f"[{_BYTES_BY_FLAG[_CODE].decode()}]"))
    return code_punct_count / greatest(token_count, lit(1))


def build_vocabulary(tokens: Tokens, min_count: int = 10) -> list[bytes]:
    """Return the most frequent lowercased tokens plus all secret keywords."""
    neg_counts = [
        (-e["counts"], e["values"])
        for e in pc.value_counts(tokens.spellings()).to_pylist()
    ]
    frequent = [
        word
        for neg_count, word in sorted(neg_counts)[:MAX_VOCABULARY]
        if -neg_count >= min_count
    ]
    return sorted({*frequent, *SECRET_KEYWORDS})


def _encode_shape(
    flags: np.ndarray, lengths: np.ndarray, switch_counts: np.ndarray
) -> np.ndarray:
    size_bucket = _LENGTH_BUCKETS.take(lengths, mode="clip") * 4 + _SWITCH_BUCKETS.take(
        switch_counts, mode="clip"
    )
    return (flags & 63).astype(np.int64) * _NUM_SIZE_BUCKETS + size_bucket


def _shift_within_line(
    values: np.ndarray, line_ids: np.ndarray, offset: int
) -> np.ndarray:
    """Return the value ``offset`` tokens earlier, or 0 if that crosses a line boundary."""
    window = slice(2 - offset, 2 - offset + len(values))
    return np.pad(values, 2)[window] * (np.pad(line_ids, 2)[window] == line_ids)


def _file_type_id(file_name: str | None) -> int:
    lower_name = (file_name or "").lower()
    return next(
        (
            type_id
            for type_id, extensions in enumerate(FILE_TYPES, 1)
            if lower_name.endswith(extensions)
        ),
        0,
    )
