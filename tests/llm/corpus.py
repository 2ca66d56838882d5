"""Helpers for building small synthetic corpora."""

import re
from random import Random

import pyarrow as pa
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"


def table(spark, schema, rows):
    """Create a DataFrame from tuples. Omitted trailing values are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def documents(spark, rows):
    return table(spark, DOCUMENTS_SCHEMA, rows)


def generate_text(seed, length):
    """Generate a text of random words. Texts from different seeds share no long passage."""
    rng = Random(seed)
    syllables = "ba de fi go lu ma ne pi ro su ta ve wi xo zu ké".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(length)
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def with_extra_columns(df, *names):
    """Add the named columns plus one whose name needs quoting, each set to its own name."""
    return df.withColumns({name: lit(name) for name in (*names, "a.b")})


def assert_columns_preserved(rows, *names):
    assert all(row[name] == name for row in rows for name in (*names, "a.b"))


def sorted_reprs(rows):
    return sorted(map(repr, rows))
