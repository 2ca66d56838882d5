"""Command-line interface for corpus jobs. Tables are Parquet; each output is a new directory."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.functions import expr

from tracegap.llm import negatives, spelling, suffixes, warc
from tracegap.session import session_builder
from tracegap.sources.scratch import temporary_steps

PATH_ARG_HELP = {
    "root": "the folder of the archive",
    "documents": "a table with doc_id and text",
    "vocabulary": "a table with word and root, as the command variants stores it",
    "embeddings": "a table with vec_id, embedding and label",
    "output": "a new folder for the result",
}


def _index(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write ROOT/index for ROOT/records/*.warc.gz."""
    print(f"records indexed: {warc.index_files(spark, args.root).count()}")


def _fetch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the selected records of an indexed archive."""
    selection = warc.read_index(spark, args.root).where(args.where)
    warc.read_pages(selection, args.root).write.parquet(args.output)


def _unrepeat(spark: SparkSession, args: argparse.Namespace) -> None:
    """Deduplicate passages, keeping first occurrences; write the documents and removed spans."""
    deduplicated = suffixes.remove_repeats(
        spark.read.parquet(args.documents), args.window
    )
    deduplicated.drop("kept_bytes").write.parquet(args.output)


def _variants(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the corpus vocabulary, mapping each rare spelling to its canonical form."""
    words = spelling.tokenize_words(spark.read.parquet(args.documents))
    vocabulary = spelling.count_words(
        words, min_length=args.min_length, min_count=args.min_count
    )
    spelling.group_variants(vocabulary, dominance=args.dominance).write.parquet(
        args.output
    )


def _respell(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the documents with each rare spelling replaced by its canonical form."""
    documents, variants = map(spark.read.parquet, (args.documents, args.vocabulary))
    spelling.normalize_spelling(documents, variants).write.parquet(args.output)


def _negatives(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write (anchor, positive, hard negative) training triplets."""
    negatives.mine_hard_negatives(
        spark.read.parquet(args.embeddings),
        expr(args.anchors),
        positives=args.positives,
        negatives=args.negatives,
        percent_of_positive=tuple(args.percent),
    ).write.parquet(args.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m tracegap.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for path_arg in path_args:
            subparser.add_argument(path_arg, help=PATH_ARG_HELP[path_arg])
        return subparser

    add_command("index", _index, "root")
    fetch_parser = add_command("fetch", _fetch, "root", "output")
    fetch_parser.add_argument(
        "--where", default="true", help="an SQL condition on the index"
    )
    unrepeat_parser = add_command("unrepeat", _unrepeat, "documents", "output")
    unrepeat_parser.add_argument(
        "--window", type=int, default=100, help="the fewest bytes of a repeat"
    )
    variants_parser = add_command("variants", _variants, "documents", "output")
    variants_parser.add_argument(
        "--min-length", type=int, default=6, help="the fewest letters of a word"
    )
    variants_parser.add_argument(
        "--min-count", type=int, default=5, help="its fewest occurrences"
    )
    variants_parser.add_argument(
        "--dominance", type=float, default=5, help="a form's lead, as a factor"
    )
    add_command("respell", _respell, "documents", "vocabulary", "output")
    negatives_parser = add_command("negatives", _negatives, "embeddings", "output")
    negatives_parser.add_argument(
        "--anchors", required=True, help="an SQL condition on the embeddings"
    )
    negatives_parser.add_argument(
        "--positives", type=int, default=5, help="how many for each anchor"
    )
    negatives_parser.add_argument(
        "--negatives", type=int, default=5, help="how many for each positive"
    )
    negatives_parser.add_argument(
        "--percent",
        type=int,
        nargs=2,
        default=(80, 100),
        metavar=("LOW", "HIGH"),
        help="a negative's score, in percent of its positive's",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and clean up the intermediate results it materialized."""
    args = _build_parser().parse_args(argv)
    spark = session_builder(f"corpus {args.command}").getOrCreate()
    with temporary_steps(spark):
        args.run(spark, args)


if __name__ == "__main__":
    main()
