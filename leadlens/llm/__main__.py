"""Runs one corpus operator from Parquet to Parquet: `python -m leadlens.llm COMMAND INPUT OUTPUT`."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from leadlens.llm.embedding_duplicates import find_embedding_duplicates
from leadlens.llm.language import LanguageIdentifier
from leadlens.llm.licenses import MIN_DICE, scan_licenses
from leadlens.llm.minhash import SignatureScheme
from leadlens.llm.mixing import mix_sources, build_mixed_corpus
from leadlens.llm.near_duplicates import find_near_duplicates
from leadlens.llm.nearest_neighbours import OneBitIndex
from leadlens.llm.packing import bucket_sequences, tokenize_and_chunk
from leadlens.llm.quality import QualityClassifier
from leadlens.llm.url_filter import HostReputation, Rule, filter_urls
from leadlens.llm.warc import normalize_archives
from leadlens.session import build_session
from leadlens.sources.tables import read_table, write_table


def _identify_languages(spark: SparkSession, args: Namespace) -> None:
    """Identify each document's language with a model trained on the labelled documents."""
    docs = read_table(spark, args.input)
    write_table(LanguageIdentifier.fit(docs).identify(docs), args.output)


def _score_quality(spark: SparkSession, args: Namespace) -> None:
    """Score each document's quality with a classifier trained on a table of labels."""
    docs = read_table(spark, args.input)
    write_table(
        QualityClassifier.fit(docs, read_table(spark, args.labels)).classify(docs),
        args.output,
    )


def _find_near_duplicates(spark: SparkSession, args: Namespace) -> None:
    """Group near-duplicate documents by the Jaccard similarity of their word shingles."""
    groups = find_near_duplicates(
        read_table(spark, args.input), args.words, SignatureScheme(args.similarity)
    )
    write_table(groups, args.output)


def _mix_sources(spark: SparkSession, args: Namespace) -> None:
    """Write a corpus that mixes sources according to the given weights."""
    weights = {
        source: float(weight)
        for source, _, weight in (pair.rpartition("=") for pair in args.weights)
    }
    write_table(
        build_mixed_corpus(
            mix_sources(read_table(spark, args.input), weights, args.budget)
        ),
        args.output,
    )


def _pack_sequences(spark: SparkSession, args: Namespace) -> None:
    """Write training sequences, partitioned by length."""
    chunks = tokenize_and_chunk(
        read_table(spark, args.input), args.tokenizer, args.end_id, args.max_length
    )
    write_table(bucket_sequences(chunks), args.output, partition_by="length")


def _scan_licenses(spark: SparkSession, args: Namespace) -> None:
    """Detect the licences referenced or quoted in each document."""
    write_table(
        scan_licenses(read_table(spark, args.input), min_dice=args.min_dice),
        args.output,
    )


def _filter_urls(spark: SparkSession, args: Namespace) -> None:
    """Allow or block each URL using rules and host reputation learned from a table of outcomes (url, bad)."""
    parsed_rules = [
        (action, rule.partition("/"))
        for action in ("block", "allow")
        for rule in getattr(args, action)
    ]
    rules = [
        Rule(action, host, slash + path) for action, (host, slash, path) in parsed_rules
    ]
    reputation = HostReputation.fit(read_table(spark, args.outcomes))
    write_table(
        filter_urls(read_table(spark, args.input), reputation, rules), args.output
    )


def _normalize_warc(spark: SparkSession, args: Namespace) -> None:
    """Make a directory of gzipped WARC files splittable, and index their records."""
    normalize_archives(spark, args.input, args.output, salvage=args.salvage).show(
        truncate=False
    )


def _find_neighbours(spark: SparkSession, args: Namespace) -> None:
    """Find the k nearest neighbours of each query embedding."""
    index = OneBitIndex.build(read_table(spark, args.input))
    write_table(index.search(read_table(spark, args.queries), args.k), args.output)


def _find_embedding_duplicates(spark: SparkSession, args: Namespace) -> None:
    """Group near-duplicate embeddings by cosine similarity."""
    write_table(
        find_embedding_duplicates(
            read_table(spark, args.input), args.cosine, args.within
        ),
        args.output,
    )


def _parser() -> ArgumentParser:
    parser = ArgumentParser(prog="python -m leadlens.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, job: Callable[[SparkSession, Namespace], None], *path_args: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for path_arg in ("input", *path_args, "output"):
            subparser.add_argument(path_arg)
        return subparser

    add_command("languages", _identify_languages)
    add_command("quality", _score_quality, "labels")
    dedup_parser = add_command("near-duplicates", _find_near_duplicates)
    dedup_parser.add_argument(
        "--words", type=int, default=5, help="per shingle (default: %(default)s)"
    )
    dedup_parser.add_argument(
        "--similarity",
        type=float,
        default=0.8,
        help="least Jaccard index (default: %(default)s)",
    )
    mix_parser = add_command("mix", _mix_sources)
    mix_parser.add_argument("weights", nargs="+", metavar="SOURCE=WEIGHT")
    mix_parser.add_argument(
        "--budget",
        type=float,
        default=1.0,
        help="as a share of all words (default: %(default)s)",
    )
    pack_parser = add_command("pack", _pack_sequences, "tokenizer")
    pack_parser.add_argument(
        "--end-id", type=int, required=True, help="the token that ends each document"
    )
    pack_parser.add_argument(
        "--max-length",
        type=int,
        default=2048,
        help="a power of two (default: %(default)s)",
    )
    add_command("licenses", _scan_licenses).add_argument(
        "--min-dice", type=float, default=MIN_DICE
    )
    urls_parser = add_command("urls", _filter_urls, "outcomes")
    for flag in ("--allow", "--block"):
        urls_parser.add_argument(flag, action="append", default=[], metavar="HOST/PATH")
    add_command("warc", _normalize_warc).add_argument(
        "--salvage", action="store_true", help="keep what precedes any damage"
    )
    add_command("neighbours", _find_neighbours, "queries").add_argument(
        "-k", type=int, default=5
    )
    embedding_parser = add_command("embedding-duplicates", _find_embedding_duplicates)
    embedding_parser.add_argument(
        "--cosine",
        type=float,
        default=0.98,
        help="least cosine of a link (default: %(default)s)",
    )
    embedding_parser.add_argument(
        "--within", help="compare only rows that agree in this column"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected operator."""
    args = _parser().parse_args(argv)
    args.job(build_session(), args)


if __name__ == "__main__":
    main()
