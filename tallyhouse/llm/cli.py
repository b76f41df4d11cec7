"""CLI for the corpus operators. Each subcommand reads a Parquet table and writes its result to a new directory."""

import argparse
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from tallyhouse.llm.bpe import decode, encode
from tallyhouse.llm.fingerprints import fingerprint
from tallyhouse.llm.language_id import LanguageFilters
from tallyhouse.llm.line_dedup import dedupe_lines
from tallyhouse.llm.mixing import mix_sources
from tallyhouse.llm.quality import fit_references, judge_quality
from tallyhouse.llm.simhash import drop_near_duplicates
from tallyhouse.llm.token_counts import with_token_counts
from tallyhouse.llm.token_store import write_token_store
from tallyhouse.llm.url_filter import ALLOW, BLOCK, Blocklist, UrlRule, judge_urls
from tallyhouse.session import build_session
from tallyhouse.sources.filesystem import exists

# A command returns the DataFrame to write, or None if it writes its own output.
Command = Callable[[DataFrame, argparse.Namespace], DataFrame | None]


def _filter_quality(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Keep the documents that pass the quality rules, with their counts and distances."""
    references = fit_references(
        docs.sparkSession.read.parquet(args.trusted or args.input)
    )
    scored_docs = judge_quality(docs, references)
    return scored_docs if args.keep_rejected else scored_docs.filter("kept")


def _dedupe_lines(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Remove the lines that repeat an earlier one, exactly or nearly."""
    return dedupe_lines(docs, args.threshold)


def _dedupe_documents(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs, max_distance=args.max_distance)


def _fingerprint(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Add a fingerprint by which texts can be compared."""
    return docs.withColumn("fingerprint", fingerprint("text"))


def _classify_urls(pages: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Add each page's verdict by rules and a blocklist."""
    return judge_urls(
        pages,
        Blocklist.build(pages.sparkSession.read.parquet(args.blocklist)),
        args.rules,
    )


def _identify_language(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Add each text's predicted language."""
    return LanguageFilters.fit(
        docs.sparkSession.read.parquet(args.labelled or args.input)
    ).predict(docs)


def _mix(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Repeat or leave out documents so that each source gets its share of the words."""
    return mix_sources(
        docs,
        dict(args.weights),
        budget=args.budget,
        max_epochs=args.max_epochs,
        seed=args.seed,
    )


def _count_tokens(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Add each text's number of tokens."""
    return with_token_counts(docs, args.tokenizer)


def _encode(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Add each text's token ids."""
    return encode(docs, args.ranks)


def _decode(encoded: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Add the bytes that each row's token ids stand for."""
    return decode(encoded, args.ranks)


def _store_tokens(docs: DataFrame, args: argparse.Namespace) -> None:
    """Write token ids as binary shards with an index by document id."""
    write_token_store(docs, args.output, args.tokenizer, args.end_id, args.shards)


def _parse_rule(verdict: str, prefix: str) -> UrlRule:
    host, slash, path = prefix.partition("/")
    return UrlRule(verdict, host.lower(), slash + path)


def _parse_weight(setting: str) -> tuple[str, float]:
    source, weight = setting.rsplit("=", 1)
    return source, float(weight)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyhouse.llm", description="Clean, deduplicate, mix and tokenize texts."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, action: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            name,
            help=action.__doc__,
            description=action.__doc__,
            parents=[io_args, *parents],
        )
        sub.set_defaults(action=action)
        return sub

    io_args, tokenizer_args, ranks_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    io_args.add_argument("input", help="a Parquet file, folder or glob")
    io_args.add_argument("output", help="a new folder for the result")
    tokenizer_args.add_argument(
        "tokenizer", help="a .json tokenizer file on this machine"
    )
    ranks_args.add_argument("ranks", help="a .tiktoken file on this machine")

    quality = add_command("quality", _filter_quality)
    quality.add_argument(
        "--trusted", help="documents to learn the references from, instead of the input"
    )
    quality.add_argument(
        "--keep-rejected", action="store_true", help="write them too, with kept = false"
    )
    line_dedup = add_command("dedupe-lines", _dedupe_lines)
    line_dedup.add_argument(
        "--threshold",
        type=float,
        default=0.8,
        help="least Jaccard similarity of linked lines",
    )
    doc_dedup = add_command("dedupe-documents", _dedupe_documents)
    doc_dedup.add_argument(
        "--max-distance",
        type=int,
        default=3,
        help="most differing bits of linked SimHashes",
    )
    add_command("fingerprint", _fingerprint)
    urls = add_command("judge-urls", _classify_urls)
    urls.add_argument("blocklist", help="a Parquet table with a url column")
    for verdict in (ALLOW, BLOCK):
        rule = partial(_parse_rule, verdict)
        urls.add_argument(
            f"--{verdict}",
            dest="rules",
            action="append",
            default=[],
            type=rule,
            metavar="HOST[/PATH]",
        )
    language = add_command("identify-language", _identify_language)
    language.add_argument(
        "--labelled", help="documents with a lang to learn from, instead of the input"
    )
    mix = add_command("mix", _mix)
    mix.add_argument(
        "weights",
        nargs="+",
        type=_parse_weight,
        metavar="SOURCE=WEIGHT",
        help="other sources are left out",
    )
    mix.add_argument(
        "--budget",
        type=float,
        default=1.0,
        help="words of the mix, as a multiple of the input's",
    )
    mix.add_argument(
        "--max-epochs",
        type=float,
        default=4.0,
        help="how often a source may be repeated",
    )
    mix.add_argument("--seed", type=int, default=42)
    add_command("count-tokens", _count_tokens, tokenizer_args)
    add_command("encode", _encode, ranks_args)
    add_command("decode", _decode, ranks_args)
    store = add_command("store-tokens", _store_tokens, tokenizer_args)
    store.add_argument("end_id", type=int, help="the id that follows every document")
    store.add_argument(
        "--shards", type=int, help="by default as many as shuffle partitions"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session("tallyhouse-llm")
    # Fail fast: most operators do much of their work before the write would detect an existing output path.
    if exists(spark, args.output):
        raise FileExistsError(f"{args.output} already exists")
    if (result := args.action(spark.read.parquet(args.input), args)) is not None:
        result.write.parquet(args.output)
    return 0
