"""Run a batch job, a stream or a report over a folder of site tables."""

import argparse
import configparser
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from broadsheet import queries
from broadsheet.operators.als import AlsSettings
from broadsheet.operators.corpus import ENCODINGS
from broadsheet.operators.feed import SOURCES
from broadsheet.operators.tfidf import HAN_BIGRAMS, WHITESPACE
from broadsheet.plans import (
    database,
    feedback,
    ingest,
    models,
    recommend,
    refresh,
    serving,
)
from broadsheet.plans.site import live_table, live_tables
from broadsheet.session import build_session
from broadsheet.sources.jdbc import Database
from broadsheet.sources.snapshots import Snapshot, next_snapshot
from broadsheet.sources.tables import SiteTables, read_stream
from broadsheet.streaming import articles as article_streams
from broadsheet.streaming import details as detail_streams
from broadsheet.streaming import feedback as feedback_streams
from broadsheet.streaming import feeds as feed_streams

# Stream name -> (job function, space-separated streaming input tables, static tables used as initial state).
STREAMS = {
    "ingest-corpus": (
        article_streams.stream_ingest_corpus,
        "corpus_files",
        ["corpus_folders", "news"],
    ),
    "idf-weights": (article_streams.stream_idf_weights, "news", []),
    "news-detail": (
        article_streams.stream_news_detail,
        "detail_requests",
        ["news", "user_clicks"],
    ),
    "validate-feedback": (
        feedback_streams.stream_validate_feedback,
        "feedback",
        ["news"],
    ),
    "reaction-state": (
        feedback_streams.stream_reaction_state,
        "feedback",
        ["news", "user_clicks"],
    ),
    "news-stats": (
        feedback_streams.stream_news_stats,
        "feedback",
        ["news", "user_clicks"],
    ),
    "top-popular": (
        feedback_streams.stream_top_popular,
        "feedback",
        ["news", "user_clicks"],
    ),
    "popular-feed": (
        feed_streams.stream_popular_feed,
        "feedback",
        ["users", "news", "user_clicks"],
    ),
    "content-feed": (
        feed_streams.stream_content_feed,
        "feedback",
        ["users", "news", "user_clicks"],
    ),
    "hybrid-feed": (
        feed_streams.stream_hybrid_feed,
        "feedback",
        ["users", "news", "user_clicks"],
    ),
    "live-detail": (
        detail_streams.stream_live_detail,
        "feedback detail_requests",
        ["news", "user_clicks"],
    ),
    "new-articles": (
        feed_streams.stream_recommend_new_articles,
        "feedback corpus_files",
        ["corpus_folders", "users", "news", "user_clicks"],
    ),
}


def get_reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions in `broadsheet.queries` that take a `data_dir`, keyed by name."""
    modules = [
        import_module(f"{queries.__name__}.{info.name}")
        for info in pkgutil.iter_modules(queries.__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }


def _refresh(site: SiteTables, args: argparse.Namespace) -> None:
    """apply the feedback, load new articles, retrain and publish every feed"""
    refresh.full_refresh(site.spark, site.folder, args.target, args.seed, args.quality)


def _ingest(site: SiteTables, args: argparse.Namespace) -> None:
    """append a batch of text files to the article table"""
    ingest.ingest_corpus(
        args.root or site.corpus_files,
        site.corpus_folders,
        site.news,
        args.target,
        args.encodings,
    )


def _apply_feedback(site: SiteTables, args: argparse.Namespace) -> None:
    """merge one batch of feedback into the reactions and counters"""
    site.check("feedback")
    feedback.apply_feedback(site.feedback, site.news, site.user_clicks, args.target)


def _train(site: SiteTables, args: argparse.Namespace) -> None:
    """fit and save the collaborative filtering model"""
    _, reactions = live_tables(Snapshot(site.spark, args.target), site)
    models.publish_factor_model(
        reactions,
        args.target,
        AlsSettings(args.rank, args.iterations, args.reg, args.seed),
    )


def _publish_feeds(site: SiteTables, args: argparse.Namespace) -> None:
    """build and publish every user's feed"""
    news, reactions = live_tables(Snapshot(site.spark, args.target), site)
    als = AlsSettings(seed=args.seed)
    recommend.publish_feeds(
        site.users,
        news,
        news,
        reactions,
        args.target,
        args.sources,
        als,
        args.quality,
        args.mode,
    )


def _serve(site: SiteTables, args: argparse.Namespace) -> None:
    """serve the feed requests from the published feeds, as JSON"""
    snapshot = Snapshot(site.spark, args.target)
    tables = snapshot.read("feeds"), *live_tables(snapshot, site)
    serving.serve_feed_requests(site.feed_requests, *tables, args.target, args.packed)


def _export_cards(site: SiteTables, args: argparse.Namespace) -> None:
    """export the requested article cards as JSON"""
    serving.export_cards_json(
        site.detail_requests,
        *live_tables(Snapshot(site.spark, args.target), site),
        args.target,
    )


def _import_database(site: SiteTables, args: argparse.Namespace) -> None:
    """import the article and reaction tables from a database"""
    database.import_tables(site.spark, _database_from_args(args), args.target)


def _recommend_from_database(site: SiteTables, args: argparse.Namespace) -> None:
    """import a database's articles and reactions, and publish every user's feed from them"""
    database.recommend_from_database(
        _database_from_args(args), site.users, args.target, args.seed, args.quality
    )


def _ingest_to_database(site: SiteTables, args: argparse.Namespace) -> None:
    """append a batch of text files to a database's article table"""
    source = args.root or site.corpus_files
    database.ingest_to_database(
        source,
        site.corpus_folders,
        _database_from_args(args),
        args.table,
        args.encodings,
    )


def _stream(site: SiteTables, args: argparse.Namespace) -> None:
    """incrementally update tables from the Parquet files that arrive in an inbox folder"""
    job, inputs, static_names = STREAMS[args.stream]
    if len(args.inbox) != len(inputs.split()):
        raise SystemExit(f"stream {args.stream} needs one inbox for each of: {inputs}")
    streams = [
        read_stream(site.spark, *source, args.files_per_batch)
        for source in zip(inputs.split(), args.inbox)
    ]
    tables = [
        live_table(Snapshot(site.spark, args.target), site, name)
        for name in static_names
    ]
    options = {
        name: getattr(args, name)
        for name in ("quality", "mode")
        if name in inspect.signature(job).parameters
    }
    job(*streams, *tables, args.target, args.every, **options).awaitTermination()


def _settle_details(site: SiteTables, args: argparse.Namespace) -> None:
    """flush the requests still pending in the live-detail stream when its input ended"""
    detail_streams.flush_pending_rows(site.spark, args.target)


def _report(site: SiteTables, args: argparse.Namespace) -> None:
    """publish a built-in report as a table of the same name"""
    with next_snapshot(site.spark, args.target) as output:
        output.replace(args.report, get_reports()[args.report](site.spark, site.folder))


def _database_from_args(args: argparse.Namespace) -> Database:
    """Build a `Database` from the connection file. Using a file keeps credentials out of the process list."""
    parser = configparser.ConfigParser(interpolation=None, delimiters="=")
    parser.optionxform = str
    parser.read_string("[connection]\n" + args.connection.read_text())
    properties = dict(parser["connection"])
    return Database(properties.pop("url"), properties)


def build_parser() -> argparse.ArgumentParser:
    options = {
        "--data": dict(
            required=True, help="folder that holds the site tables as <name>.parquet"
        ),
        "--target": dict(
            required=True, help="folder under which results are published"
        ),
        "--seed": dict(
            type=int, default=AlsSettings.seed, help="seed of the collaborative model"
        ),
        "--rank": dict(
            type=int, default=AlsSettings.rank, help="length of the factor vectors"
        ),
        "--iterations": dict(
            type=int, default=AlsSettings.iterations, help="training iterations"
        ),
        "--reg": dict(
            type=float, default=AlsSettings.reg, help="regularisation per rating"
        ),
        "--quality": dict(
            type=float,
            help="search texts approximately, aiming at this share of the exact scores",
        ),
        "--mode": dict(
            choices=(WHITESPACE, HAN_BIGRAMS),
            default=WHITESPACE,
            help="how texts are split into tokens",
        ),
        "--sources": dict(
            nargs="+",
            choices=SOURCES,
            default=SOURCES,
            help="recommenders, in feed order",
        ),
        "--packed": dict(
            action="store_true",
            help="keep the JSON lists in a Parquet column, which is far smaller",
        ),
        "--root": dict(help="read this folder tree instead of table corpus_files"),
        "--encodings": dict(
            nargs="+", default=ENCODINGS, help="encodings to try, in order"
        ),
        "--connection": dict(
            type=Path,
            required=True,
            help="file of name=value lines: url and any JDBC properties",
        ),
        "--table": dict(default="news", help="the database's article table"),
        "--inbox": dict(
            nargs="+",
            required=True,
            help="folder in which files arrive; of two, feedback comes first",
        ),
        "--every": dict(
            help='keep running at this interval, such as "1 minute"; by default stop when caught up'
        ),
        "--files-per-batch": dict(type=int, help="the most files that one batch takes"),
        "stream": dict(choices=STREAMS),
        "report": dict(
            choices=sorted(get_reports()), metavar="report", help="one of: %(choices)s"
        ),
    }
    commands = {
        "refresh": (_refresh, "--data --target --seed --quality"),
        "ingest": (_ingest, "--data --target --root --encodings"),
        "apply-feedback": (_apply_feedback, "--data --target"),
        "train": (_train, "--data --target --rank --iterations --reg --seed"),
        "publish-feeds": (
            _publish_feeds,
            "--data --target --sources --seed --quality --mode",
        ),
        "serve": (_serve, "--data --target --packed"),
        "export-cards": (_export_cards, "--data --target"),
        "import-database": (_import_database, "--connection --target"),
        "recommend-from-database": (
            _recommend_from_database,
            "--data --connection --target --seed --quality",
        ),
        "ingest-to-database": (
            _ingest_to_database,
            "--data --connection --table --root --encodings",
        ),
        "stream": (
            _stream,
            "stream --data --target --inbox --every --files-per-batch --quality --mode",
        ),
        "settle-details": (_settle_details, "--target"),
        "report": (_report, "report --data --target"),
    }
    parser = argparse.ArgumentParser(prog="broadsheet", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in commands.items():
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler, data=None)
        for argument in arguments.split():
            command.add_argument(argument, **options[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    args.run(SiteTables(build_session(), args.data), args)
