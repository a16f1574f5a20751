"""Measure the trustworthiness of product reviews."""

import argparse
import inspect
import logging
import sys
from argparse import Namespace
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from truestars.analyst.functions import register_functions, register_score_table
from truestars.columns import BRAND, PRODUCT, MissingColumnsError
from truestars.jobs import (
    batch,
    categories,
    deliveries,
    incremental,
    intake,
    publishing,
    reconciliation,
)
from truestars.operators.listings import clean_meta, listed_product_keys
from truestars.plans.index import named_queries
from truestars.session import build_session
from truestars.sources.dumps import (
    META_DUMP,
    REVIEW_DUMP,
    MalformedLineError,
    PositionConflictError,
)
from truestars.sources.tables import write_table
from truestars.sources.workspace import temporary_stages
from truestars.streaming import alerts, drift, hourly, sprees, totals
from truestars.streaming import intake as stream_intake
from truestars.streaming.job import read_result

_DUMPS = {"reviews": REVIEW_DUMP, "meta": META_DUMP}

# Streaming jobs that take only an input stream and an output directory.
_SINGLE_INPUT_STREAMS = {
    "dedup": stream_intake.dedup_reviews,
    "daily-counts": totals.daily_review_counts,
    "burst-alerts": alerts.burst_alerts,
    "sprees": sprees.reviewer_sprees,
    "hourly-intake": hourly.hourly_intake,
    "rating-alarms": drift.rating_alarms,
}
# Streaming jobs that require a second input, mapped to the CLI option that supplies it.
_SECONDARY_INPUTS = {
    "scores": "meta",
    "brand-totals": "meta",
    "label-mismatches": "labels",
}
# Output reader for each streaming job. The "scores" reader also handles the output of `refresh`.
_READERS = {
    "load": stream_intake.read_loaded_reviews,
    "dedup": stream_intake.read_deduplicated_reviews,
    "daily-counts": read_result,
    "burst-alerts": read_result,
    "sprees": read_result,
    "scores": incremental.read_scores,
    "brand-totals": read_result,
    "label-mismatches": alerts.read_label_mismatches,
    "hourly-intake": hourly.read_hourly_intake,
    "rating-alarms": drift.read_rating_alarms,
}
_EXPORTS = {**_READERS, "restated-hours": hourly.read_restated_hours}
_INPUT_ERRORS = (
    AnalysisException,
    FileNotFoundError,
    MalformedLineError,
    MissingColumnsError,
    PositionConflictError,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in named_queries().items():
            print(f"{name}: {inspect.getdoc(query)}")
        return 0
    required_option = (
        _SECONDARY_INPUTS.get(args.job) if args.command == "stream" else None
    )
    if required_option and not getattr(args, required_option):
        parser.error(f"the {args.job} stream needs --{required_option}")

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("truestars").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        with temporary_stages(spark):
            args.run(spark, args)
    except _INPUT_ERRORS as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _as_of(args: Namespace) -> datetime:
    return args.as_of or datetime.now(UTC)


def _score(spark: SparkSession, args: Namespace) -> None:
    """Clean and score JSON Lines dumps into OUTPUT/cleaned and OUTPUT/scored."""
    batch.score_dumps(
        spark, args.reviews, args.meta, args.output, _as_of(args), args.page_size
    )


def _rescore(spark: SparkSession, args: Namespace) -> None:
    """Score an existing cleaned table into OUTPUT/scored, without reading the dumps."""
    batch.score_cleaned_table(
        spark, args.cleaned, f"{args.output}/scored", _as_of(args)
    )


def _score_categories(spark: SparkSession, args: Namespace) -> None:
    """Score the dumps in each category=NAME partition independently."""
    categories.score_categories(
        spark, args.reviews, args.meta, args.output, _as_of(args), args.only
    )


def _load(spark: SparkSession, args: Namespace) -> None:
    """Load dumps into OUTPUT/table, writing malformed lines to OUTPUT/quarantine."""
    schema = intake.complete_schema(_DUMPS[args.kind], args.image_objects)
    intake.load_dump(spark, args.input, schema, args.output, args.after)


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest review and metadata dumps into OUTPUT as the source tables for named queries."""
    intake.ingest_dumps(spark, args.reviews, args.meta, args.output, args.image_objects)


def _dashboard(spark: SparkSession, args: Namespace) -> None:
    """Load dumps and publish product scores, brand tables and example reviews to OUTPUT."""
    lexicon_df = spark.read.parquet(args.lexicon)
    publishing.publish_dashboard(
        spark, args.reviews, args.meta, lexicon_df, args.output, _as_of(args)
    )


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Merge one Parquet delivery of reviews into the score store in OUTPUT."""
    catalog_df = listed_product_keys(spark.read.parquet(args.meta))
    store = incremental.ScoreStore(args.output, catalog_df, _as_of(args))
    if not store.apply(args.name, spark.read.parquet(args.delivery)):
        print(f"{args.name} has been applied before")


def _deliver(spark: SparkSession, args: Namespace) -> None:
    """Incrementally load one delivery of dumps into OUTPUT and refresh the scores."""
    deliveries.refresh_from_dumps(
        spark,
        args.reviews,
        args.meta,
        args.output,
        _as_of(args),
        args.name,
        image_objects=args.image_objects,
    )


def _diff(spark: SparkSession, args: Namespace) -> None:
    """Compare two Parquet loads into OUTPUT/changes and OUTPUT/excess_rows."""
    reconciliation.diff_loads(
        spark, args.old, args.new, args.key, args.fields, args.output
    )


def _attributes(spark: SparkSession, args: Namespace) -> None:
    """Flatten the free-form fields of a loaded table into OUTPUT/attributes."""
    intake.write_attributes(
        spark.read.parquet(args.input), ["file_name", "line_no"], args.output
    )


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run SQL with the cleaning and scoring functions registered, and write OUTPUT/result."""
    register_functions(spark)
    if args.scored:
        register_score_table(spark.read.parquet(args.scored))
    write_table(spark.sql(args.statement), f"{args.output}/result")


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job over Parquet files as they arrive in a directory."""

    def read_parquet_stream(path: str) -> DataFrame:
        reader = spark.readStream.schema(spark.read.parquet(path).schema)
        return reader.option("maxFilesPerTrigger", args.files_per_batch).parquet(path)

    stream_df = read_parquet_stream(args.input)
    if args.job == "scores":
        catalog_df = listed_product_keys(spark.read.parquet(args.meta))
        job = stream_intake.product_scores(
            stream_df, catalog_df, _as_of(args), args.output
        )
    elif args.job == "brand-totals":
        brands_df = clean_meta(spark.read.parquet(args.meta), [BRAND])
        job = totals.brand_totals(stream_df, brands_df, args.output)
    elif args.job == "label-mismatches":
        job = alerts.label_mismatches(
            stream_df, read_parquet_stream(args.labels), args.output
        )
    elif args.job == "load":
        schema = intake.complete_schema(REVIEW_DUMP, args.image_objects)
        job = stream_intake.load_reviews(stream_df, args.output, schema)
    else:
        job = _SINGLE_INPUT_STREAMS[args.job](stream_df, args.output)
    if args.finish:
        job.finish()
    else:
        trigger = (
            {"processingTime": args.every} if args.every else {"availableNow": True}
        )
        job.start(**trigger).awaitTermination()


def _export(spark: SparkSession, args: Namespace) -> None:
    """Export the current output of a streaming job or the refresh command to OUTPUT/JOB."""
    write_table(_EXPORTS[args.job](spark, args.input), f"{args.output}/{args.job}")


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over a directory of Parquet tables and write OUTPUT/NAME."""
    query = named_queries()[args.name]
    use_as_of = args.as_of and "as_of" in inspect.signature(query).parameters
    query_kwargs = {"as_of": args.as_of} if use_as_of else {}
    write_table(query(spark, args.tables, **query_kwargs), f"{args.output}/{args.name}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="truestars", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler, with_as_of: bool = True
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command_parser.set_defaults(run=handler)
        command_parser.add_argument(
            "--output", required=True, help="the folder to write to"
        )
        if with_as_of:
            help_text = "the ISO time at which reviews are looked at, UTC unless it names a zone"
            command_parser.add_argument(
                "--as-of", type=datetime.fromisoformat, help=help_text
            )
        return command_parser

    score = add_command("score", _score)
    ingest = add_command("ingest", _ingest, with_as_of=False)
    dashboard = add_command("dashboard", _dashboard)
    for subparser in (score, ingest, dashboard):
        subparser.add_argument(
            "--reviews", nargs="+", required=True, help="review files or folders"
        )
        subparser.add_argument(
            "--meta", nargs="+", required=True, help="metadata files or folders"
        )
    dashboard.add_argument(
        "--lexicon", required=True, help="the Parquet table of word polarities"
    )
    score.add_argument(
        "--page-size",
        type=int,
        default=batch.DEFAULT_PAGE_SIZE,
        help="the most reviews in one row of the review tables",
    )

    rescore = add_command("rescore", _rescore)
    rescore.add_argument("--cleaned", required=True, help="the cleaned Parquet table")

    score_categories = add_command("score-categories", _score_categories)
    score_categories.add_argument(
        "--reviews", required=True, help="the folder of review dumps"
    )
    score_categories.add_argument(
        "--meta", required=True, help="the folder of metadata dumps"
    )
    score_categories.add_argument(
        "--only", nargs="+", default=(), help="redo just these categories"
    )

    load = add_command("load", _load, with_as_of=False)
    load.add_argument("kind", choices=_DUMPS)
    load.add_argument("--input", nargs="+", required=True, help="files or folders")
    load.add_argument(
        "--after", nargs="+", default=(), help="number on after these loaded tables"
    )

    deliver = add_command("deliver", _deliver)
    deliver.add_argument(
        "--reviews", nargs="*", default=(), help="the new review files or folders"
    )
    deliver.add_argument(
        "--meta", nargs="*", default=(), help="the new metadata files or folders"
    )
    deliver.add_argument("--name", help="a name that only this delivery has")

    diff = add_command("diff", _diff, with_as_of=False)
    diff.add_argument("--old", required=True, help="the earlier Parquet table")
    diff.add_argument("--new", required=True, help="the later Parquet table")
    diff.add_argument(
        "--key", nargs="+", default=[PRODUCT], help="the columns to report by"
    )
    diff.add_argument(
        "--fields", nargs="+", help="the columns to compare; by default all shared"
    )

    attributes = add_command("attributes", _attributes, with_as_of=False)
    attributes.add_argument(
        "--input", required=True, help="a table from load, ingest or deliver"
    )

    sql = add_command("sql", _sql, with_as_of=False)
    sql.add_argument(
        "statement", help="Spark SQL, which reads tables as parquet.`PATH`"
    )
    sql.add_argument(
        "--scored", help="a scored table, to be rescored by scored_products(...)"
    )

    refresh = add_command("refresh", _refresh)
    refresh.add_argument(
        "--delivery", required=True, help="the Parquet table of new reviews"
    )
    refresh.add_argument(
        "--name", required=True, help="a name that only this delivery has"
    )
    refresh.add_argument("--meta", required=True, help="the Parquet table of listings")

    stream = add_command("stream", _stream)
    stream.add_argument("job", choices=_READERS)
    stream.add_argument(
        "--input", required=True, help="the folder in which files arrive"
    )
    stream.add_argument("--meta", help="the Parquet table of listings")
    stream.add_argument("--labels", help="the folder in which sentiment labels arrive")
    stream.add_argument("--files-per-batch", type=int, default=1000)
    mode_group = stream.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    mode_group.add_argument(
        "--finish", action="store_true", help="close all open hours and days"
    )

    for subparser in (load, ingest, deliver, stream):
        help_text = "when loading, carry image entries that are objects, as JSON text"
        subparser.add_argument("--image-objects", action="store_true", help=help_text)

    export = add_command("export", _export, with_as_of=False)
    export.add_argument("job", choices=_EXPORTS)
    export.add_argument("--input", required=True, help="the output folder of that job")

    query = add_command("query", _query)
    query.add_argument(
        "name", choices=named_queries(), metavar="NAME", help="see the list command"
    )
    query.add_argument(
        "--tables", required=True, help="the folder that holds reviews.parquet"
    )

    subparsers.add_parser("list", help="Show the named queries.")
    return parser
