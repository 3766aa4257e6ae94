"""Command-line interface: ``python -m roadband COMMAND ...``. Results are printed to stdout as JSON."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace
from urllib.parse import parse_qs, urlsplit

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from roadband.functions.bands import ERROR, RiskPolicy
from roadband.jobs import chain, publishing, tables, training
from roadband.jobs.live import LivePipeline
from roadband.model.bundle import (
    DEFAULT_HIDDEN_WIDTHS,
    SeverityModel,
    load_current,
    save_next_release,
)
from roadband.model.scaler import Scaler
from roadband.model.training import Recipe
from roadband.plans import geography, ingest, predictions, scoring, streams
from roadband.plans import serving as serving_plans
from roadband.plans import tables as table_plans
from roadband.plans import training as training_plans
from roadband.reports import serving
from roadband.session import build_session
from roadband.sources.csv_files import open_deliveries
from roadband.sources.dataset import HISTORY_SCHEMA, STORED_SCHEMA
from roadband.sources.external_store import open_store
from roadband.sources.folders import Location
from roadband.sources.keyed_table import KeyedTable
from roadband.sources.logs import (
    MESSAGE_SCHEMA,
    ArchivedLog,
    KafkaTopic,
    OrderedLog,
    ParquetLog,
    Source,
    import_log,
)
from roadband.sources.messages import filter_storable
from roadband.sources.predictions import (
    BAND_KEYED_LAYOUT,
    LAYOUTS,
    WRITE_SCHEMA,
    open_table,
)
from roadband.streaming import dashboard, events, monitors
from roadband.streaming.job import StreamJob, StreamSettings
from roadband.streaming.learning import OnlineLearner
from roadband.streaming.publisher import FilePublisher
from roadband.streaming.scorer import (
    LEGACY_OPTIONS,
    RolloverScorer,
    ScorerOptions,
    StoreScorer,
    TableScorer,
)
from roadband.workspace import store

Arguments = argparse.Namespace

QUERY_MODULES = (
    ingest,
    scoring,
    table_plans,
    serving_plans,
    predictions,
    geography,
    training_plans,
    streams,
)

# Streaming jobs that consume a log: name -> (job class, log schema, CLI option required by the constructor).
STREAM_CONSUMERS: dict[str, tuple[type[StreamJob], str, str | None]] = {
    "first-deliveries": (events.FirstDeliveries, MESSAGE_SCHEMA, None),
    "log-health": (monitors.LogHealth, MESSAGE_SCHEMA, None),
    "accident-counts": (dashboard.LiveAccidentCounts, MESSAGE_SCHEMA, "models"),
    "latest-points": (dashboard.LatestPoints, MESSAGE_SCHEMA, "models"),
    "model-accuracy": (monitors.ModelAccuracy, MESSAGE_SCHEMA, "models"),
    "model-rollover": (RolloverScorer, MESSAGE_SCHEMA, "models"),
    "online-training": (OnlineLearner, MESSAGE_SCHEMA, "models"),
    "band-counts": (dashboard.LiveBandCounts, WRITE_SCHEMA, "stored"),
    "escalations": (events.BandEscalations, WRITE_SCHEMA, None),
    "hourly-counts": (monitors.HourlyBandCounts, WRITE_SCHEMA, None),
    "alerts": (monitors.HighRiskAlerts, WRITE_SCHEMA, None),
}

PREVIEW_ROWS = 20


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("roadband").setLevel(logging.INFO)
    try:
        result = args.command(spark or build_session(), args)
    except (FileNotFoundError, FileExistsError, ValueError) as exc:
        print(json.dumps({"status": "error", "message": str(exc)}), file=sys.stderr)
        return 1
    print(json.dumps({"status": "success", "data": result}, default=str))
    return 0


def get_query_registry() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the built-in queries, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _publish(spark: SparkSession, args: Arguments) -> dict:
    """Publish valid records from CSV files to a message log."""
    source = open_deliveries(spark, args.source).path
    return asdict(
        publishing.publish_files(
            spark, source, _open_destination(spark, args), args.audit
        )
    )


def _watch(spark: SparkSession, args: Arguments) -> None:
    """Watch for new CSV files and publish each one once."""
    deliveries = open_deliveries(spark, args.source)
    _run(
        FilePublisher(spark, args.work, _open_destination(spark, args)),
        deliveries,
        args,
    )


def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Backfill a message log from a history table."""
    history = spark.read.schema(HISTORY_SCHEMA).parquet(args.history)
    publishing.backfill_history(history, _open_destination(spark, args))


def _import_log(spark: SparkSession, args: Arguments) -> None:
    """Import an archived table of messages or writes into a log, sorted for efficient micro-batch reads."""
    import_log(spark.read.parquet(args.table), args.log)


def _train(spark: SparkSession, args: Arguments) -> dict:
    """Train a model on CSV files, evaluate it on a held-out fifth after each epoch, and save it to a model folder."""
    config = Recipe(
        tuple(args.widths), args.epochs, args.batch_rows, balanced=args.balanced
    )
    release = training.train_from_files(
        spark, args.source, args.models, config, validate=True
    )
    return {
        "model_version": release.model.version,
        "path": release.path,
        **release.report,
    }


def _import_model(spark: SparkSession, args: Arguments) -> dict:
    """Import weights saved with numpy.savez(path, *network.get_weights()) into a model folder."""
    with np.load(args.weights) as weights:
        model = SeverityModel.from_arrays(list(weights.values()), Scaler(*args.bounds))
    return {"path": save_next_release(spark, model, args.models)}


def _score(spark: SparkSession, args: Arguments) -> None:
    """Score a message log and write the results to a predictions table."""
    policy = RiskPolicy(
        tuple(args.risk_severities), *args.thresholds, args.unscorable_band
    )
    options = ScorerOptions(
        policy, args.raw_degrees, args.null_id_text, args.clock_times
    )
    table = KeyedTable(spark, args.table, LAYOUTS[args.layout])
    options = replace(
        LEGACY_OPTIONS if args.legacy else options, model_version=args.model_version
    )
    write_log = (
        ParquetLog(spark, args.write_log, WRITE_SCHEMA).create()
        if args.write_log
        else None
    )
    scorer = TableScorer(spark, args.work, args.models, table, options, write_log)
    _run(scorer, _open_log(spark, args.log), args)


def _deliver(spark: SparkSession, args: Arguments) -> None:
    """Score a message log and write the results to an external keyed store, given its Spark format and options."""
    external_store = open_store(spark, args.format, dict(args.option))
    _run(
        StoreScorer(spark, args.work, args.models, external_store),
        _open_log(spark, args.log),
        args,
    )


def _live(spark: SparkSession, args: Arguments) -> list[dict]:
    """Score a message log into a band-keyed table, log the writes, and keep the dashboard up to date."""
    pipeline = LivePipeline(spark, args.work, args.models, args.table)
    if args.once:
        return _collect_as_json(
            pipeline.catch_up(_open_log(spark, args.log), args.batch_limit)
        )
    active_streams = pipeline.start(
        _open_log(spark, args.log), _build_stream_settings(args)
    )
    spark.streams.awaitAnyTermination()
    for stream in active_streams:
        stream.stop()
        stream.awaitTermination()
    return _collect_as_json(pipeline.dashboard.read())


def _follow(spark: SparkSession, args: Arguments) -> list[dict]:
    """Run a streaming job that computes metrics or events from a message log or write log."""
    job_class, schema, required_option = STREAM_CONSUMERS[args.job]
    job_args = [getattr(args, required_option)] if required_option else []
    if None in job_args:
        raise ValueError(f"{args.job} needs --{required_option}")
    if required_option == "stored":
        job_args = [spark.read.schema(STORED_SCHEMA).parquet(args.stored)]
    job = job_class(spark, args.work, *job_args)
    _run(job, _open_log(spark, args.log, schema), args)
    return _collect_as_json(job.read().limit(PREVIEW_ROWS))


def _chain(spark: SparkSession, args: Arguments) -> list[dict]:
    """Publish new CSV files, score them into a table, and count the predictions per risk band."""
    return _collect_as_json(
        chain.run_band_count_pipeline(spark, args.source, args.models, args.work)
    )


def _serve(spark: SparkSession, args: Arguments) -> list[dict] | dict:
    """Serve a single request from a predictions table."""
    table = open_table(spark, args.table)
    df = table.read()
    is_band_keyed = table.layout == BAND_KEYED_LAYOUT
    if args.request == "stats":
        return json.loads(serving.band_counts_json(df).first().stats_json)
    if args.request == "dashboard":
        return _collect_as_json(serving.dashboard(df))
    if args.request == "latest":
        return _collect_as_json(
            serving.get_latest_summary(df)
            if is_band_keyed
            else serving.get_latest_details(df)
        )
    if is_band_keyed:
        raise ValueError("paging needs a table keyed by id")
    return _collect_as_json(serving.get_page_after(df, args.cursor))


def _set_up(spark: SparkSession, args: Arguments) -> dict:
    """Create a namespace and one predictions table per layout, if they do not already exist."""
    by_layout = tables.create_tables(spark, args.namespace, args.folder)
    if args.stored:
        tables.import_legacy_table(
            spark.read.schema(STORED_SCHEMA).parquet(args.stored),
            by_layout[BAND_KEYED_LAYOUT.name],
        )
    if args.writes:
        tables.apply_write_log(
            spark.read.schema(WRITE_SCHEMA).parquet(args.writes), *by_layout.values()
        )
    return {name: table.location.path for name, table in by_layout.items()}


def _load(spark: SparkSession, args: Arguments) -> None:
    """Apply a write log to a predictions table, on top of its existing rows."""
    tables.apply_write_log(
        ArchivedLog(spark, args.writes, WRITE_SCHEMA).read(),
        open_table(spark, args.table),
    )


def _compact(spark: SparkSession, args: Arguments) -> dict:
    """Compact a predictions table into a few large files, and list the folders that can be expired."""
    return asdict(tables.compact(spark, args.table))


def _audit(spark: SparkSession, args: Arguments) -> dict:
    """List the accidents that are in a message log but missing from a predictions table."""
    messages = filter_storable(ArchivedLog(spark, args.log).read())
    table = open_table(spark, args.table)
    path = Location(spark, args.unstored).require_new("the list").path
    return {"path": path, "accidents": tables.audit(messages, table, path).count()}


def _replay(spark: SparkSession, args: Arguments) -> dict:
    """Replay messages for the missing accidents found by an audit into a predictions table; count rows by outcome."""
    messages = filter_storable(ArchivedLog(spark, args.log).read())
    table = open_table(spark, args.table)
    missing = spark.read.parquet(
        Location(spark, args.unstored).require("list of accidents").path
    )
    replayed = tables.replay_missing_accidents(
        messages, missing, load_current(spark, args.models), table
    )
    return dict(replayed.groupBy("outcome").count().collect())


def _run_plan(spark: SparkSession, args: Arguments) -> list[dict] | dict:
    """Run a built-in query on a data folder, and write the result or preview the first rows."""
    query = get_query_registry()[args.name]
    data_dir = Location(spark, args.data_dir).require("data folder").path
    if args.output is None:
        return _collect_as_json(query(spark, data_dir).limit(PREVIEW_ROWS))
    output_path = Location(spark, args.output).require_new("the result").path
    return {
        "path": output_path,
        "rows": store(query(spark, data_dir), output_path).size,
    }


def _run(job: StreamJob, source: Source, args: Arguments) -> None:
    job.start(source, _build_stream_settings(args)).awaitTermination()


def _build_stream_settings(args: Arguments) -> StreamSettings:
    trigger = None if args.once else args.trigger
    return StreamSettings(
        args.batch_limit, trigger, args.stop_after, args.compact_every
    )


def _open_log(
    spark: SparkSession, uri: str, schema: str = MESSAGE_SCHEMA
) -> OrderedLog | KafkaTopic:
    url = urlsplit(uri)
    if url.scheme != "kafka":
        return (ArchivedLog if uri.rstrip("/").endswith(".parquet") else ParquetLog)(
            spark, uri, schema
        )
    if schema != MESSAGE_SCHEMA:
        raise ValueError("only messages can be read from Kafka")
    return KafkaTopic(
        spark,
        url.netloc,
        url.path.lstrip("/"),
        int(parse_qs(url.query).get("partitions", [1])[0]),
    )


def _open_destination(spark: SparkSession, args: Arguments) -> ParquetLog | KafkaTopic:
    log = _open_log(spark, args.log)
    if isinstance(log, ArchivedLog):
        raise ValueError("an archived table takes no more messages")
    return log.create() if isinstance(log, ParquetLog) else log


def _collect_as_json(df: DataFrame) -> list[dict]:
    """Collect a small DataFrame as JSON-safe dicts. NaN and infinity become strings, as JSON cannot represent them."""
    return json.loads(
        json.dumps(df.toArrow().to_pylist(), default=str), parse_constant=str
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="roadband", description="Road-accident risk scoring on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    path_help = {
        "source": "a folder of CSV files, or a .parquet table of them",
        "log": "a log folder, an archived .parquet table, or kafka://SERVERS/TOPIC[?partitions=N]",
        "models": "a model folder, or a table of releases",
        "table": "the table's folder",
        "work": "the job's own folder, for its checkpoint and outputs; reuse it to resume",
        "audit": "a new folder for the manifest and the rejects",
        "writes": "a Parquet log of writes",
        "unstored": "the folder of the list of unstored accidents",
        "history": "a Parquet table of past accidents",
    }

    def add_command(
        name: str, handler: Callable, *positionals: str
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        sub.set_defaults(command=handler)
        for positional in positionals:
            sub.add_argument(positional, help=path_help.get(positional))
        return sub

    def add_streaming_options(sub: argparse.ArgumentParser) -> argparse.ArgumentParser:
        sub.add_argument(
            "--batch-limit",
            type=int,
            default=StreamSettings.batch_limit,
            help="default: %(default)s",
        )
        sub.add_argument(
            "--trigger",
            default=StreamSettings.trigger_interval,
            help="default: %(default)s",
        )
        sub.add_argument(
            "--once", action="store_true", help="stop when the input is drained"
        )
        sub.add_argument(
            "--stop-after",
            type=int,
            metavar="ROWS",
            help="take no more rows from the log in this run",
        )
        compact_help = "batches between compactions of the job's tables, or 0 for none; default: %(default)s"
        sub.add_argument(
            "--compact-every",
            type=int,
            default=StreamSettings.compact_every,
            help=compact_help,
        )
        return sub

    add_command("publish", _publish, "source", "log", "audit")
    add_streaming_options(add_command("watch", _watch, "source", "log", "work"))
    add_command("backfill", _backfill, "history", "log")
    add_command("import-log", _import_log, "table", "log")

    sub = add_command("train", _train, "source", "models")
    sub.add_argument("--epochs", type=int, default=Recipe.epochs)
    sub.add_argument("--batch-rows", type=int, default=Recipe.batch_rows)
    sub.add_argument("--widths", type=int, nargs="+", default=DEFAULT_HIDDEN_WIDTHS)
    sub.add_argument(
        "--balanced",
        action="store_true",
        help="give every severity the same total weight",
    )

    sub = add_command("import-model", _import_model, "weights", "models")
    bounds = ("LAT_MIN", "LAT_MAX", "LNG_MIN", "LNG_MAX")
    sub.add_argument(
        "--bounds",
        type=float,
        nargs=4,
        required=True,
        metavar=bounds,
        help="the scaler's bounds",
    )

    sub = add_streaming_options(
        add_command("score", _score, "log", "models", "table", "work")
    )
    sub.add_argument("--layout", choices=LAYOUTS, default=BAND_KEYED_LAYOUT.name)
    sub.add_argument(
        "--risk-severities", type=int, nargs="+", default=RiskPolicy.severities
    )
    thresholds = (RiskPolicy.medium_from, RiskPolicy.high_from)
    sub.add_argument(
        "--thresholds",
        type=float,
        nargs=2,
        default=thresholds,
        metavar=("MEDIUM", "HIGH"),
    )
    sub.add_argument(
        "--unscorable-band",
        default=ERROR,
        help="the band of a place that cannot be scored",
    )
    sub.add_argument(
        "--raw-degrees", action="store_true", help="skip the model's scaler"
    )
    sub.add_argument(
        "--null-id-text",
        help="stands in for a missing id instead of rejecting the message",
    )
    sub.add_argument(
        "--clock-times",
        action="store_true",
        help="store the time of processing, not the message's",
    )
    sub.add_argument(
        "--legacy",
        action="store_true",
        help="use the legacy values of all the options above",
    )
    sub.add_argument(
        "--model-version",
        type=int,
        help="the release to score with; default: the current one",
    )
    sub.add_argument(
        "--write-log",
        help="a log folder to which every write is appended, for `follow`",
    )

    sub = add_streaming_options(
        add_command("deliver", _deliver, "log", "models", "work")
    )
    sub.add_argument(
        "--format", required=True, help="a Spark data source, such as parquet"
    )
    sub.add_argument(
        "--option", nargs=2, action="append", default=[], metavar=("NAME", "VALUE")
    )

    add_streaming_options(add_command("live", _live, "log", "models", "table", "work"))

    sub = add_streaming_options(add_command("follow", _follow))
    sub.add_argument("job", choices=STREAM_CONSUMERS)
    for name in ("log", "work", "--models"):
        sub.add_argument(name, help=path_help[name.lstrip("-")])
    sub.add_argument(
        "--stored",
        help="a Parquet table of the rows that were stored before the first write",
    )

    add_command("chain", _chain, "source", "models", "work")

    sub = add_command("serve", _serve, "table")
    sub.add_argument("request", choices=("latest", "stats", "dashboard", "page"))
    sub.add_argument(
        "--cursor", default="", help="the last key_hash of the page before"
    )

    sub = add_command("set-up", _set_up, "namespace", "folder")
    sub.add_argument(
        "--stored", help="a Parquet table of existing band-keyed rows to take over"
    )
    sub.add_argument("--writes", help="a Parquet log of writes to apply")

    add_command("load", _load, "writes", "table")
    add_command("compact", _compact, "table")
    add_command("audit", _audit, "log", "table", "unstored")
    add_command("replay", _replay, "unstored", "log", "models", "table")

    sub = add_command("run", _run_plan)
    sub.add_argument(
        "name", choices=get_query_registry(), metavar="name", help="one of: %(choices)s"
    )
    sub.add_argument("data_dir", help="the folder with the Parquet tables")
    sub.add_argument("--output", help="a new folder for the result")
    return parser
