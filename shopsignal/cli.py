"""The command line: ``python -m shopsignal <command> --help``.

Options and help texts come from the signatures and docstrings of the functions behind the commands.
"""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shopsignal.catalog import REPORTS, STREAMING_JOBS, StreamingJob
from shopsignal.plans.ingestion.loading import (
    publish_lines,
    run_consume_topic,
    run_land_messages,
)
from shopsignal.session import build_session
from shopsignal.sources.feeds import Feed
from shopsignal.sources.lines import filter_feed_lines, read_lines
from shopsignal.sources.tables import SCHEMAS, stream_parquet
from shopsignal.sources.topics import (
    BEHAVIOR_TOPIC,
    Consumer,
    read_messages,
    read_topic,
)
from shopsignal.storage import write_table
from shopsignal.streaming.job import Job
from shopsignal.streaming.numbering import stream_numbered_files
from shopsignal.streaming.sinks import write_labelled

Action = Callable[[SparkSession, argparse.Namespace], DataFrame]

_LINES_HELP = (
    "{} lines: text files, a landing table *.parquet, or BROKER_OR_FOLDER#TOPIC"
)
_TOPICS_HELP = "kafka://host:port, or a folder of messages"


def _open_stream(
    job: Job, location: str, source: Feed | str, arguments: argparse.Namespace
) -> DataFrame:
    """The stream at ``location`` of a feed's lines or of a table's rows."""
    spark = job.spark
    files_per_batch = arguments.files_per_batch
    if not isinstance(source, Feed):
        return stream_parquet(spark, location, SCHEMAS[source], files_per_batch)
    if "#" in location:
        return read_topic(spark, *location.rsplit("#", 1), _build_consumer(arguments))
    if location.rstrip("/").endswith(".parquet"):
        return filter_feed_lines(
            stream_parquet(spark, location, SCHEMAS["raw_lines"], files_per_batch),
            source,
        )
    if arguments.numbered:
        return read_lines(
            spark, location, streaming=True, files_per_batch=files_per_batch
        )
    return stream_numbered_files(job, location, source.name)


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _to_cli_flag(name: str) -> str:
    return f"--{name.replace('_', '-')}"


def _get_parameter_defaults(function: Callable) -> dict[str, object]:
    """The parameters that can be set from the command line."""
    parameters = inspect.signature(function).parameters.values()
    return {
        each.name: each.default
        for each in parameters
        if isinstance(each.default, int | str | timedelta)
    }


def _get_parameter_values(
    function: Callable, arguments: argparse.Namespace
) -> dict[str, object]:
    return {
        name: getattr(arguments, name) for name in _get_parameter_defaults(function)
    }


def _job(spark: SparkSession, arguments: argparse.Namespace) -> Job:
    return Job(
        spark,
        arguments.output,
        arguments.follow,
        arguments.max_lateness,
        console=not arguments.quiet,
    )


def _build_consumer(arguments: argparse.Namespace) -> Consumer:
    return Consumer(dict(arguments.consumer_property), arguments.batch_size)


def _run_streaming_job(
    listed: StreamingJob, spark: SparkSession, arguments: argparse.Namespace
) -> DataFrame:
    job, given = _job(spark, arguments), vars(arguments)
    streams = [
        _open_stream(job, given[name], source, arguments)
        for name, source in listed.inputs.items()
    ]
    logged = (
        [spark.read.schema(SCHEMAS[listed.history]).parquet(arguments.history)]
        if listed.history
        else []
    )
    return listed.run(
        job, *logged, *streams, **_get_parameter_values(listed.run, arguments)
    )


def _run_report(
    report: Callable[..., DataFrame], spark: SparkSession, arguments: argparse.Namespace
) -> DataFrame:
    run = partial(
        report, spark, arguments.data, **_get_parameter_values(report, arguments)
    )
    if "output" in inspect.signature(report).parameters:
        return run(output=arguments.output)
    return write_table(run(), arguments.output) if arguments.output else run()


def _publish_lines(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    return publish_lines(spark, arguments.input, arguments.destination, arguments.topic)


def _land_messages(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    messages = read_messages(
        spark, arguments.input, arguments.topics, consumer=_build_consumer(arguments)
    )
    return run_land_messages(_job(spark, arguments), messages)


def _consume_topic(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    return run_consume_topic(
        _job(spark, arguments),
        arguments.input,
        arguments.topic,
        _build_consumer(arguments),
    )


def _add_job_options(
    parser: argparse.ArgumentParser, takes_lateness: bool = False
) -> None:
    parser.add_argument(
        "--output",
        required=True,
        help="folder for results and checkpoints; reuse it to resume",
    )
    parser.add_argument(
        "--follow",
        type=_seconds,
        metavar="SECONDS",
        help="keep running, with a batch this often",
    )
    parser.set_defaults(max_lateness=None)
    if takes_lateness:
        parser.add_argument(
            "--max-lateness",
            type=_seconds,
            metavar="SECONDS",
            help="set aside events this far behind",
        )


def _add_consumer_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--batch-size", type=int, help="the most messages of a topic in a micro-batch"
    )
    parser.add_argument(
        "--consumer-property",
        type=_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="for Kafka",
    )


def _add_parameters(parser: argparse.ArgumentParser, function: Callable) -> None:
    for name, default in _get_parameter_defaults(function).items():
        if isinstance(default, bool):
            kind = {"action": argparse.BooleanOptionalAction}
        else:
            kind = {
                "type": _seconds if isinstance(default, timedelta) else type(default)
            }
        parser.add_argument(
            _to_cli_flag(name), default=default, help=f"default: {default}", **kind
        )


def _add_streaming_options(parser: argparse.ArgumentParser, job: StreamingJob) -> None:
    for name, source in job.inputs.items():
        what = (
            _LINES_HELP.format(source.name)
            if isinstance(source, Feed)
            else f"Parquet files of {source}"
        )
        parser.add_argument(_to_cli_flag(name), required=True, help=what)
    if job.history:
        parser.add_argument(
            "--history",
            required=True,
            help=f"Parquet files of {job.history}, loaded once",
        )
    _add_job_options(parser, job.takes_lateness)
    if any(isinstance(source, Feed) for source in job.inputs.values()):
        parser.add_argument(
            "--numbered",
            action="store_true",
            help="text lines start with their seq and a tab",
        )
        _add_consumer_options(parser)
    parser.add_argument(
        "--files-per-batch",
        type=int,
        help="the most Parquet or numbered files in a micro-batch",
    )
    _add_parameters(parser, job.run)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shopsignal", description="Event analytics for an online shop."
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add(name: str, function: Callable, action: Action) -> argparse.ArgumentParser:
        about = inspect.getdoc(
            function.func if isinstance(function, partial) else function
        )
        summary = about.split("\n\n")[0].replace("%", "%%")
        command = commands.add_parser(
            name.replace("_", "-"), help=summary, description=about
        )
        command.set_defaults(action=action)
        command.add_argument("--quiet", action="store_true", help="print no rows")
        return command

    for name, job in STREAMING_JOBS.items():
        _add_streaming_options(
            add(name, job.run, partial(_run_streaming_job, job)), job
        )

    publish = add("publish_lines", publish_lines, _publish_lines)
    publish.add_argument("--input", required=True, help="ordinary text files")
    publish.add_argument("--destination", required=True, help=_TOPICS_HELP)
    publish.add_argument("--topic", default=BEHAVIOR_TOPIC)

    land = add("land_messages", run_land_messages, _land_messages)
    land.add_argument("--input", required=True, help=_TOPICS_HELP)
    land.add_argument("--topics", nargs="*", default=(), help="default: all")
    _add_job_options(land)
    _add_consumer_options(land)

    consume = add("consume_topic", run_consume_topic, _consume_topic)
    consume.add_argument("--input", required=True, help=_TOPICS_HELP)
    consume.add_argument("--topic", default=BEHAVIOR_TOPIC)
    _add_job_options(consume)
    _add_consumer_options(consume)

    for report in REPORTS:
        command = add(report.__name__, report, partial(_run_report, report))
        command.add_argument(
            "--data", required=True, help="folder that holds the shop's tables"
        )
        command.add_argument("--output", help="new folder to write to")
        _add_parameters(command, report)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its result."""
    arguments = build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(
        f"shopsignal {arguments.command}"
    )
    result = arguments.action(spark, arguments)
    if not arguments.quiet:
        write_labelled(result, arguments.command, truncate="false")
