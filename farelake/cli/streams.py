"""Commands for running file-source streams and delivering their alerts."""

from argparse import Namespace

from pyspark.sql import SparkSession

from farelake.cli.arguments import OUTPUT, command, option
from farelake.errors import InputError
from farelake.streaming import fares as fare_streams
from farelake.streaming import operations as operation_streams
from farelake.streaming.files import MicroBatchConfig

STREAMS = {
    "track": fare_streams.track_searches,
    "ingest": fare_streams.ingest_snapshots,
    "prices": fare_streams.watch_trip_prices,
    "records": operation_streams.publish_records,
    "breakers": operation_streams.watch_breakers,
    "cooldowns": operation_streams.watch_cooldowns,
    "alerts": operation_streams.raise_alerts,
}


@command(
    "stream",
    option("kind", "which stream to run", choices=STREAMS),
    option("source", "folder of arriving Parquet files; for track, the capture folder"),
    OUTPUT,
    option("state", "folder for the stream's progress"),
    option("--every", "keep running, with a batch this often, such as '30 minutes'"),
    option(
        "--files-per-batch",
        "most files in a batch",
        type=int,
        default=MicroBatchConfig.files_per_batch,
    ),
    option("--published", "for track, a published folder that each batch also goes to"),
)
def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a stream until all available input is processed, or indefinitely with --every."""
    if args.published and args.kind != "track":
        raise InputError("only the track stream takes --published")
    stream_kwargs = {"published": args.published} if args.published else {}
    batch_config = MicroBatchConfig(args.files_per_batch, args.every)
    STREAMS[args.kind](
        spark, args.source, args.output, args.state, batch_config, **stream_kwargs
    ).awaitTermination()


@command("alerts", option("outbox", "output folder of the alerts stream"))
def _alerts(spark: SparkSession, args: Namespace) -> None:
    """Print undelivered alerts for a notifier to forward."""
    operation_streams.deliver_alerts(spark, args.outbox, print)


COMMANDS = (_stream, _alerts)
