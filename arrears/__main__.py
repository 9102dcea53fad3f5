"""Command line: run the detector as a Spark application.

    python -m arrears stream --card-feed F --loan-feed F --report-table T [--once]
    python -m arrears batch --tables DIR --report-table T

(or ``spark-submit arrears/__main__.py ...`` with the package on the path).

``stream`` runs the streaming detector over two feed folders (continuously, or
once over what is available with ``--once``); ``batch`` appends the report for
the landed tables in ``--tables`` to the report table.
"""

from __future__ import annotations

import argparse

from arrears.functions.windows import DEFAULT_WINDOW_SECONDS
from arrears.session import build_session


def parse_args(argv: list[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="arrears", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    stream = sub.add_parser("stream", help="run the streaming detector over two feeds")
    stream.add_argument("--card-feed", required=True, help="folder of card messages")
    stream.add_argument("--loan-feed", required=True, help="folder of loan messages")
    stream.add_argument("--report-table", required=True, help="table the report is appended to")
    stream.add_argument("--window-seconds", type=int, default=DEFAULT_WINDOW_SECONDS,
                        help="tumbling window length in seconds (default 60)")
    stream.add_argument("--state-dir",
                        help="shared checkpoint folder; reuse it to resume after a stop")
    stream.add_argument("--layout", choices=["broker", "published"], default="broker",
                        help="message layout: the broker's envelope, or what the publish jobs write")
    stream.add_argument("--quarantine-dir", help="folder for rejected messages (default: in the state folder)")
    stream.add_argument("--lateness", default="0 seconds", help="how late a message may be (default 0 seconds)")
    stream.add_argument("--trigger-interval", default="10 seconds", help="time between micro-batches")
    stream.add_argument("--partitions", type=int, help="state partitions of a new state folder")
    stream.add_argument("--documented-rules", action="store_true",
                        help="count only months paid on time, and flag from four missed instalments")
    stream.add_argument("--once", action="store_true",
                        help="process what is available, close every window and stop")
    batch = sub.add_parser("batch", help="append the report for landed tables")
    batch.add_argument("--tables", required=True, help="folder holding card_stmts and loan_pays")
    batch.add_argument("--report-table", required=True, help="table the report is appended to")
    batch.add_argument("--window-seconds", type=int, default=DEFAULT_WINDOW_SECONDS,
                       help="tumbling window length in seconds (default 60)")
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> None:
    args = parse_args(argv)
    spark = build_session(app_name=f"arrears-{args.command}")
    if args.command == "stream":
        from arrears.streaming.jobs import detect_defaulters_stream_job

        queries = detect_defaulters_stream_job(
            spark, args.card_feed, args.loan_feed, args.report_table, args.window_seconds,
            state_dir=args.state_dir, quarantine_dir=args.quarantine_dir, bounded=args.once,
            layout=args.layout, delay=args.lateness, trigger_interval=args.trigger_interval,
            partitions=args.partitions, documented=args.documented_rules)
        if not args.once:
            spark.streams.awaitAnyTermination()
        for q in queries:
            q.stop()
    else:
        from arrears.operators.detector import report_columns
        from arrears.plans.landed import detect_defaulters_landed
        from arrears.sources.sinks import append_report_table

        typed = detect_defaulters_landed(spark, args.tables, args.window_seconds)
        append_report_table(report_columns(typed), args.report_table)


if __name__ == "__main__":
    main()
