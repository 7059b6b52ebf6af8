"""Command line for the batch jobs, for ``spark-submit`` or ``python -m``.

    spark-submit coordmill/cli.py etl --tables /data/landing \\
        --transform /data/etl/transform --delivery /data/delivery
    python -m coordmill.cli signal --folder /data/exports --out /data/signal \\
        --quarantine /data/signal-quarantine

Input is either ``--tables`` (a folder holding ``export_lines.parquet``) or
``--folder`` (a folder of export text files, read with exact line numbers).
"""

from __future__ import annotations

import argparse
import json

from coordmill import plans, sources
from coordmill.session import build_session


def _lines(spark, args):
    if args.folder:
        return sources.read_numbered_lines(spark, args.folder), False
    return sources.export_lines(spark, args.tables).select("file_name", "line_no", "line"), True


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="coordmill", description=__doc__.splitlines()[0])
    parser.add_argument("--master", help="Spark master (omit under spark-submit)")
    sub = parser.add_subparsers(dest="job", required=True)

    def job(name, help_text, *outputs):
        p = sub.add_parser(name, help=help_text)
        src = p.add_mutually_exclusive_group(required=True)
        src.add_argument("--tables", help="folder holding export_lines.parquet")
        src.add_argument("--folder", help="folder of export text files")
        for flag, required, text in outputs:
            p.add_argument(flag, required=required, help=text)
        return p

    job("etl", "parse, scale to signed micro-degrees, publish x_micro TAB y_micro",
        ("--transform", True, "transform output folder"),
        ("--delivery", True, "delivery folder (replaced)"),
        ("--extract", False, "extract output folder, canonical text"))
    job("keying", "x_key TAB y_micro per coordinate line (refuses an existing destination)",
        ("--out", True, "output folder"), ("--rejected", False, "table of non-pair lines"))
    job("signal", "first value and exact product per key, in key-text order",
        ("--out", True, "output folder (replaced)"),
        ("--quarantine", False, "table of bad pair lines; without it they fail the job"),
        ("--rejected", False, "table of non-pair lines"))
    offsets = sub.add_parser("offsets", help="byte_offset TAB line for every line of a folder")
    offsets.add_argument("--folder", required=True)
    offsets.add_argument("--out", required=True)
    labels = sub.add_parser("labels", help="one label per line of tab-separated text")
    labels.add_argument("--folder", required=True)
    labels.add_argument("--out", required=True)
    publish = sub.add_parser("publish", help="copy a finished text dataset into a delivery")
    publish.add_argument("--source", required=True)
    publish.add_argument("--delivery", required=True)

    args = parser.parse_args(argv)
    spark = build_session(args.master, app_name=f"coordmill-{args.job}")
    if args.job == "etl":
        lines, dedupe = _lines(spark, args)
        rows = plans.run_etl(spark, lines, args.transform, args.delivery,
                             extract_dir=args.extract, source_dir=args.folder, dedupe=dedupe)
    elif args.job == "keying":
        lines, dedupe = _lines(spark, args)
        rows = plans.run_keying(spark, lines, args.out, rejected_dest=args.rejected,
                                source_dir=args.folder, dedupe=dedupe)
    elif args.job == "signal":
        lines, _ = _lines(spark, args)
        rows = plans.run_signal(spark, lines, args.out, quarantine_dest=args.quarantine,
                                source_dir=args.folder,
                                rejected_dest=args.rejected)
    elif args.job == "offsets":
        rows = plans.run_offsets(spark, args.folder, args.out)
    elif args.job == "labels":
        rows = plans.run_labels_on_folder(spark, args.folder, args.out)
    else:
        rows = sources.publish(spark, args.source, args.delivery)
    print(json.dumps({"job": args.job, "rows": rows.count()}))
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
