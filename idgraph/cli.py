"""Command line for the main merge job.

    python -m idgraph.cli merge --input landing/ --output clusters/ \
        [--quarantine q/] [--collisions c/] [--single-file]

``--input`` names landed headerless CSV files (a file, folder or glob), read
as raw lines; ``--input-table`` names a Parquet table of lines instead
(file_name, line_no, line).
"""

from __future__ import annotations

import argparse
import sys

from idgraph.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="idgraph")
    sub = parser.add_subparsers(dest="command", required=True)
    merge = sub.add_parser("merge", help="merge groups that share an ID")
    src = merge.add_mutually_exclusive_group(required=True)
    src.add_argument("--input", help="landed headerless CSV files")
    src.add_argument("--input-table", help="Parquet table of landed lines")
    merge.add_argument("--output", required=True, help="output folder; must not exist")
    merge.add_argument("--quarantine", help="folder for malformed lines")
    merge.add_argument("--collisions", help="folder for tokens sharing a NodeID")
    merge.add_argument("--single-file", action="store_true")
    merge.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    spark = build_session("idgraph-merge", master=args.master)
    from idgraph.plans.landed import run_merge_job
    from idgraph.sources.lines import read_landed_lines
    if args.input:
        lines = read_landed_lines(spark, args.input)
    else:
        lines = spark.read.parquet(args.input_table)
    run_merge_job(lines, args.output, args.quarantine, args.collisions, args.single_file)
    return 0


if __name__ == "__main__":
    sys.exit(main())
