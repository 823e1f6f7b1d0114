"""Command line: run the whole pipeline or one job.

    python -m grantlens full-run --raw RAW_DIR --out OUT_DIR
    python -m grantlens full-run-from-text --raw TEXT_DIR --out OUT_DIR
    python -m grantlens apply-delivery --raw RAW_DIR --out STORE_DIR
    python -m grantlens clean --raw RAW_DIR --out OUT_DIR
    python -m grantlens query NAME --raw RAW_DIR [--show N]
"""

from __future__ import annotations

import argparse
import os

from grantlens.plans import deliveries, pipeline, queries
from grantlens.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="grantlens")
    parser.add_argument("command", choices=["full-run", "full-run-from-text", "apply-delivery", "clean", "analyze", "cpc", "query"])
    parser.add_argument("name", nargs="?", help="query name for the 'query' command")
    parser.add_argument("--raw", required=True, help="folder of raw extracts (<name>.parquet)")
    parser.add_argument("--out", help="output folder for the writing jobs")
    parser.add_argument("--database", help="catalog database for loaded and result tables")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    parser.add_argument("--checkpoint-dir", help="shared checkpoint and work folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print for 'query'")
    args = parser.parse_args(argv)

    spark = build_session(master=args.master, checkpoint_dir=args.checkpoint_dir)
    if args.command == "query":
        if not args.name or not hasattr(queries, args.name):
            parser.error("give the name of a query")
        getattr(queries, args.name)(spark, args.raw).show(args.show, truncate=False)
        return
    if not args.out:
        parser.error("--out is required for writing jobs")
    clean_root = os.path.join(args.out, "clean")
    if args.command == "full-run":
        result = pipeline.full_run(spark, args.raw, args.out, args.database)
    elif args.command == "full-run-from-text":
        result = pipeline.full_run_from_text(spark, args.raw, args.out, args.database)
    elif args.command == "apply-delivery":
        result = deliveries.apply_delivery(spark, args.raw, args.out)
    elif args.command == "clean":
        result = pipeline.clean_extracts(spark, args.raw, args.out)
    elif args.command == "analyze":
        result = pipeline.analyze_and_report(spark, clean_root, args.out, args.database)
    else:
        result = pipeline.cpc_analysis(spark, clean_root, args.out, args.database)
    result.show(100, truncate=False)


if __name__ == "__main__":
    main()
