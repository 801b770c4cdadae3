"""Run one named query: ``python -m quarry NAME TABLE_FOLDER [--out FOLDER] [--show N] [--master URL]``.

With ``--out`` the result is written there as Parquet (replacing earlier output); otherwise the
first ``--show`` rows are printed. ``python -m quarry --list`` prints the query names.
"""

from __future__ import annotations

import argparse
import sys

from quarry.catalog import queries
from quarry.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="quarry")
    parser.add_argument("name", nargs="?")
    parser.add_argument("root", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    registry = queries()
    if args.list or not args.name:
        print("\n".join(sorted(registry)))
        return 0
    if args.name not in registry or not args.root:
        parser.error(f"unknown query {args.name!r} or missing table folder")
    spark = build_session(args.master)
    df = registry[args.name](spark, args.root)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
