"""Run one job: ``python -m leadspark JOB FOLDER [--output PATH] [--show N]``.

The job reads its tables from FOLDER. With ``--output`` the result is
written there as Parquet (replacing what was there); otherwise the first
rows are printed.
"""

from __future__ import annotations

import argparse

from .jobs import JOBS
from .session import build_session
from .sources.tables import write_table


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="leadspark", description=__doc__)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("folder", help="folder holding the input tables")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --output")
    args = parser.parse_args(argv)
    spark = build_session(f"leadspark-{args.job}")
    result = JOBS[args.job](spark, args.folder)
    if args.output:
        write_table(result, args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
