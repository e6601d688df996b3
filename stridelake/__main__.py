"""Run one job from the command line.

    python -m stridelake JOB TABLES_DIR [--out FOLDER] [--param NAME=VALUE ...] [--master URL]

The result is written as Parquet to ``--out`` (overwritten), or its first
rows are shown when no output folder is given. ``--param`` passes keyword
arguments to the job (dates as yyyy-MM-dd, numbers as written).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from stridelake import jobs
from stridelake.session import build_session


def available_jobs() -> dict[str, object]:
    return {name: fn for name, fn in vars(jobs).items()
            if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__}


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return {"true": True, "false": False}.get(text.lower(), text)


def main(argv: list[str] | None = None) -> int:
    listing = "\n".join(f"  {name}: {(fn.__doc__ or '').strip().splitlines()[0]}"
                        for name, fn in sorted(available_jobs().items()))
    parser = argparse.ArgumentParser(prog="python -m stridelake", description=__doc__.splitlines()[0],
                                     epilog="jobs:\n" + listing, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(available_jobs()), metavar="JOB")
    parser.add_argument("tables_dir")
    parser.add_argument("--out")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--master")
    parser.add_argument("--rows", type=int, default=20)
    args = parser.parse_args(argv)
    params = dict(p.split("=", 1) for p in args.param)
    spark = build_session(args.master)
    df = available_jobs()[args.job](spark, args.tables_dir, **{k: _value(v) for k, v in params.items()})
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
