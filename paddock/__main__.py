"""Run one job from the command line.

    python -m paddock <job> <tables folder> [--param name=value ...] [--out path] [--show n]

With ``--out`` the result is written there as Parquet (replacing earlier
contents); otherwise the first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from paddock import jobs
from paddock.session import local_session


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> None:
    names = sorted(n for n, f in vars(jobs).items()
                   if inspect.isfunction(f) and not n.startswith("_") and f.__module__ == jobs.__name__
                   and list(inspect.signature(f).parameters)[:2] == ["spark", "tables_dir"])
    parser = argparse.ArgumentParser(prog="python -m paddock", description="Run one racing-data job.")
    parser.add_argument("job", choices=names)
    parser.add_argument("tables_dir")
    parser.add_argument("--param", action="append", default=[], help="name=value, e.g. d=2021-03-28 or m=10")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default=None, help="local[N] to run without a cluster")
    args = parser.parse_args(argv)
    params = dict(p.split("=", 1) for p in args.param)
    if args.master:
        spark = local_session(cores=args.master.removeprefix("local[").removesuffix("]") or "*")
    else:
        from pyspark.sql import SparkSession
        spark = SparkSession.builder.getOrCreate()
    df = getattr(jobs, args.job)(spark, args.tables_dir, **{k: _value(v) for k, v in params.items()})
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
