"""Command line: ``python -m mergeset <job> INPUT_DIR... --output OUT``.

Jobs:
  merge         per input directory, the distinct lines of its visible files
                (``--sort``: as one bytewise-sorted file per directory)
  merge-sorted  the same as one bytewise-sorted file per directory, each line
                followed by a tab
  copy          every line of each directory, followed by ``--suffix``
  report NAME   a job over a folder of tables (``input_files``, ``file_lines``,
                ``table_a``, ``table_b``), written as Parquet; the one input
                is that folder. ``report list`` prints the job names.

Runs on whatever master ``spark-submit`` or ``--master`` gives.
"""

from __future__ import annotations

import argparse

from .plans import files as file_jobs
from .plans import lines as line_jobs
from .plans import tables as table_jobs
from .plans.files import merge_dedup_files, merge_dedup_single_sorted_file, write_dir_lines
from .session import build_session


def report_jobs() -> dict:
    """Report name -> job of (spark, data folder), from the ``*_job`` functions."""
    jobs = {}
    for module in (line_jobs, table_jobs, file_jobs):
        for name in dir(module):
            if name.endswith("_job"):
                jobs[name[:-len("_job")].replace("_", "-")] = getattr(module, name)
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m mergeset", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=["merge", "merge-sorted", "copy", "report"])
    parser.add_argument("inputs", nargs="+", help="input directories (report: NAME DATA_DIR)")
    parser.add_argument("--output", help="output folder (must not exist)")
    parser.add_argument("--recursive", action="store_true", help="also read subdirectories (merge)")
    parser.add_argument("--sort", action="store_true", help="one sorted file per directory (merge)")
    parser.add_argument("--suffix", default="\t", help="text after each copied line (copy)")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    if args.job == "report" and args.inputs == ["list"]:
        print("\n".join(sorted(report_jobs())))
        return 0
    if not args.output:
        parser.error("--output is required")
    spark = build_session(args.master)
    if args.job == "report":
        if len(args.inputs) != 2 or args.inputs[0] not in report_jobs():
            parser.error("report needs NAME DATA_DIR; see 'report list'")
        report_jobs()[args.inputs[0]](spark, args.inputs[1]).write.mode("errorifexists").parquet(args.output)
        return 0
    if args.job == "merge":
        merge_dedup_files(spark, args.inputs, args.output, recursive=args.recursive, sort=args.sort)
    elif args.job == "merge-sorted":
        merge_dedup_single_sorted_file(spark, args.inputs, args.output)
    else:
        write_dir_lines(spark, args.inputs, args.output, suffix=args.suffix)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
