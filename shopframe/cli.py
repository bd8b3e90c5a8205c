"""Run one job from the command line.

    spark-submit shopframe/cli.py reports.rating_report /data/catalogue
    python -m shopframe catalog.nested_shape_audit /data/catalogue --show 50
    python -m shopframe features.product_feature_table /data/catalogue \\
        --output-root /shared/features
    python -m shopframe reports.title_embedding_report /data/catalogue \\
        --param word_0=red --param word_1=gear --param word_2=widget

The job is named ``<module>.<function>`` under ``shopframe.plans``.  Jobs that
persist their result (reports, feature tables, streams) write under the
output root; for the others ``--save`` writes the result as parquet to a new
folder.  ``--show`` prints the first rows and ``--explain`` the physical plan
(for jobs that persist, the plan of reading back what they wrote).
"""

from __future__ import annotations

import argparse
import importlib
import os
import sys


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shopframe", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<module>.<function> under shopframe.plans")
    parser.add_argument("data_dir", help="folder holding the input tables")
    parser.add_argument("--output-root", help="where jobs write (default: spark.checkpoint.dir)")
    parser.add_argument("--save", help="write the result as parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0: none)")
    parser.add_argument("--tune", action="store_true", help="size shuffles from the input size")
    parser.add_argument("--explain", action="store_true",
                        help="print the physical plan of the returned table")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE",
                        help="extra keyword argument for the job (repeatable), "
                             "e.g. --param word_0=red")
    args = parser.parse_args(argv)

    sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    from shopframe.session import OUTPUT_ROOT_CONF, build_session, tune_for_input

    module_name, _, func_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"shopframe.plans.{module_name}"), func_name)
    spark = build_session(f"shopframe {args.job}")
    if args.output_root:
        spark.conf.set(OUTPUT_ROOT_CONF, args.output_root)
    if args.tune:
        tune_for_input(spark, args.data_dir)
    params = dict(p.split("=", 1) for p in args.param)
    result = job(spark, args.data_dir, **params)
    if args.explain:
        result.explain("formatted")
    if args.save:
        result.write.parquet(args.save)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
