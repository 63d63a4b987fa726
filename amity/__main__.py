"""Command line: ``python -m amity JOB --tables DIR [--output PATH] [--param NAME=VALUE ...]``.

Delivery jobs (text exports, tables, stored updates) write to ``--output`` in their own
format, and every other job writes its rows there as Parquet. Without ``--output`` a job
prints up to ``--show`` rows.
``load_delivery_files`` reads the four delivered text files from the ``--tables``
folder and writes the stored tables to ``--output``.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from amity.plans import find_job, outputs
from amity.session import build_session

DELIVERY_JOBS = {
    "mutual_friend_counts": outputs.export_mutual_friend_counts,
    "pairs_below_median": outputs.export_pairs_below_median,
    "place_user_ratings": outputs.export_place_ratings,
    "top_businesses_by_rating": outputs.export_top_businesses,
    "top_review_contributors": outputs.export_top_contributors,
    "category_reviewer_stats": outputs.export_category_report,
    "pair_count_lines": outputs.export_mutual_friend_counts,
    "place_ratings_report": outputs.export_place_ratings,
    "top_businesses_report": outputs.export_top_businesses,
    "top_contributors_report": outputs.export_top_contributors,
    "category_report": outputs.export_category_report,
    "ingest_review_lines": lambda s, t, o: outputs.write_ingest(s, t, o, "review"),
    "ingest_business_lines": lambda s, t, o: outputs.write_ingest(s, t, o, "business"),
    "ingest_reviewer_lines": lambda s, t, o: outputs.write_ingest(s, t, o, "user"),
    "ingest_adjacency_lines": lambda s, t, o: outputs.write_ingest(s, t, o, "mutual"),
    "current_reviews": outputs.write_current_reviews,
    "symmetric_adjacency": outputs.write_symmetric_adjacency,
    "upsert_reviews": outputs.apply_review_delivery,
    "upsert_businesses": outputs.apply_business_delivery,
    "upsert_reviewers": outputs.apply_reviewer_delivery,
    "mutual_counts_after_delivery": outputs.apply_adjacency_delivery,
    "reports_after_delivery": outputs.deliver_and_report,
    "export_reviews_by_month": outputs.write_reviews_by_month,
    "read_delimited_with_header": outputs.write_delimited_files,
    "load_delivery_files": outputs.load_delivery_files,
}

def _parameters(job: Callable, given: list[str], taken: int) -> dict[str, object]:
    """NAME=VALUE pairs as arguments of ``job``, each of the type of the parameter's default.

    The first ``taken`` parameters are the session and the paths. An unknown name is an error.
    """
    known = dict(list(inspect.signature(job).parameters.items())[taken:])
    values = {}
    for name, _, value in (pair.partition("=") for pair in given):
        if name not in known:
            raise SystemExit(f"unknown parameter: {name} (known: {', '.join(known) or 'none'})")
        default = known[name].default
        values[name] = type(default)(value) if type(default) in (int, float) else value
    return values


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m amity", description=__doc__)
    parser.add_argument("job")
    parser.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
    parser.add_argument("--output", help="output path for delivery jobs (must not exist)")
    parser.add_argument("--param", action="append", default=[], help="NAME=VALUE job parameter")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--show", type=int, default=20, help="rows to print for query jobs")
    args = parser.parse_args(argv)
    spark = build_session(args.master, app_name=f"amity-{args.job}")
    if args.output and args.job in DELIVERY_JOBS:
        fn = DELIVERY_JOBS[args.job]
        result = fn(spark, args.tables, args.output, **_parameters(fn, args.param, taken=3))
        if result is not None:
            result.show(args.show, truncate=False)
        return
    try:
        fn = find_job(args.job)
    except KeyError:
        raise SystemExit(f"unknown job: {args.job}") from None
    result = fn(spark, args.tables, **_parameters(fn, args.param, taken=2))
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
