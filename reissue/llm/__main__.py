"""Run a corpus operator, with its production settings, on a folder of Parquet tables."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from reissue.llm import fixity, plans
from reissue.session import build_session

_PLANS = (
    plans.rule_verdicts,
    plans.quality_scores,
    plans.predicted_languages,
    plans.backoff_scores,
    plans.near_duplicate_groups,
    plans.texts_without_repeats,
    plans.token_round_trips,
    plans.packed_pieces,
    plans.nearest_vectors,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m reissue.llm", description=__doc__, allow_abbrev=False
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit gives one"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder to write the result to as Parquet"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for plan in _PLANS:
        plan_parser = subparsers.add_parser(plan.__name__, help=plan.__doc__)
        plan_parser.add_argument("tables", help="the folder of the tables")
        plan_parser.set_defaults(plan=plan)
    audit_parser = subparsers.add_parser(
        "audit_replicas", help="The records in which replicas of a web archive differ."
    )
    audit_parser.add_argument("replicas", nargs="+", help="the replicas' folders")

    args = parser.parse_args(argv)
    spark = build_session(args.master)
    if "plan" in args:
        result = args.plan(spark, args.tables)
    else:
        result = fixity.audit_replicas(
            {
                folder: fixity.build_merkle_tree(spark, folder)
                for folder in args.replicas
            }
        )
    result.write.parquet(args.output)


if __name__ == "__main__":
    main()
