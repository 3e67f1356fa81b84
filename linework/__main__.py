"""Run a batch job on text folders: ``python -m linework <job> [click_distance] <in> ... <out>``.

Jobs: word_count, char_count, branch_int_mean, branch_int_mean_sorted
(in stage out), branch_mean_ranking (in temp out), non_a_marks,
names_by_grade, keyed_matrix_sum, coordinate_transpose, tagged_product_3x3
and inbound_links (click_distance in out). Exit status is 0 on success.
"""

from __future__ import annotations

import sys

from linework.plans.jobs import JOBS
from linework.session import build_session
from linework.sources.text import read_lines


def main(argv: list[str]) -> int:
    if not argv or argv[0] not in JOBS:
        print(__doc__, file=sys.stderr)
        return 2
    name, args = argv[0], argv[1:]
    runner, n_folders = JOBS[name]
    extra = {}
    if name == "inbound_links":
        if not args:
            print("usage: inbound_links <click_distance> <in> <out>", file=sys.stderr)
            return 2
        try:
            extra["click_distance"] = int(args[0])
        except ValueError:
            print("click_distance must be an integer", file=sys.stderr)
            return 2
        args = args[1:]
    if len(args) != n_folders:
        print(f"usage: {name} needs exactly {n_folders} folder arguments", file=sys.stderr)
        return 2
    spark = build_session(app=f"linework-{name}")
    try:
        result = runner(read_lines(spark, args[0]), *args[1:], **extra)
        if isinstance(result, tuple):  # a job that also reports counts
            print(*(f"{count} = {n}" for count, n in result[1].items()), sep="\n")
    except Exception as exc:
        print(f"{name} failed: {exc}", file=sys.stderr)
        return 1
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
