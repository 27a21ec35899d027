"""Run one of the corpus jobs, and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from colsieve.llm import queries
from colsieve.session import start_session

JOBS = (
    queries.quality_rules,
    queries.quality_classifier,
    queries.language_id,
    queries.toxicity,
    queries.license_scan,
    queries.ngram_jaccard_join,
    queries.substring_dedup,
    queries.source_mixing,
    queries.packing,
    queries.exact_top_k,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    jobs = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(prog="python -m colsieve.llm", description=__doc__)
    parser.add_argument("job", choices=jobs)
    parser.add_argument("tables", help="the folder of the corpus's tables")
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    result_df = jobs[args.job](start_session("colsieve corpus"), args.tables)
    result_df.write.parquet(args.output)


if __name__ == "__main__":
    main()
