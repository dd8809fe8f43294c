"""Run a corpus report and save it as Parquet: ``python -m wattledger.llm license_scan corpus out/licenses``."""

import argparse

from wattledger.llm import queries
from wattledger.session import build_session

REPORTS = {
    report.__name__: report
    for report in (
        queries.license_scan,
        queries.mixture_packing,
        queries.near_duplicate_groups,
        queries.shuffled_shards,
        queries.language_predictions,
        queries.benchmark_contamination,
        queries.url_verdicts,
        queries.toxicity_scores,
        queries.similar_vector_groups,
        queries.archived_pages,
        queries.token_records,
    )
}

if __name__ == "__main__":
    parser = argparse.ArgumentParser(prog="wattledger.llm", description=queries.__doc__)
    parser.add_argument("report", choices=REPORTS)
    parser.add_argument("data_dir", help="the folder of the corpus tables")
    parser.add_argument(
        "result_dir", help="a new folder in which to save the report as Parquet"
    )
    given = parser.parse_args()
    REPORTS[given.report](build_session(), given.data_dir).write.parquet(
        given.result_dir
    )
