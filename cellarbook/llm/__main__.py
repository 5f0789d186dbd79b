"""Run one of the corpus jobs and store its result as Parquet in a new folder."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from cellarbook.llm import jobs

JOBS = {
    "languages": jobs.document_languages,
    "toxicity": jobs.document_toxicity,
    "quality": jobs.document_quality,
    "rules": jobs.rule_verdicts,
    "near-duplicates": jobs.near_duplicate_classes,
    "fingerprints": jobs.document_fingerprints,
    "mix": jobs.source_mix,
    "pack": jobs.packed_sequences,
    "shard": jobs.balanced_shards,
    "archive": jobs.archived_pages,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line."""
    parser = argparse.ArgumentParser(prog="cellarbook.llm", description=__doc__)
    parser.add_argument("job", choices=list(JOBS))
    parser.add_argument("--input", required=True, help="folder with the corpus tables")
    parser.add_argument("--output", required=True, help="folder for the results")
    options = parser.parse_args(argv)
    spark = SparkSession.builder.appName("cellarbook.llm").getOrCreate()
    job_kwargs = {"output_dir": options.output} if options.job == "archive" else {}
    result_df = JOBS[options.job](spark, options.input, **job_kwargs)
    result_df.write.parquet(f"{options.output}/results/{options.job}")


if __name__ == "__main__":
    main()
