"""Five-stage pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus folder with the labelled
documents used to train the two classifiers. All stages except the last preserve the schema and
column values of ``docs``. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from cellarbook.llm import cotraining, jobs, packing, similarity, toxicity
from cellarbook.workspace import ScratchTables

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def _set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 8 MB unless the session already configures a size.

    Each task holds several copies of a batch off-heap, where executor memory is most limited.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "8m")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents, scoring each row independently. Null and empty texts are kept."""
    _set_default_arrow_batch_size(spark)
    model = jobs.train_toxicity(spark, sf_dir)
    return docs.where(toxicity.toxicity_score("text", model) < toxicity.THRESHOLD)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents the co-trained classifier rejects. Null text is treated as empty."""
    _set_default_arrow_batch_size(spark)
    model = jobs.train_quality_model(spark, sf_dir, docs)
    return docs.where(cotraining.quality_scores(model)["score"] >= cotraining.THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest ID per near-duplicate group. Null IDs are dropped."""
    _set_default_arrow_batch_size(spark)
    return similarity.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the source mix, up to three times each. Drop those with no words."""
    return jobs.plan_source_mix(docs).documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk with its token IDs and position. Duplicate rows are each packed."""
    _set_default_arrow_batch_size(spark)
    return packing.pack_chunks(jobs.build_token_chunks(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_classifier", drop_low_quality),
    ("jaccard_join", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on ``documents``, materializing each stage's output as Parquet."""
    docs = jobs.read_corpus(spark, sf_dir)
    previous_scratch = ScratchTables()
    for _, stage in STAGES:
        current_scratch = ScratchTables()
        docs = current_scratch.store(stage(spark, docs, sf_dir))
        previous_scratch.release()
        previous_scratch = current_scratch
    return docs
