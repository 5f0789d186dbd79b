"""Jobs that apply the operators, with production settings, to the tables in a corpus folder.

The folder holds ``documents`` (``doc_id``, ``text``, ``lang``, ``source``), ``labels`` for some of
them (``doc_id``, ``quality``, ``toxic``) and ``pages`` (``page_id``, ``url``, ``html``), each as
``<name>.parquet``. A quarter of the documents are held out of all training, so that every model can
be evaluated from its job's output.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarbook.llm import (
    cotraining,
    language,
    merkle,
    mixing,
    packing,
    quality_rules,
    sharding,
    similarity,
    toxicity,
    warc,
)
from cellarbook.llm.frames import sample_per_class
from cellarbook.operators.running import running_sums
from cellarbook.workspace import ScratchTables, materialize, resolve_output_folder

# Weights are assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)

# Shards must be balanced by size, so bytes take priority over token and row counts.
SHARD_LOAD_WEIGHTS = (8.0, 1.0, 1.0)

TOKENIZER_FILE = "byte_bpe_50k.json"


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read one table from the corpus folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether a document is in the holdout set, whose labels are excluded from training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4 == 2).alias("held_out")


def _load_labelled_docs(
    spark: SparkSession, data_dir: str, bounded_labels: DataFrame
) -> DataFrame:
    """Join documents to a bounded set of labels, broadcasting it to avoid shuffling the corpus."""
    docs_df = read_corpus(spark, data_dir).select("doc_id", "text", "source", "lang")
    return docs_df.join(F.broadcast(bounded_labels), "doc_id")


def train_toxicity(
    spark: SparkSession, data_dir: str, docs_per_class: int = 2000
) -> toxicity.ToxicityModel:
    """Fit the toxicity model on sentences from at most ``docs_per_class`` documents per class."""
    labels_df = read_corpus(spark, data_dir, "labels").where(~is_held_out())
    sample_df = sample_per_class(labels_df, "doc_id", "toxic", docs_per_class)
    with ScratchTables() as scratch:
        labelled_df = scratch.store(_load_labelled_docs(spark, data_dir, sample_df))
        model = toxicity.fit_toxicity_model(toxicity.label_sentences(labelled_df))
        return toxicity.calibrate(
            model, labelled_df, labels_df.agg(F.avg("toxic")).first()[0]
        )


def train_quality_model(
    spark: SparkSession, data_dir: str, unlabelled: DataFrame, labelled_docs: int = 8000
) -> cotraining.QualityModel:
    """Co-train on at most ``labelled_docs`` labelled documents and all of ``unlabelled``."""
    labels_df = read_corpus(spark, data_dir, "labels").where(~is_held_out())
    quality_labels_df = labels_df.select("doc_id", "quality").dropna()
    sample_df = quality_labels_df.orderBy(F.xxhash64("doc_id"), "quality").limit(
        labelled_docs
    )
    labelled_df = _load_labelled_docs(spark, data_dir, sample_df)
    return cotraining.fit_quality_model(
        labelled_df, unlabelled, max_labelled=labelled_docs
    )


def plan_source_mix(docs_df: DataFrame) -> mixing.MixPlan:
    """Plan a ``SOURCE_WEIGHTS`` mix sized to the corpus word count. A null source sorts last."""
    sizes_df = mixing.document_sizes(docs_df)
    sources_df = sizes_df.select("source").distinct()
    numbered_df = running_sums(
        sources_df, [], [F.asc_nulls_last("source")], nth=F.lit(1)
    )
    weight = F.lit(list(SOURCE_WEIGHTS))[(F.col("nth") - 1) % len(SOURCE_WEIGHTS)]
    return mixing.plan_mix(sizes_df, numbered_df.withColumn("weight", weight))


def build_token_chunks(
    docs_df: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize into chunks with checksums. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return packing.tokenize_and_chunk(docs_df, tokenizer_path).withColumn(
        "ids_crc32", F.crc32("ids")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the documents not held out."""
    docs_df = read_corpus(spark, data_dir)
    model = language.fit_language_model(docs_df.where(~is_held_out()))
    predictions_df = language.identify_language(docs_df, model)
    return predictions_df.select("doc_id", is_held_out(), "lang_pred", "score")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag the ones to reject."""
    scored_df = toxicity.score_toxicity(
        read_corpus(spark, data_dir), train_toxicity(spark, data_dir)
    )
    return scored_df.select("doc_id", is_held_out(), "score", "predicted")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each document's near-duplicate cluster and links (5-word shingles, Jaccard 0.8)."""
    return similarity.jaccard_join(read_corpus(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the training mix."""
    return plan_source_mix(read_corpus(spark, data_dir)).report()


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, deduplicating payloads, and return an index of the records.

    A revisit record reports the size and digest of the original payload. A corrupt record raises
    an error.
    """
    archive_dir = f"{resolve_output_folder(spark, output_dir)}/archives"
    warc.write_archives(read_corpus(spark, data_dir, "pages"), archive_dir)
    headers, error = F.col("headers"), F.col("error")
    failure = F.raise_error(F.concat_ws(": ", "file", "offset", error))
    index_df = warc.read_archives(spark, archive_dir).select(
        headers[warc.PAGE_ID_FIELD.lower()].cast("long").alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        F.when(error.isNull(), F.col("record_type"))
        .otherwise(failure)
        .alias("record_type"),
        "record_id",
        headers["warc-refers-to"].alias("refers_to"),
    )
    payload_cols = ["payload_bytes", "payload_digest"]
    resolved_df = warc.resolve_revisits(
        materialize(index_df), F.col("refers_to"), "page_id", *payload_cols
    )
    return resolved_df.select(
        "page_id",
        *(F.coalesce(f"original.{name}", name).alias(name) for name in payload_cols),
        "record_type",
        F.col("original.page_id").alias("refers_to"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's combined and per-view quality scores from the co-trained model."""
    docs_df = read_corpus(spark, data_dir)
    scored_df = cotraining.score_quality(
        docs_df, train_quality_model(spark, data_dir, docs_df)
    )
    view_score_cols = ["content_score", "metadata_score"]
    return scored_df.select("doc_id", is_held_out(), "score", "kept", *view_score_cols)


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the weighted quality rules.

    A document always fails if it has fewer than 10 words or more than 20% of them are in repeats.
    """
    docs_df = read_corpus(spark, data_dir).select("doc_id", "text")
    signals_df = materialize(quality_rules.with_text_signals(docs_df).drop("text"))
    scored_df = quality_rules.apply_label_model(
        signals_df, quality_rules.fit_label_model(signals_df)
    )
    base_failed = (F.col("n_words") < 10) | (
        100 * F.col("n_repeat_words") > 20 * F.col("n_words")
    )
    return scored_df.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        (F.col("kept") & ~base_failed).alias("kept"),
        "quality_probability",
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's Merkle tree and root hash, for comparison with a later crawl."""
    fingerprints_df = merkle.with_fingerprints(read_corpus(spark, data_dir))
    return fingerprints_df.select("doc_id", "fingerprint", "tree")


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document chunks into 2048-token sequences and return each chunk's position."""
    chunks_df = build_token_chunks(read_corpus(spark, data_dir), tokenizer_dir)
    return packing.pack_chunks(chunks_df.drop("ids"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards of nearly equal byte size, co-locating identical texts.

    ``law`` names the balancing guarantee. Changing the shard count repacks from scratch, so
    ``grown_shard`` (a row's shard after adding one more) is always null.
    """
    docs_df = read_corpus(spark, data_dir).select("doc_id", "text")
    checksum = F.crc32(F.coalesce("text", F.lit("")))
    sizes_df = (
        sharding.measure_documents(docs_df)
        .withColumn("text_crc32", checksum)
        .drop("text")
    )
    return sharding.assign_shards(sizes_df, emphasis=SHARD_LOAD_WEIGHTS).select(
        *("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "tokens",
    )
