"""Mix sources to target weights using weighted fair queueing (Demers et al., 1989).

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is the
source's cumulative word count through that document, divided by the source's target. When sorted by
finish time, every prefix of the stream holds the sources in their target proportions, and the mix
is the longest prefix that fits the budget. Documents are never split.

Only ids and sizes are sorted, using range partitioning, so a source of any size is distributed
across the cluster. A null source is treated as a regular source. Documents without words are never
selected. Rows with a null ``doc_id`` are dropped, and the rest are deduplicated by ``doc_id``,
keeping the text with the smallest hash.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarbook.llm.frames import (
    INPUT_ROW_COLUMN,
    pack_input_row,
    deduplicate_by_doc_id,
    unpack_input_row,
)
from cellarbook.llm.text import word_count
from cellarbook.operators.dedup import keep_first
from cellarbook.operators.joins import lookup_join
from cellarbook.operators.running import running_sums
from cellarbook.workspace import materialize


def _with_source_key(df: DataFrame) -> DataFrame:
    """Add a null-safe join key for ``source``."""
    return df.withColumn("queue", F.array("source"))


def _dedup_tie_breaker() -> Column:
    """Return the sort key used to deduplicate rows with the same ``doc_id``."""
    return F.struct(F.xxhash64("text").alias("text_hash"), "source").alias("version")


def document_sizes(docs: DataFrame) -> DataFrame:
    """Return a materialized DataFrame of ``doc_id``, ``source`` and ``size`` (word count)."""
    sizes = docs.select(
        "doc_id", "source", word_count("text").alias("size"), _dedup_tie_breaker()
    )
    return materialize(deduplicate_by_doc_id(sizes, "version").drop("version"))


def allocate_source_budgets(
    sources: DataFrame, budget: int, max_epochs: int
) -> DataFrame:
    """Allocate the budget across sources by ``weight`` and add the result as ``target``.

    Each source is capped at ``max_epochs`` times its ``source_size``. Any excess is redistributed
    to the remaining sources by weight until no source exceeds its cap.
    """
    cap = F.col("source_size") * max_epochs
    words_per_weight = 0.0
    while True:
        is_capped = (F.col("weight") > 0) & (cap <= F.col("weight") * words_per_weight)
        capped_words, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, cap)), F.sum(F.when(~is_capped, F.col("weight")))
        ).first()
        new_words_per_weight = (
            (budget - (capped_words or 0)) / uncapped_weight if uncapped_weight else 0.0
        )
        if new_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target", F.least(cap, F.col("weight") * words_per_weight)
            )
        words_per_weight = new_words_per_weight


@dataclass(frozen=True)
class MixPlan:
    """The per-source targets and document schedule for a mix.

    ``schedule`` has one row per document occurrence: ``doc_id``, ``source``, ``size``, ``epoch``,
    ``finish_time`` and its zero-based stream ``position``. ``targets`` has one row per source.
    """

    sizes: DataFrame
    targets: DataFrame
    schedule: DataFrame

    def report(self) -> DataFrame:
        """Return each document with its source's size and target, words ``taken`` and ``copies``."""
        occurrence_counts = self.schedule.groupBy("doc_id").count()
        doc_stats = _with_source_key(
            self.sizes.join(occurrence_counts, "doc_id", "left")
        )
        copies = F.coalesce("count", F.lit(0))
        return lookup_join(
            doc_stats, _with_source_key(self.targets).drop("source"), ["queue"]
        ).select(
            *("doc_id", "size", "source_size", "target"),
            (copies * F.col("size")).alias("taken"),
            copies.alias("copies"),
            "source",
        )

    def documents(self, docs: DataFrame, position_as: str | None = None) -> DataFrame:
        """Return one row of ``docs`` per scheduled occurrence, optionally with its position."""
        occurrences = self.schedule.select("doc_id", "position")
        unique_docs = keep_first(
            pack_input_row(docs, "doc_id", _dedup_tie_breaker()),
            ["doc_id"],
            ["version"],
        )
        selected = unique_docs.join(occurrences, "doc_id")
        if position_as is None:
            return unpack_input_row(selected)
        return unpack_input_row(
            selected.select(INPUT_ROW_COLUMN, F.col("position").alias(position_as)),
            position_as,
        )


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    budget: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget`` words (default: the corpus total) from ``document_sizes`` output.

    ``weights`` has ``source`` and ``weight``. Weights are summed per source, and sources without a
    positive weight are excluded. Ties in finish time are broken by id, so the plan is deterministic.
    """
    sizes_and_weights = sizes.select("source", "size").unionByName(
        weights.select("source", "weight"), True
    )
    sources = materialize(
        sizes_and_weights.groupBy("source").agg(
            F.coalesce(F.sum("size"), F.lit(0)).alias("source_size"),
            F.greatest(F.sum("weight").cast("double"), F.lit(0.0)).alias("weight"),
        )
    )
    if budget is None:
        budget = sources.agg(F.sum("source_size")).first()[0] or 0
    targets = allocate_source_budgets(sources, budget, max_epochs)

    active_sources = _with_source_key(targets.where(F.col("target") > 0)).drop("source")
    last_epoch = F.least(
        F.ceil(F.col("target") / F.col("source_size")), F.lit(max_epochs - 1)
    )
    queued = lookup_join(
        _with_source_key(sizes.where(F.col("size") > 0)), active_sources, ["queue"]
    ).select(
        *("doc_id", "source", "size", "target"),
        F.explode(F.sequence(F.lit(0), last_epoch.cast("int"))).alias("epoch"),
    )
    # Running sums are joined back by key, so a null source needs a non-null join key.
    queued = queued.withColumn("draw", F.xxhash64("doc_id", "epoch", F.lit(seed)))
    cumulative_sizes = running_sums(
        _with_source_key(queued),
        ["queue"],
        ["epoch", "draw", "doc_id"],
        served=F.col("size"),
    )
    finish_time = (F.col("served") / F.col("target")).alias("finish_time")
    candidates = cumulative_sizes.select(
        "doc_id", "source", "size", "epoch", finish_time
    )
    stream = running_sums(
        candidates, [], ["finish_time", "doc_id"], sent=F.col("size"), turn=F.lit(1)
    )
    position = (F.col("turn") - 1).alias("position")
    schedule = stream.where(F.col("sent") <= budget).select(
        *candidates.columns, position
    )
    return MixPlan(sizes, targets, schedule)
