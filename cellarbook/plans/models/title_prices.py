"""Price estimation from a wine's title, which indicates region, grade, vintage and bottle size.

The log price is modelled as a sum of per-word effects. The most frequent words are too correlated
to estimate separately, so they are fitted jointly by ridge regression. The effects of all other
words are then estimated from the residuals, in a table that grows with the vocabulary.

Shops with prices are assigned to folds round-robin, and each fold is scored by a model trained on
the others. An estimate therefore never depends on the shop's own prices, so it can reveal a
mistyped price, and every reported error is out-of-fold.
"""

from functools import partial

from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarbook.operators.joins import lookup_join, never_broadcast
from cellarbook.operators.running import running_sums
from cellarbook.plans.audit.links import trace_web_products
from cellarbook.plans.models.evaluation import report_mean_absolute_error
from cellarbook.plans.reconcile.cleaning import load_clean
from cellarbook.schemas import SNAPSHOT_SKU_KEYS
from cellarbook.workspace import materialize, resolve_output_folder, run_concurrently

NUM_FOLDS = 3
REGRESSION_VOCAB_SIZE = 256

# Shrinks a word's effect towards 0, roughly like adding this many titles in which it has no effect.
RIDGE_PENALTY = 1.0

# The same penalty for rare words. Most are producer names, which generalize less well across shops.
RARE_WORD_PENALTY = 10.0

# The estimate used when no other shop has prices to train on.
FALLBACK_PRICE = 15.0

# Estimates are clamped to this range, however large the summed word effects are.
_PRICE_RANGE = (0.01, 1e9)

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def _most_frequent_words(titles: DataFrame) -> list[str]:
    words = titles.select(F.explode(F.array_distinct("words")).alias("word"))
    word_counts = words.groupBy("word").count().orderBy(F.desc("count"), "word")
    return [row.word for row in word_counts.take(REGRESSION_VOCAB_SIZE)]


def _fit_ridge_regression(examples: DataFrame) -> LinearRegressionModel | None:
    n_titles = examples.count()
    if n_titles == 0:
        return None
    regression = LinearRegression(
        labelCol="log_price", standardization=False, solver="normal"
    )
    return regression.setRegParam(RIDGE_PENALTY / n_titles).fit(examples)


def _with_folds(titles: DataFrame) -> DataFrame:
    """Assign shops with prices to folds round-robin, so two are enough for out-of-fold training."""
    shops = titles.groupBy("shop_id").agg(
        (F.count("log_price") > 0).cast("int").alias("is_priced")
    )
    numbered_shops = running_sums(shops, [], ["shop_id"], turn=F.col("is_priced"))
    folds = numbered_shops.select(
        "shop_id", (F.col("turn") % NUM_FOLDS).cast("int").alias("fold")
    )
    return lookup_join(titles, folds, ["shop_id"])


def _with_fold_predictions(titles: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Add ``guesses``: one log price per fold, predicted from ``vocabulary`` with that fold held out."""
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, inputCol="words", outputCol="features", binary=True
    )
    scored = vectorizer.transform(titles)
    examples = scored.dropna(subset="log_price")
    fit_tasks = [
        partial(_fit_ridge_regression, examples.where(F.col("fold") != fold))
        for fold in range(NUM_FOLDS)
    ]
    predictions = []
    for fold, model in enumerate(run_concurrently(titles.sparkSession, *fit_tasks)):
        if model is not None:
            scored = model.setPredictionCol(f"guess_{fold}").transform(scored)
        predictions.append(
            F.lit(None).cast("double") if model is None else F.col(f"guess_{fold}")
        )
    return scored.select(*titles.columns, F.array(*predictions).alias("guesses"))


def _rare_word_effects(titles: DataFrame) -> DataFrame:
    """Estimate an effect per ``fold`` and rare ``word`` from its share of the other folds' residuals."""
    predictions = titles.dropna(subset="log_price").select(
        "*", F.posexplode("guesses").alias("held_out", "guess")
    )
    residual_shares = predictions.where(F.col("held_out") != F.col("fold")).select(
        F.col("held_out").alias("fold"),
        F.explode("rare_words").alias("word"),
        F.try_divide(F.col("log_price") - F.col("guess"), F.size("rare_words")).alias(
            "share"
        ),
    )
    effect = F.sum("share") / (F.count("*") + RARE_WORD_PENALTY)
    return residual_shares.groupBy("fold", "word").agg(effect.alias("effect"))


def _predict_title_prices(titles: DataFrame) -> DataFrame:
    """Predict an out-of-fold price for each shop and ``title`` from its ``words``."""
    vocabulary = _most_frequent_words(titles) or [""]
    scored = _with_fold_predictions(materialize(_with_folds(titles)), vocabulary)
    scored = materialize(
        scored.withColumn("rare_words", F.array_except("words", F.lit(vocabulary)))
    )
    out_of_fold_prediction = F.get("guesses", "fold").alias("guess")
    word = F.explode_outer("rare_words").alias("word")
    title_words = scored.select(
        "shop_id", "title", "fold", out_of_fold_prediction, word
    )
    estimate = F.exp(F.max("guess") + F.coalesce(F.sum("effect"), F.lit(0.0)))
    min_price, max_price = map(F.lit, _PRICE_RANGE)
    clamped = F.least(
        F.greatest(F.coalesce(estimate, F.lit(FALLBACK_PRICE)), min_price), max_price
    )
    with_effects = lookup_join(
        title_words, _rare_word_effects(scored), ["fold", "word"], "left"
    )
    return with_effects.groupBy("shop_id", "title").agg(
        clamped.alias("estimated_price")
    )


def with_estimated_price(products: DataFrame) -> DataFrame:
    """Add ``estimated_price`` to rows with ``shop_id``, ``product_name`` and, if known, ``price``.

    Titles are deduplicated per shop across months for training and scoring. Non-positive prices
    are excluded from training. ``products`` is read twice.
    """
    with_title = products.withColumn("title", F.coalesce("product_name", F.lit("")))
    titles = materialize(
        with_title.groupBy("shop_id", "title")
        .agg(F.avg(F.log("price")).alias("log_price"))
        .withColumn(
            "words", F.regexp_extract_all(F.lower("title"), F.lit(_WORD_PATTERN), 0)
        )
    )
    estimates = never_broadcast(_predict_title_prices(titles))
    return lookup_join(with_title, estimates, ["shop_id", "title"], "left").drop(
        "title"
    )


def estimate_price_from_title(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the price of every web product from its title, including unmatched products.

    The log-price errors of the model and a median baseline are written to ``title_errors``.
    """
    traced = trace_web_products(load_clean(spark, data_dir))
    products = materialize(traced.select(*SNAPSHOT_SKU_KEYS, "product_name", "price"))
    estimates = materialize(with_estimated_price(products).drop("product_name"))
    log_price = F.log("price")
    median_log_price = estimates.agg(F.percentile_approx(log_price, 0.5)).scalar()
    path = f"{resolve_output_folder(spark, output_dir)}/title_errors"
    report_mean_absolute_error(
        estimates, log_price, F.log("estimated_price"), median_log_price, path
    )
    return estimates.withColumnRenamed("price", "actual_price")
