"""Learning jobs over author vocabularies, with Spark ML.

* :func:`group_inference` - learn to predict an author's group from the set of tokens
  they used, and assign a group to authors the membership table does not cover.
* :func:`user_clustering` - partition authors by vocabulary without labels.
* :func:`sentiment_polarity` - score posts by sentiment and summarise per group, with a
  classifier trained by distant supervision: posts carrying a smiling or frowning
  emoticon are the labelled examples, and the emoticons themselves are removed from the
  features so that the model learns which words go with each mood.

Features are hashed token sets, in which every token counts.  Naive Bayes and k-means
train with distributed aggregations over the rows; only fitted models (bounded by the
feature count) reach the driver.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_text.operators import groups as G
from cohort_text.operators import tokens as T
from cohort_text.plans.corpus import Corpus
from cohort_text.plans.storage import checkpoint_root

log = logging.getLogger(__name__)

NUM_FEATURES = 1 << 18
HOLDOUT_SUFFIX = "7"
N_CLUSTERS = 7
SEED = 7


def _vocabularies(c: Corpus) -> DataFrame:
    """Author vocabularies, checkpointed to the session's checkpoint folder: fitting a
    pipeline reads its input several times, and each read would otherwise parse and
    tokenise the whole feed again."""
    checkpoint_root(c.spark)
    return T.user_token_sets(c.tokenized).checkpoint(eager=True)


def holdout_mask(user_id):
    """Members whose user_id ends in the digit 7 are held out from training."""
    return user_id.endswith(HOLDOUT_SUFFIX)


def group_inference(spark: SparkSession, folder: str) -> DataFrame:
    """One row per post author: the predicted group and whether the author is a member.

    Held-out accuracy (members ending in 7 that have posts) is logged; it is also
    returned as a table by :func:`group_inference_report`.
    """
    predictions, _ = _fit_and_predict(spark, folder)
    return predictions.select("user_id", "predicted_group", "is_member")


def group_inference_report(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out accuracy of :func:`group_inference` next to the majority-group share."""
    _, report = _fit_and_predict(spark, folder)
    return report


def _fit_and_predict(spark: SparkSession, folder: str):
    c = Corpus(spark, folder)
    vocab = _vocabularies(c)
    labelled = vocab.join(c.memberships, "user_id", "left").checkpoint(eager=True)
    train = labelled.filter(F.col("group_id").isNotNull() & ~holdout_mask(F.col("user_id")))

    # Group numbers serve as class labels.  With fewer than two groups to learn from there
    # is nothing to tell apart: everybody gets the one known group, or none.
    known = [r.group_id for r in train.select("group_id").distinct().orderBy("group_id").limit(2).collect()]
    if len(known) < 2:
        scored = labelled.withColumn("prediction", F.lit(known[0] if known else None).cast("double"))
    else:
        tf = HashingTF(inputCol="tokens", outputCol="features", numFeatures=NUM_FEATURES, binary=True)
        nb = NaiveBayes(featuresCol="features", labelCol="label", modelType="complement", smoothing=0.5)
        model = Pipeline(stages=[tf, nb]).fit(train.withColumn("label", F.col("group_id").cast("double")))
        scored = model.transform(labelled)
    predictions = scored.select(
        "user_id", "group_id",
        F.col("prediction").cast("int").alias("predicted_group"),
        F.col("group_id").isNotNull().alias("is_member"))

    held = predictions.filter(F.col("is_member") & holdout_mask(F.col("user_id")))
    per_group = held.groupBy("group_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("predicted_group") == F.col("group_id")).alias("hits"))
    report = per_group.agg(
        F.sum("n").cast("bigint").alias("n_heldout"),
        (F.sum("hits") / F.sum("n")).alias("heldout_accuracy"),
        (F.max("n") / F.sum("n")).alias("majority_share"))
    row = report.first()
    if row is not None:
        log.info("group inference: held-out accuracy %s over %s members (majority share %s)",
                 row.heldout_accuracy, row.n_heldout, row.majority_share)
    return predictions, report


def user_clustering(spark: SparkSession, folder: str, k: int = N_CLUSTERS) -> DataFrame:
    """Authors partitioned into ``k`` clusters by TF-IDF-weighted vocabulary (k-means on
    unit-length vectors, i.e. by cosine similarity)."""
    c = Corpus(spark, folder)
    vocab = _vocabularies(c)
    pipeline = Pipeline(stages=[
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=NUM_FEATURES, binary=True),
        IDF(inputCol="tf", outputCol="tfidf", minDocFreq=0),
        Normalizer(inputCol="tfidf", outputCol="features", p=2.0),
        KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=SEED, maxIter=30),
    ])
    model = pipeline.fit(vocab)
    return model.transform(vocab).select("user_id", F.col("cluster").cast("int"))


# Emoticon tokens (after case folding) read as smiling or frowning: eyes then mouth, or
# mouth then eyes, with an optional nose.
SMILE = r"^(?:[<>]?[:;=8][\-o*']?[)\]}dp]|[(\[{][\-o*']?[:;=8][<>]?)$"
FROWN = r"^(?:[<>]?[:;=8][\-o*']?[(\[{/\\]|[)\]}/\\][\-o*']?[:;=8][<>]?)$"


def sentiment_polarity(spark: SparkSession, folder: str) -> DataFrame:
    """Per group: posts, posts with a mood emoticon, mean polarity in [-1, 1] and the
    share of posts scored positive.  Without both smiling and frowning posts to learn from,
    every post is neutral (0)."""
    c = Corpus(spark, folder)
    tok = c.tokenized
    smiles = F.size(F.filter("tokens", lambda t: t.rlike(SMILE)))
    frowns = F.size(F.filter("tokens", lambda t: t.rlike(FROWN)))
    words = F.filter("tokens", lambda t: ~t.rlike(SMILE) & ~t.rlike(FROWN))
    checkpoint_root(spark)
    posts = tok.select("source_file", "line_no", "user_id", words.alias("words"),
                       smiles.alias("n_smile"), frowns.alias("n_frown")).checkpoint(eager=True)
    labelled = posts.filter(F.col("n_smile") != F.col("n_frown")).withColumn(
        "label", (F.col("n_smile") > F.col("n_frown")).cast("double"))
    polarity = F.lit(0.0)
    if labelled.select("label").distinct().count() == 2:
        tf = HashingTF(inputCol="words", outputCol="features", numFeatures=NUM_FEATURES)
        nb = NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial",
                        smoothing=1.0)
        posts = Pipeline(stages=[tf, nb]).fit(labelled).transform(posts)
        polarity = 2 * F.element_at(vector_to_array(F.col("probability")), 2) - 1
    scored = posts.select("user_id", "n_smile", "n_frown", polarity.alias("polarity"))
    grouped = G.assign_groups(scored, c.memberships)
    return grouped.groupBy("group_id").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.count_if(F.col("n_smile") + F.col("n_frown") > 0).alias("n_emoticon_posts"),
        F.avg("polarity").alias("mean_polarity"),
        F.avg((F.col("polarity") > 0).cast("double")).alias("positive_share"),
    ).orderBy("group_id")
