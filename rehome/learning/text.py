"""Text classifiers that impute missing post categories and flags."""

from itertools import compress

from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    NaiveBayes,
)
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    desc,
    expr,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
)

from rehome.config import DEFAULT_CONFIG, MigrationConfig
from rehome.functions.values import parse_flag
from rehome.operators.skew import coalesce_for_sketch
from rehome.plans.attributes import NEED_FIELD, latest_fields
from rehome.plans.categories import importable_terms, count_nodes_per_term
from rehome.plans.posts import migrated_nodes, with_current_text
from rehome.runtime import checkpoint_measured, scratch_path
from rehome.sources.locations import Location
from rehome.sources.site import Site
from rehome.sources.tables import TERM_NODES

# Number of feature-hashing buckets, which keeps model size independent of vocabulary size.
NUM_FEATURES = 1 << 14

# Labelled nodes whose id is a multiple of this are held out for evaluation.
HOLDOUT_MODULUS = 5


def words(html: Column | str) -> Column:
    """Strip HTML tags and tokenize the text into lowercase words."""
    return regexp_extract_all(
        lower(regexp_replace(html, "<[^<>]*>", " ")), lit(r"[\p{L}\p{N}]+"), 0
    )


def with_features(df: DataFrame) -> DataFrame:
    """Replace the ``tokens`` column with a hashed binary ``features`` vector."""
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=NUM_FEATURES, binary=True
    )
    return hashing_tf.transform(df).drop("tokens")


def with_probability(
    df: DataFrame, train_filter: str, output_col: str, penalty: float
) -> DataFrame:
    """Fit a logistic regression on rows matching ``train_filter`` and add the probability that ``label`` is 1.

    If the training set lacks either class, skip fitting and assign its smoothed positive rate to every row.
    """
    df, counts = checkpoint_measured(
        df,
        ones=f"count_if({train_filter} AND label = 1)",
        zeros=f"count_if({train_filter} AND label = 0)",
    )
    if not (counts["ones"] and counts["zeros"]):
        return df.withColumn(
            output_col,
            lit((counts["ones"] + 1) / (counts["ones"] + counts["zeros"] + 2)),
        )
    # Standardization would let the many rare words outweigh the informative ones.
    estimator = LogisticRegression(
        regParam=penalty, standardization=False, maxIter=15, tol=1e-3
    )
    # Save and reload to drop the training summary, which references the session and breaks task serialization.
    model_path = scratch_path(df.sparkSession, "model")
    estimator.fit(df.filter(train_filter)).save(model_path)
    model = LogisticRegressionModel.load(model_path)
    return model.transform(df).withColumn(output_col, vector_to_array("probability")[1])


def _post_features(site: Site, labels: DataFrame) -> DataFrame:
    """Return each post's ``id``, ``label``, ``split`` and the ``features`` of its title and full body."""
    # A shuffle join distributes tokenization across tasks, even when the bodies come from only a few files.
    posts = with_current_text(
        site, migrated_nodes(site).join(labels, "nid", "left").hint("merge")
    )
    split = f"CASE WHEN label IS NULL THEN 'unlabelled' WHEN nid % {HOLDOUT_MODULUS} = 0 THEN 'test' ELSE 'train' END"
    posts = posts.withColumn("tokens", words(concat_ws(" ", "title", "body")))
    return with_features(
        posts.selectExpr("nid AS id", "label", f"{split} AS split", "tokens")
    )


def predict_need_flag(
    spark: SparkSession, source: Location, config: MigrationConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Predict from each post's text the probability that it is need-based, to impute missing flags.

    The model is fitted on the 'train' split only, so the 'test' split can be used to estimate its performance on
    'unlabelled' posts.
    """
    site = Site(spark, source, config)
    labels = latest_fields(site, NEED_FIELD).select(
        "nid", parse_flag(NEED_FIELD).cast("int").alias("label")
    )
    posts = with_probability(
        _post_features(site, labels),
        "split = 'train'",
        "need_probability",
        penalty=0.01,
    )
    return posts.selectExpr("id", "split", "label", "need_probability")


def suggest_categories(
    spark: SparkSession,
    source: Location,
    num_categories: int = 12,
    config: MigrationConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Predict one of the ``num_categories`` most frequent categories for each post, using only its text.

    Complement naive Bayes is fitted on the 'train' split in one pass, with one example for each top category a post
    belongs to. The 'test' split can be used to estimate its performance on 'unlabelled' posts.
    """
    site = Site(spark, source, config)
    usage = count_nodes_per_term(site).join(
        importable_terms(site).selectExpr("tid"), "tid"
    )
    top_tids = [
        row.tid for row in usage.orderBy(desc("nodes"), "tid").take(num_categories)
    ]
    links = site[TERM_NODES].filter(col("tid").isin(top_tids))
    in_training = ", ".join(
        f"any(split = 'train' AND array_contains(label, {tid}L))" for tid in top_tids
    )
    posts, metrics = checkpoint_measured(
        _post_features(
            site, links.groupBy("nid").agg(expr("collect_set(tid) AS label"))
        ),
        in_training=f"array({in_training})",
    )
    train_tids = list(compress(top_tids, metrics["in_training"]))
    classes_expr = f"CAST(array({', '.join(f'{tid}L' for tid in train_tids or top_tids)}) AS array<bigint>)"
    if len(train_tids) < 2:
        return posts.selectExpr(
            "id", "split", f"get({classes_expr}, 0) AS suggested_tid"
        )

    examples = posts.filter("split = 'train'").selectExpr(
        "features", "explode(label) AS tid"
    )
    examples = examples.selectExpr(
        "features", f"array_position({classes_expr}, tid) - 1 AS label"
    )
    model = NaiveBayes(modelType="complement").fit(coalesce_for_sketch(examples))
    predictions = model.transform(posts.drop("label"))
    return predictions.selectExpr(
        "id", "split", f"{classes_expr}[int(prediction)] AS suggested_tid"
    )
