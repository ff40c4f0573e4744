"""Profitable-day classifier: model frame, seeded stratified split, forest, evaluation.

The forest is MLlib's ``RandomForestClassifier``, trained on the cluster. The
split, the scaling statistics and all evaluation figures are DataFrame
aggregates, so no feature row passes through the driver; only model metadata
(six importances) and one-row aggregates do.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regimelens.operators.combine import attach_one_row
from regimelens.operators.ranking import hash_rank, running_sum_before
from regimelens.session import cut_lineage

FEATURES = ["trade_count", "avg_size_usd", "long_ratio", "total_size_usd", "sentiment_enc",
            "fg_score"]
REQUIRED = ["daily_pnl", "trade_count", "avg_size_usd", "long_ratio", "win_rate",
            "total_size_usd", "value"]
SEED = 42
TEST_SHARE_TENTHS = 2  # 20 % of each class is held out
CLASS_NAMES = ["Loss Day", "Profit Day"]


def model_frame(daily: DataFrame) -> DataFrame:
    """Complete account-days with the six features and the profit-day target."""
    complete = daily.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in REQUIRED]))
    return complete.select(
        "account", "date", "trade_count", "avg_size_usd", "long_ratio", "total_size_usd",
        F.when(F.col("sentiment_binary") == "Greed", 1).otherwise(0).alias("sentiment_enc"),
        F.col("value").alias("fg_score"),
        F.when(F.col("daily_pnl") > 0, 1).otherwise(0).alias("target"))


def stratified_split(frame: DataFrame, seed: int = SEED) -> DataFrame:
    """Seeded split: round(0.2·n), halves up, of each target class is 'test'.

    Rows are ordered by a hash of (account, date, seed), ties by the key, and the
    first share of each class is test. The result depends only on the rows and
    the seed, not on partitioning or order. Ranking goes through
    :func:`hash_rank`, so a class of any size is ranked without one big window.
    """
    h = F.xxhash64("account", "date", F.lit(seed))
    ranked = hash_rank(frame.withColumn("_h", h), ["target"], "_h", ["account", "date"])
    sizes = frame.groupBy("target").agg(F.count(F.lit(1)).alias("_n"))
    n_test = F.floor((F.col("_n") * TEST_SHARE_TENTHS + 5) / 10)
    return (ranked.join(F.broadcast(sizes), "target", "inner")
            .withColumn("split", F.when(F.col("rank") <= n_test, "test").otherwise("train"))
            .drop("_h", "rank", "_n"))


def standardize(train: DataFrame, rows: DataFrame, cols: list[str]) -> DataFrame:
    """Scale ``cols`` of ``rows`` by the training rows' means and population deviations.

    A feature that is constant on the training rows becomes 0.
    """
    stats = train.agg(*[F.avg(c).alias(f"_m_{c}") for c in cols],
                      *[F.stddev_pop(c).alias(f"_s_{c}") for c in cols])
    joined = attach_one_row(rows, stats)
    scaled = [F.when(F.col(f"_s_{c}") > 0, (F.col(c) - F.col(f"_m_{c}")) / F.col(f"_s_{c}"))
              .otherwise(F.lit(0.0)).alias(c) for c in cols]
    keep = [c for c in rows.columns if c not in cols]
    return joined.select(*keep, *scaled)


def train_forest(train: DataFrame, features: list[str], num_trees: int = 200, max_depth: int = 8, seed: int = SEED):
    """Fit a random forest of profit days (``target``) on the given feature columns.

    Each row's place in every tree is kept from level to level (``cacheNodeIds``); finding it
    anew from the root took most of the time. This holds about 3.5 kB a row with 200 trees.
    """
    forest = RandomForestClassifier(
        featuresCol="features", labelCol="target", numTrees=num_trees, maxDepth=max_depth,
        seed=seed, featureSubsetStrategy="2", impurity="gini", maxMemoryInMB=1024, cacheNodeIds=True)
    rows = (VectorAssembler(inputCols=features, outputCol="features").transform(train)
            .withColumn("target", F.col("target").cast("double")))
    # The bootstrap is drawn per partition and by position, so both are fixed by the rows' keys.
    tasks = train.sparkSession.sparkContext.defaultParallelism
    return forest.fit(rows.repartition(tasks, "account", "date").sortWithinPartitions("account", "date"))


def profit_chance(fitted, rows: DataFrame, features: list[str], name: str = "probability") -> DataFrame:
    """Add the forest's estimated chance of a profit day to the rows."""
    scored = fitted.transform(VectorAssembler(inputCols=features, outputCol="features").transform(rows))
    return scored.select(*rows.columns, vector_to_array("probability")[1].alias(name))


def fit_forest(split: DataFrame, num_trees: int = 200, max_depth: int = 8, seed: int = SEED):
    """Fit the forest on the standardized training rows.

    Returns ``(model, scored_test)``: the fitted model and the test rows with
    target, profit-day probability and 0/1 prediction.
    """
    frame_cols = ["account", "date", *FEATURES, "target"]
    split = cut_lineage(split.select(*frame_cols, "split"))
    train = split.where(F.col("split") == "train").select(*frame_cols)
    test = split.where(F.col("split") == "test").select(*frame_cols)
    fitted = train_forest(standardize(train, train, FEATURES), FEATURES, num_trees, max_depth, seed)
    scored = profit_chance(fitted, standardize(train, test, FEATURES), FEATURES).select(
        "account", "date", "target", "probability")
    scored = scored.withColumn("prediction", F.when(F.col("probability") > 0.5, 1).otherwise(0))
    return fitted, scored


def feature_importance(model, spark) -> DataFrame:
    """Impurity importances of the six features, normalized to sum 1, largest first."""
    values = model.featureImportances.toArray().tolist()
    total = sum(values)
    rows = [(f, float(v / total) if total > 0 else 0.0) for f, v in zip(FEATURES, values)]
    ordered = sorted(rows, key=lambda r: (-r[1], r[0]))
    return spark.createDataFrame([(f, v, i + 1) for i, (f, v) in enumerate(ordered)],
                                 "feature string, importance double, rank int")


def roc_auc(scored: DataFrame, score: str = "probability", target: str = "target") -> DataFrame:
    """Exact area under the ROC curve: P(positive scores higher), ties counting one half.

    Rows collapse to one row per distinct score with its positive and negative
    counts; the negatives below each score come from :func:`running_sum_before`.
    """
    per_score = scored.groupBy(F.col(score).alias("s")).agg(
        F.sum(F.when(F.col(target) == 1, 1).otherwise(0)).cast("long").alias("pos"),
        F.sum(F.when(F.col(target) == 0, 1).otherwise(0)).cast("long").alias("neg"))
    below = running_sum_before(per_score, "s", ["neg"])
    agg = below.agg(
        F.sum(F.col("pos") * (F.col("neg_before") + 0.5 * F.col("neg"))).alias("_wins"),
        F.sum("pos").cast("long").alias("n_positive"),
        F.sum("neg").cast("long").alias("n_negative"))
    pairs = F.col("n_positive").cast("double") * F.col("n_negative").cast("double")
    return agg.select(F.when(pairs > 0, F.col("_wins") / pairs).alias("auc"),
                      F.coalesce("n_positive", F.lit(0)).cast("long").alias("n_positive"),
                      F.coalesce("n_negative", F.lit(0)).cast("long").alias("n_negative"))


def _safe_div(a, b):
    return F.when(b != 0, a / b).otherwise(F.lit(0.0))


def classification_report(pred: DataFrame, target: str = "target",
                          prediction: str = "prediction") -> DataFrame:
    """Per-class precision, recall, F1 and support, with accuracy and averages (0/0 is 0)."""
    t, p = F.col(target), F.col(prediction)
    c = pred.agg(*[F.count(F.when((t == a) & (p == b), 1)).alias(f"t{a}p{b}")
                   for a in (0, 1) for b in (0, 1)])
    n = F.col("t0p0") + F.col("t0p1") + F.col("t1p0") + F.col("t1p1")
    per_class = []
    for k in (0, 1):
        o = 1 - k
        correct = F.col(f"t{k}p{k}")
        predicted = correct + F.col(f"t{o}p{k}")
        support = correct + F.col(f"t{k}p{o}")
        prec = _safe_div(correct.cast("double"), predicted)
        rec = _safe_div(correct.cast("double"), support)
        per_class.append((prec, rec, _safe_div(2 * prec * rec, prec + rec), support))
    cols = []
    for k, (prec, rec, f1, sup) in enumerate(per_class):
        cols += [prec.alias(f"p{k}"), rec.alias(f"r{k}"), f1.alias(f"f{k}"), sup.alias(f"s{k}")]
    cols += [n.alias("n"), _safe_div((F.col("t0p0") + F.col("t1p1")).cast("double"), n).alias("acc")]
    wide = c.select(*cols)

    def row(label, prec, rec, f1, sup):
        return F.struct(F.lit(label).alias("label"), prec.cast("double").alias("precision"),
                        rec.cast("double").alias("recall"), f1.cast("double").alias("f1"),
                        sup.cast("long").alias("support"))

    def weighted(m):
        return _safe_div(F.col(f"{m}0") * F.col("s0") + F.col(f"{m}1") * F.col("s1"), F.col("n"))

    rows = F.array(
        row(CLASS_NAMES[0], F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")),
        row(CLASS_NAMES[1], F.col("p1"), F.col("r1"), F.col("f1"), F.col("s1")),
        row("accuracy", F.lit(None), F.lit(None), F.col("acc"), F.col("n")),
        row("macro avg", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2,
            (F.col("f0") + F.col("f1")) / 2, F.col("n")),
        row("weighted avg", weighted("p"), weighted("r"), weighted("f"), F.col("n")))
    return wide.select(F.inline(rows))
