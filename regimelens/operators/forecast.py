"""Can a profitable day be told in advance, and does sentiment help?

Each account-day is forecast from the account's previous day and from the day's own
sentiment, which is out before the day begins. The forests are fitted anew every quarter on
all earlier quarters, once with and once without the sentiment features, so a forecast
never draws on anything that was not known at the time.
"""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regimelens.operators.combine import union_all
from regimelens.operators.model import model_frame, profit_chance, roc_auc, train_forest
from regimelens.session import cut_lineage

PREVIOUS = ["trade_count", "avg_size_usd", "long_ratio", "total_size_usd"]
SENTIMENT = ["sentiment_enc", "fg_score"]
#: Forests are fitted side by side while their rows together are no more than this, to fit in memory.
ROWS_AT_ONCE = 2_000_000
FORECASTS = ("account string, date date, quarter_start date, target int, probability double, "
             "probability_no_sentiment double, prediction int")


def forecast_frame(daily: DataFrame) -> DataFrame:
    """Account-days with the features of the account's previous day, the day's sentiment and its outcome.

    The previous day is the account's last complete account-day before; an account's first
    one has none and is left out.
    """
    before = Window.partitionBy("account").orderBy("date")
    frame = model_frame(daily).withColumn("previous", F.lag(F.struct(*PREVIOUS)).over(before))
    return frame.where("previous is not null").select(
        "account", "date", F.trunc("date", "quarter").alias("quarter_start"), "target",
        *[F.col(f"previous.{c}").alias(c) for c in PREVIOUS], *SENTIMENT)


def fits_side_by_side(rows: int, most: int) -> int:
    """How many fits of up to ``rows`` rows run at once: ``most`` for small ones, one by one for large ones."""
    return max(1, min(most, ROWS_AT_ONCE // max(rows, 1)))


def walk_forward(frame: DataFrame, num_trees: int = 200, fits_at_once: int = 4) -> DataFrame:
    """Score every quarter but the first with forests fitted on all earlier quarters.

    Returns the scored account-days with their outcome (``target``), the chance of a profit
    day with and without sentiment, and the prediction that goes with the former. Where all
    earlier days ended alike, their outcome is the forecast. There is one pair of forests
    per quarter, so their number grows with the calendar, not with the accounts;
    up to ``fits_at_once`` of them are fitted at the same time. Small fits leave cores idle
    between their steps; large ones use all cores alone and would only compete for memory.
    """
    frame = cut_lineage(frame)
    quarters = frame.groupBy("quarter_start").agg(
        F.min("target"), F.max("target"), F.count("*").alias("days")).orderBy("quarter_start").collect()

    def fitted(job: tuple[int, list[str]]):
        number, features = job
        ends = {t for q in quarters[:number] for t in q[1:3]}
        if len(ends) == 1:
            return float(ends.pop())
        return train_forest(frame.where(F.col("quarter_start") < quarters[number][0]), features, num_trees)

    jobs = [(i, features) for i in range(1, len(quarters)) for features in (PREVIOUS + SENTIMENT, PREVIOUS)]
    with ThreadPool(fits_side_by_side(sum(q.days for q in quarters[:-1]), fits_at_once)) as pool:
        forests = pool.map(inheritable_thread_target(frame.sparkSession)(fitted), jobs, chunksize=1)

    parts = [frame.sparkSession.createDataFrame([], FORECASTS)]
    for at in range(0, len(jobs), 2):
        rows = frame.where(F.col("quarter_start") == quarters[jobs[at][0]][0])
        for (_, features), forest, name in zip(jobs[at:at + 2], forests[at:at + 2],
                                               ("chance", "probability_no_sentiment"), strict=True):
            rows = rows.withColumn(name, F.lit(forest)) if isinstance(forest, float) else profit_chance(forest, rows, features, name)
        parts.append(rows.select("account", "date", "quarter_start", "target", F.col("chance").alias("probability"),
                                 "probability_no_sentiment", (F.col("chance") > 0.5).cast("int").alias("prediction")))
    return union_all(parts)


def auc_by_quarter(scored: DataFrame) -> DataFrame:
    """Per quarter, how well the forecasts rank profit days above loss days, with and without sentiment.

    0.5 is chance; NULL where all days of the quarter ended alike.
    """
    quarters = [r[0] for r in scored.select("quarter_start").distinct().collect()]
    parts = [scored.sparkSession.createDataFrame(
        [], "quarter_start date, n_profit_days bigint, n_loss_days bigint, auc double, auc_no_sentiment double")]
    for quarter in sorted(quarters):
        own = scored.where(F.col("quarter_start") == F.lit(quarter))
        without = roc_auc(own, "probability_no_sentiment").select(F.col("auc").alias("auc_no_sentiment"))
        parts.append(roc_auc(own).crossJoin(F.broadcast(without)).select(
            F.lit(quarter).alias("quarter_start"), F.col("n_positive").alias("n_profit_days"),
            F.col("n_negative").alias("n_loss_days"), "auc", "auc_no_sentiment"))
    return union_all(parts)
