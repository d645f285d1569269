"""Replaying deliveries week by week: a spam model of all earlier weeks judges each new one.

No model is trained twice. Words are counted once for each week, and running sums give
what every week's model would have been trained on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from msgstats.functions.text import tokenize
from msgstats.operators.deliveries import readable_lines, utc_date
from msgstats.operators.joins import join_hot_keys
from msgstats.operators.stats import HAM, SPACE, SPAM
from msgstats.sources.tables import checkpoint_dir


def _of(label: int) -> Column:
    return F.count_if(F.col("label") == label)


def weekly_model_backtest(parsed: DataFrame) -> DataFrame:
    """Per week, the earlier weeks' lines and how the model trained on them judges the week's.

    Multinomial naive Bayes with add-one smoothing; a line is spam above a probability of
    0.5. Weeks begin on Monday (UTC). Weeks whose earlier lines lack spam or normal ones have no row.
    """
    checkpoint_dir(parsed.sparkSession)
    lines = readable_lines(parsed.where(F.col("label").isin(SPAM, HAM))).select(
        F.monotonically_increasing_id().alias("line"), F.trunc(utc_date("file_time"), "week").alias("week_start"), "label", tokenize("content").alias("words")
    ).checkpoint()
    # One row for each occurrence: counting a line's repeats first would hold every word of every line in a hash table.
    words = lines.select("line", "week_start", "label", F.explode("words").alias("word")).where(F.col("word") != SPACE)

    weekly = words.groupBy("word", "week_start").agg(_of(SPAM).alias("own1"), _of(HAM).alias("own0"), F.count(F.lit(1)).alias("rows"))
    # A word has one row for each week it occurs in, so its window stays small.
    before = Window.partitionBy("word").orderBy("week_start").rowsBetween(Window.unboundedPreceding, -1)
    known = weekly.select("*", F.sum("own1").over(before).alias("n1"), F.sum("own0").over(before).alias("n0")).checkpoint()

    # From here on, one row for each week.
    docs = lines.groupBy("week_start").agg(_of(SPAM).alias("docs1"), _of(HAM).alias("docs0"))
    sums = known.groupBy("week_start").agg(F.sum("own1").alias("sum1"), F.sum("own0").alias("sum0"), F.count_if(F.col("n1").isNull()).alias("new_words"))
    weeks = docs.join(sums, "week_start", "left").fillna(0)
    earlier = Window.orderBy("week_start").rowsBetween(Window.unboundedPreceding, -1)
    totals = [F.sum(c).over(earlier).alias(f"all_{c}") for c in ("docs1", "docs0", "sum1", "sum0", "new_words")]
    weeks = weeks.select("week_start", *totals).where("all_docs1 > 0 and all_docs0 > 0")
    weeks = F.broadcast(weeks.checkpoint())

    # New words of a week are left out after the join, which must know of all frequent ones.
    counts = known.select("word", "week_start", "rows", "n1", "n0")
    scored = join_hot_keys(words.select("line", "week_start", "word"), counts, ["word", "week_start"], "rows").where(F.col("n1").isNotNull()).join(weeks, "week_start")
    likely = [F.sum(F.log((F.col(f"n{c}") + 1) / (F.col(f"all_sum{c}") + F.col("all_new_words")))).alias(f"s{c}") for c in (SPAM, HAM)]
    judged = lines.join(weeks, "week_start").join(scored.groupBy("line").agg(*likely), "line", "left")
    docs_before = F.col("all_docs1") + F.col("all_docs0")
    spam, ham = (F.log(F.col(f"all_docs{c}") / docs_before) + F.coalesce(f"s{c}", F.lit(0.0)) for c in (SPAM, HAM))
    predicted = 1 / (1 + F.exp(ham - spam)) > 0.5
    is_spam = F.col("label") == SPAM
    return judged.groupBy("week_start").agg(
        F.first(docs_before).alias("training_lines"),
        F.count_if(is_spam & predicted).alias("tp"), F.count_if(~is_spam & predicted).alias("fp"),
        F.count_if(~is_spam & ~predicted).alias("tn"), F.count_if(is_spam & ~predicted).alias("fn"),
    )
