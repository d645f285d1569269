"""Training messages whose label contradicts a spam model that never saw them.

Messages fall into folds by id. The model for a fold's messages is trained on all other
folds. Its counts are all counts minus the fold's own, so one pass over the messages
serves every fold, and no model is trained twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from msgstats.operators.joins import join_hot_keys
from msgstats.operators.naive_bayes import labelled_training
from msgstats.operators.stats import HAM, SPAM, occurrences
from msgstats.sources.tables import checkpoint_dir


def _by_class(of: str, values: Column | None = None) -> list[Column]:
    """Counts (or sums of ``values``) of spam and ham rows, named n1 and n0 with a prefix."""
    one = F.lit(1) if values is None else values
    return [F.sum(F.when(F.col("true_label") == c, one).otherwise(0)).alias(f"{of}{c}") for c in (SPAM, HAM)]


def suspect_labels(messages: DataFrame, k: int = 4, tokens: Column | None = None) -> DataFrame:
    """(id, true_label, is_spam_prob) of training messages that a model from the other folds judges differently.

    Multinomial naive Bayes with add-one smoothing over the other folds' vocabulary; a
    message counts as spam above a probability of 0.5. A fold whose other folds lack one of
    the classes gives no rows.
    """
    if k < 2:
        raise ValueError("k must be at least 2: a model needs messages from other folds")
    checkpoint_dir(messages.sparkSession)
    fold = F.pmod(F.col("id"), F.lit(k)).cast("int").alias("fold")
    train = labelled_training(messages).select("id", fold, "true_label", "content")
    terms = occurrences(train, tokens, keep=("id", "fold", "true_label"))
    terms = terms.groupBy("id", "fold", "true_label", "word").agg(F.count(F.lit(1)).alias("tf")).checkpoint()

    own = terms.groupBy("word", "fold").agg(*_by_class("own", F.col("tf")), F.count(F.lit(1)).alias("rows")).checkpoint()
    total = own.groupBy("word").agg(F.sum("own1").alias("all1"), F.sum("own0").alias("all0"))
    # What the other folds hold of each word of a fold.
    rest = own.join(total, "word").select(
        "word", "fold", "rows", "own1", "own0", (F.col("all1") - F.col("own1")).alias("n1"), (F.col("all0") - F.col("own0")).alias("n0")
    ).checkpoint()

    # One row for each fold: messages, occurrences and words in all other folds.
    docs = train.groupBy("fold").agg(*_by_class("docs"))
    sums = rest.groupBy("fold").agg(
        F.sum("own1").alias("t1"), F.sum("own0").alias("t0"), F.count_if(F.col("n1") + F.col("n0") == 0).alias("only_here")
    )
    everywhere = total.agg(F.count(F.lit(1)).alias("vocab"), F.sum("all1").alias("sum1"), F.sum("all0").alias("sum0")).first()
    all_docs = train.agg(*_by_class("docs")).first()

    def left(whole: int | None, part: str) -> Column:
        return F.lit(whole or 0) - F.coalesce(part, F.lit(0))

    words = left(everywhere["vocab"], "only_here")
    folds = docs.join(sums, "fold", "left").select(
        "fold",
        *[left(all_docs[f"docs{c}"], f"docs{c}").alias(f"d{c}") for c in (SPAM, HAM)],
        *[(left(everywhere[f"sum{c}"], f"t{c}") + words).cast("double").alias(f"size{c}") for c in (SPAM, HAM)],
    ).where("d1 > 0 and d0 > 0")
    folds = F.broadcast(folds.checkpoint())

    seen = rest.where("n1 + n0 > 0").select("word", "fold", "rows", "n1", "n0")
    scored = join_hot_keys(terms.select("id", "fold", "word", "tf"), seen, ["word", "fold"], "rows").join(folds, "fold")
    sums = scored.groupBy("id").agg(*[F.sum(F.col("tf") * F.log((F.col(f"n{c}") + 1) / F.col(f"size{c}"))).alias(f"s{c}") for c in (SPAM, HAM)])
    both = train.select("id", "fold", "true_label").join(folds, "fold").join(sums, "id", "left")
    score = [F.log(F.col(f"d{c}") / (F.col("d1") + F.col("d0"))) + F.coalesce(f"s{c}", F.lit(0.0)) for c in (HAM, SPAM)]
    judged = both.select("id", "true_label", (1 / (1 + F.exp(score[0] - score[1]))).alias("is_spam_prob"))
    return judged.where((F.col("is_spam_prob") > 0.5) != (F.col("true_label") == SPAM))
