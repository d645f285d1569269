"""Messages as sparse counts over the word table's integer ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from msgstats.operators.sizing import broadcast_if_small
from msgstats.operators.stats import occurrences


def message_word_vectors(
    messages: DataFrame, word_ids: DataFrame, tokens: Column | None = None
) -> DataFrame:
    """word_num, word_index_string and word_vector_string per message.

    ``word_ids`` has (word, id). Tokens without an id are skipped; ids are listed
    ascending with their counts in the same order, joined with ','. A message with
    no known token gets empty strings and 0; NULL content gives NULLs.
    """
    counts = (
        occurrences(messages, tokens, keep=("id",), drop_space=False)
        .groupBy("id", "word")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    ids = broadcast_if_small(word_ids.select("word", F.col("id").alias("wid")))
    known = counts.join(ids, "word")
    vectors = known.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("wid", "n"))).alias("_v"))
    base = messages.select("id", F.col("content").isNull().alias("_null"))
    joined = base.join(vectors, "id", "left").withColumn(
        "_v", F.when(~F.col("_null"), F.coalesce("_v", F.array().cast("array<struct<wid:bigint,n:bigint>>")))
    )
    return joined.select(
        "id",
        F.size("_v").cast("int").alias("word_num"),
        F.array_join(F.transform("_v", lambda x: x["wid"].cast("string")), ",").alias("word_index_string"),
        F.array_join(F.transform("_v", lambda x: x["n"].cast("string")), ",").alias("word_vector_string"),
    )
