"""One job per query, each a function of (spark, tables_dir) returning a lazy DataFrame.

``tables_dir`` is a folder holding the tables as Parquet: ``sms_lines``,
``message_store``, ``lexicon``, ``stopwords`` and ``word_store``. The jobs read
only what their query needs; filters and column selections reach the scans.
Jobs that store results in the pipelines (``msgstats.plans.ingest``) return here
the DataFrame that would be written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgstats.operators import (
    backtest,
    dedup,
    deliveries,
    label_noise,
    logistic,
    matching,
    naive_bayes,
    parse,
    profile,
    quality,
    segment,
    split,
    stats,
    stopwords,
    tokens,
    topics,
    vectors,
)
from msgstats.operators.ids import assign_word_ids as _assign_word_ids
from msgstats.plans import fill, ingest, word_table
from msgstats.sources.tables import read_table


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the Parquet tables of ``tables_dir`` by name."""
    return read_table(spark, f"{tables_dir.rstrip('/')}/{name}.parquet")


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "message_store")


def _validated(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = table(spark, tables_dir, "sms_lines")
    return parse.validate_lines(parse.parse_lines(lines), _messages(spark, tables_dir))


# -- word statistics -------------------------------------------------------------


def word_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per training word, occurrences in spam and ham and the ham share (flagship)."""
    return stats.word_stats(_messages(spark, tables_dir))


def word_stats_from_stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word statistics from the stored '///' token strings."""
    return tokens.word_stats_from_stored_tokens(_messages(spark, tables_dir))


def vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct words of the training messages, single space included."""
    return stats.vocabulary(_messages(spark, tables_dir))


def class_word_counts(spark: SparkSession, tables_dir: str, label: int = 1) -> DataFrame:
    """Word counts of one label's training messages (label 1 by default)."""
    return stats.class_word_counts(_messages(spark, tables_dir), label)


def zero_filled_counts(spark: SparkSession, tables_dir: str, label: int = 1) -> DataFrame:
    """One label's counts over the whole training vocabulary (label 1 by default)."""
    return stats.zero_filled_counts(_messages(spark, tables_dir), label)


def combine_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spam and ham counts side by side without the single space."""
    return stats.combine_class_counts(_messages(spark, tables_dir))


def word_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training messages per label containing each word."""
    return stats.word_document_frequency(_messages(spark, tables_dir))


def class_exclusive_words(spark: SparkSession, tables_dir: str, min_count: int = 1) -> DataFrame:
    """Words found in only one class (minimum count 1)."""
    return stats.class_exclusive_words(_messages(spark, tables_dir), min_count)


def top_words_per_class(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent words per class (k 10 by default)."""
    return stats.top_words_per_class(_messages(spark, tables_dir), k)


def token_count_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token totals per label of the training messages."""
    return stats.token_count_by_label(_messages(spark, tables_dir))


def held_out_oov_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of held-out token occurrences known to the training vocabulary."""
    return stats.held_out_oov_rate(_messages(spark, tables_dir))


# -- word table ------------------------------------------------------------------


def build_word_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word statistics with ids 1..n in code-point order and the unused columns as nulls."""
    return word_table.build_word_table(_messages(spark, tables_dir))


def assign_word_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids 1..n by code-point order, independent of partitioning."""
    words = stats.word_stats(_messages(spark, tables_dir)).select("word")
    return _assign_word_ids(words).select("word", "id")


def word_table_extended(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word table with stopword flag, word length and total occurrences."""
    return word_table.word_table_extended(
        _messages(spark, tables_dir), table(spark, tables_dir, "stopwords")
    )


def merge_word_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add training counts to the stored word table, keeping ids and numbering new words
    after them.
    """
    return word_table.merge_word_table(
        table(spark, tables_dir, "word_store"), _messages(spark, tables_dir)
    )


def word_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words over 100 characters or equal ignoring case and accents."""
    words = stats.word_stats(_messages(spark, tables_dir)).select("word")
    return quality.word_key_conflicts(words)


# -- messages and lines ----------------------------------------------------------


def parse_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Id, label, content and stripped length of every delivered line."""
    parsed = parse.parse_lines(table(spark, tables_dir, "sms_lines"))
    return parsed.select(
        "file_name", "line_no", "line", "message_length", "field_count", "id", "label", "content"
    )


def validate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First rejection reason of every delivered line."""
    return _validated(spark, tables_dir).select(
        "file_name", "line_no", "value", "id", "reject_reason"
    )


def ingest_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strip, parse, validate, tokenize and append delivered lines; rejects set aside with
    a reason.
    """
    lines = table(spark, tables_dir, "sms_lines")
    return ingest.prepare_ingest(lines, _messages(spark, tables_dir)).accepted


def upsert_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert or replace delivered lines by id, idempotent on rerun."""
    lines = table(spark, tables_dir, "sms_lines")
    return ingest.upsert_records(lines, _messages(spark, tables_dir)).table


def lines_to_word_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest delivered lines, then rebuild the word table over all training messages."""
    lines = table(spark, tables_dir, "sms_lines")
    return ingest.combined_word_table(lines, _messages(spark, tables_dir))


def file_ingest_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file, lines, accepted lines and lines per reason."""
    return profile.file_ingest_summary(_validated(spark, tables_dir))


def reject_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered lines and files per load outcome."""
    return profile.reject_reason_counts(_validated(spark, tables_dir))


def tokenize_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered token array and token count per stored message."""
    return tokens.tokenize_messages(_messages(spark, tables_dir))


def word_occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per token occurrence with position, label and training flag."""
    return tokens.word_occurrences(_messages(spark, tables_dir))


def stored_token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode tokens as '///', decode, flag messages that do not survive."""
    return tokens.stored_token_round_trip(_messages(spark, tables_dir))


def stored_token_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages whose stored token string differs from a fresh tokenization."""
    return tokens.stored_token_mismatch(_messages(spark, tables_dir))


def training_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Id, label and stored token string of the training messages."""
    return tokens.training_export(_messages(spark, tables_dir))


# -- profiles and audits ---------------------------------------------------------


def label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per training flag and label with shares."""
    return profile.label_counts(_messages(spark, tables_dir))


def message_length_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length statistics per label."""
    return profile.message_length_by_label(_messages(spark, tables_dir))


def exact_duplicate_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contents stored more than once with copy counts."""
    return profile.exact_duplicate_messages(_messages(spark, tables_dir))


def conflicting_duplicate_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training texts stored both as spam and as ham."""
    return profile.conflicting_duplicate_labels(_messages(spark, tables_dir))


def approx_vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimates of distinct words in all, spam and ham."""
    return profile.approx_vocabulary_size(_messages(spark, tables_dir))


def approx_top_words(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The most frequent training words in bounded memory (exact counts, top k per task)."""
    return profile.approx_top_words(_messages(spark, tables_dir), k)


def approx_message_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate length quantiles per label."""
    return profile.approx_message_length_quantiles(_messages(spark, tables_dir))


def audit_message_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every violation of the message table's constraints and derived columns."""
    return quality.audit_message_store(_messages(spark, tables_dir))


def audit_word_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every violation of the word table's constraints and its share column."""
    return quality.audit_word_table(table(spark, tables_dir, "word_store"))


# -- segmentation ----------------------------------------------------------------

DEFAULT_MAX_WORD_LEN = 4  # lexicon words are mostly 1 to 4 Han characters


def segment_with_lexicon(
    spark: SparkSession, tables_dir: str, max_word_len: int = DEFAULT_MAX_WORD_LEN
) -> DataFrame:
    """Forward maximum matching of Han runs against the lexicon table."""
    messages = _messages(spark, tables_dir).select("id", "content")
    lexicon = table(spark, tables_dir, "lexicon")
    return segment.segment_with_lexicon(messages, lexicon, max_word_len).select("id", "tokens")


def word_stats_lexicon(
    spark: SparkSession, tables_dir: str, max_word_len: int = DEFAULT_MAX_WORD_LEN
) -> DataFrame:
    """Word statistics over lexicon-segmented training messages."""
    training = stats.training_messages(_messages(spark, tables_dir)).select("true_label", "content")
    lexicon = table(spark, tables_dir, "lexicon")
    segmented = segment.segment_with_lexicon(training, lexicon, max_word_len)
    return stats.word_stats(segmented.withColumn("is_train", F.lit(1)), F.col("tokens"))


def ingest_messages_lexicon(
    spark: SparkSession, tables_dir: str, max_word_len: int = DEFAULT_MAX_WORD_LEN
) -> DataFrame:
    """Ingest with lexicon segmentation of Han text (max_word_len 4 by default)."""
    lines = table(spark, tables_dir, "sms_lines")
    lexicon = table(spark, tables_dir, "lexicon")
    segmenter = ingest.lexicon_segmenter(lexicon, max_word_len)
    return ingest.prepare_ingest(lines, _messages(spark, tables_dir), segmenter=segmenter).accepted


def tokenize_with(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A caller-supplied segmenter applied on the executors, set up once per task."""
    messages = _messages(spark, tables_dir).select("id", "content")
    return segment.tokenize_with(messages, segment.split_at_spaces).select("id", "tokens")


def lexicon_coverage(
    spark: SparkSession, tables_dir: str, max_word_len: int = DEFAULT_MAX_WORD_LEN
) -> DataFrame:
    """Han characters inside multi-character lexicon words, per label."""
    messages = _messages(spark, tables_dir).select("true_label", "content")
    lexicon = table(spark, tables_dir, "lexicon")
    return segment.lexicon_coverage(segment.segment_with_lexicon(messages, lexicon, max_word_len))


def lexicon_candidates(spark: SparkSession, tables_dir: str, min_count: int = 2) -> DataFrame:
    """Frequent adjacent Han pairs missing from the lexicon (minimum count 2)."""
    return segment.lexicon_candidates(
        _messages(spark, tables_dir), table(spark, tables_dir, "lexicon"), min_count
    )


# -- stopwords, keywords and vectors ---------------------------------------------


def stopword_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stopword occurrences per message."""
    return stopwords.stopword_counts(_messages(spark, tables_dir), table(spark, tables_dir, "stopwords"))


def clean_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens without stopwords and white space in the stored format, and their count."""
    return stopwords.clean_tokens(_messages(spark, tables_dir), table(spark, tables_dir, "stopwords"))


def message_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three highest TF-IDF candidate words per message."""
    return stopwords.message_keywords(_messages(spark, tables_dir), table(spark, tables_dir, "stopwords"))


def message_word_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word ids and counts per message over the word table."""
    messages = _messages(spark, tables_dir)
    word_ids = _assign_word_ids(stats.word_stats(messages).select("word"))
    return vectors.message_word_vectors(messages, word_ids)


# -- naive Bayes -----------------------------------------------------------------


def train_naive_bayes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Multinomial naive Bayes with add-one smoothing."""
    return naive_bayes.train_naive_bayes(_messages(spark, tables_dir)).to_frame()


def predict_spam(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Naive Bayes scores of held-out messages."""
    return naive_bayes.predict_spam(_messages(spark, tables_dir))


def evaluate_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts, accuracy, precision and recall on held-out messages."""
    messages = _messages(spark, tables_dir)
    return naive_bayes.evaluate_predictions(messages, naive_bayes.predict_spam(messages))


def word_predicted_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences per word in held-out messages predicted spam and ham."""
    messages = _messages(spark, tables_dir)
    words = stats.word_stats(messages).select("word")
    return naive_bayes.word_predicted_counts(messages, words, naive_bayes.predict_spam(messages))


def word_topics(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Word table with each word's most likely topic (10 topics)."""
    messages = _messages(spark, tables_dir)
    return word_table.word_table_with_topics(messages, topics.word_topics(messages, k=k))


def suspect_labels(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    """Training messages whose label contradicts a spam model trained without their fold (4 folds)."""
    return label_noise.suspect_labels(_messages(spark, tables_dir), k)


def fill_stored_word_table(spark: SparkSession, tables_dir: str, topics: int = 10) -> DataFrame:
    """The stored word table with topic, stopword flag, word length and total occurrences filled."""
    words, stop = table(spark, tables_dir, "word_store"), table(spark, tables_dir, "stopwords")
    return word_table.filled_word_table(words, _messages(spark, tables_dir), stop, topics)


def split_held_out_messages(spark: SparkSession, tables_dir: str, held_out_share: float = 0.1) -> DataFrame:
    """A new split into training and held-out messages (a tenth) that never divides near copies."""
    return split.split_held_out(_messages(spark, tables_dir), held_out_share)


def known_spam_matches(spark: SparkSession, tables_dir: str, threshold: float = 0.8) -> DataFrame:
    """Delivered lines that nearly repeat stored spam, each with its closest message."""
    lines = parse.parse_lines(table(spark, tables_dir, "sms_lines"))
    return matching.known_spam_matches(lines, _messages(spark, tables_dir), threshold)


def near_duplicate_clusters(spark: SparkSession, tables_dir: str, threshold: float = 0.8) -> DataFrame:
    """Exact Jaccard (3-shingle) connected components; prefix filtering, pivot checks, then
    only cross-component pairs.
    """
    return dedup.near_duplicate_clusters(_messages(spark, tables_dir).select("id", "content"), threshold)


# -- delivery monitoring ---------------------------------------------------------


def late_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered files arriving a day or more after the date in their path, with carrier,
    delay and line count.
    """
    return deliveries.late_file_report(table(spark, tables_dir, "sms_lines"))


def carrier_word_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word statistics of loadable lines per carrier, the carrier taken with Spark from the
    delivered file path.
    """
    return deliveries.carrier_word_stats(_validated(spark, tables_dir))


def spam_share_by_carrier_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loadable lines, spam lines and spam share per carrier and UTC arrival day, to spot
    bulk campaigns as they start.
    """
    return deliveries.spam_share_by_carrier_day(_validated(spark, tables_dir))


def spam_burst_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carrier-days whose spam share is at least twice, and 0.2 above, the carrier's mean
    of the previous 7 days, on days with 20 or more loadable lines."""
    return deliveries.spam_burst_alerts(_validated(spark, tables_dir))


def carrier_vocabulary_drift(spark: SparkSession, tables_dir: str, min_lines: int = 10) -> DataFrame:
    """Words whose share of a carrier's spam at least doubled from one week to the next, to
    describe new campaigns.
    """
    return deliveries.carrier_vocabulary_drift(parse.parse_lines(table(spark, tables_dir, "sms_lines")), min_lines)


def spam_link_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link hosts seen in delivered spam with their lines, carriers and first arrival, as a
    basis for blocking.
    """
    return deliveries.spam_link_hosts(parse.parse_lines(table(spark, tables_dir, "sms_lines")))


def weekly_model_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well a spam model trained on all earlier weeks judges each week's deliveries."""
    return backtest.weekly_model_backtest(parse.parse_lines(table(spark, tables_dir, "sms_lines")))


def fill_stored_message_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored message table with prediction, keywords, cleaned tokens, stopword count and
    word vector filled.
    """
    return fill.filled_message_table(_messages(spark, tables_dir), table(spark, tables_dir, "stopwords"))


def train_logistic_model(spark: SparkSession, tables_dir: str, penalty: float = 0.001) -> DataFrame:
    """A spam model that weighs all words together, so that words always sent together don't
    count many times over.
    """
    return logistic.train_logistic_model(_messages(spark, tables_dir), penalty)
