-- Confusion counts, accuracy, precision and recall of the predictions.
WITH train AS (
  SELECT true_label, content FROM message_store WHERE is_train = 1 AND true_label IN (0, 1)
), train_occ AS (
  SELECT true_label, unnest(regexp_extract_all(content, '(?:[^\P{L}\p{Han}]|[\p{M}\p{Nd}])+|[\s\S]')) AS word FROM train
), nb_counts AS (
  SELECT word, count(*) FILTER (WHERE true_label = 1) AS n1, count(*) FILTER (WHERE true_label = 0) AS n0
  FROM train_occ WHERE word <> ' ' GROUP BY word
), nb_totals AS (
  SELECT count(*) AS v, sum(n1) AS t1, sum(n0) AS t0 FROM nb_counts
), nb_docs AS (
  SELECT count(*) FILTER (WHERE true_label = 1) AS d1, count(*) FILTER (WHERE true_label = 0) AS d0 FROM train
), nb_model AS (
  SELECT word, ln((n1 + 1) / (t1 + v)) AS spam_log_prob, ln((n0 + 1) / (t0 + v)) AS ham_log_prob,
         CASE WHEN d1 > 0 THEN ln(d1 / (d1 + d0)) END AS spam_log_prior,
         CASE WHEN d0 > 0 THEN ln(d0 / (d1 + d0)) END AS ham_log_prior
  FROM nb_counts, nb_totals, nb_docs
), held AS (
  SELECT id, true_label, content FROM message_store WHERE is_train = 0
), held_occ AS (
  SELECT id, unnest(regexp_extract_all(content, '(?:[^\P{L}\p{Han}]|[\p{M}\p{Nd}])+|[\s\S]')) AS word FROM held
), sums AS (
  SELECT id, sum(spam_log_prob) AS s1, sum(ham_log_prob) AS s0
  FROM held_occ JOIN nb_model USING (word) GROUP BY id
), priors AS (
  SELECT (SELECT CASE WHEN d1 > 0 THEN ln(d1 / (d1 + d0)) END FROM nb_docs) AS p1,
         (SELECT CASE WHEN d0 > 0 THEN ln(d0 / (d1 + d0)) END FROM nb_docs) AS p0
), predictions AS (
  SELECT h.id, 1.0 / (1.0 + exp((p0 + coalesce(s0, 0)) - (p1 + coalesce(s1, 0)))) AS is_spam_prob
  FROM held h LEFT JOIN sums USING (id), priors
), judged AS (
  SELECT h.true_label AS t, CASE WHEN p.is_spam_prob > 0.5 THEN 1 ELSE 0 END AS p
  FROM held h JOIN predictions p USING (id) WHERE h.true_label IN (0, 1)
), c AS (
  SELECT CAST(count(*) FILTER (WHERE t = 1 AND p = 1) AS BIGINT) AS tp,
         CAST(count(*) FILTER (WHERE t = 0 AND p = 1) AS BIGINT) AS fp,
         CAST(count(*) FILTER (WHERE t = 0 AND p = 0) AS BIGINT) AS tn,
         CAST(count(*) FILTER (WHERE t = 1 AND p = 0) AS BIGINT) AS fn
  FROM judged
)
SELECT tp, fp, tn, fn,
       CAST(tp + tn AS DOUBLE) / nullif(tp + fp + tn + fn, 0) AS accuracy,
       CAST(tp AS DOUBLE) / nullif(tp + fp, 0) AS spam_precision,
       CAST(tp AS DOUBLE) / nullif(tp + fn, 0) AS spam_recall
FROM c
