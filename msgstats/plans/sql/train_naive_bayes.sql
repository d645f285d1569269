-- Multinomial naive Bayes with add-one smoothing: per-word log likelihoods and priors.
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
)
SELECT word, spam_log_prob, ham_log_prob, spam_log_prior, ham_log_prior FROM nb_model
