-- Training messages that a naive Bayes model trained on the other folds judges differently.
WITH train AS (
  SELECT id, ((id % 4) + 4) % 4 AS fold, true_label, content
  FROM message_store WHERE is_train = 1 AND true_label IN (0, 1)
), occ AS (
  SELECT id, fold, true_label, unnest(regexp_extract_all(content, '(?:[^\P{L}\p{Han}]|[\p{M}\p{Nd}])+|[\s\S]')) AS word FROM train
), folds AS (
  SELECT DISTINCT fold FROM train
), counts AS (
  SELECT f.fold, word, count(*) FILTER (WHERE true_label = 1) AS n1, count(*) FILTER (WHERE true_label = 0) AS n0
  FROM folds f JOIN occ o ON o.fold <> f.fold WHERE word <> ' ' GROUP BY ALL
), totals AS (
  SELECT fold, count(*) AS v, sum(n1) AS t1, sum(n0) AS t0 FROM counts GROUP BY fold
), docs AS (
  SELECT f.fold, count(*) FILTER (WHERE true_label = 1) AS d1, count(*) FILTER (WHERE true_label = 0) AS d0
  FROM folds f JOIN train t ON t.fold <> f.fold GROUP BY f.fold
), sums AS (
  SELECT id, sum(ln((n1 + 1) / (t1 + v))) AS s1, sum(ln((n0 + 1) / (t0 + v))) AS s0
  FROM occ JOIN counts USING (fold, word) JOIN totals USING (fold) GROUP BY id
), judged AS (
  SELECT id, true_label,
         1 / (1 + exp(ln(d0 / (d1 + d0)) + coalesce(s0, 0) - ln(d1 / (d1 + d0)) - coalesce(s1, 0))) AS is_spam_prob
  FROM train JOIN docs USING (fold) LEFT JOIN sums USING (id) WHERE d1 > 0 AND d0 > 0
)
SELECT id, true_label, is_spam_prob FROM judged WHERE (is_spam_prob > 0.5) <> (true_label = 1)
