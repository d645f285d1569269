-- Word statistics from the stored '///' token strings.
WITH occurrences AS (
  SELECT true_label, unnest(string_split(split_result_string, '///')) AS word
  FROM message_store WHERE is_train = 1
), counts AS (
  SELECT word,
         CAST(count(*) FILTER (WHERE true_label = 1) AS BIGINT) AS true_pos_num,
         CAST(count(*) FILTER (WHERE true_label = 0) AS BIGINT) AS true_neg_num
  FROM occurrences WHERE word <> ' ' GROUP BY word
)
SELECT word, true_pos_num, true_neg_num,
       CAST(true_neg_num AS DOUBLE) / nullif(true_pos_num + true_neg_num, 0) AS true_neg_pro
FROM counts
