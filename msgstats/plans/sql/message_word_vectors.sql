-- Each message as ascending word ids and their counts over the word table.
WITH occurrences AS (
  SELECT true_label, unnest(regexp_extract_all(content, '(?:[^\P{L}\p{Han}]|[\p{M}\p{Nd}])+|[\s\S]')) AS word
  FROM message_store WHERE is_train = 1
), counts AS (
  SELECT word,
         CAST(count(*) FILTER (WHERE true_label = 1) AS BIGINT) AS true_pos_num,
         CAST(count(*) FILTER (WHERE true_label = 0) AS BIGINT) AS true_neg_num
  FROM occurrences WHERE word <> ' ' GROUP BY word
), ids AS (
  SELECT word, row_number() OVER (ORDER BY word) AS wid FROM counts
), occ AS (
  SELECT id, unnest(regexp_extract_all(content, '(?:[^\P{L}\p{Han}]|[\p{M}\p{Nd}])+|[\s\S]')) AS word FROM message_store
), known AS (
  SELECT id, wid, count(*) AS n FROM occ JOIN ids USING (word) GROUP BY id, wid
), v AS (
  SELECT id, list(wid ORDER BY wid) AS wids, list(n ORDER BY wid) AS ns FROM known GROUP BY id
)
SELECT m.id,
       CAST(CASE WHEN m.content IS NULL THEN NULL ELSE coalesce(len(v.wids), 0) END AS INTEGER) AS word_num,
       CASE WHEN m.content IS NULL THEN NULL ELSE coalesce(array_to_string(v.wids, ','), '') END AS word_index_string,
       CASE WHEN m.content IS NULL THEN NULL ELSE coalesce(array_to_string(v.ns, ','), '') END AS word_vector_string
FROM message_store m LEFT JOIN v USING (id)
