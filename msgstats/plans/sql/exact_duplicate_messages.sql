-- Contents stored on two or more rows, with copy counts.
SELECT content, CAST(count(*) AS BIGINT) AS copies, min(id) AS first_id,
       CAST(count(*) FILTER (WHERE true_label = 1) AS BIGINT) AS spam_copies,
       CAST(count(*) FILTER (WHERE true_label = 0) AS BIGINT) AS ham_copies,
       CAST(count(*) FILTER (WHERE is_train = 1) AS BIGINT) AS train_copies
FROM message_store GROUP BY content HAVING count(*) >= 2
