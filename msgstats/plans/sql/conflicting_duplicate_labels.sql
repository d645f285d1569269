-- Training contents stored both as spam and as ham, with their ids.
SELECT content,
       list_sort(list(id) FILTER (WHERE true_label = 1)) AS spam_ids,
       list_sort(list(id) FILTER (WHERE true_label = 0)) AS ham_ids
FROM message_store WHERE is_train = 1 AND true_label IN (0, 1)
GROUP BY content
HAVING count(*) FILTER (WHERE true_label = 1) > 0 AND count(*) FILTER (WHERE true_label = 0) > 0
