-- The training messages in the export layout: id, label and stored token string.
SELECT id, true_label, split_result_string FROM message_store WHERE is_train = 1
