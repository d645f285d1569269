"""DataFrame operators: each takes DataFrames and returns a DataFrame, lazily.

- ``parse``: delivered lines to id, label and content; rejection reasons, per batch
  or file by file; message table rows.
- ``stats``: word statistics, vocabulary, class counts, document frequencies, top
  words, token totals and held-out coverage.
- ``tokens``: token arrays, occurrences and the stored '///' token string.
- ``ids``: dense word ids in code-point order.
- ``segment``: lexicon segmentation, caller-supplied segmenters, lexicon coverage
  and candidate words.
- ``quality``: case/accent key conflicts and audits of the stored tables.
- ``profile``: label balance, lengths, duplicates, sketches and load outcomes.
- ``deliveries``: late files and per-carrier statistics.
- ``stopwords``: stopword counts, cleaned tokens and TF-IDF keywords.
- ``naive_bayes``: training, scoring and evaluation of the spam model.
- ``vectors``, ``topics``, ``dedup``: word vectors, LDA topics, near-copy clusters.
- ``sizing``, ``joins``: size-checked broadcasts and NULL-spreading joins.
"""
