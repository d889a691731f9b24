"""Preparation of text corpora for training language models.

Each module is one operator on Spark DataFrames: quality scores (``toxicity``, ``language_id``,
``lm_scoring``), extraction and filtering of web pages (``html_text``, ``url_filter``),
deduplication (``embedding_dedup``, ``simhash_dedup``, ``line_dedup``), benchmark
``decontamination`` and ``source_mixing``. ``corpus_runs`` applies them to a folder of tables.
"""
