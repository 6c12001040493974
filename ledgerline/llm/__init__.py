"""Preparing text for language-model training: sharding, deduplication,
filtering, mixing and tokenising of a table of documents.

Every operator takes a DataFrame and column names or parameters; each module
also has a job taking ``(spark, root)``, where ``root`` holds
``documents.parquet`` (doc_id, text, lang, source, n_chars).
"""
