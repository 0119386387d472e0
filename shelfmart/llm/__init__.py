"""Preparation of text corpora for language-model training.

Each module holds one operator on tables of documents or web pages and works on
whole texts. ``queries`` applies the operators to a folder of tables. Tables are
Parquet (``documents``: doc_id, text, lang, source, n_chars; ``pages``: page_id,
url, html; ``labels``: doc_id, quality, toxic).

Operators read only the columns they name, so further columns never clash with
theirs. A null text counts as an empty one unless an operator says otherwise.
"""
