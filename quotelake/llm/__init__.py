"""Preparation of text corpora for language-model training, one module per operator.

Every operator takes a documents table (``doc_id``, ``text``, ``lang``, ``source``,
``n_chars``; further columns are ignored) and reads every row and every whole text.
"""
