"""Operators that prepare text corpora for language-model training.

Every operator takes a ``documents``-like DataFrame (``doc_id`` and ``text``;
other columns are ignored or passed through as its docstring says) and works
on whole texts. :mod:`wideml.llm.queries` applies each of them to a folder of
tables with production settings.
"""
