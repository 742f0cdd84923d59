"""Operators for preparing language-model training text from documents.

Each module holds one operator over a table of documents (``doc_id``,
``text``, ``lang``, ``source``, ``n_chars``), and the query that applies it to
the whole ``documents`` table of a folder. Operators read only the columns
they name, so further columns of any name may be present.
"""
