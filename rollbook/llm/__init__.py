"""Jobs that turn a raw text corpus into training data for language models.

Documents are rows with a bigint ``doc_id`` and a ``text`` column. Each operator reads only the
columns it specifies, so extra columns have no effect, regardless of their names. Nothing else in
the library depends on this package.
"""
