"""DataFrame-to-DataFrame operators.

They share these naming conventions: ``doc_id`` is a unique bigint that defines the corpus order,
and ``label`` is the class. A *texts* DataFrame has the raw ``text``; a *docs* DataFrame instead has
the ``bag`` of n-gram counts produced by `Cleaner.count`. Per-document operators pass any extra
columns through to their output.
"""
