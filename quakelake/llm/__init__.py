"""Jobs that prepare text for training language models.

Each module holds one operator on ``documents`` (``doc_id``, ``text`` and any
other columns) or on ``conversations``, and a job function of
``(spark, data_dir)`` that applies it to the whole stored table.  Nothing else
in the library depends on this subpackage.
"""
