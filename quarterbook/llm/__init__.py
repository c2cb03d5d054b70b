"""Jobs that clean, label, search, pack and shard a text corpus for training language models.

A corpus is a table with an integer ``doc_id`` column and a ``text`` column. Operators that add
columns overwrite input columns of the same name and pass all others through.
"""
