"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Null text is treated as empty.
Each operator reads only its documented columns, so extra columns never collide with internal ones.
"""
