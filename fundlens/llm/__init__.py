"""Operators that prepare a text corpus for training language models.

Each module holds one operator with its own general interface and, last, a
function ``(spark, data_dir)`` that applies it to a whole table. Columns other
than those an operator names as parameters are ignored, whatever their names.
"""
