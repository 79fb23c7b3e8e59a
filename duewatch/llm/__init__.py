"""Operators that prepare a text corpus for training language models.

All operators follow the same conventions. Texts are processed in full, and null text is treated as empty. Empty
input produces empty output. Unused columns pass through regardless of name, unless an output column of the same
name overwrites them. Intermediate results are materialized in ``spark.checkpoint.dir``, so losing an executor
only requires rerunning its in-flight tasks.
"""
