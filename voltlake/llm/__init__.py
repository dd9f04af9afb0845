"""Text corpus preprocessing for language model training.

Operators take DataFrames of documents with ``doc_id`` and ``text`` columns. Unless documented otherwise, null
text is treated as empty, empty input produces empty output, duplicate rows each produce a result, and output
columns overwrite input columns of the same name. Texts are always processed in full.
"""
