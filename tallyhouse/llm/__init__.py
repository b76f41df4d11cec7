"""Text corpus preprocessing for language model training.

Operators take a DataFrame with a ``text`` column and, where a document key is needed, a ``doc_id``.
Other columns pass through unless they share a name with an output column, which overwrites them.
"""
