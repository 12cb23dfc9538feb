"""Text corpus preprocessing for language model training.

Operators read a DataFrame's integer ``doc_id`` and ``text`` columns. Other columns, regardless of
name, never affect the result and are never overwritten. Empty input produces empty output. Each
operator documents how it handles nulls, ties and duplicate rows. Texts are always processed whole,
so each text must fit in a task's memory.
"""
