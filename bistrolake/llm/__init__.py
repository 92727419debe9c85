"""Text corpus preparation for language model training: cleaning, deduplication, search, mixing and packing.

The operators take a DataFrame with ``doc_id`` and ``text`` (and ``source`` where relevant). Those that return
documents preserve all other columns; a result column overwrites any input column of the same name.
"""
