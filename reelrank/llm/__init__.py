"""Text corpus preparation for language model training: filter, deduplicate, decontaminate, score, mix and tokenize.

Operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column. They read no other columns unless
documented, so extra columns may have any name. Null text is treated as empty. Each input row produces one output row,
duplicate rows produce identical results, and an empty input produces an empty output.
"""
