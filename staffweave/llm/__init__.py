"""Prepare a text corpus for training a language model: deduplicate, score, label, mix, pack and search it.

Operators take a DataFrame with an integer `doc_id` and a `text` column. They share the following conventions, in
addition to those in their own docstrings:

- Null text is treated as empty, and text is never truncated.
- Documents are ordered by id. Null ids sort last and stay null in the output.
- Duplicate rows each produce a result, and empty input produces an empty result with the usual schema.
- Extra input columns never affect the computation. An output column overwrites an input column of the same name.
"""
