"""Prepare a text corpus for language model training: scoring, filtering, deduplication and mixing.

The operators take DataFrames with the columns listed in their docstrings, usually ``doc_id`` and ``text``. Other
columns are ignored or passed through regardless of their names, and empty input produces an empty result.
``wavetally.llm.jobs`` applies the operators to a data directory. Nothing else in wavetally imports this package.
"""

from wavetally.session import register_pickle_by_value

register_pickle_by_value(__name__)
