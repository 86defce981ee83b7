"""Text preparation for language model training: filter, deduplicate, score, mix and shard.

Each operator is a module that takes and returns DataFrames, and ``jobs`` applies them to a
directory of input tables. Documents require ``doc_id`` and ``text`` columns. Nothing else in the
library depends on this package.

For all operators, empty input produces an empty result, and text is processed without truncation.
Extra columns may have any name and are passed through unless they collide with an output column.
Each operator documents how it handles nulls, empty strings, ties and duplicate rows.
"""
