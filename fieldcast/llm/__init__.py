"""Text corpus preprocessing for language model training.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise:

- null text is treated as an empty string, and texts are never truncated;
- ``doc_id`` may be null or duplicated, and nulls sort last when ordering by id;
- other columns are passed through, but are overwritten by output columns of the same name;
- empty input produces an empty result with the usual schema.
"""
