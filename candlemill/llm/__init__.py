"""Operators that prepare text for training language models.

Documents are rows with an integer ``doc_id`` and a ``text``. The operators handle edge cases consistently:

- A document is identified by the composite key of id and text. Rows that share only an id are distinct
  documents. A null id is valid and sorts last.
- Extra columns never affect an operator, regardless of their names. Output columns added to the
  input rows overwrite existing columns with the same names.
- Empty input produces empty output.

The vector operators document their own handling of null ids and elements.
"""
