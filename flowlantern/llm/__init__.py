"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with a ``text`` column and, where needed, a ``doc_id``.
These rules apply to all operators; see each operator's docstring for additional ones:

* Every row is a document, including duplicate rows and rows with null or non-unique ids.
* Null text is treated as an empty string, and texts are never truncated.
* Empty input produces an empty result with the usual schema.
* Extra columns may have any name. An output column overwrites an input column of the same name.

Most operators scan their input more than once, so pass them a materialized DataFrame.
"""
