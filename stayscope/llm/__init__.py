"""Prepare a text corpus for language model training: label, filter, deduplicate, mix and pack it.

Every operator takes a DataFrame of documents with an integer ``doc_id`` column and a ``text`` column.
Unless its docstring says otherwise:

* Null text is treated as an empty string, and text is never truncated, regardless of length.
* Null or duplicate ``doc_id`` values are preserved; each input row has its own result.
* Empty input produces an empty result with the usual schema.
* Other columns are ignored. Added columns overwrite existing columns with the same name.
"""
