"""Operators that prepare a text corpus for training a language model.

Each module implements one operator as a DataFrame transformation, and ``queries`` runs them on a
directory of tables. Nothing else in the library depends on this package.

Unless an operator documents otherwise, a document is a row with ``doc_id`` and ``text``, and:

* each row gets its own result, so duplicate rows are preserved and ids may be duplicated or null;
* null text has no words, and an empty input produces an empty result with the usual schema;
* each text is processed whole by a single task, using memory proportional to its size;
* other columns pass through, except that an output column overwrites an input of the same name.
"""
