"""Operators that turn a raw text corpus into training data for a language model.

Documents are rows with an integer ``doc_id`` and a ``text``. Unless documented otherwise:

- Null text is treated as empty, a null ``doc_id`` is preserved, and text is never truncated.
- Duplicate rows are preserved and get identical results. Empty input produces empty output.
- Extra columns are passed through, but an output column replaces an input column of the same name.

Intermediate results that are read more than once are saved under ``spark.checkpoint.dir``, so
losing an executor recomputes at most one step. Nothing else in the library depends on this package.
"""

from roomtone.session import register_module_by_value

register_module_by_value(__name__)
