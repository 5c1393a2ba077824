"""Jobs that turn a text corpus into training data for language models.

Document operators take a DataFrame with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise:

- null text is treated as an empty string, and text is never truncated, regardless of length;
- empty input produces empty output;
- other columns pass through unchanged, except that an output column overwrites an input column of the same name.

Nothing else in the library imports this package.
"""
