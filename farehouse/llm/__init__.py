"""Text corpus preprocessing for language model training. Nothing else in the library imports this package.

The operators read *documents*: rows with `doc_id` and `text`. Unless documented otherwise:

- null text is treated as empty, invalid UTF-8 is treated as U+FFFD, and text is never truncated;
- a null or duplicate `doc_id` is passed through, and each input row produces one output row;
- other columns are ignored regardless of name, and functions that return documents preserve them;
- empty input produces an empty result with the usual schema.

Intermediate tables are written under `spark.checkpoint.dir`, so jobs tolerate executor loss at any point.
"""
