"""Operators that turn a web crawl into training data for language models.

Nothing else in the library imports this subpackage. Its operators follow these conventions:

- They read only the columns listed in their docstrings. Other columns are ignored, regardless of name.
- Null text is treated as an empty string, and texts are never truncated.
- Empty input produces an empty result with the usual schema.
- Intermediate results are materialized as tables in ``spark.checkpoint.dir``, so they survive executor loss.
"""
