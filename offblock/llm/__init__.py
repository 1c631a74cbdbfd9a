"""Operators that turn crawled pages and documents into training data for language models.

All operators follow these conventions:

* An operator named ``with_...`` returns its input plus one struct column, which the caller names.
  The others read only their specified columns and return one row per input row.
* Null text is treated as empty, and a null id is treated as a distinct id that sorts last.
* Duplicate rows each produce an output row, and empty input produces empty output.
* A task holds a few megabytes of text in memory at a time, or a single text if that is larger.
* Intermediate tables are stored under ``spark.checkpoint.dir``, so losing an executor only
  requires rerunning its tasks.
"""
