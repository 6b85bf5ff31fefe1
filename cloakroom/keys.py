"""Composite grouping and join keys.

A consistent column order lets a join reuse the partitioning of the preceding aggregation. The most selective
column comes first, because Spark sorts fastest when the first column resolves the comparison.
"""

DOMAIN_TOKEN = ["token", "domain"]
TOKEN_KEY = ["token", "tokengroup"]
VALUE_KEY = ["data", "tokengroup"]
REQUEST_KEY = ["data", "tokengroup", "tokentemplate"]
LINE_KEY = ["line_no", "file_id"]
