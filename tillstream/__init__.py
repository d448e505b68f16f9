"""Retail sales analytics on Spark, in batch and as a stream.

Store export files are flattened into invoice lines, published to and read
back from an invoice topic as JSON messages, decoded with malformed messages
set aside, and summed into four metrics: chain revenue, chain units, revenue
per product and revenue per store -- both as current figures and as running
histories.

Subpackages:

- ``functions``: column expressions shared by the jobs (line totals, source
  ids from file names, wall-time parsing, feed formatting).
- ``sources``: readers for the invoice topic, store export files and tables.
- ``operators``: DataFrame-to-DataFrame steps (flatten, encode, decode,
  metrics, running sums, history dashboards).
- ``sinks``: idempotent writers for history tables, the text feed, the
  quarantine and the topic.
- ``plans``: whole batch jobs composed from the above.
- ``streaming``: the same jobs as Structured Streaming queries.
"""

__all__ = ["schemas", "session"]
