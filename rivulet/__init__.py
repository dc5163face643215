"""rivulet: event analytics and table replication as composable Spark DataFrame jobs.

The package is organised by role:

- ``sources``: explicit-schema readers for the log, click, text, document and change tables,
  and parsers that turn raw lines, JSON documents and change envelopes into typed rows.
- ``functions``: column expressions shared by the jobs (tokenizing, JSON field access, time
  parsing).
- ``operators``: DataFrame-to-DataFrame building blocks (keyed folds, windows, as-of joins,
  change replay, k-nearest neighbours, polled copies).
- ``streaming``: the same computations on Structured Streaming, with checkpointed state and
  idempotent per-batch sinks.
- ``plans``: ready-made jobs that bind operators to the tables of a folder and return results.
- ``session`` and ``files``: session defaults, the shared working folder, lineage cuts and
  small side-file writes to any filesystem.
"""

__all__ = ["files", "functions", "operators", "plans", "session", "sources", "streaming"]
