"""docsift: document triage as Spark jobs.

Files or decoded text units go in; each document comes out with a bounded
text, a category, a confidence, an explanation and a status, and accepted
files can be copied into one folder per category. Every step is a
DataFrame-to-DataFrame function, so the work is partitioned and shuffled by
Spark rather than looped over on one machine.

Modules:

- ``functions``: Column expressions (Python whitespace, words, file names,
  model-reply parsing).
- ``operators``: DataFrame operators (unit assembly, classification,
  verdict bookkeeping, summaries, change-feed state).
- ``sources``: file listing, explicit path loading and decoders for PDF,
  Word and image payloads.
- ``sinks``: result tables, quarantine tables and per-category copies.
- ``streaming``: Structured Streaming jobs over the inbox change feed and
  model-call log.
- ``plans``: whole jobs over a folder of tables, one function per job.
"""

__version__ = "0.1.0"
