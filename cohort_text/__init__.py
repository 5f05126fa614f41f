"""cohort_text: what different groups of users talk about, as Spark DataFrame jobs.

Subpackages:

* ``functions`` - column expressions: strict JSON line rules, entity decoding, tokenizer
* ``sources``   - readers for the input tables and for capture files listed in a manifest
* ``operators`` - DataFrame -> DataFrame building blocks (ingest, groups, tokens, scoring,
  feed-level reports, sketches)
* ``plans``     - jobs of (spark, folder): batch queries, the profile report, incremental
  stores and learning jobs
* ``streaming`` - Structured Streaming jobs over capture files
"""
