"""tweetsift: Spark jobs that turn raw tweet JSON archives into clean,
typed, single-language datasets.

Entry points by task:

* :mod:`tweetsift.operators.records` - DataFrame transforms from raw lines
  to the six-column tweet table (``classify``, ``parse_tweets``,
  ``filter_language``, ``union_inputs``, ``to_json_lines``).
* :mod:`tweetsift.plans.jobs` - whole jobs over raw files
  (``language_filter_job``, ``run_request``, ``ingest_archive``,
  ``append_arrivals``).
* :mod:`tweetsift.plans.reports`, :mod:`tweetsift.plans.runs`,
  :mod:`tweetsift.plans.records`, :mod:`tweetsift.plans.outputs` - queries
  over the archive's tables.
* :mod:`tweetsift.streaming.file_streams` - the same work on files as they
  land, with Structured Streaming.
"""

__version__ = "0.1.0"
