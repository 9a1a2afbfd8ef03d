"""tessera: batch and streaming jobs that turn messy files into clean tables and reports.

Every job is a plain function over Spark DataFrames. Readers live in ``tessera.sources``,
column expressions in ``tessera.functions``, reusable DataFrame operators in
``tessera.operators``, the per-dataset reports in ``tessera.plans`` and the continuous
jobs in ``tessera.streaming``.
"""

__version__ = "0.1.0"
