"""ledgerscope: finding and explaining unusual accounts-payable invoices on Spark.

The package is organised the way the work flows:

- ``sources``: reading and writing invoice files, feature tables and model bundles.
- ``functions``: column expressions (keys, flags, reason codes, text rendering).
- ``operators``: DataFrame-to-DataFrame steps (current view, lookups, features,
  isolation forest, metrics, review queue, feature store, vendor history,
  explanations, backtesting, exploration).
- ``plans``: end-to-end jobs over a folder of tables (train, score, retrain, ingest).
- ``streaming``: Structured Streaming versions of materialisation and scoring.
"""

__version__ = "0.1.0"
