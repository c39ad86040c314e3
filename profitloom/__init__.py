"""profitloom: wallet-transaction profitability on Spark.

The package builds a star-schema fact of mobile-wallet transactions: every
transaction is priced by four cost rules and nine revenue rules, resolved to
wallet, client, employee, profile, date and time keys, and the result is loaded
into a Parquet target either in full or incrementally by ``txn_key``.

Sub-packages:

* ``sources``   - typed readers of the twelve raw tables, fee text parsing, schema checks
* ``functions`` - column expressions (money arithmetic, JSON client reference, time keys, row ids)
* ``operators`` - DataFrame -> DataFrame building blocks (filters, lookups, fee rules,
  ledgers, measures, skew-safe joins, loads, quality checks, sketches)
* ``plans``     - end-to-end jobs and reports built from the operators
* ``streaming`` - Structured Streaming jobs over the transaction feed
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
