"""ledgerlens: bank-statement analytics for many accounts at once, on Spark.

The library reads messy statement files and a posted-transaction feed into a
clean ledger, categorises transactions with a TF-IDF text classifier, summarises
spending and cash flow, gives every account an explained 0-100 risk score,
forecasts its financial state with a three-state Markov chain and keeps each
analysis run in Parquet tables. Every operator is a DataFrame-to-DataFrame
function keyed by account (or any other key columns), so one plan covers any
number of accounts.
"""

__version__ = "0.1.0"
