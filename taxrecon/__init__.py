"""taxrecon: withholding-tax computation and reconciliation for many companies' books, on Spark.

The package turns journal lines, ledger masters, rule tables and filed quarterly returns into
expense reports, booked-tax extracts and two- and three-way reconciliations. Every operator is a
function from DataFrames to a DataFrame; nothing is collected to the driver.
"""

__all__ = ["config"]
