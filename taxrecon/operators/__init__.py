"""DataFrame operators: line selections, rules, withholding, classification, booked tax, filed
returns, reconciliation, exception reports and the skew-safe prefix scan they share."""
