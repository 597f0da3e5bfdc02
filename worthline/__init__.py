"""Daily net worth collection and analytics for bank, broker and crypto accounts on Apache Spark."""
