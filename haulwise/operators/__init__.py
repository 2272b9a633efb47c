"""DataFrame -> DataFrame steps: conforming, aggregates, facts, de-duplication, reports."""
