"""Analytical queries on test failures. Each function takes DataFrames and returns a DataFrame.

``executions`` is the main log table. Unless documented otherwise, retries and redelivered rows are
counted separately, text comparisons are exact, and ties are broken by ascending signature.
"""
