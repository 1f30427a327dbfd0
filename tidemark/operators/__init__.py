"""DataFrame operators that Spark lacks, or whose built-in versions don't handle data skew.

The operators are domain-agnostic: key, time and value columns are all parameters.
"""
