"""tallyworks: word counts, access-log hit counts and inverted indexes on Spark.

Every transformation is a plain function from DataFrame to DataFrame built from
Spark's own column expressions, so Catalyst plans, prunes and pushes down the
whole job. Sources and sinks are the only functions that touch paths.
"""

__version__ = "0.1.0"
