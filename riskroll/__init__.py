"""riskroll: credit-default scoring on Spark.

Rolls loan and bureau histories up to one feature row per applicant, cleans
them with fitted, reusable steps, rebalances rare labels, trains, tunes and
evaluates binary classifiers against a cost-weighted gain, and scores and
explains applicants in batch or as a stream.  Every step is a DataFrame job.
"""

__version__ = "0.1.0"
