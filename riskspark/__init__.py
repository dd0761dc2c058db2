"""Credit-risk scoring on Spark.

Builds per-customer behavioural features from raw transactions, derives a
proxy high-risk label by clustering recency, frequency and monetary value,
tunes and compares three classifier families, and turns the champion's
probabilities into 300-850 credit scores for tables and streams.
"""

__version__ = "0.1.0"
