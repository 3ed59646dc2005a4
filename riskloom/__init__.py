"""riskloom: Spark jobs for a monthly consumer-loan default system.

Raw monthly snapshots are landed (bronze), cleaned and typed (silver), turned
into point-in-time features and delayed labels (gold), used to train and score
gradient-boosted default models with Spark ML, and monitored for performance
and drift. Every step is a DataFrame transformation, so one month and a whole
backfill run as the same plan.
"""

__version__ = "0.1.0"
