"""fundlens: crowdfunding analytics and donor segmentation on Spark.

Campaign funding curves, data-quality screens, completion times, counts of
competing campaigns, behavioural donor features and seeded multi-restart
k-means, all expressed as DataFrame jobs so that Catalyst plans them and
executors do the work.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
