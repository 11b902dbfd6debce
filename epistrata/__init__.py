"""Apache Spark pipeline that loads daily CSV reports of cumulative case counts into a star schema."""

__version__ = "0.2.0"
