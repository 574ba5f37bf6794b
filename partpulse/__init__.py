"""Part-demand analytics on Spark: which products are trending and which are underperforming."""

__version__ = "0.1.0"
