"""Restaurant sales from delivery and point-of-sale channels, unified and analysed on Spark."""

__version__ = "0.1.0"
