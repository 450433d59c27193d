"""Hotel-booking analytics on Apache Spark: cleaning, occupancy, rates and cancellation risk."""

__version__ = "0.1.0"
