"""Motor claims analytics on Apache Spark: from raw feeds to fund decisions and loss reports."""
