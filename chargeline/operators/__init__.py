"""DataFrame-to-DataFrame building blocks; none of them triggers a Spark job."""
