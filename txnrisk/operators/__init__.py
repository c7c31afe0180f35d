"""DataFrame-to-DataFrame building blocks and MLlib stages."""
