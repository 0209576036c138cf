"""DataFrame -> DataFrame operators; batch jobs and streams share them."""
