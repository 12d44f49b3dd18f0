"""Settlement steps, each a ``DataFrame -> DataFrame`` function."""
