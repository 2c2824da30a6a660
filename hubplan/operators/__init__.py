"""DataFrame -> DataFrame building blocks of the demand, traffic and hub jobs."""
