"""Business rules, implemented as DataFrame transformations shared by batch and streaming jobs."""
