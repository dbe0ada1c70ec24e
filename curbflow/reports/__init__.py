"""Business reports implemented as DataFrame transformations."""
