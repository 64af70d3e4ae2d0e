"""Business reports built on the marts."""
