"""Business reports over current rows and version histories."""
