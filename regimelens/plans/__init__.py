"""End-to-end jobs: the named queries and the three pipeline runs built from the operators."""
