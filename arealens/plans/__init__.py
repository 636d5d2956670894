"""End-to-end jobs: read the analysis tables, run the operators, return or write results."""
