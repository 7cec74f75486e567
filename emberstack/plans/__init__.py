"""End-to-end jobs built from the operators: inventory release, fire release, audits."""
