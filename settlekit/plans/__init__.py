"""Whole settlement runs, audits and reports built from the operators."""
