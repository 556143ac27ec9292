"""Operators for preparing training text at scale: language identification,
line statistics, tokenising, fingerprints, duplicate removal, page extraction,
URL filters, source mixing, similarity joins, and the shared beginnings and faults of
conversations."""
