"""Dry runs that evaluate one rule at a time against its full source data, without writing output.

A load applies dozens of rules and reports only the first one that a row fails. A trial shows the
effect of a single rule in isolation, which is needed before changing it or onboarding a new source.
"""
