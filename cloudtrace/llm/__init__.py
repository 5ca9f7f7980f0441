"""Preparing training text on Spark: cleaning, de-duplication, decontamination, tokens, packing and chat logs."""
