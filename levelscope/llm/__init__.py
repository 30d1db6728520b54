"""Preparing text corpora for training: cleaning, de-duplication, mixing and binary output."""
