"""Operators for preparing text corpora to train language models, and the jobs that apply them."""
